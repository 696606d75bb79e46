SELECT * FROM (VALUES
  (1, 'trade_id', 'bigint', false),
  (2, 'xid', 'string', false),
  (3, 'price', 'decimal(18,4)', false),
  (4, 'quantity', 'int', false),
  (5, 'timestamp_eastern', 'timestamp_ntz', false),
  (6, 'order_value', 'decimal(29,4)', false),
  (7, 'yyyymmdd', 'string', true)
) AS t(ordinal, column_name, data_type, is_partition)
