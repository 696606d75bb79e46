-- uses: curation
SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value, yyyymmdd FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.trade_id ORDER BY f.landed_at DESC, c.file_path DESC) AS rk
  FROM curated c JOIN trade_files f ON f.object_key = c.file_path
) WHERE rk = 1
