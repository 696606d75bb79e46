-- uses: curation
stg AS (
  SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value, yyyymmdd FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY file_path DESC) AS rk FROM curated
  ) WHERE rk = 1
)
SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value, yyyymmdd
FROM trades_current WHERE trade_id NOT IN (SELECT trade_id FROM stg)
UNION ALL SELECT * FROM stg
