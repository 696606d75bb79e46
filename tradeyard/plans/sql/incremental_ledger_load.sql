-- uses: curation
upd AS (
  SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value, yyyymmdd FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY file_path DESC) AS rk FROM curated
    WHERE file_path IN (SELECT object_key FROM trade_files WHERE object_key NOT IN (SELECT file_name FROM load_ledger))
  ) WHERE rk = 1
)
SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value, yyyymmdd
FROM trades_current WHERE trade_id NOT IN (SELECT trade_id FROM upd)
UNION ALL SELECT * FROM upd
