-- uses: curation
pending AS (
  SELECT * FROM curated WHERE file_path IN (SELECT object_key FROM trade_files WHERE object_key NOT IN (SELECT file_name FROM load_ledger))
), staging AS (
  SELECT trade_id, arg_max(order_value, file_path) AS order_value FROM curated GROUP BY trade_id
), loaded AS (
  SELECT trade_id, arg_max(order_value, file_path) AS order_value FROM pending GROUP BY trade_id
), serving AS (
  SELECT trade_id, order_value FROM staging
  UNION ALL
  SELECT trade_id, order_value FROM loaded WHERE trade_id NOT IN (SELECT trade_id FROM staging)
  UNION ALL
  SELECT trade_id, order_value FROM trades_current
  WHERE trade_id NOT IN (SELECT trade_id FROM staging) AND trade_id NOT IN (SELECT trade_id FROM loaded)
)
SELECT 'trades' AS table_name, count(*) AS row_count, CAST(sum(order_value) AS DECIMAL(38,4)) AS total_order_value FROM serving
UNION ALL
SELECT 'staging_trades', count(*), CAST(sum(order_value) AS DECIMAL(38,4)) FROM staging
UNION ALL
SELECT 'etl_control', (SELECT count(*) FROM load_ledger) + (SELECT count(DISTINCT file_path) FROM pending), NULL
