-- uses: curation
announced AS (
  SELECT DISTINCT detail.object.key AS object_key FROM object_events
  WHERE source = 'aws.s3' AND detail_type = 'Object Created' AND detail.bucket.name = 'tl-landing-01'
    AND (starts_with(detail.object.key, 'raw/') OR suffix(detail.object.key, '.csv'))
    AND detail.object.key IN (SELECT object_key FROM trade_files)
    AND detail.object.key NOT IN (SELECT file_name FROM load_ledger)
),
upd AS (
  SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value, yyyymmdd FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY file_path DESC) AS rk
    FROM curated WHERE file_path IN (SELECT object_key FROM announced)
  ) WHERE rk = 1
)
SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value, yyyymmdd
FROM trades_current WHERE trade_id NOT IN (SELECT trade_id FROM upd)
UNION ALL SELECT * FROM upd
