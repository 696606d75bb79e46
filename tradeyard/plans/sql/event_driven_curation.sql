-- uses: curation
announced AS (
  SELECT DISTINCT detail.object.key AS object_key FROM object_events
  WHERE source = 'aws.s3' AND detail_type = 'Object Created' AND detail.bucket.name = 'tl-landing-01'
    AND (starts_with(detail.object.key, 'raw/') OR suffix(detail.object.key, '.csv'))
    AND detail.object.key IN (SELECT object_key FROM trade_files)
)
SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value, yyyymmdd
FROM curated WHERE file_path IN (SELECT object_key FROM announced)
