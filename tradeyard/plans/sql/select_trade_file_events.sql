-- Notifications of new trade-file uploads, one run per object.
SELECT 'csv-' || md5(detail.bucket.name || '/' || detail.object.key) AS object_id,
       detail.bucket.name AS bucket, detail.object.key AS object_key,
       min(event_time) AS first_event_time,
       's3://' || detail.bucket.name || '/' || detail.object.key AS input_path,
       's3://' || detail.bucket.name || '/processed/' || replace(regexp_extract(detail.object.key, '[^/]*$'), '.csv', '.parquet') AS output_path
FROM object_events
WHERE source = 'aws.s3' AND detail_type = 'Object Created' AND detail.bucket.name = 'tl-landing-01'
  AND (starts_with(detail.object.key, 'raw/') OR suffix(detail.object.key, '.csv'))
GROUP BY ALL
