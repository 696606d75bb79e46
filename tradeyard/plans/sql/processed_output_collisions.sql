sel AS (
  SELECT DISTINCT detail.object.key AS object_key,
         's3://' || detail.bucket.name || '/processed/' || replace(regexp_extract(detail.object.key, '[^/]*$'), '.csv', '.parquet') AS output_path
  FROM object_events
  WHERE source = 'aws.s3' AND detail_type = 'Object Created' AND detail.bucket.name = 'tl-landing-01'
    AND (starts_with(detail.object.key, 'raw/') OR suffix(detail.object.key, '.csv'))
)
SELECT output_path, CAST(count(DISTINCT object_key) AS BIGINT) AS key_count, min(object_key) AS first_key, max(object_key) AS last_key
FROM sel GROUP BY output_path HAVING count(DISTINCT object_key) >= 2
