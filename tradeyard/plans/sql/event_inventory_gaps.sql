ev AS (
  SELECT detail.object.key AS object_key, detail_type, event_time FROM object_events
  WHERE detail.bucket.name = 'tl-landing-01'
),
latest AS (
  SELECT object_key, arg_max(detail_type, (epoch_us(event_time), CASE WHEN detail_type = 'Object Deleted' THEN 1 ELSE 0 END)) AS last_type
  FROM ev GROUP BY object_key
)
SELECT object_key, 'no_event' AS gap FROM landed_files
WHERE object_key NOT IN (SELECT object_key FROM ev WHERE detail_type = 'Object Created' AND object_key IS NOT NULL)
UNION ALL
SELECT object_key, 'not_in_bucket' AS gap FROM latest
WHERE last_type = 'Object Created' AND object_key NOT IN (SELECT object_key FROM landed_files)
