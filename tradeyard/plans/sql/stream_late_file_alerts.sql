-- One alert per notification id for trade files landing two or more days after their folder date.
SELECT DISTINCT event_id, detail.object.key AS object_key,
       regexp_extract(detail.object.key, '^raw/yyyymmdd=([0-9]{8})/', 1) AS yyyymmdd, event_time,
       CAST(date_diff('day', strptime(regexp_extract(detail.object.key, '^raw/yyyymmdd=([0-9]{8})/', 1), '%Y%m%d')::DATE,
                      CAST(timezone('UTC', event_time) AS DATE)) AS INTEGER) AS days_late
FROM object_events
WHERE detail_type = 'Object Created' AND detail.bucket.name = 'tl-landing-01'
  AND regexp_matches(detail.object.key, '^raw/yyyymmdd=[0-9]{8}/') AND suffix(detail.object.key, '.csv')
  AND try_strptime(regexp_extract(detail.object.key, '^raw/yyyymmdd=([0-9]{8})/', 1), '%Y%m%d') IS NOT NULL
  AND date_diff('day', strptime(regexp_extract(detail.object.key, '^raw/yyyymmdd=([0-9]{8})/', 1), '%Y%m%d')::DATE,
                CAST(timezone('UTC', event_time) AS DATE)) >= 2
