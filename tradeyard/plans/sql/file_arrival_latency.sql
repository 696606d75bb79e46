-- uses: curation
latest AS (SELECT file_path, max(timestamp_eastern) AS latest_trade_eastern FROM curated GROUP BY file_path)
SELECT t.object_key, regexp_extract(t.object_key, '^raw/yyyymmdd=([0-9]{8})/', 1) AS yyyymmdd, t.landed_at,
       CAST(date_diff('day', strptime(regexp_extract(t.object_key, '^raw/yyyymmdd=([0-9]{8})/', 1), '%Y%m%d')::DATE,
                      CAST(timezone('UTC', t.landed_at) AS DATE)) AS INTEGER) AS days_after,
       l.latest_trade_eastern
FROM trade_files t LEFT JOIN latest l ON l.file_path = t.object_key
