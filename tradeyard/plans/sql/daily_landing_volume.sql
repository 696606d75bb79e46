-- uses: curation
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date,
       CAST(count(*) AS BIGINT) AS objects,
       CAST(sum(size_bytes) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE object_key IN (SELECT object_key FROM trade_files)) AS BIGINT) AS trade_files,
       CAST(count(*) FILTER (WHERE object_key IN (SELECT object_key FROM trade_files)
            AND date_diff('day', try_strptime(regexp_extract(object_key, '^raw/yyyymmdd=([0-9]{8})/', 1), '%Y%m%d')::DATE,
                          CAST(timezone('UTC', landed_at) AS DATE)) >= 2) AS BIGINT) AS late_trade_files,
       CAST(count(*) FILTER (WHERE size_bytes = 0) AS BIGINT) AS empty_objects
FROM landed_files GROUP BY 1
