SELECT etag, size_bytes, CAST(count(*) AS BIGINT) AS key_count, min(object_key) AS first_key
FROM landed_files WHERE size_bytes > 0 GROUP BY etag, size_bytes HAVING count(*) >= 2
