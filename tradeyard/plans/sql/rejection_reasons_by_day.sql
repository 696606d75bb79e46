-- uses: curation
SELECT f.yyyymmdd, q.reason, CAST(count(*) AS BIGINT) AS line_count
FROM quarantine q JOIN files f ON f.file_path = q.file_path
GROUP BY ALL
