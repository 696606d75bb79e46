-- uses: curation
SELECT f.file_path, f.reason, CAST(count(l.line_no) FILTER (WHERE l.line_no > 1) AS BIGINT) AS data_lines
FROM files f JOIN raw_lines l ON l.file_path = f.file_path
WHERE f.reason IS NOT NULL
GROUP BY f.file_path, f.reason
