-- uses: curation
per_file AS (
  SELECT f.file_path, f.reason IS NULL AS accepted,
         CAST(count(l.line_no) FILTER (WHERE l.line_no > 1) AS BIGINT) AS data_lines
  FROM files f JOIN raw_lines l ON l.file_path = f.file_path GROUP BY ALL
),
q AS (
  SELECT file_path, count(*) FILTER (WHERE reason <> 'duplicate_trade_id') AS rejected,
         count(*) FILTER (WHERE reason = 'duplicate_trade_id') AS dups
  FROM quarantine GROUP BY file_path
),
c AS (SELECT file_path, count(*) AS n FROM curated GROUP BY file_path)
SELECT p.file_path, p.accepted, p.data_lines,
       CAST(CASE WHEN p.accepted THEN coalesce(c.n, 0) ELSE 0 END AS BIGINT) AS curated_rows,
       CAST(CASE WHEN p.accepted THEN coalesce(q.rejected, 0) ELSE p.data_lines END AS BIGINT) AS rejected_lines,
       CAST(CASE WHEN p.accepted THEN coalesce(q.dups, 0) ELSE 0 END AS BIGINT) AS duplicate_lines
FROM per_file p LEFT JOIN q ON q.file_path = p.file_path LEFT JOIN c ON c.file_path = p.file_path
