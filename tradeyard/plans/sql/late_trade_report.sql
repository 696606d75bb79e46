-- uses: curation
SELECT yyyymmdd, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE CAST(timestamp_eastern AS DATE) <> strptime(yyyymmdd, '%Y%m%d')::DATE) AS BIGINT) AS off_date_rows,
       CAST(max(date_diff('day', CAST(timestamp_eastern AS DATE), strptime(yyyymmdd, '%Y%m%d')::DATE)) AS INTEGER) AS max_days_behind
FROM curated GROUP BY yyyymmdd
