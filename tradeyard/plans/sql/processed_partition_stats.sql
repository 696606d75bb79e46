-- uses: curation
SELECT yyyymmdd, CAST(count(DISTINCT file_path) AS BIGINT) AS file_count, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT trade_id) AS BIGINT) AS distinct_trade_ids
FROM curated GROUP BY yyyymmdd
