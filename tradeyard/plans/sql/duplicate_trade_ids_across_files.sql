-- uses: curation
SELECT trade_id, CAST(count(DISTINCT file_path) AS BIGINT) AS file_count,
       CAST(count(DISTINCT (xid, price, quantity, timestamp_eastern)) AS BIGINT) AS version_count
FROM curated GROUP BY trade_id HAVING count(DISTINCT file_path) >= 2
