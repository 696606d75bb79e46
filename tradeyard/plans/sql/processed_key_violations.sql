-- uses: curation
SELECT trade_id, CAST(count(*) AS BIGINT) AS row_count FROM curated GROUP BY trade_id HAVING count(*) > 1
