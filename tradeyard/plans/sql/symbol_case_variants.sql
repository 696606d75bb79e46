-- uses: curation
per AS (SELECT upper(regexp_replace(xid, '^\s+|\s+$', '', 'g')) AS normalized_symbol, xid, count(*) AS n FROM curated GROUP BY ALL)
SELECT normalized_symbol, CAST(count(*) AS BIGINT) AS variant_count, CAST(sum(n) AS BIGINT) AS row_count
FROM per GROUP BY normalized_symbol HAVING count(*) >= 2
