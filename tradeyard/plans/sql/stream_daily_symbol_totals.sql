-- uses: curation
SELECT yyyymmdd, xid, CAST(count(*) AS BIGINT) AS trade_count, CAST(sum(order_value) AS DECIMAL(38,4)) AS total_order_value
FROM curated GROUP BY yyyymmdd, xid
