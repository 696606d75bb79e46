-- uses: curation
SELECT yyyymmdd, xid, CAST(count(*) AS BIGINT) AS trade_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(order_value) AS DECIMAL(38,4)) AS total_order_value
FROM rebuilt GROUP BY yyyymmdd, xid
