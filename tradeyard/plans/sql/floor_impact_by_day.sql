-- uses: curation
SELECT yyyymmdd, CAST(count(*) AS BIGINT) AS trade_count,
       CAST(count(*) FILTER (WHERE price * quantity < 10000) AS BIGINT) AS floored_count,
       CAST(sum(CAST(price * quantity AS DECIMAL(29,4))) AS DECIMAL(38,4)) AS notional,
       CAST(sum(order_value) AS DECIMAL(38,4)) AS order_value_total,
       CAST(sum(order_value) - sum(CAST(price * quantity AS DECIMAL(29,4))) AS DECIMAL(38,4)) AS overstatement
FROM rebuilt WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY yyyymmdd
