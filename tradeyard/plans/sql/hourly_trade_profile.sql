-- uses: curation
SELECT CAST(hour(timestamp_eastern) AS INTEGER) AS hour_of_day, CAST(count(*) AS BIGINT) AS trade_count,
       CAST(sum(price * quantity) AS DECIMAL(38,4)) AS notional
FROM rebuilt WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY 1
