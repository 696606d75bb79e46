-- uses: curation
SELECT CAST(timestamp_eastern AS DATE) AS trade_date, xid,
       CAST(sum(price * quantity) AS DOUBLE) / CAST(sum(quantity) AS DOUBLE) AS vwap,
       CAST(sum(quantity) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS trade_count
FROM rebuilt WHERE price IS NOT NULL AND quantity > 0 GROUP BY ALL
