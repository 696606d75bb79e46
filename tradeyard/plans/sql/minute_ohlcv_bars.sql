-- uses: curation
SELECT xid, date_trunc('minute', timestamp_eastern) AS bar_start,
       arg_min(price, (timestamp_eastern, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (timestamp_eastern, trade_id)) AS close,
       CAST(sum(quantity) AS BIGINT) AS volume, CAST(count(*) AS BIGINT) AS trade_count
FROM rebuilt WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
