-- uses: curation
SELECT trade_id, xid, timestamp_eastern,
       CAST(sum(quantity) OVER (PARTITION BY xid ORDER BY timestamp_eastern, trade_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_quantity
FROM rebuilt WHERE quantity IS NOT NULL
