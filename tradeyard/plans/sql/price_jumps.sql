-- uses: curation
p AS (
  SELECT trade_id, xid, price, lag(price) OVER (PARTITION BY xid ORDER BY timestamp_eastern, trade_id) AS prev_price
  FROM rebuilt WHERE price IS NOT NULL
)
SELECT trade_id, xid, prev_price, price FROM p
WHERE prev_price > 0 AND abs(price - prev_price) > prev_price * 0.10
