-- uses: curation
daily AS (
  SELECT xid, CAST(timestamp_eastern AS DATE) AS trade_date, CAST(sum(price * quantity) AS DECIMAL(38,4)) AS day_notional
  FROM rebuilt WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT a.xid, a.trade_date, a.day_notional, CAST(sum(b.day_notional) AS DECIMAL(38,4)) AS notional_7d
FROM daily a JOIN daily b ON a.xid = b.xid AND b.trade_date BETWEEN a.trade_date - 6 AND a.trade_date
GROUP BY a.xid, a.trade_date, a.day_notional
