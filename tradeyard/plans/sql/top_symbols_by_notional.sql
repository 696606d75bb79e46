-- uses: curation
daily AS (
  SELECT CAST(timestamp_eastern AS DATE) AS trade_date, xid, CAST(sum(price * quantity) AS DECIMAL(38,4)) AS notional
  FROM rebuilt WHERE price IS NOT NULL AND quantity IS NOT NULL GROUP BY ALL
)
SELECT trade_date, CAST(rk AS INTEGER) AS rank, xid, notional FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY notional DESC, xid ASC) AS rk FROM daily
) WHERE rk <= 5
