-- uses: curation
closes AS (
  SELECT xid, CAST(timestamp_eastern AS DATE) AS trade_date, arg_max(price, (timestamp_eastern, trade_id)) AS close
  FROM rebuilt WHERE price > 0 GROUP BY ALL
),
returns AS (
  SELECT xid, trade_date, CAST(close AS DOUBLE) / CAST(lag(close) OVER (PARTITION BY xid ORDER BY trade_date) AS DOUBLE) - 1 AS r
  FROM closes
)
SELECT a.xid AS xid_a, b.xid AS xid_b, count(*) AS common_days,
       CASE WHEN max(a.r) - min(a.r) > 1e-9 AND max(b.r) - min(b.r) > 1e-9 THEN corr(a.r, b.r) END AS correlation
FROM returns a JOIN returns b ON a.trade_date = b.trade_date AND a.xid < b.xid
WHERE a.r IS NOT NULL AND b.r IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
