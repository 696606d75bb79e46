-- uses: curation
g AS (
  SELECT xid, CAST(timestamp_eastern AS DATE) AS trade_date,
         epoch_us(timestamp_eastern) - epoch_us(lag(timestamp_eastern) OVER (PARTITION BY xid, CAST(timestamp_eastern AS DATE) ORDER BY timestamp_eastern)) AS gap
  FROM rebuilt
)
SELECT xid, trade_date, max(gap) / 1000000.0 AS max_gap_seconds FROM g GROUP BY ALL HAVING count(*) >= 2
