-- uses: curation
closes AS (
  SELECT xid, CAST(timestamp_eastern AS DATE) AS trade_date, arg_max(price, (timestamp_eastern, trade_id)) AS close
  FROM rebuilt WHERE price > 0 GROUP BY ALL
)
SELECT xid, trade_date, close, lag(close) OVER (PARTITION BY xid ORDER BY trade_date) AS prev_close,
       CAST(close AS DOUBLE) / CAST(lag(close) OVER (PARTITION BY xid ORDER BY trade_date) AS DOUBLE) - 1 AS daily_return
FROM closes
