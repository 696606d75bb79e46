-- uses: curation
SELECT xid, min(timestamp_eastern) AS first_trade, max(timestamp_eastern) AS last_trade,
       CAST(count(DISTINCT CAST(timestamp_eastern AS DATE)) AS BIGINT) AS active_dates, CAST(count(*) AS BIGINT) AS trade_count
FROM rebuilt GROUP BY xid
