-- uses: curation
SELECT yyyymmdd, trade_id, xid AS symbol, CAST(price AS VARCHAR) AS price, quantity,
       strftime(ts_utc, '%Y-%m-%dT%H:%M:%S.%fZ') AS timestamp
FROM curated
