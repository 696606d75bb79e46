-- uses: curation
SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value,
       substr(yyyymmdd, 1, 4) AS year, substr(yyyymmdd, 5, 2) AS month, substr(yyyymmdd, 7, 2) AS day
FROM curated
