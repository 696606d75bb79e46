-- uses: curation
SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value, yyyymmdd FROM curated
