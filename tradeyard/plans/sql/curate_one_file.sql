-- uses: curation
SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value, yyyymmdd FROM curated
WHERE file_path = (SELECT min(file_path) FROM raw_lines WHERE file_path LIKE 'raw/yyyymmdd=%')
