-- uses: curation
SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value, yyyymmdd FROM curated
WHERE file_path NOT IN (SELECT object_key FROM landed_files WHERE landed_at < TIMESTAMPTZ '2026-02-01 00:00:00+00')
