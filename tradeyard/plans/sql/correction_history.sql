-- uses: curation
corrected AS (
  SELECT trade_id FROM curated GROUP BY trade_id HAVING count(DISTINCT (xid, price, quantity, timestamp_eastern)) >= 2
)
SELECT c.trade_id, c.file_path, f.landed_at, c.xid, c.price, c.quantity
FROM curated c LEFT JOIN landed_files f ON f.object_key = c.file_path
WHERE c.trade_id IN (SELECT trade_id FROM corrected)
