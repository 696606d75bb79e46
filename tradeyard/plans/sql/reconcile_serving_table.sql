-- uses: curation
SELECT coalesce(c.trade_id, n.trade_id) AS trade_id,
       CASE WHEN n.trade_id IS NULL THEN 'only_current'
            WHEN c.trade_id IS NULL THEN 'only_files'
            ELSE 'differs' END AS issue
FROM trades_current c FULL OUTER JOIN rebuilt n ON c.trade_id = n.trade_id
WHERE n.trade_id IS NULL OR c.trade_id IS NULL
   OR c.xid IS DISTINCT FROM n.xid OR c.price IS DISTINCT FROM n.price OR c.quantity IS DISTINCT FROM n.quantity
   OR c.timestamp_eastern IS DISTINCT FROM n.timestamp_eastern OR c.order_value IS DISTINCT FROM n.order_value
   OR c.yyyymmdd IS DISTINCT FROM n.yyyymmdd
