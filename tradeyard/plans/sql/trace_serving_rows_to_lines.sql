-- uses: curation
SELECT t.trade_id, CAST(count(c.file_path) AS BIGINT) AS file_count, max(c.file_path) AS file_path,
       arg_max(c.line_no, c.file_path) AS line_no
FROM trades_current t LEFT JOIN curated c
  ON t.trade_id = c.trade_id AND t.xid = c.xid AND t.price = c.price AND t.quantity = c.quantity
 AND t.timestamp_eastern = c.timestamp_eastern AND t.order_value = c.order_value AND t.yyyymmdd = c.yyyymmdd
GROUP BY t.trade_id
