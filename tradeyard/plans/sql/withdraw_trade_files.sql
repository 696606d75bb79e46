-- uses: curation
SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value, yyyymmdd FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY file_path DESC) AS rk FROM landed_rows
  WHERE NOT regexp_matches(file_path, '^raw/yyyymmdd=[0-9]{8}/otcdesk_')
) WHERE rk = 1
