-- Curation of the raw zone, stated in plain SQL (DuckDB dialect): accepted trade
-- files, every data line with its first failing check, and one curated row per
-- file and trade id. Other statements include it as their leading CTEs.
headers AS (
  SELECT file_path,
         regexp_extract(file_path, '^raw/yyyymmdd=([0-9]{8})/', 1) AS d,
         list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ','),
                        lambda x: lower(regexp_replace(trim(x), '^"(.*)"$', '\1'))) AS names
  FROM raw_lines WHERE line_no = 1
),
files AS (
  SELECT file_path, d AS yyyymmdd,
         CASE WHEN NOT regexp_matches(file_path, '^raw/yyyymmdd=[0-9]{8}/') THEN 'no_date_folder'
              WHEN try_strptime(d, '%Y%m%d') IS NULL THEN 'bad_date'
              WHEN len(names) <> 5 OR list_sort(names) <> ['price', 'quantity', 'symbol', 'timestamp', 'trade_id'] THEN 'bad_header'
         END AS reason,
         list_position(names, 'trade_id') AS p_id, list_position(names, 'symbol') AS p_sym,
         list_position(names, 'price') AS p_px, list_position(names, 'quantity') AS p_qty,
         list_position(names, 'timestamp') AS p_ts
  FROM headers
),
tokens AS (
  SELECT l.file_path, l.line_no, l.line, f.yyyymmdd, f.p_id, f.p_sym, f.p_px, f.p_qty, f.p_ts,
         list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS t
  FROM raw_lines l JOIN files f ON l.file_path = f.file_path AND f.reason IS NULL
  WHERE l.line_no > 1
),
fields AS (
  SELECT *, t[p_id] AS s_id, t[p_sym] AS s_sym, t[p_px] AS s_px, t[p_qty] AS s_qty, t[p_ts] AS s_ts,
         regexp_extract(t[p_ts], '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$',
                        ['d', 't', 's', 'f', 'z', 'm']) AS ts_parts
  FROM tokens
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(s_id, '[+-]?[0-9]+') THEN try_cast(s_id AS BIGINT) END AS trade_id,
         CASE WHEN regexp_full_match(s_px, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN try_cast(s_px AS DECIMAL(18,4)) END AS price,
         CASE WHEN regexp_full_match(s_qty, '[+-]?[0-9]+') THEN try_cast(s_qty AS INTEGER) END AS quantity,
         CASE WHEN ts_parts.d <> '' THEN
           try_cast(ts_parts.d || ' ' || ts_parts.t AS TIMESTAMP)
             - to_seconds(CASE WHEN ts_parts.z = '' OR upper(ts_parts.z) = 'Z' THEN 0
                               ELSE (CASE WHEN ts_parts.z LIKE '-%' THEN -1 ELSE 1 END)
                                    * (CAST(substr(replace(ts_parts.z, ':', ''), 2, 2) AS INTEGER) * 3600
                                       + coalesce(try_cast(nullif(substr(replace(ts_parts.z, ':', ''), 4, 2), '') AS INTEGER), 0) * 60)
                          END)
         END AS ts_utc
  FROM fields
),
classified AS (
  SELECT file_path, line_no, line, yyyymmdd, trade_id, s_sym AS xid, price, quantity, ts_utc,
         CASE WHEN len(t) <> 5 THEN 'field_count'
              WHEN list_bool_or(list_transform(t, lambda x: x IS NULL OR x = '')) THEN 'empty_field'
              WHEN trade_id IS NULL THEN 'bad_trade_id'
              WHEN length(s_sym) > 50 THEN 'bad_symbol'
              WHEN price IS NULL THEN 'bad_price'
              WHEN quantity IS NULL THEN 'bad_quantity'
              WHEN ts_utc IS NULL THEN 'bad_timestamp'
         END AS reason
  FROM typed
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY file_path, trade_id ORDER BY line_no) AS rn
  FROM classified WHERE reason IS NULL
),
curated AS (
  SELECT file_path, line_no, trade_id, xid, price, quantity,
         CAST(timezone('America/New_York', timezone('UTC', ts_utc)) AS TIMESTAMP) AS timestamp_eastern,
         CAST(greatest(CAST(10000 AS DECIMAL(29,4)), CAST(price * quantity AS DECIMAL(29,4))) AS DECIMAL(29,4)) AS order_value,
         yyyymmdd, ts_utc
  FROM ranked WHERE rn = 1
),
quarantine AS (
  SELECT file_path, line_no, reason, line FROM classified WHERE reason IS NOT NULL
  UNION ALL
  SELECT file_path, line_no, 'duplicate_trade_id' AS reason, line FROM ranked WHERE rn > 1
),
trade_files AS (
  SELECT * FROM landed_files
  WHERE regexp_matches(object_key, '^raw/yyyymmdd=[0-9]{8}/') AND object_key LIKE '%.csv'
    AND try_strptime(regexp_extract(object_key, '^raw/yyyymmdd=([0-9]{8})/', 1), '%Y%m%d') IS NOT NULL
),
landed_rows AS (
  SELECT c.* FROM curated c WHERE c.file_path IN (SELECT object_key FROM trade_files)
),
rebuilt AS (
  SELECT trade_id, xid, price, quantity, timestamp_eastern, order_value, yyyymmdd FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY file_path DESC) AS rk FROM landed_rows
  ) WHERE rk = 1
)
