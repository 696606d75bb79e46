-- uses: curation
dated AS (
  SELECT file_path,
         coalesce(list_filter(regexp_extract_all(regexp_extract(file_path, '^raw/([^/]*)/[^/]+$', 1), '[0-9]+'),
                              lambda r: length(r) = 8 AND try_strptime(r, '%Y%m%d') IS NOT NULL)[1], '') AS d
  FROM headers
),
bfiles AS (
  SELECT h.file_path, d.d AS yyyymmdd,
         list_position(h.names, 'trade_id') AS p_id, list_position(h.names, 'symbol') AS p_sym,
         list_position(h.names, 'price') AS p_px, list_position(h.names, 'quantity') AS p_qty,
         list_position(h.names, 'timestamp') AS p_ts
  FROM headers h JOIN dated d USING (file_path)
  WHERE d.d <> '' AND try_strptime(d.d, '%Y%m%d') IS NOT NULL
    AND len(h.names) = 5 AND list_sort(h.names) = ['price', 'quantity', 'symbol', 'timestamp', 'trade_id']
),
btokens AS (
  SELECT l.file_path, l.line_no, f.yyyymmdd, f.p_id, f.p_sym, f.p_px, f.p_qty, f.p_ts,
         list_transform(regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS t
  FROM raw_lines l JOIN bfiles f ON l.file_path = f.file_path WHERE l.line_no > 1
),
bfields AS (
  SELECT *, t[p_id] AS s_id, t[p_sym] AS s_sym, t[p_px] AS s_px, t[p_qty] AS s_qty,
         regexp_extract(t[p_ts], '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$',
                        ['d', 't', 's', 'f', 'z', 'm']) AS ts_parts
  FROM btokens
),
btyped AS (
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
  FROM bfields
),
bvalid AS (
  SELECT * FROM btyped
  WHERE len(t) = 5 AND NOT list_bool_or(list_transform(t, lambda x: x IS NULL OR x = ''))
    AND trade_id IS NOT NULL AND length(s_sym) <= 50 AND price IS NOT NULL AND quantity IS NOT NULL AND ts_utc IS NOT NULL
)
SELECT trade_id, s_sym AS xid, price, quantity,
       CAST(timezone('America/New_York', timezone('UTC', ts_utc)) AS TIMESTAMP) AS timestamp_eastern,
       CAST(greatest(CAST(10000 AS DECIMAL(29,4)), CAST(price * quantity AS DECIMAL(29,4))) AS DECIMAL(29,4)) AS order_value,
       yyyymmdd
FROM (SELECT *, row_number() OVER (PARTITION BY file_path, trade_id ORDER BY line_no) AS rn FROM bvalid) WHERE rn = 1
