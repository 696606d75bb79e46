-- uses: curation
days AS (
  SELECT DISTINCT yyyymmdd AS day, strptime(yyyymmdd, '%Y%m%d') + INTERVAL 2 DAY AS cutoff FROM landed_rows
),
seen AS (
  SELECT d.day, r.yyyymmdd, r.xid, r.order_value,
         row_number() OVER (PARTITION BY d.day, r.trade_id ORDER BY r.file_path DESC) AS rk
  FROM landed_rows r JOIN trade_files f ON r.file_path = f.object_key JOIN days d ON f.landed_at < d.cutoff
),
first_report AS (
  SELECT yyyymmdd, xid, count(*) AS n, sum(order_value) AS v FROM seen WHERE rk = 1 AND yyyymmdd = day GROUP BY ALL
),
current_report AS (
  SELECT yyyymmdd, xid, count(*) AS n, sum(order_value) AS v FROM rebuilt GROUP BY ALL
)
SELECT coalesce(a.yyyymmdd, b.yyyymmdd) AS yyyymmdd, coalesce(a.xid, b.xid) AS xid,
       CAST(coalesce(a.n, 0) AS BIGINT) AS first_trade_count, CAST(coalesce(a.v, 0) AS DECIMAL(38,4)) AS first_order_value,
       CAST(coalesce(b.n, 0) AS BIGINT) AS current_trade_count, CAST(coalesce(b.v, 0) AS DECIMAL(38,4)) AS current_order_value
FROM first_report a FULL JOIN current_report b ON a.yyyymmdd = b.yyyymmdd AND a.xid = b.xid
