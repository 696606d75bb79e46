"""Ad-hoc SQL over the landing zone's raw, processed and serving tables.

:func:`register_zone_views` exposes the zone through the session catalog as
temporary views, so analysts query it with plain Spark SQL:

* ``raw_lines``: text of landed CSV objects;
* ``processed_trades``: every curated row of the raw zone (the processed lake);
* ``trades_current``: the keyed serving table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeyard.plans.zone import LandingZone

# A typical analyst question: per symbol, the serving table's trades and value
# next to what the processed lake holds for it.
SYMBOL_COVERAGE_SQL = """
WITH lake AS (
  SELECT xid, count(*) AS lake_rows, count(DISTINCT trade_id) AS lake_trade_ids
  FROM processed_trades GROUP BY xid
), serving AS (
  SELECT xid, count(*) AS serving_rows, sum(order_value) AS serving_order_value
  FROM trades_current GROUP BY xid
)
SELECT coalesce(l.xid, s.xid) AS xid,
       coalesce(l.lake_rows, 0) AS lake_rows,
       coalesce(l.lake_trade_ids, 0) AS lake_trade_ids,
       coalesce(s.serving_rows, 0) AS serving_rows,
       s.serving_order_value
FROM lake l FULL OUTER JOIN serving s ON l.xid <=> s.xid
"""


def register_zone_views(spark: SparkSession, root: str) -> LandingZone:
    z = LandingZone(spark, root)
    z.raw_lines.createOrReplaceTempView("raw_lines")
    z.curation.processed.createOrReplaceTempView("processed_trades")
    z.trades_current.createOrReplaceTempView("trades_current")
    return z


def adhoc_sql_queries(spark: SparkSession, root: str, sql: str = SYMBOL_COVERAGE_SQL) -> DataFrame:
    """Run analyst SQL over the zone's views (default: per-symbol lake and serving coverage)."""
    register_zone_views(spark, root)
    return spark.sql(sql)
