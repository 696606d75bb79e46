"""Trading analytics over curated or serving-table trades.

Inputs carry the lake columns (``trade_id, xid, price, quantity,
timestamp_eastern, order_value, yyyymmdd``). Trade dates and hours are taken
from the New York wall-clock column. Money is summed exactly in decimals.

Skew: one symbol may carry a large share of all trades. Aggregations are safe
(partial aggregation runs before the shuffle). Per-symbol ordered computations
over *all* of a symbol's trades (running volume, previous-trade price) are
planned in two phases: trades are first processed inside ``(symbol, minute)``
buckets, then a small per-bucket table carries totals across buckets, so no task
ever has to sort one symbol's whole history (or one symbol-day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeyard.functions.columns import DEFAULT_ZONE, ORDER_VALUE_FLOOR, order_value

MONEY = "decimal(38,4)"


def trade_date(ts: str = "timestamp_eastern") -> Column:
    return F.to_date(F.col(ts))


def _minute() -> Column:
    """The wall-clock minute of a trade, whatever the session's time zone. It also
    splits one symbol's history across tasks."""
    seconds = F.make_dt_interval(secs=F.extract(F.lit("SECOND"), F.col("timestamp_eastern")))
    return F.col("timestamp_eastern") - seconds


def exact_notional() -> Column:
    """price * quantity, exact (DECIMAL(29,4)); null when either is null."""
    return (F.col("price") * F.col("quantity")).cast("decimal(29,4)")


def _priced(trades: DataFrame) -> DataFrame:
    return trades.filter(F.col("price").isNotNull() & F.col("quantity").isNotNull())


def symbol_day_vwap(trades: DataFrame) -> DataFrame:
    """VWAP, volume and trade count per New York trade date and symbol (positive quantities)."""
    t = trades.filter(F.col("price").isNotNull() & (F.col("quantity") > 0))
    g = t.groupBy(trade_date().alias("trade_date"), "xid").agg(
        F.sum(exact_notional()).alias("value"),
        F.sum(F.col("quantity").cast("bigint")).alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    )
    return g.select(
        "trade_date",
        "xid",
        (F.col("value").cast("double") / F.col("volume").cast("double")).alias("vwap"),
        F.col("volume").cast("bigint"),
        F.col("trade_count").cast("bigint"),
    )


def minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute OHLCV bars per symbol on wall-clock minutes (ties by trade id)."""
    t = _priced(trades)
    order = F.struct(F.col("timestamp_eastern"), F.col("trade_id"))
    return t.groupBy("xid", _minute().alias("bar_start")).agg(
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum(F.col("quantity").cast("bigint")).alias("volume"),
        F.count(F.lit(1)).cast("bigint").alias("trade_count"),
    )


def daily_symbol_notional(trades: DataFrame) -> DataFrame:
    t = _priced(trades)
    return t.groupBy(trade_date().alias("trade_date"), "xid").agg(
        F.sum(exact_notional()).cast(MONEY).alias("notional")
    )


def top_symbols_by_notional(trades: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` symbols with the largest traded value per trade date (ties by symbol)."""
    daily = daily_symbol_notional(trades)
    w = Window.partitionBy("trade_date").orderBy(F.col("notional").desc(), F.col("xid").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("trade_date", F.col("rank").cast("int"), "xid", "notional")


def symbol_daily_returns(trades: DataFrame) -> DataFrame:
    """Close-to-close return per symbol over the dates on which it traded."""
    t = trades.filter(F.col("price") > 0)
    closes = t.groupBy("xid", trade_date().alias("trade_date")).agg(
        F.max_by("price", F.struct(F.col("timestamp_eastern"), F.col("trade_id"))).alias("close")
    )
    w = Window.partitionBy("xid").orderBy("trade_date")
    out = closes.withColumn("prev_close", F.lag("close").over(w))
    return out.select(
        "xid",
        "trade_date",
        "close",
        "prev_close",
        (F.col("close").cast("double") / F.col("prev_close").cast("double") - 1.0).alias("daily_return"),
    )


def return_correlation(returns: DataFrame, flat: float = 1e-9) -> DataFrame:
    """Correlation of the daily returns of every two symbols that share at least two dates.

    Null where the returns of either symbol differ by ``flat`` or less on those dates.
    Symbols meet by date, and each pair is summed up before its dates are shuffled.
    """
    r = returns.where("daily_return is not null").select("trade_date", "xid", "daily_return")
    both = r.toDF("trade_date", "xid_a", "a").join(r.toDF("trade_date", "xid_b", "b"), "trade_date").where("xid_a < xid_b")
    moves = F.least(F.max("a") - F.min("a"), F.max("b") - F.min("b"))
    corr = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))  # null, not an error, for constant returns
    pairs = both.groupBy("xid_a", "xid_b").agg(F.count(F.lit(1)).alias("common_days"), corr.alias("corr"), moves.alias("moves"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("corr")))
    return pairs.where("common_days >= 2").select("xid_a", "xid_b", "common_days", F.when(F.col("moves") > flat, bounded).alias("correlation"))


def hourly_trade_profile(trades: DataFrame) -> DataFrame:
    t = _priced(trades)
    return t.groupBy(F.hour("timestamp_eastern").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trade_count"),
        F.sum(exact_notional()).cast(MONEY).alias("notional"),
    )


def symbol_rolling_notional(trades: DataFrame, days: int = 7) -> DataFrame:
    """Per symbol and trade date: that date's value and the trailing ``days`` calendar days' value."""
    daily = daily_symbol_notional(trades).withColumnRenamed("notional", "day_notional")
    w = Window.partitionBy("xid").orderBy(F.unix_date("trade_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "xid", "trade_date", "day_notional", F.sum("day_notional").over(w).cast(MONEY).alias("notional_7d")
    )


def symbol_cumulative_volume(trades: DataFrame) -> DataFrame:
    """Running quantity per symbol in (time, trade id) order, in two phases.

    Phase 1 sums each (symbol, minute) bucket and turns the bucket sums into an
    offset per bucket with a window over the small bucket table. Phase 2 runs
    the running sum inside each bucket and adds the offset.
    """
    t = trades.filter(F.col("quantity").isNotNull()).withColumn("_bucket", _minute())
    buckets = t.groupBy("xid", "_bucket").agg(F.sum(F.col("quantity").cast("bigint")).alias("_sum"))
    before = Window.partitionBy("xid").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = buckets.select(
        "xid", "_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy("xid", "_bucket").orderBy("timestamp_eastern", "trade_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = t.withColumn("_run", F.sum(F.col("quantity").cast("bigint")).over(inside))
    return running.join(offsets, ["xid", "_bucket"]).select(
        "trade_id", "xid", "timestamp_eastern", (F.col("_run") + F.col("_offset")).cast("bigint").alias("cumulative_quantity")
    )


def price_jumps(trades: DataFrame, threshold: str = "0.10") -> DataFrame:
    """Trades whose price moved more than ``threshold`` from the symbol's previous trade, in two phases.

    Inside each (symbol, minute) bucket the previous price comes from ``lag``; the
    first trade of a bucket takes the last price of the symbol's previous
    non-empty bucket, found on the small per-bucket table.
    """
    t = trades.filter(F.col("price").isNotNull()).withColumn("_bucket", _minute())
    order = F.struct(F.col("timestamp_eastern"), F.col("trade_id"))
    buckets = t.groupBy("xid", "_bucket").agg(F.max_by("price", order).alias("_last"))
    prev_bucket = Window.partitionBy("xid").orderBy("_bucket")
    carry = buckets.select("xid", "_bucket", F.lag("_last").over(prev_bucket).alias("_carry"))
    inside = Window.partitionBy("xid", "_bucket").orderBy("timestamp_eastern", "trade_id")
    with_prev = t.withColumn("_lag", F.lag("price").over(inside)).join(carry, ["xid", "_bucket"])
    prev = F.coalesce(F.col("_lag"), F.col("_carry"))
    return with_prev.select("trade_id", "xid", prev.alias("prev_price"), "price").filter(
        (F.col("prev_price") > 0)
        & (F.abs(F.col("price") - F.col("prev_price")) > F.col("prev_price") * F.lit(threshold).cast("decimal(4,2)"))
    )


def exact_median(df: DataFrame, keys: list[str], value: str, buckets: int = 100) -> DataFrame:
    """Exact median of ``value`` per ``keys`` (mean of the two middle values for an even count).

    Skew-safe: no group is ever held whole. Values are first counted per
    (group, value), which collapses repeats on the map side; a small quantile
    sketch per group then cuts each group's values into about ``buckets``
    ranges; cumulative counts over that small bucket table locate the two
    middle ranks; only the one or two ranges that hold them are ordered exactly.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    fractions = [i / buckets for i in range(1, buckets)]
    sketch = counts.groupBy(*keys).agg(
        F.percentile_approx(value, fractions, 10 * buckets).alias("_bounds"), F.sum("_c").alias("_n")
    )
    located = counts.join(sketch, keys).withColumn(
        "_b", F.size(F.filter("_bounds", lambda x: x < F.col(value)))
    )
    per_bucket = located.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"), F.first("_n").alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_start", F.coalesce(F.sum("_bc").over(before), F.lit(0)))
    # Middle ranks (1-based): equal for an odd count.
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    wanted = per_bucket.filter(
        ((k1 > F.col("_start")) & (k1 <= F.col("_start") + F.col("_bc")))
        | ((k2 > F.col("_start")) & (k2 <= F.col("_start") + F.col("_bc")))
    ).select(*keys, "_b", "_start", "_n")
    inside = located.join(wanted, [*keys, "_b"]).drop(located["_n"])
    upto = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = inside.withColumn("_hi", F.col("_start") + F.sum("_c").over(upto)).withColumn(
        "_lo", F.col("_hi") - F.col("_c") + 1
    )
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    hits = ranked.select(
        *keys,
        F.when((k1 >= F.col("_lo")) & (k1 <= F.col("_hi")), F.col(value)).alias("_v1"),
        F.when((k2 >= F.col("_lo")) & (k2 <= F.col("_hi")), F.col(value)).alias("_v2"),
    )
    agg = hits.groupBy(*keys).agg(F.max("_v1").alias("_v1"), F.max("_v2").alias("_v2"))
    return agg.select(*keys, ((F.col("_v1").cast("double") + F.col("_v2").cast("double")) / 2).alias("median"))


def large_trade_outliers(trades: DataFrame, factor: int = 20) -> DataFrame:
    """Trades whose notional exceeds ``factor`` times the exact median of the symbol's day."""
    t = _priced(trades).select(
        "trade_id", "xid", trade_date().alias("trade_date"), exact_notional().cast(MONEY).alias("notional")
    )
    medians = exact_median(t, ["xid", "trade_date"], "notional").withColumnRenamed("median", "day_median")
    return (
        t.join(medians, ["xid", "trade_date"])
        .filter((F.col("day_median") > 0) & (F.col("notional").cast("double") > F.lit(factor) * F.col("day_median")))
        .select("trade_id", "xid", "trade_date", "notional", "day_median")
    )


def trade_gaps(trades: DataFrame) -> DataFrame:
    """Longest gap in seconds between consecutive trades per symbol and trade date, in two phases.

    Inside each (symbol, minute) bucket the gaps come from ``lag``; between
    buckets, the gap runs from the last trade of the previous non-empty bucket
    of the same day to the first trade of the next, found on the small
    per-bucket table. A hot symbol-day is thus never sorted in one task.
    """
    t = trades.select("xid", trade_date().alias("trade_date"), "timestamp_eastern").withColumn(
        "_bucket", _minute()
    )
    inside = Window.partitionBy("xid", "trade_date", "_bucket").orderBy("timestamp_eastern")
    gaps = t.withColumn(
        "_gap", F.timestamp_diff("MICROSECOND", F.lag("timestamp_eastern").over(inside), F.col("timestamp_eastern"))
    )
    buckets = gaps.groupBy("xid", "trade_date", "_bucket").agg(
        F.max("_gap").alias("_inner"),
        F.min("timestamp_eastern").alias("_first"),
        F.max("timestamp_eastern").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    across = Window.partitionBy("xid", "trade_date").orderBy("_bucket")
    between = F.timestamp_diff("MICROSECOND", F.lag("_last").over(across), F.col("_first"))
    per_bucket = buckets.select("xid", "trade_date", "_n", F.greatest("_inner", between).alias("_gap"))
    return per_bucket.groupBy("xid", "trade_date").agg(
        (F.max("_gap") / F.lit(1_000_000.0)).alias("max_gap_seconds"), F.sum("_n").alias("_n")
    ).filter(F.col("_n") >= 2).drop("_n")


def symbol_activity_span(trades: DataFrame) -> DataFrame:
    return trades.groupBy("xid").agg(
        F.min("timestamp_eastern").alias("first_trade"),
        F.max("timestamp_eastern").alias("last_trade"),
        F.count_distinct(trade_date()).cast("bigint").alias("active_dates"),
        F.count(F.lit(1)).cast("bigint").alias("trade_count"),
    )


def approx_distinct_symbols(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct symbols per folder date (relative error ``rsd``)."""
    return rows.groupBy("yyyymmdd").agg(
        F.approx_count_distinct("xid", rsd).cast("double").alias("distinct_xid_estimate")
    )


def approx_order_value_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of order value per symbol (rank error 1/accuracy)."""
    t = trades.filter(F.col("order_value").isNotNull())
    q = F.percentile_approx("order_value", [0.5, 0.95], accuracy)
    g = t.groupBy("xid").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"), q.alias("_q"))
    return g.select(
        "xid", "row_count", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p95")
    )


def heavy_hitters(rows: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Symbols carrying at least ``min_share`` of a folder date's rows, with their share.

    Counts per (date, symbol) are pre-aggregated on the map side, so the result
    is exact at the cost of one small aggregation.
    """
    per = rows.groupBy("yyyymmdd", "xid").agg(F.count(F.lit(1)).alias("_n"))
    totals = per.groupBy("yyyymmdd").agg(F.sum("_n").alias("_total"))
    share = per.join(totals, "yyyymmdd").select(
        "yyyymmdd", "xid", (F.col("_n") / F.col("_total")).cast("double").alias("share_estimate")
    )
    return share.filter(F.col("share_estimate") >= min_share)


def stratified_sample(trades: DataFrame, fraction: float = 0.01, seed: int = 42,
                      stratum: str = "xid", key: str = "trade_id") -> DataFrame:
    """Reproducible sample of ``fraction`` of each stratum's rows, rounded, and one row at least.

    A row's draw is a hash of the seed and its key, so the sample does not depend
    on partitioning; the smallest draws are taken. Counts per range of draws tell
    which ranges are taken whole and which one in part, so only that one is
    ranked, never a whole stratum. Rows without a stratum form one of their own.
    """
    draw = F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    t = trades.withColumn("_u", draw).withColumn("_range", F.shiftright("_u", 51)).withColumn("_s", F.coalesce(stratum, F.lit("")))
    ranges = t.groupBy("_s", "_range").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_s")
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.greatest(F.lit(1), F.round(F.sum("_n").over(whole) * fraction))
    taken = ranges.select("_s", "_range", (wanted - before).alias("_take")).filter(F.col("_take") > 0)
    rank = F.row_number().over(Window.partitionBy("_s", "_range").orderBy("_u", key))
    ranked = t.join(taken, ["_s", "_range"]).withColumn("_rank", rank)
    return ranked.filter(F.col("_rank") <= F.col("_take")).select(*trades.columns)


def repeated_hour(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """True when a wall-clock time of ``zone`` occurs twice (the autumn overlap).

    The time resolves to one of its instants; exactly when it is ambiguous, the
    zone shows the same wall-clock time again one hour before or after that
    instant.
    """
    instant = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)

    def shifted(hours: int) -> Column:
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), F.timestamp_add("HOUR", F.lit(hours), instant))

    return F.coalesce((shifted(1) == ts) | (shifted(-1) == ts), F.lit(False))


def dst_repeated_hour_trades(trades: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    return trades.filter(repeated_hour(F.col("timestamp_eastern"), zone)).select(
        "trade_id", "xid", "timestamp_eastern"
    )


def daily_symbol_summary(trades: DataFrame) -> DataFrame:
    """Per folder date and symbol: trades, total quantity and total order value (nulls skipped)."""
    return trades.groupBy("yyyymmdd", "xid").agg(
        F.count(F.lit(1)).cast("bigint").alias("trade_count"),
        F.sum(F.col("quantity").cast("bigint")).cast("bigint").alias("total_quantity"),
        F.sum("order_value").cast(MONEY).alias("total_order_value"),
    )


def floor_impact_by_day(trades: DataFrame, floor: int = ORDER_VALUE_FLOOR) -> DataFrame:
    """How much the order-value floor overstates traded value, per folder date."""
    t = _priced(trades).withColumn("_n", exact_notional())
    g = t.groupBy("yyyymmdd").agg(
        F.count(F.lit(1)).cast("bigint").alias("trade_count"),
        F.count(F.when(F.col("_n") < floor, 1)).cast("bigint").alias("floored_count"),
        F.sum("_n").cast(MONEY).alias("notional"),
        F.sum("order_value").cast(MONEY).alias("order_value_total"),
    )
    return g.withColumn("overstatement", (F.col("order_value_total") - F.col("notional")).cast(MONEY))


def order_value_mismatches(trades: DataFrame, floor: int = ORDER_VALUE_FLOOR) -> DataFrame:
    """Rows whose stored order value is null or differs from the order-value rule."""
    expected = order_value(F.col("price"), F.col("quantity"), floor)
    return trades.select("trade_id", "order_value", expected.alias("expected_order_value")).filter(
        F.col("order_value").isNull() | (F.col("order_value") != F.col("expected_order_value"))
    )


def late_trade_report(rows: DataFrame) -> DataFrame:
    """Per folder date: rows, rows on another New York date, and the greatest days behind."""
    folder = F.to_date("yyyymmdd", "yyyyMMdd")
    behind = F.datediff(folder, trade_date())
    return rows.groupBy("yyyymmdd").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count(F.when(behind != 0, 1)).cast("bigint").alias("off_date_rows"),
        F.max(behind).cast("int").alias("max_days_behind"),
    )


def symbol_case_variants(rows: DataFrame) -> DataFrame:
    """Symbols written in several forms that differ only by case or surrounding white space."""
    norm = F.upper(F.regexp_replace("xid", r"(?U)^\s+|\s+$", ""))
    per = rows.groupBy(norm.alias("normalized_symbol"), "xid").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per.groupBy("normalized_symbol")
        .agg(F.count(F.lit(1)).cast("bigint").alias("variant_count"), F.sum("_n").cast("bigint").alias("row_count"))
        .filter(F.col("variant_count") >= 2)
    )


def partition_stats(rows: DataFrame) -> DataFrame:
    """Per lake partition: files with rows, rows and distinct trade ids (two small aggregations)."""
    per_file = rows.groupBy("yyyymmdd", "file_path").agg(F.count(F.lit(1)).alias("_n"))
    a = per_file.groupBy("yyyymmdd").agg(
        F.count(F.lit(1)).cast("bigint").alias("file_count"), F.sum("_n").cast("bigint").alias("row_count")
    )
    b = rows.select("yyyymmdd", "trade_id").distinct().groupBy("yyyymmdd").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_trade_ids")
    )
    return a.join(b, "yyyymmdd")


VERSION_COLUMNS = ["xid", "price", "quantity", "timestamp_eastern"]


def trade_versions(rows: DataFrame) -> DataFrame:
    """Per trade id: number of files and of distinct (xid, price, quantity, time) versions.

    Curated rows are unique per (file, trade id), so files are counted as rows;
    versions come from a pre-aggregation on the version columns.
    """
    per_version = rows.groupBy("trade_id", *VERSION_COLUMNS).agg(F.count(F.lit(1)).alias("_files"))
    return per_version.groupBy("trade_id").agg(
        F.sum("_files").cast("bigint").alias("file_count"), F.count(F.lit(1)).cast("bigint").alias("version_count")
    )


def duplicate_trade_ids_across_files(rows: DataFrame) -> DataFrame:
    return trade_versions(rows).filter(F.col("file_count") >= 2)


def correction_history(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """Every file's version of each corrected trade, with the file's landing time."""
    corrected = trade_versions(rows).filter(F.col("version_count") >= 2).select("trade_id")
    versions = rows.join(corrected, "trade_id", "left_semi")
    files = landed.select(F.col("object_key").alias("file_path"), "landed_at")
    return versions.join(files, "file_path", "left").select(
        "trade_id", "file_path", "landed_at", "xid", "price", "quantity"
    )
