import math
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from tradeyard.operators import analytics as an
from tradeyard.plans.zone import LandingZone


def zone(spark):
    return LandingZone(spark, data_dir("sf0.01"))


def test_approx_quantiles_within_rank_error(spark):
    z = zone(spark)
    got = {r.xid: r for r in an.approx_order_value_quantiles(z.rebuilt).collect()}
    values = defaultdict(list)
    for r in z.rebuilt.filter(F.col("order_value").isNotNull()).select("xid", "order_value").collect():
        values[r.xid].append(float(r.order_value))
    for xid, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[xid].row_count == n
        for q, est in ((0.5, got[xid].p50), (0.95, got[xid].p95)):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_distinct_estimates_and_heavy_hitters(spark):
    rows = zone(spark).curation.rows
    exact = {r.yyyymmdd: r.n for r in rows.groupBy("yyyymmdd").agg(F.count_distinct("xid").alias("n")).collect()}
    for r in an.approx_distinct_symbols(rows).collect():
        assert abs(r.distinct_xid_estimate - exact[r.yyyymmdd]) <= 0.05 * exact[r.yyyymmdd]
    counts = rows.groupBy("yyyymmdd", "xid").count()
    totals = rows.groupBy("yyyymmdd").agg(F.count("*").alias("t"))
    share = {(r.yyyymmdd, r.xid): r["count"] / r.t for r in counts.join(totals, "yyyymmdd").collect()}
    hits = {(r.yyyymmdd, r.xid): r.share_estimate for r in an.heavy_hitters(rows).collect()}
    assert {k for k, s in share.items() if s >= 0.05} <= set(hits)
    assert all(share[k] >= 0.04 and abs(v - share[k]) <= 0.01 for k, v in hits.items())


def test_stratified_sample_is_reproducible_and_covers_every_symbol(spark):
    serving = zone(spark).rebuilt
    a = an.stratified_sample(serving)
    b = an.stratified_sample(serving.repartition(3))
    assert sorted(r.trade_id for r in a.collect()) == sorted(r.trade_id for r in b.collect())
    n = {r.xid: r["count"] for r in serving.groupBy("xid").count().collect()}
    k = {r.xid: r["count"] for r in a.groupBy("xid").count().collect()}
    assert set(k) == set(n)
    assert all(abs(k[x] - 0.01 * n[x]) <= 1 for x in n)
    assert a.count() == a.select("trade_id").distinct().count()


def test_two_phase_windows_equal_plain_windows(spark):
    serving = zone(spark).rebuilt
    w = Window.partitionBy("xid").orderBy("timestamp_eastern", "trade_id")
    plain = serving.filter(F.col("quantity").isNotNull()).select(
        "trade_id", "xid", "timestamp_eastern",
        F.sum(F.col("quantity").cast("bigint")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"),
    )
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, an.symbol_cumulative_volume(serving).collect()))
    lagged = serving.filter(F.col("price").isNotNull()).select("trade_id", "xid", F.lag("price").over(w).alias("pp"), "price")
    jumps = lagged.filter((F.col("pp") > 0) & (F.abs(F.col("price") - F.col("pp")) > F.col("pp") * 0.1))
    assert sorted(map(tuple, jumps.collect())) == sorted(map(tuple, an.price_jumps(serving).collect()))


def test_repeated_autumn_hour(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.datetime(2025, 11, 2, 1, 0),), (dt.datetime(2025, 11, 2, 1, 59, 59),), (dt.datetime(2025, 11, 2, 2, 0),),
         (dt.datetime(2025, 11, 2, 0, 59),), (dt.datetime(2026, 11, 1, 1, 30),), (dt.datetime(2026, 3, 8, 3, 30),)],
        "t timestamp_ntz",
    )
    flagged = [r.t for r in df.filter(an.repeated_hour(F.col("t"))).collect()]
    assert sorted(flagged) == [dt.datetime(2025, 11, 2, 1, 0), dt.datetime(2025, 11, 2, 1, 59, 59), dt.datetime(2026, 11, 1, 1, 30)]


def test_exact_median_equals_the_sorting_median(spark):
    serving = zone(spark).rebuilt
    t = serving.filter(F.col("price").isNotNull() & F.col("quantity").isNotNull()).select(
        "xid", F.to_date("timestamp_eastern").alias("d"), (F.col("price") * F.col("quantity")).cast("decimal(38,4)").alias("v")
    )
    got = {(r.xid, r.d): r.median for r in an.exact_median(t, ["xid", "d"], "v", buckets=4).collect()}
    exp = {(r.xid, r.d): float(r.m) for r in t.groupBy("xid", "d").agg(F.median("v").alias("m")).collect()}
    assert got.keys() == exp.keys()
    assert all(abs(got[k] - exp[k]) <= 1e-6 * max(1.0, abs(exp[k])) for k in exp)
    # A hot group with repeats, odd and even counts (made-up values).
    rows = [("A", i % 7) for i in range(1001)] + [("B", v) for v in [5, 1, 3, 9]] + [("C", 4)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.median for r in an.exact_median(df, ["g"], "v", buckets=3).collect()}
    assert got == {"A": 3.0, "B": 4.0, "C": 4.0}
