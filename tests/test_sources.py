import json
import os


def test_crawl_infers_columns_types_and_partitions(spark, scratch):
    from tradeyard.sources.catalog import infer_raw_schema

    for day, rows in {"20260401": ["1,AAA,10.5,3,2026-04-01T15:00:00Z"], "20260402": ["2,BBB,11.25,4,2026-04-02T15:00:00Z"]}.items():
        path = os.path.join(scratch, f"yyyymmdd={day}/a.csv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as f:
            f.write("trade_id,symbol,price,quantity,timestamp\n" + "\n".join(rows) + "\n")
    os.makedirs(os.path.join(scratch, "misc"), exist_ok=True)
    with open(os.path.join(scratch, "misc/notes.csv"), "w") as f:
        f.write("free text\n")
    cols = {r.column_name: (r.data_type, r.is_partition) for r in infer_raw_schema(spark, "crawl_under_test", scratch).collect()}
    assert cols["trade_id"] == ("int", False) and cols["price"] == ("double", False)
    assert cols["timestamp"][0] == "timestamp" and cols["yyyymmdd"][1] is True
    assert spark.table("crawl_under_test").count() == 2


def test_crawl_covers_all_folders_and_headers(spark, scratch):
    from tradeyard.sources.catalog import infer_raw_schema

    files = {
        "yyyymmdd=20260401/a.csv": "trade_id,price,quantity\n1,10.5,3\n",
        "yyyymmdd=20260402/a.csv": "trade_id,price,quantity\n2,11.5,4\n",
        "yyyymmdd=20260402/b.csv": "trade_id,quantity,price\n3,5,12.5\n",
        "20260403/a b.csv": "trade_id,price,quantity\n4,13.5,6\n",
        "misc/deep/a+b.csv": "trade_id,price,quantity\n5,14.5,7\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as f:
            f.write(text)
    columns = infer_raw_schema(spark, "whole_crawl", scratch).collect()
    assert {(r.data_type, r.is_partition) for r in columns if r.column_name == "price"} == {("double", False)}
    assert {(r.column_name, r.data_type) for r in columns if r.is_partition} == {("yyyymmdd", "string"), ("folder", "string")}
    rows = [r for name in {r.table_name for r in columns} for r in spark.table(name).collect()]
    assert sorted((r.trade_id, r.price, r.quantity) for r in rows) == [(k, 9.5 + k, 2 + k) for k in range(1, 6)]
    assert sorted(r.yyyymmdd for r in rows if "yyyymmdd" in r) == ["20260401", "20260402", "20260402"]
    assert [r.folder for r in rows if "folder" in r] == ["20260403"]


def test_adhoc_views_answer_like_the_dataframes(spark):
    from pyspark.sql import functions as F

    from conftest import data_dir
    from tradeyard.plans.serving_sql import adhoc_sql_queries
    from tradeyard.plans.zone import LandingZone

    root = data_dir("sf0.001")
    got = {r.xid: (r.lake_rows, r.serving_rows) for r in adhoc_sql_queries(spark, root).collect()}
    z = LandingZone(spark, root)
    lake = {r.xid: r.n for r in z.curation.processed.groupBy("xid").agg(F.count("*").alias("n")).collect()}
    serving = {r.xid: r.n for r in z.trades_current.groupBy("xid").agg(F.count("*").alias("n")).collect()}
    assert got == {x: (lake.get(x, 0), serving.get(x, 0)) for x in set(lake) | set(serving)}
