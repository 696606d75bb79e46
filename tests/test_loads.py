import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import lines_df
from tradeyard.plans import loads
from tradeyard.schemas import LEDGER_SCHEMA, PROCESSED_SCHEMA
from tradeyard.sources.catalog import create_tables

HEADER = "trade_id,symbol,price,quantity,timestamp"


def trade_file(rows):
    return [HEADER] + [f"{t},S,{p},1,2026-04-01T15:00:00Z" for t, p in rows]


def landed(spark, keys):
    now = dt.datetime(2026, 4, 5)
    return spark.createDataFrame(
        [(k, 10, now, "e") for k in keys], "object_key string, size_bytes bigint, landed_at timestamp, etag string"
    )


def prices(store):
    return sorted((r.trade_id, float(r.price)) for r in store.read(loads.SERVING, PROCESSED_SCHEMA).collect())


def ledger_names(store):
    return sorted(r.file_name for r in store.read(loads.LEDGER, LEDGER_SCHEMA).collect())


def _table(spark, rows):
    data = [(t, "S", None if p is None else Decimal(p), 1, dt.datetime(2026, 4, 1, 11), None, "20260401") for t, p in rows]
    df = spark.createDataFrame(data, PROCESSED_SCHEMA)
    return df.withColumn("order_value", F.lit(Decimal("10000")).cast("decimal(29,4)"))


def test_a_failed_load_leaves_the_tables_in_sql(spark, scratch, monkeypatch):
    store = create_tables(spark, "loads_under_test", scratch)
    other = spark.newSession()
    read = lambda name: other.table(f"loads_under_test.{name}").count()
    files = {"raw/yyyymmdd=20260401/a.csv": trade_file([(1, 10), (2, 20)])}
    loads.load_files(spark, lines_df(spark, files), landed(spark, list(files)), store)
    assert (read("trades"), read("etl_control")) == (2, 1)
    files["raw/yyyymmdd=20260402/b.csv"] = trade_file([(3, 30)])
    broken = lines_df(spark, files).withColumn("line", F.when(F.col("line").startswith("3,"), F.raise_error(F.lit("lost"))).otherwise(F.col("line")))
    with pytest.raises(Exception, match="lost"):
        loads.load_files(spark, broken, landed(spark, list(files)), store)
    assert (read("trades"), read("etl_control")) == (2, 1)
    loads.load_files(spark, lines_df(spark, files), landed(spark, list(files)), store)
    assert (read("trades"), read("etl_control")) == (3, 2)
