"""Readers of the landing zone's tables.

A landing zone is described by one folder holding Parquet tables named after
their content: ``raw_lines`` (text of landed CSV objects), ``landed_files``
(bucket inventory), ``object_events`` (object notifications), ``load_ledger``
(files already loaded) and ``trades_current`` (the keyed serving table).
Only the columns a plan selects are read: Parquet scans prune columns and take
pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_lines").select("file_path", "line_no", "line")


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_files").select("object_key", "size_bytes", "landed_at", "etag")


def object_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "object_events").select(
        "event_id", "event_time", "source", "detail_type", "detail"
    )


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_ledger").select("file_name", "load_time")


def trades_current(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trades_current").select(
        "trade_id", "xid", "price", "quantity", "timestamp_eastern", "order_value", "yyyymmdd"
    )


def load_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_runs").select("run_id", "started_at", "load_type")
