"""Catalog registration of the raw and processed zones.

Registering a folder as an external table makes it queryable by name with
Spark SQL. Partitions are discovered with ``recoverPartitions``; without it a
partitioned external table reads as empty.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.schemas import AUDIT_SCHEMA, LEDGER_SCHEMA, PROCESSED_SCHEMA
from tradeyard.sinks.store import TableStore
from tradeyard.sources.files import escape_glob, qualified, real_path

PROCESSED_DDL_COLUMNS = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in PROCESSED_SCHEMA.fields
)


def table_columns(spark: SparkSession, table: str) -> DataFrame:
    """One row per column in table order: ordinal, name, Spark SQL type, partition flag."""
    cols = spark.catalog.listColumns(table)
    rows = [(i + 1, c.name, c.dataType, bool(c.isPartition)) for i, c in enumerate(cols)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string, is_partition boolean")


def register_processed(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Register the processed lake at ``path`` as an external table partitioned by ``yyyymmdd``.

    The schema is declared, so ``yyyymmdd`` stays a string (inference would
    make it an integer and drop leading zeros). Returns the table's columns.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({PROCESSED_DDL_COLUMNS}) USING parquet "
        f"PARTITIONED BY (yyyymmdd) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(table)
    return table_columns(spark, table)


def _layout(folder: str) -> str:
    """The kind of a folder: partition names without their values, other names without numbers."""
    return "/".join(f"{part.split('=', 1)[0]}=" if "=" in part else re.sub(r"\d+", "#", part) for part in folder.split("/"))


def infer_raw_schema(spark: SparkSession, table: str, path: str, files: str = "*.csv", sampling_ratio: float = 1.0) -> DataFrame:
    """Crawl all CSV files below ``path``: infer columns and types and register views.

    Files with the same folder layout and the same header share one view. The one with
    most files is named ``table``, the others ``table_2``, ``table_3`` and so on. Types
    are inferred from the values. ``name=value`` folders give partition columns of that
    name; where other folder names hold numbers, the partition column ``folder`` has the
    file's folder below ``path``. Partition values are strings. Returns the columns
    of all views. Files without a header line have no columns and are left out.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", files).text(path)
    lines = lines.select(real_path().alias("file"), F.col("_metadata.file_block_start").alias("start"), "value", F.monotonically_increasing_id().alias("place"))
    headers = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "place").alias("header")).where("trim(header) <> ''")
    root = qualified(spark, path)
    groups: dict[tuple[str, str], list[str]] = {}
    for r in headers.sort("file").collect():
        folder = r.file[len(root) + 1 :].rpartition("/")[0]
        groups.setdefault((_layout(folder), r.header), []).append(r.file)
    rows = []
    for number, ((layout, _), names) in enumerate(sorted(groups.items(), key=lambda g: (-len(g[1]), g[0])), 1):
        name = table if number == 1 else f"{table}_{number}"
        paths = [escape_glob(n) for n in names]
        options = {"header": True, "samplingRatio": sampling_ratio, "recursiveFileLookup": True}
        df = spark.read.options(inferSchema=True, **options).csv(paths)
        df = spark.read.options(**options).schema(df.schema).csv(paths)
        folder = F.regexp_extract(F.substring(real_path(), len(root) + 2, 1 << 30), "^(.*)/", 1)
        parts = {}
        for place, part in enumerate(layout.split("/")):
            if part.endswith("="):
                parts[part[:-1]] = F.substring_index(F.split(folder, "/")[place], "=", -1)
        if "#" in layout:
            parts["folder"] = folder
        df = df.select(*[df[f"`{c}`"] for c in df.columns if c not in parts], *[column.alias(c) for c, column in parts.items()])
        df.createOrReplaceTempView(name)
        rows += [(name, i + 1, f.name, f.dataType.simpleString(), f.name in parts) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, ordinal int, column_name string, data_type string, is_partition boolean")


TABLES = {
    "trades": PROCESSED_SCHEMA,
    "staging_trades": PROCESSED_SCHEMA,
    "etl_control": LEDGER_SCHEMA,
    "load_audit": AUDIT_SCHEMA,
}


def create_tables(spark: SparkSession, database: str, location: str) -> TableStore:
    """Create the serving, staging, ledger and audit tables, open to SQL in ``database``.

    Tables that exist below ``location`` are kept as they are. Loads that are given the
    returned store write to these tables, and every load shows under the same names.
    There is no primary key; the rule of ``trades`` (one row per ``trade_id``) is checked
    by :func:`tradeyard.operators.merge.key_violations` and kept by the loaders.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    store = TableStore(spark, location, database)
    for name, schema in TABLES.items():
        store.seed(name, spark.createDataFrame([], schema))
    return store


def count_rows(spark: SparkSession, table: str) -> int:
    return spark.table(table).agg(F.count(F.lit(1))).first()[0]
