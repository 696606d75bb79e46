"""Where table rows came from, and how reported figures changed since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeyard.schemas import PROCESSED_COLUMNS


def trace_to_lines(table: DataFrame, rows: DataFrame) -> DataFrame:
    """For each row of ``table`` the curated ``rows`` that equal it in every column.

    Returns ``trade_id``, ``file_count`` (0 for rows that no file explains), and the
    file that sorts last with its line. Copies of a row are counted before the join,
    so a row resent in many files meets its table row once. A null equals nothing.
    """
    sources = rows.groupBy(*PROCESSED_COLUMNS).agg(
        F.count(F.lit(1)).alias("files"), F.max(F.struct("file_path", "line_no")).alias("source")
    )
    return table.join(sources, PROCESSED_COLUMNS, "left").select(
        "trade_id", F.coalesce("files", F.lit(0)).cast("bigint").alias("file_count"), "source.file_path", "source.line_no"
    )


def restated_totals(rows: DataFrame, files: DataFrame, days: int = 2) -> DataFrame:
    """Trades and order value per folder date and symbol, as first reported and as they stand now.

    The first report of a date sees the files that landed before the start (UTC) of the
    day ``days`` after it. Of the files seen, the one that sorts last gives a trade its
    row. A row is therefore in the first report of its own date if its file was seen and
    every file that sorts after it and holds the trade was not: one ordered window over
    the trade's rows answers this for all dates at once.
    """
    landed = files.select(F.col("object_key").alias("file_path"), F.unix_micros("landed_at").alias("landed"))
    later_files = Window.partitionBy("trade_id").orderBy(F.desc("file_path")).rowsBetween(Window.unboundedPreceding, -1)
    cutoff = F.unix_date(F.to_date("yyyymmdd", "yyyyMMdd")).cast("bigint") + days
    placed = (
        rows.select("file_path", "trade_id", "xid", "order_value", "yyyymmdd")
        .join(landed, "file_path")
        .withColumn("superseded", F.min("landed").over(later_files))
        .withColumn("cutoff", cutoff * 86_400_000_000)
    )
    first = (F.col("landed") < F.col("cutoff")) & (F.col("superseded").isNull() | (F.col("superseded") >= F.col("cutoff")))
    current = F.col("superseded").isNull()
    value = lambda held: F.coalesce(F.sum(F.when(held, F.col("order_value"))), F.lit(0)).cast("decimal(38,4)")
    return placed.where(first | current).groupBy("yyyymmdd", "xid").agg(
        F.count_if(first).alias("first_trade_count"),
        value(first).alias("first_order_value"),
        F.count_if(current).alias("current_trade_count"),
        value(current).alias("current_order_value"),
    )
