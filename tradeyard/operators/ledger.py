"""File inventory and ledger operations of the loaders.

A file is identified by its object key. The ledger records keys already loaded
with their first load time; pending files are trade files that the ledger does
not record (an anti-join, so the ledger never has to fit on one machine).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeyard.functions.columns import trade_file_date


def is_trade_file_key(key: Column) -> Column:
    """``raw/yyyymmdd=D/NAME`` ending ``.csv`` (case-sensitive) with D a real date."""
    return F.coalesce(trade_file_date(key).isNotNull() & key.endswith(".csv"), F.lit(False))


def trade_files(landed: DataFrame) -> DataFrame:
    """Landed objects that are trade files, zero-byte ones included."""
    return landed.filter(is_trade_file_key(F.col("object_key")))


def objects_under(landed: DataFrame, prefix: str = "raw/", suffix: str = ".csv") -> DataFrame:
    """Inventory of objects whose key starts with ``prefix`` and ends with ``suffix``, without limit."""
    key = F.col("object_key")
    return landed.filter(key.startswith(prefix) & key.endswith(suffix)).select(
        "object_key", "size_bytes", "landed_at"
    )


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose key equals no ledger file name (exact comparison)."""
    return files.join(
        ledger.select(F.col("file_name").alias("object_key")), "object_key", "left_anti"
    )


def record_loaded(ledger: DataFrame, loaded_keys: DataFrame, load_time: Column | None = None) -> DataFrame:
    """New ledger rows for loaded keys not yet recorded; earlier load times are kept."""
    now = load_time if load_time is not None else F.current_timestamp()
    new = (
        loaded_keys.select(F.col("file_path").alias("file_name"))
        .distinct()
        .join(ledger.select("file_name"), "file_name", "left_anti")
    )
    return new.select("file_name", now.alias("load_time"))


def load_summary(files_selected: DataFrame, load_type: str, status: str = "SUCCESS") -> DataFrame:
    """One row: status, load type as given and number of files the run selected."""
    return files_selected.agg(F.count(F.lit(1)).cast("bigint").alias("files_processed")).select(
        F.lit(status).alias("status"), F.lit(load_type).alias("load_type"), "files_processed"
    )
