"""A landing zone's tables and the derived DataFrames most jobs start from.

``LandingZone(spark, root)`` reads the zone's Parquet tables from ``root`` and
builds, lazily and once per instance, the curation of every landed file and the
serving table a full rebuild would produce. Each named job in
:mod:`tradeyard.plans` is a function ``(spark, root) -> DataFrame`` over it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.operators.curate import Curation
from tradeyard.operators.ledger import trade_files
from tradeyard.schemas import PROCESSED_COLUMNS
from tradeyard.session import apply_plan_settings
from tradeyard.sources import tables


def latest_of(curation: Curation) -> DataFrame:
    """Curated rows reduced to the file whose key sorts last per trade id, in one window."""
    return curation.latest_per_trade([F.col("file_path").desc()])


class LandingZone:
    def __init__(self, spark: SparkSession, root: str):
        apply_plan_settings(spark)
        self.spark = spark
        self.root = root

    @cached_property
    def raw_lines(self) -> DataFrame:
        return tables.raw_lines(self.spark, self.root)

    @cached_property
    def landed_files(self) -> DataFrame:
        return tables.landed_files(self.spark, self.root)

    @cached_property
    def object_events(self) -> DataFrame:
        return tables.object_events(self.spark, self.root)

    @cached_property
    def load_ledger(self) -> DataFrame:
        return tables.load_ledger(self.spark, self.root)

    @cached_property
    def trades_current(self) -> DataFrame:
        return tables.trades_current(self.spark, self.root)

    @cached_property
    def curation(self) -> Curation:
        """Curation of every file in the raw zone."""
        return Curation(self.raw_lines)

    @cached_property
    def trade_files(self) -> DataFrame:
        """Landed objects that are trade files (raw/yyyymmdd=D/NAME.csv, D a real date)."""
        return trade_files(self.landed_files)

    def curation_of(self, keys: DataFrame) -> Curation:
        """Curation restricted to the files whose key is in ``keys.object_key``."""
        return Curation(self.raw_lines, only_files=keys.select(F.col("object_key").alias("file_path")))

    @cached_property
    def landed_rows(self) -> DataFrame:
        """Curated rows (with file_path) of every landed trade file."""
        return self.curation_of(self.trade_files).rows

    @cached_property
    def rebuilt(self) -> DataFrame:
        """The serving table as a full rebuild from every landed trade file gives it."""
        return latest_of(self.curation_of(self.trade_files)).select(*PROCESSED_COLUMNS)
