"""How the serving table came to be what it is: earlier versions, load audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeyard.operators.audit import restated_totals, trace_to_lines
from tradeyard.operators.history import Schedule, run_changes, table_versions
from tradeyard.plans.zone import LandingZone
from tradeyard.sources import tables


def _versions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    z = LandingZone(spark, root)
    runs = tables.load_runs(spark, root)
    return table_versions(z.trades_current, z.landed_rows, z.trade_files, z.load_ledger, Schedule(runs)), runs


def serving_table_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version that each row of the serving table had through all load runs, with the runs that began and ended it."""
    return _versions(spark, root)[0].drop("replaced")


def load_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Per load run, the serving-table rows it inserted, replaced, removed and left unchanged."""
    return run_changes(*_versions(spark, root))


def trace_serving_rows_to_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per row of the serving table, how many files explain it, and the file and line it came from."""
    z = LandingZone(spark, root)
    return trace_to_lines(z.trades_current, z.curation.rows)


def restated_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every daily symbol total as first reported and as late files and corrections left it."""
    z = LandingZone(spark, root)
    return restated_totals(z.landed_rows, z.trade_files)
