"""Staging tables: write an intermediate result once and read it back.

A DataFrame referenced by several branches of one plan (an upsert reads its
update rows for the key anti-join and for the union) is otherwise recomputed by
each branch. Writing it as Parquet below the shared folder named by
``spark.checkpoint.dir`` computes it once, cuts the lineage (a lost executor
then re-reads the table instead of recomputing the curation), and gives the
optimizer exact sizes for its join choices.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame

from tradeyard.session import new_work_dir

_steps: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return it read back."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    steps = _steps.get()
    if steps is not None:
        steps.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged_result(make: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """Stage the result of ``make`` and remove the tables that were staged on the way to it."""
    steps: list[str] = []
    outer = _steps.set(steps)
    try:
        result = make()
    finally:
        _steps.reset(outer)
    result = staged(result, purpose)
    sc = result.sparkSession.sparkContext
    for step in steps:
        path = sc._jvm.org.apache.hadoop.fs.Path(step)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
    return result
