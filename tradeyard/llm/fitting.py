"""Fitting small models on bounded samples inside one executor task.

The sample is chosen by key only, so no text moves until its size is known to
be bounded; the fitted model, a few megabytes of arrays, comes back to the
driver and is broadcast to the tasks that score every row.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tradeyard.session import bound_batches


def bounded_sample(keys: DataFrame, group: str, limit: int) -> DataFrame:
    """At most ``limit`` rows of ``keys`` (columns ``doc_id`` and ``group``) for each
    value of ``group``, chosen by a hash of the key: the same rows in every run.
    Each task keeps only its own first ``limit`` rows before the shuffle."""
    order = Window.partitionBy(group).orderBy(F.xxhash64("doc_id"), "doc_id")
    return keys.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= limit).drop("_rank")


def fit_in_task(sample: DataFrame, fit: Callable[[pa.Table], object]) -> Broadcast:
    """Run ``fit`` over the whole (bounded) sample in one task and broadcast its result.
    Rows arrive in the order of ``doc_id``, so that a repeated run fits the same model."""
    bound_batches(sample.sparkSession)
    schema = sample.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        table = pa.Table.from_batches(batches, None if batches else to_arrow_schema(schema))
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(fit(table))], pa.binary())})

    row = sample.repartition(1).sortWithinPartitions("doc_id").mapInArrow(run, "model binary").first()
    model = pickle.loads(row.model) if row else fit(pa.Table.from_batches([], to_arrow_schema(schema)))
    return sample.sparkSession.sparkContext.broadcast(model)

