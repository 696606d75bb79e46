"""Spark session settings and the shared work folder.

Every job in this package is a plain DataFrame plan; the settings below are the
ones the plans are tuned for:

* UTC session time zone, so that TIMESTAMP values print and cast the same way on
  every machine (the curation itself never depends on the session zone).
* Adaptive query execution with partition coalescing, runtime broadcast of small
  join sides (sized from real shuffle statistics, never guessed), and skew-join
  splitting, so one landing file or symbol holding a large share of the rows is
  cut into several tasks.
* Windows and aggregations cluster on all of their keys, never on a coarser
  partitioning left over from an earlier join.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Windows and aggregations shuffle on all their keys instead of reusing a
    # coarser partitioning (such as one file per partition), so one hot file or
    # symbol cannot pin a whole group-by to a single task.
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tradeyard", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Runtime SQL settings the plans depend on for skew safety, and for reading many
# small files: Spark would look up each named file in a task of its own. They change
# how Spark partitions work, never what a query returns, so the jobs apply them to
# whatever session they are given.
PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForDistribution": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def apply_plan_settings(spark: SparkSession) -> None:
    for key, value in PLAN_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def bound_batches(spark: SparkSession) -> None:
    """Let Python workers take text in batches of a few megabytes, unless the session sets a size of its own.

    Spark counts the rows of a batch; 10,000 long texts need many times the memory of as many short ones.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, "4m")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep durable state (checkpoints, staging
    tables, stream progress) write below this folder, which a cluster points at
    shared storage. A cluster session without the setting is refused rather
    than silently falling back to a machine-local folder; a single-machine
    session gets a fresh folder of its own.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        # A single-machine session has no shared storage to lose: use a fresh folder of its own.
        path = tempfile.mkdtemp(prefix="tradeyard-")
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to a JDBC driver or os."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return os.path.abspath(path) if not path.startswith("/") and "://" not in path else path
