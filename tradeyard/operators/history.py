"""Every state that load runs gave a keyed table, as intervals instead of copies.

A run can only change a trade's row at a few points: where an incremental run loads one of
its files, at the first run over all files that sees a new one, at the next such run after
an incremental load (which may have put back an older file's row), and, for a row that
came from no file, at the first full refresh. Only these points are built and put in
order, so the work follows the number of loaded rows and not the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeyard.schemas import PROCESSED_COLUMNS

FULL, STAGED = "FULL", "STAGED"  # run types that take all files; any other takes those not yet loaded
VALUES = [c for c in PROCESSED_COLUMNS if c != "trade_id"]
RUN = "struct<place: int, run_id: bigint>"


class Schedule:
    """Load runs in the order in which they ran: by start, then by number.

    The runs pass through the driver; there is one row for each load, not for each file.
    """

    def __init__(self, runs: DataFrame):
        self.spark: SparkSession = runs.sparkSession
        found = runs.select(F.unix_micros("started_at"), "run_id", "load_type").collect()
        self.runs: list[tuple[int, int, str]] = sorted(map(tuple, found))

    def _next(self, place: int | None, wanted) -> int | None:
        """The first run from ``place`` on with a wanted type."""
        if place is None:
            return None
        return next((k for k in range(place, len(self.runs)) if wanted(self.runs[k][2])), None)

    def _run(self, place: int | None) -> tuple[int, int] | None:
        return None if place is None else (place + 1, self.runs[place][1])

    @property
    def first_refresh(self) -> tuple[int, int] | None:
        return self._run(self._next(0, lambda kind: kind == FULL))

    def arrivals(self) -> DataFrame:
        """For files landed from ``low`` until before ``high``: the run that ``took`` them as new
        files, the first over ``all`` files that saw them, and the next of those ``after`` they were taken."""
        rows, low = [], -(1 << 63)
        for place, (start, _, _) in enumerate(self.runs):
            if start == low:
                continue  # seen by the run before, which started at the same time
            taken = self._next(place, lambda kind: kind != STAGED)
            if taken is not None and self.runs[taken][2] == FULL:
                taken = None
            every = lambda kind: kind in (FULL, STAGED)
            rows.append((low, start, self._run(taken), self._run(self._next(place, every)), self._run(self._next(taken, every))))
            low = start
        return self.spark.createDataFrame(rows, f"low bigint, high bigint, took {RUN}, every {RUN}, after {RUN}")


TASK_TEXT = 16 << 20  # bytes of landed text whose versions one task puts in order; in memory they take about ten times as much


def _spread(changes: DataFrame, files: DataFrame) -> DataFrame:
    """``changes`` by trade, over more tasks than the session would use if the landed files are large."""
    tasks = (files.agg(F.sum("size_bytes")).first()[0] or 0) // TASK_TEXT
    usual = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return changes.repartition(tasks, "trade_id") if tasks > usual else changes


def table_versions(current: DataFrame, rows: DataFrame, files: DataFrame, ledger: DataFrame, schedule: Schedule) -> DataFrame:
    """All versions of the rows of a table that starts as ``current`` and lives through the runs of ``schedule``.

    ``rows`` are curated rows with ``file_path``, ``files`` the landed trade files
    (``object_key``, ``size_bytes``, ``landed_at``) and ``ledger`` the files loaded before the first run.
    Returns the table's columns, ``version`` (from 1 per trade), ``from_run`` (null for
    rows of ``current``), ``to_run`` (null if still there) and ``replaced`` (whether the
    version took the place of another).
    """
    loaded = ledger.select(F.col("file_name").alias("object_key"), F.lit(True).alias("loaded"))
    # both sides are small: one row per file and one per run
    seen = files.join(schedule.arrivals(), F.unix_micros("landed_at").between(F.col("low"), F.col("high") - 1))
    seen = seen.join(loaded, "object_key", "left").select(
        F.col("object_key").alias("file_path"), "every", *[F.when(F.col("loaded").isNull(), F.col(c)).alias(c) for c in ("took", "after")]
    )
    row = F.struct("file_path", *VALUES)
    point = lambda run, taken, known: F.struct(run.cast(RUN).alias("run"), taken.alias("taken"), known.alias("known"))
    none = F.when(F.lit(False), row)
    points = F.array(point(F.col("took"), row, none), point(F.col("every"), none, row), point(F.col("after"), none, none))
    loads = rows.join(seen, "file_path").select("trade_id", F.explode(F.filter(points, lambda p: p.run.isNotNull())).alias("p"))
    start = F.struct(F.lit(0).alias("place"), F.lit(None).cast("bigint").alias("run_id"))
    refresh = schedule.first_refresh
    refresh = F.struct(*map(F.lit, refresh)) if refresh else F.lit(None)
    own = F.struct(F.lit(None).cast("string").alias("file_path"), *VALUES)
    kept = current.select("trade_id", F.explode(F.filter(F.array(point(start, own, F.when(F.lit(False), own)), point(refresh, *[F.when(F.lit(False), own)] * 2)), lambda p: p.run.isNotNull())).alias("p"))
    # One shuffle and one sort serve all steps: the rows of a run are peers in this order.
    changes = _spread(loads.union(kept).select("trade_id", "p.*"), files)
    order = Window.partitionBy("trade_id").orderBy("run")
    taken = F.max("taken").over(order.rangeBetween(Window.currentRow, Window.currentRow))
    last_file = F.max("known").over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    states = changes.select("trade_id", "run", F.coalesce(taken, last_file).alias("row"), F.lag("run").over(order).alias("peer"))
    states = states.where(~F.col("run").eqNullSafe(F.col("peer")))
    states = states.select("trade_id", "run", F.when(F.col("row").isNotNull(), F.struct(*[f"row.{c}" for c in VALUES])).alias("row"))
    states = states.withColumn("before", F.lag("row").over(order)).where(~F.col("row").eqNullSafe(F.col("before")))
    versions = states.select(
        "trade_id", "row", F.count("row").over(order).cast("int").alias("version"), F.col("run.run_id").alias("from_run"),
        F.lead("run").over(order)["run_id"].alias("to_run"), F.col("before").isNotNull().alias("replaced"),
    )
    return versions.where("row is not null").select("trade_id", "row.*", "version", "from_run", "to_run", "replaced")


def table_after(versions: DataFrame, schedule: Schedule, run_id: int | None) -> DataFrame:
    """The table as ``run_id`` left it, or as it was before the first run."""
    ended = [run for _, run, _ in schedule.runs]
    ended = ended[: ended.index(run_id) + 1] if run_id is not None else []
    started = F.col("from_run").isNull() | F.col("from_run").isin(ended)
    return versions.where(started & (F.col("to_run").isNull() | ~F.col("to_run").isin(ended))).select(*PROCESSED_COLUMNS)


def run_changes(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: rows inserted, replaced, removed and left unchanged."""
    begun = F.struct(F.col("from_run").alias("run_id"), F.when(F.col("replaced"), 0).otherwise(1).alias("inserted"), F.col("replaced").cast("int").alias("replaced"), F.lit(0).alias("ended"))
    ended = F.struct(F.col("to_run").alias("run_id"), F.lit(0).alias("inserted"), F.lit(0).alias("replaced"), F.lit(1).alias("ended"))
    # a version that never ended has no run to count under, those of the first table do: theirs is null
    counted = versions.select(F.explode(F.when(F.col("to_run").isNull(), F.array(begun)).otherwise(F.array(begun, ended))).alias("c"))
    counted = counted.groupBy("c.run_id").agg(*[F.sum(f"c.{c}").alias(c) for c in ("inserted", "replaced", "ended")])
    none = runs.limit(1).select(*[F.lit(None).cast(runs.schema[c].dataType).alias(c) for c in ("run_id", "load_type", "started_at")])
    per_run = runs.select("run_id", "load_type", "started_at").union(none).alias("r").join(counted.alias("c"), F.col("r.run_id").eqNullSafe(F.col("c.run_id")), "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    per_run = per_run.select("r.run_id", "load_type", "started_at", zero("inserted").alias("inserted"), zero("replaced").alias("replaced"), (zero("ended") - zero("replaced")).alias("removed"))
    before = Window.orderBy(F.col("started_at").asc_nulls_first(), "run_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per run
    size = F.coalesce(F.sum(F.col("inserted") - F.col("removed")).over(before), F.lit(0))
    counts = per_run.withColumn("unchanged", size - F.col("replaced") - F.col("removed")).where("run_id is not null")
    return counts.select("run_id", "load_type", *[F.col(c).cast("bigint").alias(f"rows_{c}") for c in ("inserted", "replaced", "removed", "unchanged")])
