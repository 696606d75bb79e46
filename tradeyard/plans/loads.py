"""Loads of the keyed serving table, and checks around them.

Two loaders keep the serving table (one row per ``trade_id``) current:

* the **ledger loader** (:func:`load_files`) lists landed trade files, takes
  those the ledger does not record (INCREMENTAL) or all of them (FULL), upserts
  their curated rows (within one load, the file whose key sorts last wins),
  writes the table, and only then records the files that gave rows in the
  ledger, so a crash in between merely repeats an idempotent upsert;
* the **staged loader** (:func:`load_staged`) refills a staging table from the
  whole processed lake, then merges it into the target (INCREMENTAL) or appends
  all of it (FULL, as the warehouse script does), and appends an audit row.

The ``(spark, root)`` functions compute each load's resulting table from the
zone's tables without writing; the ``*_job`` style functions run the loads
against a :class:`~tradeyard.sinks.store.TableStore`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.functions.columns import trade_file_date, utc_date
from tradeyard.operators import analytics
from tradeyard.operators.curate import Curation
from tradeyard.operators.ledger import (
    is_trade_file_key,
    load_summary,
    objects_under,
    pending_files,
    record_loaded,
    trade_files,
)
from tradeyard.operators.merge import (
    append_rows,
    key_violations,
    latest_per_key,
    merge_into,
    null_safe_differs,
    upsert,
)
from tradeyard.operators.withdraw import without_files
from tradeyard.plans.zone import LandingZone, latest_of
from tradeyard.schemas import AUDIT_SCHEMA, LAKE_SCHEMA, LEDGER_SCHEMA, PROCESSED_COLUMNS, PROCESSED_SCHEMA
from tradeyard.session import new_work_dir
from tradeyard.sinks.lake import write_processed
from tradeyard.sinks.stage import staged
from tradeyard.sinks.store import TableStore
from tradeyard.sources.catalog import create_tables

SERVING = "trades"
LEDGER = "etl_control"
AUDIT = "load_audit"
WITHDRAWN = "withdrawn_files"
STAGING = "staging_trades"

AUDIT_ROWS = {"FULL": ("FULL_LOAD", "FULL"), "INCREMENTAL": ("INCREMENTAL", "INCREMENTAL")}


def is_full(load_type: str) -> bool:
    """Only exactly ``FULL`` is a full load; any other value runs incrementally."""
    return load_type == "FULL"


# ---------------------------------------------------------------- pure results


def full_refresh_load(spark: SparkSession, root: str) -> DataFrame:
    """The serving table rebuilt from every landed trade file (ledger and current table ignored)."""
    return LandingZone(spark, root).rebuilt


def pending_trade_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed trade files the ledger does not record yet (zero-byte ones included)."""
    z = LandingZone(spark, root)
    return pending_files(z.trade_files, z.load_ledger).select("object_key", "size_bytes", "landed_at")


def _pending(z: LandingZone) -> Curation:
    return z.curation_of(pending_files(z.trade_files, z.load_ledger))


def _pending_rows(z: LandingZone) -> DataFrame:
    return _pending(z).rows


def incremental_ledger_load(spark: SparkSession, root: str) -> DataFrame:
    """The serving table after upserting the curated rows of every pending file."""
    z = LandingZone(spark, root)
    updates = staged(latest_of(_pending(z)).select(*PROCESSED_COLUMNS), "updates")
    return upsert(z.trades_current, updates)


# File names the ledger holds after an incremental load, with the load times
# that are fixed (earlier entries keep theirs; new entries get the run's time).
LEDGER_NAMES_AFTER_LOAD_SQL = """
-- uses: curation
SELECT file_name, load_time FROM load_ledger
UNION ALL
SELECT DISTINCT c.file_path AS file_name, CAST(NULL AS TIMESTAMPTZ) AS load_time
FROM curated c
WHERE c.file_path IN (SELECT object_key FROM trade_files WHERE object_key NOT IN (SELECT file_name FROM load_ledger))
"""


def ledger_after_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """The ledger plus every pending file that gave at least one curated row."""
    z = LandingZone(spark, root)
    added = record_loaded(z.load_ledger, _pending_rows(z).select("file_path"))
    return z.load_ledger.unionByName(added)


def load_run_summary(spark: SparkSession, root: str, load_type: str = "INCREMENTAL") -> DataFrame:
    """Status, load type and files selected by one ledger-loader run."""
    z = LandingZone(spark, root)
    selected = z.trade_files if is_full(load_type) else pending_files(z.trade_files, z.load_ledger)
    return load_summary(selected, load_type)


def _staging(z: LandingZone) -> DataFrame:
    """Every curated row of the raw zone (the whole processed lake), with its file path."""
    return z.curation.rows


def staged_merge_load(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole lake, reduced to the last file's row per trade id, into the serving table."""
    z = LandingZone(spark, root)
    staging = staged(latest_of(z.curation).select(*PROCESSED_COLUMNS), "staging")
    return merge_into(z.trades_current, staging, check=False)


def staged_full_load(spark: SparkSession, root: str) -> DataFrame:
    """The serving table with every lake row appended, keys not looked at."""
    z = LandingZone(spark, root)
    return append_rows(z.trades_current, _staging(z).select(*PROCESSED_COLUMNS))


def processed_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Trade ids occurring more than once in the processed lake."""
    return key_violations(LandingZone(spark, root).curation.processed, ["trade_id"])


def replay_loads_in_arrival_order(spark: SparkSession, root: str) -> DataFrame:
    """Per trade id, the row of the last file to arrive (landing time, then key) that holds it."""
    z = LandingZone(spark, root)
    c = z.curation_of(z.trade_files)
    arrivals = z.trade_files.select(F.col("object_key").alias("file_path"), "landed_at")
    valid = c.classified.join(arrivals, "file_path")
    order = [F.col("landed_at").desc(), F.col("file_path").desc()]
    return c.latest_per_trade(order, valid).select(*PROCESSED_COLUMNS)


def reconcile_serving_table(spark: SparkSession, root: str) -> DataFrame:
    """Keys missing from, extra in, or different between the serving table and a full rebuild."""
    z = LandingZone(spark, root)
    cur = z.trades_current.alias("c")
    new = z.rebuilt.alias("n")
    joined = cur.join(new, F.col("c.trade_id") == F.col("n.trade_id"), "full_outer")
    differs = null_safe_differs(cur, new, [c for c in PROCESSED_COLUMNS if c != "trade_id"])
    issue = (
        F.when(F.col("n.trade_id").isNull(), F.lit("only_current"))
        .when(F.col("c.trade_id").isNull(), F.lit("only_files"))
        .when(differs, F.lit("differs"))
    )
    return joined.select(F.coalesce(F.col("c.trade_id"), F.col("n.trade_id")).alias("trade_id"), issue.alias("issue")).filter(
        F.col("issue").isNotNull()
    )


def serving_value_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Serving rows whose stored order value is null or breaks the order-value rule."""
    return analytics.order_value_mismatches(LandingZone(spark, root).trades_current)


def refresh_daily_summary_after_load(spark: SparkSession, root: str) -> DataFrame:
    """The per-date, per-symbol summary after an incremental load, updated rather than rebuilt.

    Only the (date, symbol) groups touched by the load are recomputed: groups
    of replaced rows and of new rows. Every other group is carried over.
    """
    z = LandingZone(spark, root)
    before = analytics.daily_symbol_summary(z.trades_current)
    updates = staged(latest_of(_pending(z)).select(*PROCESSED_COLUMNS), "updates")
    return refresh_summary(before, z.trades_current, updates)


def refresh_summary(summary: DataFrame, current: DataFrame, updates: DataFrame) -> DataFrame:
    """Incremental maintenance of :func:`~tradeyard.operators.analytics.daily_symbol_summary`."""
    after = upsert(current, updates)
    replaced = current.join(updates.select("trade_id"), "trade_id", "left_semi")
    touched = (
        replaced.select("yyyymmdd", "xid").unionByName(updates.select("yyyymmdd", "xid")).distinct()
        .select(F.col("yyyymmdd").alias("_d"), F.col("xid").alias("_x"))
    )

    def same_group(df):
        # Groups are matched null-safely: a null date or symbol is a group of its own.
        return df["yyyymmdd"].eqNullSafe(touched["_d"]) & df["xid"].eqNullSafe(touched["_x"])

    keep = summary.join(touched, same_group(summary), "left_anti")
    recomputed = analytics.daily_symbol_summary(after.join(touched, same_group(after), "left_semi"))
    return keep.unionByName(recomputed)


def list_trade_objects(spark: SparkSession, root: str, prefix: str = "raw/", suffix: str = ".csv") -> DataFrame:
    """Every landed object under a prefix with a suffix, however many there are."""
    return objects_under(LandingZone(spark, root).landed_files, prefix, suffix)


def duplicate_file_content(spark: SparkSession, root: str) -> DataFrame:
    """Landed objects with identical content (etag and size) under different keys."""
    landed = LandingZone(spark, root).landed_files.filter(F.col("size_bytes") > 0)
    return (
        landed.groupBy("etag", "size_bytes")
        .agg(F.count(F.lit(1)).cast("bigint").alias("key_count"), F.min("object_key").alias("first_key"))
        .filter(F.col("key_count") >= 2)
    )


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Ledger entries whose object is gone or was uploaded again after it was loaded."""
    z = LandingZone(spark, root)
    joined = z.load_ledger.join(
        z.landed_files.select(F.col("object_key").alias("file_name"), "landed_at"), "file_name", "left"
    )
    issue = (
        F.when(F.col("landed_at").isNull(), F.lit("missing_object"))
        .when(F.col("landed_at") > F.col("load_time"), F.lit("changed_after_load"))
    )
    return joined.select("file_name", issue.alias("issue")).filter(F.col("issue").isNotNull())


def file_arrival_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per landed trade file: days between folder date and landing, and its latest trade."""
    z = LandingZone(spark, root)
    latest = z.landed_rows.groupBy("file_path").agg(F.max("timestamp_eastern").alias("latest_trade_eastern"))
    files = z.trade_files.select("object_key", trade_file_date(F.col("object_key")).alias("yyyymmdd"), "landed_at")
    return files.join(latest.withColumnRenamed("file_path", "object_key"), "object_key", "left").select(
        "object_key",
        "yyyymmdd",
        "landed_at",
        F.datediff(utc_date("landed_at"), F.to_date("yyyymmdd", "yyyyMMdd")).cast("int").alias("days_after"),
        "latest_trade_eastern",
    )


# ---------------------------------------------------------------- writing jobs


def load_files(spark: SparkSession, lines, landed: DataFrame, store: TableStore,
               load_type: str = "INCREMENTAL") -> DataFrame:
    """Ledger loader run against ``store``; returns its one-row result (status, type, files).

    FULL rebuilds the table from every trade file; anything else upserts the
    pending files. The table is written before the ledger. ``lines`` is a lines
    table or a reader ``keys -> lines``
    (:func:`tradeyard.sources.files.raw_file_reader`); with a reader an
    incremental load opens only its pending files, whose key list is the one
    bounded list the driver holds.
    """
    files = trade_files(landed)
    if store.exists(WITHDRAWN):
        files = files.join(store.read(WITHDRAWN).select(F.col("file_path").alias("object_key")), "object_key", "left_anti")
    ledger = store.read(LEDGER, LEDGER_SCHEMA)
    selected = files if is_full(load_type) else pending_files(files, ledger)
    selected_keys = selected.select(F.col("object_key").alias("file_path"))
    if callable(lines):
        keys = None if is_full(load_type) else [r.file_path for r in selected_keys.collect()]
        lines = lines(keys)
    curation = Curation(lines, only_files=selected_keys)
    rows = curation.rows
    updates = latest_of(curation).select(*PROCESSED_COLUMNS)
    summary = load_summary(selected, load_type).first()
    if is_full(load_type):
        store.replace(SERVING, updates)
    else:
        store.replace(SERVING, upsert(store.read(SERVING, PROCESSED_SCHEMA), updates))
    # The new table version is complete on disk before the ledger changes.
    store.append(LEDGER, record_loaded(ledger, rows.select("file_path")), LEDGER_SCHEMA)
    return spark.createDataFrame([tuple(summary)], "status string, load_type string, files_processed bigint")


def load_staged(spark: SparkSession, processed_root: str, store: TableStore,
                load_type: str = "INCREMENTAL") -> DataFrame:
    """Staged loader: refill staging from the whole lake, then merge it (or append all of it, FULL).

    A merge stages one row per trade id, that of the source file whose key sorts last.
    Lake rows that name no source file come before all others, later folder dates and
    trade times first.
    """
    lake = remaining_lake(spark, processed_root, store)
    if not is_full(load_type):
        order = [F.col("file_path").desc_nulls_last(), F.col("yyyymmdd").desc(), F.col("timestamp_eastern").desc()]
        lake = latest_per_key(lake, ["trade_id"], order)
    store.replace(STAGING, lake.select(*PROCESSED_COLUMNS))
    staging = store.read(STAGING, PROCESSED_SCHEMA)
    target = store.read(SERVING, PROCESSED_SCHEMA)
    store.replace(SERVING, append_rows(target, staging) if is_full(load_type) else merge_into(target, staging))
    label, kind = AUDIT_ROWS["FULL" if is_full(load_type) else "INCREMENTAL"]
    audit = spark.range(1).select(
        F.lit(label).alias("label"), F.lit(kind).alias("load_type"), F.current_timestamp().alias("load_time")
    )
    store.append(AUDIT, audit, AUDIT_SCHEMA)
    return spark.createDataFrame([("SUCCESS", load_type)], "status string, load_type string")


def _lake(spark: SparkSession, processed_root: str) -> DataFrame:
    return spark.read.schema(LAKE_SCHEMA).option("basePath", processed_root).parquet(processed_root)


def remaining_lake(spark: SparkSession, processed_root: str, store: TableStore) -> DataFrame:
    """The processed lake without the rows of withdrawn files."""
    lake = _lake(spark, processed_root)
    return lake.join(store.read(WITHDRAWN), "file_path", "left_anti").select(*lake.columns) if store.exists(WITHDRAWN) else lake


def withdraw_files(spark: SparkSession, keys: DataFrame, processed_root: str, store: TableStore) -> None:
    """Undo the delivery of the files in ``keys.object_key``.

    They are first recorded in the table of withdrawn files, which every load and
    :func:`remaining_lake` leave out; so their rows are gone from the processed data at
    once and no data file is rewritten. Then the serving table gets back the rows that
    they had replaced. A withdrawal that was stopped between the two is completed by
    repeating it. The raw files stay.
    """
    gone = keys.select(F.col("object_key").alias("file_path"), F.current_timestamp().alias("withdrawn_at")).dropDuplicates(["file_path"])
    if store.exists(WITHDRAWN):
        gone = gone.join(store.read(WITHDRAWN), "file_path", "left_anti")
    store.append(WITHDRAWN, gone)
    withdrawn = store.read(WITHDRAWN).select("file_path")
    store.replace(SERVING, without_files(store.read(SERVING, PROCESSED_SCHEMA), _lake(spark, processed_root), withdrawn))


def withdraw_trade_files(spark: SparkSession, root: str, feed: str = "otcdesk_") -> DataFrame:
    """Load every trade file, withdraw those whose name begins with ``feed``, and read the serving table."""
    z = LandingZone(spark, root)
    work = new_work_dir(spark, "withdrawal")
    store = TableStore(spark, f"{work}/tables")
    write_processed(z.landed_rows, f"{work}/processed")
    load_staged(spark, f"{work}/processed", store)
    name = F.regexp_extract("object_key", "^raw/yyyymmdd=[0-9]{8}/(.*)$", 1)
    withdraw_files(spark, z.trade_files.where(name.startswith(feed)), f"{work}/processed", store)
    return store.read(SERVING, PROCESSED_SCHEMA)


def tables_in_sql_after_load(spark: SparkSession, root: str, database: str = "default") -> DataFrame:
    """Run a ledger load and a staged load on tables kept in ``database``, then read these by name.

    Another session than the loading one counts the rows and adds up the order values of
    ``trades``, ``staging_trades`` and ``etl_control``.
    """
    z = LandingZone(spark, root)
    work = new_work_dir(spark, "loads")
    store = create_tables(spark, database, f"{work}/tables")
    store.replace(SERVING, z.trades_current.select(*PROCESSED_COLUMNS))
    store.replace(LEDGER, z.load_ledger.select(*LEDGER_SCHEMA.names))
    load_files(spark, z.raw_lines, z.landed_files, store)
    write_processed(z.curation.rows, f"{work}/processed")
    load_staged(spark, f"{work}/processed", store)
    totals = [
        f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST({value} AS DECIMAL(38,4)) AS total_order_value FROM {database}.{name}"
        for name, value in ((SERVING, "sum(order_value)"), (STAGING, "sum(order_value)"), (LEDGER, "NULL"))
    ]
    return spark.newSession().sql(" UNION ALL ".join(totals))


def daily_landing_volume(spark: SparkSession, root: str, late_days: int = 2) -> DataFrame:
    """Per UTC landing date: objects and bytes landed, trade files, late trade files, empty objects.

    An operational view of the landing bucket: a drop in trade files or a rise
    in late or empty ones shows a producer problem before the loads do.
    """
    landed = LandingZone(spark, root).landed_files
    trade = is_trade_file_key(F.col("object_key"))
    folder = F.to_date(trade_file_date(F.col("object_key")), "yyyyMMdd")
    day = utc_date("landed_at")
    late = trade & (F.datediff(day, folder) >= late_days)
    return landed.groupBy(day.alias("landed_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("objects"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count(F.when(trade, 1)).cast("bigint").alias("trade_files"),
        F.count(F.when(late, 1)).cast("bigint").alias("late_trade_files"),
        F.count(F.when(F.col("size_bytes") == 0, 1)).cast("bigint").alias("empty_objects"),
    )
