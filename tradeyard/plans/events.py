"""Jobs driven by object notifications.

A notification names a landed object; selected notifications start one run per
object (named by :func:`~tradeyard.functions.object_id`), which curates the
file and then loads it. The batch forms here read the notifications as a
table; :mod:`tradeyard.streaming` holds the continuous forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.operators import events as ev
from tradeyard.operators.ledger import is_trade_file_key, pending_files
from tradeyard.operators.merge import upsert
from tradeyard.plans.zone import LandingZone, latest_of
from tradeyard.schemas import PROCESSED_COLUMNS
from tradeyard.sinks.stage import staged


def select_trade_file_events(spark: SparkSession, root: str) -> DataFrame:
    """One run per announced trade-file upload: key under ``raw/`` or ending ``.csv``."""
    return ev.select_trade_file_events(LandingZone(spark, root).object_events, match="any")


def select_trade_file_events_all(spark: SparkSession, root: str) -> DataFrame:
    """Stricter selection: key under ``raw/`` and ending ``.csv``."""
    return ev.select_trade_file_events(LandingZone(spark, root).object_events, match="all")


def undeduplicated_run_requests(spark: SparkSession, root: str) -> DataFrame:
    """One run request per matching notification row, redeliveries and re-uploads included."""
    return ev.run_requests(LandingZone(spark, root).object_events, match="any")


def processed_output_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Output paths that several different raw objects would write to."""
    return ev.output_collisions(select_trade_file_events(spark, root))


def object_event_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Notifications that arrived more than once."""
    return ev.redeliveries(LandingZone(spark, root).object_events)


def event_inventory_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Objects never announced, and announced objects missing from the bucket."""
    z = LandingZone(spark, root)
    return ev.inventory_gaps(z.object_events, z.landed_files)


def late_file_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Trade files that landed two or more days after their folder date, one alert per event."""
    return ev.late_file_alerts(LandingZone(spark, root).object_events).dropDuplicates(["event_id"])


def announced_trade_files(z: LandingZone) -> DataFrame:
    """Keys of selected notifications that are landed trade files, once each."""
    selected = ev.select_trade_file_events(z.object_events, match="any")
    keys = selected.select("object_key").filter(is_trade_file_key(F.col("object_key")))
    return keys.join(z.landed_files.select("object_key"), "object_key", "left_semi").distinct()


def event_driven_curation(spark: SparkSession, root: str) -> DataFrame:
    """Curated rows of exactly the trade files announced by selected notifications."""
    z = LandingZone(spark, root)
    return z.curation_of(announced_trade_files(z)).processed


def event_driven_load(spark: SparkSession, root: str) -> DataFrame:
    """Announced files not yet in the ledger, curated and upserted into the serving table."""
    z = LandingZone(spark, root)
    keys = pending_files(announced_trade_files(z), z.load_ledger)
    updates = staged(latest_of(z.curation_of(keys)).select(*PROCESSED_COLUMNS), "updates")
    return upsert(z.trades_current, updates)


def event_order_load(spark: SparkSession, root: str) -> DataFrame:
    """Serving table after applying newly announced, unloaded files in order of first notification.

    Per trade id the row of the file announced last (first event time, then
    key) wins over earlier files and over the current table.
    """
    z = LandingZone(spark, root)
    selected = ev.select_trade_file_events(z.object_events, match="any").filter(
        is_trade_file_key(F.col("object_key"))
    )
    files = pending_files(
        selected.join(z.landed_files.select("object_key"), "object_key", "left_semi"), z.load_ledger
    ).select(F.col("object_key").alias("file_path"), "first_event_time")
    c = z.curation_of(files.withColumnRenamed("file_path", "object_key"))
    order = [F.col("first_event_time").desc(), F.col("file_path").desc()]
    updates = c.latest_per_trade(order, c.classified.join(files, "file_path"))
    return upsert(z.trades_current, staged(updates.select(*PROCESSED_COLUMNS), "updates"))
