"""URL filtering against lists as they stood when each page was fetched.

A list changes over time: dated rows add an entry or remove it. Each entry's rows
become validity intervals, and every capture is judged by the intervals that hold
its fetch time. An entry is a host, which covers its subdomains, or a host and path,
which covers everything below that path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _place(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL or list entry, in lower case, without port, query or fragment."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://([^/?#@]*@)?", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^([^/?#]*)", 1), r"(:\d*|\.)+$", "")
    path = F.regexp_replace(F.regexp_extract(bare, r"^[^/?#]*(/[^?#]*)", 1), "/+$", "")
    return host, path


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``key``, ``valid_from``, ``valid_to`` (null: still valid) from dated entries.

    ``entries`` has ``list``, ``entry``, ``dated`` and ``listed`` (false removes). Of rows with
    the same time the one that lists wins. Rows without entry, time or ``listed`` say
    nothing and are left out; removing what is not listed has no effect.
    """
    host, path = _place(F.col("entry"))
    said = entries.select("list", F.concat(host, path).alias("key"), "dated", "listed").where("key <> '' and dated is not null and listed is not null")
    said = said.groupBy("list", "key", "dated").agg(F.max("listed").alias("listed"))
    later = Window.partitionBy("list", "key").orderBy("dated")
    return said.withColumn("valid_to", F.lead("dated").over(later)).where("listed").select("list", "key", F.col("dated").alias("valid_from"), "valid_to")


def capture_keys(url: Column) -> Column:
    """Every host suffix, and the host with every leading part of the path."""
    host, path = _place(url)
    labels, steps = F.split(host, r"\."), F.split(path, "/")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    parts = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.concat(host, F.array_join(F.slice(steps, 1, k), "/")))
    return F.array_distinct(F.concat(suffixes, parts))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``fetched_at``, ``lists`` (sorted names of the lists that held the
    URL at that time) and ``blocked`` for every distinct capture.

    Only keys that some entry names leave the scan for the join. A capture
    without url or time matches nothing and is not blocked.
    """
    intervals = validity_intervals(entries)
    seen = captures.select("page_id", "url", "fetched_at")
    keyed = seen.where("url is not null and fetched_at is not null").withColumn("key", F.explode(capture_keys(F.col("url"))))
    active = keyed.join(intervals, "key").where("valid_from <= fetched_at and (valid_to is null or fetched_at < valid_to)")
    hits = active.select("page_id", "url", "fetched_at", F.array("list").alias("lists"))
    clean = seen.withColumn("lists", F.array().cast("array<string>"))
    return (
        hits.union(clean)
        .groupBy("page_id", "url", "fetched_at")
        .agg(F.sort_array(F.array_distinct(F.flatten(F.collect_set("lists")))).alias("lists"))
        .withColumn("blocked", F.size("lists") > 0)
    )
