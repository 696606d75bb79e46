"""Connected components of an edge table, without gathering edges in one place, and
groups of sorted rows inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeyard.sinks.stage import staged


def shrink(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` nodes the smallest node it reaches over the edges ``a``-``b``."""
    root = np.arange(count)
    while True:  # hook roots onto smaller roots, then shorten the paths
        left, right = root[a], root[b]
        if (left == right).all():
            return root
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not (root[root] == root).all():
            root = root[root]


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges by edges from its nodes to the smallest node they reach within it."""
    for batch in batches:
        a, b = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        nodes, codes = np.unique(np.concatenate([a, b]), return_inverse=True)
        low, high = codes[: len(a)], codes[len(a) :]
        root = shrink(low, high, len(nodes))
        own = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[own]), pa.array(nodes[root[own]])], ["node", "root"])


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node that is not the smallest of its component.

    ``edges`` has two bigint columns; direction, loops and repeats do not matter.
    Every pass points each node at the smallest node its neighbours know of, so
    the number of passes grows with the logarithm of the longest path, and a hub
    with any number of neighbours is only ever aggregated, never gathered.
    """
    a, b = edges.columns
    links = staged(edges.where(f"`{a}` <> `{b}`").mapInArrow(_forest, "node long, root long"), "links")
    while True:
        # every node with several targets links those targets to the smallest of them
        lowest = links.groupBy("node").agg(F.min("root").alias("lowest"))
        joined = links.join(lowest, "node")
        pointed = joined.select("node", F.col("lowest").alias("root")).union(
            joined.where("root <> lowest").select(F.col("root").alias("node"), F.col("lowest").alias("root"))
        )
        # and follows its target to where that points
        pointed = staged(pointed.distinct(), "links")
        onward = pointed.groupBy("node").agg(F.min("root").alias("next")).withColumnRenamed("node", "root")
        moved = pointed.join(onward, "root", "left")
        if moved.where("next is not null").isEmpty() and pointed.groupBy("node").count().where("count > 1").isEmpty():
            return pointed
        followed = moved.select("node", F.coalesce("next", "root").alias("root"))
        kept = moved.where("next is not null").select(F.col("root").alias("node"), F.col("next").alias("root"))
        links = staged(followed.union(kept).distinct().mapInArrow(_forest, "node long, root long"), "links")


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Split batches sorted by their first ``keys`` columns into one table per key."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)], 1)
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1), len(key)]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if held and last != tuple(key[start]):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = tuple(key[start])
    if held:
        yield pa.Table.from_batches(held)
