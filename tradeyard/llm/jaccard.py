"""Exact n-gram Jaccard join through an R-tree of count vectors.

A text is the set of its distinct word n-grams. The n-grams fall into groups by
hash, and the number in each group makes the text a point; the sum over the
groups of the smaller count bounds the overlap of two texts from above, for
points and for the boxes around them alike.

1. Equal sets become one node, so copies cost one row each from then on.
2. Two sets that are similar enough share several of the first n-grams of either,
   in any fixed order. Each node is filed under those n-grams, common ones last. Nodes
   that meet others under too few of them are dropped: they share a passage at most.
3. Nodes filed together are cut into tiles, the leaves of the tree. Tiles whose
   boxes cannot overlap enough are never compared; within the others the same
   bound picks the pairs to verify on the whole sets.
4. Links make components. Only nodes that are not yet connected are compared:
   first with a few nodes of every file, which connects large groups of near
   copies in as many steps as they have members, then with all others.

The order of n-grams and the way groups are connected first only steer the work:
no pair at or above the threshold is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeyard.llm.components import components, sorted_groups
from tradeyard.llm.words import mix, split_words, text_slices, word_hashes
from tradeyard.session import bound_batches
from tradeyard.sinks.stage import staged, staged_result

GROUPS = 128
TILE = 2048
HUBS = 4
SMALL = 8  # files of so many nodes are compared whole at once
EXTRA = 10  # per cent of a set's n-grams that it is filed under beyond the fewest that do
FILE_BITS = 40
COMMON = 100_000  # n-grams known to be common, at most; any others count as rare
SLICE = 2 << 20  # bytes of text whose n-grams are worked out together
STEP = np.uint64(0x9E3779B97F4A7C15)


def ngram_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct word n-grams; of the whole
    sequence for fewer than ``size`` words; nothing for none."""
    for part in text_slices(texts, SLICE):
        words = split_words(part, ascii_only=True)
        hashes = word_hashes(words.distinct)[words.codes]
        rolled = hashes.copy()
        for k in range(1, size):
            rolled[: len(rolled) - k] = rolled[: len(rolled) - k] * STEP + hashes[k:]
        rolled = mix(rolled)
        for start, stop in zip(words.starts[:-1], words.starts[1:]):
            if stop - start >= size:
                grams = np.sort(rolled[start : stop - size + 1])
                yield grams[np.concatenate([[True], grams[1:] != grams[:-1]])]
            elif stop > start:
                value = np.uint64(stop - start)
                with np.errstate(over="ignore"):
                    for one in hashes[start:stop]:
                        value = value * STEP + one
                yield mix(np.array([value]))
            else:
                yield np.zeros(0, np.uint64)


def _lists(values: list[np.ndarray], kind: np.dtype) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values).astype(kind, copy=False) if values else np.zeros(0, kind)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest of them needs."""
    return counts.astype(np.min_scalar_type(counts.max())).tobytes()


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def node_of(grams: np.ndarray) -> np.uint64:
    """One number for a set: equal sets have the same."""
    if not len(grams):
        return np.uint64(0)
    return np.bitwise_xor.reduce(mix(grams + np.uint64(len(grams)))) ^ mix(np.add.reduce(grams, keepdims=True))[0]


def common_ngrams(documents: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common n-grams (sorted hashes) and their counts.

    An n-gram that a given share of all texts holds is held by that share of the
    texts of some batch, so every batch reports what is common in it and only those
    reports are added up. At most ``COMMON`` n-grams reach the driver.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = np.concatenate([np.zeros(0, np.uint64), *ngram_sets(batch.column(0), size)])
            grams.sort()
            first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])[: len(grams)])
            count = np.diff(first, append=len(grams))
            often = count >= max(4, batch.num_rows // 1000)
            yield pa.RecordBatch.from_arrays([pa.array(_signed(grams[first[often]])), pa.array(count[often])], ["gram", "count"])

    counted = documents.select("text").mapInArrow(report, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))
    top = counted.orderBy(F.desc("count"), "gram").limit(COMMON).toArrow()
    grams, count = top["gram"].to_numpy().astype(np.int64).view(np.uint64), top["count"].to_numpy()
    order = np.argsort(grams)
    return grams[order], count[order]


def least_shared(percent: int) -> Column:
    """How many of the n-grams that a set of ``n`` is filed under it has in common with any similar set.

    Of two similar sets, the first ``k`` n-grams that both hold are among the first
    ``n - overlap + k`` of each. ``k`` is the smaller of the two sets' extra shares, and
    no similar set has fewer than ``percent`` per cent of the other's n-grams.
    """
    return F.expr(f"greatest(1, (n * {percent} + 99) div 100 * {EXTRA} div 100)")


def _profiles(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id``, a hash of the text, the node of its set, set size and group counts."""

    def profile(texts: pa.Array) -> pa.Array:
        nodes, sizes, counts = [], [], []
        for own in ngram_sets(texts, size):
            nodes.append(node_of(own))
            sizes.append(len(own))
            counts.append(_packed(np.bincount((own % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)))
        return pa.StructArray.from_arrays([pa.array(_signed(np.array(nodes, np.uint64))), pa.array(sizes, pa.int64()), pa.array(counts, pa.binary())], ["node", "n", "counts"])

    made = F.arrow_udf(profile, "node long, n long, counts binary").asNondeterministic()
    return staged(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), made("text").alias("p")).select("doc_id", "text_hash", "p.*"), "profiles")


def _filed(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """``node`` and ``file`` for the n-grams that each set is filed under.

    They take more room than anything else here, so they are worked out from the texts
    where they are needed, not stored, and have ``FILE_BITS``. N-grams that share a file only add comparisons.
    """
    common = documents.sparkSession.sparkContext.broadcast(common_ngrams(documents, size))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, times = common.value
        for batch in batches:
            nodes, files = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            for own in ngram_sets(batch.column(0), size):
                n = len(own)
                if n:
                    node = node_of(own)
                    if len(grams):
                        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                        known = np.where(grams[at] == own, times[at], 0)
                        own = own[np.argsort(known, kind="stable")]
                    files.append(own[: n - -(-n * percent // 100) + max(1, n * EXTRA // 100)] >> np.uint64(64 - FILE_BITS))
                    nodes.append(np.full(len(files[-1]), node))
            yield pa.RecordBatch.from_arrays([pa.array(_signed(np.concatenate(x))) for x in (nodes, files)], ["node", "file"])

    return documents.select("text").mapInArrow(file, "node long, file long")


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows of node and file, sorted by file and node, drop repeats and files with a single node."""
    held = np.zeros((0, 2), np.int64)

    def keep(rows: np.ndarray) -> pa.RecordBatch:
        rows = rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)])[: len(rows)]]
        same = rows[1:, 0] == rows[:-1, 0]
        rows = rows[(np.append(same, False) | np.append(False, same))[: len(rows)]]
        return pa.RecordBatch.from_arrays([pa.array(rows[:, 0]), pa.array(rows[:, 1])], ["file", "node"])

    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in (batch["file"], batch["node"])], 1)
        rows = np.concatenate([held, rows])
        cut = np.searchsorted(rows[:, 0], rows[-1, 0]) if len(rows) else 0
        if cut == 0 and len(rows) > 1:  # one file fills the batch: pass on all but its last node
            distinct = rows[np.concatenate([[True], rows[1:, 1] != rows[:-1, 1]])]
            if len(distinct) > 2:
                yield pa.RecordBatch.from_arrays([pa.array(distinct[1:-1, 0]), pa.array(distinct[1:-1, 1])], ["file", "node"])
            held = distinct[[0, -1]] if len(distinct) > 1 else distinct
            continue
        held = rows[cut:]
        yield keep(rows[:cut])
    yield keep(held)


def _first_files(shared: DataFrame) -> DataFrame:
    """The files in which each node has to be compared: ``file`` and ``node``.

    N-grams of one passage file the same nodes together again and again: one file of
    each such kind stays and weighs as much as all of them. Two similar nodes share a
    weight of ``least`` or more, so in any order of files the first one that they share
    is followed, itself included, by at least that weight in the list of either. Files
    after that point go; the order puts the smallest files first.
    """
    files = shared.groupBy("file").agg(F.count("*").alias("held"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("y"))
    kinds = files.where("held > 1").groupBy("held", "x", "y").agg(F.min("file").alias("file"), F.count("*").alias("weight"))
    onwards = Window.partitionBy("node").orderBy(F.desc("held"), F.desc("file"))
    placed = shared.join(kinds.select("file", "held", "weight"), "file").withColumn("left", F.sum("weight").over(onwards))
    return placed.where("left >= least").select("file", "node")


def needed_overlap(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """The smallest overlap of sets of these sizes that reaches the threshold."""
    return -(-percent * (a + b) // (100 + percent))


def tile_pairs(points: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int, leaf: int = 32) -> np.ndarray:
    """Pairs (i in ``left``, j in ``right``, i < j or i outside ``right``) whose counts may overlap enough.

    Both sides are packed by size into leaves with their boxes; leaves whose boxes
    bound the overlap below the need are skipped whole.
    """
    size = points.sum(1)

    def pack(rows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        rows = rows[np.argsort(size[rows], kind="stable")]
        leaves = [rows[k : k + leaf] for k in range(0, len(rows), leaf)]
        return leaves, np.stack([points[x].max(0) for x in leaves]), np.array([size[x].min() for x in leaves])

    if not len(left) or not len(right):
        return np.zeros((0, 2), np.int64)
    (ours, our_top, our_low), (theirs, their_top, their_low) = pack(left), pack(right)
    found = [np.zeros((0, 2), np.int64)]
    for x, top, low in zip(ours, our_top, our_low):
        near = np.minimum(top, their_top).sum(1) >= needed_overlap(low, their_low, percent)
        if near.any():
            y = np.concatenate([theirs[k] for k in np.flatnonzero(near)])
            bound = np.minimum(points[x][:, None], points[y][None]).sum(2)
            i, j = np.nonzero(bound >= needed_overlap(size[x][:, None], size[y][None], percent))
            found.append(np.stack([x[i], y[j]], 1))
    return np.concatenate(found)


def _boxes(placed: DataFrame, vectors: DataFrame) -> DataFrame:
    """For each tile the largest count in every group and the smallest set size."""

    def box(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 2):
            points = _points(group)
            yield pa.RecordBatch.from_arrays(
                [group["file"][:1].combine_chunks(), group["tile"][:1].combine_chunks(), _lists([points.max(0)], np.int32), pa.array([int(points.sum(1).min())])],
                ["file", "tile", "top", "low"],
            )

    rows = placed.select("file", "tile", "node").join(vectors, "node").select("file", "tile", "counts")
    return rows.repartition("file", "tile").sortWithinPartitions("file", "tile").mapInArrow(box, "file long, tile long, top array<int>, low long")


def _points(group: pa.Table) -> np.ndarray:
    counts = [np.frombuffer(x, f"u{len(x) // GROUPS}") for x in group["counts"].to_pylist()]
    return np.concatenate(counts).astype(np.int32).reshape(-1, GROUPS)


def share_any(lists: pa.ListArray, pairs: np.ndarray, block: int = 1024) -> np.ndarray:
    """For each pair of rows whether their lists have a value in common."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    _, value, times = np.unique(lists.flatten().to_numpy(zero_copy_only=False), return_inverse=True, return_counts=True)
    often = times[value] > 1
    row, (_, value) = row[often], np.unique(value[often], return_inverse=True)
    (left, i), (right, j) = (np.unique(pairs[:, k], return_inverse=True) for k in (0, 1))
    common = np.zeros(len(pairs), bool)
    for start in range(0, int(value.max(initial=-1)) + 1, block):
        here = (value >= start) & (value < start + block)
        held = np.zeros((len(lengths), block), np.float32)
        held[row[here], value[here] - start] = 1
        common |= (held[left] @ held[right].T)[i, j] > 0
    return common


def _candidates(filed: DataFrame, vectors: DataFrame, percent: int, hubs: bool) -> DataFrame:
    """Pairs of unconnected nodes, filed together, whose count vectors may overlap enough.

    ``filed`` has ``file``, ``node`` and ``root``, ``vectors`` each node's ``counts``.
    With ``hubs`` each file's nodes are compared with ``HUBS`` of them only. Without, a
    pair comes only from the lowest file that both nodes are in; for that, ``vectors``
    also has the sorted ``files`` of each node. A hash deals the nodes of a file to its
    tiles, so no task ever holds a whole file.
    """
    chosen = F.array_distinct(F.array(*[F.min_by("node", F.xxhash64("node", F.lit(k))) for k in range(HUBS)]))
    files = filed.groupBy("file").agg(F.count("*").alias("held"), *([chosen.alias("hubs")] if hubs else [])).withColumn("tiles", F.ceil(F.col("held") / TILE))
    placed = filed.join(files, "file").withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))
    if hubs:
        # the few nodes that all others meet go to every tile; in a small file all meet all
        placed = placed.withColumn("side", ((F.col("held") > SMALL) & ~F.array_contains("hubs", F.col("node"))).cast("int"))
        everywhere = F.when(F.col("side") == 0, F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).otherwise(F.array("tile"))
        work = placed.select("file", "node", "root", "side", F.explode(everywhere).alias("tile")).withColumn("other", F.col("tile"))
    else:
        within = placed.withColumn("side", F.lit(0)).withColumn("other", F.col("tile"))
        boxes = _boxes(placed.where("tiles > 1"), vectors)
        bound = "aggregate(zip_with(top, top2, (x, y) -> least(x, y)), 0, (x, y) -> x + y)"
        near = boxes.join(boxes.selectExpr("file", "tile other", "top top2", "low low2"), "file").where("tile < other")
        near = near.where(f"{bound} * {100 + percent} >= {percent} * (low + low2)").select("file", "tile", "other")
        left = placed.join(near, ["file", "tile"]).withColumn("side", F.lit(0))
        right = placed.withColumnRenamed("tile", "other").join(near, ["file", "other"]).withColumn("side", F.lit(1))
        work = within.unionByName(left).unionByName(right)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 3):
            side, node, root = (group.column(k).to_numpy() for k in ("side", "node", "root"))
            if (root == root[0]).all():
                continue
            points = _points(group)
            left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
            pairs = np.concatenate([tile_pairs(points, left, right, percent), *([tile_pairs(points, left, left, percent)] if hubs or not len(right) else [])])
            a, b = node[pairs[:, 0]], node[pairs[:, 1]]
            pairs = pairs[(root[pairs[:, 0]] != root[pairs[:, 1]]) & ((a < b) | (side[pairs[:, 0]] != side[pairs[:, 1]]))]
            if not hubs:
                pairs = pairs[~share_any(group["lower"].combine_chunks(), pairs)]
            a, b = node[pairs[:, 0]], node[pairs[:, 1]]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    keys = ["file", "tile", "other"]
    lower = [] if hubs else [F.expr("slice(files, 1, cast(array_position(files, file) as int) - 1)").alias("lower")]
    rows = work.select(*keys, "side", "node", "root").join(vectors, "node").select(*keys, "side", "node", "root", "counts", *lower)
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(search, "a long, b long").distinct()


def jaccard_components(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by links of Jaccard similarity ``percent`` / 100 or more.

    Words are split at ASCII white space after folding A-Z. Returns ``doc_id``,
    ``n_shingles`` (size of the set) and ``component_id`` (smallest ``doc_id``
    reachable by links, itself included), one row per input row.

    Null, empty and blank texts have an empty set and link with nothing. A row
    with a null ``doc_id`` takes part and gets the component of its text. Repeated
    rows stay and share a component.
    """
    return staged_result(lambda: _grouped(documents, size, percent), "near-copies")


def _grouped(documents: DataFrame, size: int, percent: int) -> DataFrame:
    bound_batches(documents.sparkSession)
    profiles = _profiles(documents, size)
    shared = staged(_filed(documents, size, percent).repartition("file").sortWithinPartitions("file", "node").mapInArrow(_shared, "file long, node long"), "shared")
    met = shared.groupBy("node").agg(F.count("*").alias("met")).join(profiles.select("node", "n").distinct(), "node")
    met = staged(met.withColumn("least", least_shared(percent)).where("met >= least").select("node", "least"), "met")
    shared = staged(shared.join(met, "node").select("file", "node", "least"), "shared")
    filed = staged(_first_files(shared), "filed")
    nodes = profiles.join(filed.select("node").distinct(), "node", "left_semi")
    nodes = staged(nodes.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("document"), F.first("counts").alias("counts")), "nodes")
    vectors = nodes.select("node", "counts")

    def sets_of(pairs: DataFrame) -> DataFrame:
        """``node``, ``n`` and the n-grams of the texts that the pairs name."""

        def grams(texts: pa.Array) -> pa.Array:
            sets = list(ngram_sets(texts, size))
            ids = _signed(np.array([node_of(x) for x in sets], np.uint64))
            return pa.StructArray.from_arrays([pa.array(ids), pa.array(list(map(len, sets)), pa.int64()), _lists(list(map(_signed, sets)), np.int64)], ["node", "n", "grams"])

        named = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        wanted = named.join(nodes.select("node", "document.*"), "node").select(F.col("doc_id").alias("wanted_id"), F.col("text_hash").alias("wanted_text"))
        wanted = staged(wanted.sort("wanted_id"), "wanted")  # of known size, so that texts stay in place while it is small
        own = F.col("doc_id").eqNullSafe(F.col("wanted_id")) & (F.xxhash64("text") == F.col("wanted_text"))
        texts = documents.select("doc_id", "text").join(wanted, own, "left_semi")
        made = F.arrow_udf(grams, "node long, n long, grams array<long>").asNondeterministic()
        # rows that repeat a document give its set again
        return texts.select(made("text").alias("made")).select("made.*").dropDuplicates(["node"])

    def verified(pairs: DataFrame, dense: bool = False) -> DataFrame:
        """The pairs whose whole sets reach the threshold.

        ``dense`` pairs are many for each set: the sets are staged, so that they go to the pairs while they are small.
        """
        pairs = staged(pairs, "pairs")
        sets = staged(sets_of(pairs), "sets") if dense else sets_of(pairs)
        a, b = sets.selectExpr("node a", "n n1", "grams x"), sets.selectExpr("node b", "n n2", "grams y")
        enough = f"size(array_intersect(x, y)) * {100 + percent} >= {percent} * (n1 + n2)"
        return staged(pairs.join(a, "a").join(b, "b").where(enough).select("a", "b"), "verified")

    links = verified(_candidates(filed.withColumn("root", F.col("node")), vectors, percent, hubs=True))
    roots = components(links)
    rooted = filed.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    apart = rooted.groupBy("file").agg(F.count("*").alias("held"), F.min("root").alias("low"), F.max("root").alias("high"))
    rooted = rooted.join(apart.where(f"held > {SMALL} and low <> high").select("file"), "file", "left_semi")
    # Every node is sent with lists of its files, so they get short numbers. Files that share one are compared as one.
    rooted = staged(rooted.select(F.hash("file").cast("long").alias("file"), "node", "root"), "apart")
    vectors = vectors.join(rooted.groupBy("node").agg(F.sort_array(F.collect_list(F.col("file").cast("int"))).alias("files")), "node")
    rest = verified(_candidates(rooted, vectors, percent, hubs=False), dense=True)
    if not rest.isEmpty():
        roots = components(links.union(rest))

    labelled = profiles.select("doc_id", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = labelled.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return labelled.join(lowest, "root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id")
    )


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """One document of each group of linked documents, the one with the smallest
    ``doc_id``; all columns unchanged. Rows that repeat the ``doc_id`` of a kept one stay."""
    groups = jaccard_components(documents)
    dropped = staged(groups.where("doc_id <> component_id").select("doc_id").distinct().sort("doc_id"), "dropped")
    return documents.join(dropped, "doc_id", "left_anti").select(*[f"`{c}`" for c in documents.columns])
