"""Near-duplicate vectors through a forest of random-projection trees.

Each tree halves the vectors again and again at a threshold on a random direction.
Thresholds are learned on a bounded sample and lie where the sample is thinnest near
its middle; vectors close to a threshold spill over to both sides. All vectors of a
leaf are compared exactly, and links found in several trees count once.

Trees would cut a group larger than a leaf into parts that are never compared. So
crowded places are looked for first, in the leaves of one tree. Vectors near the
middle of such a place are compared with every vector that can link with them, in
blocks of bounded size, and only the others are placed in the trees.

Equal vectors are one point with a weight, so a vector that occurs any number of
times is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeyard.llm.components import components, shrink, sorted_groups
from tradeyard.sinks.stage import staged

SAMPLE = 20_000
LEAF = 1024
TREES = 10
BLOCK = 8192  # vectors on each side of one comparison in a crowded place


class Forest:
    """Thresholds of all trees; the direction of a level is shared by its nodes."""

    def __init__(self, sample: np.ndarray, depth: int, trees: int, spill: float, seed: int) -> None:
        random = np.random.default_rng(seed)
        self.depth, self.trees = depth, trees
        self.directions = random.standard_normal((trees, depth, sample.shape[1]))
        self.cuts = np.zeros((trees, 1 << depth))
        self.margins = np.zeros((trees, 1 << depth))
        for tree in range(trees):
            node = np.ones(len(sample), int)  # node k has children 2k and 2k + 1
            for level in range(depth):
                side = sample @ self.directions[tree, level]
                for k in range(1 << level, 2 << level):
                    values = np.sort(side[node == k])
                    if len(values) < 4:
                        continue
                    low, high = int(0.3 * len(values)), int(0.7 * len(values)) + 1
                    gap = low + int(np.argmax(np.diff(values[low : high + 1])))
                    self.cuts[tree, k] = (values[gap] + values[gap + 1]) / 2
                    near = max(1, int(spill * len(values)))
                    self.margins[tree, k] = np.sort(np.abs(values - self.cuts[tree, k]))[near - 1]
                node = 2 * node + (side > self.cuts[tree, node])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves they fall in, over all trees, sorted by row."""
        rows, found = [], []
        for tree in range(self.trees):
            row, node = np.arange(len(vectors)), np.ones(len(vectors), int)
            for level in range(self.depth):
                side = (vectors @ self.directions[tree, level])[row] - self.cuts[tree, node]
                margin = self.margins[tree, node]
                left, right = side <= margin, side > -margin
                row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
            rows.append(row)
            found.append(node + (tree << self.depth + 1))
        rows, found = np.concatenate(rows), np.concatenate(found)
        order = np.lexsort((found, rows))
        return rows[order], found[order]


def _unit(values: np.ndarray, width: int) -> np.ndarray:
    vectors = values.astype(np.float64).reshape(-1, width)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # keeps squares of tiny or huge components finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare(leaf: int, unit: np.ndarray, weight: np.ndarray, others: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links not found in an earlier leaf, summed by weight, and the smallest row reached within the leaf."""
    links, a, b = np.zeros(len(unit), np.int64), [], []
    for start in range(0, len(unit), 256):
        i, j = np.nonzero(unit[start : start + 256] @ unit[start:].T >= cosine)
        i, j = i[i < j] + start, j[i < j] + start
        fresh = np.ones(len(i), bool)
        for k in range(others.shape[1]):
            mine = others[i, k]
            fresh &= ~((mine < leaf) & (mine >= 0) & (others[j] == mine[:, None]).any(1))
        links += np.bincount(i[fresh], weight[j[fresh]], len(unit)).astype(np.int64)
        links += np.bincount(j[fresh], weight[i[fresh]], len(unit)).astype(np.int64)
        a.append(i)
        b.append(j)
    return links, shrink(np.concatenate(a), np.concatenate(b), len(unit))


def _middles(unit: np.ndarray, cosine: float, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Middles of the places where vectors have ``crowd`` links or more, and the links there.

    Every such vector lies within three quarters of the linking angle of a middle."""
    degree = np.concatenate([(unit[k : k + 256] @ unit.T >= cosine).sum(1) for k in range(0, len(unit), 256)])
    close, found, sizes = np.cos(0.75 * np.arccos(cosine)), [], []
    left = degree > crowd
    while left.any():
        top = int(np.argmax(np.where(left, degree, 0)))
        middle = unit[unit @ unit[top] >= cosine].sum(0)
        middle /= np.linalg.norm(middle)
        if unit[top] @ middle < close:
            middle = unit[top]
        found.append(middle)
        sizes.append(degree[top])
        left &= unit @ middle < close
        left[top] = False
    return np.array(found).reshape(-1, unit.shape[1]), np.array(sizes, np.int64)


def _cross(inner: np.ndarray, outer: np.ndarray, a: np.ndarray, b: np.ndarray, cosine: float) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Links between two blocks of vectors with the ids ``a`` and ``b``, some rows of the
    first at a time: where they start, the links, and edges that connect what they connect."""
    for start in range(0, len(inner), 256):
        linked = inner[start : start + 256] @ outer.T >= cosine
        linked &= a[start : start + 256, None] != b
        rest, low, high = linked.copy(), [], []
        while np.count_nonzero(rest) > 20_000:  # take out whole components while links are many
            row = int(rest.sum(1).argmax())
            rows, columns = np.arange(len(rest)) == row, rest[row]
            while True:
                more = rest[:, columns].any(1)
                if (more == rows).all():
                    break
                rows, columns = more, rest[more].any(0)
            ids = np.concatenate([a[start : start + 256][rows], b[columns]])
            low.append(np.full(len(ids), ids.min()))
            high.append(ids)
            rest[rows] = False
        i, j = np.nonzero(rest)
        yield start, linked, np.concatenate([*low, a[start + i]]), np.concatenate([*high, b[j]])


def link_vectors(vectors: DataFrame, cosine: float = 0.9, trees: int = TREES, spill: float = 0.05, seed: int = 7) -> DataFrame:
    """Link vectors with a cosine of ``cosine`` or more.

    ``vectors`` has ``vec_id`` (bigint) and ``embedding`` (array of numbers). Returns
    one row per input row: ``vec_id``, ``n_links``, ``component_id`` (smallest ``vec_id``
    reachable by links, itself included) and ``kept`` (the two are equal).

    Null, empty and zero vectors and those with null, infinite or NaN components link
    with nothing. Vectors of different lengths are never linked. Repeated vectors are
    linked with each other. Trees are learned on ``SAMPLE`` vectors at most; every
    vector outside crowded places is placed in every tree.
    """
    embedding = F.col("embedding").cast("array<double>")
    sound = F.coalesce(F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(embedding, lambda x: x != 0), F.lit(False))
    keys = [F.xxhash64(embedding).alias("k1"), F.xxhash64(embedding, F.lit(1)).alias("k2")]
    rows = vectors.select("vec_id", embedding.alias("embedding"), sound.alias("sound"), *keys)
    points = rows.where("sound and vec_id is not null").groupBy("k1", "k2").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight"), F.first("embedding").alias("embedding")
    )
    points = staged(points, "vectors")
    found = None
    for width, count in points.groupBy(F.size("embedding").alias("width")).count().sort("width").collect():
        own = points.where(F.size("embedding") == width)
        middles = _crowded(own, width, count, cosine, spill, seed)
        if len(middles):
            own = _near_middles(own, width, middles, cosine)
            part = _crowd_links(own, width, len(middles), cosine)
            found = part if found is None else found.union(part)
            own = own.where("home < 0")
            count = own.count()
        if count:
            part = _leaf_links(own, width, count, cosine, trees, spill, seed)
            found = part if found is None else found.union(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = staged(found, "leaf-links")
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(found.select("node", "root"))
    points = points.select("k1", "k2", "node", "weight").join(linked, "node", "left").join(roots, "node", "left")
    answer = rows.select("vec_id", "k1", "k2", "sound").join(points, ["k1", "k2"], "left")
    answer = answer.withColumn("component_id", F.when(F.col("sound"), F.coalesce("root", "node")).otherwise(F.col("vec_id")))
    links = F.when(F.col("sound"), F.col("weight") - 1 + F.coalesce("links", F.lit(0))).otherwise(0)
    return answer.select("vec_id", links.alias("n_links"), "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def _depth(count: int) -> int:
    return max(0, int(np.ceil(np.log2(max(count, 1) / LEAF))))


def _vectors(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    whole = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return _unit(whole.flatten().to_numpy(zero_copy_only=False), width)


def _crowded(points: DataFrame, width: int, count: int, cosine: float, spill: float, seed: int) -> np.ndarray:
    """Middles of all places with more linked vectors than trees keep together."""
    if not _depth(count):
        return np.zeros((0, width))
    crowd = LEAF // 8

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 1):
            middles, sizes = _middles(_vectors(group["embedding"], width), cosine, crowd)
            yield pa.RecordBatch.from_arrays([pa.array(sizes), pa.array(list(middles), pa.list_(pa.float64()))], ["size", "middle"])

    found = _placed(points, width, count, 1, spill, seed).mapInArrow(seek, "size long, middle array<double>").toArrow()
    left = found["middle"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    left = left[np.lexsort((*left.T, -found["size"].to_numpy()))]
    kept, same = [], np.cos(0.5 * np.arccos(cosine))
    while len(left):  # parts of one group have nearly the same middle
        kept.append(left[0])
        left = left[1:][left[1:] @ left[0] < same]
    return np.array(kept).reshape(-1, width)


def _near_middles(points: DataFrame, width: int, middles: np.ndarray, cosine: float) -> DataFrame:
    """``points`` with ``home``, the middle they belong to or -1, and ``near``, all middles whose vectors they can link with."""
    shared = points.sparkSession.sparkContext.broadcast(middles)
    angle = np.arccos(cosine)
    # the angles of _middles and of joined middles add up; a link reaches one linking angle further
    inside, reach = (np.cos(min(k * angle + 1e-9, np.pi)) for k in (1.25, 2.25))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                close = _vectors(batch.column(2), width) @ shared.value.T
                home = np.where(close.max(1) >= inside, close.argmax(1), -1)
                row, near = np.nonzero(close >= reach)
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home), pa.ListArray.from_arrays(pa.array(ends), pa.array(near))], ["node", "weight", "embedding", "home", "near"])

    chosen = points.select("node", "weight", F.col("embedding").cast("array<double>"))
    return staged(chosen.mapInArrow(assign, "node long, weight long, embedding array<double>, home long, near array<long>"), "near-middles")


def _crowd_links(points: DataFrame, width: int, middles: int, cosine: float) -> DataFrame:
    """``node``, ``links`` and ``root`` for all links with a vector that has a home.

    The vectors at home in a place and those near it are dealt into blocks, and each
    block of the first is compared with each of the second."""
    inner, outer = np.ones(middles, np.int64), np.ones(middles, np.int64)
    for blocks, place in ((inner, F.col("home")), (outer, F.explode("near"))):
        for r in points.select(place.alias("place")).where("place >= 0").groupBy("place").count().collect():
            blocks[r["place"]] = -(-r["count"] // BLOCK)
    first = np.cumsum(inner * outer) - inner * outer  # number of each place's first pair of blocks

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                home, salt = (batch.column(k).to_numpy() for k in (3, 5))
                near = batch.column(4)
                own = np.flatnonzero(home >= 0)
                sizes = near.value_lengths().to_numpy()
                for side, row, place in ((0, own, home[own]), (1, np.repeat(np.arange(len(home)), sizes), near.flatten().to_numpy())):
                    across = (inner if side else outer)[place]
                    row, place = np.repeat(row, across), np.repeat(place, across)
                    other = np.arange(len(row)) - np.repeat(np.cumsum(across) - across, across)
                    mine = salt[row] % (outer if side else inner)[place]
                    pair = first[place] + (other * outer[place] + mine if side else mine * outer[place] + other)
                    taken = pa.array(row)
                    yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(np.full(len(row), side)), *(batch.column(k).take(taken) for k in range(4))], ["pair", "side", "node", "weight", "embedding", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 1):
            unit = _vectors(group["embedding"], width)
            side, node, weight, home = (group[name].to_numpy() for name in ("side", "node", "weight", "home"))
            a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
            links, low, high = np.zeros(len(unit), np.int64), [], []
            for start, linked, i, j in _cross(unit[a], unit[b], node[a], node[b], cosine):
                rows = a[start : start + 256]
                links[rows] = (linked @ weight[b].astype(float)).astype(np.int64)
                links[b] += np.where(home[b] < 0, weight[rows].astype(float) @ linked, 0).astype(np.int64)
                low.append(i)
                high.append(j)
            nodes, codes = np.unique(np.concatenate([*low, *high, node]), return_inverse=True)
            edges = sum(map(len, low))
            root = nodes[shrink(codes[:edges], codes[edges : 2 * edges], len(nodes))][codes[2 * edges :]]
            kept = np.flatnonzero((links > 0) | (root != node))
            yield pa.RecordBatch.from_arrays([pa.array(node[kept]), pa.array(links[kept]), pa.array(root[kept])], ["node", "links", "root"])

    dealt = points.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(1 << 40))).mapInArrow(
        deal, "pair long, side long, node long, weight long, embedding array<double>, home long"
    )
    return dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "node long, links long, root long")


def _placed(points: DataFrame, width: int, count: int, trees: int, spill: float, seed: int) -> DataFrame:
    """Every vector in every leaf where it falls, sorted by leaf."""
    sample = points.orderBy(F.xxhash64("node")).limit(SAMPLE).select("embedding").toArrow()
    values = sample["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    depth = _depth(count)
    forest = points.sparkSession.sparkContext.broadcast(Forest(_unit(values, width), depth, trees if depth else 1, spill, seed))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 2000):
                batch = whole.slice(start, 2000)
                row, leaf = forest.value.leaves(_unit(batch.column(2).flatten().to_numpy(zero_copy_only=False), width))
                ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
                leaves = pa.ListArray.from_arrays(pa.array(ends), pa.array(leaf))
                taken = pa.array(row)
                yield pa.RecordBatch.from_arrays([pa.array(leaf), *(c.take(taken) for c in batch.columns), leaves.take(taken)], ["leaf", "node", "weight", "embedding", "leaves"])

    placed = points.select("node", "weight", F.col("embedding").cast("array<double>")).mapInArrow(
        place, "leaf long, node long, weight long, embedding array<double>, leaves array<long>"
    )
    return placed.repartition("leaf").sortWithinPartitions("leaf")


def _leaf_links(points: DataFrame, width: int, count: int, cosine: float, trees: int, spill: float, seed: int) -> DataFrame:
    """``node``, ``links`` and ``root`` of every vector in every leaf where it has links."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, 1):
            unit = _unit(group["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False), width)
            lists = group["leaves"].combine_chunks()
            sizes = np.diff(lists.offsets.to_numpy())
            others = np.full((len(unit), sizes.max()), -1)
            others[np.arange(sizes.max()) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            node = group["node"].to_numpy()
            order = np.argsort(node)  # the smallest row of a group is then its smallest node
            links, root = _compare(group["leaf"][0].as_py(), unit[order], group["weight"].to_numpy()[order], others[order], cosine)
            kept = np.flatnonzero((links > 0) | (root != np.arange(len(root))))
            yield pa.RecordBatch.from_arrays([pa.array(node[order][kept]), pa.array(links[kept]), pa.array(node[order][root[kept]])], ["node", "links", "root"])

    return _placed(points, width, count, trees, spill, seed).mapInArrow(compare, "node long, links long, root long")
