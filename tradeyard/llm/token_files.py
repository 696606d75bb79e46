"""Token ids of a corpus in compact files that can be read from any position.

Ids are written with a canonical Huffman code built from their counts over the whole
corpus, with no code longer than a decoding table can index. Below the folder lie

* ``code``: the length of every id's code word; canonical codes need no more,
* ``blocks``: runs of whole documents, each decodable on its own: the documents' ids
  and token counts, the bits, and the bit offset of every ``STEP``-th token,
* ``shards``: for every writing task, the tokens that the tasks before it wrote.

Documents lie in ascending ``doc_id`` order, so a token's position in the corpus names
its block and, through the offsets, a place to start decoding a few tokens before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.llm.tokens import tokenizer_path, word_tokenizer
from tradeyard.session import bound_batches
from tradeyard.sinks.stage import staged

LIMIT = 16  # bits of the longest code word, unless the vocabulary needs more
STEP = 128  # tokens between two bit offsets
BLOCK = 1 << 17  # tokens after which a block ends


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits per symbol of an optimal prefix code without words longer than ``limit``.

    Package-merge: every level pairs up the cheapest items of the level below and adds
    all symbols again; a symbol's code is as long as it is often among the cheapest
    ``2 n - 2`` items of the top level and what they are made of.
    """
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    weights = counts[order].astype(np.int64)
    merged, symbols = weights, [np.ones(len(weights), bool)]
    for _ in range(limit - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
        items = np.concatenate([weights, pairs])
        place = np.argsort(items, kind="stable")
        merged = items[place]
        symbols.append(place < len(weights))
    lengths, chosen = np.zeros(len(counts), np.int64), 2 * len(weights) - 2
    for own in reversed(symbols):
        single = int(own[:chosen].sum())
        lengths[order[:single]] += 1
        chosen = 2 * (chosen - single)
    return lengths


class Code:
    """The canonical code for given lengths: shorter words first, ids ascending within a length."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        order = np.lexsort([ids, lengths])
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        self.limit = int(lengths[-1]) if len(lengths) else 1
        span = 1 << (self.limit - lengths)  # table places that begin with the word
        first = np.cumsum(span) - span
        self.words = np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.words[ids] = first >> (self.limit - lengths)
        self.lengths = np.zeros(len(self.words), np.int64)
        self.lengths[ids] = lengths
        kind = np.uint16 if len(self.words) <= 1 << 16 else np.uint32
        self.symbol_at = np.resize(np.repeat(ids, span), 1 << self.limit).astype(kind)
        self.length_at = np.resize(np.repeat(lengths, span), 1 << self.limit)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits in 32-bit units and the bit offset of every ``STEP``-th id."""
        size = self.lengths[ids]
        ends = np.cumsum(size)
        at = ends - size
        placed = self.words[ids] << (64 - (at & 31) - size).astype(np.uint64)
        unit = at >> 5
        first = np.flatnonzero(np.diff(unit, prepend=-1))
        placed = np.bitwise_or.reduceat(placed, first)
        units = np.zeros((int(ends[-1]) >> 5) + 2, "<u4")
        units[unit[first]] |= (placed >> np.uint64(32)).astype(np.uint32)
        units[unit[first] + 1] |= placed.astype(np.uint32)
        return units, at[::STEP]

    def decode(self, units: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
        """``count`` ids from the first offset on; all stretches between offsets advance together."""
        beyond = STEP * self.limit // 32 + 2  # the last stretch may be short
        units = np.concatenate([units, np.zeros(beyond, np.uint32)]).astype(np.uint64)
        window = units[:-1] << np.uint64(32) | units[1:]
        at, mask = offsets.astype(np.int64), np.uint64((1 << self.limit) - 1)
        found = np.empty((min(STEP, count), len(at)), self.symbol_at.dtype)
        for row in found:
            peek = window[at >> 5] >> (64 - self.limit - (at & 31)).astype(np.uint64) & mask
            row[:] = self.symbol_at[peek]
            at = at + self.length_at[peek]
        return found.T.ravel()[:count]


def _encoded(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id``, a number that orders rows of equal ``doc_id``, and the token ids in bytes."""
    bound_batches(documents.sparkSession)
    content = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(content.value)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            done = 0
            for ids in words.encode(batch.column(1), end_id):
                rows = batch.column(0).slice(done, len(ids))
                done += len(ids)
                yield pa.RecordBatch.from_arrays([rows, pa.array(np.arange(row, row + len(ids))), ids], ["doc_id", "row", "ids"])
                row += len(ids)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return staged(documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, row long, ids binary"), "token-ids")


def _flat(ids: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a binary column and the number in each row."""
    places = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1]
    sizes = np.diff(places) // kind.itemsize
    return np.frombuffer(ids.buffers()[2], kind, int(sizes.sum()), int(places[0])), sizes


def _id_counts(rows: DataFrame, kind: np.dtype, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids in use and how often each occurs in the corpus, from one count per task and id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(_flat(batch.column(0), kind)[0], minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "count"])

    counted = rows.select("ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return counted["id"].to_numpy(), counted["count"].to_numpy()


def write_token_files(documents: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2) -> None:
    """Encode all texts, each closed by ``end_id``, and write them to the new folder ``path``.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text gives the end id alone. A null ``doc_id`` comes first; rows that repeat
    one follow each other, each as a document of its own. An empty table gives
    files without rows.

    Through the driver pass one count per id of the vocabulary and one total per task.
    """
    spark = documents.sparkSession
    with open(tokenizer_path(tokenizer, "word_bpe_49k.json"), encoding="utf-8") as file:
        content = file.read()
    own = word_tokenizer(content)
    kind = own.kind
    rows = _encoded(documents, content, end_id)
    ids, counts = _id_counts(rows, kind, max(own.tokenizer.get_vocab_size(), end_id + 1))
    lengths = code_lengths(counts, max(LIMIT, len(ids).bit_length()))
    spark.createDataFrame(pa.table({"id": ids, "bits": lengths})).coalesce(1).write.parquet(f"{path}/code")
    code = spark.sparkContext.broadcast(Code(ids, lengths))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before, held, waiting = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            names = pa.concat_arrays([name for name, _, _ in held])
            sizes = np.concatenate([size for _, size, _ in held])
            units, offsets = code.value.encode(np.concatenate([x for _, _, x in held]))
            one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([before]), pa.array([int(sizes.sum())]), one(names), one(pa.array(sizes.astype(np.int64))), one(pa.array(offsets)), pa.array([units.tobytes()], pa.binary())],
                ["shard", "before", "n_tokens", "doc_ids", "doc_tokens", "offsets", "bits"],
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            ids, sizes = _flat(batch.column(1), kind)
            ends = np.cumsum(sizes)
            start = 0
            while start < len(sizes):
                done = ends[start - 1] if start else 0
                stop = min(int(np.searchsorted(ends, done + BLOCK - waiting)) + 1, len(sizes))
                held.append((batch.column(0).slice(start, stop - start), sizes[start:stop], ids[done : ends[stop - 1]]))
                waiting += int(ends[stop - 1] - done)
                start = stop
                if waiting >= BLOCK:
                    yield block()
                    before, held, waiting = before + waiting, [], 0
        if held:
            yield block()

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    ordered = rows.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "ids")
    made = ordered.mapInArrow(blocks, f"shard int, before long, n_tokens long, doc_ids array<{doc_id}>, doc_tokens array<long>, offsets array<long>, bits binary")
    made.write.option("compression", "none").parquet(f"{path}/blocks")  # coded bits do not shrink again
    totals = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_tokens").alias("tokens")).toPandas().sort_values("shard")
    begins = pa.table({"shard": pa.array(totals.shard, pa.int32()), "begins": pa.array(totals.tokens.cumsum() - totals.tokens, pa.int64())})
    spark.createDataFrame(begins).coalesce(1).write.parquet(f"{path}/shards")


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``begins``, the tokens before each in the whole corpus."""
    shards = F.broadcast(spark.read.parquet(f"{path}/shards"))  # one row per writing task
    return spark.read.parquet(f"{path}/blocks").join(shards, "shard").withColumn("begins", F.col("begins") + F.col("before"))


def _read_code(spark: SparkSession, path: str):
    table = spark.read.parquet(f"{path}/code").toArrow()
    return spark.sparkContext.broadcast(Code(table["id"].to_numpy(), table["bits"].to_numpy()))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a folder: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    code = _read_code(spark, path)
    blocks = _blocks(spark, path)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                begins, names, sizes, offsets, bits = (batch.column(c)[k] for c in range(5))
                sizes = sizes.values.to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes)])
                ids = code.value.decode(np.frombuffer(bits.as_buffer(), "<u4"), offsets.values.to_numpy(), int(ends[-1])).astype("<u4")
                kind, places = (pa.binary(), np.int32) if ends[-1] < 1 << 29 else (pa.large_binary(), np.int64)
                texts = pa.Array.from_buffers(kind, len(sizes), [None, pa.py_buffer((4 * ends).astype(places)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [names.values, pa.array(ends[:-1] + begins.as_py()), pa.array(sizes), texts.cast(pa.binary())], ["doc_id", "start", "n_tokens", "ids"]
                )

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    rows = blocks.select("begins", "doc_ids", "doc_tokens", "offsets", "bits")
    return rows.mapInArrow(read, f"doc_id {kind}, start long, n_tokens long, ids binary")


def read_span(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of the corpus, for looking into a place: only the
    blocks that hold them are decoded, from the nearest bit offset on."""
    code = _read_code(spark, path).value
    held = _blocks(spark, path).where(f"begins < {stop} and begins + n_tokens > {start}").orderBy("begins")
    found = [np.zeros(0, np.int64)]
    for row in held.select("begins", "n_tokens", "offsets", "bits").toLocalIterator():
        low, high = max(start - row.begins, 0), min(stop - row.begins, row.n_tokens)
        skipped = low // STEP
        offsets = np.array(row.offsets[skipped : -(-high // STEP)])
        found.append(code.decode(np.frombuffer(row.bits, "<u4"), offsets, high - skipped * STEP)[low - skipped * STEP :].astype(np.int64))
    return np.concatenate(found)
