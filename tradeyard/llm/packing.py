"""Packing documents into fixed-length training sequences with a controlled mixture.

Each source is a queue of tokens. Deficit round-robin serves every queue once per
round, a round being one window of ``length`` tokens: a source is owed its share of
the window, takes whole tokens, and the fraction it is still owed is carried to the
next round. What a source has taken after ``r`` of ``R`` rounds is therefore
``floor(r * T / R)`` for its ``T`` tokens, so any task can continue the schedule in the
middle: it needs each source's total and the tokens queued before its own rows, not
the windows before. Laid end to end, the rounds are cut into full sequences.

With target weights, sources run dry at different times; each time one does, the
others share the windows by their weights, and the schedule starts a new phase.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeyard.llm.tokens import tokenizer_path, word_tokenizer
from tradeyard.sinks.stage import staged


def _token_rows(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Token ids per document, with the task that encoded it and the tokens of the
    same source that this task queued before."""
    with open(tokenizer, encoding="utf-8") as file:
        content = documents.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(content.value)
        task, queued = TaskContext.get().partitionId(), {}
        for batch in batches:
            done = 0
            for ids in words.encode(batch.column(2), end_id):
                lengths = (pc.binary_length(ids).to_numpy() // words.kind.itemsize).tolist()
                rows = batch.slice(done, len(ids))
                done += len(ids)
                before = []
                for source, length in zip(rows.column(1).to_pylist(), lengths):
                    before.append(queued.get(source, 0))
                    queued[source] = before[-1] + length
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array([task] * len(ids), pa.int32()), pa.array(before, pa.int64()), pa.array(lengths, pa.int64()), ids],
                    ["doc_id", "source", "task", "before", "doc_tokens", "ids"],
                )

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.col("source").cast("string").alias("source"), "text")
    return staged(rows.mapInArrow(encode, f"doc_id {doc_id}, source string, task int, before long, doc_tokens long, ids binary"), "tokens")


@dataclass
class Phase:
    """A stretch of rounds with fixed shares."""

    begins: np.ndarray  # per source, tokens queued before this phase
    tokens: np.ndarray  # per source, tokens served in it
    rounds: int
    position: int  # tokens of all sources before it

    def taken(self, rounds: np.ndarray, sources: slice | int = slice(None)) -> np.ndarray:
        """Tokens that the sources have taken after so many rounds: rounds x sources."""
        whole, rest = np.divmod(self.tokens[sources], self.rounds)  # keeps products within 64 bits
        rounds = rounds if isinstance(sources, int) else rounds[:, None]
        return rounds * whole + rounds * rest // self.rounds


def plan_phases(totals: list[int], weights: list[float], length: int) -> list[Phase]:
    """Phases in which the sources are served by ``weights`` until each has run dry."""
    left, begins, position, phases = list(totals), np.zeros(len(totals), np.int64), 0, []
    while any(left):
        active = [k for k, n in enumerate(left) if n]
        first = min(active, key=lambda k: left[k] / weights[k])
        served = [min(n, round(left[first] / weights[first] * weights[k])) if n else 0 for k, n in enumerate(left)]
        served[first] = left[first]
        total = sum(served)
        phases.append(Phase(begins.copy(), np.array(served, np.int64), -(-total // length), position))
        begins += served
        left = [n - s for n, s in zip(left, served)]
        position += total
    return phases


def cut_pieces(phases: list[Phase], source: int, start: int, stop: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where tokens ``start`` to ``stop`` of a source's queue are cut, and each piece's place in the stream."""
    cuts, places = [], []
    for phase in phases:
        low = max(start - int(phase.begins[source]), 0)
        high = min(stop - int(phase.begins[source]), int(phase.tokens[source]))
        if low >= high:
            continue
        total = int(phase.tokens[source])
        rounds = np.arange(-(-(low + 1) * phase.rounds // total) - 1, -(-high * phase.rounds // total))
        now, then = phase.taken(rounds), phase.taken(rounds + 1)
        begin, end = np.maximum(now[:, source], low), np.minimum(then[:, source], high)
        place = phase.position + then[:, :source].sum(1) + now[:, source:].sum(1) + begin - now[:, source]
        kept = end > begin
        begin, end, place = begin[kept], end[kept], place[kept]
        # a stretch that runs over the end of a sequence is cut there
        parts = (place + end - begin - 1) // length - place // length + 1
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(place, parts)
        moved = np.where(nth > 0, (first // length + nth) * length, first)
        cuts.append(np.repeat(begin, parts) + moved - first + int(phase.begins[source]))
        places.append(moved)
    return np.concatenate(cuts), np.concatenate(places)


def pack_documents(
    documents: DataFrame, length: int = 4096, end_id: int = 2, tokenizer: str | None = None, weights: dict[str | None, float] | None = None
) -> DataFrame:
    """Pack all tokens of all documents into sequences of ``length`` tokens.

    ``documents`` has ``doc_id``, ``text`` and ``source``. Every window follows the
    target proportions in ``weights`` (by default those of the corpus, so that no
    source runs dry early). Only the last sequence can be short.

    Returns one row per piece: ``doc_id``, ``start`` (its document's tokens before
    it), ``length``, ``doc_tokens`` (the document's tokens with the end id),
    ``sequence_id``, ``offset`` in the sequence, and ``ids`` (little-endian unsigned
    32-bit integers).

    A null text is empty and gives the end id alone; a null source is a source of
    its own; repeated rows are packed as often as they occur; an empty table gives
    no rows. The sources' names and totals pass through the driver, so ``source``
    must be a label, not a key.
    """
    rows = _token_rows(documents, tokenizer_path(tokenizer, "word_bpe_49k.json"), end_id)
    by_task = rows.groupBy("source", "task").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = staged(by_task.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0))), "queues")
    totals = {r.source: r.total for r in by_task.groupBy("source").agg(F.sum("tokens").alias("total")).collect()}
    names = sorted(totals, key=lambda x: (x is not None, x or ""))
    share = [float((weights or totals).get(x, 1e-9)) for x in names]
    plan = documents.sparkSession.sparkContext.broadcast(
        (names, plan_phases([totals[x] for x in names], share, length))
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, phases = plan.value
        number = {name: k for k, name in enumerate(names)}
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                source, queued, tokens, ids = (batch.column(k).to_pylist() for k in (1, 2, 3, 4))
                found = [cut_pieces(phases, number[s], q, q + n, length) for s, q, n in zip(source, queued, tokens)]
                count = np.array([len(cuts) for cuts, _ in found])
                row = np.repeat(np.arange(len(found)), count)
                start = np.concatenate([cuts for cuts, _ in found]) - np.array(queued)[row]
                place = np.concatenate([places for _, places in found])
                before = np.cumsum([0, *tokens])
                at = np.append(start + before[row], before[-1])
                kind = "<u2" if sum(map(len, ids)) == 2 * before[-1] else "<u4"
                data = np.frombuffer(b"".join(ids), kind).astype("<u4")
                pieces = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer((4 * at).astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(start), pa.array(np.diff(at)), pa.array(np.array(tokens)[row]), pa.array(place // length), pa.array(place % length), pieces],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    placed = rows.join(by_task.select(F.col("source").alias("_source"), F.col("task").alias("_task"), "base"), F.col("source").eqNullSafe(F.col("_source")) & (F.col("task") == F.col("_task")))
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return placed.select("doc_id", "source", (F.col("base") + F.col("before")).alias("queued"), "doc_tokens", "ids").mapInArrow(
        pack, f"doc_id {doc_id}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
