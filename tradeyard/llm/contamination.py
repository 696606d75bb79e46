"""Finding benchmark passages in documents by approximate matching.

Texts are compared as lower-case letters and digits with single spaces. A passage
may differ from a benchmark item by a number of edits in proportion to the item's
length. Cut into one piece more than that number, at least one piece of the item
must stand in the passage unchanged. One automaton finds all pieces of all items in
a document; around each hit, bit-parallel dynamic programming gives the edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeyard.sinks.stage import staged

NOISE = re.compile(r"[\W_]+")
SHORT = 20  # items with fewer characters count only as whole words, without edits
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff]")  # scripts without spaces between words
BLOCK_CHARS = 4_000_000  # characters of benchmark items searched for at once


def plain(text: str | None) -> str:
    """Lower-case letters and digits, single spaces between words."""
    return NOISE.sub(" ", (text or "").lower()).strip()


def edit_search(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance between ``pattern`` and any stretch of ``text``, and where
    the first such stretch ends. Each bit of the words below is one row of the table."""
    masks: dict[str, int] = {}
    for k, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << k
    full, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    rises, falls, score = full, 0, len(pattern)
    best, end = score, 0
    for k, char in enumerate(text, 1):
        match = masks.get(char, 0)
        diagonal = (((match & rises) + rises) ^ rises) | match | falls
        up, down = falls | ~(diagonal | rises) & full, rises & diagonal
        score += bool(up & last) - bool(down & last)
        up, down = up << 1 & full, down << 1 & full
        rises, falls = down | ~(diagonal | up) & full, up & diagonal
        if score < best:
            best, end = score, k
    return best, end


def find_exact(item: str, text: str) -> int:
    """Where ``text`` holds ``item``, for a short item as whole words; -1 if nowhere."""
    start = text.find(item)
    while start >= 0 and len(item) < SHORT:
        edges = text[max(start - 1, 0) : start + 1] if start else "", text[start + len(item) - 1 : start + len(item) + 1]
        if all(len(edge) < 2 or " " in edge or UNSPACED.search(edge) for edge in edges):
            break
        start = text.find(item, start + 1)
    return start


class Passages:
    """The pieces of benchmark items in one automaton."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float) -> None:
        import ahocorasick

        self.items = [(key, text, int(len(text) * error_rate) if len(text) >= SHORT else 0) for key, text in items]
        self.automaton = ahocorasick.Automaton()
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for start, stop in zip(cuts, cuts[1:]):
                places.setdefault(text[start:stop], []).append((number, start + stop - start))
        for piece, where in places.items():
            self.automaton.add_word(piece, where)
        if places:
            self.automaton.make_automaton()

    def find(self, text: str) -> list[dict]:
        """The closest passage for every item that the text holds within its budget."""
        text = plain(text)
        if not len(self.automaton):
            return []
        spans: dict[int, set[int]] = {}
        for end, where in self.automaton.iter(text):
            for number, stop in where:
                spans.setdefault(number, set()).add(end + 1 - stop)  # where the item would start
        found = []
        for number, starts in spans.items():
            key, item, budget = self.items[number]
            exact = find_exact(item, text)
            if exact < 0 and len(item) < SHORT:
                continue
            best = (0, exact + len(item)) if exact >= 0 else (budget + 1, 0)
            done = None
            for start in sorted(starts) if exact < 0 else ():
                if done is not None and start <= done:
                    continue  # the last window reached as far
                low, high = max(start - budget, 0), start + len(item) + 2 * budget
                distance, end = edit_search(item, text[low:high])
                best = min(best, (distance, low + end))
                done = start + budget // 2
            if best[0] <= budget:
                found.append({"item_id": key, "distance": best[0], "end": best[1]})
        return sorted(found, key=lambda x: x["item_id"])


def _each_block(benchmark: DataFrame, error_rate: float, apply: Callable[[Callable[[str], Column], bool], DataFrame]) -> DataFrame:
    """The rows of ``apply(search, only)`` for every block of the benchmark. Only one block is
    held at a time: where there are several, its rows are staged before the next is read.

    ``search`` makes a text column an array of ``item_id``, ``distance`` (edits) and ``end``
    (where the passage ends in the plain text), one entry per item found; ``only`` tells
    that there is no other block. ``benchmark`` has ``item_id`` and ``text``. Items with
    fewer than ``SHORT`` plain characters are found as whole words without edits. Items
    without id, letters and digits are left out. Null and empty texts hold no passage.
    Repeated items count once; different texts under one id are separate items.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    found = None
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        passages = Passages([(r.item_id, text) for r in sorted(rows) if (text := plain(r.text))], error_rate)
        shared = benchmark.sparkSession.sparkContext.broadcast(passages)
        del rows, passages
        part = apply(_search(shared), blocks == 1)
        if blocks > 1:
            part = staged(part, "passages")
            shared.destroy()
        found = part if found is None else found.union(part)
    return found


def _search(passages: Broadcast) -> Callable[[str], Column]:
    arrow = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("end", pa.int32())]))

    def search(texts: pa.Array) -> pa.Array:
        return pa.array([passages.value.find(text.as_py()) for text in texts], arrow)

    return F.arrow_udf(search, "array<struct<item_id:long,distance:int,end:int>>").asNondeterministic()


def find_passages(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """Every benchmark item in every document: ``doc_id``, ``item_id``, ``distance``, ``end``."""

    def hits(search: Callable[[str], Column], only: bool) -> DataFrame:
        found = documents.select("doc_id", search("text").alias("hits"))
        return found.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")

    return _each_block(benchmark, error_rate, hits)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """The documents that hold no benchmark passage, all their columns unchanged."""
    columns = [F.col(f"`{c}`") for c in documents.columns]
    keys = [F.xxhash64("text").alias("_k1"), F.xxhash64("text", F.lit(1)).alias("_k2")]
    several = []

    def judge(search: Callable[[str], Column], only: bool) -> DataFrame:
        if only:
            return documents.withColumn("_passages", search("text")).where(F.size("_passages") == 0).select(*columns)
        several.append(True)
        return documents.select(*keys, search("text").alias("_passages")).where(F.size("_passages") > 0).select("_k1", "_k2")

    found = _each_block(benchmark, error_rate, judge)
    if not several:
        return found
    return documents.select("*", *keys).join(found.distinct(), ["_k1", "_k2"], "left_anti").select(*columns)
