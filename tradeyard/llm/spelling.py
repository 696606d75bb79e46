"""Spelling variants: words of a corpus that differ by one letter, grouped under the common form.

Near words are found with suffix ranks over the vocabulary, every word closed by a
delimiter: all suffixes that begin with a pattern are one interval of ranks, and a letter
put before the pattern maps the interval to another. If two words differ by one letter,
they share the first or the second half of either. So there are two searches, which
match one half exactly and then extend across the other, allowing one error: from the
end of the words to the left, and, over the reversed words, from their start to the right.

Words that share a half share its outer ``KEY`` letters. The vocabulary is dealt to
blocks by these, and large blocks are split, so no task holds more than a few blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeyard.llm.words import code_points, split_words, text_slices
from tradeyard.sinks.stage import staged

KEY = 3
LETTERS = 2 * KEY  # of the shortest words that are compared
BLOCK = 50_000  # words, about
QUERIES = 8192  # searched at a time
# bytes of A-Z, a-z and, followed by one more byte, U+00C0 to U+00FF
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), 0xC3])


def letter_runs(texts: pa.Array) -> pa.Array:
    """The texts with a space for every byte that is not part of a letter A-Z, a-z or U+00C0 to U+00FF."""
    texts = texts.cast(pa.large_string())
    places = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or places[0] == places[-1]:
        return texts
    data = np.frombuffer(texts.buffers()[2], np.uint8)[places[0] : places[-1]]
    kept = LETTER[data]
    kept[1:] |= data[:-1] == 0xC3
    offsets = (places - places[0]).astype(np.int32)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(np.where(kept, data, np.uint8(32))))


def count_words(documents: DataFrame, least: int = 5) -> DataFrame:
    """``word`` and ``n`` for every word that occurs ``least`` times or more in ``text``.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF with A-Z in lower case; runs
    of fewer than ``LETTERS`` letters are not counted. Null texts have none. Repeated
    rows count again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(0)):
                words = split_words(letter_runs(part), ascii_only=True)
                long_enough = pc.greater_equal(pc.utf8_length(words.distinct), LETTERS)
                times = pa.array(np.bincount(words.codes, minlength=len(words.distinct)))
                yield pa.RecordBatch.from_arrays([words.distinct.filter(long_enough), times.filter(long_enough)], ["word", "n"])

    counted = documents.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class SuffixRanks:
    """Backward search over words that are each closed by a delimiter (letter 0)."""

    def __init__(self, words: pa.Array) -> None:
        points, owner = (x[1:] for x in code_points(words))
        self.letters, text = np.unique(points, return_inverse=True)  # the space that closes words is the smallest
        self.size, self.words = len(text), len(words)
        ends = np.flatnonzero(text == 0)
        left = ends[owner] - np.arange(self.size)  # letters up to the delimiter
        rank, step = text, 1
        while step <= left.max():  # rank by the first 1, 2, 4, ... letters
            after = np.zeros(self.size, np.int64)
            inside = np.flatnonzero(left >= step)
            after[inside] = rank[inside + step]
            rank = np.unique(rank * np.int64(self.size + 1) + after, return_inverse=True)[1]
            step *= 2
        order = np.argsort(rank, kind="stable")
        self.before = np.where(order > 0, text[order - 1], 0)  # 0 before the first letter of a word
        self.steps = np.sort(self.before * np.int64(self.size) + np.arange(self.size))
        self.whole = owner[order[self.before == 0]]

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of the patterns with a letter put before them."""
        base = letter * np.int64(self.size)
        return np.searchsorted(self.steps, base + low), np.searchsorted(self.steps, base + high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every letter that stands before a pattern somewhere, with the pattern's place in the input."""
        count, width = len(self.letters), high - low
        few, many = np.flatnonzero(width <= count), np.flatnonzero(width > count)
        shift = np.cumsum(width[few]) - width[few]
        rows = np.arange(width[few].sum()) + np.repeat(low[few] - shift, width[few])
        seen = np.unique(np.repeat(few, width[few]) * count + self.before[rows])
        asked = np.repeat(many, count - 1), np.tile(np.arange(1, count), len(many))
        first, last = self.extend(asked[1], low[asked[0]], high[asked[0]])
        seen = np.concatenate([seen[seen % count > 0], (asked[0] * count + asked[1])[last > first]])
        return seen // count, seen % count

    def near(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, indexed word) that share the query's second half but for one
        letter inserted, deleted or replaced before it."""
        points, owner = (x[1:] for x in code_points(words))
        place = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        text = np.where(self.letters[place] == points, place, len(self.letters))  # a letter unknown here matches nothing
        ends = np.flatnonzero(points == self.letters[0])
        length = np.diff(ends, prepend=-1) - 1
        own = lambda query, done: text[np.maximum(ends[query] - 1 - done, 0)]  # the next letter to the left
        query, low, high = np.arange(len(words)), np.zeros(len(words), np.int64), np.full(len(words), self.words)
        branches = []
        for done in range(int(length.max()) + 1):
            open_ = np.flatnonzero(done >= length[query] // 2)
            q, lo, hi = query[open_], low[open_], high[open_]
            more = done < length[q]
            at, letter = self.letters_before(lo, hi)
            other = ~more[at] | (letter != own(q[at], done))  # of equal letters in a row, the outermost is the one inserted
            at, letter = at[other], letter[other]
            first, last = self.extend(letter, lo[at], hi[at])
            branches.append((q[at], np.full(len(at), done), first, last))
            changed = more[at]
            branches.append((q[at][changed], np.full(changed.sum(), done + 1), first[changed], last[changed]))
            gone = more & ((done + 1 == length[q]) | (own(q, done) != own(q, done + 1)))
            branches.append((q[gone], np.full(gone.sum(), done + 1), lo[gone], hi[gone]))
            going = done < length[query]
            query, low, high = query[going], low[going], high[going]
            low, high = self.extend(own(query, done), low, high)
            query, low, high = (x[low < high] for x in (query, low, high))
        query, done, low, high = map(np.concatenate, zip(*branches))
        found = []
        while len(query):
            ready = done == length[query]
            first, last = self.extend(np.zeros(ready.sum(), np.int64), low[ready], high[ready])
            hit = first < last
            found.append((query[ready][hit], self.whole[first[hit]]))
            query, done, low, high = (x[~ready] for x in (query, done, low, high))
            low, high = self.extend(own(query, done), low, high)
            query, done, low, high = (x[low < high] for x in (query, done + 1, low, high))
        return tuple(map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2


def _search(group: pa.Table) -> pa.Table:
    """Near words of the queries of one block among its indexed words."""
    rows = group.combine_chunks()
    indexed, queries = rows.filter(pc.equal(rows["role"], 0)), rows.filter(pc.equal(rows["role"], 1))
    found = [pa.table({"word": pa.array([], pa.string()), "near": pa.array([], pa.string()), "near_n": pa.array([], pa.int64())})]
    if indexed.num_rows and queries.num_rows:
        words = indexed["word"].combine_chunks()
        ranks = SuffixRanks(words)
        for start in range(0, queries.num_rows, QUERIES):
            part = queries["word"].slice(start, QUERIES).combine_chunks()
            query, near = ranks.near(part)
            found.append(pa.table({"word": part.take(pa.array(query)), "near": words.take(pa.array(near)), "near_n": indexed["n"].take(pa.array(near))}))
    return pa.concat_tables(found)


def _near_at_end(words: DataFrame, blocks: int) -> DataFrame:
    """Pairs of words that share the second half of the first and differ by one letter before it."""
    placed = words.withColumn("block", F.pmod(F.xxhash64(F.right("word", F.lit(KEY))), F.lit(blocks)))
    sizes = placed.groupBy("block").agg(F.ceil(F.count("*") / (2 * BLOCK)).alias("parts"))
    placed = placed.join(sizes, "block").withColumn("own", F.pmod(F.xxhash64("word"), F.col("parts")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    indexed = placed.select("block", F.col("own").alias("part"), every.alias("turn"), F.lit(0).alias("role"), "word", "n")
    queries = placed.select("block", every.alias("part"), F.col("own").alias("turn"), F.lit(1).alias("role"), "word", "n")
    return indexed.union(queries).groupBy("block", "part", "turn").applyInArrow(_search, "word string, near string, near_n long")


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all ordered pairs of ``words`` (distinct, with
    ``n``) that differ by exactly one code point inserted, deleted or replaced."""
    words = words.where(F.length("word") >= LETTERS).select("word", "n")
    blocks = max(1, words.count() // BLOCK)
    turned = _near_at_end(words.withColumn("word", F.reverse("word")), blocks)
    turned = turned.select(F.reverse("word").alias("word"), F.reverse("near").alias("near"), "near_n")
    return _near_at_end(words, blocks).union(turned).distinct()


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Give each word its usual form, if it has one.

    ``words`` has ``word`` and ``n``. A word's ``form`` is its most common near word (of
    several, the first in code-point order) if that is at least ``ratio`` times as common
    as the word; ``root`` is where the forms lead, the word itself if it has none. Also
    returned: ``n``, ``n_near`` (near words) and ``form_n`` (how common the form is).

    Rows that repeat a word are added up and null words left out. Words of fewer than
    ``LETTERS`` code points are returned, but not compared.
    """
    words = staged(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = near.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    usual = F.col("form_n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n")
    )
    found = staged(found, "forms")
    # a form is ``ratio`` times as common, so chains are short; every pass doubles the part of them that is followed
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = staged(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = followed.drop("next")
        if followed.where("next is not null").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
