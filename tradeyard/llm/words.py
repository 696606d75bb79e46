"""Words of Arrow text batches as dictionary codes.

Text repeats its words, so scorers that work inside words look at each distinct
word of a slice once and spread the result over its occurrences. A slice holds
a bounded number of bytes whatever the number or length of the texts, except
that a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 6 << 20
SPACE = 32


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of ``texts`` of about ``max_bytes`` each; null texts read as empty."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


@dataclass
class Words:
    """``codes[starts[i]:starts[i + 1]]`` are the words of text ``i``, as positions in ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        """The text that each word stands in."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum over its words of ``values`` (one row per distinct word)."""
        totals = np.zeros((len(self.codes) + 1, *values.shape[1:]))
        np.cumsum(values[self.codes], axis=0, out=totals[1:])
        return totals[self.starts[1:]] - totals[self.starts[:-1]]


def split_words(texts: pa.Array, ascii_only: bool = False, fold: bool = True) -> Words:
    """Split lower-cased texts at white space. ``ascii_only`` folds A-Z only and
    splits at the six ASCII white-space characters only; then, without ``fold``, words stay as they are."""
    texts = pc.fill_null(texts, "")
    # trimmed first: splitting reads past the end of texts that close with several white-space characters
    if ascii_only:
        lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts) if fold else texts))
    else:
        lists = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten()
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    if not full.all():  # an empty text gives one empty word
        owners = np.repeat(np.arange(len(lengths)), lengths)
        lengths = np.bincount(owners[full], minlength=len(lengths))
        flat = flat.filter(pa.array(full))
    encoded = flat.dictionary_encode()
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return Words(encoded.dictionary, encoded.indices.to_numpy(zero_copy_only=False), starts)


def code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words as one array of code points with a space before, between and after
    them, and for each position the number of the word it belongs to (the space
    that closes a word belongs to it; the leading space to word 0)."""
    one = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    joined = f" {pc.binary_join(one, ' ')[0].as_py()} "
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    closed = np.cumsum(points == SPACE)
    word = np.maximum(closed - 1 - (points == SPACE), 0)
    return points, word


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of a public 64-bit mixing function)."""
    values = values.astype(np.uint64, copy=True)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word: the sum of a random value for every byte at its place."""
    words = words.cast(pa.large_string())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    if not len(words) or offsets[0] == offsets[-1]:
        return np.zeros(len(words), np.uint64)
    letters = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    lengths = np.diff(offsets)
    place = (np.arange(len(letters)) - np.repeat(offsets[:-1] - offsets[0], lengths)).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(place * np.uint64(256) + letters + np.uint64(1)))])
    return sums[offsets[1:] - offsets[0]] - sums[offsets[:-1] - offsets[0]]
