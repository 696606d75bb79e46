"""Fill-in-the-middle examples from a store of compressed text frames.

A text is kept as frames, each compressed on its own and cut between units (a word
with the white space before it), with the units and characters up to the end of each.
The counts say in which frame a cut falls, so only that frame is opened to make it;
all others move to their new place as they are. Frames one after another are again a
valid compressed stream, so an example is written by joining its frames.

A text becomes prefix, middle and suffix, marked and put in one of two orders::

    psm  <P>prefix<S>suffix<M>middle
    spm  <S>suffix<P>prefix<M>middle

or stays plain. All choices follow from a hash of the seed and ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FRAME_BYTES = 64 << 10  # of text; a longer unit is not cut
PREFIX, SUFFIX, MIDDLE = MARKS = [b"<P>", b"<S>", b"<M>"]
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


@lru_cache(maxsize=1)
def _tools() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor, list[bytes]]:
    """One compressor and decompressor per worker, and the marks as frames."""
    make = zstandard.ZstdCompressor(level=3)
    return make, zstandard.ZstdDecompressor(), [make.compress(mark) for mark in MARKS]


def unit_ends(text: bytes) -> np.ndarray:
    """Where the units of a text end: after each word, and after white space that no word follows."""
    if not text:
        return np.zeros(0, np.int64)
    blank = SPACE[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(blank[1:] & ~blank[:-1]) + 1, len(text))


def characters(text: bytes) -> int:
    return int(np.count_nonzero(np.frombuffer(text, np.int8) >= -64))  # all but the bytes that continue one


def _frames(text: bytes) -> tuple[list[int], list[int], list[bytes]]:
    """Units and characters up to the end of each frame, and the frames."""
    ends = unit_ends(text)
    wanted = np.searchsorted(ends, np.arange(FRAME_BYTES, len(text), FRAME_BYTES))
    last = np.unique(np.append(wanted, len(ends) - 1)) if len(ends) else wanted
    cuts = [0, *ends[last].tolist()]
    parts = [text[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
    return (last + 1).tolist(), np.cumsum([characters(x) for x in parts]).tolist(), [_tools()[0].compress(x) for x in parts]


def text_frames(documents: DataFrame) -> DataFrame:
    """Texts as frames: ``doc_id``, ``units`` and ``chars`` (up to the end of each frame),
    ``marked`` (whether the text holds one of the marks) and ``frames``.

    A null or empty text has no frames. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(x.as_py() or "").encode() for x in batch.column(1)]
            made = [_frames(text) for text in texts]
            marked = [any(mark in text for mark in MARKS) for text in texts]
            columns = [pa.array([x[k] for x in made], pa.list_(kind)) for k, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns[:2], pa.array(marked, pa.bool_()), columns[2]], ["doc_id", "units", "chars", "marked", "frames"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(store, f"doc_id {kind}, units array<long>, chars array<long>, marked boolean, frames array<binary>")


def _split(frames: list[bytes], units: list[int], chars: list[int], at: int) -> tuple[list[bytes], list[bytes], int]:
    """The frames before and after unit ``at``, and the characters before it."""
    k = int(np.searchsorted(units, at))
    if not at or units[k] == at:
        k = k + 1 if at else 0
        return frames[:k], frames[k:], chars[k - 1] if k else 0
    make, open_, _ = _tools()
    text = open_.decompress(frames[k])
    cut = int(unit_ends(text)[at - (units[k - 1] if k else 0) - 1])
    return [*frames[:k], make.compress(text[:cut])], [make.compress(text[cut:]), *frames[k + 1 :]], (chars[k - 1] if k else 0) + characters(text[:cut])


def arrange(doc_id: object, units: list[int], chars: list[int], marked: bool, frames: list[bytes], seed: int, rate: int, spm_rate: int) -> tuple:
    """Form, characters of prefix and middle, and output frames of one text."""
    count = units[-1] if units else 0
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, use, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not count or marked or use % 100 >= rate:
        return "plain", None, None, frames
    low, high = sorted((one % (count + 1), two % (count + 1)))
    head, suffix, inner = _split(frames, units, chars, high)
    # the cut at ``high`` may have shortened the last frame before it
    prefix, middle, before = _split(head, [*units[: len(head) - 1], high][: len(head)], [*chars[: len(head) - 1], inner][: len(head)], low)
    begin, then, last = _tools()[2]
    if order % 100 < spm_rate:
        return "spm", before, inner - before, [then, *suffix, begin, *prefix, last, *middle]
    return "psm", before, inner - before, [begin, *prefix, then, *suffix, last, *middle]


def fill_in_middle(stored: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """One example per stored text.

    ``stored`` comes from :func:`text_frames`, best written and read back. ``rate`` per
    cent of the texts are cut, ``spm_rate`` per cent of those in the order spm. Empty
    texts and texts that hold a mark stay plain, so the marks of an example are always
    its own.

    Returns ``doc_id``, ``n`` (units), ``form``, ``prefix_chars`` and ``middle_chars``
    (null if plain) and ``output``, the example as frames; :func:`frame_text` gives its
    text. Rows with the same ``doc_id`` are cut alike if they are equally long; a null
    one counts as an empty name.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch.column(k).to_pylist() for k in range(5))))
            made = [arrange(*row, seed, rate, spm_rate) for row in rows]
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()))
            columns = [pa.array([x[k] for x in made], kind) for k, kind in enumerate(kinds)]
            count = pa.array([row[1][-1] if row[1] else 0 for row in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), count, *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = stored.schema["doc_id"].dataType.simpleString()
    rows = stored.select("doc_id", "units", "chars", "marked", "frames")
    return rows.mapInArrow(cut, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def restore(output: list[bytes], form: str) -> list[bytes]:
    """The frames of the text that an example was made from, found by its marks."""
    if form == "plain":
        return output
    open_ = _tools()[1]
    short = [k for k, frame in enumerate(output) if zstandard.frame_content_size(frame) == len(PREFIX)]
    place = {text: k for k in short if (text := open_.decompress(output[k])) in MARKS}
    p, s, m = (place[mark] for mark in MARKS)
    if form == "psm":
        return output[p + 1 : s] + output[m + 1 :] + output[s + 1 : m]
    return output[p + 1 : m] + output[m + 1 :] + output[s + 1 : p]


def digest(frames: list[bytes]) -> str:
    """Hex SHA-256 of the text in the frames, which are opened one at a time."""
    seen, open_ = sha256(), _tools()[1]
    for frame in frames:
        seen.update(open_.decompress(frame))
    return seen.hexdigest()


@F.arrow_udf(T.StringType())
def frame_text(frames: pa.Array) -> pa.Array:
    """The text in a column of frames."""
    return pa.array([b"".join(map(_tools()[1].decompress, x)).decode() for x in frames.to_pylist()], pa.string())


@F.arrow_udf(T.StructType().add("output", "string").add("restored", "string"))
def digests(output: pa.Array, form: pa.Array) -> pa.Array:
    """Digests of examples and of the texts rebuilt from them."""
    rows = list(zip(output.to_pylist(), form.to_pylist()))
    return pa.StructArray.from_arrays([pa.array([digest(x) for x, _ in rows], pa.string()), pa.array([digest(restore(x, kind)) for x, kind in rows], pa.string())], ["output", "restored"])
