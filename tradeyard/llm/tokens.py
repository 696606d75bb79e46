"""Token ids of whole texts, with a bounded memory of words already encoded.

Splits at white space never join tokens for tokenizers that drop white space, so
a text's ids are those of its words one after another. Words repeat; the ids of
plain words are kept between texts.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from json import loads
from operator import attrgetter
from struct import Struct

import numpy as np
import pyarrow as pa
import regex

from tradeyard.llm.words import split_words, text_slices

REMEMBERED = 300_000  # words a worker keeps
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]{1,40})([!-&(-/:-@\[-`{-~]{0,3})")
# how byte-level tokenizers cut texts: contractions, then runs of letters, digits, signs and white space
BYTE_LEVEL_WORDS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
ODD_SPACE = re.compile("[\x1c-\x1f]")  # white space to Python but not to tokenizers

ID = attrgetter("id")


def tokenizer_path(path: str | None, name: str) -> str:
    """``path``, or the file called ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer:
    """Encodes texts with a tokenizer file whose model drops white space.

    Texts are encoded a slice at a time: each distinct word of a slice is looked up
    once. Most words that occur a single time in a slice never come back, so only the
    others are remembered.
    """

    def __init__(self, content: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.model = self.tokenizer.model
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() < 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.pack = {n: Struct(f"<{n}{'H' if self.kind.itemsize == 2 else 'I'}").pack for n in range(1, 41)}
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {c: spell(chr(c))[0][0] for c in range(0xC0, 0x100)}
        samples = ["word", "Größe", "déjà", "señor", "Thwhsh", "queque"]
        # the model alone gives the same ids where words are lower-cased and spelt in bytes
        self.model_only = all(self._model(w) == self._whole(w) for w in samples)

    def _model(self, word: str) -> bytes:
        word = word.lower()
        ids = list(map(ID, self.model.tokenize(word if word.isascii() else word.translate(self.spelling))))
        return self.pack[len(ids)](*ids) if len(ids) in self.pack else np.array(ids, self.kind).tobytes()

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _signs(self, signs: str) -> bytes:
        ids = self.known.get(signs)
        if ids is None:
            ids = self.known[signs] = self._whole(signs)
        return ids

    def encode_word(self, word: str) -> bytes:
        if self.model_only and word.isascii() and word.isalpha() and len(word) <= 40:
            return self._model(word)
        plain = PLAIN.fullmatch(word) if self.model_only else None
        if not plain:
            return self._whole(word)
        return self._model(plain[1]) + self._signs(plain[2]) if plain[2] else self._model(word)

    def encode(self, texts: pa.Array, end_id: int) -> Iterator[pa.Array]:
        """The ids of each text and ``end_id`` as little-endian unsigned integers of ``kind``, slice by slice."""
        for part in text_slices(texts):
            words = split_words(part, ascii_only=True, fold=False)
            names = words.distinct.to_numpy(zero_copy_only=False).tolist()
            found = list(map(self.known.get, names))
            often = np.bincount(words.codes, minlength=len(names)) > 1
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            for k in [k for k, ids in enumerate(found) if ids is None]:
                found[k] = self.encode_word(names[k])
                if often[k] and len(names[k]) <= 64:
                    self.known[names[k]] = found[k]
            found.append(np.array([end_id], self.kind).tobytes())
            sizes = np.fromiter(map(len, found), np.int64, len(found)) // self.kind.itemsize
            codes = np.insert(words.codes, words.starts[1:], len(names))  # the end id closes each text like a word
            yield _joined(np.frombuffer(b"".join(found), self.kind), sizes, codes, words.starts + np.arange(len(part) + 1))


def _joined(ids: np.ndarray, sizes: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The ids of the words ``codes[starts[i]:starts[i + 1]]`` as the bytes of row ``i``.

    ``ids`` holds those of all distinct words one after another, ``sizes`` their numbers.
    """
    ends = np.concatenate([[0], np.cumsum(sizes[codes])])
    place = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], sizes[codes]) + np.arange(ends[-1])
    rows = ends[starts] * ids.itemsize
    kind, width = (pa.binary(), np.int32) if rows[-1] < 1 << 31 else (pa.large_binary(), np.int64)
    return pa.Array.from_buffers(kind, len(starts) - 1, [None, pa.py_buffer(rows.astype(width)), pa.py_buffer(ids[place])]).cast(pa.binary())


@lru_cache(maxsize=2)
def word_tokenizer(content: str) -> WordTokenizer:
    """One tokenizer per worker process and file content."""
    return WordTokenizer(content)


class ByteTokenizer:
    """Encodes texts with a byte-level tokenizer file and gets them back without loss.

    Control strings in a text are encoded as ordinary characters.
    """

    def __init__(self, content: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        self.size = self.tokenizer.get_vocab_size()
        self.kind = np.dtype("<u2" if self.size < 1 << 16 else "<u4")
        cut = loads(content)["pre_tokenizer"] or {}
        self.by_word = cut.get("type") == "ByteLevel" and cut["use_regex"] and not cut["add_prefix_space"]
        self.known: dict[str, bytes] = {}
        # the vocabulary spells printable bytes as themselves and the others as letters from 256 on
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
        self.pieces = {i: bytes(map(byte.get, piece)) for piece, i in self.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.pieces |= {i: token.content.encode() for i, token in self.tokenizer.get_added_tokens_decoder().items()}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def _learn(self, word: str) -> bytes:
        ids = self._whole(word)
        if len(word) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned integers of ``kind``."""
        if not self.by_word or ODD_SPACE.search(text):
            return self._whole(text)
        words = BYTE_LEVEL_WORDS.findall(text)
        found = list(map(self.known.get, words))
        if None in found:
            found = [ids if ids is not None else self.known.get(word) or self._learn(word) for word, ids in zip(words, found)]
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_tokenizer(content: str) -> ByteTokenizer:
    """One tokenizer per worker process and file content."""
    return ByteTokenizer(content)
