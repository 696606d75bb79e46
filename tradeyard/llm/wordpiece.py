"""Word-piece token counts by a linear longest-match automaton.

The vocabulary is a trie with one root for the start of a word and one for the rest.
Where no longer match exists, a node's failure link leads to the node that remains
after the greedy pieces before it are popped, and the number of those pieces is
stored with the link. Counting a word's pieces therefore reads each of its bytes
once and never builds a piece. All distinct words of a slice advance together.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeyard.llm.tokens import tokenizer_path
from tradeyard.llm.words import split_words, text_slices

START, REST = 0, 1  # the two roots


@dataclass
class PieceAutomaton:
    """``edges`` are sorted keys of node * 256 + byte, ``targets`` the nodes they lead to."""

    edges: np.ndarray
    targets: np.ndarray
    failure: np.ndarray
    popped: np.ndarray

    @classmethod
    def build(cls, starts: set[bytes], rests: set[bytes]) -> PieceAutomaton:
        """From the pieces that start words and those that continue them; single bytes are always pieces."""
        single = {bytes([b]) for b in range(256)}
        children: list[dict[int, int]] = [{}, {}]
        final = [False, False]
        for root, pieces in ((START, starts | single), (REST, rests | single)):
            for piece in sorted(pieces - {b""}):
                node = root
                for byte in piece:
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                        final.append(False)
                    node = children[node][byte]
                final[node] = True
        failure, popped = [REST] * len(children), [0] * len(children)
        level = [START, REST]
        while level:
            deeper = []
            for node in level:
                for byte, child in children[node].items():
                    if final[child]:
                        failure[child], popped[child] = REST, 1
                    else:  # pop until the rest can be continued with this byte
                        at, count = failure[node], popped[node]
                        while byte not in children[at]:
                            at, count = failure[at], count + popped[at]
                        failure[child], popped[child] = children[at][byte], count
                    deeper.append(child)
            level = deeper
        keys = np.array([(node << 8 | byte, child) for node, own in enumerate(children) for byte, child in own.items()], np.int64)
        keys = keys[np.argsort(keys[:, 0])]
        return cls(keys[:, 0].astype(np.int32), keys[:, 1].astype(np.int32), np.array(failure, np.int32), np.array(popped, np.int32))

    def counts(self, words: pa.Array) -> np.ndarray:
        """Number of greedy pieces of each word."""
        words = words.cast(pa.large_binary())
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
        letters = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")  # words that have ended drop off the end
        start, length = offsets[:-1][order], length[order]
        node, pieces = np.full(len(order), START, np.int32), np.zeros(len(order), np.int64)
        for place in range(int(length[0]) if len(length) else 0):
            active = int(np.searchsorted(-length, -place, side="left"))
            waiting = np.arange(active)
            byte = letters[start[:active] + place].astype(np.int32)
            while len(waiting):
                key = node[waiting] << 8 | byte[waiting]
                at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
                found = self.edges[at] == key
                node[waiting[found]] = self.targets[at[found]]
                waiting = waiting[~found]
                pieces[waiting] += self.popped[node[waiting]]
                node[waiting] = self.failure[node[waiting]]
        open_words = np.flatnonzero(length > 0)
        while len(open_words):  # pop what is left of each word
            pieces[open_words] += self.popped[node[open_words]]
            node[open_words] = self.failure[node[open_words]]
            open_words = open_words[node[open_words] != REST]
        result = np.empty(len(order), np.int64)
        result[order] = pieces
        return result


def byte_level_pieces(content: str) -> tuple[set[bytes], set[bytes]]:
    """Pieces of a byte-level vocabulary file: those after a space start words, the others continue them."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    spelling = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    vocabulary = json.loads(content)["model"]["vocab"]
    pieces = {bytes(map(spelling.__getitem__, token)) for token in vocabulary if all(c in spelling for c in token)}
    return {p[1:] for p in pieces if p[:1] == b" " and b" " not in p[1:]}, {p for p in pieces if b" " not in p}


def count_tokens(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_words`` (separated by white space) and ``n_tokens`` of every document.

    Texts are lower-cased. ``vocabulary`` is a byte-level tokenizer file. Null, empty and
    blank texts have no words and no tokens; repeated rows stay.
    """
    with open(tokenizer_path(vocabulary, "byte_bpe_50k.json"), encoding="utf-8") as file:
        automaton = documents.sparkSession.sparkContext.broadcast(PieceAutomaton.build(*byte_level_pieces(file.read())))

    def count(texts: pa.Array) -> pa.Array:
        words, tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in text_slices(texts):
            split = split_words(part)
            words.append(np.diff(split.starts))
            tokens.append(split.sums(automaton.value.counts(split.distinct)).astype(np.int64))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(words)), pa.array(np.concatenate(tokens))], ["n_words", "n_tokens"])

    counted = F.arrow_udf(count, "n_words long, n_tokens long").asNondeterministic()
    return documents.select("doc_id", counted("text").alias("c")).select("doc_id", "c.*")
