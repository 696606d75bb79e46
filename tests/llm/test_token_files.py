"""Coded token files on small made-up texts."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tradeyard.llm import jobs, token_files
from tradeyard.llm.tokens import WordTokenizer


@given(st.lists(st.integers(1, 10**9), min_size=1, max_size=60), st.integers(6, 12))
def test_code_words_are_short_and_cost_the_least(counts, limit):
    counts = np.array(counts)
    bits = token_files.code_lengths(counts, limit)
    assert bits.max() <= limit and (2.0 ** -bits).sum() <= 1
    heap = sorted(counts.tolist())  # an unlimited code by merging the two rarest again and again
    cost = 0 if len(heap) > 1 else heap[0]
    depth = {k: 0 for k in range(len(heap))}
    groups = [(n, [k]) for k, n in enumerate(heap)]
    while len(groups) > 1:
        groups.sort(key=lambda g: g[0])
        (a, x), (b, y), *rest = groups
        for k in x + y:
            depth[k] += 1
        cost += a + b
        groups = [(a + b, x + y), *rest]
    if max(depth.values()) <= limit:
        assert int((bits * counts).sum()) == cost
    assert int((bits * counts).sum()) >= cost


@given(st.lists(st.integers(0, 700), min_size=1, max_size=2000))
def test_ids_read_back_from_any_offset(ids):
    ids = np.array(ids)
    used, counts = np.unique(ids, return_counts=True)
    code = token_files.Code(used, token_files.code_lengths(counts, 12))
    units, offsets = code.encode(ids)
    assert code.decode(units, offsets, len(ids)).tolist() == ids.tolist()
    last = len(offsets) - 1
    assert code.decode(units, offsets[last:], len(ids) - last * token_files.STEP).tolist() == ids[last * token_files.STEP :].tolist()


def test_documents_read_back_in_order(spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [None, "", "Hello, wörld's end", "x" * 3000, "many words " * 30_000] + [f"word{k} and more of it, again " * (k % 9) for k in range(300)]
    rows = [(k * 7 % 1000, text, 5) for k, text in enumerate(texts)] + [(None, "no name", 5), (21, "same name", 5), (21, "same name", 5)]
    random.Random(1).shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5)
    token_files.write_token_files(documents, f"{scratch}/tokens")
    found = token_files.read_token_files(spark, f"{scratch}/tokens").toPandas().sort_values("start")
    assert found.doc_id.isna().tolist() == [True] + [False] * (len(rows) - 1)
    assert found.doc_id.dropna().is_monotonic_increasing
    assert found.start.tolist() == [0, *found.n_tokens.cumsum()[:-1]]
    coded = lambda text: np.array(own.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
    named = sorted((None if name != name else int(name), bytes(ids)) for name, ids in zip(found.doc_id, found.ids) if name == name)
    assert named == sorted((name, coded(text)) for name, text, _ in rows if name is not None)
    whole = np.frombuffer(b"".join(found.ids), "<u4")
    for start, stop in ((0, 1), (5, 4000), (len(whole) - 3, len(whole) + 9), (60_000, 60_001), (7, 7)):
        assert token_files.read_span(spark, f"{scratch}/tokens", start, stop).tolist() == whole[start:stop].tolist()


def test_an_empty_table(spark, scratch):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_checksums_of_a_small_table(spark, scratch):
    spark.createDataFrame([(2, "b a"), (1, "a")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in jobs.coded_documents(spark, scratch).collect()}
    ids = token_files.read_token_files(spark, jobs.write_documents(spark, scratch)).collect()
    assert {r.doc_id: zlib.crc32(r.ids) for r in ids} == {k: r.ids_crc32 for k, r in found.items()}
    assert (found[1].start, found[1].n_tokens, found[2].start) == (0, 2, 2)


def test_words_are_encoded_once_and_only_repeated_ones_are_kept():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = WordTokenizer(file.read())
    looked_up = []
    encode_word = words.encode_word
    words.encode_word = lambda word: looked_up.append(word) or encode_word(word)
    # made-up words and signs; white space of all kinds
    once = [chr(97 + k % 26) * (k // 26 + 1) + "q" for k in range(300)]
    texts = ["again and again&&& Größe's\x1cx\u3000y", None, " ", "AGAIN!!! e \u0301x", " ".join(once), "again,\x0band <s>"]
    found = [ids for part in words.encode(pa.array(texts), 2) for ids in part.to_pylist()]
    assert found == [np.array([*words.tokenizer.encode(t or "", add_special_tokens=False).ids, 2], words.kind).tobytes() for t in texts]
    assert len(looked_up) == len(set(looked_up))
    assert "and" in words.known and not words.known.keys() & set(once)
