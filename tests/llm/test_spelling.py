"""Spelling variants on made-up words, against comparing every pair."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tradeyard.llm import spelling

WORDS = st.lists(st.text("aé", min_size=6, max_size=8), min_size=1, max_size=40, unique=True)


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@settings(deadline=None)  # the first call is slower
@given(WORDS, WORDS)
def test_both_searches_together_find_every_near_word(words, queries):
    pairs = set()
    for turn in (1, -1):
        ranks = spelling.SuffixRanks(pa.array([w[::turn] for w in words]))
        pairs |= {(queries[q], words[w]) for q, w in zip(*ranks.near(pa.array([w[::turn] for w in queries])))}
    assert pairs == {(q, w) for q in queries for w in words if one_apart(q, w)}


def grouped(counts, ratio=5):
    """What comparing every pair of words gives."""
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if len(word) > 5 < len(w) and one_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        best = best if best and counts[best] >= ratio * n else None
        found[word] = (best, n, len(near), best and counts[best])
    root = lambda word: root(found[word][0]) if found[word][0] else word
    return {(word, form, root(word), n, near, form_n) for word, (form, n, near, form_n) in found.items()}


@pytest.mark.parametrize("block", [3, 50_000])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)  # small blocks are split and compared part by part
    dice = random.Random(4)
    words = {"".join(dice.choice("abñ") for _ in range(dice.randint(6, 8))) for _ in range(120)} | {"short", "chains", "chaind", "chaine"}
    counts = {word: 5 ** dice.randint(0, 6) for word in words}
    rows = [*counts.items(), (None, 3)]
    found = spelling.group_variants(spark.createDataFrame(rows, "word string, n long")).collect()
    assert len(found) == len(counts) and set(map(tuple, found)) == grouped(counts)


def test_words_are_counted_as_runs_of_letters(spark):
    texts = [None, "", "Größen größen GRÖßEN", "naïveté, naïveté! x_naïveté1naïveté", "日本naïveté·", "×abcde÷ ×ABCDE÷", "Ærøskøbing\x1cthirty-three"] * 3 + ["z" * 50_000]
    wanted = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    documents = spark.createDataFrame([(text, 1) for text in texts], "text string, n int").repartition(4)
    found = {r.word: r.n for r in spelling.count_words(documents, least=2).collect()}
    assert found == {word: n for word, n in wanted.items() if n >= 2 and len(word) >= 6}
    assert spelling.group_variants(spelling.count_words(documents.limit(0))).count() == 0
