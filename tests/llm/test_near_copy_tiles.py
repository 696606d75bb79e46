"""Near copies in files that are cut into many tiles, against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa

from tradeyard.llm import jaccard


def test_groups_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE", 4)
    monkeypatch.setattr(jaccard, "SMALL", 2)
    monkeypatch.setattr(jaccard, "HUBS", 1)
    rng = random.Random(5)
    texts = []
    for group in range(4):
        words = [f"w{group}x{rng.randrange(500)}" for _ in range(60)]
        for _ in range(15):
            own = list(words)
            for _ in range(rng.randrange(4)):  # each changed word changes up to five shingles
                own[rng.randrange(60)] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(own))

    sets = [{tuple(t.split()[k : k + 5]) for k in range(56)} for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.component_id for r in jaccard.jaccard_components(documents).collect()}
    assert found == dict(enumerate(root))
    assert len(set(root)) > 4  # some copies are too far from all others


def test_rows_with_a_common_value():
    rng = random.Random(2)
    lists = [rng.sample(range(60), rng.randrange(9)) for _ in range(40)]
    pairs = np.array([(i, j) for i in range(40) for j in range(i + 1, 40)])
    expected = [bool(set(lists[i]) & set(lists[j])) for i, j in pairs.tolist()]
    column = pa.array(lists, pa.list_(pa.int64()))
    assert jaccard.share_any(column, pairs).tolist() == jaccard.share_any(column, pairs, block=4).tolist() == expected
    assert jaccard.share_any(column, pairs[:0]).tolist() == []
    assert not jaccard.share_any(pa.array([[], []], pa.list_(pa.int64())), np.array([[0, 1]])).any()
