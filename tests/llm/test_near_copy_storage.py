"""What the near-copy join stores and sends on its way."""

import os
import random
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa

from tradeyard.llm import jaccard


def test_stored_steps_stay_far_below_the_size_of_the_texts(spark, monkeypatch):
    sizes = []
    stage = jaccard.staged

    def measured(df, purpose):
        result = stage(df, purpose)
        sizes.append(sum(os.path.getsize(unquote(urlparse(f).path)) for f in result.inputFiles()))
        return result

    monkeypatch.setattr(jaccard, "staged", measured)
    rng = random.Random(5)
    # Texts made up for the test: random words, so no two are alike, and one copy.
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(900)) for _ in range(400)]
    texts.append(texts[0] + " end")
    groups = jaccard.jaccard_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {i: i % 400 for i in range(401)}
    assert sum(sizes) < sum(map(len, texts)) / 8


def test_counts_keep_their_value_whatever_their_width():
    counts = np.zeros((3, jaccard.GROUPS), np.int64)
    counts[0, 3], counts[1, 5], counts[2, 7] = 255, 256, 70_000
    packed = pa.table({"counts": pa.array([jaccard._packed(c) for c in counts], pa.binary())})
    assert (jaccard._points(packed) == counts).all()
