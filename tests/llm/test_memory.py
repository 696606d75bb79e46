"""Memory that Python workers need for texts, on made-up words."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tradeyard.llm.toxicity import BITS, ToxicityModel, fit
from tradeyard.session import bound_batches


def _peak_mb(run) -> float:
    tracemalloc.start()
    try:
        run()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_scoring_many_distinct_words_needs_little_memory():
    words = pa.array([f"w{k}ord{k % 7}" for k in range(300_000)])
    model = ToxicityModel(np.linspace(-1, 1, 1 << BITS).astype(np.float32), 0.0)
    found = []
    assert _peak_mb(lambda: found.append(model.word_scores(words))) < 40
    few = [0, 32_767, 32_768, 299_999]
    assert np.array_equal(found[0][few], model.word_scores(words.take(pa.array(few))))


def test_fitting_holds_little_besides_the_ngrams():
    texts = pa.array([" ".join(f"{'bad' if k % 2 else 'good'}{k * 300 + i}" for i in range(300)) for k in range(400)])
    labels = np.arange(400) % 2
    models = []
    assert _peak_mb(lambda: models.append(fit(texts, labels, steps=3))) < 100
    assert ((models[0].scores(texts) >= 0.5) == labels).all()


def test_long_texts_come_in_small_batches(spark):
    bound_batches(spark)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": pa.array([batch.num_rows]), "size": pa.array([batch.nbytes])})

    texts = spark.range(40).coalesce(1).selectExpr("repeat('x', 1000000) as text")
    found = texts.mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r.rows for r in found) == 40 and max(r.size for r in found) < 8_000_000
