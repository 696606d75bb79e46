"""Toxicity scores from a character n-gram linear classifier.

Features are character n-grams inside words (a space marks either end), hashed
into a fixed number of buckets. Each feature is scaled by its naive Bayes
log-count ratio between toxic and clean documents, and a logistic regression is
fitted on the scaled features. A document is the set of its distinct words, so
a score is a sum of word scores: each distinct word is scored once per slice.

Defined results: a null, empty or white-space text scores as a document without
any feature (the model's intercept). Labels other than 0 and 1, null labels and
labels without a document are not learned from. Without any usable label of
both kinds every score is practically 0. Repeated label rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeyard.llm.fitting import bounded_sample, fit_in_task
from tradeyard.llm.words import SPACE, Words, code_points, mix, split_words, text_slices

SIZES = (2, 5)
BITS = 18
BLOCK = 1 << 15  # words whose n-grams are looked at together


def _features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed n-grams of the words and the word that each lies in, one size at a time."""
    points, word = code_points(words)
    space = points == SPACE
    hashed = mix(points)
    value, inside = hashed, np.ones(len(points), bool)
    for size in range(SIZES[0], SIZES[1] + 1):
        if len(points) < size:
            return
        value = value[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashed[size - 1 :]
        inside = inside[:-1] & ~space[size - 2 : -1] if size > 2 else inside[:-1]
        kept = np.flatnonzero(inside)
        feature = (value[kept] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS)
        yield feature.astype(np.int32), word[size - 1 :][kept]


def _blocks(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The n-grams of ``BLOCK`` words at a time, which bounds what is held: the first
    word's number, and as in :func:`_features` counted from it."""
    for start in range(0, len(words), BLOCK):
        for feature, word in _features(words.slice(start, BLOCK)):
            yield start, feature, word.astype(np.int32)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    intercept: float

    def word_scores(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros(len(words))
        for start, feature, word in _blocks(words):
            scores[start : start + BLOCK] += np.bincount(word, self.weights[feature], min(BLOCK, len(words) - start))
        return scores

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        out = []
        for part in text_slices(texts):
            words = split_words(part)
            rows, codes, sizes = _distinct(words)
            total = np.bincount(rows, self.word_scores(words.distinct)[codes], len(part))
            out.append(1 / (1 + np.exp(-np.clip(self.intercept + total / np.sqrt(np.maximum(sizes, 1)), -500, 500))))
        return np.concatenate(out) if out else np.zeros(0)


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct words: text, word, and the number of them per text."""
    keys = np.sort(words.rows * len(words.distinct) + words.codes)
    keys = keys[np.diff(keys, prepend=-1) > 0]
    rows, codes = np.divmod(keys, max(len(words.distinct), 1))
    return rows, codes, np.bincount(rows, minlength=len(words.starts) - 1)


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 40, penalty: float = 1e-3) -> ToxicityModel:
    """Fit on texts with 0/1 labels, both kinds weighing the same in total."""
    labels = np.asarray(labels, float)
    if len(labels) == 0 or labels.min() == labels.max():
        return ToxicityModel(np.zeros(1 << BITS, np.float32), -1e3)
    words = split_words(texts)
    rows, codes, sizes = _distinct(words)
    value = 1 / np.sqrt(np.maximum(sizes, 1))[rows]
    parts, n_words, n_features = list(_blocks(words.distinct)), len(words.distinct), 1 << BITS

    def to_features(per_word: np.ndarray) -> np.ndarray:
        total = np.zeros(n_features)
        for start, feature, word in parts:
            total += np.bincount(feature, per_word[start : start + BLOCK][word], n_features)
        return total

    def to_words(per_feature: np.ndarray) -> np.ndarray:
        total = np.zeros(n_words)
        for start, feature, word in parts:
            total[start : start + BLOCK] += np.bincount(word, per_feature[feature], min(BLOCK, n_words - start))
        return total

    def spread(per_text: np.ndarray) -> np.ndarray:
        return to_features(np.bincount(codes, per_text[rows], n_words))

    toxic, clean = 1 + spread(labels), 1 + spread(1 - labels)
    ratio = np.log(toxic / toxic.sum()) - np.log(clean / clean.sum())
    weights, intercept = np.zeros(n_features), 0.0
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))

    def margins(w: np.ndarray) -> np.ndarray:
        return np.bincount(rows, to_words(w * ratio)[codes] * value, len(labels))

    momentum, scale, bias_momentum = np.zeros(n_features), np.zeros(n_features), 0.0
    for step in range(1, steps + 1):  # Adam on the balanced logistic loss
        wrong = balance * (1 / (1 + np.exp(-np.clip(margins(weights) + intercept, -500, 500))) - labels) / len(labels)
        slope = to_features(np.bincount(codes, wrong[rows] * value, n_words)) * ratio
        slope += penalty * weights
        momentum = 0.9 * momentum + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        weights -= 0.05 * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        bias_momentum = 0.9 * bias_momentum + 0.1 * wrong.sum()
        intercept -= 0.5 * bias_momentum
    return ToxicityModel((weights * ratio).astype(np.float32), float(intercept))


def train_toxicity(documents: DataFrame, labels: DataFrame, max_documents: int = 1000) -> Broadcast:
    """Fit the classifier on labelled documents.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``. At most ``max_documents`` documents of each label are learned from.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    chosen = bounded_sample(usable, "toxic", max_documents)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit_in_task(sample, lambda table: fit(table["text"].combine_chunks(), table["toxic"].to_numpy()))


def toxicity_score(model: Broadcast, text: Column | str) -> Column:
    """Probability from 0 to 1 that a text is toxic; whole texts are read."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.scores(texts), pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def score_toxicity(documents: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """Score every document with a model that has not seen one fold of them.

    Returns ``doc_id``, ``held_out`` (the document is in the unseen fold, by a
    checksum of its id), ``score`` and ``predicted`` (1 from a score of 0.5).
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    model = train_toxicity(documents, labels.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(model, "text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, all their columns unchanged."""
    model = train_toxicity(documents, labels)
    scored = documents.withColumn("_toxicity", toxicity_score(model, "text"))
    return scored.where("_toxicity < 0.5").select(*[scored[f"`{c}`"] for c in documents.columns])
