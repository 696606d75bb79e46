"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over the characters of
words (a space opens and closes a word). All models share one sorted array of
n-gram hashes per order; beside each hash stand the log-probability of the
n-gram's last character and the back-off weight of the n-gram as a context, one
column per language. A text gets the language with the lowest cross-entropy per
character.

Rejection is calibrated: part of the sample is kept from training, and a text is
accepted while its cross-entropy stays within what such texts reach, widened by
a share of the distance to a model that knows no language at all.

Defined results: a null text and a text without any letter is ``und`` with score
0 and is rejected. When nothing can be learned every text is ``und``. Equal
cross-entropies go to the language that sorts first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeyard.llm.fitting import bounded_sample, fit_in_task
from tradeyard.llm.words import SPACE, code_points, mix, split_words, text_slices

ORDER = 5
UNDETERMINED = "und"


def _windows(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Hashes of the windows of 1..ORDER characters that end at each position, the
    longest window that stays inside the word, and the word of each position."""
    points, word = code_points(words)
    place = np.arange(len(points))
    opened = np.maximum.accumulate(np.where(points == SPACE, place, 0))
    opened[1:] = opened[:-1]  # a closing space still belongs to the word before it
    hashed = mix(points + np.uint64(1))
    windows, value = [hashed], hashed
    for size in range(2, ORDER + 1):
        # hash of a window = hash of the window without its last character, then that character
        longer = np.zeros_like(hashed)
        longer[1:] = mix(windows[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + hashed[1:] + np.uint64(size))
        windows.append(longer)
    longest = np.minimum(place - opened + 1, ORDER)
    longest[0] = 0  # the first space is never predicted
    return windows, longest, word


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, values), max(len(table) - 1, 0))
    return at, table[at] == values


@dataclass
class LanguageModels:
    languages: list[str]
    hashes: list[np.ndarray]  # per order, sorted
    log_p: list[np.ndarray]  # per order, n-grams x languages
    back_off: list[np.ndarray]
    unseen: np.ndarray  # per language, log-probability of a character never seen
    limits: np.ndarray | None = None  # per language, highest accepted cross-entropy

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Total log-probability of each word in each language."""
        windows, longest, word = _windows(words)
        total = np.zeros((len(words), len(self.languages)), np.float64)
        position = np.flatnonzero(longest)
        carried = np.zeros((len(position), len(self.languages)), np.float32)
        for order in range(ORDER, 0, -1):
            reach = longest[position] >= order
            at, found = _find(self.hashes[order - 1], windows[order - 1][position])
            found &= reach
            done = carried[found] + self.log_p[order - 1][at[found]]
            self._add(total, word[position[found]], done)
            position, carried, reach = position[~found], carried[~found], reach[~found]
            if order > 1:
                at, found = _find(self.hashes[order - 2], windows[order - 2][position - 1])
                found &= reach
                carried[found] += self.back_off[order - 2][at[found]]
        self._add(total, word[position], carried + self.unseen)
        return total

    @staticmethod
    def _add(total: np.ndarray, word: np.ndarray, values: np.ndarray) -> None:
        for k in range(total.shape[1]):
            total[:, k] += np.bincount(word, values[:, k], len(total))

    def entropies(self, texts: pa.Array) -> np.ndarray:
        """Cross-entropy in nats per character, texts x languages."""
        words = split_words(texts)
        if not len(words.distinct):
            return np.zeros((len(texts), len(self.languages)))
        lengths = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False) + 1.0
        length = np.maximum(words.sums(lengths), 1)
        return -words.sums(self.word_scores(words.distinct)) / length[:, None]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """For each text: language, score from 0 to 1, and whether it is accepted."""
        names, scores, accepted = [], [], []
        for part in text_slices(texts):
            letters = pc.match_substring_regex(part, r"\pL").to_numpy(zero_copy_only=False)
            if not self.languages:
                letters[:] = False
                best, sure, near = np.zeros(len(part), int), np.zeros(len(part)), np.zeros(len(part), bool)
            else:
                entropy = self.entropies(part)
                best = entropy.argmin(1)
                lowest = entropy.min(1)
                sure = 1 / np.exp(10 * (lowest[:, None] - entropy)).sum(1)
                near = lowest <= self.limits[best]
            known = np.array([*self.languages, UNDETERMINED], object)
            names.append(known[np.where(letters, best, len(self.languages))])
            scores.append(np.where(letters, sure, 0.0))
            accepted.append(letters & near)
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
        return pa.StructArray.from_arrays(
            [join(names, pa.string()), join(scores, pa.float64()), join(accepted, pa.bool_())], ["lang", "score", "accepted"]
        )


def _count(texts: pa.Array) -> list[dict[str, np.ndarray]]:
    """Kneser-Ney counts of one language: per order, hash, suffix, context and count of each n-gram."""
    words = split_words(texts)
    times = np.bincount(words.codes, minlength=len(words.distinct)).astype(float)
    windows, longest, word = _windows(words.distinct)
    orders, extended = [], None
    for order in range(ORDER, 0, -1):
        place = np.flatnonzero(longest >= order)
        hashes, first, inverse = np.unique(windows[order - 1][place], return_index=True, return_inverse=True)
        opening = longest[place] == order if order < ORDER else np.ones(len(place), bool)
        # n-grams that open a word cannot be extended to the left: they keep their plain count
        count = np.bincount(inverse, times[word[place]] * opening, len(hashes))
        if extended is not None:
            count += np.bincount(np.searchsorted(hashes, extended), minlength=len(hashes))
        at = place[first]
        shorter = windows[order - 2] if order > 1 else np.zeros_like(windows[0])
        orders.append({"hash": hashes, "suffix": shorter[at], "context": shorter[at - 1], "count": count})
        extended = orders[-1]["suffix"]
    return orders[::-1]


def fit(texts: pa.Array, langs: pa.Array, spread: float = 0.25) -> LanguageModels:
    """Fit one model per language; every fifth text of each only calibrates rejection."""
    names = sorted(x for x in set(langs.to_pylist()) if x is not None)
    lang = np.array([names.index(x) if x is not None else -1 for x in langs.to_pylist()], int)
    turn = np.zeros(len(lang), int)
    for k in range(len(names)):
        turn[lang == k] = np.arange((lang == k).sum())
    training = (turn % 5 != 4) & (lang >= 0)
    counted = [_count(texts.filter(pa.array(training & (lang == k)))) for k in range(len(names))]
    models = LanguageModels(names, [], [], [], np.zeros(len(names)), np.full(len(names), np.inf))
    if not names:
        return models
    below = None
    for order in range(ORDER):
        parts = [c[order] for c in counted]
        hashes, first = np.unique(np.concatenate([p["hash"] for p in parts]), return_index=True)
        suffix, context = (np.concatenate([p[k] for p in parts])[first] for k in ("suffix", "context"))
        count = np.zeros((len(hashes), len(names)))
        for k, p in enumerate(parts):
            count[np.searchsorted(hashes, p["hash"]), k] = p["count"]
        once, twice = (count == 1).sum(0), (count == 2).sum(0)
        discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
        if order == 0:
            total, kinds = count.sum(0), (count > 0).sum(0)
            weight = np.where(total > 0, np.maximum(discount * kinds, 1e-6) / np.maximum(total, 1), 1.0)
            models.unseen = np.log(weight / (len(hashes) + 1))
            p = np.maximum(count - discount, 0) / np.maximum(total, 1) + weight / (len(hashes) + 1)
        else:
            place = np.searchsorted(models.hashes[-1], context)
            fold = lambda values: np.stack([np.bincount(place, v, len(models.hashes[-1])) for v in values.T], 1)
            total, kinds = fold(count), fold(count > 0)
            weight = np.where(total > 0, np.maximum(discount * kinds, 1e-6) / np.maximum(total, 1), 1.0)
            models.back_off.append(np.log(weight).astype(np.float32))
            p = np.maximum(count - discount, 0) / np.maximum(total, 1)[place]
            p += weight[place] * below[np.searchsorted(models.hashes[-1], suffix)]
        models.hashes.append(hashes)
        models.log_p.append(np.log(p).astype(np.float32))
        below = p
    # calibrate on the texts kept from training, or on all where there are too few
    for k in range(len(names)):
        own = lang == k
        kept = texts.filter(pa.array(own & ~training if (own & ~training).any() else own))
        reached = np.quantile(models.entropies(kept)[:, k], 0.995)
        models.limits[k] = reached + spread * max(-models.unseen[k] - reached, 0)
    return models


def train_languages(documents: DataFrame, max_documents: int = 400) -> Broadcast:
    """Fit the models on at most ``max_documents`` documents of each value of ``lang``."""
    labelled = documents.where("doc_id is not null and text is not null and lang is not null")
    chosen = bounded_sample(labelled.select("doc_id", "lang"), "lang", max_documents)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit_in_task(sample, lambda table: fit(table["text"].combine_chunks(), table["lang"].combine_chunks()))


def language_of(models: Broadcast, text: Column | str) -> Column:
    """Struct of ``lang``, ``score`` and ``accepted`` for a whole text."""

    def identify(texts: pa.Array) -> pa.Array:
        return models.value.identify(texts)

    return F.arrow_udf(identify, "lang string, score double, accepted boolean").asNondeterministic()(text)


def identify_languages(documents: DataFrame, folds: int = 4, held_out_fold: int = 2) -> DataFrame:
    """Predict the language of every document with models that have not seen one fold.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` and ``accepted``
    (the text is close enough to a learned language).
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % folds == held_out_fold
    models = train_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_of(models, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def drop_foreign(documents: DataFrame) -> DataFrame:
    """The documents written in one of the languages that ``lang`` names; columns unchanged."""
    models = train_languages(documents)
    found = documents.withColumn("_language", language_of(models, "text"))
    return found.where("_language.accepted").select(*[found[f"`{c}`"] for c in documents.columns])
