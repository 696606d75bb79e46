"""Language, toxicity, token count, passage and near-copy operators on small made-up rows."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tradeyard.llm import contamination, jaccard, language, toxicity, wordpiece
from tradeyard.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, score double, root long"  # the last two clash with names used inside


def docs(spark, texts, langs=None):
    rows = [(k, text, (langs or {}).get(k, "en"), "s", 1.0, 5) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(seed, count, letters="abcdefgh"):
    own = random.Random(seed)
    return [" ".join("".join(own.choices(letters, k=own.randint(2, 7))) for _ in range(40)) for _ in range(count)]


def test_language_of_held_out_texts_and_odd_rows(spark):
    texts = words(1, 60, "abcde") + words(2, 60, "mnopq") + [None, "", "12 34", " ", "x" * 200_000]
    langs = {k: "aa" if k < 60 else "mm" for k in range(120)} | {k: None for k in range(120, 125)}
    found = {r.doc_id: r for r in language.identify_languages(docs(spark, texts, langs)).collect()}
    assert len(found) == len(texts)
    assert all(found[k].lang_pred == langs[k] for k in range(120))
    assert all(found[k].lang_pred == "und" and found[k].score == 0 and not found[k].accepted for k in range(120, 124))
    assert found[124].lang_pred in ("aa", "mm") and not found[124].accepted
    kept = language.drop_foreign(docs(spark, texts, langs))
    assert kept.columns == DOCS.replace("long", "").split()[0:1] + ["text", "lang", "source", "score", "root"]
    assert {r.doc_id for r in kept.collect()} == set(range(120))


def test_language_without_any_label(spark):
    rows = language.identify_languages(docs(spark, ["abc", None], {0: None, 1: None})).collect()
    assert [r.lang_pred for r in rows] == ["und", "und"]
    assert language.identify_languages(docs(spark, [])).count() == 0


def test_language_probabilities_add_up():
    models = language.fit(pa.array(words(3, 10, "abc")), pa.array(["x"] * 10))
    after = [np.exp(models.word_scores(pa.array(["ab" + c]))[0, 0]) for c in "abc"]
    short = np.exp(models.word_scores(pa.array(["ab"]))[0, 0])
    assert 0 < sum(after) + short < 1


def test_toxicity_learns_word_parts_and_keeps_clean_documents(spark):
    clean = words(4, 80)
    texts = [t + (" zzqx" + "abcd"[k % 4] if k % 2 else "") for k, t in enumerate(clean)] + [None, "", "y" * 100_000]
    labels = spark.createDataFrame([(k, k % 2) for k in range(80)] + [(80, None), (999, 1), (1, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs(spark, texts), labels).collect()}
    assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found.values())
    assert np.mean([found[k].predicted == k % 2 for k in range(80) if found[k].held_out]) > 0.9
    kept = {r.doc_id for r in toxicity.drop_toxic(docs(spark, texts), labels).collect()}
    assert {k for k in range(0, 80, 2)} <= kept and not kept & set(range(1, 80, 2))


def test_toxicity_without_labels_scores_zero(spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in toxicity.score_toxicity(docs(spark, ["a b"]), labels).collect()] == [pytest.approx(0)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("abcdef", max_size=15), min_size=1), st.sets(st.text("abcdef", min_size=1, max_size=4)), st.sets(st.text("abcdef", min_size=1, max_size=4)))
def test_piece_counts_equal_greedy_matching(texts, starts, rests):
    starts, rests = ({x.encode() for x in s} for s in (starts, rests))

    def greedy(word):
        place = count = 0
        while place < len(word):
            pieces = rests if place else starts
            place = next((e for e in range(len(word), place + 1, -1) if word[place:e] in pieces), place + 1)
            count += 1
        return count

    counts = wordpiece.PieceAutomaton.build(starts, rests).counts(pa.array(texts))
    assert counts.tolist() == [greedy(t.encode()) for t in texts]


def test_token_counts_of_odd_texts(spark):
    rows = wordpiece.count_tokens(docs(spark, [None, "", " \n", "hello", "hello hello"])).collect()
    assert [(r.doc_id, r.n_words, r.n_tokens > 0) for r in rows] == [(0, 0, False), (1, 0, False), (2, 0, False), (3, 1, True), (4, 2, True)]


@settings(max_examples=200, deadline=None)
@given(st.text("abc", min_size=1, max_size=9), st.text("abc", max_size=15))
def test_bit_parallel_distance_equals_table(pattern, text):
    row = [0] * (len(text) + 1)
    for k, char in enumerate(pattern, 1):
        now = [k]
        for j, other in enumerate(text, 1):
            now.append(min(row[j] + 1, now[-1] + 1, row[j - 1] + (char != other)))
        row = now
    assert contamination.edit_search(pattern, text) == (min(row), row.index(min(row)))


def test_passages_with_edits_are_found_and_others_left_alone(spark):
    item = words(5, 1)[0]
    edited = item.replace(item.split()[7], item.split()[7] + "x").upper()
    texts = words(6, 5) + [f"start {item}, end", f"{edited}!", None, ""]
    benchmark = spark.createDataFrame([(3, item), (3, item), (4, None), (5, "tiny")], "item_id long, text string")
    found = contamination.find_passages(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(5, 3, 0), (6, 3, 1)]
    assert {r.doc_id for r in contamination.drop_contaminated(docs(spark, texts), benchmark).collect()} == {0, 1, 2, 3, 4, 7, 8}
    assert contamination.drop_contaminated(docs(spark, texts), benchmark.limit(0)).count() == len(texts)


def test_short_items_are_found_as_whole_words(spark):
    texts = ["Say: who was Ada?", "who was Adam", "who wasn't Ada", "他问什么是光合作用呢", "nowho was ada, who was ada"]
    benchmark = spark.createDataFrame([(1, "Who was Ada?"), (2, "什么是光合作用？"), (3, "?!")], "item_id long, text string")
    found = contamination.find_passages(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(0, 1, 0), (3, 2, 0), (4, 1, 0)]


def test_one_block_of_the_benchmark_is_held_at_a_time(spark, monkeypatch):
    from pyspark import Broadcast, SparkContext

    steps, share, destroy = [], SparkContext.broadcast, Broadcast.destroy
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 400)
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: steps.append("+") or share(self, value))
    monkeypatch.setattr(Broadcast, "destroy", lambda self, *a: steps.append("-") or destroy(self, *a))
    items = words(7, 4)
    texts = [*items, *words(8, 3), None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.find_passages(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(4)]
    assert {r.doc_id for r in contamination.drop_contaminated(docs(spark, texts), benchmark).collect()} == {4, 5, 6, 7}
    assert len(steps) > 2 and "".join(steps) == "+-" * (len(steps) // 2)


def brute_components(texts, size=5, percent=80):
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return [(k, len(s), r) for k, (s, r) in enumerate(zip(sets, root))]


def test_near_copy_groups_equal_brute_force(spark):
    own = random.Random(7)
    base = [t.split() for t in words(8, 6)]
    texts = [None, "", " ", "one two", "One two", "a b c d e"]
    for k in range(120):  # families of copies with one or two changed words, some sharing a passage
        text = list(base[k % 6])
        for _ in range(own.randint(0, 2)):
            text[own.randrange(40)] = f"w{own.randrange(30)}"
        texts.append(" ".join(text + base[0][:15] * (k % 5 == 0)))
    found = sorted(tuple(r) for r in jaccard.jaccard_components(docs(spark, texts)).collect())
    assert found == brute_components(texts)
    kept = {r.doc_id for r in jaccard.drop_near_copies(docs(spark, texts)).collect()}
    assert kept == {k for k, _, r in brute_components(texts) if k == r}


def test_near_copy_groups_of_an_empty_table(spark):
    assert jaccard.jaccard_components(docs(spark, [])).count() == 0


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(k, k + 1) for k in range(60)] + [(100, 90), (90, 95)]])
def test_components(spark, edges):
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long").repartition(7)).collect()}
    assert found == ({k: 0 for k in range(1, 61)} | {95: 90, 100: 90} if len(edges) > 1 else {})
