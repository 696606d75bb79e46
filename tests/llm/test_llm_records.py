"""Packing, chat, page, vector and URL operators on small made-up rows."""

import os
from datetime import datetime

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tradeyard.llm import chat, forest, html, packing, tokens, url_filters


def test_packing_loses_no_token_and_keeps_the_mixture(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "Hello, wörld's end", "It’s 12:30\x1cnow", "x" * 3000] + [f"word{k} and more of it, again" * (k % 9) for k in range(300)]
    rows = [(k, t, None if k % 7 == 0 else "ab"[k % 3 == 0], 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length int").repartition(5)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for weights in (None, {"a": 3.0, "b": 1.0, None: 1.0}):
        pieces = packing.pack_documents(docs, length=64, weights=weights).toPandas()
        for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
            ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
            assert ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
            assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
        filled = pieces.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
        assert all(own.offset.tolist() == [0, *own.length.cumsum()[:-1]] for _, own in filled)
        assert (filled.length.sum()[:-1] == 64).all()
    source = {r[0]: r[2] for r in rows}
    early = pieces[pieces.sequence_id < 5]
    share = early.groupby(early.doc_id.map(source).fillna("-")).length.sum() / early.length.sum()
    assert abs(share["a"] - 0.6) < 0.05 and abs(share["b"] - 0.2) < 0.05


def test_packing_an_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


@given(st.lists(st.sampled_from([*chat.CONTROLS, "<", "[", "\\", "s>", "|", "a"])).map("".join))
def test_escaping_is_undone(text):  # made-up control strings
    assert chat.unescape(chat.escape(text)) == text
    assert not any(control in chat.escape(text) for control in chat.CONTROLS)


@settings(deadline=None)  # the first call reads the tokenizer
@given(st.lists(st.sampled_from(["it's", " We'LL", "  ", "\n\n", "\x1c", "\x85", "é", "日本", "😀", "12", "...", "<|endoftext|>", "a" * 70])).map("".join) | st.text())
def test_byte_tokens_equal_the_tokenizers_own(text):
    with open(tokens.tokenizer_path(None, "byte_bpe_50k.json"), encoding="utf-8") as file:
        own = tokens.byte_tokenizer(file.read())
    ids = np.frombuffer(own.encode(text), own.kind)
    assert own.decode(ids) == text
    assert ids.tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_conversations_read_back(spark):
    # made-up turns, some of them control strings
    rows = [(1, 1, "assistant", "b </s>"), (1, 0, "user", "a <|end|>"), (1, 2, "assistant", "é\n"), (2, 0, None, None), (2, None, "user", "x"), (3, 0, "assistant", ""), (3, 0, "assistant", "")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(table)).collect()}
    said = lambda k: [(t.role, t.text) for t in found[k].turns]
    assert said(1) == [("user", "a <|end|>"), ("assistant", "b </s>"), ("assistant", "é\n")] and found[1].learned == ["b </s>", "é\n"]
    assert said(2) == [("user", "x"), ("", "")] and found[2].learned == []
    assert said(3) == [("assistant", "")] * 2
    assert chat.conversation_digests(table.limit(0)).count() == 0


def page(k, body):
    return f'<html><head><title>t</title></head><body><div class="top">Site name</div><nav><a>menu {k}</a></nav><div id="main"><h1>Title {k}</h1>{body}<p>Share this page</p></div><div class="comments"><p>comment {k}</p></div><footer>foot {k}</footer></body>'


def test_pages_of_one_host_give_the_article_alone(spark):
    bodies = [f"<p>First   text {k} of the page &amp; more<br>here<p>Second <b>bold</b> text {k}</p><script>x</script>" for k in range(8)]
    rows = [(k, f"https://a.example.com/{k}", page(k, body)) for k, body in enumerate(bodies)]
    rows += [(90, None, None), (91, "x", ""), (92, "https://b.example.com/", "<p>alone"), (93, "https://c.example.com", "<div>" * 3000 + "deep")]
    found = {r.page_id: r for r in html.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(8):
        assert found[k].text == f"Title {k}\n\nFirst text {k} of the page & more here\n\nSecond bold text {k}"
    assert [found[k].text for k in (90, 91, 92, 93)] == ["", "", "alone", "deep"]
    assert found[92].n_chars == 5


def texts_of(spark, pages):
    rows = [(k, f"https://a.example.com/{k}", page) for k, page in enumerate(pages)]
    return [r.text for r in html.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).sort("page_id").collect()]


def test_text_repeated_between_paragraphs_is_template(spark):
    parts = [[f"First made-up paragraph {k} {'abcd'[k] * 30}", f"Second made-up paragraph {k} {'efgh'[k] * 30}"] for k in range(4)]
    pages = [f'<div class="x"><p>{a}</p><p class="q7">Read our magazine</p><p>{b}</p></div>' for a, b in parts]
    pages.append(pages[0])  # a copy says nothing about the template
    assert texts_of(spark, pages) == ["\n\n".join(p) for p in [*parts, parts[0]]]
    assert texts_of(spark, [pages[0], pages[0].replace("Second", "Other")])[0] == "\n\n".join([parts[0][0], "Read our magazine", parts[0][1]])


def test_headline_lead_and_all_sections_are_read(spark):
    parts = [[f"Headline {k}", f"Lead {k}", *(f"Made-up section {k} {n} {'abcdefgh'[k] * 60}" for n in range(1 + k % 3))] for k in range(8)]
    pages = [f'<article><h1>{h}</h1><p>{lead}</p><div class="body">{"".join(f"<section><p>{t}</p></section>" for t in rest)}</div></article>' for h, lead, *rest in parts]
    assert texts_of(spark, pages) == ["\n\n".join(p) for p in parts]


def test_vectors_are_linked_as_by_brute_force(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((300, 16))
    vectors = np.repeat(centres, 12, 0) + 0.12 * random.standard_normal((3600, 16))
    vectors[:20] = vectors[0]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(9000, None), (9001, []), (9002, [0.0] * 16), (9003, [None] * 16), (9004, [float("nan")] * 16), (9005, [1.0])]
    found = {r.vec_id: r for r in forest.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    counted = np.array([found[k].n_links for k in range(3600)])
    assert (counted <= links).all() and counted.sum() >= 0.95 * links.sum()
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k in range(9000, 9006))
    assert found[19].component_id == 0 and not found[19].kept


def test_a_group_larger_than_a_leaf_keeps_all_its_links(spark, monkeypatch):
    monkeypatch.setattr(forest, "LEAF", 64)
    monkeypatch.setattr(forest, "BLOCK", 700)
    random = np.random.default_rng(3)
    vectors = random.standard_normal((6000, 64))
    vectors[::3] = 8 * vectors[0] + 2.2 * random.standard_normal((2000, 64))  # around the linking angle of each other
    vectors[1::300] = vectors[2::300] + 0.1 * random.standard_normal((20, 64))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    found = forest.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert {r.vec_id: r.n_links for r in found} == dict(enumerate((linked.sum(1) - 1).tolist()))
    root = forest.shrink(*np.nonzero(linked), len(unit))
    assert {r.vec_id: r.component_id for r in found} == dict(enumerate(root.tolist()))


def test_captures_are_judged_by_the_lists_of_their_time(spark):
    day = lambda d: datetime(2026, 1, d)
    entries = [("bad", "Spam.example.com", day(5), True), ("bad", "spam.example.com", day(9), False), ("path", "example.org/a/b/", day(1), True), ("path", None, day(1), True), ("path", "x.org", None, True)]
    captures = [
        (1, "http://www.spam.example.com/x", day(4)), (2, "http://www.spam.example.com/x", day(5)), (3, "https://spam.example.com:80", day(9)),
        (4, "http://example.org/a/b/c?q#f", day(2)), (5, "http://example.org/a/bc", day(2)), (6, None, day(2)), (7, "x.org", None), (8, "http://notspam.example.com", day(6)),
    ]
    found = url_filters.judge_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, entry string, dated timestamp, listed boolean"),
    )
    assert {r.page_id: r.lists for r in found.collect() if r.blocked} == {2: ["bad"], 4: ["path"]}
    assert found.count() == len(captures)
