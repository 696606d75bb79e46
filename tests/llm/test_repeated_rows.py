"""Near-copy groups of rows that repeat documents or name none."""

from tradeyard.llm import jaccard

WORDS = [f"w{k}" for k in range(60)]


def text(*changed):
    return " ".join("x" + w if k in changed else w for k, w in enumerate(WORDS))


def groups(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    return sorted(((r.doc_id, r.component_id) for r in jaccard.jaccard_components(documents).collect()), key=str)


def test_many_repeated_rows_of_two_near_copies(spark):
    rows = [(5, text())] * 300 + [(7, text(59))] * 300 + [(k, text(59)) for k in range(10, 310)]
    found = groups(spark, rows)
    assert len(found) == 900 and {component for _, component in found} == {5}


def test_a_document_without_id_connects_others(spark):
    # one changed word at either end: each is a near copy of the middle text, but not of the other
    assert groups(spark, [(1, text(0, 3)), (3, text(56, 59))]) == [(1, 1), (3, 3)]
    assert groups(spark, [(1, text(0, 3)), (None, text()), (3, text(56, 59))]) == [(1, 1), (3, 1), (None, 1)]


def test_rows_that_share_an_id_but_not_a_text(spark):
    assert groups(spark, [(1, text()), (1, "an entirely different text of seven words"), (2, text(59))]) == [(1, 1), (1, 1), (2, 1)]
