"""Fill-in-the-middle examples on small made-up texts."""

import re
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from tradeyard.llm import infill

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = st.lists(st.sampled_from(["a", "é", "日本", "😀", " ", "\n", "\t\x0b", "\x85", " ", "<", "P>", "<S", "<M>", "word"])).map("".join)


def example(doc_id, text):
    """The example as plain string work gives it."""
    units = UNIT.findall(text)
    numbers = [int(sha256(f"42:{doc_id}".encode()).hexdigest()[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or numbers[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(x % (len(units) + 1) for x in numbers[:2])
    p, m, s = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if numbers[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@given(TEXTS, st.integers(0, 60))
def test_frames_of_any_size_give_the_same_example(text, doc_id):
    usual = infill.FRAME_BYTES
    try:
        for size in (1, 3, 7, usual):
            infill.FRAME_BYTES = size
            units, chars, frames = infill._frames(text.encode())
            marked = any(mark.decode() in text for mark in infill.MARKS)
            form, before, inner, output = infill.arrange(doc_id, units, chars, marked, frames, 42, 50, 80)
            opened = b"".join(map(infill._tools()[1].decompress, output)).decode()
            assert (units[-1] if units else 0, form, before, inner, opened) == example(doc_id, text)
            assert infill.digest(infill.restore(output, form)) == sha256(text.encode()).hexdigest()
    finally:
        infill.FRAME_BYTES = usual


def test_examples_of_a_table(spark, scratch):
    texts = ["", " ", "one two  three\n", "a <P> b", "x" * 200_000, "long text of many words\n" * 20_000]
    rows = [(k, text, b"") for k, text in enumerate(texts * 4)] + [(3, "same name", b""), (3, "same name", b"")]
    documents = spark.createDataFrame([*rows, (50, None, b""), (None, "no name", b"")], "doc_id long, text string, frames binary")
    infill.text_frames(documents).write.parquet(f"{scratch}/frames")
    made = infill.fill_in_middle(spark.read.parquet(f"{scratch}/frames"))
    found = made.select("*", infill.frame_text("output").alias("text"), infill.digests("output", "form").alias("digests")).collect()
    wanted = [(k, *example(k, text)) for k, text, _ in rows] + [(50, *example(50, "")), (None, *example("", "no name"))]
    key = lambda row: (row[0] is None, row[0], row[1])
    assert sorted(((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in found), key=key) == sorted(wanted, key=key)
    assert {sha256((text or "").encode()).hexdigest() for _, text, _ in rows} <= {r.digests.restored for r in found}
    assert all(sha256(r.text.encode()).hexdigest() == r.digests.output for r in found)
    assert infill.fill_in_middle(infill.text_frames(documents.limit(0))).count() == 0
