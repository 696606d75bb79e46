"""Training sequences from conversations, assembled from tokens.

Every text is encoded on its own. Reserved ids beyond the tokenizer's vocabulary mark
where a turn starts, where its text starts and where it ends, so no text can produce
one. Only these ids are shuffled. The loss mask follows from the running sum of segment lengths. In the readable
form the same marks are strings; control strings inside texts, also those of other
common templates, get a backslash after their first character, which can be undone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeyard.llm.tokens import byte_tokenizer, tokenizer_path

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROLS = (TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
BATCH_IDS = 1 << 20  # ids that a task gathers before it passes conversations on
_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    """Add a backslash inside every control string, also in those that have some already."""
    return _PLAIN.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda found: found[0][:-1], text)


def assemble(turns: list[tuple[str, np.ndarray, np.ndarray]], first_reserved: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and loss mask of one conversation from (role, role ids, text ids) per turn.
    Only assistant texts are learned from."""
    turn, text, end = (np.array([first_reserved + k]) for k in range(3))
    segments, learned = [], []
    for role, role_ids, text_ids in turns:
        segments += [turn, role_ids, text, text_ids, end]
        learned += [0, 0, 0, int(role == "assistant"), 0]
    lengths = np.array([len(s) for s in segments])
    ends = np.cumsum(lengths)
    edges = np.zeros(ends[-1] + 1, np.int64)  # +1 where a learned segment starts, -1 where it ends
    np.add.at(edges, ends - lengths, learned)
    np.add.at(edges, ends, -np.array(learned))
    return np.concatenate(segments).astype(np.int32), np.cumsum(edges[:-1]).astype(bool)


def format_conversations(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` (readable form), ``input_ids``
    and ``loss_mask`` (one boolean per id).

    ``tokenizer`` is the file of a byte-level tokenizer.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
    ``turn``, equal and missing numbers by role and text, missing ones first. Null
    roles and texts read as empty. Repeated rows are turns of their own. Rows without
    ``conv_id`` form one conversation.
    """
    with open(tokenizer_path(tokenizer, "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = conversations.sparkSession.sparkContext.broadcast(file.read())

    def encode(texts: pa.Array) -> pa.Array:
        own = byte_tokenizer(content.value)
        return pa.array([own.encode(text.as_py() or "") for text in texts], pa.binary())

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = byte_tokenizer(content.value)
        numbers = lambda ids: np.frombuffer(ids, own.kind)
        done, held = [], 0
        for conv_id, rows in _conversations(batches):
            said = [(turn is not None, turn or 0, role, own.decode(numbers(ids)), ids) for turn, role, ids in rows]
            said.sort()
            ids, mask = assemble([(role, numbers(own.encode(role)), numbers(text_ids)) for *_, role, _, text_ids in said], own.size)
            formatted = "".join(f"{TURN}{escape(role)}{TEXT}{escape(text)}{END}" for *_, role, text, _ in said)
            done.append((conv_id, formatted, ids, mask))
            held += len(ids)
            if held >= BATCH_IDS:
                yield _batch(done)
                done, held = [], 0
        if done:
            yield _batch(done)

    rows = conversations.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), F.arrow_udf(encode, "binary").asNondeterministic()("text").alias("ids")
    )
    together = rows.repartition("conv_id").sortWithinPartitions("conv_id")
    return together.mapInArrow(join, "conv_id long, formatted string, input_ids array<int>, loss_mask array<boolean>")


def _batch(done: list[tuple[int | None, str, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    conv_ids, formatted, ids, masks = zip(*done)
    ends = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (ids, masks)]
    return pa.RecordBatch.from_arrays([pa.array(conv_ids, pa.int64()), pa.array(formatted, pa.string()), *lists], ["conv_id", "formatted", "input_ids", "loss_mask"])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list]]:
    current, held = None, []
    for batch in batches:
        for conv_id, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if held and conv_id != current:
                yield current, held
                held = []
            current = conv_id
            held.append(row)
    if held:
        yield current, held


def read_back(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Recover from ids and mask what was said and what is learned: ``conv_id``, ``turns``
    (array of ``role`` and ``text``) and ``learned`` (the texts under the loss mask, in order)."""
    with open(tokenizer_path(tokenizer, "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = formatted.sparkSession.sparkContext.broadcast(file.read())
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kind = pa.struct([("turns", pa.list_(turn)), ("learned", pa.list_(pa.string()))])

    def read(ids: pa.Array, masks: pa.Array) -> pa.Array:
        own = byte_tokenizer(content.value)
        out = []
        for ids, mask in zip(ids, masks):
            ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
            marks = np.flatnonzero(ids >= own.size).reshape(-1, 3)
            turns = [{"role": own.decode(ids[a + 1 : b]), "text": own.decode(ids[b + 1 : c])} for a, b, c in marks]
            edges = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
            out.append({"turns": turns, "learned": [own.decode(ids[a:b]) for a, b in edges]})
        return pa.array(out, kind)

    found = F.arrow_udf(read, "turns array<struct<role:string,text:string>>, learned array<string>").asNondeterministic()
    return formatted.select("conv_id", "formatted", found("input_ids", "loss_mask").alias("said")).select("conv_id", "formatted", "said.*")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Checksums of the formatted conversations as they read back, to prove that nothing is lost."""
    said = read_back(format_conversations(conversations))
    spoken = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    learned = F.concat_ws("", "learned")
    return said.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
