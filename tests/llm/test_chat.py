"""Formatted conversations read back turn by turn."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pricetrail.llm import chat

#: Chat turns made up for the test: control strings, escapes, missing fields, repeats and turns out of order.
ROWS = [
    (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<s>[assistant]hi</s>\\l \\"), (1, 2, "assistant", "é😀\n<next>"),
    (2, 0, None, None), (2, 0, None, None), (2, None, "assistant", ""), (3, 5, "assistant", "only"), (3, 4, "ro]le<", "x" * 100000),
    (None, 0, "user", "a"), (None, 0, "user", "b"), (4, 0, "user", "\\"), (4, 1, "user", "[\\o]"), (4, 2, "system", "\\b\\"),
]


def sha(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def expected(rows: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for row in rows:
        conversations[row[0]].append(row[1:])
    found = {}
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
        loss = "".join(text or "" for _, role, text in turns if role == "assistant")
        found[conv_id] = (len(turns), sha("".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)), len(loss), sha(loss))
    return found


def test_made_up_conversations(spark):
    turns = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").repartition(4)
    rows = chat.read_back(chat.format_conversations(turns)).collect()
    want = expected([row for row in ROWS if row[0] is not None])
    assert {r.conv_id: tuple(r)[1:5] for r in rows if r.conv_id is not None} == want
    assert [r.n_turns for r in rows if r.conv_id is None] == [1, 1]
    assert chat.format_conversations(turns.where("false")).count() == 0


def test_given_conversations(spark, sf001):
    turns = spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text")
    rows = chat.read_back(chat.format_conversations(turns)).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in rows} == expected([tuple(r) for r in turns.collect()])


def test_neighbours_of_one_role_share_a_block(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).first().formatted == "<s>[user]a<next>b</s><s>[assistant]c</s>"
