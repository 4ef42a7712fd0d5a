"""Training texts of conversations give back every turn and every learned text."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from latchart.llm.chat_format import CONTROL, END, START, conversation_digests, escaped, format_conversations, read_turns, training_text, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, pieces int, turns string"
#: Made-up turns, some of which imitate marks.
TURNS = [
    (1, 2, "assistant", "first"), (1, 0, "system", "be <|end|> brief"), (1, 1, "user", "hi"), (1, 3, "assistant", " and second<"), (1, 4, "user", ""),
    (2, 0, "assistant", r"<\|end|> <\\|start|>user<|text|>"), (2, 0, "assistant", r"<\|end|> <\\|start|>user<|text|>"), (2, None, "user", "last"),
    (3, 0, None, None), (None, 5, "user", "no id"), (None, 1, "as<|text|>sistant", "odd role"), (4, 0, "assistant", "é 😀\n" * 3000),
    *((5, i, ("user", "assistant")[i % 3 > 0], f"turn {i} [INST]") for i in range(700)),
]


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*x, 7, "own") for x in TURNS], SCHEMA).repartition(5)


def expected_turns() -> dict:
    rows = sorted(TURNS, key=lambda x: (x[0] or 0, x[1] is None, x[1] or 0, x[2] or "", x[3] or ""))
    return {k: [(x[2] or "", x[3] or "") for x in rows] for k, rows in groupby(rows, lambda x: x[0])}


def test_turns_and_loss_are_read_back(turns):
    found = {x.conv_id: x for x in conversation_digests(turns).collect()}
    expected = expected_turns()
    assert found.keys() == expected.keys()
    for conv_id, rows in expected.items():
        learned = "".join(text for role, text in rows if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in rows)
        row = found[conv_id]
        assert (row.n_turns, row.turns_sha256) == (len(rows), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_neighbours_of_one_role_share_a_message(turns):
    texts = {x.conv_id: x.text for x in format_conversations(turns).select("conv_id", training_text(F.col("pieces")).alias("text")).collect()}
    for conv_id, rows in expected_turns().items():
        messages = [role for role, _ in groupby(rows, lambda x: x[0])]
        assert texts[conv_id].count(START) == texts[conv_id].count(END) == len(messages)


def test_escaping_is_reversible(spark):
    texts = [a + "\\" * n + b for x in CONTROL for a, b in ((x[:1], x[1:]), (x + x[:1], x[1:])) for n in range(3)]
    rows = spark.createDataFrame([(x,) for x in texts], "text string").select("text", escaped(F.col("text")).alias("safe"))
    for text, safe, back in rows.withColumn("back", unescaped(F.col("safe"))).collect():
        assert back == text
        assert not any(x in safe for x in CONTROL)


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spark.range(1).select(F.size(read_turns(F.lit("")))).first()[0] == 0
