"""Chat conversations as training texts with a loss mask, in SQL functions only.

A turn becomes a header, its text and an end mark.  Neighbouring turns of one
role share header and end.  Control strings that occur inside a text or a role
get a backslash after their first character, one more if they have some, so
that no text can pass for a mark and every text can be read back.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, TEXT, NEXT, END = "<|start|>", "<|text|>", "<|next|>", "<|end|>"
#: Marks of this and other templates that a tokenizer may hold as special tokens.
CONTROL = (START, TEXT, NEXT, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
#: The role whose texts the model learns to write.
LEARNED = "assistant"

_FIRST = "([" + re.escape("".join(sorted({x[0] for x in CONTROL}))) + "])"
_REST = "(?=" + "|".join(sorted({re.escape(x[1:]) for x in CONTROL})) + ")"


def escaped(text: Column) -> Column:
    """`text` without any control string."""
    return F.regexp_replace(text, _FIRST + r"(\\*)" + _REST, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """What `escaped` was given."""
    return F.regexp_replace(text, _FIRST + r"\\(\\*)" + _REST, "$1$2")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of `value`, which is computed once however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _messages(turns: Column) -> Column:
    """Sorted turns with neighbours of one role merged: an array of role and texts."""

    def merged(turns: Column) -> Column:
        changes = F.filter(F.sequence(F.lit(0), F.size(turns) - 1), lambda i: (i == 0) | (F.get(turns, i)["role"] != F.get(turns, i - 1)["role"]))
        return _bound(F.concat(changes, F.array(F.size(turns))), lambda starts: F.transform(
            F.slice(starts, 1, F.size(starts) - 1),
            lambda start, i: F.struct(
                F.get(turns, start)["role"].alias("role"),
                F.transform(F.slice(turns, start + 1, F.get(starts, i + 1) - start), lambda turn: turn["text"]).alias("texts"),
            ),
        ))

    return _bound(turns, merged)


def _pieces(message: Column) -> Column:
    """The pieces of a message in order, each with whether the model learns it."""

    def piece(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    head = F.concat(F.lit(START), escaped(message["role"]), F.lit(TEXT))
    texts = F.flatten(F.transform(message["texts"], lambda text, i: F.array(
        piece(F.when(i == 0, head).otherwise(F.lit(NEXT)), F.lit(False)), piece(escaped(text), message["role"] == LEARNED)
    )))
    return F.concat(texts, F.array(piece(F.lit(END), F.lit(False))))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text for each conversation of `turns` (conv_id, turn, role, text).

    Returns conv_id and `pieces`, an array of (text, learned): the texts joined
    are the training text, and the pieces marked `learned` are under its loss
    mask.  Only texts of the assistant are.

    Turns are ordered by `turn`, missing numbers last; equal numbers by role
    and text.  Repeated rows are separate turns.  A null role or text is empty,
    a null conv_id a conversation like any other; further columns are ignored.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return gathered.select("conv_id", F.flatten(F.transform(_messages(F.col("turns")), _pieces)).alias("pieces"))


def training_text(pieces: Column) -> Column:
    """The whole text that a model reads."""
    return F.array_join(F.transform(pieces, lambda piece: piece["text"]), "")


def learned_text(pieces: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(pieces, lambda piece: piece["learned"]), lambda piece: unescaped(piece["text"])), "")


def read_turns(text: Column) -> Column:
    """The turns of a training text, as an array of role and text."""
    messages = F.split(text, re.escape(END), -1)
    whole = F.slice(messages, 1, F.size(messages) - 1)

    def turns(message: Column) -> Column:
        def parts(halves: Column) -> Column:
            role = unescaped(F.substring(F.get(halves, F.lit(0)), len(START) + 1, 2**31 - 1))
            return _bound(role, lambda role: F.transform(
                F.split(F.get(halves, F.lit(1)), re.escape(NEXT), -1), lambda text: F.struct(role.alias("role"), unescaped(text).alias("text"))
            ))

        return _bound(F.split(message, re.escape(TEXT), -1), parts)

    return F.flatten(F.transform(whole, turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What the training texts of `turns` hold, read back from them.

    For each conversation: number and SHA-256 of its turns (role and text, each
    followed by a line break), code points and SHA-256 of the text under the
    loss mask, and code points of the whole training text.
    """
    formatted = format_conversations(turns).select("conv_id", training_text(F.col("pieces")).alias("text"), learned_text(F.col("pieces")).alias("learned"))
    read = formatted.select("conv_id", "learned", F.length("text").cast("long").alias("formatted_chars"), read_turns(F.col("text")).alias("turns"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
