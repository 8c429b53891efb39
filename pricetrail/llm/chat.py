"""Chat formatting with Spark expressions only.

A conversation's turns are collected, sorted and merged into blocks of one role, and the
blocks are written one after another:

    <s>[role]first text<next>second text</s>

``escape`` rewrites ``\\``, ``<``, ``[`` and ``]`` inside roles and texts, so nothing that a
user types can be read as a mark, and ``parse`` gives back every turn exactly.

Turns sort by number, then role and text, missing ones first; repeated rows are repeated
turns. A missing role or text is an empty one. A row without a conversation id is a
conversation by itself. Other columns are ignored, and an empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The backslash comes first: what the other rules write must not be rewritten.
ESCAPES = (("\\", "\\b"), ("<", "\\l"), ("[", "\\o"), ("]", "\\c"))
OPEN, NEXT, CLOSE = "<s>[", "<next>", "</s>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return reduce(lambda t, rule: F.replace(t, F.lit(rule[0]), F.lit(rule[1])), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(lambda t, rule: F.replace(t, F.lit(rule[1]), F.lit(rule[0])), reversed(ESCAPES), text)


def _blocks(turns: Column) -> Column:
    """Merge neighbours of one role into structs of the role and its texts."""
    places = F.sequence(F.lit(1), F.size(turns))
    first = F.filter(places, lambda i: (i == 1) | (F.get(turns, i - 1)["role"] != F.get(turns, i - 2)["role"]))
    return F.transform(first, lambda i, k: F.struct(
        F.get(turns, i - 1)["role"].alias("role"),
        F.transform(F.slice(turns, i, F.coalesce(F.get(first, k + 1), F.size(turns) + 1) - i), lambda t: t["text"]).alias("texts"),
    ))


def _spans(blocks: Column) -> Column:
    """Where the learned texts stand in the formatted string, as begin and length."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<begin:bigint,length:bigint>>").alias("spans"))

    def block(done: Column, b: Column) -> Column:
        inside = F.aggregate(
            b["texts"],
            F.struct((done["at"] + F.length(b["role"]) + len(OPEN) + 1).alias("at"), done["spans"].alias("spans")),
            lambda d, text: F.struct(
                (d["at"] + F.length(text) + len(NEXT)).alias("at"),
                F.when(b["role"] == LEARNED_ROLE, F.concat(d["spans"], F.array(F.struct(
                    d["at"].alias("begin"), F.length(text).cast("long").alias("length"))))).otherwise(d["spans"]).alias("spans"),
            ),
        )
        return F.struct((inside["at"] - len(NEXT) + len(CLOSE)).alias("at"), inside["spans"].alias("spans"))

    return F.aggregate(blocks, start, block)["spans"]


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, the ``formatted`` string, and ``loss_spans``,
    the begin and length in characters of each assistant text inside it."""
    row = F.struct(
        F.col("turn"), escape(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text")
    )
    lone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id()).alias("lone")
    collected = turns.select("conv_id", lone, row.alias("row")).groupBy("conv_id", "lone").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    blocks = collected.select("conv_id", _blocks(F.col("turns")).alias("blocks"))
    text = F.array_join(F.transform("blocks", lambda b: F.concat(
        F.lit(OPEN), b["role"], F.lit("]"), F.array_join(b["texts"], NEXT), F.lit(CLOSE))), "")
    return blocks.select("conv_id", text.alias("formatted"), _spans(F.col("blocks")).alias("loss_spans"))


def parse(formatted: Column) -> Column:
    """Read the turns back, as an array of structs of ``role`` and ``text``."""
    blocks = F.split(F.substr(formatted, F.lit(len(OPEN) + 1), F.length(formatted) - len(OPEN) - len(CLOSE)), r"</s><s>\[")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.substr(b, F.instr(b, "]") + 1), NEXT),
        lambda text: F.struct(unescape(F.substring_index(b, "]", 1)).alias("role"), unescape(text).alias("text")),
    )))


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """What the loss covers, unescaped, in one string."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["begin"] + 1).cast("int"), s["length"].cast("int")))), "")


def read_back(conversations: DataFrame) -> DataFrame:
    """Checksums of what ``parse`` and the loss mask find in formatted conversations."""
    turns = F.array_join(F.transform(parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = masked_text(F.col("formatted"), F.col("loss_spans"))
    return conversations.select(
        "conv_id",
        F.size(parse(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
