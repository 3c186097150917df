"""Turning logged conversations into training text, with DataFrame functions only.

Chat logs often hold a conversation many times, each time a turn or two
longer. A rolling hash identifies every beginning of every conversation; one
that ends where another merely continues adds nothing and is left out, and so
are copies. What remains is written out turn by turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN = "<|im_start|>%s\n%s<|im_end|>\n"
PREFIX = ["n_turns", "hash_a", "hash_b"]
TEXT_HASHES = ["text_a", "text_b"]


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns of identified conversations without nulls in role and text, and two hashes of each text."""
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return turns.withColumns({name: F.xxhash64(F.lit(name), "text") for name in TEXT_HASHES})


def rolling_prefixes(turns: DataFrame) -> DataFrame:
    """Every turn's position, the hash of the conversation up to it, and whether it is the last.

    Works on the hashes of the texts, so the texts themselves are not
    shuffled. Each turn is hashed together with its position, so combining
    the hashes of a beginning needs no order and identifies its exact sequence.
    """
    content = ["turn", "role", *TEXT_HASHES]
    order = Window.partitionBy("conv_id").orderBy(*content)
    turns = turns.select("conv_id", *content).distinct()
    turns = turns.withColumn("n_turns", F.row_number().over(order)).withColumn("is_last", F.lead("role").over(order).isNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    for name in PREFIX[1:]:
        turns = turns.withColumn(name, F.bit_xor(F.xxhash64(F.lit(name), "n_turns", "role", *TEXT_HASHES)).over(so_far))
    return turns.select("conv_id", "is_last", *PREFIX)


def format_conversations(conversations: DataFrame, template: str = TURN) -> DataFrame:
    """One row per maximal conversation: ``conv_id``, ``n_turns``, ``n_copies`` and the formatted ``text``.

    Takes conv_id, turn, role and text. Of equal conversations the smallest
    conv_id stays. Repeated rows count once; turns without a number come
    first, turns under one number follow by role and then in an order fixed
    by their texts. A missing role is written as ``unknown``, a missing text
    as empty, and rows without a conv_id belong to no conversation. Marks of
    the template inside a text are broken up, so no text can open or close a
    turn.
    """
    turns = _turns(conversations)
    prefixes = rolling_prefixes(turns)
    whole = prefixes.where("is_last").groupBy(*PREFIX).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    continued = prefixes.where("not is_last").select(*PREFIX).distinct()
    kept = whole.join(continued, PREFIX, "left_anti").select("conv_id", "n_copies")
    safe = {name: F.replace(name, F.lit("<|"), F.lit("< |")) for name in ("role", "text")}
    line = F.format_string(template, safe["role"], safe["text"]).alias("line")
    lines = turns.join(kept, "conv_id").select("conv_id", "n_copies", F.struct("turn", "role", *TEXT_HASHES, line).alias("t"))
    written = lines.groupBy("conv_id").agg(F.first("n_copies").alias("n_copies"), F.array_sort(F.collect_set("t")).alias("t"))
    return written.select("conv_id", F.size("t").cast("long").alias("n_turns"), "n_copies", F.array_join("t.line", "").alias("text"))
