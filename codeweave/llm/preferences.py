"""Preference pairs as one prompt and two masked completions.

Chosen and rejected conversations share their first turns; the longest common
prefix becomes the prompt, rendered once, and the rest of each side a completion
whose mask tells which characters are the assistant's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|start|>", "\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def common_turns(chosen: Column, rejected: Column) -> Column:
    """How many leading turns are equal in role and text on both sides."""
    shorter = F.least(F.size(chosen), F.size(rejected))
    differing = F.array_position(F.zip_with(
        F.slice(chosen, 1, shorter), F.slice(rejected, 1, shorter), lambda a, b: a.eqNullSafe(b)), False)
    return F.when(differing > 0, differing - 1).otherwise(shorter).cast("int")


def _header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.coalesce(turn["role"], F.lit("")), F.lit(ROLE_END))


def rendered(turns: Column) -> Column:
    """All turns as one text; a null role or text counts as empty."""
    return F.array_join(F.transform(turns, lambda turn: F.concat(_header(turn), F.coalesce(turn["text"], F.lit("")), F.lit(TURN_END))), "")


def trained_spans(turns: Column) -> Column:
    """``array<struct<start, length>>``: the characters of the rendered text to learn, the assistant's texts with their end marks."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_header(turn))
        length = F.length(F.coalesce(turn["text"], F.lit(""))) + len(TURN_END)
        span = F.array(F.struct(begin.cast("int").alias("start"), length.cast("int").alias("length")))
        learned = F.when(turn["role"] == TRAINED_ROLE, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((begin + length).cast("int").alias("at"), learned.alias("spans"))
    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_pairs(pairs: DataFrame) -> DataFrame:
    """Render pairs of conversations for preference training.

    ``pairs`` has ``pair_id`` and the turns ``chosen`` and ``rejected``, arrays of
    ``struct<role, text>``.  Returns ``pair_id, n_common_turns, prompt`` and for each side its
    completion and mask (spans of characters to learn).  Null or empty conversations
    render as empty texts.  Pairs whose sides are equal have nothing to prefer: their
    completions are empty.
    """
    turns = "array<struct<role:string,text:string>>"
    sides = pairs.select("pair_id", *[F.coalesce(F.col(side).cast(turns), F.array().cast(turns)).alias(side) for side in ("chosen", "rejected")])
    split = sides.withColumn("n_common_turns", common_turns(F.col("chosen"), F.col("rejected")))
    rest = {side: F.slice(side, F.col("n_common_turns") + 1, F.size(side)) for side in ("chosen", "rejected")}
    return split.select(
        "pair_id", "n_common_turns", rendered(F.slice("chosen", 1, F.col("n_common_turns"))).alias("prompt"),
        rendered(rest["chosen"]).alias("chosen_completion"), trained_spans(rest["chosen"]).alias("chosen_mask"),
        rendered(rest["rejected"]).alias("rejected_completion"), trained_spans(rest["rejected"]).alias("rejected_mask"))
