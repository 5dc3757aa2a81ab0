"""Formatting of preference pairs for training on human choices.

A pair is a chosen and a rejected conversation that begin alike. Their longest
common prefix of turns becomes the prompt, rendered once; what follows on
either side is a completion, masked so that only the assistant's words count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|", "|>\n"
END = "<|end|>\n"


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(CLOSE), turn["text"], F.lit(END))


def _completion(turns: Column, after: Column) -> tuple[Column, Column]:
    """The text of the turns after the prefix, and the character spans that count in training."""
    rest = F.slice(turns, after + 1, F.greatest(F.size(turns) - after, F.lit(0)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["role"]) + len(OPEN) + len(CLOSE)
        end = begin + F.length(turn["text"]) + len(END)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(
            turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.array_join(F.transform(rest, _rendered), ""), F.aggregate(rest, start, add, lambda s: s["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One training row per pair, from rows of ``pair_id``, ``chosen``, ``turn``, ``role`` and ``text``.

    ``chosen`` is true for the turns of the preferred conversation. Returns
    ``pair_id``, ``n_prompt_turns``, ``prompt``, and per side the completion
    with its mask: spans of characters, end exclusive, that count in training
    (the assistant's words and the end mark after them).

    Null roles and texts count as empty. Exact repeats of a turn count once;
    different turns under one number follow each other by role and text. If one
    conversation is missing or continues the other, its completion is empty.
    Rows with a null ``pair_id`` or ``chosen`` belong to no pair and are left
    out. Other columns play no part; an empty table gives no rows.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda chosen: F.array_sort(F.collect_set(F.when(F.col("chosen") == chosen, turn)))
    pairs = turns.where("pair_id is not null and chosen is not null").groupBy("pair_id").agg(
        side(True).alias("a"), side(False).alias("b"))
    same = F.zip_with("a", "b", lambda x, y: F.coalesce(
        (x["role"] == y["role"]) & (x["text"] == y["text"]), F.lit(False)))
    differ = F.array_position(same, False)
    pairs = pairs.withColumn("n_prompt_turns", F.when(differ > 0, differ - 1).otherwise(F.size("a")).cast("int"))
    (chosen, chosen_mask), (rejected, rejected_mask) = (
        _completion(F.col(c), F.col("n_prompt_turns")) for c in ("a", "b"))
    return pairs.select(
        "pair_id", "n_prompt_turns",
        F.array_join(F.transform(F.slice("a", F.lit(1), F.col("n_prompt_turns")), _rendered), "").alias("prompt"),
        chosen.alias("chosen"), chosen_mask.alias("chosen_mask"),
        rejected.alias("rejected"), rejected_mask.alias("rejected_mask"))
