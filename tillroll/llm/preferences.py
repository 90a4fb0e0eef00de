"""Preference data: a shared prompt and two completions, of which one was chosen.

The prompt is the longest run of turns that both conversations start with, rendered
once. What follows in each is its completion, with the spans to train on: what the
assistant says, not what others say or the marks around turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|start|>", "\n", "<|end|>\n"
STATE = "struct<text:string,spans:array<struct<start:int,end:int>>>"


def _rendered(turns: Column, trained_role: str) -> Column:
    """The text of turns and the character spans of what ``trained_role`` says, with its end mark."""

    def add(state: Column, turn: Column) -> Column:
        role, said = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
        head = F.concat(state["text"], F.lit(TURN_START), role, F.lit(ROLE_END))
        text = F.concat(head, said, F.lit(TURN_END))
        span = F.struct(F.char_length(head).alias("start"), F.char_length(text).alias("end"))
        spans = F.when(role == trained_role, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(text.alias("text"), spans.alias("spans"))

    return F.aggregate(turns, F.struct(F.lit("").alias("text"), F.array().alias("spans")).cast(STATE), add)


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row for each pair of conversations: ``prompt``, ``chosen``, ``rejected`` and their spans.

    Takes ``pair_id``, ``chosen`` (true or false), ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are put in order by number, then role and text; an exactly repeated
    turn counts once. Roles and texts that are null are rendered as empty. A conversation that is
    missing, or that the other continues, has an empty completion. Rows without a pair_id or
    without ``chosen`` belong to no pair and are left out.
    """
    told = turns.where("pair_id is not null and chosen is not null")
    turn = F.struct("turn", "role", "text")

    def side(chosen: bool) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("chosen") == chosen, turn)))

    pairs = told.groupBy("pair_id").agg(side(True).alias("c"), side(False).alias("r"))
    same = F.zip_with("c", "r", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs = F.array_position(same, F.lit(False)).cast("int")
    shared = F.least(F.size("c"), F.size("r"), F.when(differs > 0, differs - 1))
    rest = pairs.withColumn("shared", shared).select(
        "pair_id",
        "shared",
        _rendered(F.slice("c", F.lit(1), F.col("shared")), trained_role).alias("p"),
        _rendered(F.slice("c", F.col("shared") + 1, F.size("c")), trained_role).alias("c"),
        _rendered(F.slice("r", F.col("shared") + 1, F.size("r")), trained_role).alias("r"),
    )
    return rest.select(
        "pair_id",
        F.col("shared").alias("prompt_turns"),
        F.col("p.text").alias("prompt"),
        F.col("c.text").alias("chosen"),
        F.col("c.spans").alias("chosen_spans"),
        F.col("r.text").alias("rejected"),
        F.col("r.spans").alias("rejected_spans"),
    )
