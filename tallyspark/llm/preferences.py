"""Format preference data: one prompt, with a chosen and a rejected completion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

END = "<|im_end|>\n"


def header(role: Column) -> Column:
    return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))


def render(turns: Column) -> Column:
    """Turns as text, in the ChatML layout."""
    return F.array_join(F.transform(turns, lambda t: F.concat(header(t["role"]), t["text"], F.lit(END))), "")


def trained_spans(turns: Column) -> Column:
    """Where the answers stand in the rendered turns, as (begin, end) in characters: the
    assistant's texts with their end marks, without the headers."""
    spans = "array<struct<begin: int, end: int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def add(done: Column, t: Column) -> Column:
        begin = done["at"] + F.length(header(t["role"]))
        end = begin + F.length(t["text"]) + len(END)
        answer = F.array(F.struct(begin.alias("begin"), (end - 1).alias("end"))).cast(spans)  # not the line break
        return F.struct(end.alias("at"), F.when(t["role"] == "assistant", F.concat(done["spans"], answer))
                        .otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame, id_col: str = "pair_id") -> DataFrame:
    """Render pairs of conversations: (id, prompt, chosen, rejected, chosen_trained,
    rejected_trained).

    Both inputs have ``id_col``, ``turn``, ``role`` and ``text``, one row a turn.  The
    longest common prefix of turns is rendered once as ``prompt``; the turns after it
    become the two completions.  The loss mask of each holds the spans of the assistant's
    answers in it.  A row is one training example, and so has to fit in memory.

    A null role or text counts as empty.  Rows without an id or turn are left out.  Of
    several rows for a turn the first by role and text is taken.  A pair of which one
    conversation is missing has no prompt and one empty completion; equal conversations
    have only a prompt.
    """
    def turns(df: DataFrame, side: str) -> DataFrame:
        return df.filter(F.col(id_col).isNotNull() & F.col("turn").isNotNull()).select(
            F.col(id_col).alias("id"), F.lit(side).alias("side"), F.struct(
                "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("content"))

    def in_order(side: str) -> Column:
        found = F.sort_array(F.collect_list(F.when(F.col("side") == side, F.col("content"))))
        return F.filter(found, lambda t, k: (k == 0) | (F.get(found, k - 1)["turn"] != t["turn"]))

    pairs = turns(chosen, "chosen").unionByName(turns(rejected, "rejected")).groupBy("id").agg(
        in_order("chosen").alias("c"), in_order("rejected").alias("r"))
    differs = F.array_position(F.zip_with("c", "r", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("c")).cast("int")
    parts = pairs.withColumn("shared", shared).select("id", F.slice("c", 1, F.col("shared")).alias("prompt"), *[
        F.slice(side, F.col("shared") + 1, F.size(side)).alias(name) for side, name in (("c", "chosen"), ("r", "rejected"))])
    return parts.select(F.col("id").alias(id_col), *[render(F.col(c)).alias(c) for c in ("prompt", "chosen", "rejected")],
                        *[trained_spans(F.col(c)).alias(f"{c}_trained") for c in ("chosen", "rejected")])
