"""Preference pairs as one prompt and two masked completions.

The turns that a chosen and a rejected conversation share from the start become the prompt,
rendered once. What follows in each becomes a completion: a list of text segments with a flag
that says whether the loss counts there, which is so for assistant turns only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _turns(side: str) -> Column:
    """Distinct turns of one side of the pair, in order."""
    turn = F.when(F.col("side") == side, F.struct("turn", "role", "text"))
    return F.transform(F.array_sort(F.array_distinct(F.collect_list(turn))),
                       lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), F.coalesce(turn["role"], F.lit("")), F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(CLOSE))


def _completion(turns: str) -> Column:
    """Segments of the turns after the shared ones."""
    rest = F.slice(turns, F.col("n_prompt_turns") + 1, F.size(turns))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), t["role"].eqNullSafe("assistant").alias("trained")))))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conversation found on both sides.

    Inputs have columns ``conv_id``, ``turn``, ``role`` and ``text``. Returns ``conv_id``,
    ``n_prompt_turns``, ``prompt``, and ``chosen`` and ``rejected``, arrays of segments
    ``(text, trained)``. Turns are equal when role and text are, nulls included. Exactly
    repeated rows count once; turns of one number are ordered by role and text. Equal
    conversations have empty completions. Rows with a null ``conv_id`` belong to no conversation
    and are left out. A null role or text is rendered as empty. Other columns are ignored.
    """
    columns = ["conv_id", "turn", "role", "text"]
    both = (chosen.select(*columns, F.lit("chosen").alias("side"))
            .union(rejected.select(*columns, F.lit("rejected").alias("side")))
            .where("conv_id IS NOT NULL"))
    pairs = (both.groupBy("conv_id").agg(_turns("chosen").alias("c"), _turns("rejected").alias("r"))
             .where("size(c) > 0 AND size(r) > 0"))
    shared = F.zip_with("c", "r", lambda x, y: x.isNotNull() & y.isNotNull() & x.eqNullSafe(y))
    first = F.array_position(shared, False)
    return (pairs.withColumn("n_prompt_turns",
                             F.when(first == 0, F.size("c")).otherwise(first - 1).cast("int"))
            .select("conv_id", "n_prompt_turns",
                    F.array_join(F.transform(F.slice("c", 1, F.col("n_prompt_turns")),
                                             lambda t: F.concat(_header(t), _body(t))), "")
                    .alias("prompt"),
                    _completion("c").alias("chosen"), _completion("r").alias("rejected")))
