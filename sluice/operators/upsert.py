"""Keyed reductions behind upserts: last row per key, never-decreasing values, replacements.

Each reduction is a ``groupBy(...).agg(max_by(...))``: Spark aggregates partially before the
shuffle, so a hot key costs one partial row per input partition instead of one task holding all
of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def _order_struct(order: Sequence[str | Column]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"o{i}") for i, c in enumerate(cols)])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
                   ) -> DataFrame:
    """One row per key: the whole row that is greatest in ``order``. Null keys form a group.

    ``order`` must be a total order within a key (end it with a unique column).
    """
    others = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), _order_struct(order)).alias("_row"))
        .select(*[F.col(c) for c in keys], *[F.col("_row").getField(c).alias(c) for c in others])
        .select(*df.columns)
    )


def monotonic_winner(df: DataFrame, keys: Sequence[str], value: str = "value",
                     seq: str = "seq") -> DataFrame:
    """Per key, the row a never-decreasing store ends with after taking rows in ``seq`` order.

    A stored null or negative value counts as absent, a new row replaces the stored one unless
    the stored value is greater (ties replace), so: the row with the greatest non-negative value
    and the latest ``seq`` among ties; when no row has a non-negative value, the latest row.
    """
    valid = F.col(value).isNotNull() & (F.col(value) >= 0)
    rank = F.struct(valid.alias("v"), F.when(valid, F.col(value)).otherwise(F.lit(-1)).alias("x"),
                    F.col(seq).alias("s"))
    return latest_per_key(df, keys, [rank])


def monotonic_rejects(df: DataFrame, keys: Sequence[str], value: str = "value",
                      seq: str = "seq") -> DataFrame:
    """Rows a never-decreasing store refuses: a null or negative value arriving after the key
    already holds a non-negative one.

    The first valid arrival per key is a partial aggregate joined back on the key (null-safe),
    so a key holding a third of the rows is not sorted in one task.
    """
    valid = F.col(value).isNotNull() & (F.col(value) >= 0)
    firsts = (df.where(valid).groupBy(*keys).agg(F.min(seq).alias("_first_valid"))
              .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_first_valid"))
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(firsts[f"_k_{k}"])
        cond = term if cond is None else cond & term
    return (df.where(~valid).join(firsts, cond, "inner")
            .where(F.col(seq) > F.col("_first_valid"))
            .select(*df.columns))


def replace_rows(df: DataFrame, keys: Sequence[str], seq: str, defaults: dict) -> DataFrame:
    """Last row per key by ``seq``; its null columns take the table defaults."""
    last = latest_per_key(df, keys, [seq])
    return last.select(*[
        F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
        for c in last.columns
    ])


def purge_before(df: DataFrame, cutoff: int, time_col: str = "timestamp") -> DataFrame:
    """Rows whose time is after ``cutoff`` or null; ``<= cutoff`` is deleted (inclusive)."""
    t = F.col(time_col)
    return df.where(t.isNull() | (t > F.lit(cutoff)))
