"""Joins in which a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_per_key(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns of the one row of ``table`` that has the same ``key``.

    Null keys match each other, and rows without a match are left out. ``count`` is a column of
    ``table`` with the number of rows per key; it isn't returned. Keys that hold at least a
    thousandth of all rows, so a thousand at most, are sent to every task and their rows stay
    where they are; only rows of rarer keys are shuffled. ``rows`` is read twice.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    table = table.withColumnRenamed(key, "key_of_table")
    frequent = F.col(count) * 1000 >= total
    hot, rare = (table.where(which).drop(count) for which in (frequent, ~frequent))
    same = rows[key].eqNullSafe(F.col("key_of_table"))
    rest = rows.join(F.broadcast(hot.select("key_of_table")), same, "left_anti")
    return (rows.join(F.broadcast(hot), same).union(rest.join(rare, same)).drop("key_of_table"))
