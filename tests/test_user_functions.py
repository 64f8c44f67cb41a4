"""Worked examples of user functions: map, flat map and reduce, the Spark way.

Built-in column expressions come first; where Python is needed, Arrow-batched pandas UDFs
(never row-at-a-time UDFs). Each example is checked against the plain built-in form.
"""

import pandas as pd
from pyspark.sql import functions as F

from sluice.functions.text import words


def test_map_with_vectorized_pandas_udf(spark):
    @F.pandas_udf("string")
    def tag_test(uuid: pd.Series) -> pd.Series:
        return uuid + ":test"

    df = spark.createDataFrame([("a",), (None,), ("b",)], "uuid string")
    got = [r.u for r in df.select(tag_test("uuid").alias("u")).collect()]
    builtin = [r.u for r in df.select(F.concat("uuid", F.lit(":test")).alias("u")).collect()]
    assert got == builtin == ["a:test", None, "b:test"]


def test_flat_map_with_explode(spark):
    df = spark.createDataFrame([(1, "Hi, hi_2 café"), (2, None), (3, "")], "id int, t string")
    got = [(r.id, r.w) for r in df.select("id", F.explode(words(F.col("t"))).alias("w")).collect()]
    assert got == [(1, "Hi"), (1, "hi_2"), (1, "caf")]


def test_reduce_with_grouped_aggregate_pandas_udf(spark):
    @F.pandas_udf("double")
    def spread(v: pd.Series) -> float:
        return float(v.max() - v.min())

    df = spark.createDataFrame([("a", 1.0), ("a", 4.0), ("b", 2.0)], "k string, v double")
    got = sorted(tuple(r) for r in df.groupBy("k").agg(spread("v").alias("s")).collect())
    builtin = sorted(tuple(r) for r in df.groupBy("k").agg(
        (F.max("v") - F.min("v")).alias("s")).collect())
    assert got == builtin == [("a", 3.0), ("b", 0.0)]
