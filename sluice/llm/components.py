"""Connected components of a link table, as Spark joins.

Each round points every node at the smallest node among its neighbours, alternating between the
larger and the smaller neighbours, until the links form stars around the smallest node of each
component. Rounds are cut by tables written to the shared working folder, so a lost executor
costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.config import new_work_dir


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (only the larger ones, or only the smaller) to their least."""
    both = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(both) if larger else links
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = around.join(least, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    inner = joined.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return inner.union(least.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node of ``links``.

    ``links`` has two columns of one integer type, one row per link, in any direction. Links
    with a null end and links of a node to itself are ignored.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")
    links = (links.toDF("a", "b").where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen, step = None, 0
    while True:
        path = f"{folder}/{step}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen, step = state, step + 1
        links = _to_smallest(_to_smallest(links, True).distinct(), False).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
