"""Near-duplicate embeddings from int8 tile products with exact error bounds.

Unit vectors are rounded to int8. The product of two rounded vectors, plus or minus a bound that
follows from each vector's own rounding error, brackets their cosine. Pairs whose bracket lies
on one side of the threshold are decided by it; only the rest are computed in double precision.

Vectors are dealt into blocks of bounded size and each pair of blocks is one task, so the work
grows with the square of the number of *distinct* vectors, as an exact search without further
structure must. Tasks return link counts and the links that connect something new, never all
pairs of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import new_work_dir
from sluice.llm.components import connected_components

BLOCK_ROWS = 4096
TILE_ROWS = 512
EXACT_PAIRS = 1 << 15


class Rounded:
    """Unit vectors in double precision with their int8 codes, scales and rounding errors."""

    def __init__(self, vectors: np.ndarray):
        vectors = vectors.astype(np.float64)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        self.unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        self.scale = np.abs(self.unit).max(axis=1) / 127
        codes = np.rint(self.unit / self.scale[:, None])
        self.error = np.linalg.norm(self.unit - codes * self.scale[:, None], axis=1) + 1e-12
        self.codes = codes.astype(np.int8)


def linked_pairs(left: Rounded, right: Rounded, threshold: float):
    """Yield index arrays (i, j) of all pairs with cosine of at least ``threshold``."""
    # float32 holds every partial sum of up to 1,040 int8 products exactly
    wide = np.float32 if left.codes.shape[1] <= 1040 else np.float64
    other = np.ascontiguousarray(right.codes.T.astype(wide))
    worst, largest, smallest = right.error.max(), right.scale.max(), right.scale.min()
    for start in range(0, len(left.unit), TILE_ROWS):
        rows = slice(start, start + TILE_ROWS)
        product = left.codes[rows].astype(wide) @ other
        need = threshold - left.error[rows] * (1 + worst) - worst
        floor = need / left.scale[rows] / np.where(need > 0, largest, smallest)
        i, j = np.nonzero(product >= (floor - 0.5)[:, None].astype(wide))
        near = product[i, j] * left.scale[rows][i] * right.scale[j]
        i = i + start
        bound = left.error[i] * (1 + right.error[j]) + right.error[j]
        linked = near - bound >= threshold
        open_ = np.flatnonzero(~linked & (near + bound >= threshold))
        for k in range(0, len(open_), EXACT_PAIRS):
            at = open_[k:k + EXACT_PAIRS]
            linked[at] = np.einsum("ij,ij->i", left.unit[i[at]], right.unit[j[at]]) >= threshold
        yield i[linked], j[linked]


def _join_blocks(threshold: float):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys, copies = table["vector_key"].to_numpy(), table["copies"].to_numpy()
        block = table["block"].to_numpy()
        dims = len(table["embedding"][0])
        flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        vectors = flat.reshape(-1, dims)
        low, high = (np.flatnonzero(block == table[side][0].as_py()) for side in ("low", "high"))
        if not len(low) or not len(high):
            return schema.empty_table()
        within = table["low"][0] == table["high"][0]
        left = Rounded(vectors[low])
        right = left if within else Rounded(vectors[high])
        links, root = np.zeros(len(keys)), np.arange(len(keys))
        for i, j in linked_pairs(left, right, threshold):
            if within:
                i, j = i[i < j], j[i < j]
            i, j = low[i], high[j]
            links += np.bincount(i, copies[j], len(keys)) + np.bincount(j, copies[i], len(keys))
            while np.any(differ := root[i] != root[j]):
                i, j = i[differ], j[differ]
                least = np.minimum(root[i], root[j])
                np.minimum.at(root, root[i], least)
                np.minimum.at(root, root[j], least)
                while not np.array_equal(root, root[root]):
                    root = root[root]
        some = links > 0
        return pa.table([pa.array(keys[some]), pa.array(keys[root[some]]),
                         pa.array(links[some].astype(np.int64))], schema=schema)
    return run


def vector_components(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Group embeddings whose cosine reaches ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (smallest ``vec_id`` reachable over links, itself included) and ``kept``
    (whether it is that row). A vector that is null, empty or zero or has a null or non-finite
    component links with nothing, and vectors of different lengths never link. Equal vectors are
    compared once and counted as often as they occur. Other columns are ignored.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "vectors")
    usable = F.expr("""size(embedding) > 0 AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf'))""")
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding"))
            .withColumn("vector_key", F.when(usable, F.xxhash64("embedding"))))
    distinct = (rows.where("vector_key IS NOT NULL").groupBy("vector_key")
                .agg(F.any_value("embedding").alias("embedding"), F.count("*").alias("copies"),
                     F.min("vec_id").alias("least_id")))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    blocks = max(1, -(-distinct.count() // BLOCK_ROWS))
    paired = (distinct.withColumn("block", F.expr(f"int(pmod(xxhash64(vector_key), {blocks}))"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
              .withColumn("low", F.least("block", "other"))
              .withColumn("high", F.greatest("block", "other"))
              .withColumn("dims", F.size("embedding")))
    found = (paired.select("low", "high", "dims", "block", "vector_key", "embedding", "copies")
             .groupBy("low", "high", "dims")
             .applyInArrow(_join_blocks(threshold), "a long, b long, links long"))
    found.write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    linked = connected_components(found.select("a", "b")).toDF("vector_key", "component")
    counts = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed(
        "a", "vector_key")
    named = (distinct.select("vector_key", "copies", "least_id")
             .join(linked, "vector_key", "left").join(counts, "vector_key", "left")
             .withColumn("component", F.coalesce("component", "vector_key")))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "component").select(
        "vector_key", "component_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (rows.select("vec_id", "vector_key").join(named, "vector_key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.when(F.col("vector_key").isNull(), F.col("vec_id"))
                    .otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.expr("vec_id <=> component_id")))


def run_near_embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return vector_components(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), 0.95)
