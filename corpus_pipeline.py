"""Cleaning pipeline for a training corpus: from raw documents to token ids.

``STAGES`` names the steps in order. Each takes ``(spark, docs, sf_dir)``, with ``docs`` being
what the step before kept, and returns the documents that remain; the last adds their token ids.
``sf_dir`` holds the other tables a step needs: labels for the toxicity model and the benchmark.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import new_work_dir
from sluice.llm.decontamination import find_leaks
from sluice.llm.jaccard_tree import jaccard_components
from sluice.llm.line_runs import drop_repeated_lines
from sluice.llm.piece_table import encode_documents
from sluice.llm.toxicity import fit_toxicity, held_out, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.3."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    model = fit_toxicity(docs, labels)
    return docs.where(toxicity(F.col("text"), model) < 0.3)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them hold."""
    others = [c for c in docs.columns if c != "text"]
    kept = drop_repeated_lines(docs.select("doc_id", "text", F.struct(*others).alias("others")), 10)
    found = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return kept.select(*[(found[c] if c in found else F.col("others")[c]).alias(c)
                         for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-copy group (five words, 80 %).

    Of rows with the same id and text one stays. Rows that share an id, or have none, are kept if one
    of them is. Ids to drop are few and written first: while they
    fit into a broadcast, no text is shuffled.
    """
    folder = new_work_dir(spark, "near-copies")
    jaccard_components(docs, 5, 80).groupBy("doc_id").agg(
        F.count("*").alias("near_copy_rows"),
        F.bool_or(F.expr("doc_id <=> component_id")).alias("near_copy_kept")
    ).where("near_copy_rows > 1 OR NOT near_copy_kept").withColumnRenamed(
        "doc_id", "near_copy_id").write.parquet(folder)
    odd = spark.read.parquet(folder)
    kept = odd.where("near_copy_kept")
    repeated = docs.join(kept, docs["doc_id"].eqNullSafe(kept["near_copy_id"]), "left_semi")
    once = (repeated.select(F.struct("*").alias("doc"))
            .withColumn("text_key", F.xxhash64("doc.text"))
            .withColumn("id", F.col("doc.doc_id")).dropDuplicates(["id", "text_key"])
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns]))
    return docs.join(odd, docs["doc_id"].eqNullSafe(odd["near_copy_id"]), "left_anti").union(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, neither whole nor edited."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
