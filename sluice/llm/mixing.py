"""Mix the sources of a corpus to target weights by systematic sampling.

Every source gets a share of all words by its weight, but no more than a few times what it has; what
it can't take goes to the others by weight. Within a source each document is then expected the same
number of times. These expectations are summed up document by document, one random offset is added,
and a document is taken once for every whole number its sum passes. So a document is taken as often
as expected, rounded down or up.

Documents are summed up in order of size. The words taken from a source then miss its target by no
more than about its longest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import new_work_dir
from sluice.llm.joins import join_per_key
from sluice.operators.windows import position_in_key

WORDS = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights=(1, 2, 3), most: int = 3) -> DataFrame:
    """Add ``target``, the words to take from each source, to ``source`` and ``source_size``.

    Sources in order of code points, null last, have the given weights in turn. Targets add up to
    all words. None is above ``most`` times the source's size: the excess is shared out again by
    weight until that holds everywhere.
    """
    spark = sources.sparkSession
    folder = new_work_dir(spark, "source-weights")
    turn = F.array(*map(F.lit, weights))[F.pmod(F.col("position") - 1, F.lit(len(weights)))]
    ordered = sources.withColumn("missing", F.col("source").isNull())
    (position_in_key(ordered, [], ["missing", "source"])
     .select(*sources.columns, turn.alias("weight"),
             (F.col("source_size") * most).alias("limit"))
     .write.parquet(folder))
    weighed = spark.read.parquet(folder)
    # words for each unit of weight among the sources that aren't at their limit
    unit, full = 0.0, None
    while True:
        at_limit = F.col("limit") <= F.lit(unit) * F.col("weight")
        size, limits, open_weight, now_full = weighed.agg(
            F.sum("source_size"), F.sum(F.when(at_limit, F.col("limit"))),
            F.sum(F.when(~at_limit, F.col("weight"))), F.count_if(at_limit)).first()
        if not open_weight or now_full == full:
            break
        unit, full = (size - (limits or 0)) / open_weight, now_full
    return weighed.select(*sources.columns, F.least(
        F.col("limit"), F.lit(unit) * F.col("weight")).cast("double").alias("target"))


def mix_sources(docs: DataFrame, weights=(1, 2, 3), most: int = 3, seed: int = 1) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``doc_id``, ``size`` (words of the text, 0 if null), ``source_size`` (words of its
    source), ``target`` (words to take from that source), ``taken`` (words taken of this row,
    repeats counted) and ``copies``. Rows without a source form one of their own. Repeated rows are
    documents of their own; texts without words are taken too, but add nothing. Sources without
    any word are not taken. The same rows and ``seed`` give the same mix. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "mix")
    (docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                 F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
                 .alias("size")).write.parquet(folder))
    sized = spark.read.parquet(folder)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.count("*").alias("documents"))
    rows = join_per_key(sized, source_targets(sources, weights, most), "source", "documents")
    placed = position_in_key(rows, ["source"], ["size", "doc_id"])
    expected = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    copies = (F.floor(offset + F.col("position") * expected)
              - F.floor(offset + (F.col("position") - 1) * expected))
    return placed.withColumn("copies", F.least(copies, F.ceil(expected))).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def run_source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents, sources weighing 1, 2 and 3 in turn."""
    return mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
