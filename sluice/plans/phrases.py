"""Phrases that message texts repeat, learned as a dictionary and counted as terms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.config import new_work_dir
from sluice.operators.terms import segment
from sluice.plans.landing import SEND_SPEC, clock_column, decode_sends, landed_view
from sluice.sources.topics import read_table


def repeated_phrases(texts: DataFrame, text: str, shortest: int = 2, longest: int = 4,
                     at_least: int = 2) -> DataFrame:
    """``term``: every run of ``shortest`` to ``longest`` Han characters found at ``at_least``
    places of the texts, overlapping ones included."""
    runs = texts.select(F.explode(F.regexp_extract_all(
        text, F.lit(r"\p{IsHan}{%d,}" % shortest), 0)).alias("run"))
    chars = runs.select(F.regexp_extract_all("run", F.lit("(?s)."), 0).alias("chars"))
    sized = chars.select("chars", F.explode(F.sequence(
        F.lit(shortest), F.least(F.lit(longest), F.size("chars")))).alias("size"))
    terms = sized.select(F.explode(F.transform(
        F.sequence(F.lit(1), F.size("chars") - F.col("size") + 1),
        lambda at: F.array_join(F.slice("chars", at, F.col("size")), ""))).alias("term"))
    return terms.groupBy("term").count().where(F.col("count") >= at_least).select("term")


def count_phrases(texts: DataFrame, text: str, dictionary: DataFrame, folder: str) -> DataFrame:
    """Terms of the distinct ``texts``, cut by ``dictionary`` and the phrases they repeat.

    The dictionary with the learned phrases is written to ``folder`` (``kind``, ``term``), so
    other jobs can cut texts by it. Returns ``term``, its occurrences ``n`` and ``n_texts``.
    """
    distinct = texts.where(F.col(text).isNotNull()).select(F.col(text).alias("text")).distinct()
    learned = repeated_phrases(distinct, "text").select(F.lit("word").alias("kind"), "term")
    learned.unionByName(dictionary.select("kind", "term")).write.parquet(folder)
    cut = segment(distinct, "text", distinct.sparkSession.read.parquet(folder))
    # one row per term of a text, so that texts are counted without a distinct count
    per_text = cut.select("terms", F.explode(F.array_distinct("terms")).alias("term"))
    return per_text.groupBy("term").agg(
        F.sum(F.size(F.filter("terms", lambda t: t == F.col("term")))).alias("n"),
        F.count(F.lit(1)).alias("n_texts"))


def run_message_phrase_count(spark: SparkSession, base_dir: str,
                             clock: dt.datetime | None = None) -> DataFrame:
    """Terms of all landed SMS texts, with the phrases that these texts repeat as dictionary."""
    now = clock_column(clock)
    sends = landed_view(read_table(spark, base_dir, "note_topic"), SEND_SPEC,
                        lambda batch: decode_sends(batch, now))
    return count_phrases(sends, "content", read_table(spark, base_dir, "dictionary_terms"),
                         new_work_dir(spark, "phrases"))
