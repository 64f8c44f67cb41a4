"""Quarantine report: how many messages each landing job sets aside, by topic, day and reason.

It applies the landing decoders to the topics as batches, so the counts are exactly what the
landing streams write to their quarantine folders, and a growing share of dirty input shows up
before it silently removes rows from the landed tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.config import SHANGHAI
from sluice.functions.times import local_text_from_ts
from sluice.plans.landing import (clock_column, decode_order_items, decode_receipts,
                                  decode_sends, decode_trades)
from sluice.sources.topics import read_table
from sluice.streaming.landing import STATUS


def quarantine_counts(decoded: DataFrame) -> DataFrame:
    """Rejected rows of a decoded batch per topic, Shanghai arrival day and reason."""
    rejects = decoded.where(F.col(STATUS) != "ok")
    return rejects.groupBy(
        "topic", local_text_from_ts(F.col("arrival_time"), SHANGHAI, "yyyy-MM-dd").alias("day"),
        F.col(STATUS).alias("reason")).agg(F.count(F.lit(1)).alias("n"))


def run_landing_quarantine_report(spark: SparkSession, base_dir: str,
                                  clock: dt.datetime | None = None) -> DataFrame:
    """Messages set aside by the trade, order-item, send and receipt landings."""
    c = clock_column(clock)
    notes = read_table(spark, base_dir, "note_topic")
    parts = [
        decode_trades(read_table(spark, base_dir, "trade_topic")),
        decode_order_items(read_table(spark, base_dir, "order_item_topic")),
        decode_sends(notes, c),
        decode_receipts(notes, c),
    ]
    counts = [quarantine_counts(p) for p in parts]
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
