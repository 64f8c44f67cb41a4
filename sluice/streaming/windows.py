"""Windowed counts on streams, kept current in a keyed table.

A streaming aggregation runs in update mode: each micro-batch emits the windows whose counts
changed, and ``foreachBatch`` upserts them into a table keyed by (keys, window start), the later
batch winning. The table therefore always holds the current count of every window, including
windows the watermark has not closed yet, and at the end of the input it equals the batch
answer. With a watermark, state for windows older than it is dropped and late rows are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sluice.config import new_work_dir
from sluice.functions.times import local_text_from_ms
from sluice.sinks.tables import LandingTable, TableSpec

BATCH_COLUMN = "_batch"


def stream_window_counts(stream: DataFrame, keys: Sequence[str], ts: str, size: str,
                         slide: str | None = None, watermark: str | None = None) -> DataFrame:
    """Streaming counts per key and event-time window (tumbling, or sliding with ``slide``)."""
    src = stream.withWatermark(ts, watermark) if watermark else stream
    w = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    return (src.groupBy(w.alias("_w"), *keys).count()
            .select(*keys, F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"), F.col("count").alias("n")))


def window_count_spec(name: str, key_fields) -> TableSpec:
    fields = list(key_fields) + [("window_start", "timestamp"), ("window_end", "timestamp"),
                                 ("n", "bigint"), ("window_day", "string")]
    keys = tuple(n for n, _ in key_fields) + ("window_start",)
    return TableSpec(name, fields, keys, ("window_day",), properties={},
                     extra_fields=((BATCH_COLUMN, "bigint"),), order_by=(BATCH_COLUMN,))


def upsert_window_counts(counts: DataFrame, table: LandingTable, checkpoint: str,
                         available_now: bool = True):
    """Start the stream that keeps ``table`` equal to the current window counts."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "*", local_text_from_ms(F.unix_millis("window_start"), "UTC", "yyyy-MM-dd")
            .alias("window_day"),
            F.lit(batch_id).cast("bigint").alias(BATCH_COLUMN))
        table.merge(rows)

    writer = (counts.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_window_counts(spark: SparkSession, stream: DataFrame, keys, key_fields, ts: str,
                      size: str, slide: str | None = None, watermark: str | None = None,
                      name: str = "window_counts") -> LandingTable:
    """Run a windowed count stream to the end of its input and return the counts table."""
    work = new_work_dir(spark, name)
    table = LandingTable(spark, f"{name}_{work.rsplit('-', 1)[-1]}",
                         window_count_spec("counts", key_fields), f"{work}/table")
    table.create_if_missing()
    counts = stream_window_counts(stream, keys, ts, size, slide, watermark)
    upsert_window_counts(counts, table, f"{work}/checkpoint").awaitTermination()
    return table


def event_time(ms: Column) -> Column:
    """Event time from epoch milliseconds as a TIMESTAMP, ready for ``withWatermark``."""
    return F.timestamp_millis(ms)


def dedupe_stream(stream: DataFrame, key: str, ts: str | None = None,
                  watermark: str | None = None) -> DataFrame:
    """Keep one row per key on a stream.

    With a watermark, copies more than ``watermark`` apart in event time may both remain and
    state is bounded (``dropDuplicatesWithinWatermark``); without one, state keeps every key.
    Within a micro-batch the kept copy is not ordered by arrival; for the first arrival per
    key, reduce each batch with ``min_by`` and merge it into a keyed table.
    """
    if watermark:
        return stream.withWatermark(ts, watermark).dropDuplicatesWithinWatermark([key])
    return stream.dropDuplicates([key])
