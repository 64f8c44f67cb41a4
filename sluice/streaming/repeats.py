"""Removing repeated events while remembering each id for a bounded time only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sluice.config import new_work_dir
from sluice.sinks.staging import _fs_path, staged


def keep_apart(rows: DataFrame, key: str, at: Column, order: Column, horizon: int,
               memory: DataFrame | None = None) -> DataFrame:
    """Per ``key`` the first row in ``order``, and each later one whose ``at`` is more than
    ``horizon`` above that of the last row kept.

    ``memory`` (``key``, ``last``) holds what was kept before. Every round keeps one more row for
    the keys that still have one far enough away, which few have; partial aggregates make a key
    with very many rows cost one per task.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "apart")
    events = rows.select(F.col(key).alias("id"), at.alias("at"), order.alias("place"),
                         F.struct(*rows.columns).alias("event"))
    left, step = events, 0
    if memory is not None:
        left = (events.join(memory.select(F.col(key).alias("id"), "last"), "id", "left")
                .where(F.col("last").isNull() | (F.col("at") > F.col("last") + horizon)))
    while True:
        left.groupBy("id").agg(
            F.min_by("event", "place").alias("event"), F.min_by("at", "place").alias("last"),
            F.max("at").alias("latest")).write.parquet(f"{folder}/{step}")
        open_ = spark.read.parquet(f"{folder}/{step}").where(F.col("latest") > F.col("last") + horizon)
        if open_.isEmpty():
            break
        left = (events.join(open_.select("id", "last"), "id")
                .where(F.col("at") > F.col("last") + horizon))
        step += 1
    return spark.read.parquet(*[f"{folder}/{k}" for k in range(step + 1)]).select("event.*")


def run_clean_feed(stream: DataFrame, decode, key: str, at: Column, order: Column, horizon: int,
                   work_dir: str, available_now: bool = True):
    """Start the stream that publishes rows without repeats under ``work_dir/feed``.

    ``decode`` maps messages to rows. Batches must follow each other in ``at``. Each leaves the ids
    of the last ``horizon`` for the next one, and its own output in a folder by batch number, so a
    batch that is repeated after a stop replaces what it wrote.
    """
    spark = stream.sparkSession
    made = []

    def publish(batch: DataFrame, number: int) -> None:
        memory = spark.read.parquet(f"{work_dir}/memory/{number - 1}") if number else None
        with staged(decode(batch), f"{work_dir}/staging") as rows:
            kept = keep_apart(rows, key, at, order, horizon, memory)
            kept.write.mode("overwrite").parquet(f"{work_dir}/feed/batch={number}")
            newest = rows.agg(F.max(at)).first()[0]
            last = kept.select(key, at.alias("last"))
            if memory is not None:
                last = last.union(memory.select(key, "last"))
            last = last.groupBy(key).agg(F.max("last").alias("last"))
            if newest is not None:
                last = last.where(F.col("last") + horizon >= newest)
            last.write.mode("overwrite").parquet(f"{work_dir}/memory/{number}")
        made.append(f"{work_dir}/memory/{number}")
        if len(made) > 2:  # a repeated batch still needs the memory before it
            files, path = _fs_path(spark, made.pop(0))
            files.delete(path, True)

    writer = (stream.writeStream.foreachBatch(publish)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
