"""Late rows on a stream, judged exactly by arrival order.

A row is late when its event time is below M - grace, M being the greatest event time among rows
that arrived earlier. Each micro-batch takes M from the maximum stored by the batches before it
and the running maximum inside the batch (computed over balanced ranges of arrival order); it
writes its main and late rows under its batch id and stores its own maximum. A replayed batch
reads the same stored maximum and rewrites the same folders, so replays change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from sluice.operators.windows import prefix_max_before


def _has_path(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _stored_max(spark, state: str, batch_id: int):
    if not _has_path(spark, state):
        return None
    earlier = spark.read.schema("max_time bigint, batch_id bigint").parquet(state).where(
        F.col("batch_id") < batch_id)
    row = earlier.orderBy(F.desc("batch_id")).select("max_time").first()
    return None if row is None else row.max_time


def split_late_batch(batch: DataFrame, batch_id: int, out: str, grace_ms: int, time: str,
                     order: Sequence[str], keep: Sequence[str]) -> None:
    spark = batch.sparkSession
    state = f"{out}/_max"
    before = _stored_max(spark, state, batch_id)
    rows = batch.where(F.col(time).isNotNull())
    scanned = prefix_max_before(rows, time, list(order))
    m = F.greatest(F.col("max_before"), F.lit(before).cast("bigint"))
    flagged = scanned.withColumn(
        "is_late", F.coalesce(F.col(time) < m - F.lit(grace_ms), F.lit(False))).persist()
    try:
        for late, name in ((False, "main"), (True, "late")):
            (flagged.where(F.col("is_late") == late).select(*keep, "is_late").write
             .mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}"))
        top = flagged.agg(F.max(time).alias("m")).first().m
        known = [v for v in (before, top) if v is not None]
        new_max = max(known) if known else None
        (spark.createDataFrame([(new_max,)], "max_time bigint").write.mode("overwrite")
         .parquet(f"{state}/batch_id={batch_id}"))
    finally:
        flagged.unpersist()


def run_split_late_stream(stream: DataFrame, out: str, checkpoint: str, grace_ms: int,
                          time: str, order: Sequence[str], keep: Sequence[str],
                          available_now: bool = True):
    """Start the stream; main rows go to ``out/main``, late rows to ``out/late``."""
    writer = (stream.writeStream
              .foreachBatch(lambda b, i: split_late_batch(b, i, out, grace_ms, time, order, keep))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
