"""Landing streams: decode each micro-batch, quarantine rejects, upsert the rest.

The stream keeps its offsets in ``checkpoint``; a stopped job restarts from there. A batch that
was written but not committed is replayed, and because the table merge and the quarantine write
are idempotent per batch, the replay changes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from sluice.sinks.tables import LandingTable

STATUS = "_status"
log = logging.getLogger("sluice.landing")


def write_quarantine(rejects: DataFrame, path: str, batch_id: int) -> None:
    """Rejected raw messages of one batch; rewriting the same batch replaces its folder."""
    (rejects.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))


def land_batch(batch: DataFrame, batch_id: int, decode: Callable[[DataFrame], DataFrame],
               table: LandingTable, quarantine: str | None) -> None:
    """Decode one batch into rows and rejects (``_status`` = ok or a reason) and apply them."""
    decoded = decode(batch).persist()
    try:
        table.merge(decoded.where(f"{STATUS} = 'ok'"))
        rejects = decoded.where(f"{STATUS} <> 'ok'").select(
            "message_id", "topic", "topic_partition", "topic_offset", "arrival_time", "value",
            STATUS)
        if quarantine:
            write_quarantine(rejects, quarantine, batch_id)
        if log.isEnabledFor(logging.INFO):
            for reason, n in rejects.groupBy(STATUS).count().collect():
                log.info("batch %d of %s: dropped %d messages (%s)", batch_id, table.name, n,
                         reason)
    finally:
        decoded.unpersist()


def run_landing_stream(stream: DataFrame, decode: Callable[[DataFrame], DataFrame],
                       table: LandingTable, checkpoint: str, quarantine: str | None = None,
                       processing_time: str | None = None, available_now: bool = True,
                       query_name: str | None = None):
    """Start the landing stream. With ``available_now`` it drains what is there and stops."""
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: land_batch(df, bid, decode, table, quarantine))
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
