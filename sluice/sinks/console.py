"""Console output for inspecting a batch or a stream while developing a job."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_console(df: DataFrame, rows: int = 20, truncate: bool = False):
    """Print a batch with ``show``; start a console sink for a stream (returns the query)."""
    if df.isStreaming:
        return (df.writeStream.format("console").option("numRows", rows)
                .option("truncate", truncate).outputMode("append").start())
    df.show(rows, truncate=truncate)
    return None
