"""Staged copies that cut lineage before a job overwrites the files it read.

``staged(df, root)`` writes ``df`` as Parquet under a fresh folder in ``root`` (shared storage
next to the table), and yields a frame reading it back. When the block succeeds the folder, made
by this call, is removed; unlike ``DataFrame.checkpoint()`` nothing is left behind per
micro-batch, so a long-running stream does not grow its checkpoint folder. When the block fails
(for example while overwriting partitions) the copy is kept and its path logged: it then holds
the only complete version of the partitions being replaced, and :func:`complete_copies` finds it.
"""

from __future__ import annotations

import logging
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame

log = logging.getLogger("sluice.staging")


def _fs_path(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def complete_copies(spark, root: str) -> list[str]:
    """Folders of staged copies under ``root`` that were written to the end and not removed."""
    fs, pattern = _fs_path(spark, f"{root.rstrip('/')}/_staging-*/_SUCCESS")
    return [str(found.getPath().getParent()) for found in fs.globStatus(pattern) or []]


@contextmanager
def staged(df: DataFrame, root: str, session=None):
    """Stage ``df``; the copy is read back in ``session`` (default: the frame's own)."""
    spark = df.sparkSession
    reader = session or spark
    path = f"{root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    df.write.parquet(path)
    try:
        yield reader.read.schema(df.schema).parquet(path)
    except BaseException:
        log.error("kept staged copy %s after a failed write", path)
        raise
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
