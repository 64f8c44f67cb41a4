"""Session settings and shared working folders.

Jobs that write tables, archives or checkpoints put them under the shared folder the cluster
names in ``spark.checkpoint.dir``. Every run takes its own sub-folder, so runs never clean up
each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SHANGHAI = "Asia/Shanghai"
LOS_ANGELES = "America/Los_Angeles"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session: ``spark.checkpoint.dir`` or the context's."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    found = spark.sparkContext._jsc.sc().getCheckpointDir()
    if found.isDefined():
        return found.get().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/sluice/{name}-{uuid.uuid4().hex[:12]}"


def ensure_reliable_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared root when the context has none."""
    jsc = spark.sparkContext._jsc.sc()
    if not jsc.getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/sluice/rdd")
