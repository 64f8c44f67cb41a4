"""Topic sources.

A topic is read either from a broker (``format("kafka")``, when ``bootstrap_servers`` is
given) or from a dump: Parquet files with the columns of :data:`sluice.schemas.TOPIC_DDL`, one
row per delivered message. Both give the same columns, so every job downstream is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.schemas import TOPIC_DDL

TOPIC_COLUMNS = ["message_id", "topic", "topic_partition", "topic_offset", "arrival_time", "value"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A named Parquet table under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_topic_dump(spark: SparkSession, path: str) -> DataFrame:
    """A topic dump as a batch frame, read with the declared schema."""
    return spark.read.schema(TOPIC_DDL).parquet(path)


def stream_parquet(spark: SparkSession, schema: str, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table as a stream, stored as a folder of part files or as a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not path.endswith(".parquet"):
        return reader.parquet(path)
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(where).isDirectory():
        return reader.parquet(path)
    folder, name = path.rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder or "/")


def stream_topic_dump(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                      ) -> DataFrame:
    """A folder of topic dump files (or one file) as a stream; each new file is new messages."""
    return stream_parquet(spark, TOPIC_DDL, path, max_files_per_trigger)


def _from_broker(spark: SparkSession, bootstrap_servers: str, starting: str,
                 options: dict | None = None, **subscribe) -> DataFrame:
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("startingOffsets", starting))
    for key, value in {**(options or {}), **subscribe}.items():
        reader = reader.option(key, value)
    raw = reader.load()
    return raw.select(
        F.xxhash64("topic", "partition", "offset").alias("message_id"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("arrival_time"),
        F.col("value").cast("string").alias("value"),
    )


def parse_topic_list(topics: str) -> list[str]:
    """Comma-separated names, trimmed, each kept once in first-seen order."""
    seen: list[str] = []
    for name in (t.strip() for t in topics.split(",")):
        if name and name not in seen:
            seen.append(name)
    return seen


def read_topics(spark: SparkSession, topics: str, *, path: str | None = None,
                bootstrap_servers: str | None = None, starting: str = "earliest",
                stream: bool = True, options: dict | None = None) -> DataFrame:
    """Messages of the listed topics, value as raw text, from the earliest offset by default.

    ``options`` go to the broker reader as given (for example ``maxOffsetsPerTrigger`` to cap
    a micro-batch, or ``kafka.group.id``).
    """
    names = parse_topic_list(topics)
    if bootstrap_servers:
        return _from_broker(spark, bootstrap_servers, starting, options,
                            subscribe=",".join(names))
    df = stream_topic_dump(spark, path) if stream else read_topic_dump(spark, path)
    return df.where(F.col("topic").isin(names))


def read_topic_pattern(spark: SparkSession, pattern: str, *, path: str | None = None,
                       bootstrap_servers: str | None = None, starting: str = "latest",
                       stream: bool = True, options: dict | None = None) -> DataFrame:
    """Messages of every topic whose whole name matches ``pattern`` (Java regex)."""
    if bootstrap_servers:
        return _from_broker(spark, bootstrap_servers, starting, options,
                            subscribePattern=pattern)
    df = stream_topic_dump(spark, path) if stream else read_topic_dump(spark, path)
    anchored = f"^(?:{pattern})$"
    return df.where(F.col("topic").rlike(anchored))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path`` (column ``value``)."""
    return spark.read.text(path)
