"""Topic sink.

With ``bootstrap_servers`` rows go to a broker through ``format("kafka")`` (``key``, ``value``
and ``topic`` columns; one write serves every target topic). Without one, messages are kept as
Parquet under a folder, partitioned by topic, which :meth:`TopicSink.read` reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.functions.json import to_compact_json

# Producer settings of the topic writer: gzip batches, fire-and-forget acks.
PRODUCER_OPTIONS = {
    "kafka.compression.type": "gzip",
    "kafka.acks": "0",
    "kafka.batch.size": "16384",
    "kafka.linger.ms": "1000",
    "kafka.buffer.memory": "67108864",
}


def json_messages(df: DataFrame, topic: str | None = None) -> DataFrame:
    """Each row as a compact JSON object of its non-null columns; the key equals the value."""
    value = to_compact_json(*df.columns)
    out = df.select(value.alias("value"))
    out = out.select(F.col("value").alias("key"), "value")
    return out if topic is None else out.withColumn("topic", F.lit(topic))


class TopicSink:
    def __init__(self, path: str | None = None, bootstrap_servers: str | None = None):
        self.path = path
        self.bootstrap_servers = bootstrap_servers

    def write(self, df: DataFrame, topic: str | None = None, topic_col: str = "topic") -> None:
        """Append messages; ``topic`` fixes the target, else ``topic_col`` names it per row."""
        out = df if topic is None else df.withColumn(topic_col, F.lit(topic))
        if topic_col != "topic":
            out = out.withColumnRenamed(topic_col, "topic")
        if self.bootstrap_servers:
            writer = out.select("key", "value", "topic").write.format("kafka").option(
                "kafka.bootstrap.servers", self.bootstrap_servers)
            for k, v in PRODUCER_OPTIONS.items():
                writer = writer.option(k, v)
            writer.save()
            return
        out.write.mode("append").partitionBy("topic").parquet(self.path)

    def read(self) -> DataFrame:
        spark = SparkSession.getActiveSession()
        return spark.read.parquet(self.path)
