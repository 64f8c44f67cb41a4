"""Relational tables through JDBC, addressed by a connection name.

Connections are named entries (URL, user, password, driver class) so jobs refer to
``"metrics"`` rather than to credentials. Writes batch inserts (``batchsize``) and, on
overwrite, truncate the table instead of dropping it, so its definition and grants survive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None

    def options(self) -> dict:
        opts = {"url": self.url}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver is not None:
            opts["driver"] = self.driver
        return opts


def write_jdbc(df: DataFrame, connections: dict, name: str, table: str, mode: str = "overwrite",
               batch_size: int = 1000, truncate: bool = True, partitions: int | None = None
               ) -> None:
    """Write ``df`` to ``table`` over the named connection."""
    out = df.coalesce(partitions) if partitions else df
    writer = out.write.format("jdbc").mode(mode).option("dbtable", table).option(
        "batchsize", batch_size).option("truncate", str(truncate).lower())
    for k, v in connections[name].options().items():
        writer = writer.option(k, v)
    writer.save()


def read_jdbc(spark: SparkSession, connections: dict, name: str, table: str) -> DataFrame:
    reader = spark.read.format("jdbc").option("dbtable", table)
    for k, v in connections[name].options().items():
        reader = reader.option(k, v)
    return reader.load()
