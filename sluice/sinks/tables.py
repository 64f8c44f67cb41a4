"""Partitioned landing tables with key-based upserts.

A landing table is a catalog table (``CREATE TABLE IF NOT EXISTS ... USING parquet PARTITIONED
BY ...``). Each merge reduces the incoming batch to one row per key and appends it, so a batch
writes about as much as it brings. Reading keeps the last row per key. The arrival order of every
stored row is kept in the ``_arrival`` column, so the result is order-independent: replaying a
batch, half-written or whole, or cutting the input into batches differently, leaves the same table.

Appended files add up, so a partition with many of them is compacted: its current rows are written
beside the table first, then replace the partition. A copy left there by a run that was stopped is
read along with the table and goes back into it when the table is opened next.

There may be one writer per table. With
``TableSpec(format="delta")`` (or another format with ``MERGE INTO``) the same reduction feeds
one ``MERGE INTO`` statement instead, which is atomic and rewrites only the touched files.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Row, SparkSession, functions as F

from sluice.operators.upsert import latest_per_key
from sluice.schemas import ARRIVAL_ORDER, ddl
from sluice.sinks.staging import _fs_path, complete_copies, staged

ARRIVAL_COLUMN = "_arrival"
ARRIVAL_DDL = ("struct<arrival_time: timestamp, topic_partition: int, topic_offset: bigint, "
               "message_id: bigint>")

# Data files of a partition beyond which a merge compacts it.
MAX_FILES = 32
TARGET_FILE_BYTES = 512 << 20

# Table properties of the landing tables: 512 MiB target files, upserts, format version 2.
LANDING_PROPERTIES = {
    "write.target-file-size-bytes": "536870912",
    "write.upsert.enabled": "true",
    "format-version": "2",
}


@dataclass(frozen=True)
class TableSpec:
    """Columns, key and partitioning of a keyed table."""

    name: str
    fields: list
    keys: tuple
    partition_by: tuple
    properties: dict = field(default_factory=lambda: dict(LANDING_PROPERTIES))
    # Bookkeeping columns stored with the rows but not part of the table's declared columns.
    extra_fields: tuple = ((ARRIVAL_COLUMN, ARRIVAL_DDL),)
    # Which row wins per key: the greatest in this order.
    order_by: tuple = (ARRIVAL_COLUMN,)
    # Table format. Parquet tables are merged by rewriting the touched partitions; a format
    # with MERGE INTO (delta, iceberg) is merged in place, rewriting only the touched files.
    format: str = "parquet"

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in self.fields]

    @property
    def stored_columns(self) -> list[str]:
        return self.columns + [n for n, _ in self.extra_fields]


def arrival_struct() -> F.Column:
    """Arrival order of a message as one comparable value."""
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER]).cast(ARRIVAL_DDL)


def _unescape(value: str) -> str:
    """Undo the path escaping of a partition value as listed by the catalog."""
    from urllib.parse import unquote

    return unquote(value)


def partition_filter(columns, values) -> F.Column:
    """Rows in any of the given partitions (tuples of values); null values match null."""
    if len(columns) == 1:
        present = [v[0] for v in values if v[0] is not None]
        cond = F.col(columns[0]).isin(present) if present else F.lit(False)
        if any(v[0] is None for v in values):
            cond = cond | F.col(columns[0]).isNull()
        return cond
    cond = F.lit(False)
    for one in values:
        match = F.lit(True)
        for col, v in zip(columns, one):
            match = match & F.col(col).eqNullSafe(F.lit(v))
        cond = cond | match
    return cond


def writer_session(spark: SparkSession, file_bytes: int = TARGET_FILE_BYTES) -> SparkSession:
    """A session sharing ``spark``'s catalog whose table overwrites replace only the
    partitions present in the written rows, in files of about ``file_bytes``. ``insertInto`` takes that mode from the session,
    not from writer options; a separate session means the caller's session, which concurrent
    streams share, is never changed."""
    ws = spark.newSession()
    ws.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    ws.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(file_bytes))
    return ws


def overwrite_partitions(df: DataFrame, table: str, partition_by=()) -> None:
    """Replace the partitions present in ``df`` (a frame of a :func:`writer_session`).

    Rows are rebalanced on the partition columns first: each partition is written by few
    tasks (few files), while adaptive execution still splits an oversized partition.
    """
    if df.sparkSession.conf.get("spark.sql.sources.partitionOverwriteMode").lower() != "dynamic":
        raise ValueError("overwrite_partitions needs a frame of a writer_session")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("overwrite").insertInto(table)


def append_partitions(df: DataFrame, table: str, partition_by=()) -> None:
    """Add rows; nothing is replaced."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    df.write.mode("append").insertInto(table)


class LandingTable:
    """A keyed, partitioned table that takes upserts.

    ``resolve`` maps rows to one row per key (default: the greatest in ``order_by``). It must be
    associative, as it is applied to each batch and again to all stored rows on reading.
    """

    def __init__(self, spark: SparkSession, namespace: str, spec: TableSpec, location: str,
                 resolve=None, max_files: int = MAX_FILES):
        # The partition is part of the key: a filter on it reaches the files, and a row that
        # moves to another partition leaves the old one where it is.
        keys = [*dict.fromkeys([*spec.partition_by, *spec.keys])]
        self.resolve = resolve or (lambda df: latest_per_key(df, keys, list(spec.order_by)))
        self.max_files = max_files
        self.spark = spark
        self.namespace = namespace
        self.spec = spec
        self.location = location
        self.staging_root = location.rstrip("/") + "_staging"
        self.name = f"`{namespace}`.`{spec.name}`"

    def create_if_missing(self) -> "LandingTable":
        spec = self.spec
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}`")
        props = ", ".join(f"'{k}' = '{v}'" for k, v in spec.properties.items())
        parts = ", ".join(f"`{c}`" for c in spec.partition_by)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} "
            f"({ddl(list(spec.fields) + list(spec.extra_fields))}) USING {spec.format} "
            f"PARTITIONED BY ({parts}) LOCATION '{self.location}'"
            + (f" TBLPROPERTIES ({props})" if props else "")
        )
        files, folder = _fs_path(self.spark, self.location)
        if spec.format == "parquet" and files.exists(folder):
            # Files may be there from before: an earlier process, or a write that was cut short.
            self.spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")
            self._take_back_copies()
        return self

    def _take_back_copies(self) -> None:
        """Append the rows of copies that a stopped compaction left, then empty the copies."""
        for path in complete_copies(self.spark, self.staging_root):
            copy = self.spark.read.schema(self._stored_schema()).parquet(path)
            if not copy.isEmpty():
                append_partitions(self._storage_order(copy), self.name, self.spec.partition_by)
                self.refresh()
                self.spark.createDataFrame([], copy.schema).write.mode("overwrite").parquet(path)

    def _stored_schema(self):
        return self.spark.table(self.name).select(*self.spec.stored_columns).schema

    def set_properties(self, properties: dict | None = None) -> None:
        props = ", ".join(f"'{k}' = '{v}'" for k, v in (properties or self.spec.properties).items())
        if not props:
            return
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({props})")

    def _storage_order(self, df: DataFrame) -> DataFrame:
        cols = [c for c in self.spec.stored_columns if c not in self.spec.partition_by]
        return df.select(*cols, *self.spec.partition_by)

    def merge(self, batch: DataFrame) -> None:
        """Upsert rows carrying the stored columns."""
        reduced = self.resolve(batch.select(*self.spec.stored_columns))
        if self.spec.format != "parquet":
            self._merge_into(reduced)
            return
        append_partitions(self._storage_order(reduced), self.name, self.spec.partition_by)
        self.refresh()
        full = [part for part, n in self.files().items() if n > self.max_files]
        if full:
            self.compact(full)

    def changes(self, batch: DataFrame) -> Row:
        """What merging ``batch`` will do, from one look at the stored keys: its rows ``landed``,
        distinct keys that are new (``new_keys``) or stored already (``replaced_keys``), and
        ``table_rows`` afterwards."""
        keys = [*dict.fromkeys([*self.spec.partition_by, *self.spec.keys])]
        landing = batch.groupBy(*keys).agg(F.count("*").alias("rows"))
        held = self.read_stored().select(*[F.col(k).alias(f"held_{k}") for k in keys],
                                         F.lit(True).alias("held"))
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"held_{k}")) for k in keys])
        return landing.join(held, same, "full").agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("landed"),
            F.count_if(F.expr("rows IS NOT NULL AND held IS NULL")).alias("new_keys"),
            F.count_if(F.expr("rows IS NOT NULL AND held")).alias("replaced_keys"),
            F.count("*").alias("table_rows")).first()

    def files(self) -> dict[tuple, int]:
        """Number of data files by partition values (metadata only)."""
        found: dict[tuple, int] = {}
        for file in self.spark.table(self.name).inputFiles():
            steps = dict(step.split("=", 1) for step in file.split("/") if "=" in step)
            part = tuple(None if steps[c] == "__HIVE_DEFAULT_PARTITION__"
                         else _unescape(_unescape(steps[c])) for c in self.spec.partition_by)
            found[part] = found.get(part, 0) + 1
        return found

    def compact(self, parts: list[tuple] | None = None, file_bytes: int = TARGET_FILE_BYTES
                ) -> None:
        """Rewrite partitions (all by default) as one row per key in as few files as
        ``file_bytes`` allows. The table can be read at any moment, also if this is stopped."""
        parts = list(self.files()) if parts is None else parts
        if parts:
            self._rewrite(self.read_stored().where(
                partition_filter(self.spec.partition_by, parts)), file_bytes)

    def _rewrite(self, rows: DataFrame, file_bytes: int = TARGET_FILE_BYTES) -> set:
        """Replace the partitions that ``rows`` has rows of, and return them."""
        # Staged in shared storage: the stored files it was built from are about to be
        # overwritten, so it must never be recomputed from them.
        with staged(rows, self.staging_root, writer_session(self.spark, file_bytes)) as copy:
            held = {tuple(r) for r in copy.select(*self.spec.partition_by).distinct().collect()}
            overwrite_partitions(self._storage_order(copy), self.name, self.spec.partition_by)
        self.refresh()
        return held

    def _merge_into(self, reduced: DataFrame) -> None:
        """``MERGE INTO`` for table formats that support it: a stored row is replaced only by a
        later one in ``order_by``, so replays leave the table unchanged. The ``order_by``
        columns must be ones a plain comparison orders (the arrival struct, a sequence)."""
        view = f"_merge_{self.spec.name}_{id(reduced)}"
        reduced.createOrReplaceTempView(view)
        reduced.sparkSession.sql(self.merge_statement(view))

    def merge_statement(self, source_view: str) -> str:
        on = " AND ".join(f"t.`{k}` <=> s.`{k}`" for k in self.spec.keys)
        newer = " OR ".join(f"s.`{c}` > t.`{c}`" for c in self.spec.order_by)
        return (f"MERGE INTO {self.name} t USING {source_view} s ON {on} "
                f"WHEN MATCHED AND ({newer}) THEN UPDATE SET * "
                f"WHEN NOT MATCHED THEN INSERT *")

    def refresh(self) -> None:
        """Drop this session's cached file listing after a write from another session."""
        self.spark.catalog.refreshTable(self.name)

    def read(self) -> DataFrame:
        """The table's rows, one per key."""
        return self.read_stored().select(*self.spec.columns)

    def read_stored(self) -> DataFrame:
        """One row per key, with the bookkeeping columns."""
        stored = self.spark.table(self.name).select(*self.spec.stored_columns)
        if self.spec.format != "parquet":
            return stored
        for path in complete_copies(self.spark, self.staging_root):
            stored = stored.unionByName(self.spark.read.schema(stored.schema).parquet(path))
        return self.resolve(stored)

    def delete_where(self, condition) -> None:
        """Delete rows matching ``condition``: rewrite the partitions holding such rows and drop
        the partitions left empty."""
        stored = self.read_stored()
        parts = self.spec.partition_by
        hit = [tuple(r) for r in stored.where(condition).select(*parts).distinct().collect()]
        if not hit:
            return
        survivors = self._rewrite(stored.where(
            partition_filter(parts, hit) & ~F.coalesce(condition, F.lit(False))))
        data_cols = ", ".join(f"`{c}`" for c in self.spec.stored_columns if c not in parts)
        empty_view = f"_empty_{self.spec.name}"
        schema = self.read_stored().select(
            *[c for c in self.spec.stored_columns if c not in parts]).schema
        self.spark.createDataFrame([], schema).createOrReplaceTempView(empty_view)
        for values in hit:
            if values in survivors:
                continue
            spec = ", ".join(
                f"`{c}` = " + ("NULL" if v is None else "'" + str(v).replace("'", "''") + "'")
                for c, v in zip(parts, values))
            # Empty the partition's files, then drop the partition itself.
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION ({spec}) "
                           f"SELECT {data_cols} FROM {empty_view}")
            self.spark.sql(f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({spec})")
