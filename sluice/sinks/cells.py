"""A versioned cell store: cells keyed by (row_key, family, qualifier) with versions.

Writing a cell at an existing version replaces its value; each cell keeps its
``max_versions`` greatest versions. Every put appends a folder of its own, so it writes about as
much as it brings, with as many writers as it has tasks. Reads resolve the folders; now and then a
put merges them into one.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from sluice.sinks.staging import _fs_path

CELL_DDL = "row_key string, family string, qualifier string, version bigint, value string"
CELL_KEY = ["row_key", "family", "qualifier"]


def to_cells(df: DataFrame, row_key: str, family: str, columns, version: str) -> DataFrame:
    """One cell per non-null column value: qualifier = column name, value = its text."""
    as_text = df.select(F.col(row_key).alias("row_key"), F.col(version).cast("bigint")
                        .alias("version"), *[F.col(c).cast("string").alias(c) for c in columns])
    cells = as_text.unpivot(["row_key", "version"], list(columns), "qualifier", "value")
    return (cells.where(F.col("row_key").isNotNull() & F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "version", "value"))


def keep_versions(cells: DataFrame, max_versions: int) -> DataFrame:
    """One value per cell and version (the greatest text when writes disagree), then the
    ``max_versions`` greatest versions of each cell."""
    one = cells.groupBy(*CELL_KEY, "version").agg(F.max("value").alias("value"))
    w = Window.partitionBy(*CELL_KEY).orderBy(F.desc("version"))
    return (one.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= max_versions)
            .drop("_r"))


class CellStore:
    """Cells under ``path``, written by one job at a time.

    Puts are numbered folders ``put-N``. After ``merge_after`` of them, all cells are merged into
    ``all-N``, which replaces every folder up to that number. A folder counts once its success mark
    is there, so a job that dies while writing leaves the store as it was before. Merged folders
    are removed one merge later, when frames read before the last merge no longer need them, and
    only by the store object that wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, max_versions: int = 3,
                 merge_after: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.max_versions = max_versions
        self.merge_after = merge_after
        self._written: list[tuple[int, str]] = []

    def _folders(self) -> list[tuple[int, str]]:
        """(number, name) of the complete folders that make up the store, oldest first."""
        fs, pattern = _fs_path(self.spark, f"{self.path}/*-*/_SUCCESS")
        names = [f.getPath().getParent().getName() for f in fs.globStatus(pattern) or []]
        # of equal numbers the merged folder comes first, and replaces the put it includes
        found = sorted((int(name.split("-")[1]), name) for name in names)
        merged = max((n for n, name in found if name.startswith("all-")), default=-1)
        return [(n, name) for n, name in found
                if n > merged or (n == merged and name.startswith("all-"))]

    def _next(self) -> int:
        """A number above those of all folders, complete or not."""
        fs, pattern = _fs_path(self.spark, f"{self.path}/*-*")
        return 1 + max((int(f.getPath().getName().split("-")[1])
                        for f in fs.globStatus(pattern) or []), default=0)

    def read(self) -> DataFrame:
        """The kept versions of all cells."""
        folders = self._folders()
        if not folders:
            return self.spark.createDataFrame([], CELL_DDL)
        cells = self.spark.read.schema(CELL_DDL + ", put bigint").parquet(
            *[f"{self.path}/{name}" for _, name in folders])
        if len(folders) > 1:
            # A later put wins over an earlier one at the same version.
            cells = self._top(cells.groupBy(*CELL_KEY, "version").agg(
                F.max_by("value", "put").alias("value")))
        return cells.select(*CELL_KEY, "version", "value")

    def _top(self, cells: DataFrame) -> DataFrame:
        newest = Window.partitionBy(*CELL_KEY).orderBy(F.desc("version"))
        return (cells.withColumn("_r", F.row_number().over(newest))
                .where(F.col("_r") <= self.max_versions).drop("_r"))

    def _write(self, cells: DataFrame, kind: str, number: int) -> None:
        name = f"{kind}-{number:010d}"
        cells.withColumn("put", F.lit(number).cast("bigint")).write.parquet(f"{self.path}/{name}")
        self._written.append((number, name))

    def put(self, cells: DataFrame) -> None:
        """Apply one batch of puts: same version replaces, older versions beyond the limit go."""
        number = self._next()
        self._write(keep_versions(cells.select(*CELL_KEY, "version", "value"), self.max_versions),
                    "put", number)
        folders = self._folders()
        if len(folders) > self.merge_after:
            self._write(self.read(), "all", number)
            self._drop_before(folders[0][0])

    def _drop_before(self, number: int) -> None:
        """Remove own folders that an earlier merge has replaced."""
        for old in [w for w in self._written if w[0] < number]:
            fs, path = _fs_path(self.spark, f"{self.path}/{old[1]}")
            fs.delete(path, True)
            self._written.remove(old)

    def latest(self, row_keys: DataFrame) -> DataFrame:
        """Newest version of every cell of the given row keys (a ``row_key`` column)."""
        hit = self.read().join(row_keys.select("row_key").distinct(), "row_key", "left_semi")
        newest = hit.groupBy(*CELL_KEY).agg(
            F.max_by(F.struct("version", "value"), "version").alias("_c"))
        return newest.select(*CELL_KEY, "_c.version", "_c.value")


def put_async(cells: DataFrame, send: Callable[[dict], None], max_in_flight: int = 8,
              retries: int = 3, backoff_s: float = 0.05) -> DataFrame:
    """Send every cell through ``send`` with at most ``max_in_flight`` concurrent requests per
    task; one status row per cell (ok, or failed with the last error)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def one(cell: dict) -> tuple[str, int, str | None]:
            for attempt in range(1, retries + 1):
                try:
                    send(cell)
                    return "ok", attempt, None
                except Exception as e:
                    if attempt == retries:
                        return "failed", attempt, str(e)
                    time.sleep(backoff_s * 2 ** (attempt - 1))
            return "failed", retries, None

        with ThreadPoolExecutor(max_workers=max_in_flight) as pool:
            for pdf in batches:
                results = list(pool.map(one, pdf.to_dict("records")))
                out = pdf[["row_key", "family", "qualifier", "version"]].copy()
                out["status"] = [r[0] for r in results]
                out["attempts"] = [r[1] for r in results]
                out["error"] = [r[2] for r in results]
                yield out

    return cells.mapInPandas(
        run, "row_key string, family string, qualifier string, version bigint, status string, "
             "attempts int, error string")
