"""Repeated lines, found with levelled sorted runs of line hashes.

The index holds runs: Parquet tables of line keys, sorted, with the number of documents of one or
more batches that hold the line. A new batch is merge-joined with the runs, and adds a run of its
own without the keys that already reached the limit. When a level holds enough runs they are
merged into one run of the next level, so a lookup reads few runs however many batches there were.

Run folders are named by the batches they cover. A merged run covers the runs it replaces, so a
job that dies between writing it and the next batch leaves a readable index.
"""

from __future__ import annotations

import functools
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import new_work_dir

FAN_OUT = 4


def _line_key(line: bytes) -> bytes:
    """Key of a line: stripped of white space, A-Z lower-cased, hashed to 128 bits."""
    return xxhash.xxh3_128_digest(line.strip().lower())


def line_keys(text):
    """Distinct keys of a text's lines; blank lines have none."""
    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([list({_line_key(line) for line in text.as_py().encode().split(b"\n")
                               if line.strip()}) for text in texts], pa.list_(pa.binary()))

    return keys(F.coalesce(text.cast("string"), F.lit("")))


def without_lines(text, keys):
    """A struct of the text without the lines of the given keys, and both line counts."""
    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        out, counts, removed = [], [], []
        for text, drop in zip(texts, dropped):
            raw = text.as_py().encode()
            if not drop.is_valid:
                out.append(raw.decode())
                counts.append(raw.count(b"\n") + 1)
                removed.append(0)
                continue
            drop = set(drop.as_py())
            lines = raw.split(b"\n")
            keep = [x for x in lines if not x.strip() or _line_key(x) not in drop]
            out.append(b"\n".join(keep).decode())
            counts.append(len(lines))
            removed.append(len(lines) - len(keep))
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.string()), pa.array(counts, pa.int64()),
             pa.array(removed, pa.int64())], ["text", "n_lines", "n_dropped"])

    return kept(F.coalesce(text.cast("string"), F.lit("")), keys)


class LineRuns:
    """Levelled sorted runs under one folder; an existing folder is opened as it is."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, fan_out: int = FAN_OUT):
        self.spark, self.folder = spark, folder
        self.min_docs, self.fan_out = min_docs, fan_out

    def _runs(self) -> list[tuple[int, int, int, str]]:
        """(level, first batch, last batch, path) of finished runs that no other run covers."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/*/_SUCCESS")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path) or []
        found = []
        for file in files:
            run = file.getPath().getParent()
            if named := re.fullmatch(r"level(\d+)-(\d+)-(\d+)", run.getName()):
                found.append((*map(int, named.groups()), run.toString()))
        return sorted(r for r in found if not any(
            o[0] > r[0] and o[1] <= r[1] and r[2] <= o[2] for o in found))

    def _merged(self, runs) -> DataFrame:
        """Document counts per key over the given runs."""
        tables = [self.spark.read.schema("key binary, n_docs long").parquet(r[3]) for r in runs]
        empty = self.spark.createDataFrame([], "key binary, n_docs long")
        return (functools.reduce(DataFrame.unionAll, tables, empty)
                .groupBy("key").agg(F.sum("n_docs").alias("n_docs")))

    def _write(self, counts: DataFrame, level: int, first: int, last: int) -> None:
        counts.sortWithinPartitions("key").write.mode("overwrite").parquet(
            f"{self.folder}/level{level}-{first}-{last}")

    def frequent(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents of all batches so far."""
        return self._merged(self._runs()).where(F.col("n_docs") >= self.min_docs).select("key")

    def add(self, keys: DataFrame) -> None:
        """Add a batch: one row per document and distinct line, in column ``key``."""
        runs = self._runs()
        batch = max((r[2] for r in runs), default=-1) + 1
        counts = keys.groupBy("key").agg(F.count("*").alias("n_docs"))
        if runs:
            counts = counts.join(self.frequent(), "key", "left_anti")
        self._write(counts, 0, batch, batch)
        self.compact()

    def compact(self) -> None:
        """Merge the runs of every level that holds ``fan_out`` of them into the next level."""
        level = 0
        while runs := [r for r in self._runs() if r[0] >= level]:
            here = [r for r in runs if r[0] == level]
            if len(here) >= self.fan_out:
                self._write(self._merged(here), level + 1, here[0][1], here[-1][2])
            level += 1


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared without surrounding white space and with A-Z lower-cased; all their
    occurrences go, in every document. Blank lines stay. Every row counts as one document, also
    one with a null or repeated ``doc_id``. A null text is one empty line and comes back empty.
    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of these names; other
    columns pass through. The documents enter the index in ``batches`` parts.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lines")
    (docs.select("doc_id", F.expr(f"int(pmod(xxhash64(doc_id, text), {batches}))").alias("batch"),
                 F.explode(line_keys(F.col("text"))).alias("key"))
     .write.partitionBy("batch").parquet(f"{folder}/keys"))
    keys = spark.read.schema("doc_id long, key binary, batch int").parquet(f"{folder}/keys")
    runs = LineRuns(spark, f"{folder}/runs", min_docs)
    for batch in range(batches):
        runs.add(keys.where(F.col("batch") == batch).select("key"))
    dropped = (keys.join(runs.frequent(), "key").groupBy(F.col("doc_id").alias("dropped_from"))
               .agg(F.collect_set("key").alias("dropped_keys")))
    kept = without_lines(F.col("doc.text"), F.col("dropped_keys"))
    names = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    # in a struct, columns of any name stay apart from those added here
    return (docs.select(F.struct("*").alias("doc"))
            .join(dropped, F.expr("doc.doc_id <=> dropped_from"), "left")
            .withColumn("kept_lines", kept)
            .select(*[F.col("doc")[c].alias(c) for c in names],
                    "kept_lines.text", "kept_lines.n_lines", "kept_lines.n_dropped"))


def run_repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest of every document after lines found in ten or more documents are dropped."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs, 10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
