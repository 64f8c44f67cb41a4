"""Product quantisation of embeddings in exact integer arithmetic.

Components become whole steps of 1/4096 and each vector is cut into equal parts. A codebook per
part position is refined by rounds of assignment and averaging, each one pass over the vectors
from which only sums per codebook entry return, never vectors.

The nearest entry is found through a geometric near-neighbour access tree over the codebook. Some
entries of a node are split points; every other entry belongs to its nearest split point, and each
split point keeps the range of its distances to the entries of every subtree. By the triangle
inequality a query's distance to a split point shows how near a subtree can be at best, so whole
subtrees fall away. Bounds are rounded so that they only ever keep too much, a subtree goes only if
it is strictly farther, and all comparisons that decide are between whole numbers: results are
those of comparing every entry, with ties to the lower index.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import new_work_dir
from sluice.llm.joins import join_per_key

STEPS = 4096
# larger components would let squared distances overflow 64 bits
LARGEST = 32_768
SPLITS = 4
SLICE = 1 << 20
# float distances are off by far less than this share
SLACK = 1e-9


def _squares(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry."""
    out = np.zeros((len(points), len(entries)), np.int64)
    for k in range(points.shape[1]):
        out += (points[:, k, None] - entries[None, :, k]) ** 2
    return out


class EntryTree:
    """Geometric near-neighbour access tree over the entries of one codebook."""

    def __init__(self, entries: np.ndarray, index: np.ndarray | None = None):
        index = np.arange(len(entries)) if index is None else index
        self.splits, self.index = entries[:SPLITS], index[:SPLITS]
        rest, rest_index = entries[SPLITS:], index[SPLITS:]
        self.children, self.low, self.high = [], [], []
        if not len(rest):
            return
        squares = _squares(rest, self.splits)
        owner = squares.argmin(axis=1)
        distance = np.sqrt(squares.astype(float))
        for k in np.unique(owner):
            mine = owner == k
            self.children.append(EntryTree(rest[mine], rest_index[mine]))
            self.low.append(distance[mine].min(axis=0) * (1 - SLACK))
            self.high.append(distance[mine].max(axis=0) * (1 + SLACK))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry and its squared distance."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        which = np.full(len(points), -1)
        self._visit(points, np.arange(len(points)), best, which)
        return which, best

    def _visit(self, points, rows, best, which) -> None:
        squares = _squares(points[rows], self.splits)
        for k, index in enumerate(self.index):
            nearer = (squares[:, k] < best[rows]) | (
                (squares[:, k] == best[rows]) & (index < which[rows]))
            best[rows[nearer]], which[rows[nearer]] = squares[nearer, k], index
        if not self.children:
            return
        distance = np.sqrt(squares.astype(float))
        for child, low, high in zip(self.children, self.low, self.high):
            at_least = np.maximum(low - distance * (1 + SLACK),
                                  distance * (1 - SLACK) - high).max(axis=1)
            left = at_least <= np.sqrt(best[rows].astype(float)) * (1 + SLACK)
            if left.any():
                child._visit(points, rows[left], best, which)


def _points(vectors: pa.Array, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """First row and (rows, parts, width) components of slices of an integer vector column."""
    if not len(vectors):
        return
    dims = len(vectors[0])
    flat = vectors.flatten().to_numpy().reshape(-1, dims).astype(np.int64)
    step = max(1, SLICE // dims)
    for start in range(0, len(flat), step):
        yield start, flat[start:start + step].reshape(-1, parts, dims // parts)


def _entry_sums(codebooks: np.ndarray):
    """Count and component sums of the parts assigned to each entry, per task."""
    parts, _, width = codebooks.shape
    trees = [EntryTree(book) for book in codebooks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, codebooks.shape[1], width + 1), np.int64)
        for batch in batches:
            for _, points in _points(batch.column("steps"), parts):
                for p, tree in enumerate(trees):
                    which, _ = tree.nearest(points[:, p])
                    np.add.at(totals[p, :, 0], which, 1)
                    np.add.at(totals[p, :, 1:], which, points[:, p])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["slot", "total"])
    return run


def _codes(codebooks: np.ndarray):
    """Code and error of every vector."""
    parts = len(codebooks)
    trees = [EntryTree(book) for book in codebooks]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, points in _points(batch.column("steps"), parts):
                found = [tree.nearest(points[:, p]) for p, tree in enumerate(trees)]
                packed = np.stack([which for which, _ in found], axis=1).astype(np.uint8)
                rows = batch.slice(start, len(points))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), rows.column("label"),
                     pa.array([row.tobytes().hex() for row in packed]),
                     pa.array(sum(error for _, error in found))],
                    ["vec_id", "label", "code", "error"])
    return run


def as_steps(vectors: DataFrame, parts: int) -> DataFrame:
    """``vec_id``, ``label`` and ``steps``: the usable vectors as whole numbers.

    Left out are vectors that are null or empty, hold a null or non-finite component or one of
    32,768 or more, or differ in length from the usable vector with the smallest id. A length that
    ``parts`` doesn't divide is filled up with zeros.
    """
    usable = vectors.where(f"""size(embedding) > 0 AND forall(embedding,
        x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < {LARGEST})""")
    first = usable.orderBy(F.col("vec_id").asc_nulls_last(), F.size("embedding")).select(
        F.size("embedding")).first()
    dims = first[0] if first else 0
    return usable.where(F.size("embedding") == dims).select(
        F.col("vec_id").cast("long"), "label",
        F.expr(f"""concat(transform(embedding, x -> int(floor({STEPS} * double(x)))),
                   array_repeat(0, {-dims % parts}))""").alias("steps"))


def learn_codebooks(steps: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6
                    ) -> np.ndarray:
    """Codebooks of shape (parts, entries, width), started from the vectors with the lowest ids.

    With fewer vectors than ``entries`` the codebooks are that much smaller. Averages are rounded
    down; an entry without parts stays as it is.
    """
    seeds = steps.orderBy(F.col("vec_id").asc_nulls_last(), "steps").limit(entries).collect()
    if not seeds:
        return np.empty((parts, 0, 0), np.int64)
    first = np.array([row["steps"] for row in seeds], np.int64)
    codebooks = first.reshape(len(seeds), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        sums = steps.select("steps").mapInArrow(_entry_sums(codebooks), "slot long, total long")
        # one number per component of the codebooks, whatever the number of vectors
        found = sums.groupBy("slot").agg(F.sum("total")).orderBy("slot").collect()
        totals = np.array([row[1] for row in found]).reshape(parts, len(seeds), -1)
        count = totals[:, :, :1]
        codebooks = np.where(count > 0, totals[:, :, 1:] // np.maximum(count, 1), codebooks)
    return codebooks


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6
                     ) -> DataFrame:
    """Short codes for embeddings (``vec_id``, ``embedding``, ``label``).

    Returns one row per vector that :func:`as_steps` keeps: ``vec_id``, ``code`` (two hex digits
    per part), ``error`` (squared distance to the coded vector, in steps), ``label_error`` (summed
    over the rows of the same label, nulls together) and ``codebooks_sha256``, which tells which
    codebooks decode it. Repeated rows are coded alike, other columns are ignored, and a table
    without usable vectors gives no rows. ``entries`` may be up to 256.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "vector-codes")
    as_steps(vectors, parts).write.parquet(f"{folder}/steps")
    steps = spark.read.parquet(f"{folder}/steps")
    codebooks = learn_codebooks(steps, parts, entries, rounds)
    label = steps.schema["label"].dataType.simpleString()
    coded = steps.mapInArrow(_codes(codebooks),
                             f"vec_id long, label {label}, code string, error long")
    coded.write.parquet(f"{folder}/coded")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    coded = spark.read.parquet(f"{folder}/coded")
    errors = coded.groupBy("label").agg(F.sum("error").alias("label_error"),
                                        F.count("*").alias("n"))
    return join_per_key(coded, errors, "label", "n").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def run_vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Codes of all embeddings: eight parts, sixteen entries, six rounds."""
    return compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
