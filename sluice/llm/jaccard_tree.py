"""Exact n-gram Jaccard self-join of documents with signature trees.

Documents link when the Jaccard similarity of their word-shingle sets reaches a threshold. The
join runs in three steps, none of which can lose a link:

1. *Partition.* Two linked sets differ in a limited number of shingles. When shingles are dealt
   into more buckets than that, some bucket is the same in both sets. Sets that share a whole
   bucket end up in one cluster; unrelated documents practically never do.
2. *Tree join.* Each cluster, cut into blocks of bounded size, is joined in tasks. The nodes of a
   signature tree hold OR-combined shingle bitmaps and size ranges. Pairs of nodes are walked down
   together from the root, and a pair whose largest possible overlap is too small is dropped with
   all below it. Sets in the leaves that are left are compared exactly.
3. *Components.* Tasks return only the links that connect sets not yet connected there, so a
   group of copies never turns into all of its pairs.

Documents with equal shingle sets are joined once, whatever their number.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.config import new_work_dir
from sluice.llm.components import connected_components
from sluice.llm.words import Words, hash_words, key_column, mix, shingles

CLASS_GROWTH = 1.15
# buckets beyond the largest number of differences, as a share of it
SPARE = 0.4
# signatures a task gathers before it hands on those of different sets
GATHERED = 1 << 19
BLOCK_SHINGLES = 1 << 18
LEAF = 32
FAN = 8
BITS = 2048
# places of the filter that tells which texts may be needed; a bit each
MARKS = 1 << 25


def _sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted within it, and the bounds of each text."""
    runs, rows = shingles(words, size)
    order = np.lexsort((runs, rows))
    runs, rows = runs[order], rows[order]
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (rows[1:] != rows[:-1])
    runs, rows = runs[fresh], rows[fresh]
    return runs, np.searchsorted(rows, np.arange(len(words.bounds)))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Wrapping sum of each text's values."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _size_class(n: int) -> int:
    return int(np.log(n) / np.log(CLASS_GROWTH) + 1e-9)


def _bucket_keys(runs: np.ndarray, differ: int, dense: int) -> np.ndarray:
    """Keys of the buckets of a set; sets that differ in ``differ`` shingles share one at least.

    There are more buckets than differences, so some are the same in both sets. A bucket with
    fewer than ``dense`` shingles says little: one common phrase may fill it. As long as such
    buckets are no more than the spare ones they can be left out, for linked sets agree on more
    buckets than that. Otherwise the set is dealt out again in another way, and at last smaller
    buckets count too. A linked set has the same trouble and follows, or has none, and then its
    full buckets are enough.
    """
    spare = 2 + int(SPARE * differ)
    buckets = differ + spare + 1
    out = []
    for least, deal in itertools.product((dense, 1, 0), range(3)):
        mixed = mix(runs ^ np.uint64(0xA5A5A5A5 + deal))
        place = (mixed % np.uint64(buckets)).astype(np.int64)
        held = np.bincount(place, minlength=buckets)
        sums = _sums(mixed[np.argsort(place, kind="stable")], np.cumsum(np.append(0, held)))
        keys = mix(mix(sums) + np.arange(buckets, dtype=np.uint64) + np.uint64(deal << 32))
        out.append(keys[held >= least])
        if buckets - len(out[-1]) <= spare:
            break
    return np.concatenate(out)


def bucket_signatures(runs: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one shingle set, of which any two linked but different sets share one.

    If J >= p for sets of sizes a <= b, then b <= a / p and the sets differ in at most
    a * (1 - p) / p shingles. That number is taken from the size class of the smaller set, so a
    set also signs for each lower class that a partner may be in. Where it is one, one set is the
    other without a shingle, and the keys are of whole sets; where it is none, there is no partner.
    """
    n = len(runs)
    smallest_partner = -(-n * percent // 100)
    dense = max(2, percent // (100 - percent) // 3)
    out = [runs[:0]]
    for level in range(_size_class(smallest_partner), _size_class(n) + 1):
        differ = int(CLASS_GROWTH ** (level + 1) * (100 - percent) / percent + 1e-6)
        if differ > 1:
            keys = _bucket_keys(runs, differ, dense)
        elif differ:
            mixed = mix(runs)
            total = mixed.sum(keepdims=True)
            keys = mix(np.concatenate([total, total - mixed]))
        else:
            continue
        out.append(mix(keys + (np.uint64(level + 1) << np.uint64(40))))
    return np.concatenate(out)


def _set_keys(runs: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One key for each whole set."""
    return mix(_sums(mix(runs), bounds) + np.diff(bounds).astype(np.uint64))


def _features(size: int):
    """Per document: set size and a key of the whole set."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                        ("set_key", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hash_words(batch.column("text")):
                runs, bounds = _sets(words, size)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(words.first_row, len(bounds) - 1),
                    pa.array(np.diff(bounds)), key_column(_set_keys(runs, bounds))],
                    schema=schema)
    return run


def _share_signatures(signed: list[np.ndarray], keys: list[int]) -> pa.RecordBatch:
    """Rows (signature, set) that connect the given sets with each other and with others.

    Each signature stays with one set. Other sets that have it are tied to that one by a signature
    that only these two have, so a signature of very many sets costs a task one row.
    """
    owner = np.repeat(np.array(keys, np.uint64), [*map(len, signed)])
    signature = np.concatenate([np.empty(0, np.uint64), *signed])
    order = np.lexsort((owner, signature))
    signature, owner = signature[order], owner[order]
    first = np.ones(len(signature), bool)
    first[1:] = signature[1:] != signature[:-1]
    least = owner[first][np.cumsum(first) - 1]
    tied = np.unique(np.stack([least, owner])[:, owner != least], axis=1)
    knot = mix(mix(tied[0]) + tied[1])
    signature = np.concatenate([signature[first], knot, knot])
    owner = np.concatenate([owner[first], tied[0], tied[1]])
    # rows of one set side by side take less space in a shuffle
    order = np.argsort(owner, kind="stable")
    return pa.RecordBatch.from_arrays(
        [key_column(signature[order]), key_column(owner[order])], ["signature", "set_key"])


def _signatures(size: int, percent: int):
    """Bucket signatures of the documents' sets, each with a set that has it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signed, keys, held = [], [], 0
        for batch in batches:
            for words in hash_words(batch.column("text")):
                runs, bounds = _sets(words, size)
                for key, a, b in zip(_set_keys(runs, bounds), bounds[:-1], bounds[1:]):
                    if b > a:
                        signed.append(bucket_signatures(runs[a:b], percent))
                        keys.append(key)
                        held += len(signed[-1])
                if held >= GATHERED:
                    yield _share_signatures(signed, keys)
                    signed, keys, held = [], [], 0
        yield _share_signatures(signed, keys)
    return run


def _wanted_sets(size: int):
    """Shingle sets, as packed bytes, of the rows whose set is the expected one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected = batch.column("set_key").to_numpy()
            for words in hash_words(batch.column("text")):
                runs, bounds = _sets(words, size)
                keys = _set_keys(runs, bounds)
                rows = np.flatnonzero(
                    keys.view(np.int64) == expected[words.first_row:][:len(keys)])
                took = words.first_row + rows
                yield pa.RecordBatch.from_arrays([
                    pa.array(expected[took]), batch.column("places").take(pa.array(took)),
                    pa.array([runs[bounds[r]:bounds[r + 1]].tobytes() for r in rows],
                             pa.binary())], ["set_key", "places", "shingles"])
    return run


class _Forest:
    """Union-find over the sets of one task."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def roots(self) -> np.ndarray:
        while not np.array_equal(up := self.parent[self.parent], self.parent):
            self.parent = up
        return self.parent


class Nodes(NamedTuple):
    """One layer of a signature tree: what each node's sets have in common."""

    bits: np.ndarray  # OR of their shingle bitmaps
    hidden: np.ndarray  # shingles of a set beyond its bits, at most
    low: np.ndarray  # size of the smallest and of the largest set
    high: np.ndarray

    def joined(self, fan: int) -> Nodes:
        """The layer above, ``fan`` nodes in each of its own."""
        at = np.arange(0, len(self.low), fan)
        return Nodes(np.bitwise_or.reduceat(self.bits, at), np.maximum.reduceat(self.hidden, at),
                     np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at))

    def at(self, rows) -> Nodes:
        return Nodes(*(x[rows] for x in self))


class SignatureTree:
    """Shingle sets under nodes with OR-combined bitmaps and size ranges.

    Sets that lie side by side should be similar, as they come under the same nodes.
    """

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.size = np.array([len(s) for s in sets])
        bits = np.zeros((len(sets), BITS // 64), np.uint64)
        at = np.repeat(np.arange(len(sets)), self.size)
        bit = np.concatenate(sets) % np.uint64(BITS)
        np.bitwise_or.at(bits, (at, (bit >> np.uint64(6)).astype(np.int64)),
                         np.uint64(1) << (bit & np.uint64(63)))
        hidden = self.size - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        self.single = Nodes(bits, hidden, self.size, self.size)
        self.cuts = np.append(np.arange(0, len(sets), LEAF), len(sets))
        self.layers = [self.single.joined(LEAF)]
        while len(self.layers[-1].low) > 1:
            self.layers.append(self.layers[-1].joined(FAN))

    def _possible(self, one: Nodes, other: Nodes) -> np.ndarray:
        """Whether a set under one node may link with a set under the other.

        An overlap is at most the number of common bits plus the shingles that share a bit.
        """
        common = np.bitwise_count(one.bits & other.bits).sum(axis=-1, dtype=np.int64)
        overlap = np.minimum(common + np.minimum(one.hidden, other.hidden),
                             np.minimum(one.high, other.high))
        return ((overlap * (100 + self.percent) >= self.percent * (one.low + other.low))
                & (one.high * 100 >= self.percent * other.low)
                & (other.high * 100 >= self.percent * one.low))

    def near_leaves(self, depth: int, i: np.ndarray, j: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of leaves that may hold linked sets, below the node pairs (i, j) of a layer."""
        layer = self.layers[depth]
        near = self._possible(layer.at(i), layer.at(j))
        i, j = i[near], j[near]
        if not depth:
            yield from zip(i, j)
            return
        below = np.arange(FAN)
        for start in range(0, len(i), 256):
            left = (i[start:start + 256, None, None] * FAN + below[:, None]).repeat(FAN, axis=2)
            right = (j[start:start + 256, None, None] * FAN + below).repeat(FAN, axis=1)
            real = (left <= right) & (right < len(self.layers[depth - 1].low))
            yield from self.near_leaves(depth - 1, left[real], right[real])

    def links(self) -> _Forest:
        """Connect all linked sets; sets already connected are not compared again."""
        forest, root = _Forest(len(self.sets)), np.zeros(1, np.int64)
        for i, j in self.near_leaves(len(self.layers) - 1, root, root):
            self._join_leaves(forest, i, j)
        return forest

    def _join_leaves(self, forest: _Forest, i: int, j: int) -> None:
        roots = forest.roots()
        other = np.arange(self.cuts[j], self.cuts[j + 1])
        for x in range(self.cuts[i], self.cuts[i + 1]):
            left = other[(other > x) & (roots[other] != roots[x])]
            if not len(left):
                continue
            left = left[self._possible(self.single.at(x), self.single.at(left))]
            if not len(left):
                continue
            joined = np.concatenate([self.sets[y] for y in left])
            at = np.minimum(np.searchsorted(self.sets[x], joined), self.size[x] - 1)
            same = self.sets[x][at] == joined
            starts = np.cumsum(self.size[left]) - self.size[left]
            common = np.add.reduceat(same, starts, dtype=np.int64)
            union = self.size[x] + self.size[left] - common
            for y in left[common * 100 >= self.percent * union]:
                forest.parent[forest.root(y)] = forest.root(x)
            roots = forest.roots()


def _join_block(percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        keys = table["set_key"].to_numpy()
        _, first = np.unique(keys, return_index=True)
        packed = table["shingles"]
        sets = {k: np.frombuffer(packed[int(k)].as_py(), np.uint64) for k in first}
        cluster = table["cluster"].to_numpy()
        order = sorted(first, key=lambda k: (cluster[k], len(sets[k])))
        roots = SignatureTree([sets[k] for k in order], percent).links().roots()
        keys = keys[np.array(order)]
        linked = roots != np.arange(len(roots))
        return pa.table([pa.array(keys[linked]), pa.array(keys[roots[linked]])], schema=schema)
    return run


def _candidate_clusters(signed: DataFrame) -> DataFrame:
    """Distinct sets that share a bucket signature, directly or through others."""
    least = F.min("set_key").over(Window.partitionBy("signature"))
    links = signed.withColumn("least", least).where("set_key <> least").select("set_key", "least")
    return connected_components(links).toDF("set_key", "cluster")


def _places(sets: DataFrame, percent: int) -> DataFrame:
    """Give each set (``set_key``, ``cluster``, ``size``) its ``places``: the blocks it is joined
    in, each of about BLOCK_SHINGLES shingles, and its cluster there.

    A large cluster is first cut into bands of set sizes. Linked sets are in the same or in
    neighbouring bands, so each set also joins the band above its own. A band that is still too
    large is cut into blocks that are joined block against block. Small clusters share a block,
    where the tree keeps them apart.
    """
    def cuts(table: DataFrame, key: str) -> DataFrame:
        sizes = table.groupBy(key).agg(
            F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("cuts"))
        return table.join(sizes, key)

    # a little wider than the largest ratio of linked sets, so that rounding can't part them
    width = math.log(100 / percent) * 1.000001
    band = F.floor(F.log("size") / width)
    banded = cuts(sets, "cluster").select("set_key", "size", F.explode(
        F.when(F.col("cuts") > 1, F.array(F.xxhash64("cluster", band),
                                          F.xxhash64("cluster", band + 1)))
        .otherwise(F.array("cluster"))).alias("cluster"))
    bins = sets.agg(F.ceil(F.sum("size") / BLOCK_SHINGLES)).first()[0] or 1
    cut = F.expr("int(pmod(xxhash64(set_key, 1), cuts))")
    pairs = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1),
                        lambda k: F.xxhash64("cluster", F.least("cut", k), F.greatest("cut", k)))
    blocks = F.when(F.col("cuts") > 1, pairs).otherwise(
        F.array(F.pmod(F.xxhash64("cluster"), F.lit(bins))))
    return (cuts(banded, "cluster").withColumn("cut", cut)
            .select("set_key", "cluster", F.explode(blocks).alias("block"))
            .groupBy("set_key").agg(F.collect_list(F.struct("block", "cluster")).alias("places")))


def _with_marks(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` may be among those of the column ``doc`` of ``wanted``.

    The ids are marked in a bitmap of bounded size, so few other texts pass and none of the wanted
    ones is lost; a join with the ids themselves decides.
    """
    def mark(doc_id: str) -> Column:
        return F.pmod(F.xxhash64(doc_id), F.lit(MARKS))

    marks = wanted.select(mark("doc").alias("mark")).groupBy(
        F.bitmap_bucket_number("mark").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits"))
    at = F.bitmap_bit_position(mark("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return (docs.join(F.broadcast(marks), F.bitmap_bucket_number(mark("doc_id")) == F.col("part"))
            .where(F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1).select(*docs.columns))


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets reach ``percent`` % Jaccard similarity.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (distinct shingles of ``size``
    words; a shorter text counts as one shingle) and ``component_id``, the smallest ``doc_id``
    reachable over links, itself included. Texts that are null, empty or blank have no shingles
    and link with nothing. Rows repeated with the same id and text are copies of each other.
    Rows with a null id take part; a component of such rows alone has a null ``component_id``.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "jaccard")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs.mapInArrow(_features(size), "doc_id long, n_shingles long, set_key long").write.parquet(
        f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    groups = features.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("least_id"), F.max("n_shingles").alias("size"))
    clusters = _candidate_clusters(docs.select("text").mapInArrow(
        _signatures(size, percent), "signature long, set_key long"))
    groups.join(clusters, "set_key").write.parquet(f"{folder}/chosen")
    chosen = spark.read.parquet(f"{folder}/chosen")
    # written, so that its size is known and texts are only shuffled when it is large; even then
    # only those that are compared
    (chosen.select("set_key", F.col("least_id").alias("doc"))
     .join(_places(chosen, percent), "set_key").write.parquet(f"{folder}/places"))
    places = spark.read.parquet(f"{folder}/places")
    sets = (_with_marks(docs, places).join(places, F.expr("doc_id <=> doc")).select("set_key", "places", "text")
            .mapInArrow(_wanted_sets(size), """set_key long,
                places array<struct<block: long, cluster: long>>, shingles binary"""))
    links = (sets.select("set_key", "shingles", F.inline("places")).groupBy("block")
             .applyInArrow(_join_block(percent), "a long, b long"))
    linked = connected_components(links).toDF("set_key", "component")
    named = (groups.select("set_key", "least_id").join(linked, "set_key", "left")
             .withColumn("component", F.coalesce("component", "set_key")))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = named.join(least, "component").select("set_key", "component_id")
    return (features.withColumn("set_key", F.expr("CASE WHEN n_shingles > 0 THEN set_key END"))
            .join(named, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.expr("CASE WHEN n_shingles > 0 THEN component_id ELSE doc_id END")
                    .alias("component_id")))


def run_near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups of all documents: three-word shingles, 90 % similarity."""
    return jaccard_components(spark.read.parquet(f"{sf_dir}/documents.parquet"), 3, 90)
