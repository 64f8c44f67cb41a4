"""Training documents that contain benchmark items, also edited ones.

Three-word seeds of the items find candidate passages; a Smith-Waterman alignment of words then
scores each passage against its item. All word triples of an item are seeds except everyday
phrases: those in many documents and in far more than the item's other triples, so that an item
with many copies keeps its seeds. Of every few neighbouring triples the one that fewest documents
contain is always a seed, so a longer run of everyday phrases has one too.

The documents are only scanned; what moves between machines are passages around seeds. The scans
carry a bitmap of fixed size that tells which triples may matter, however many items there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.config import new_work_dir
from sluice.llm.words import Words, hash_words, key_column, mix

SEED_WORDS = 3
SEED_WINDOW = 4
# an everyday phrase is in more documents than each of: a number, a share of all documents, and a
# multiple of the median over its item's triples
COMMON_DOCS, COMMON_SHARE, COMMON_TIMES = 100, 0.001, 4
FILTER_BITS = 1 << 24
MATCH, MISMATCH, GAP = 2, -1, -1
CELLS = 1 << 21


def _triples(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of SEED_WORDS words and the position of its first word."""
    n = max(len(words.hashes) - SEED_WORDS + 1, 0)
    runs = np.zeros(n, np.uint64)
    for k in range(SEED_WORDS):
        runs = mix(runs * np.uint64(3) + words.hashes[k:k + n])
    at = np.flatnonzero(words.rows()[:n] == words.rows()[SEED_WORDS - 1:])
    return runs[at], at


def _item_words(text):
    """Words and triples of a benchmark item, as hashes."""
    @F.arrow_udf("words array<bigint>, triples array<bigint>")
    def split(texts: pa.Array) -> pa.Array:
        words_of, triples_of = [], []
        for words in hash_words(texts):
            runs, at = _triples(words)
            cuts = np.searchsorted(at, words.bounds)
            for k in range(len(words.bounds) - 1):
                words_of.append(words.hashes[words.bounds[k]:words.bounds[k + 1]].view(np.int64))
                triples_of.append(runs[cuts[k]:cuts[k + 1]].view(np.int64))
        kind = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(words_of, kind), pa.array(triples_of, kind)],
                                          ["words", "triples"])

    return split(text.cast("string"))


def _filter_of(spark: SparkSession, triples: DataFrame):
    """A broadcast bitmap of FILTER_BITS entries with the places of the given triples set."""
    places = (triples.select(F.pmod("triple", F.lit(FILTER_BITS)).cast("int").alias("place"))
              .distinct().toArrow()["place"].to_numpy())
    bits = np.zeros(FILTER_BITS, bool)
    bits[places] = True
    return spark.sparkContext.broadcast(np.packbits(bits))


def _passing(bits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    place = np.mod(runs.view(np.int64), FILTER_BITS)
    return np.flatnonzero(bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1)


def _known_triples(text, known):
    """Distinct triples of a document that the bitmap lets through."""
    @F.arrow_udf("array<bigint>")
    def find(texts: pa.Array) -> pa.Array:
        parts, sizes = [np.empty(0, np.uint64)], [0]
        for words in hash_words(texts):
            runs, at = _triples(words)
            hits = _passing(known.value, runs)
            rows = words.rows()[at[hits]]
            order = np.lexsort((runs[hits], rows))
            rows, found = rows[order], runs[hits][order]
            fresh = np.ones(len(rows), bool)
            fresh[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
            parts.append(found[fresh])
            sizes.extend(np.bincount(rows[fresh], minlength=len(words.bounds) - 1))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()),
                                        key_column(np.concatenate(parts)))

    return find(text.cast("string"))


def _passages(seeds, reach: int):
    """Stretches of each document within ``reach`` words of a possible seed."""
    schema = pa.schema([("doc_id", pa.int64()), ("first_word", pa.int64()),
                        ("words", pa.list_(pa.int64())), ("triples", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for words in hash_words(batch.column("text")):
                runs, at = _triples(words)
                hits = _passing(seeds.value, runs)
                if not len(hits):
                    continue
                rows, at = words.rows()[at[hits]], at[hits]
                split = (np.diff(at) > 2 * reach) | (np.diff(rows) > 0)
                starts = np.concatenate([[0], np.flatnonzero(split) + 1])
                ends = np.append(starts[1:], len(at))
                out = [[], [], [], []]
                for a, b in zip(starts, ends):
                    low = max(at[a] - reach, words.bounds[rows[a]])
                    high = min(at[b - 1] + reach + SEED_WORDS, words.bounds[rows[a] + 1])
                    out[0].append(ids[int(words.first_row + rows[a])].as_py())
                    out[1].append(int(low - words.bounds[rows[a]]))
                    out[2].append(words.hashes[low:high].view(np.int64))
                    out[3].append(np.unique(runs[hits[a:b]]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, f.type) for x, f in zip(out, schema)], schema=schema)
    return run


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each item with its passage, and the word it ends at.

    All pairs advance together, one item word at a time. Runs of skipped passage words cost GAP
    each; their best start is a running maximum once that cost is added back.
    """
    n, width = len(items), max(map(len, passages))
    text = np.zeros((n, width), np.int64)
    for k, words in enumerate(passages):
        text[k, :len(words)] = words
    inside = np.arange(width) < np.array([len(p) for p in passages])[:, None]
    lengths = np.array([len(i) for i in items])
    slope = GAP * np.arange(width, dtype=np.int32)
    row = np.zeros((n, width + 1), np.int32)
    best, end = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for step in range(lengths.max()):
        word = np.array([i[step] if step < len(i) else 0 for i in items])
        same = (text == word[:, None]) & inside & (step < lengths)[:, None]
        new = np.maximum(row[:, :-1] + np.where(same, MATCH, MISMATCH), row[:, 1:] + GAP)
        np.maximum(new, 0, out=new)
        new = np.maximum.accumulate(new - slope, axis=1) + slope
        row[:, 1:] = new
        top = new.argmax(axis=1)
        score = new[np.arange(n), top]
        better = score > best
        best[better], end[better] = score[better], top[better]
    return best, end


def _score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = {c: batch.column(c) for c in ("item_words", "words")}
        items, texts = ([x.values.to_numpy() for x in lists[c]] for c in lists)
        # longest first, so that the first passage of a part sets its width
        order = np.argsort([-len(t) for t in texts], kind="stable")
        scores, ends = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        start = 0
        while start < len(order):
            size = max(1, CELLS // max(1, len(texts[order[start]])) // 8)
            part = order[start:start + size]
            scores[part], ends[part] = align([items[k] for k in part], [texts[k] for k in part])
            start += size
        similarity = scores / (MATCH * np.array([len(i) for i in items]))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(similarity),
             pa.array(ends + batch.column("first_word").to_numpy() + 1)],
            ["doc_id", "item_id", "similarity", "end_word"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, whole or edited.

    Returns ``doc_id``, ``item_id``, ``similarity`` (alignment score as a share of a perfect
    match of the whole item) and ``end_word`` (words of the document up to the end of the match),
    for each pair of at least ``min_similarity``. Words are compared with A-Z lower-cased. Null
    or empty texts, rows with a null id and items of fewer than three words match nothing.
    Repeated rows give one result. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "leaks")
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    (benchmark.where("item_id IS NOT NULL")
     .select(F.col("item_id").cast("long"), _item_words(F.col("text")).alias("found"))
     .select("item_id", "found.*").where("size(triples) > 0").distinct()
     .write.parquet(f"{folder}/items"))
    items = spark.read.parquet(f"{folder}/items").withColumn("item_key", F.xxhash64("item_id", "words"))
    triples = items.select("item_key", "item_id", F.posexplode("triples").alias("place", "triple"))

    known = _filter_of(spark, triples)
    held = (docs.select(F.explode(_known_triples(F.col("text"), known)).alias("triple"))
            .groupBy("triple").agg(F.count("*").alias("n_docs")))
    item = Window.partitionBy("item_key")
    ahead = item.orderBy("place").rowsBetween(0, SEED_WINDOW - 1)
    many = F.greatest(F.lit(max(COMMON_DOCS, COMMON_SHARE * docs.count())),
                      COMMON_TIMES * F.median("n_docs").over(item))
    (triples.join(held, "triple")
     .withColumn("rarest", F.min(F.struct("n_docs", "triple")).over(ahead)["triple"])
     .withColumn("own", F.when(F.col("n_docs") <= many, F.col("triple")))
     .select(F.explode(F.array_compact(F.array("rarest", "own"))).alias("seed"), "item_key")
     .distinct().write.parquet(f"{folder}/seeds"))
    seeds = spark.read.parquet(f"{folder}/seeds")

    reach = items.agg(F.max(F.size("words"))).first()[0] or 0
    chosen = _filter_of(spark, seeds.select(F.col("seed").alias("triple")))
    (docs.mapInArrow(_passages(chosen, reach), "doc_id long, first_word long, words array<long>, "
                     "triples array<long>").write.parquet(f"{folder}/passages"))
    passages = spark.read.parquet(f"{folder}/passages")
    pairs = (passages.select("doc_id", "first_word", F.explode("triples").alias("seed"))
             .join(seeds, "seed").select("doc_id", "first_word", "item_key").distinct())
    scored = (pairs.join(passages.drop("triples"), ["doc_id", "first_word"])
              .join(items.select("item_key", "item_id", F.col("words").alias("item_words")), "item_key")
              .select("doc_id", "item_id", "first_word", "words", "item_words")
              .mapInArrow(_score, "doc_id long, item_id long, similarity double, end_word long"))
    return (scored.where(F.col("similarity") >= min_similarity).groupBy("doc_id", "item_id")
            .agg(F.max("similarity").alias("similarity"),
                 F.max_by("end_word", "similarity").alias("end_word")))


def run_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items contained in any document."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                      spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
