"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single terms. The factorization machine also gives every pair of terms a
weight, the product of two small vectors, so it can tell an insult next to a group mention from
either of them alone. It is fitted here from labelled documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.words import hash_words

BUCKETS = 1 << 18
CHANCE = 5


class Model(NamedTuple):
    """``slot`` maps a term's bucket to its row in the weights, or to the last, all-zero row."""

    slot: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray


def _terms(texts: pa.Array):
    """(row, bucket) of every distinct term of each text; punctuation separates terms."""
    for words in hash_words(texts, punctuation=True):
        buckets = (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
        pairs = np.unique(words.rows() * BUCKETS + buckets)
        yield words.first_row, len(words.bounds) - 1, pairs // BUCKETS, pairs % BUCKETS


def distinct_terms(texts: pa.Array) -> pa.ListArray:
    """The buckets of each text's distinct terms; null and empty texts have none."""
    sizes, parts = np.zeros(len(texts) + 1, np.int32), [np.empty(0, np.int32)]
    for first, n, rows, buckets in _terms(texts):
        sizes[first + 1:first + n + 1] = np.bincount(rows, minlength=n)
        parts.append(buckets.astype(np.int32))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)),
                                    pa.array(np.concatenate(parts)))


def _margins(model: Model, n: int, rows: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Log-odds of n texts given the weight rows of their terms."""
    total = model.bias + np.bincount(rows, model.linear[slots], n)
    for f in range(model.factors.shape[1]):
        v = model.factors[slots, f]
        total += 0.5 * (np.bincount(rows, v, n) ** 2 - np.bincount(rows, v * v, n))
    return total


def _predict(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(documents: pa.ListArray, labels: np.ndarray, terms: int = 4096, factors: int = 4,
        epochs: int = 60, seed: int = 7) -> Model:
    """Fit on the distinct terms of labelled texts: pick the most telling terms, then find their
    weights by Adam."""
    buckets = documents.flatten().to_numpy()
    rows = np.repeat(np.arange(len(documents), dtype=np.int32),
                     documents.value_lengths().to_numpy())
    positive = max(labels.sum(), 1)
    negative = max(len(labels) - positive, 1)
    held = np.bincount(buckets, minlength=BUCKETS)
    rate = positive / (positive + negative)
    # standard deviations between a term's toxic texts and their number by chance
    excess = np.bincount(buckets, labels[rows], BUCKETS) - held * rate
    weight = np.abs(excess) / np.sqrt(np.maximum(held, 1) * rate * (1 - rate))
    best = np.argsort(-weight, kind="stable")[:terms]
    best = best[weight[best] > CHANCE]
    slot = np.full(BUCKETS, len(best), np.int32)
    slot[best] = np.arange(len(best))
    slots = slot[buckets]
    rows, slots = rows[slots < len(best)], slots[slots < len(best)]

    random = np.random.default_rng(seed)
    weights = [np.array([np.log(positive / negative)]), np.zeros(len(best) + 1),
               random.normal(0, 0.01, (len(best) + 1, factors))]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    n, step = len(labels), 0
    batch = min(max(n // 16, 32), 2048)
    bounds = np.searchsorted(rows, np.arange(n + 1))
    for _ in range(epochs):
        for start in range(0, n, batch):
            end, step = min(start + batch, n), step + 1
            at = slice(bounds[start], bounds[end])
            r, s = rows[at] - start, slots[at]
            model = Model(slot, weights[0][0], weights[1], weights[2])
            off = _predict(_margins(model, end - start, r, s)) - labels[start:end]
            sums = np.stack([np.bincount(r, weights[2][s, f], end - start)
                             for f in range(factors)], axis=1)
            pull = off[r][:, None] * (sums[r] - weights[2][s])
            slopes = [np.array([off.sum()]), np.bincount(s, off[r], len(best) + 1),
                      np.stack([np.bincount(s, pull[:, f], len(best) + 1)
                                for f in range(factors)], axis=1)]
            for k, (w, g) in enumerate(zip(weights, slopes)):
                g = g / (end - start) + (1e-5 * w if k else 0)
                first, second = moments[k]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                w -= 0.05 * (first / (1 - 0.9 ** step)) / (
                    np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    weights[1][-1] = 0
    weights[2][-1] = 0
    return Model(slot, float(weights[0][0]), weights[1], weights[2])


def predict(model: Model, texts: pa.Array) -> np.ndarray:
    """Probability that each text is toxic; a text without known terms gets the base rate."""
    out = np.full(len(texts), _predict(np.array(model.bias)))
    for first, n, rows, buckets in _terms(texts):
        out[first:first + n] = _predict(_margins(model, n, rows, model.slot[buckets]))
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> Model:
    """Fit from at most ``fit_rows`` labelled documents, chosen by a hash of their ids.

    Only the buckets of their terms leave the executors, not their texts.
    Rows without an id or a label are left out; of several labels for one id the higher counts.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    @F.arrow_udf("array<int>")
    def terms(text: pa.Array) -> pa.Array:
        return distinct_terms(text)

    text = F.col("text").cast("string")
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", F.xxhash64(text).alias("text_key"), terms(text).alias("terms"),
                    "toxic")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text_key").limit(fit_rows)
            .select("terms", "toxic").toArrow())
    return fit(rows["terms"].combine_chunks(), rows["toxic"].to_numpy().astype(float))


def toxicity(text: Column, model: Model) -> Column:
    """Probability (0 to 1) that a text is toxic; null and empty texts get the base rate."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(predict(model, texts))

    return score(text.cast("string"))


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with :func:`toxicity` of ``text`` as ``score``, replacing a column of that name."""
    return docs.withColumn("score", toxicity(F.col("text"), model))


def held_out(column: str = "doc_id", folds: int = 4, fold: int = 2):
    """Whether a row belongs to the part kept from learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold,
                      F.lit(False))


def run_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
