"""Repeated passages, found by hashing sentences and lines.

Texts are cut into units: sentences, which also end at line breaks. Units are compared by their
words with A-Z lower-cased. Digests are counted over all documents; the document with the
smallest id keeps a unit, and runs of repeated units go everywhere else. Removed spans are given
by their character offsets in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import new_work_dir
from sluice.llm.words import Words, as_text, hash_words, key_column, mix

_SPAN = "struct<start: int, end: int, kept_doc_id: bigint>"


def _units(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and digest of every unit of the slice."""
    n = len(words.hashes)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    breaks = np.concatenate([[0], np.cumsum(words.text == 10)])
    fresh = np.ones(n, bool)
    before = words.starts[1:] - 1
    # the byte before the white space that precedes a word is the last one of the word before
    stop = np.isin(words.text, np.frombuffer(b".!?", np.uint8))
    blank = np.isin(words.text, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    last = np.maximum.accumulate(np.where(blank, 0, np.arange(len(words.text))))[before]
    fresh[1:] = stop[last] | (breaks[words.starts[1:]] > breaks[words.starts[:-1]])
    fresh[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    first = np.flatnonzero(fresh)
    place = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    salted = mix(words.hashes + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return first, mix(np.add.reduceat(salted, first))


def _unit_digests(text):
    """Distinct unit digests of a text column."""
    @F.arrow_udf("array<bigint>")
    def digests(texts: pa.Array) -> pa.Array:
        parts, sizes = [np.empty(0, np.uint64)], [0]
        for words in hash_words(texts):
            first, found = _units(words)
            rows = np.searchsorted(words.bounds, first, side="right") - 1
            order = np.lexsort((found, rows))
            rows, found = rows[order], found[order]
            fresh = np.ones(len(rows), bool)
            fresh[1:] = (rows[1:] != rows[:-1]) | (found[1:] != found[:-1])
            parts.append(found[fresh])
            sizes.extend(np.bincount(rows[fresh], minlength=len(words.bounds) - 1))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()),
                                        key_column(np.concatenate(parts)))

    return digests(text.cast("string"))


def _repeated_spans(words: Words, repeated: list, min_words: int) -> Iterator[list]:
    """Per text: [(first byte, last byte + 1, keeper)] of its runs of repeated units."""
    first, digests = _units(words)
    digests = digests.view(np.int64)
    after = np.append(first[1:], len(words.hashes))
    units = np.searchsorted(first, words.bounds)
    for k, keepers in enumerate(repeated):
        spans, seen, run = [], set(), None
        if keepers is None and units[k + 1] - units[k] < 2:
            yield spans
            continue
        keepers = keepers or {}
        for u in range(units[k], units[k + 1]):
            digest = int(digests[u])
            keeper = keepers.get(digest, -1 if digest in seen else None)
            seen.add(digest)
            if keeper is None:
                run = None
                continue
            end = words.starts[after[u]] if u + 1 < units[k + 1] else words.cuts[k + 1]
            if run is None:
                run = [words.starts[first[u]], end, keeper, 0]
                spans.append(run)
            run[1] = end
            run[2] = run[2] if run[2] >= 0 else keeper
            run[3] += after[u] - first[u]
        yield [r[:3] for r in spans if r[3] >= min_words]


def _cut_out(text, doc_id, digests, keepers, min_words: int):
    """A struct of the text without its repeated passages, and the spans taken out."""
    @F.arrow_udf(f"text string, removed array<{_SPAN}>")
    def cut(texts: pa.Array, ids: pa.Array, digests: pa.Array, keepers: pa.Array) -> pa.Array:
        out, removed = [], []
        texts = as_text(texts)
        for words in hash_words(texts):
            rows = slice(words.first_row, words.first_row + len(words.bounds) - 1)
            repeated = [dict(zip(d, k)) if d else None for d, k in
                        zip(digests[rows].to_pylist(), keepers[rows].to_pylist())]
            for k, spans in enumerate(_repeated_spans(words, repeated, min_words)):
                row = words.first_row + k
                if not spans:
                    out.append(texts[row].as_py())
                    removed.append([])
                    continue
                raw = words.text[words.cuts[k]:words.cuts[k + 1]]
                at = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                kept, done, gone = [], 0, []
                for start, end, keeper in spans:
                    start, end = start - words.cuts[k], end - words.cuts[k]
                    kept.append(raw[done:start].tobytes())
                    gone.append({"start": int(at[start]), "end": int(at[end]),
                                 "kept_doc_id": ids[row].as_py() if keeper < 0 else keeper})
                    done = end
                out.append(b"".join([*kept, raw[done:].tobytes()]).decode())
                removed.append(gone)
        return pa.StructArray.from_arrays([
            pa.array(out, pa.string()),
            pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()),
                                                  ("kept_doc_id", pa.int64())])))],
            ["text", "removed"])

    return cut(text.cast("string"), doc_id.cast("long"), digests, keepers)


def drop_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` without passages that a document with a smaller id, or the same one, has before.

    A passage is a run of repeated sentences of together at least ``min_words`` words; shorter
    repeats are stock phrases and stay. Adds ``removed``, the spans taken out as character
    offsets in the original text with the id of the document that keeps them, and replaces a
    column of that name; other columns pass through. Rows of one id count as one document. Rows
    with a null id lose only what they repeat themselves. A null text comes back empty.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "passages")
    (docs.select(F.col("doc_id").cast("long"), _unit_digests(F.col("text")).alias("digests"))
     .where("doc_id IS NOT NULL").write.parquet(f"{folder}/units"))
    units = spark.read.parquet(f"{folder}/units").select("doc_id", F.explode("digests").alias("digest"))
    firsts = (units.groupBy("digest").agg(F.min("doc_id").alias("keeper"),
                                          F.max("doc_id").alias("other"))
              .where("other > keeper").select("digest", "keeper"))
    repeated = (units.join(firsts, "digest").where("doc_id > keeper")
                .groupBy(F.col("doc_id").alias("repeats_in"))
                .agg(F.collect_list(F.struct("digest", "keeper")).alias("repeats")))
    cut = _cut_out(F.col("doc.text"), F.col("doc.doc_id"), F.col("repeats.digest"),
                   F.col("repeats.keeper"), min_words)
    names = [c for c in docs.columns if c not in ("text", "removed")]
    # in a struct, columns of any name stay apart from those added here
    return (docs.select(F.struct("*").alias("doc"))
            .join(repeated, F.expr("doc.doc_id = repeats_in"), "left").withColumn("cut", cut)
            .select(*[F.col("doc")[c].alias(c) for c in names], "cut.text", "cut.removed"))


def run_repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages an earlier one has, and where they were."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(docs)
