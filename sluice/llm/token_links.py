"""Links between the tokens of two tokenizers over the same texts.

A text is encoded by a byte-level BPE vocabulary (A) and by a SentencePiece model (B). Each
encoding is a token-byte incidence matrix in compressed sparse rows: row t holds the bytes that
token t covers. Gustavson's row products of A's matrix with the transpose of B's give every pair
of tokens that share a byte. The bytes at which tokens of both end cut the text into groups; tokens
of one group belong together as a whole.

How common a pair of token ids is shows which of its links are the usual ones, so the documents in
which each pair is linked are counted over the whole corpus. Documents are handled in blocks of
bounded size: counts travel once per block and pair, not once per document.
"""

from __future__ import annotations

import functools
import hashlib
import os
from base64 import b64decode
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.config import new_work_dir
from sluice.llm.words import as_text, text_slices

# how byte-level BPE cuts a text before merging
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
BLOCK_BYTES = 1 << 23
PRODUCT_BYTES = 1 << 20


class Rows(NamedTuple):
    """A sparse matrix of ones: row k has them in ``columns[starts[k]:starts[k + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def bytes_of_tokens(ends: np.ndarray, first: int = 0) -> Rows:
    """Token-byte incidence of consecutive tokens that end at the given bytes."""
    starts = np.concatenate([[first], ends]) - first
    return Rows(starts, np.arange(starts[-1]))


def tokens_of_bytes(ends: np.ndarray, first: int = 0) -> Rows:
    """The transpose: every byte lies in one token."""
    sizes = np.diff(ends, prepend=first)
    return Rows(np.arange(sizes.sum() + 1), np.repeat(np.arange(len(ends)), sizes))


def row_products(left: Rows, right: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of every nonzero of ``left @ right``.

    Each row of the product gathers the rows of ``right`` that the row of ``left`` names. Both
    matrices are of consecutive tokens, so equal columns of a row come out side by side.
    """
    sizes = np.diff(right.starts)[left.columns]
    ends = np.cumsum(sizes)
    rows = np.repeat(np.repeat(np.arange(len(left.starts) - 1), np.diff(left.starts)), sizes)
    within = np.arange(len(rows)) - np.repeat(ends - sizes, sizes)
    columns = right.columns[np.repeat(right.starts[left.columns], sizes) + within]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    return rows[fresh], columns[fresh]


class Tokenizers:
    """Both tokenizers and the bytes of their tokens."""

    def __init__(self, ranks_file: str, model_file: str):
        with open(ranks_file, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                   special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i)
                        else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(map(self.b.id_to_piece,
                                                      range(self.b.get_piece_size())))]
        self.a_sizes = np.array([*map(len, self.a_bytes)])
        self.b_sizes = np.array([*map(len, self.b_bytes)])

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both, or none if the text is empty or either one's bytes differ from it."""
        if not text:
            return [], []
        whole = " " + text
        a, b = self.a.encode_ordinary(whole), self.b.encode(text, num_threads=1)
        same = whole.encode()
        if (b"".join(map(self.a_bytes.__getitem__, a)) != same
                or b"".join(map(self.b_bytes.__getitem__, b)) != same):
            return [], []
        return a, b


@functools.cache
def load_tokenizers(ranks_file: str, model_file: str) -> Tokenizers:
    """Built once per Python process."""
    return Tokenizers(ranks_file, model_file)


class Side(NamedTuple):
    """One tokenizer's tokens of several texts, laid end to end."""

    ids: np.ndarray
    text: np.ndarray  # the text of each token
    ends: np.ndarray  # the byte after each token

    @classmethod
    def of(cls, encoded: list[list[int]], sizes: np.ndarray) -> Side:
        ids = np.concatenate([np.empty(0, np.int64), *encoded]).astype(np.int64)
        return cls(ids, np.repeat(np.arange(len(encoded)), [*map(len, encoded)]),
                   np.cumsum(sizes[ids]))


class Alignment:
    """Groups and links of the tokens of several texts."""

    def __init__(self, a: Side, b: Side, texts: int):
        self.a, self.b, self.texts = a, b, texts
        self.cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        # group-token incidence: group g holds the tokens from first[g] up to first[g + 1]
        self.first_a, self.first_b = (
            np.concatenate([[0], np.searchsorted(side.ends, self.cuts, side="right")])
            for side in (a, b))
        self.group_text = a.text[self.first_a[:-1]]

    def links(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokens (i of A, j of B) that share a byte, for runs of whole groups of about 1 MB."""
        group, byte = 0, 0
        while group < len(self.cuts):
            last = int(np.searchsorted(self.cuts, byte + PRODUCT_BYTES, side="right"))
            last = max(last, group + 1)
            a = slice(self.first_a[group], self.first_a[last])
            b = slice(self.first_b[group], self.first_b[last])
            i, j = row_products(bytes_of_tokens(self.a.ends[a], byte),
                                tokens_of_bytes(self.b.ends[b], byte))
            yield i + a.start, j + b.start
            group, byte = last, int(self.cuts[last - 1])

    def shared_group_links(self) -> np.ndarray:
        """Pairs of tokens in one group, for each text.

        They are the nonzeros of the product of the group-incidence matrices. Every token is in
        one group, so their number follows from the row sizes, and no pair needs to be made.
        """
        pairs = np.diff(self.first_a) * np.diff(self.first_b)
        return np.bincount(self.group_text, pairs, self.texts).astype(np.int64)

    def group_texts(self) -> list[bytes]:
        """``a1,a2|b1;a3|b2,b3`` for each text: the ids of its groups in order."""
        sizes_a, sizes_b = np.diff(self.first_a), np.diff(self.first_b)
        # the tokens of A in a group come before those of B, which come before the next group
        place_a = np.arange(len(self.a.ids)) + np.repeat(self.first_b[:-1], sizes_a)
        place_b = np.arange(len(self.b.ids)) + np.repeat(self.first_a[1:], sizes_b)
        ids = np.empty(len(place_a) + len(place_b), np.int64)
        ids[place_a], ids[place_b] = self.a.ids, self.b.ids
        width = len(str(ids.max(initial=0)))
        marks = np.zeros((len(ids), width + 1), np.uint8)
        for k in range(width):
            digit = ids // 10 ** (width - 1 - k)
            marks[:, k] = np.where((digit > 0) | (k == width - 1), 48 + digit % 10, 0)
        marks[:, width] = ord(",")
        marks[place_a[self.first_a[1:] - 1], width] = ord("|")
        marks[place_b[self.first_b[1:] - 1], width] = ord(";")
        shown = marks != 0
        ends = np.cumsum(np.concatenate([[0], shown.sum(axis=1)]))
        text = marks[shown].tobytes()
        tokens = (np.bincount(self.a.text, minlength=self.texts)
                  + np.bincount(self.b.text, minlength=self.texts))
        cuts = ends[np.concatenate([[0], np.cumsum(tokens)])]
        return [text[s:max(s, e - 1)] for s, e in zip(cuts[:-1], cuts[1:])]


LINKS = pa.schema([
    ("doc_id", pa.int64()), ("block", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("n_group_links", pa.int64()),
    ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())),
    ("times", pa.list_(pa.int32()))])


def _link_texts(texts: list[str], tokenizers: Tokenizers) -> list[pa.Array]:
    """Columns of LINKS after the first two."""
    encoded = [tokenizers.encode(text) for text in texts]
    a = Side.of([x for x, _ in encoded], tokenizers.a_sizes)
    b = Side.of([y for _, y in encoded], tokenizers.b_sizes)
    n, found = len(texts), Alignment(a, b, len(texts))
    links, keys, times = np.zeros(n, np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for i, j in found.links():
        links += np.bincount(a.text[i], minlength=n)
        # text, then pair of ids: 20 bits are enough for either id of any vocabulary in use
        key, count = np.unique(a.ids[i] << 20 | b.ids[j] | a.text[i] << 40, return_counts=True)
        keys.append(key)
        times.append(count)
    keys, back = np.unique(np.concatenate(keys), return_inverse=True)
    times = np.bincount(back, np.concatenate(times), len(keys)).astype(np.int32)
    ends = pa.array(np.searchsorted(keys >> 40, np.arange(n + 1)), pa.int32())
    digests = [hashlib.sha256(x).hexdigest() if x else "" for x in found.group_texts()]
    return [pa.array(np.bincount(a.text, minlength=n)), pa.array(np.bincount(b.text, minlength=n)),
            pa.array(np.bincount(found.group_text, minlength=n)), pa.array(links),
            pa.array(found.shared_group_links()), pa.array(digests),
            pa.ListArray.from_arrays(ends, pa.array(keys & ((1 << 40) - 1))),
            pa.ListArray.from_arrays(ends, pa.array(times))]


def _link_documents(ranks_file: str, model_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(ranks_file, model_file)
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            column = as_text(batch.column("text"))
            for first, last in text_slices(column):
                texts = column.slice(first, last - first)
                size = texts.nbytes
                if held and held + size > BLOCK_BYTES:
                    block, held = block + 1, 0
                held += size
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(first, len(texts)),
                    pa.array(np.full(len(texts), block)),
                    *_link_texts(texts.to_pylist(), tokenizers)], schema=LINKS)
    return run


SUMMED = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
          "n_group_links"]


def _sum_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Look up the counts of one block's pairs and add them up for each document."""
    counts = counts.sort_by("pair")
    pairs = docs["pairs"].combine_chunks()
    times = docs["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    at = np.searchsorted(counts["pair"].to_numpy(), pairs.flatten().to_numpy())
    ends = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])

    def total(column: str) -> pa.Array:
        sums = np.concatenate([[0], np.cumsum(counts[column].to_numpy()[at] * times)])
        return pa.array(sums[ends[1:]] - sums[ends[:-1]])

    return (docs.append_column("n_best", total("best"))
            .append_column("count_sum", total("documents")).select(SUMMED))


def align_tokens(docs: DataFrame, ranks_file: str, model_file: str) -> DataFrame:
    """Align the tokens of both tokenizers in every text of ``docs`` (``doc_id``, ``text``).

    ``ranks_file`` holds a byte-level BPE vocabulary as ranks, ``model_file`` a SentencePiece BPE
    model; executors must be able to read both. A is given the text after a space, as B adds one.

    Returns per row: ``doc_id``, the number of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links`` (pairs of tokens that share a byte), ``n_best`` (those whose pair of ids is linked
    in more documents than any other pair of its A id, or in as many), ``count_sum`` (documents
    that link the pair, summed over links), ``groups_sha256`` (digest of the ids of all groups) and
    ``n_group_links`` (pairs of tokens in one group). A text that is null or empty, or that one of
    the tokenizers changes, has no tokens: its numbers are zero and its digest is empty. Repeated
    rows count as documents of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-links")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    (docs.mapInArrow(_link_documents(ranks_file, model_file), """doc_id long, block long, n_a long,
        n_b long, n_groups long, n_links long, n_group_links long, groups_sha256 string,
        pairs array<long>, times array<int>""").write.parquet(f"{folder}/links"))
    links = spark.read.parquet(f"{folder}/links")
    (links.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair")
     .agg(F.count("*").alias("documents")).write.parquet(f"{folder}/held"))
    held = spark.read.parquet(f"{folder}/held")
    counts = (held.groupBy("pair").agg(F.sum("documents").alias("documents"))
              .withColumn("a", F.expr("shiftright(pair, 20)")))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    counts = counts.join(most, "a").selectExpr(
        "pair", "documents", "bigint(documents = most) AS best")
    return (links.groupBy("block")
            .cogroup(held.select("block", "pair").join(counts, "pair").groupBy("block"))
            .applyInArrow(_sum_counts, """doc_id long, n_a long, n_b long, n_groups long,
                n_links long, n_best long, count_sum long, groups_sha256 string,
                n_group_links long"""))


def run_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token links of all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        os.path.join(folder, "byte_bpe_50k.tiktoken"),
                        os.path.join(folder, "piece_bpe_32k.model"))
