"""Trigram language model in an Elias-Fano trie.

The trie has a level per n-gram length. Level one holds the vocabulary; an entry of a deeper level
is the position of its context in the level above, times the vocabulary size, plus its last word.
Entries of a level therefore form one increasing sequence, stored as Elias-Fano codes: the low
bits packed, the high bits as a bitmap. An n-gram is found by a successor search among the few
entries that share the high bits of ``context position * vocabulary + word``.

The first level is cut into parts by a hash of the word, the others by one of the first two words,
and no task holds more than one part. Every slice of text sends its distinct words to their parts,
with their counts in the training texts, and gets back the words' numbers and how often each occurs
in all. It then sends its distinct pairs and triples, as these numbers, to the parts of the deeper
levels, which count them in the same way. From the answers the slice scores its texts. A word itself
is sent once per slice, however many parts there are. Counting and asking share their shuffles, so
the model itself is never stored. Every n-gram is kept, also one seen once, so the shares of a
context's next words add up to one. Shares are quantised on a logarithmic scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.toxicity import held_out
from sluice.llm.words import Words, hash_words, mix

END = np.uint64(0x0E0D)
# bytes of text whose n-grams are sent together, and bytes of text per part of the deeper levels
SLICE_BYTES = 1 << 23
PART_BYTES = 1 << 24
# parts of the deeper levels per part of the first one
WORD_SHARE = 8
# share of the probability that comes from n-grams of two and three words
WEIGHTS = (0.3, 0.5)


class EliasFano:
    """Increasing 64-bit integers: packed low bits and a bitmap of high bits."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        zeros = 64 - np.bitwise_count(high).astype(np.int64)
        self.zeros = np.concatenate([[0], np.cumsum(zeros)])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        top = int(values[-1]) if n else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        at = np.arange(n, dtype=np.int64) * low_bits
        low = np.zeros(n * low_bits // 64 + 2, np.uint64)
        part = values & np.uint64((1 << low_bits) - 1)
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        np.bitwise_or.at(low, word, part << shift)
        spill = np.flatnonzero(shift + np.uint64(low_bits) > 64)
        np.bitwise_or.at(low, word[spill] + 1, part[spill] >> (np.uint64(64) - shift[spill]))
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(((top >> low_bits) + n >> 6) + 2, np.uint64)
        np.bitwise_or.at(high, ones >> 6, np.uint64(1) << (ones & 63).astype(np.uint64))
        return cls(n, low_bits, low, high)

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low_bits
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        value = self.low[word] >> shift
        more = np.where(shift > 0, self.low[word + 1] << (np.uint64(64) - np.maximum(shift, 1)), 0)
        return (value | more.astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def _bucket(self, high: np.ndarray) -> np.ndarray:
        """First position whose high bits are at least ``high``: the ones before that zero."""
        word = np.searchsorted(self.zeros, high, side="left") - 1
        word = np.clip(word, 0, len(self.high) - 1)
        left = high - self.zeros[word]
        free = ~self.high[word]
        place = np.zeros(len(high), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            part = (free >> place.astype(np.uint64)) & np.uint64((1 << width) - 1)
            count = np.bitwise_count(part).astype(np.int64)
            skip = count < left
            left -= np.where(skip, count, 0)
            place += np.where(skip, width, 0)
        return np.where(high > 0, word * 64 + place + 1 - high, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of each value, or -1."""
        found = np.full(len(values), -1, np.int64)
        if not self.n:
            return found
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        asked = np.flatnonzero(high < self.zeros[-1] - 1)
        low = values[asked] & np.uint64((1 << self.low_bits) - 1)
        first, last = self._bucket(high[asked]), self._bucket(high[asked] + 1)
        end = last.copy()
        while len(wide := np.flatnonzero(first < end)):
            middle = (first[wide] + end[wide]) // 2
            less = self._low(middle) < low[wide]
            first[wide] = np.where(less, middle + 1, first[wide])
            end[wide] = np.where(less, end[wide], middle)
        hit = np.flatnonzero(first < last)
        hit = hit[self._low(first[hit]) == low[hit]]
        found[asked[hit]] = first[hit]
        return found


def _planes(values: np.ndarray) -> bytes:
    """Compressed bytes of integers, after their number; equal places stand together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _from_planes(packed: pa.Scalar, kind: type) -> np.ndarray:
    packed, size = packed.as_buffer(), np.dtype(kind).itemsize
    n = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], n * size, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, n).T).view(kind).ravel()


def _add_up(entries: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct entries, increasing, and the sum of each one's counts."""
    order = np.argsort(entries)
    entries, counts = entries[order], counts[order]
    first = np.flatnonzero(np.append(True, entries[1:] != entries[:-1])[:len(entries)])
    if not len(first):
        return entries, np.empty(0, np.int64)
    return entries[first], np.add.reduceat(counts, first, dtype=np.int64)


class Level:
    """Entries of one trie level within a part, and their counts."""

    def __init__(self, entries: np.ndarray, counts: np.ndarray, least: int = 1):
        seen = counts >= least
        entries, self.counts = _add_up(entries[seen], counts[seen])
        self.codes = EliasFano.encode(entries)

    def find(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position (or -1) and count of each entry."""
        place = self.codes.find(entries)
        return place, np.where(place >= 0, np.append(self.counts, 0)[place], 0)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each text, and the text of each."""
    texts = len(words.bounds) - 1
    return (np.insert(words.hashes, words.bounds[1:], END),
            np.insert(words.rows(), words.bounds[1:], np.arange(texts)))


SLICES = "slice long, docs binary, words binary, tokens binary"
ASKED_WORDS = "slice long, part int, words binary, counts binary"
ASKED = ("slice long, part int, asks boolean, first binary, second binary, third binary, "
         "counts binary")
# from the first level (parts below 0) counts and numbers of words, else counts of pairs and triples
ANSWERED = "slice long, part int, counts binary, more binary"


def _table(rows: list[tuple], columns: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    names, types = zip(*(column.split() for column in columns.split(", ")))
    values = list(zip(*rows)) or [()] * len(names)
    return pa.table([pa.array(v, kinds[t]) for v, t in zip(values, types)], list(names))


def _pack_slice(name: int, docs: pa.Table, tokens: np.ndarray) -> pa.Table:
    """One row: documents, their distinct words, and the place of each token's word among these."""
    words, places, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    # frequent words come first: small numbers take little room
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(words), np.uint32)
    rank[order] = np.arange(len(words))
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, docs.schema,
                           options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write(docs)
    return _table([(name, out.getvalue().to_pybytes(), _planes(words[order]),
                    _planes(rank[places]))], SLICES)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows as slices of about ``SLICE_BYTES`` of text, a compressed row each."""
    docs, tokens, size, name = [], [], 0, TaskContext.get().partitionId() << 32

    def row() -> list[pa.RecordBatch]:
        return _pack_slice(name, pa.concat_tables(docs), np.concatenate(tokens)).to_batches()

    for batch in batches:
        rows = pa.table(batch.select(["doc_id", "learn", "asks"]))
        for words in hash_words(batch.column("text"), SLICE_BYTES // 16):
            n = np.diff(words.bounds) + 1
            docs.append(rows.slice(words.first_row, len(n)).append_column("n_tokens", pa.array(n)))
            tokens.append(_tokens(words)[0])
            size += len(words.text) + 16 * len(n)
            if size >= SLICE_BYTES:
                yield from row()
                docs, tokens, size, name = [], [], 0, name + 1
    if docs:
        yield from row()


def _cut(part: np.ndarray, parts: int) -> list[np.ndarray]:
    """Places of the entries of each part."""
    order = np.argsort(part, kind="stable")
    return np.split(order, np.searchsorted(part[order], np.arange(1, parts)))


class Slice:
    """Documents whose n-grams are sent together."""

    def __init__(self, row: pa.Table | pa.RecordBatch, parts: int):
        self.name, self.parts = row["slice"][0].as_py(), parts
        self.docs = pa.ipc.open_stream(row["docs"][0].as_buffer()).read_all()
        self.asks = pc.any(self.docs["asks"]).as_py()
        self.words = _from_planes(row["words"][0], np.uint64)
        self.tokens = _from_planes(row["tokens"][0], np.uint32).astype(np.int64)
        self.rows = np.repeat(np.arange(len(self.docs)), self.docs["n_tokens"].to_numpy())
        self.learn = self.docs["learn"].to_numpy()[self.rows]
        word_parts = 1 + parts // WORD_SHARE
        self.word_cuts = _cut(mix(self.words) % np.uint64(word_parts), word_parts)

    def ask_words(self) -> pa.Table:
        """A row per part of the first level: its words and how often the texts to learn have them."""
        counts = np.bincount(self.tokens[self.learn], minlength=len(self.words)).astype(np.uint32)
        return _table([(self.name, -1 - part, _planes(self.words[words]), _planes(counts[words]))
                       for part, words in enumerate(self.word_cuts)], ASKED_WORDS)

    def from_words(self, answers: pa.Table, column: str) -> np.ndarray:
        """What the first level answered for each word."""
        found = np.zeros(len(self.words), np.int64)
        for part, values in zip(answers["part"].to_pylist(), answers[column]):
            if part < 0:
                found[self.word_cuts[-1 - part]] = _from_planes(values, np.int64)
        return found


class Grams:
    """Distinct triples of a slice of text, cut by the part of the trie that has them.

    A triple is a word with a word before it and the one after it; after the end comes the end.
    So the triples of a pair also count the pair.
    """

    def __init__(self, texts: Slice):
        self.texts, ids, rows, n = texts, texts.tokens, texts.rows, max(len(texts.words), 1)
        same = rows[1:] == rows[:-1]
        # tokens with a word before them in their text, and whether a token comes after them
        self.at = np.flatnonzero(same) + 1
        self.goes_on = np.append(same, False)[self.at]
        after = np.where(self.goes_on, np.append(ids, 0)[self.at + 1], ids[self.at])
        pair, pairs = ids[self.at - 1] * n + ids[self.at], None
        if n >= 1 << 21:  # a number for three words would not fit 64 bits
            pairs, pair = np.unique(pair, return_inverse=True)
        triples, self.triple = np.unique(pair * n + after, return_inverse=True)
        pair = triples // n
        third = triples - pair * n
        pair = pair if pairs is None else pairs[pair]
        first = pair // n
        self.places = first, pair - first * n, third
        part = mix(mix(texts.words)[first] + texts.words[self.places[1]]) % np.uint64(texts.parts)
        self.cuts = _cut(part, texts.parts)

    def ask(self, numbers: np.ndarray) -> pa.Table:
        """A row per part: its triples, as numbers of words, and how often the texts to learn
        have them."""
        learn = self.texts.learn[self.at]
        counts = np.bincount(self.triple[learn], minlength=len(self.places[0])).astype(np.uint32)
        return _table([(self.texts.name, part, self.texts.asks,
                        *(_planes(numbers[place[triples]]) for place in self.places),
                        _planes(counts[triples])) for part, triples in enumerate(self.cuts)], ASKED)

    def scores(self, answers: pa.Table, total: int, single: int) -> tuple[np.ndarray, np.ndarray]:
        """Training count and log10 probability of each token."""
        pairs, triples = np.zeros((2, len(self.places[0])), np.int64)
        for k, part in enumerate(answers["part"].to_pylist()):
            if part >= 0:
                pairs[self.cuts[part]] = _from_planes(answers["counts"][k], np.int64)
                triples[self.cuts[part]] = _from_planes(answers["more"][k], np.int64)
        counts = self.texts.from_words(answers, "counts")[self.texts.tokens]
        pairs, triples = pairs[self.triple], triples[self.triple]
        unseen = (single + 1) / (total + 2)
        chance = np.where(counts > 0, (1 - unseen) * counts / max(total, 1), unseen)
        third = self.at[self.goes_on] + 1
        for weight, at, above, found in (
                (WEIGHTS[0], self.at, counts[self.at - 1], pairs),
                (WEIGHTS[1], third, pairs[self.goes_on], triples[self.goes_on])):
            at, above, found = (x[above > 0] for x in (at, above, found))
            chance[at] = _share(weight * found / above) + (1 - weight) * chance[at]
        return counts, np.log10(chance)


def _share(shares: np.ndarray) -> np.ndarray:
    """Shares in whole steps of 1/2048 of a power of ten, rounded down."""
    steps = np.ceil(-2048 * np.log10(np.maximum(shares, 1e-30))).clip(0, 65535)
    return np.where(shares > 0, 10 ** (steps / -2048), 0)


def _columns(asked: pa.Table, name: str, kind: type) -> list[np.ndarray]:
    return [_from_planes(x, kind) for x in asked[name]]


def _answer_words(asked: pa.Table, parts: int) -> pa.Table:
    """Build one of ``parts`` parts of the first level; count and number the words of all slices."""
    part, words = asked["part"][0].as_py(), _columns(asked, "words", np.uint64)
    level = Level(np.concatenate(words), np.concatenate(_columns(asked, "counts", np.uint32)), 0)
    # numbers differ between parts, and frequent words have small ones
    numbers = np.empty(len(level.counts), np.int64)
    numbers[np.argsort(-level.counts, kind="stable")] = np.arange(len(numbers)) * parts - 1 - part
    out = []
    for name, own in zip(asked["slice"].to_pylist(), words):
        place, counts = level.find(own)
        out.append((name, part, _planes(counts), _planes(numbers[place])))
    return _table(out, ANSWERED)


def _answer(asked: pa.Table) -> pa.Table:
    """Build one part of the deeper levels from the counts of all slices and look their n-grams up."""
    first, second, third = (_columns(asked, c, np.uint64) for c in ("first", "second", "third"))
    n = np.uint64(1 + max(int(x.max(initial=0)) for x in [*first, *second, *third]))
    pairs = [a * n + b for a, b in zip(first, second)]
    del first, second
    every = np.concatenate(_columns(asked, "counts", np.uint32))
    level = Level(np.concatenate(pairs), every)
    found = [level.find(x) for x in pairs]
    del pairs, level
    # a pair that was never counted has no triples either
    triples = [np.maximum(place, 0).astype(np.uint64) * n + w for (place, _), w in zip(found, third)]
    del third
    level = Level(np.concatenate(triples), every)
    return _table([(name, part, _planes(pair), _planes(np.where(pair > 0, level.find(t)[1], 0)))
                   for name, part, asks, (_, pair), t in zip(
                       asked["slice"].to_pylist(), asked["part"].to_pylist(),
                       asked["asks"].to_pylist(), found, triples) if asks], ANSWERED)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in hash_words(batch.column("text")):
            found, counts = np.unique(_tokens(words)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)],
                                             ["word", "n"])


class LevelSize(NamedTuple):
    """Distinct entries of a level, all their occurrences, and the entries that occur once."""

    n: int
    total: int
    single: int


class NgramModel:
    """Trigram model of a training corpus."""

    def __init__(self, docs: DataFrame, learn: Column | None = None):
        """Learn from the texts of ``docs``, or only from those for which ``learn`` is true."""
        text = F.col("text").cast("string").alias("text")
        doc_id = F.col("doc_id") if "doc_id" in docs.columns else F.lit(None)
        self.docs = docs.select(doc_id.cast("long").alias("doc_id"), text, F.coalesce(
            F.lit(True) if learn is None else learn, F.lit(False)).alias("learn"))
        words = (self.docs.where("learn").select("text").mapInArrow(_count_words, "word long, n long")
                 .groupBy("word").agg(F.sum("n").alias("n")))
        size = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1))
        # only the size of the first level is needed everywhere
        self.levels = [LevelSize(*size.first())]
        self.total, self.single = self.levels[0].total, self.levels[0].single

    def _slices(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Slices of ``rows`` and the number of parts of the deeper levels."""
        size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        return rows.mapInArrow(_pack, SLICES).repartition("slice"), 1 + size // PART_BYTES

    def _answers(self, slices: DataFrame, parts: int) -> DataFrame:
        """What the parts of all levels answer to each slice."""
        def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k in range(len(batch)):
                    yield from Slice(batch.slice(k, 1), parts).ask_words().to_batches()

        def answer_words(asked: pa.Table) -> pa.Table:
            return _answer_words(asked, 1 + parts // WORD_SHARE)

        def ask(slices: pa.Table, answers: pa.Table) -> pa.Table:
            texts = Slice(slices, parts)
            return Grams(texts).ask(texts.from_words(answers, "more"))

        words = (slices.mapInArrow(ask_words, ASKED_WORDS)
                 .groupBy("part").applyInArrow(answer_words, ANSWERED))
        asked = slices.groupBy("slice").cogroup(words.groupBy("slice")).applyInArrow(ask, ASKED)
        return asked.groupBy("part").applyInArrow(_answer, ANSWERED).union(words)

    def token_scores(self, tokens: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Training count and log10 probability of each token of a few texts."""
        slices, parts = self._slices(self.docs.where("learn").withColumn("asks", F.lit(False)))
        n = np.bincount(rows)
        mine = _pack_slice(-1, pa.table({"doc_id": pa.nulls(len(n), pa.int64()),
                                         "learn": np.zeros(len(n), bool),
                                         "asks": np.ones(len(n), bool), "n_tokens": n}), tokens)
        slices = slices.union(slices.sparkSession.createDataFrame(mine))
        answers = self._answers(slices, parts).where("slice = -1").toArrow()
        return Grams(Slice(mine, parts)).scores(answers, self.total, self.single)

    def score(self, docs: DataFrame | None = None) -> DataFrame:
        """Per row of ``docs``: ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score``.

        Without ``docs``, all rows that the model was given are scored, also those it did not learn
        from; their n-grams are then sent only once. Scores are log10 probabilities of the whole
        text and its end: ``base_score`` by counts of single words plus one, ``score`` by the trie.
        A null text is scored as empty.
        """
        rows = self.docs.withColumn("asks", F.lit(docs is None))
        if docs is not None:
            rows = rows.where("learn").union(docs.select(
                F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(False),
                F.lit(True)))
        slices, parts = self._slices(rows)
        vocabulary, total, single = self.levels[0]

        def score(slices: pa.Table, answers: pa.Table) -> pa.Table:
            texts = Slice(slices, parts)
            if not texts.asks:
                return schema.empty_table()
            row, n = texts.rows, len(texts.docs)
            counts, scores = Grams(texts).scores(answers, total, single)
            base = np.log10((counts + 1) / (total + vocabulary + 1))
            return pa.table([texts.docs["doc_id"], texts.docs["n_tokens"],
                             np.bincount(row, counts > 0, n).astype(np.int64),
                             np.bincount(row, base, n), np.bincount(row, scores, n)],
                            schema=schema).filter(texts.docs["asks"])

        schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                            ("n_known", pa.int64()), ("base_score", pa.float64()),
                            ("score", pa.float64())])
        answers = self._answers(slices, parts).groupBy("slice")
        return slices.groupBy("slice").cogroup(answers).applyInArrow(
            score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def run_ngram_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by a model of six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held = held_out("doc_id", 7, 2)
    model = NgramModel(docs, ~held)
    return model.score().select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score")
