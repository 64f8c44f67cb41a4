"""Dictionary segmentation of mixed Chinese and English text.

Smart mode scans left to right: at each position the longest dictionary word starting there,
else a maximal run of ASCII letters and digits, else one Han character; anything else is
skipped. This is exactly a leftmost-first regex whose first alternative is the dictionary
arranged as a trie (longer continuations tried first), so the whole scan runs inside the JVM
with ``regexp_extract_all``. A dictionary too large for a pattern stays a table: the pieces of
every text that are as long as some entry are joined with it, and each text is cut by the entries
found in it. :func:`segment` chooses between the two by the size of the dictionary.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, functions as F, types as T

MAX_PATTERN_WORDS = 5_000
RUN = "[a-z0-9]+"
HAN = r"\p{IsHan}"


def _quote(ch: str) -> str:
    return "\\Q" + ch + "\\E" if not ch.isalnum() else ch


def trie_pattern(words: Iterable[str]) -> str:
    """A regex matching, at a position, the longest of ``words`` that starts there."""
    trie: dict = {}
    for w in words:
        if not w:
            continue
        node = trie
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = True

    def build(node: dict) -> str:
        branches = [_quote(ch) + build(child) for ch, child in sorted(node.items()) if ch]
        if not branches:
            return ""
        alt = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        return "(?:" + alt + ")?" if "" in node else alt

    return build(trie)


def segment_pattern(words: Iterable[str]) -> str:
    words = list(words)
    parts = ([trie_pattern(words)] if words else []) + [RUN, HAN]
    return "|".join(f"(?:{p})" for p in parts)


def clean_dictionary(terms: DataFrame, term: str = "term", kind: str = "kind") -> DataFrame:
    """Each trimmed, lower-cased entry once: ``entry``, ``is_word``, ``is_stop``."""
    return (terms.select(F.lower(F.trim(F.col(term))).alias("entry"), F.col(kind).alias("kind"))
            .where("entry != '' AND kind IN ('word', 'stop')").groupBy("entry")
            .agg(F.max(F.col("kind") == "word").alias("is_word"),
                 F.max(F.col("kind") == "stop").alias("is_stop")))


def smart_terms(text: Column, words: list[str], stops: list[str]) -> Column:
    """Array of smart-mode terms of the lower-cased text, stop words removed."""
    found = F.regexp_extract_all(F.lower(text), F.lit(segment_pattern(words)), 0)
    if not stops:
        return found
    stop_arr = F.array(*[F.lit(s) for s in stops])
    return F.filter(found, lambda t: ~F.array_contains(stop_arr, t))


_RUN_OR_HAN = regex.compile(r"[a-z0-9]+|\p{Han}")


def _cut(s: str, words: dict[int, list[int]], fine: bool) -> list[tuple[int, int]]:
    """(start, length) of the terms of ``s``, given the lengths of the words at each position.

    Fine mode has every word at every position, plus the runs and Han characters smart mode
    yields, ordered by start offset, then longer first.
    """
    out, i = [], 0
    while i < len(s):
        if i in words:
            length = max(words[i])
            if not fine:
                out.append((i, length))
        elif found := _RUN_OR_HAN.match(s, i):
            length = found.end() - i
            out.append((i, length))
        else:
            length = 1
        i += length
    if fine:
        out += [(at, length) for at, lengths in words.items() for length in lengths]
        out.sort(key=lambda x: (x[0], -x[1]))
    return out


def _fine_segmenter(words: list[str], stops: list[str]):
    """Per-text helper for fine mode over a bounded dictionary."""
    vocab, stop = set(words), set(stops)
    lengths = sorted({len(w) for w in vocab})

    def one(text):
        if text is None:
            return None
        s = text.lower()
        found = {i: hits for i in range(len(s))
                 if (hits := [k for k in lengths
                              if i + k <= len(s) and s[i:i + k] in vocab])}
        return [t for i, k in _cut(s, found, True) if (t := s[i:i + k]) not in stop]

    return one


def fine_terms(text: Column, words: list[str], stops: list[str]) -> Column:
    """Array of fine-mode terms (Arrow-batched pandas UDF over a bounded dictionary)."""
    segment = _fine_segmenter(words, stops)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def fine(s: pd.Series) -> pd.Series:
        return s.map(segment)

    return fine(text)


def _joined_terms(texts: DataFrame, entries: DataFrame, fine: bool) -> DataFrame:
    """``text_key`` and ``terms`` of each distinct text, its entries found by a join.

    Rows of the join are places in a text times distinct entry lengths, whatever the size of the
    dictionary. No task holds more than the entries that occur in one text. All joins are merge
    joins: Spark takes exploded pieces and arrays of places for as small as the texts they come
    from, and would send them to every executor by way of the driver.
    """
    lengths = [r[0] for r in entries.select(F.length("entry")).distinct().collect()]
    texts = texts.select("text_key", F.lower("text").alias("text")).distinct()
    chars = texts.select("text_key", F.regexp_extract_all("text", F.lit("(?s)."), 0).alias("chars"))
    sized = chars.select("text_key", "chars", F.explode(F.array(*map(F.lit, sorted(lengths))))
                         .alias("size")).where(F.size("chars") >= F.col("size"))
    pieces = sized.select("text_key", "size", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("chars") - F.col("size") + 1),
        lambda at: F.array_join(F.slice("chars", at, F.col("size")), ""))).alias("at", "entry"))
    found = (pieces.hint("merge").join(entries, "entry").groupBy("text_key")
             .agg(F.collect_list(F.struct("at", "size", "is_word", "is_stop")).alias("found"))
             .select("text_key", *[F.col(f"found.{c}").alias(c)
                                   for c in ("at", "size", "is_word", "is_stop")]))

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def cut(text: pd.Series, at: pd.Series, size: pd.Series, is_word: pd.Series,
            is_stop: pd.Series) -> pd.Series:
        out = []
        for s, *hits in zip(text, at, size, is_word, is_stop):
            words, stops = {}, set()
            for i, k, word, stop in zip(*hits) if hits[0] is not None else ():
                if word:
                    words.setdefault(int(i), []).append(int(k))
                if stop:
                    stops.add((int(i), int(k)))
            out.append([s[i:i + k] for i, k in _cut(s, words, fine) if (i, k) not in stops])
        return pd.Series(out, dtype=object)

    return texts.join(found.hint("merge"), "text_key", "left").select(
        "text_key", cut("text", "at", "size", "is_word", "is_stop").alias("terms"))


def segment(rows: DataFrame, text: str, dictionary: DataFrame, mode: str = "smart",
            pattern_words: int = MAX_PATTERN_WORDS) -> DataFrame:
    """``rows`` with an array column ``terms``: the terms of the column ``text`` (null: null).

    ``dictionary`` has the columns ``term`` and ``kind`` (``word`` or ``stop``) and may have any
    size. Up to ``pattern_words`` entries become a pattern; more are joined with the texts.
    """
    entries = clean_dictionary(dictionary)
    few = entries.limit(pattern_words + 1).collect()
    if len(few) <= pattern_words:
        words = sorted(r.entry for r in few if r.is_word)
        stops = sorted(r.entry for r in few if r.is_stop)
        return rows.withColumn(
            "terms", (smart_terms if mode == "smart" else fine_terms)(F.col(text), words, stops))
    key = F.sha2(F.lower(text), 256)
    keyed = rows.where(F.col(text).isNotNull())
    cut = _joined_terms(keyed.select(key.alias("text_key"), F.col(text).alias("text")), entries,
                        mode == "fine")
    return rows.join(cut.hint("merge"), key == F.col("text_key"), "left").drop("text_key")
