"""Vectorised word hashing over Arrow string columns.

A word is a run of characters other than space and the control characters 0x09-0x0D, with A-Z
lower-cased. Whole slices of the column's byte buffer are hashed at once, so no Python object is
made per word. Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the splitmix64 finaliser)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Byte codes and multiplier powers, grown to the longest slice seen so far."""

    def __init__(self):
        self.codes = mix(np.arange(1, 257, dtype=np.uint64))
        self.codes[65:91] = self.codes[97:123]
        self.space = np.zeros(256, bool)
        self.space[[9, 10, 11, 12, 13, 32]] = True
        self.codes[self.space] = 0
        self.mark = self.space.copy()
        self.mark[[c for c in range(128) if not chr(c).isalnum()]] = True
        self.up = self.down = np.empty(0, np.uint64)

    def powers(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_MULTIPLIER, n), _powers(_INVERSE, n)
        return self.up, self.down


_tables = _Tables()


class Words(NamedTuple):
    """Word hashes of consecutive texts; text k owns ``hashes[bounds[k]:bounds[k + 1]]``.

    ``starts`` holds the byte each word begins at in ``text``, the bytes of all these texts;
    text k owns ``text[cuts[k]:cuts[k + 1]]``.
    """

    first_row: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    cuts: np.ndarray

    def rows(self) -> np.ndarray:
        """The text (counted from ``first_row``) that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def as_text(column: pa.Array) -> pa.Array:
    """The column as 64-bit-offset strings, nulls as empty text."""
    return column.cast(pa.large_string()).fill_null("")


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``max_bytes`` of text; a longer text gets a range of its own."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def hash_words(column: pa.Array, max_bytes: int = SLICE_BYTES,
               punctuation: bool = False) -> Iterator[Words]:
    """Word hashes of every text of an Arrow string column, slice by slice.

    With ``punctuation``, ASCII characters other than letters and digits separate words too.
    """
    space = _tables.mark if punctuation else _tables.space
    texts = as_text(column)
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for first, last in text_slices(texts, max_bytes):
        text = data[offsets[first]:offsets[last]]
        cuts = offsets[first:last + 1] - offsets[first]
        if not len(text):
            none = np.zeros(last - first + 1, np.int64)
            yield Words(first, np.empty(0, np.uint64), none, none[:0], text, none)
            continue
        word = ~space[text]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        inner = cuts[(cuts > 0) & (cuts < len(text))]
        begins[inner] = word[inner]
        starts = np.flatnonzero(begins)
        up, down = _tables.powers(len(text))
        if len(starts):
            codes = _tables.codes[text] * up[:len(text)]
            if punctuation:
                codes *= word
            hashes = np.add.reduceat(codes, starts)
            hashes = mix(hashes * down[starts])
        else:
            hashes = np.empty(0, np.uint64)
        yield Words(first, hashes, np.searchsorted(starts, cuts), starts, text, cuts)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and the text of each run.

    A text of fewer words gives one run of all its words; a text without words gives none.
    """
    counts = np.diff(words.bounds)
    n = len(words.hashes)
    runs = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        part = words.hashes[k:] * np.uint64(2 * k + 3)
        runs[:n - k] = mix(runs[:n - k] + part)
    rows = words.rows()
    whole = np.arange(n) + size <= words.bounds[1:][rows]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return runs[whole], rows[whole]
    lone = np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        has = counts[short] > k
        at = words.bounds[short[has]] + k
        lone[has] = mix(lone[has] + words.hashes[at] * np.uint64(2 * k + 3))
    lone = mix(lone + counts[short].astype(np.uint64))
    return (np.concatenate([runs[whole], lone]), np.concatenate([rows[whole], short]))


def key_column(hashes: np.ndarray) -> pa.Array:
    """Hashes as a Spark bigint column."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))
