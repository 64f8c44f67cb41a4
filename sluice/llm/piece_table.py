"""SentencePiece BPE encoding by a prefix table, and decoding.

Every prefix of a text has one last token under byte-pair merging. An automaton finds the tokens
that end at a position; the right one is the one that stays separate from the last token of the
prefix before it when the two are merged on their own. With the last token of every prefix known,
the ids follow by walking back from the end. The time is linear in the text for any input.

Merges never cross the start of a run of spaces, nor the start of marks that no token has inside a
word, so the chunks between them are encoded by themselves and recent ones are remembered.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
REMEMBERED = 500_000
NEVER = float("-inf")


class _Recent(dict):
    """Results by key, computed when first asked for; those of long chunks are not kept."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str | int) -> bytes | bool:
        found = self.compute(key)
        if isinstance(key, int) or len(key) <= 32:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


class PieceTable:
    """Encoder and decoder for one SentencePiece BPE model file with byte fallback."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes_at = model.piece_to_id("<0x00>")
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.score, self.id_of, raw = {}, {}, []
        for i, piece in enumerate(self.pieces):
            if model.is_byte(i):
                raw.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i):
                raw.append(b"")
            elif model.is_unknown(i):
                raw.append(" ⁇ ".encode())
            else:
                raw.append(piece.replace(SPACE, " ").encode())
                self.score[piece], self.id_of[piece] = model.get_score(i), i
        self.raw_bytes = np.frombuffer(b"".join(raw), np.uint8)
        self.raw_ends = np.cumsum([0, *map(len, raw)])
        self.known = _Recent(self._encode_chunk)
        self.separate = _Recent(self._stay_apart)
        self.sizes = [len(piece) for piece in self.pieces]
        self.history = {}
        self.automaton = ahocorasick.Automaton()
        for piece in self.id_of:
            scores, firsts, lasts = self._merges(piece)
            if lasts[-1] == piece:
                self.history[piece] = scores, firsts, lasts
                self.automaton.add_word(piece, self.id_of[piece])
        self.automaton.make_automaton()
        self.chunks = re.compile(self._chunk_pattern())

    def _chunk_pattern(self) -> str:
        """Pattern of the pieces of text between which no merge can happen.

        A piece starts at spaces, at marks that open one, or at a mark after a letter or digit
        that no token has in that place.
        """
        def any_of(chars: set[str]) -> str:
            return re.escape("".join(sorted(chars)))

        opening = any_of(self._openers())
        joined = {(a, b) for piece in self.id_of for a, b in zip(piece, piece[1:])
                  if a.isalnum() and not b.isalnum()}
        letters, marks = r"[^\W_]*", rf"(?:[^\w{SPACE}{opening}]|_)*+"
        pattern = f"{SPACE}*" + (f"[{opening}]*" if opening else "") + marks + letters
        if joined:
            before, after = (any_of(set(side)) for side in zip(*joined))
            pattern += f"(?:(?<=[{before}])[{after}]{marks}{letters})*"
        return pattern

    def _openers(self) -> set[str]:
        """ASCII marks that no token has after another character, except after such a mark."""
        marks = {c for c in map(chr, range(128)) if not c.isalnum()}
        pairs = {(a, b) for piece in self.id_of for a, b in zip(piece, piece[1:])}
        while inside := {b for a, b in pairs if b in marks and a not in marks and a != SPACE}:
            marks -= inside
        return marks

    def _merges(self, text: str) -> tuple[list[float], list[str], list[str]]:
        """Merge a text by itself, best score first and leftmost among equals.

        For every state on the way: the score of the next merge, and the first and last part.
        """
        parts, scores, firsts, lasts = list(text), [], [], []
        while True:
            options = [self.score.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(options, default=NEVER)
            scores.append(best)
            firsts.append(parts[0])
            lasts.append(parts[-1])
            if best == NEVER:
                return scores, firsts, lasts
            at = options.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _stay_apart(self, pair: int) -> bool:
        """Whether two neighbouring tokens, the left id times the table's size plus the right id,
        stay as they are.

        Both are merged side by side, each along its own history, until a merge across the
        border comes first or nothing is left to merge.
        """
        left, right = (self.pieces[i] for i in divmod(pair, len(self.pieces)))
        left_scores, _, lasts = self.history[left]
        right_scores, firsts, _ = self.history[right]
        i = j = 0
        while True:
            across = self.score.get(lasts[i] + firsts[j], NEVER)
            if across > left_scores[i] and across >= right_scores[j]:
                return False
            if left_scores[i] == right_scores[j] == NEVER:
                return True
            if left_scores[i] >= right_scores[j]:
                i += 1
            else:
                j += 1

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a chunk, as packed 32-bit integers."""
        last, done = [0] * (len(chunk) + 1), 0
        separate, sizes, width = self.separate, self.sizes, len(self.pieces)
        for end, piece in self.automaton.iter(chunk):
            if end >= done:
                # no last token before it: the start, or a character outside the vocabulary
                before = last[end + 1 - sizes[piece]]
                if not before or separate[before * width + piece]:
                    done = end + 1
                    last[done] = piece
        ids, end = [], len(chunk)
        while end:
            piece = last[end]
            if piece:
                ids.append(piece)
                end -= sizes[piece]
            else:
                end -= 1
                ids.extend(self.bytes_at + b for b in reversed(chunk[end].encode()))
        ids.reverse()
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as the library gives them without begin and end marks."""
        if not text:
            return np.empty(0, np.int32)
        chunks = self.chunks.findall(SPACE + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """Text of an array of ids; bytes that form no character become U+FFFD."""
        if not len(ids):
            return ""
        sizes = self.raw_ends[ids + 1] - self.raw_ends[ids]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(self.raw_ends[ids] - ends + sizes, sizes)
        raw = self.raw_bytes[at].tobytes()
        return (raw[1:] if raw[:1] == b" " else raw).decode("utf-8", "replace")


@functools.cache
def load_table(model_file: str) -> PieceTable:
    """The table of a model file, built once per Python process."""
    return PieceTable(model_file)


def encode_pieces(text, model_file: str):
    """Ids of a text column; a null text has none."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        table = load_table(model_file)
        found = [table.encode(text or "") for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    return encode(text.cast("string"))


def decode_pieces(ids, model_file: str):
    """Text of a column of id lists; a null list gives empty text."""
    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        table = load_table(model_file)
        return pa.array([table.decode(x.values.to_numpy() if x.is_valid else ())
                         for x in lists], pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with ``token_ids`` and ``decoded``, the text those ids stand for.

    Null and empty texts give no ids and empty text. Existing columns of these names are
    replaced; the others pass through. ``model_file`` must be readable on every executor.
    """
    return (docs.withColumn("token_ids", encode_pieces(F.col("text"), model_file))
            .withColumn("decoded", decode_pieces(F.col("token_ids"), model_file)))


def run_piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, model).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256)
        .alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
