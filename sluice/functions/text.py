"""Text predicates and splitters."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Java's Character.isWhitespace: tab, newline, ASCII space, U+3000 and other Unicode spaces
# count; no-break spaces (U+00A0, U+2007, U+202F) do not. Spark regexes are Java regexes.
_NON_WHITESPACE = r"\P{javaWhitespace}"

# Words for the sliding word counts: runs of ASCII letters, digits and underscore.
WORD_SPLIT = r"[^A-Za-z0-9_]+"


def is_blank(c: Column) -> Column:
    """True for null, empty or whitespace-only text (Java's definition of whitespace)."""
    return c.isNull() | ~c.rlike(_NON_WHITESPACE)


def not_blank(c: Column) -> Column:
    return c.isNotNull() & c.rlike(_NON_WHITESPACE)


def blank_to_null(c: Column) -> Column:
    return F.when(not_blank(c), c)


def words(c: Column) -> Column:
    """Array of the non-empty pieces of ``c`` split on non-word characters; null gives null."""
    return F.filter(F.split(c, WORD_SPLIT), lambda w: w != F.lit(""))
