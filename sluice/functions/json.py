"""Lenient JSON decoding and compact encoding.

Every leaf is parsed as text and cast afterwards with ``try_cast``: numbers sent as text are
read as numbers and an invalid number becomes null instead of failing the record. A value is a
record only when it is exactly one JSON object (not null, an array, the literal ``null`` or
truncated text, and nothing follows it). The parse that reads the fields also tells that:
:func:`parse_record`, :func:`parse_object` and :func:`parse_map` give null for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from sluice.schemas import as_text, ddl


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# The field of the object that is parsed behind the value, to see that nothing else is there.
END = "~end"


def _only_object(c: Column, kind: str) -> Column:
    """``c`` parsed as ``kind``, which has the field END, when it is exactly one JSON object.

    The value is read as the first of two array elements. Whatever follows the object breaks the
    parse, ends the array early or gives it more elements, so the last is not the known one.
    """
    items = F.from_json(F.concat(F.lit("["), c, F.lit(f',{{"{END}":"1"}}]')), f"array<{kind}>",
                        STRICT)
    whole = F.filter(F.array(items), lambda a: (F.size(a) == 2) & (F.get(a, F.lit(1))[END] == "1"))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def parse_map(c: Column) -> Column:
    """JSON object text as a map of names to text; null for anything else."""
    return _only_object(c, "map<string,string>")


def parse_record(c: Column, schema: str) -> Column:
    """JSON object text as a struct with the columns of ``schema`` (DDL); null for anything else."""
    return _only_object(c, f"struct<{schema}, `{END}` string>")


def is_json_object(c: Column) -> Column:
    """True when ``c`` holds exactly one well-formed JSON object."""
    return parse_map(c).isNotNull()


def has_key(c: Column, key: str) -> Column:
    """True when the JSON object text ``c`` has a top-level ``key`` (even with a null value)."""
    return F.array_contains(F.json_object_keys(c), key)


def parse_object(c: Column, fields) -> Column:
    """One parse of JSON object text into a struct of text fields; null for anything else.

    With every leaf read as text no field can mismatch its type, so the result is null exactly
    when the value is not one JSON object and no second parse is needed to validate.
    """
    return parse_record(c, ddl(as_text(fields)))


def is_parsed_object(parsed: Column) -> Column:
    """True when a :func:`parse_object` result came from one JSON object."""
    return parsed.isNotNull()


def with_parsed(df: DataFrame, keep, parsed: Column, name: str) -> DataFrame:
    """``keep`` columns plus ``name`` = ``parsed``, evaluated exactly once per row.

    The parse is emitted through a one-element ``inline``: filters on its fields cannot be
    pushed beneath a generator, so the optimizer never copies the parse into a filter below it
    (which would parse every payload twice).
    """
    return df.select(*keep, F.inline(F.array(F.struct(parsed.alias(name)))))


def typed(parsed: Column, fields) -> list[Column]:
    """Columns cast from the text struct to their declared types; invalid numbers give null."""
    out = []
    for name, kind in fields:
        leaf = parsed.getField(name)
        out.append((leaf if kind == "string" else leaf.try_cast(kind)).alias(name))
    return out


def to_compact_json(*cols: Column | str) -> Column:
    """Compact JSON object of the given columns, leaving out null fields, in column order."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "true"})
