"""CSV field splitting as JVM-side column expressions.

A landing line is split into its fields with one regular expression, so the
work stays inside whole-stage code generation instead of a Python UDF. The
rules are RFC 4180 as the landing files use it: fields are separated by
commas; a field enclosed in double quotes may hold commas, and ``""`` inside
it stands for one quote; the enclosing quotes are not part of the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after its separating comma (a comma is put in front of the line
# so every field has one); group 1 is the field as written. A quoted field
# must end at a comma or at the end of the line; anything else is raw text up
# to the next comma. Possessive quantifiers keep long free-text fields from
# backtracking.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'
QUOTED_PATTERN = r'^"[^"]*+(?:""[^"]*+)*+"\z'


def unix_lines(content: Column) -> Column:
    """A file's text with Windows line ends turned into plain newlines."""
    return F.replace(content, F.lit("\r\n"), F.lit("\n"))


def csv_fields(text: Column | str) -> Column:
    """Array of the line's fields as written (quotes not yet removed).

    Lines without any quote are split on commas directly; only lines with a
    quote go through the quote-aware expression. Use :func:`csv_value` on a
    field to get its value.
    """
    text = F.col(text) if isinstance(text, str) else text
    quoted = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1)
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def csv_value(field: Column) -> Column:
    """Value of one field: enclosing quotes removed, ``""`` read as one quote; empty is null."""
    inner = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    value = F.when(
        field.startswith('"') & field.rlike(QUOTED_PATTERN), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
    return F.nullif(value, F.lit(""))


def csv_field(fields: Column, position: Column) -> Column:
    """Value of the field at a 1-based position, null when absent or empty."""
    return csv_value(F.try_element_at(fields, position))


def header_names(header: Column | str) -> Column:
    """Header line split on commas; headers are never quoted, names are kept as written."""
    header = F.col(header) if isinstance(header, str) else header
    return F.split(header, ",", -1)


def field_position(names: Column, name: str) -> Column:
    """1-based position of the header field named exactly ``name``, null when absent."""
    return F.nullif(F.array_position(names, F.lit(name)).cast("int"), F.lit(0))
