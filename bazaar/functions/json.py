"""Helpers for JSON kept in text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(col: Column | str) -> Column:
    """True when the text is a complete JSON object (truncated text is not)."""
    return F.json_object_keys(_c(col)).isNotNull() & _is_one_value(_c(col))


def is_json_array(col: Column | str) -> Column:
    """True when the text is a complete JSON array."""
    return F.json_array_length(_c(col)).isNotNull() & _is_one_value(_c(col))


def _is_one_value(c: Column) -> Column:
    """False when more text follows the JSON value."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1, F.lit(False))


def parse_object(col: Column | str, schema: str) -> Column:
    """Struct parsed from an object text; null for null or unreadable text."""
    c = _c(col)
    return F.when(is_json_object(c), F.from_json(c, schema))


def parse_array(col: Column | str, element_schema: str) -> Column:
    """Array parsed from an array text; null for null or unreadable text."""
    c = _c(col)
    return F.when(is_json_array(c), F.from_json(c, f"array<{element_schema}>"))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
