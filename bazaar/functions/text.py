"""Text normalisation helpers (all JVM-side Column expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends: space, tab, line breaks, form feed and
# vertical tab (Spark's one-argument trim only removes the space character).
_WHITE_SPACE = " \t\n\r\f\u000b"


def strip(col: Column | str) -> Column:
    """Remove white space at both ends (no regular expression involved)."""
    return F.btrim(_c(col), F.lit(_WHITE_SPACE))


def normalize_id(col: Column | str) -> Column:
    """Device / account id as compared everywhere: text, stripped, lower-case.

    Blank ids become null so that they never match anything.
    """
    s = F.lower(strip(_c(col).cast("string")))
    return F.when(s != "", s)


def first_token(col: Column | str, sep: str) -> Column:
    """Text before the first ``sep`` (the whole text when ``sep`` is absent)."""
    return F.split_part(_c(col), F.lit(sep), F.lit(1))


def blank_to_null(col: Column | str) -> Column:
    """``''`` becomes null; other values pass through."""
    c = _c(col)
    return F.when(c != "", c)


def is_blank(col: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = _c(col)
    return c.isNull() | (strip(c) == "")


def percent_label(col: Column | str) -> Column:
    """Append ``%``; a null value gives a bare ``%``."""
    return F.concat_ws("", _c(col).cast("string"), F.lit("%"))


def starts_with_ci(col: Column | str, prefix: str) -> Column:
    """Case-insensitive prefix test (Unicode case folding, Cyrillic included)."""
    return F.lower(_c(col)).startswith(prefix.lower())


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
