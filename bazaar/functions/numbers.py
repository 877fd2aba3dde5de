"""Number parsing and rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.text import strip

# Plain unsigned decimal text: digits with at most one dot ('12', '0.5').
_PLAIN_UNSIGNED = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_whole(col: Column | str) -> Column:
    """Trimmed text read as a whole number (bigint); anything else is null.

    The cast itself ignores surrounding white space and rejects fractions,
    exponents and junk, so no pattern match is needed.
    """
    return _c(col).cast("string").try_cast("bigint")


def parse_sku(col: Column | str) -> Column:
    """Marketplace sku text: a positive whole number, else null (0 is missing)."""
    n = parse_whole(col)
    return F.when(n != 0, n)


def is_plain_unsigned(col: Column | str) -> Column:
    return _c(col).rlike(_PLAIN_UNSIGNED)


def plain_unsigned_double(col: Column | str) -> Column:
    """Double only when the text is unsigned digits with at most one dot.

    ``-1``, ``1e3``, ``-`` and missing values give null, so a sentinel never
    turns into a number.
    """
    c = _c(col)
    return F.when(is_plain_unsigned(c), c.try_cast("double"))


def parse_number(col: Column | str, dtype: str = "double") -> Column:
    """Trimmed numeric text (sign, decimals, exponent) as ``dtype``; else null."""
    s = strip(_c(col).cast("string"))
    return F.when(s.rlike(_NUMBER), s.try_cast(dtype))


def blank_or_number(col: Column | str, dtype: str = "double") -> Column:
    """``''`` or white space gives 0; otherwise the number (null if unreadable)."""
    c = _c(col)
    return F.when(c.isNotNull() & (strip(c) == ""), F.lit(0).cast(dtype)) \
        .otherwise(parse_number(c, dtype))


def parse_money(col: Column | str, dtype: str = "double") -> Column:
    """Money text such as ``$1,234.50``: ``$`` and ``,`` removed, blank gives 0.

    Text that is still not a number after the removal (``n/a``) is null;
    callers report it as a reject instead of reading it as zero.
    """
    cleaned = F.regexp_replace(_c(col), r"[$,]", "")
    return blank_or_number(cleaned, dtype)


def money_unreadable(col: Column | str) -> Column:
    """True when ``parse_money`` cannot read a present value."""
    c = _c(col)
    cleaned = F.regexp_replace(c, r"[$,]", "")
    return c.isNotNull() & (strip(cleaned) != "") & parse_number(cleaned).isNull()


def round_half_up(col: Column | str, scale: int, dtype: str) -> Column:
    """Decimal rounding half away from zero, then cast to ``dtype``."""
    return F.round(_c(col), scale).cast(dtype)


def clamp(col: Column | str, lo, hi) -> Column:
    """Bound a value to [lo, hi]; null stays null (unlike greatest/least)."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None)) \
        .when(c <= lo, F.lit(lo)) \
        .when(c >= hi, F.lit(hi)) \
        .otherwise(c)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
