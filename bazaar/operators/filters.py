"""Row filters and small projections shared by the jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.text import strip


def valid_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows whose key is null, blank or zero in any of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        text = strip(F.col(c).cast("string"))
        cond = cond & F.col(c).isNotNull() & (text != "") & (text != "0")
    return df.where(cond)


def trailing_days(df: DataFrame, col: str, as_of: dt.date, n: int, upper: bool = False) -> DataFrame:
    """Rows dated on or after ``as_of - n`` (and on or before ``as_of`` when
    ``upper``); ``col`` may be a date or a timestamp."""
    day = F.to_date(col)
    cond = day >= F.lit(as_of - dt.timedelta(days=n))
    if upper:
        cond = cond & (day <= F.lit(as_of))
    return df.where(cond)


def latest_days(df: DataFrame, col: str, n: int) -> DataFrame:
    """Rows within ``n`` days of the table's own latest date (a scalar subquery
    over the unfiltered table)."""
    latest = df.select(F.max(F.to_date(col))).scalar()
    return df.where(F.to_date(col) >= F.date_sub(latest, n))


def matches(col: Column | str, pattern: str, mode: str = "prefix_ci") -> Column:
    """``prefix_ci``/``infix_ci``: case-insensitive (Unicode) prefix or infix;
    ``substring``: case-sensitive substring."""
    c = F.col(col) if isinstance(col, str) else col
    if mode == "prefix_ci":
        return F.lower(c).startswith(pattern.lower())
    if mode == "infix_ci":
        return F.lower(c).contains(pattern.lower())
    return c.contains(pattern)


def select_event(df: DataFrame, col: str, name: str) -> DataFrame:
    """Rows whose event name, stripped and lower-cased, equals ``name``."""
    return df.where(F.lower(strip(col)) == name.lower())


def tag_source(df: DataFrame, name: str, col: str = "source") -> DataFrame:
    """Constant platform column."""
    return df.withColumn(col, F.lit(name))


def sort_by(df: DataFrame, col: str, descending: bool = False, nulls_first: bool | None = None) -> DataFrame:
    """Order with explicit null placement (default: nulls first when
    descending, last when ascending, as the warehouse sorts)."""
    c = F.col(col)
    if nulls_first is None:
        nulls_first = descending
    if descending:
        return df.orderBy(c.desc_nulls_first() if nulls_first else c.desc_nulls_last())
    return df.orderBy(c.asc_nulls_first() if nulls_first else c.asc_nulls_last())


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows in a stated order, for diagnostics."""
    return df.orderBy(*order_by).limit(n)
