"""Aggregations beyond a plain groupBy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def condition_matrix(df: DataFrame, index: str, condition: str, flag: str, conditions: Sequence[str]) -> DataFrame:
    """Pivot: one row per ``index`` value, one boolean column per listed
    condition, true when any row of that condition is fulfilled.

    The condition list is explicit (the columns are read by name later), so
    the pivot needs no extra pass to discover values.  Rows with a null
    index are dropped; absent conditions give false.
    """
    rows = df.where(F.col(index).isNotNull())
    pivoted = rows.groupBy(index).pivot(condition, list(conditions)) \
        .agg(F.bool_or(F.coalesce(F.col(flag), F.lit(False))))
    return pivoted.fillna(False, subset=list(conditions))


def daily_max(df: DataFrame, day: str, cols: Sequence[str]) -> DataFrame:
    """Per day, the largest value of each column, independently."""
    return df.groupBy(day).agg(*[F.max(c).alias(c) for c in cols])


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()
