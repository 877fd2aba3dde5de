"""One row per key.

All variants are plain aggregations (``groupBy`` + ``max``/``min`` of a
struct) rather than a ranking window: Spark runs them as a partial
aggregation before the shuffle, so a hot key is pre-reduced on every
partition instead of being funnelled whole into one task.  The struct puts
the ordering columns first; the remaining columns only break exact ties,
which keeps the result deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "__pick"


def _order_exprs(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the row with the largest ``order_by`` tuple per key (nulls lose)."""
    return _pick(df, keys, order_by, F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the row with the smallest ``order_by`` tuple per key (nulls win).

    Use ``nulls_last_key`` on an ordering column to make its nulls lose.
    """
    return _pick(df, keys, order_by, F.min)


def nulls_last_key(col: Column | str) -> Column:
    """Ordering helper for ``first_per_key``: non-null values sort first."""
    c = F.col(col) if isinstance(col, str) else col
    return F.struct(c.isNull().alias("n"), c.alias("v"))


def _pick(df: DataFrame, keys: Sequence[str], order_by, agg) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    orders = [e.alias(f"__o{i}") for i, e in enumerate(_order_exprs(order_by))]
    packed = F.struct(*orders, *[F.col(c) for c in payload]).alias(_PICK)
    picked = df.groupBy(*keys).agg(agg(packed).alias(_PICK))
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in payload]) \
        .select(*df.columns)


def drop_copies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse rows that share ``keys`` and are known to be copies."""
    return df.dropDuplicates(list(keys))
