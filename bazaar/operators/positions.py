"""Positions and running totals over a whole table or over large groups.

A plain window ranks each group in one task.  Here the rows are dealt into ranges of
the sort order, each range is ranked by itself, and what the ranges before it add up
to (one small row for each range) shifts the results.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import materialize


def with_positions(df: DataFrame, order_by: Sequence[Column], groups: Sequence[str] = (),
                   totals: Mapping[str, str] | None = None) -> DataFrame:
    """``df`` with ``position`` (from 1, without gaps) in each group's order.

    ``order_by`` says where nulls go and should tell rows apart; equal rows are placed
    in any order.  ``totals`` maps new columns to columns whose sum up to and
    including the row they get.  Rows with a null group are a group of their own.
    """
    totals = dict(totals or {})
    ranges = df.repartitionByRange(*[F.col(g) for g in groups], *order_by).withColumn("__range", F.spark_partition_id())
    # Ranges are chosen from a sample, so they are fixed before they are counted.
    ranges = materialize(ranges)
    part = [*groups, "__range"]
    row = Window.partitionBy(*part).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    inner = ranges.withColumns({"position": F.count("*").over(row), **{name: F.sum(c).over(row) for name, c in totals.items()}})

    before = Window.partitionBy(*groups).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*part).agg(F.count("*").alias("position"), *[F.sum(c).alias(name) for name, c in totals.items()])
    added = ["position", *totals]
    sizes = sizes.select(*[F.col(c).alias(f"__of_{c}") for c in part], *[F.sum(c).over(before).alias(f"__before_{c}") for c in added])
    joined = inner.join(sizes, [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in part])

    def shifted(c: str) -> Column:
        both = F.coalesce(c, F.lit(0)) + F.coalesce(f"__before_{c}", F.lit(0))
        return F.when(F.col(c).isNotNull() | F.col(f"__before_{c}").isNotNull(), both).cast(inner.schema[c].dataType).alias(c)

    return joined.select(*df.columns, *map(shifted, added))
