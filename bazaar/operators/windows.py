"""Window-based operators; every window is partitioned by a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Direction labels of a trend: growth, decline, no change.
GROWTH = "Рост"
DECLINE = "Падение"
NEUTRAL = "Нейтрально"


def trend(df: DataFrame, value: str, order_by: str, partition_by: Sequence[str],
          out: str = "trend") -> DataFrame:
    """Direction of change of ``value`` from the previous row of its partition.

    The first row of a partition, and equal values, are neutral.
    """
    w = Window.partitionBy(*partition_by).orderBy(order_by)
    prev = F.lag(value).over(w)
    direction = F.when(prev.isNull(), F.lit(NEUTRAL)) \
        .when(F.col(value) > prev, F.lit(GROWTH)) \
        .when(F.col(value) < prev, F.lit(DECLINE)) \
        .otherwise(F.lit(NEUTRAL))
    return df.withColumn(out, direction)


def group_total(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Total of ``value`` over the rows sharing ``key``; null for a null key.

    Computed as an aggregate joined back (partial aggregation before the
    shuffle) instead of an unbounded window, so a hot key is not sorted whole
    in one task.
    """
    totals = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum(value).alias(out))
    return df.join(totals, key, "left")


def number_within(df: DataFrame, group: str, key: str, bucket_width: int = 1_000_000) -> DataFrame:
    """Number the distinct numeric keys of each group 1, 2, ... in ascending order.

    A group is never ranked whole in one task: keys are cut into buckets of
    ``bucket_width`` values, each (group, bucket) is ranked on its own, and a
    running total of bucket sizes (one row per bucket) shifts the ranks.
    Output: group, key, number.
    """
    distinct = df.select(group, key).distinct().withColumn("__b", F.floor(F.col(key) / bucket_width))
    ranked = distinct.withColumn("__r", F.row_number().over(Window.partitionBy(group, "__b").orderBy(key)))
    sizes = distinct.groupBy(group, "__b").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__off", F.coalesce(F.sum("__n").over(before), F.lit(0))) \
        .select(F.col(group).alias("__g"), F.col("__b").alias("__bo"), "__off")
    joined = ranked.join(offsets, F.col(group).eqNullSafe(F.col("__g")) & (F.col("__b") == F.col("__bo")))
    return joined.select(group, key, (F.col("__off") + F.col("__r")).cast("long").alias("number"))


def batch_keys(df: DataFrame, group: str, key: str, size: int = 100) -> DataFrame:
    """Number distinct keys from 1 within each group; batch = number div size.

    Batch 0 therefore holds ``size - 1`` keys and later full batches ``size``.
    Output: group, key, number, batch.
    """
    numbered = number_within(df, group, key)
    return numbered.withColumn("batch", (F.col("number") / F.lit(size)).cast("int"))


def join_strings(df: DataFrame, keys: Sequence[str], value: str, out: str,
                 quote: str = "'", sep: str = ",", order_by: Column | None = None) -> DataFrame:
    """Quoted, separated list of ``value`` per group, in ascending order."""
    order = order_by if order_by is not None else F.col(value)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(order.alias("o"), F.col(value).cast("string").alias("v")))),
                        lambda s: F.concat(F.lit(quote), s["v"], F.lit(quote))),
            sep).alias(out))
