"""Incremental table maintenance.

Parquet tables cannot be updated in place, so each operator takes the stored
table and a batch and returns the new table contents; the caller writes them
to a new location (see ``bazaar.sources.files.write_table``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.text import is_blank


def replace_by_key(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete every stored row whose key tuple occurs in the batch, then append."""
    keys = list(keys)
    kept = target.join(batch.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def replay_exports(stored: DataFrame, exports: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The stored table after overlapping daily exports were loaded into it in order.

    Each load deletes the stored rows whose key its export brings and appends all of
    the export's rows, repeated keys included.  ``exports`` has each row once, with
    the days ``first_export`` to ``last_export`` whose exports hold it in this form; a
    restated row is a row of its own.  A row is left at the end if no later export
    brings its key, so the loads need no loop and no copy of a row for each export.

    ``loaded_on`` is the last day that wrote a row.  Keys with a null part match only
    each other.  Loading exports again changes nothing, and no exports change nothing.
    """
    # One small row for each key, combined before the shuffle: a key may have very many rows.
    last = exports.groupBy(*[F.col(k).alias(f"__{k}") for k in keys]).agg(F.max("last_export").alias("loaded_on"))
    same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    fresh = exports.join(last, [*same, F.col("last_export") == F.col("loaded_on")])
    kept = stored.join(last.drop("loaded_on"), same, "left_anti")
    return kept.unionByName(fresh.select(*stored.columns))


def replace_by_key_sets(target: DataFrame, batch: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Delete stored rows whose value in *each* column occurs in the batch.

    The delete acts on the cross product of the batch's per-column value
    lists (blank values are left out of the lists), not only on the tuples
    the batch carries.  The cross product is never built: a stored row is
    removed when every one of its values is found by a semi join against the
    matching list.  An empty batch changes nothing.
    """
    marked = target
    for i, c in enumerate(cols):
        values = batch.select(F.col(c).alias(c)).where(~is_blank(F.col(c).cast("string"))).distinct() \
            .withColumn(f"__hit{i}", F.lit(True))
        marked = marked.join(values, c, "left")
    hit = F.lit(True)
    for i in range(len(cols)):
        hit = hit & F.coalesce(F.col(f"__hit{i}"), F.lit(False))
    kept = marked.where(~hit).select(*target.columns)
    return kept.unionByName(batch.select(*target.columns))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys; for existing keys overwrite the columns the batch has.

    Batch values win even when they are null.  Target columns the batch does
    not carry (an ``id``, say) keep their stored value.  The batch must hold
    one row per key.
    """
    keys = list(keys)
    b = batch.select(*keys, *[F.col(c).alias(f"__b_{c}") for c in batch.columns if c not in keys]) \
        .withColumn("__in_batch", F.lit(True))
    joined = target.join(b, keys, "full_outer")
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in batch.columns:
            out.append(F.when(F.col("__in_batch"), F.col(f"__b_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def append_with_retention(target: DataFrame, batch: DataFrame, ts: str, as_of: dt.date,
                          days: int) -> DataFrame:
    """Append without dedup, then drop rows older than ``as_of - days``.

    Rows with a null time never expire.
    """
    cutoff = F.lit(as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    merged = target.unionByName(batch.select(*target.columns))
    return merged.where(F.col(ts).isNull() | (F.col(ts) >= cutoff))


def purge_flagged(target: DataFrame, flags: DataFrame, key: str, flag_key: str | None = None) -> DataFrame:
    """Remove rows whose key is flagged; null keys never match."""
    flag_key = flag_key or key
    ids = flags.select(F.col(flag_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return target.join(ids, key, "left_anti")


def assign_ids(target: DataFrame, batch: DataFrame, order_by: Sequence[Column | str],
               id_col: str = "id") -> DataFrame:
    """Number batch rows consecutively from the stored maximum id plus one.

    ``target`` is the stored table after any delete; the first id is 1 when
    it is empty.  Numbering is a partitioned ``row_number`` plus per-bucket
    offsets, so no single task sees the whole batch: the batch is bucketed
    by the first ordering column, each bucket is ranked on its own, and a
    running sum of bucket sizes (one row per bucket) shifts the ranks.
    """
    orders = [F.col(c) if isinstance(c, str) else c for c in order_by]
    start = target.select(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    bucket = orders[0]
    staged = batch.withColumn("__bucket", bucket)
    ranked = staged.withColumn(
        "__rank", F.row_number().over(Window.partitionBy("__bucket").orderBy(*orders[1:] or [F.lit(1)])))
    sizes = staged.groupBy("__bucket").count()
    offsets = sizes.withColumn(
        "__offset",
        F.coalesce(F.sum("count").over(Window.orderBy(F.col("__bucket").asc_nulls_first())
                                       .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = ranked.join(offsets.select("__bucket", "__offset"), ["__bucket"], "left") \
        .withColumn(id_col, (start + F.col("__offset") + F.col("__rank")).cast("bigint"))
    cols = [id_col] + [c for c in batch.columns if c != id_col]
    return numbered.select(*cols)


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key tuples that occur more than once, with their count ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def replace_in_window(target: DataFrame, batch: DataFrame, keys: Sequence[str], day: str,
                      as_of: dt.date, days: int) -> DataFrame:
    """Merge a restating batch into the last ``days`` dates up to ``as_of``.

    Batch rows outside the window are ignored.  Stored rows inside the window
    whose key tuple the batch carries are replaced; an empty batch is a no-op.
    """
    lo = as_of - dt.timedelta(days=days - 1)
    recent = batch.where((F.col(day) >= F.lit(lo)) & (F.col(day) <= F.lit(as_of)))
    in_window = (F.col(day) >= F.lit(lo)) & (F.col(day) <= F.lit(as_of))
    hits = recent.select(*keys).distinct().withColumn("__hit", F.lit(True))
    marked = target.join(hits, list(keys), "left")
    kept = marked.where(~(in_window & F.coalesce(F.col("__hit"), F.lit(False)))).select(*target.columns)
    return kept.unionByName(recent.select(*target.columns))
