"""Join building blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.dedup import last_per_key


def join_one(fact: DataFrame, dim: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """Left join to a dimension cut to one row per key (the last by ``order_by``)."""
    return fact.join(last_per_key(dim, keys, order_by), list(keys), "left")


def merge_preferring(primary: DataFrame, secondary: DataFrame, key: str,
                     cols: Sequence[str], flags: tuple[str, str] | None = None) -> DataFrame:
    """Full outer merge by ``key``: per column the primary value unless null.

    ``flags`` names two boolean output columns telling which side had the key.
    """
    p = primary.select(key, *[F.col(c).alias(f"__p_{c}") for c in cols]).withColumn("__in_p", F.lit(True))
    s = secondary.select(key, *[F.col(c).alias(f"__s_{c}") for c in cols]).withColumn("__in_s", F.lit(True))
    joined = p.join(s, key, "full_outer")
    out = [F.col(key)] + [F.coalesce(F.col(f"__p_{c}"), F.col(f"__s_{c}")).alias(c) for c in cols]
    if flags:
        out += [F.coalesce(F.col("__in_p"), F.lit(False)).alias(flags[0]),
                F.coalesce(F.col("__in_s"), F.lit(False)).alias(flags[1])]
    return joined.select(*out)


def exclude_flagged(df: DataFrame, flagged: DataFrame, key: str, flag_key: str | None = None) -> DataFrame:
    """Anti join on an already normalised id; null ids never match."""
    flag_key = flag_key or key
    ids = flagged.select(F.col(flag_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(ids, key, "left_anti")


def matching_rows(target: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``target`` whose key tuple occurs in ``keys_df`` (semi join)."""
    return target.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")


def enrich(fact: DataFrame, dims: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Chain of left joins ``(dimension, keys)``; a dimension that is not
    unique on its keys multiplies rows, as SQL does (cut it first with
    ``join_one`` when that is not wanted)."""
    out = fact
    for dim, keys in dims:
        out = out.join(dim, list(keys), "left")
    return out


def join_on_numeric(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "left") -> DataFrame:
    """Join a text id to a numeric one: the text is read as a whole number once
    (unreadable text never matches) and the join runs on numbers."""
    from bazaar.functions.numbers import parse_whole

    lhs = left.withColumn("__num_key", parse_whole(left_key))
    rhs = right.withColumnRenamed(right_key, "__num_key")
    return lhs.join(rhs, "__num_key", how).drop("__num_key")


def attach_account(products: DataFrame, accounts: DataFrame, key: str = "entity_name",
                   keep: Sequence[str] = ("account_id",)) -> DataFrame:
    """Inner join to the account of each legal entity; only ``keep`` columns
    of the account table travel (credentials never do)."""
    return products.join(accounts.select(key, *keep), key, "inner")


def restrict_to(df: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Every listed key survives, matched or not (a right join onto the list)."""
    return df.join(listed.select(key).distinct(), key, "right")
