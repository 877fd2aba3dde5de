"""Schema conforming operators for drifting sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def remap(df: DataFrame, rename: Mapping[str, str] | None = None,
          drop: Sequence[str] = ()) -> DataFrame:
    """Rename and drop columns; absent columns are tolerated."""
    rename = {k: v for k, v in (rename or {}).items() if k in df.columns}
    out = df.withColumnsRenamed(rename) if rename else df
    return out.drop(*[c for c in drop if c in out.columns])


def move_columns(df: DataFrame, first: Sequence[str]) -> DataFrame:
    """Put ``first`` at the front, the other columns after them in order."""
    rest = [c for c in df.columns if c not in first]
    return df.select(*first, *rest)


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    return [c for c in required if c not in df.columns]


def require_columns(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Fail fast when a required column is absent; keep only those columns."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*required)


def ensure_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add missing columns with a default value; keep only these columns."""
    out = df
    for c, v in defaults.items():
        if c not in out.columns:
            out = out.withColumn(c, F.lit(v))
    return out.select(*defaults.keys())


def conform_to(df: DataFrame, columns: Sequence[str], keep_extra: Sequence[str] = ()) -> DataFrame:
    """Keep the target's columns (and ``keep_extra``), adding missing ones as null."""
    out = []
    for c in list(columns) + list(keep_extra):
        out.append(F.col(c) if c in df.columns else F.lit(None).alias(c))
    return df.select(*out)


def merge_synonyms(df: DataFrame, pairs: Mapping[str, str]) -> DataFrame:
    """Fill each column from its synonym: ``{kept: synonym}``.

    Blank text counts as missing.  The synonym column is dropped.
    """
    out = df
    for kept, other in pairs.items():
        if other not in out.columns:
            continue
        a = F.col(kept) if kept in out.columns else F.lit(None).cast("string")
        b = F.col(other)
        out = out.withColumn(kept, F.coalesce(F.when(F.trim(a) != "", a), F.when(F.trim(b) != "", b))) \
            .drop(other)
    return out


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Union all by name; columns missing from a feed are null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
