"""Warehouse tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base`` (``name.parquet`` or ``name``)."""
    candidate = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(candidate):
        return candidate
    return os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Scan a table; selecting ``columns`` early lets the scan prune the rest."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Scan a database table, split into ``partitions`` range reads when a
    numeric ``partition_column`` and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = reader.option("partitionColumn", partition_column) \
            .option("lowerBound", str(lower)).option("upperBound", str(upper)) \
            .option("numPartitions", str(partitions))
    return reader.load()
