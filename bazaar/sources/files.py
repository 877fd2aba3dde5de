"""File sources and sinks: landed JSON and CSV files, reports and tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_gzip_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Gzipped (or plain) files, each one JSON array of records.

    Malformed gzip or JSON fails the job (FAILFAST) rather than loading part
    of a report.  Gzip is not splittable, so each file is one task.
    """
    return spark.read.schema(schema).option("multiLine", True).option("mode", "FAILFAST").json(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             corrupt_column: str = "_corrupt_record") -> DataFrame:
    """UTF-8 CSV files with a header row.

    With a schema, lines that do not fit it are kept with their raw text in
    ``corrupt_column`` so callers can quarantine them.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("encoding", "UTF-8")
    if schema is not None:
        if isinstance(schema, StructType) and corrupt_column not in schema.fieldNames():
            schema = StructType(list(schema.fields)).add(corrupt_column, "string")
        reader = reader.schema(schema).option("columnNameOfCorruptRecord", corrupt_column) \
            .option("mode", "PERMISSIVE")
    return reader.csv(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    """Write a table as Parquet, optionally partitioned (e.g. by date).

    The default refuses to write over an existing location: a job writes each
    new version of a table to a new folder and never deletes what a caller
    points it at.
    """
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a Parquet table."""
    write_table(df, path, partition_by, mode="append")


def write_report(df: DataFrame, path: str, split_by: Sequence[str] = (), fmt: str = "csv") -> None:
    """Write a report to a new folder; one sub-folder per value of ``split_by``.

    CSV reports carry a header and print nulls as ``NaN``, the way the
    spreadsheet reports show missing values.  Publishing the folder as the
    current report (a link, a table location) is left to the caller, so an
    older report is never deleted here.
    """
    writer = df.write.mode("errorifexists")
    if split_by:
        writer = writer.partitionBy(*split_by)
    if fmt == "csv":
        writer.option("header", True).option("nullValue", "NaN").option("emptyValue", "").csv(path)
    else:
        writer.format(fmt).save(path)
