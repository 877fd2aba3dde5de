"""Daily ordered lines and units per marketplace, from order lines as a stream.

Lines counted so far are stored by order day without a time limit, so a line counts
once however late it arrives.  Copies of a line have the same order time, so a
micro-batch only reads the stored lines of its own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.orders import ORDER
from bazaar.sources.tables import table_path
from bazaar.streaming.state import DayTable, VersionedTable, day_key, days_of, file_stream, stream_root

LINE_SCHEMA = "line_id bigint, marketplace string, order_date date, qty bigint"
RESULT_SCHEMA = "marketplace string, order_date date, lines bigint, qty bigint"


def ordered_lines(lines: DataFrame) -> DataFrame:
    """Order lines, one row for each line id."""
    return lines.where(F.col("operation") == ORDER).dropDuplicates(["line_id"]) \
        .select(F.col("line_id").cast("long").alias("line_id"), "marketplace", F.to_date("order_ts").alias("order_date"), F.col("qty").cast("long").alias("qty"))


def daily_totals(lines: DataFrame) -> DataFrame:
    """Lines and units per marketplace and order day."""
    return lines.groupBy("marketplace", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce(F.col("qty"), F.lit(0))).alias("qty"))


def run_daily_orders(spark: SparkSession, source: str, root: str, max_files: int | None = None) -> DataFrame:
    """Run the stream over everything available and return the final table."""
    schema = spark.read.parquet(source).schema
    counted = DayTable(spark, f"{root}/lines", LINE_SCHEMA, "order_date")
    result = VersionedTable(spark, f"{root}/result", RESULT_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrived = batch.where(F.col("operation") == ORDER)
        days = days_of(arrived.select("order_ts"))
        if not days:
            return
        before = counted.read(batch_id, days).select(F.col("line_id").alias("known"))
        new = ordered_lines(arrived).join(before, F.col("line_id").eqNullSafe(F.col("known")), "left_anti")
        counted.write(new, batch_id, ())  # adds to what is stored of these days
        others = result.read(before=batch_id).where(~day_key(F.col("order_date")).isin(days))
        result.write(others.unionByName(daily_totals(counted.read(batch_id + 1, days))), batch_id)

    query = file_stream(spark, schema, source, max_files).writeStream \
        .option("checkpointLocation", f"{root}/checkpoint") \
        .foreachBatch(apply).trigger(availableNow=True).start()
    query.awaitTermination()
    return result.read()


def stream_daily_orders_job(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "order_lines")
    return run_daily_orders(spark, source, stream_root(spark, "daily_orders", source))
