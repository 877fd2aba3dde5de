"""Clean conversions kept current from attachment rows read as a stream.

Rows arrive in receive-time order, so a received day is complete once a row
of a later day has arrived.  Each micro-batch applies all the days it
completes at once, continuing the closed-form replay from the stored clean
table and fraud store (``continue_loads``), and keeps the rows of the
still-open day as pending state.  Only event days that a batch can change are
written again.  When the feed is
exhausted the open day is applied to the returned tables without being
committed, so a restart that brings more rows of that day still sees it
whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.plans.conversions import (CLEAN_DDL, STORE_COLUMNS, STORE_STATE_DDL, activation_events,
                                      continue_loads, fraud_rows)
from bazaar.session import materialize
from bazaar.sources.attachments import FILE_KEY, routed_reports, routed_rows
from bazaar.sources.tables import table_path
from bazaar.streaming.state import DayTable, VersionedTable, days_of, file_stream, stream_root

CLEAN_SCHEMA = CLEAN_DDL
STORE_SCHEMA = STORE_STATE_DDL


APPLIED_SCHEMA = "day date"


def apply_days(table: DayTable, store: DataFrame, prior_day, rows: DataFrame,
               before: int | None = None) -> tuple[set[str], DataFrame, DataFrame]:
    """Apply every received day of ``rows`` after the state of ``prior_day``.

    Returns the event days that can change, their clean rows, and the fraud store.
    Those are the days of new activations and of stored rows whose device has a
    flag; no load reaches the rows of other days, so these aren't read in full.
    """
    routes = materialize(routed_reports(rows))
    routed = routed_rows(rows, routes)
    # Both are read several times, and finding them means comparing all rows for copies.
    events, fraud = materialize(activation_events(routed).drop(*FILE_KEY)), materialize(fraud_rows(routed))
    flagged = fraud.select("device_id").unionByName(store.select("device_id")).distinct()
    days = days_of(events.select("date"), table.read(before).join(flagged, "device_id", "left_semi").select("date"))
    return days, *continue_loads(events, fraud, routes, table.read(before, days), store, prior_day)


def run_clean_conversions(spark: SparkSession, source: str, root: str,
                          max_files: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the stream over everything available; return (clean table, store)."""
    schema = spark.read.parquet(source).schema
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    pending = VersionedTable(spark, f"{root}/pending", ddl)
    clean_t = DayTable(spark, f"{root}/clean", CLEAN_SCHEMA, "date")
    store_t = VersionedTable(spark, f"{root}/store", STORE_SCHEMA)
    applied = VersionedTable(spark, f"{root}/applied", APPLIED_SCHEMA)

    def last_applied(before=None):
        row = applied.read(before=before).agg(F.max("day")).first()
        return row[0] if row else None

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = pending.write_work(pending.read(before=batch_id).unionByName(batch.select(*schema.names)),
                                  batch_id, 0)
        open_day = rows.select(F.max(F.to_date("received_at"))).first()[0]
        prior = last_applied(batch_id)
        closed = rows.where(F.to_date("received_at") < F.lit(open_day)) if open_day is not None else None
        if closed is not None and not closed.isEmpty():
            days, clean, store = apply_days(clean_t, store_t.read(before=batch_id), prior, closed, batch_id)
            clean_t.write(clean, batch_id, days)
            store_t.write(store, batch_id)
            last = closed.select(F.max(F.to_date("received_at"))).first()[0]
            applied.write(spark.createDataFrame([(last,)], APPLIED_SCHEMA), batch_id)
        pending.write(rows.where(F.to_date("received_at") >= F.lit(open_day)) if open_day else rows, batch_id)

    stream = file_stream(spark, schema, source, max_files)
    query = stream.writeStream.option("checkpointLocation", f"{root}/checkpoint") \
        .foreachBatch(apply).trigger(availableNow=True).start()
    query.awaitTermination()
    rows = pending.read()
    if rows.isEmpty():
        return clean_t.read(), store_t.read()
    days, clean, store = apply_days(clean_t, store_t.read(), last_applied(), rows)
    return clean_t.read(without=days).unionByName(clean), store


def stream_clean_conversions_job(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "attribution_rows")
    clean, _ = run_clean_conversions(spark, source, stream_root(spark, "clean_conversions", source))
    return clean


def stream_fraud_store_job(spark: SparkSession, base: str) -> DataFrame:
    source = table_path(base, "attribution_rows")
    _, store = run_clean_conversions(spark, source, stream_root(spark, "clean_conversions", source))
    return store.select(*STORE_COLUMNS)
