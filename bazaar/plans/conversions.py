"""Clean app conversions: activations minus fraud-flagged devices.

Daily load, as specified per received day D (in ascending order):

1. upsert D's activation rows by (device, date) unless the device is in D's
   fraud rows or in the fraud store;
2. delete clean rows whose device is in the store or in D's fraud rows;
3. append D's fraud rows to the store and expire flags whose install time is
   more than ``retention`` days before D (null times never expire);
4. delete again.

Running that loop day by day would be one Spark job per day.  Instead the
whole replay is solved in closed form:

* a fraud row received on R with install time I stays in the store through
  every run whose previous run is on or before ``date(I + retention)``, so it
  flags its device on one contiguous span of runs ``[R, E]``;
* a (device, date) row is loaded on run D iff no span of its device covers
  D (a running maximum of E over the device's runs, a window whose partition
  holds at most two rows per run, however hot the device);
* it survives iff no span of its device reaches past its last load.

Every step is a join, an aggregate or a key-partitioned window; the only
small tables (one row per run day) are the run calendar and its lookups.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar import config
from bazaar.functions.text import normalize_id, strip
from bazaar.session import materialize
from bazaar.functions.time import strip_timezone
from bazaar.sources.attachments import (CONVERSIONS, FILE_KEY, FRAUD_STEMS, ROUTED_REPORTS_SQL, distinct_rows, file_stem,
                                        routed_reports, routed_rows)
from bazaar.sources.tables import read_table

ACTIVATION = "af_realtime_activation"
CLEAN_COLUMNS = ["device_id", "date", "event_time", "install_time", "media_source", "campaign_id",
                 "country_code", "app_id"]
EVENT_COLUMNS = ["file_name", "row_no", "device_id", "event_time", "install_time", "date", "media_source",
                 "campaign_id", "country_code", "app_id"]
STORE_COLUMNS = ["device_id", "install_time", "blocked_reason", "blocked_sub_reason", "media_source",
                 "received_date"]
#: Report columns behind an activation and their names in the attribution table.
ATTRIBUTION_COLUMNS = {"attributed_touch_type": "touch_type", "campaign": "campaign", "agency": "partner",
                       "af_siteid": "site_id", "af_adset_id": "adset_id", "af_adset": "adset"}
# The ten report columns the clean table does not keep.
UNUSED_COLUMNS = ["af_channel", "af_ad", "af_ad_id", "af_ad_type", "event_source", "region", "os_version",
                  "app_version", "sdk_version", "is_retargeting"]
_FOREVER = dt.date(9999, 12, 31)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
FLAGGED_IDS_SQL = """
SELECT DISTINCT lower(trim(appsflyer_id, ' ' || chr(9) || chr(10) || chr(13))) AS device_id FROM attribution_rows
WHERE regexp_replace(lower(file_name), '(_[0-9]{4}-[0-9]{2}-[0-9]{2})?\\.csv$', '') IN
      ('partner_exports-postattr_fraud_installs', 'partner_exports-realtime_fraud_installs')
  AND appsflyer_id IS NOT NULL AND trim(appsflyer_id, ' ' || chr(9) || chr(10) || chr(13)) <> ''
"""


# Activation rows of the routed conversion files, as a SQL prefix ending in
# the ``ev`` relation (wall-clock times, event date, trimmed columns).
_ACTIVATIONS_SQL = "WITH routes AS (" + ROUTED_REPORTS_SQL + """),
rows AS (SELECT DISTINCT ON (message_id, file_name, row_no) * FROM attribution_rows),
conv AS (SELECT r.* FROM rows r JOIN routes t ON r.message_id = t.message_id AND r.file_name = t.file_name
         WHERE t.stem = 'partner_exports-conversions_30_day_from_install'),
he AS (SELECT message_id, file_name, coalesce(bool_or(regexp_matches(trim(event_time_dt), '^[0-9]{4}-[0-9]{2}-[0-9]{2}')), false) AS has_event FROM conv GROUP BY 1, 2),
a AS (SELECT c.* EXCLUDE (install_time), NULLIF(lower(trim(c.appsflyer_id, ' ' || chr(9) || chr(10) || chr(13))), '') AS device_id, TRY_CAST(CASE WHEN regexp_matches(trim(c.event_time_dt, ' ' || chr(9) || chr(10) || chr(13)), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN replace(regexp_extract(trim(c.event_time_dt, ' ' || chr(9) || chr(10) || chr(13)), '^([0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?)', 1), 'T', ' ') END AS TIMESTAMP) AS event_time,
             TRY_CAST(CASE WHEN regexp_matches(trim(c.install_time_dt, ' ' || chr(9) || chr(10) || chr(13)), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN replace(regexp_extract(trim(c.install_time_dt, ' ' || chr(9) || chr(10) || chr(13)), '^([0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?)', 1), 'T', ' ') END AS TIMESTAMP) AS install_time, he.has_event
      FROM conv c JOIN he USING (message_id, file_name) WHERE lower(trim(c.event_name, ' ' || chr(9) || chr(10) || chr(13))) = 'af_realtime_activation'),
ev AS (SELECT file_name, row_no, device_id, event_time, install_time,
              CASE WHEN has_event THEN CAST(event_time AS DATE) ELSE CAST(install_time AS DATE) END AS date,
              trim(media_source, ' ' || chr(9) || chr(10) || chr(13)) AS media_source, trim(campaign_id, ' ' || chr(9) || chr(10) || chr(13)) AS campaign_id, trim(country_code, ' ' || chr(9) || chr(10) || chr(13)) AS country_code,
              trim(app_id, ' ' || chr(9) || chr(10) || chr(13)) AS app_id
       FROM a WHERE device_id IS NOT NULL)"""

ACTIVATION_EVENTS_SQL = _ACTIVATIONS_SQL + """ SELECT * FROM ev WHERE date IS NOT NULL
"""

CLEAN_KEY_VIOLATIONS_SQL = _ACTIVATIONS_SQL + """ SELECT device_id, date, COUNT(*) AS n FROM ev WHERE date IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1
"""

FRAUD_SHARE_BY_SOURCE_SQL = _ACTIVATIONS_SQL + """,
fl AS (SELECT DISTINCT lower(trim(appsflyer_id, ' ' || chr(9) || chr(10) || chr(13))) AS device_id FROM attribution_rows
       WHERE regexp_replace(lower(file_name), '(_[0-9]{4}-[0-9]{2}-[0-9]{2})?[.]csv$', '') IN
             ('partner_exports-postattr_fraud_installs', 'partner_exports-realtime_fraud_installs')),
d AS (SELECT DISTINCT media_source, device_id FROM ev WHERE date IS NOT NULL)
SELECT media_source, COUNT(*) AS devices, COUNT(fl.device_id) AS flagged,
       CAST(COUNT(fl.device_id) AS DOUBLE) / COUNT(*) AS share
FROM d LEFT JOIN fl USING (device_id) GROUP BY 1
"""


def _nonblank(c: Column) -> Column:
    return F.when(strip(c) != "", c)


# --------------------------------------------------------------------------- inputs

def activation_rows(routed: DataFrame) -> DataFrame:
    """All activation rows of routed conversion files, rejects included.

    ``device_id`` is null for rows without a usable id; ``date`` is the
    event date, or the install date for a file without any readable event
    time.  Keeps ``received_date`` and ``message_id`` for the replay.
    """
    conv = routed.where(F.col("stem") == CONVERSIONS).drop(*UNUSED_COLUMNS) \
        .where(F.lower(strip("event_name")) == ACTIVATION)
    has_event = routed.where(F.col("stem") == CONVERSIONS).groupBy("message_id", "file_name") \
        .agg(F.max(strip_timezone("event_time_dt").isNotNull()).alias("__has_event"))
    rows = conv.join(has_event, ["message_id", "file_name"], "left") \
        .withColumn("device_id", normalize_id("appsflyer_id")) \
        .withColumn("event_time", strip_timezone("event_time_dt")) \
        .withColumn("install_time", strip_timezone("install_time_dt"))
    date = F.when(F.col("__has_event"), F.to_date("event_time")).otherwise(F.to_date("install_time"))
    return rows.withColumn("date", date).select(
        "file_name", "row_no", "device_id", "event_time", "install_time", "date",
        *[strip(c).alias(c) for c in ["media_source", "campaign_id", "country_code", "app_id"]],
        "received_date", "message_id")


def activation_events(routed: DataFrame) -> DataFrame:
    """Activation rows with a device id and an event date."""
    rows = activation_rows(routed)
    return rows.where(F.col("device_id").isNotNull() & F.col("date").isNotNull())


def activation_rejects(routed: DataFrame) -> DataFrame:
    """Activation rows without a device id."""
    return activation_rows(routed).where(F.col("device_id").isNull()) \
        .select("message_id", "file_name", "row_no", F.lit("missing device id").alias("reason"))


def fraud_rows(routed: DataFrame) -> DataFrame:
    """Rows of the routed fraud files in store form (+ ``match_id`` for joins)."""
    fr = routed.where(F.col("stem").isin(*FRAUD_STEMS))
    return fr.select(
        F.lower(strip("appsflyer_id")).alias("device_id"),
        strip_timezone("install_time").alias("install_time"),
        F.coalesce(_nonblank(F.col("blocked_reason")), _nonblank(F.col("fraud_reason"))).alias("blocked_reason"),
        F.coalesce(_nonblank(F.col("blocked_sub_reason")), _nonblank(F.col("fraud_sub_reason")))
        .alias("blocked_sub_reason"),
        "media_source", "received_date",
        normalize_id("appsflyer_id").alias("match_id"))


def flagged_ids(rows: DataFrame) -> DataFrame:
    """Every device id any fraud file names, resent copies included."""
    fr = distinct_rows(rows).where(file_stem("file_name").isin(*FRAUD_STEMS))
    return fr.select(normalize_id("appsflyer_id").alias("device_id")).where(F.col("device_id").isNotNull()).distinct()


# --------------------------------------------------------------------------- replay

def run_calendar(routes: DataFrame) -> DataFrame:
    """Run days (received days with any routed file) with previous / next run.

    One row per run day; the frame is small whatever the data volume.
    """
    days = routes.select(F.col("received_date").alias("run")).distinct()
    w = Window.orderBy("run")
    return days.withColumn("prev_run", F.lag("run").over(w)).withColumn("next_run", F.lead("run").over(w))


def _last_run_on_or_before(calendar: DataFrame) -> DataFrame:
    """Day -> latest run on or before it, for every day from the first run to
    the last (one row per calendar day of the span)."""
    return calendar.select(
        F.explode(F.sequence("run", F.coalesce(F.date_sub("next_run", 1), F.col("run")))).alias("day"),
        F.col("run").alias("covering_run"), F.col("next_run").alias("covering_next"))


def flag_spans(fraud: DataFrame, calendar: DataFrame, retention: int = config.FRAUD_RETENTION_DAYS) -> DataFrame:
    """Per fraud row with an id: the runs [R, E] at which it flags its device.

    R is the run that appended the row (``arrived`` when given, else its
    received day).  The day lookup has one row per calendar day of the run
    span; AQE broadcasts it after checking its runtime size.
    """
    arrived = F.col("arrived") if "arrived" in fraud.columns else F.col("received_date")
    first_run = calendar.select(F.min("run")).scalar()
    last_run = calendar.select(F.max("run")).scalar()
    lookup = _last_run_on_or_before(calendar)
    fr = fraud.where(F.col("match_id").isNotNull()) \
        .withColumn("x", F.to_date(F.col("install_time") + F.expr(f"INTERVAL {retention} DAYS"))) \
        .withColumn("first_run", first_run).withColumn("last_run", last_run) \
        .withColumn("x_in", F.least("x", "last_run")) \
        .join(lookup, F.col("x_in") == F.col("day"), "left")
    # Beyond the last run a flag stays in the store for good.
    reach = F.when(F.col("install_time").isNull(), F.col("last_run")) \
        .when(F.col("x") < F.col("first_run"), arrived) \
        .when(F.col("covering_next").isNull(), F.col("last_run")) \
        .otherwise(F.col("covering_next"))
    return fr.select(F.col("match_id").alias("device_id"), arrived.alias("flag_from"),
                     F.greatest(arrived, reach).alias("flag_to"))


def _device_flag_runs(spans: DataFrame) -> DataFrame:
    return spans.groupBy("device_id", "flag_from").agg(F.max("flag_to").alias("flag_to"))


def loaded_rows(events: DataFrame, spans: DataFrame) -> DataFrame:
    """Activation rows that an upsert actually writes (device not flagged on
    their run day)."""
    flags = _device_flag_runs(spans).select("device_id", F.col("flag_from").alias("t"), "flag_to",
                                            F.lit(0).alias("kind"))
    loads = events.select("device_id", F.col("received_date").alias("t")).distinct() \
        .select("device_id", "t", F.lit(None).cast("date").alias("flag_to"), F.lit(1).alias("kind"))
    w = Window.partitionBy("device_id").orderBy("t").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    status = flags.unionByName(loads).withColumn("reach", F.max("flag_to").over(w)) \
        .where(F.col("kind") == 1) \
        .select("device_id", F.col("t").alias("received_date"),
                F.coalesce(F.col("reach") >= F.col("t"), F.lit(False)).alias("flagged"))
    return events.join(status, ["device_id", "received_date"]).where(~F.col("flagged")).drop("flagged")


def _key_history(loaded: DataFrame, values: Sequence[str] = CLEAN_COLUMNS[2:]) -> DataFrame:
    """Per (device, date): last upsert's values, first and last load day."""
    order = F.struct("received_date", "row_no")
    return loaded.groupBy("device_id", "date").agg(
        F.max(F.struct(order.alias("o"), *[F.col(c) for c in values])).alias("last"),
        F.min("received_date").alias("loaded_on"),
        F.max("received_date").alias("last_load"))


def _device_reach(spans: DataFrame) -> DataFrame:
    return spans.groupBy("device_id").agg(F.max("flag_to").alias("reach"))


def clean_conversions(events: DataFrame, fraud: DataFrame, routes: DataFrame,
                      retention: int = config.FRAUD_RETENTION_DAYS,
                      values: Sequence[str] = CLEAN_COLUMNS[2:]) -> DataFrame:
    """The clean table after the last daily load: ``device_id``, ``date`` and the
    ``values`` of the last event written for them."""
    spans = flag_spans(fraud, run_calendar(routes), retention)
    hist = _key_history(loaded_rows(events, spans), values).join(_device_reach(spans), "device_id", "left")
    alive = hist.where(F.col("reach").isNull() | (F.col("reach") <= F.col("last_load")))
    return alive.select("device_id", "date", *[F.col(f"last.{c}").alias(c) for c in values])


def clean_conversion_attribution(rows: DataFrame, events: DataFrame, fraud: DataFrame, routes: DataFrame,
                                 retention: int = config.FRAUD_RETENTION_DAYS) -> DataFrame:
    """Touch, campaign, partner, site and ad set behind each row of the clean table.

    The replay carries only where a row stands (message, file, row number); the wide
    columns are read for the rows that are left.  Nothing is filled in from earlier
    rows of a device.  Text is trimmed, blank text stays ``''``.
    """
    place = [*FILE_KEY, "row_no"]
    narrow = events.select("device_id", "date", "received_date", *place)
    sources = clean_conversions(narrow, fraud, routes, retention, place)
    wide = rows.select(*place, strip_timezone("attributed_touch_time").alias("touch_time"),
                       *[strip(c).alias(name) for c, name in ATTRIBUTION_COLUMNS.items()])
    # Copies of a row are one row; only those of the clean table are compared.
    return distinct_rows(wide.join(sources, place)).drop(*place).select("device_id", "date", "touch_time", *ATTRIBUTION_COLUMNS.values())


def late_flag_removals(events: DataFrame, fraud: DataFrame, routes: DataFrame,
                       retention: int = config.FRAUD_RETENTION_DAYS) -> DataFrame:
    """Rows loaded as clean and removed later by a fraud flag."""
    calendar = run_calendar(routes)
    spans = flag_spans(fraud, calendar, retention)
    hist = _key_history(loaded_rows(events, spans)).join(_device_reach(spans), "device_id", "left")
    gone = hist.where(F.col("reach") > F.col("last_load")) \
        .join(calendar.select(F.col("run").alias("last_load"), F.col("next_run").alias("after")),
              "last_load", "left")
    runs = _device_flag_runs(spans)
    removal = gone.join(runs, "device_id").where(F.col("flag_to") > F.col("last_load")) \
        .groupBy("device_id", "date", "loaded_on") \
        .agg(F.min(F.greatest("flag_from", "after")).alias("removed_on"))
    return removal.select("device_id", "date", "loaded_on", "removed_on")


def fraud_store(fraud: DataFrame, routes: DataFrame, retention: int = config.FRAUD_RETENTION_DAYS) -> DataFrame:
    """Store rows left after the last run's expiry, repeats included."""
    last = routes.select(F.max("received_date")).scalar()
    cutoff = last.cast("timestamp_ntz") - F.expr(f"INTERVAL {retention} DAYS")
    kept = fraud.where(F.col("install_time").isNull() | (F.col("install_time") >= cutoff))
    return kept.select(*STORE_COLUMNS)


def continue_loads(events: DataFrame, fraud: DataFrame, routes: DataFrame, prior_clean: DataFrame | None = None,
                   prior_store: DataFrame | None = None, prior_day: dt.date | None = None,
                   retention: int = config.FRAUD_RETENTION_DAYS) -> tuple[DataFrame, DataFrame]:
    """(clean table, store with match ids) after the daily loads of ``routes``'
    days, starting from the state left by the load of ``prior_day``.

    The prior state enters the same closed form as one more run: its clean
    rows as loads of ``prior_day`` (overridden by any later load) and its
    store rows as flags appended on ``prior_day``.
    """
    ev = events.select("device_id", "date", "received_date", "row_no", *CLEAN_COLUMNS[2:])
    fr = fraud.select(*STORE_STATE_COLUMNS).withColumn("arrived", F.col("received_date"))
    days = routes.select("received_date")
    if prior_day is not None:
        day = F.lit(prior_day).cast("date")
        days = days.unionByName(days.sparkSession.range(1).select(day.alias("received_date")))
        ev = ev.unionByName(prior_clean.select("device_id", "date", day.alias("received_date"),
                                               F.lit(-1).cast("bigint").alias("row_no"), *CLEAN_COLUMNS[2:]))
        fr = fr.unionByName(prior_store.select(*STORE_STATE_COLUMNS).withColumn("arrived", day))
    calendar = run_calendar(days)
    spans = flag_spans(fr, calendar, retention)
    hist = _key_history(loaded_rows(ev, spans)).join(_device_reach(spans), "device_id", "left")
    alive = hist.where(F.col("reach").isNull() | (F.col("reach") <= F.col("last_load")))
    clean = alive.select("device_id", "date", *[F.col(f"last.{c}").alias(c) for c in CLEAN_COLUMNS[2:]])
    cutoff = calendar.select(F.max("run")).scalar().cast("timestamp_ntz") - F.expr(f"INTERVAL {retention} DAYS")
    store = fr.where(F.col("install_time").isNull() | (F.col("install_time") >= cutoff)).select(*STORE_STATE_COLUMNS)
    return clean, store


# --------------------------------------------------------------------------- reports

def clean_activations_daily(clean: DataFrame) -> DataFrame:
    return clean.groupBy("date", "media_source").agg(F.count(F.lit(1)).alias("activations"),
                                                     F.countDistinct("device_id").alias("devices"))


def clean_key_violations(events: DataFrame) -> DataFrame:
    return events.groupBy("device_id", "date").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def fraud_share_by_source(events: DataFrame, flagged: DataFrame) -> DataFrame:
    dev = events.select("media_source", "device_id").distinct()
    marked = dev.join(flagged.withColumn("__flag", F.lit(1)), "device_id", "left")
    agg = marked.groupBy("media_source").agg(F.count(F.lit(1)).alias("devices"),
                                             F.count("__flag").alias("flagged"))
    return agg.withColumn("share", F.col("flagged").cast("double") / F.col("devices").cast("double"))


def approx_daily_devices(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day and media source."""
    return events.groupBy("date", "media_source").agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices"))


# --------------------------------------------------------------------------- jobs

class _Inputs:
    """Routing, activation and fraud rows of one job run.

    The routes (one row per received day and report type) feed the run
    calendar, its bounds and the routed rows, and deriving them means a
    shuffle of all attachment rows; they are computed once and checkpointed
    to the shared folder.  Events and fraud rows are a scan plus a join against
    them, which AQE broadcasts once it has measured them.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.rows = read_table(spark, base, "attribution_rows")
        self.routes = materialize(routed_reports(self.rows))
        self.routed = routed_rows(self.rows, self.routes)
        self.events = activation_events(self.routed)
        self.fraud = fraud_rows(self.routed)


def routed_reports_job(spark: SparkSession, base: str) -> DataFrame:
    return routed_reports(read_table(spark, base, "attribution_rows"))


def activation_events_job(spark: SparkSession, base: str) -> DataFrame:
    return _Inputs(spark, base).events.select(*EVENT_COLUMNS)


def flagged_ids_job(spark: SparkSession, base: str) -> DataFrame:
    return flagged_ids(read_table(spark, base, "attribution_rows"))


def clean_conversions_job(spark: SparkSession, base: str) -> DataFrame:
    i = _Inputs(spark, base)
    return clean_conversions(i.events, i.fraud, i.routes)


def fraud_store_job(spark: SparkSession, base: str) -> DataFrame:
    i = _Inputs(spark, base)
    return fraud_store(i.fraud, i.routes)


def late_flag_removals_job(spark: SparkSession, base: str) -> DataFrame:
    i = _Inputs(spark, base)
    return late_flag_removals(i.events, i.fraud, i.routes)


def clean_conversion_attribution_job(spark: SparkSession, base: str) -> DataFrame:
    i = _Inputs(spark, base)
    return clean_conversion_attribution(i.rows, i.events, i.fraud, i.routes)


def clean_activations_daily_job(spark: SparkSession, base: str) -> DataFrame:
    return clean_activations_daily(clean_conversions_job(spark, base))


def clean_key_violations_job(spark: SparkSession, base: str) -> DataFrame:
    return clean_key_violations(_Inputs(spark, base).events)


def fraud_share_by_source_job(spark: SparkSession, base: str) -> DataFrame:
    i = _Inputs(spark, base)
    return fraud_share_by_source(i.events, flagged_ids(i.rows))


def approx_daily_devices_job(spark: SparkSession, base: str) -> DataFrame:
    return approx_daily_devices(_Inputs(spark, base).events)


# --------------------------------------------------------------------------- one daily load

STORE_STATE_COLUMNS = STORE_COLUMNS + ["match_id"]
CLEAN_DDL = ("device_id string, date date, event_time timestamp_ntz, install_time timestamp_ntz, "
             "media_source string, campaign_id string, country_code string, app_id string")
STORE_STATE_DDL = ("device_id string, install_time timestamp_ntz, blocked_reason string, blocked_sub_reason string, "
                   "media_source string, received_date date, match_id string")


def daily_load(clean: DataFrame, store: DataFrame, day_rows: DataFrame, day: dt.date,
               retention: int = config.FRAUD_RETENTION_DAYS) -> tuple[DataFrame, DataFrame]:
    """Apply one received day to (clean table, fraud store), step by step.

    ``day_rows`` are the attribution rows received on ``day``; ``store`` has
    ``STORE_STATE_COLUMNS``.  This is the incremental form of
    ``clean_conversions`` / ``fraud_store`` used by the streaming job.
    """
    from bazaar.operators.maintenance import upsert

    routes = routed_reports(day_rows)
    routed = routed_rows(day_rows, routes)
    events = activation_events(routed)
    fraud = fraud_rows(routed)
    flagged = store.select("match_id").unionByName(fraud.select("match_id")) \
        .where(F.col("match_id").isNotNull()).distinct().withColumnRenamed("match_id", "device_id")
    batch = events.join(flagged, "device_id", "left_anti")
    batch = batch.groupBy("device_id", "date").agg(
        F.max(F.struct("row_no", *CLEAN_COLUMNS[2:])).alias("r")) \
        .select("device_id", "date", *[F.col(f"r.{c}").alias(c) for c in CLEAN_COLUMNS[2:]])
    merged = upsert(clean.select(*CLEAN_COLUMNS), batch, ["device_id", "date"])
    purged = merged.join(flagged, "device_id", "left_anti")
    cutoff = F.lit(day).cast("timestamp_ntz") - F.expr(f"INTERVAL {retention} DAYS")
    new_store = store.select(*STORE_STATE_COLUMNS).unionByName(fraud.select(*STORE_STATE_COLUMNS)) \
        .where(F.col("install_time").isNull() | (F.col("install_time") >= cutoff))
    still = new_store.select(F.col("match_id").alias("device_id")).where(F.col("device_id").isNotNull()).distinct()
    return purged.join(still, "device_id", "left_anti"), new_store


def activation_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return activation_rejects(_Inputs(spark, base).routed)


def publish_clean_conversions(spark: SparkSession, base: str, out_dir: str) -> None:
    """Write the clean table, the fraud store and the rejected activation rows
    of the replayed loads to new folders under ``out_dir``."""
    from bazaar.sources.files import write_table

    i = _Inputs(spark, base)
    write_table(clean_conversions(i.events, i.fraud, i.routes), f"{out_dir}/clean_conversions")
    write_table(fraud_store(i.fraud, i.routes), f"{out_dir}/fraud_store")
    write_table(activation_rejects(i.routed), f"{out_dir}/activation_rejects")
