"""Advertising: TikTok spend table, Amazon advertised-product table, spend per day.

Both stored tables are defined as the result of replaying every landed
report into an initially empty table.  Instead of looping over reports, the
replay is computed in closed form: a stored row survives exactly when no
later report's delete reaches it, which is a per-key "latest report"
aggregate joined back to the rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar import config
from bazaar.functions.text import is_blank
from bazaar.operators.maintenance import assign_ids, replace_in_window
from bazaar.operators.sequencing import run_offsets
from bazaar.sources import api_pages as ap
from bazaar.session import materialize
from bazaar.sources.tables import read_table

TIKTOK_KEY = ["campaign_id", "ad_type", "stat_day"]
TIKTOK_COLUMNS = ["id", "advertiser_id", "campaign_id", "campaign_name", "ad_type", "stat_day",
                  "impressions", "clicks", "spend", "conversion", "result", "currency", "source"]
TIKTOK_COLUMNS_DDL = ("id bigint, advertiser_id string, campaign_id string, campaign_name string, ad_type string, "
                      "stat_day date, impressions double, clicks double, spend double, conversion double, "
                      "result double, currency string, source string")
TIKTOK_ID_ORDER = ["stat_day", "campaign_id", "ad_type"]
RESULT_METRICS = ["cost_per_conversion", "conversion_rate", "cost_per_result", "result_rate", "video_views_p100"]
AMAZON_COLUMNS = ["date", "asin", "advertised_sku", "campaign_id", "campaign_name", "impressions", "clicks",
                  "spend", "purchases30d", "sales30d", "cost_per_click", "source"]
AMAZON_MEASURES = ["impressions", "clicks", "spend", "purchases30d", "sales30d"]


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.  The
# reload is stated directly: a record survives unless a later report carries
# both its asin and its date.
AMAZON_ADS_RELOAD_SQL = "WITH rec AS (" + ap.AMAZON_REPORT_RECORDS_SQL + """),
ra AS (SELECT DISTINCT fetched_at, page_id, asin FROM rec WHERE asin IS NOT NULL AND trim(asin) <> ''),
rd AS (SELECT DISTINCT fetched_at, page_id, date FROM rec WHERE date IS NOT NULL),
later AS (SELECT r.page_id, r.pos FROM rec r
          WHERE EXISTS (SELECT 1 FROM ra JOIN rd ON ra.fetched_at = rd.fetched_at AND ra.page_id = rd.page_id
                        WHERE ra.asin = r.asin AND rd.date = r.date
                          AND (ra.fetched_at > r.fetched_at OR (ra.fetched_at = r.fetched_at AND ra.page_id > r.page_id))))
SELECT date, asin, advertised_sku, campaign_id, campaign_name, impressions, clicks, spend, purchases30d, sales30d,
       cost_per_click, 'Amazon' AS source
FROM rec WHERE (page_id, pos) NOT IN (SELECT (page_id, pos) FROM later)
"""

AMAZON_ASIN_PERFORMANCE_SQL = "WITH t AS (" + AMAZON_ADS_RELOAD_SQL + """)
SELECT asin, COUNT(DISTINCT date) AS days, SUM(impressions) AS impressions, SUM(clicks) AS clicks, SUM(spend) AS spend,
       SUM(purchases30d) AS purchases30d, SUM(sales30d) AS sales30d FROM t GROUP BY 1
"""

AMAZON_RESTATED_ROWS_SQL = "WITH rec AS (" + ap.AMAZON_REPORT_RECORDS_SQL + """),
o AS (SELECT *, row_number() OVER (PARTITION BY date, asin ORDER BY fetched_at, page_id, pos) AS f,
             row_number() OVER (PARTITION BY date, asin ORDER BY fetched_at DESC, page_id DESC, pos DESC) AS l,
             COUNT(DISTINCT page_id) OVER (PARTITION BY date, asin) AS deliveries FROM rec),
a AS (SELECT * FROM o WHERE f = 1), b AS (SELECT * FROM o WHERE l = 1)
SELECT a.date, a.asin, a.deliveries, a.spend AS first_spend, b.spend AS last_spend
FROM a JOIN b ON a.date IS NOT DISTINCT FROM b.date AND a.asin IS NOT DISTINCT FROM b.asin
WHERE a.deliveries > 1 AND (a.impressions IS DISTINCT FROM b.impressions OR a.clicks IS DISTINCT FROM b.clicks
  OR a.spend IS DISTINCT FROM b.spend OR a.purchases30d IS DISTINCT FROM b.purchases30d OR a.sales30d IS DISTINCT FROM b.sales30d)
"""


# --------------------------------------------------------------------------- TikTok

def tiktok_run_batches(records: DataFrame, days: int = config.TIKTOK_WINDOW_DAYS) -> DataFrame:
    """Records each run keeps: stat_day within the run day and the ``days - 1`` before."""
    return records.where((F.col("stat_day") >= F.date_sub("run_day", days - 1))
                         & (F.col("stat_day") <= F.col("run_day")))


def _rank_within_run(rows: DataFrame) -> DataFrame:
    """1-based rank of each record inside its run, ordered by stat_day,
    campaign_id, ad_type (then page and position).

    A run is never ranked whole in one task: records are ranked inside each
    (run, day, campaign) bucket, and two running totals of bucket sizes - per
    campaign within a day, per day within a run - shift those ranks.
    """
    day_key, camp_key = ["run", "stat_day"], ["run", "stat_day", "campaign_id"]
    inner = rows.withColumn("__r", F.row_number().over(
        Window.partitionBy(*camp_key).orderBy("ad_type", "page", "pos")))
    camps = rows.groupBy(*camp_key).agg(F.count(F.lit(1)).alias("__n"))
    camps = camps.withColumn("__camp_off", F.coalesce(F.sum("__n").over(
        Window.partitionBy(*day_key).orderBy(F.col("campaign_id").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    days = rows.groupBy(*day_key).agg(F.count(F.lit(1)).alias("__d"))
    days = days.withColumn("__day_off", F.coalesce(F.sum("__d").over(
        Window.partitionBy("run").orderBy(F.col("stat_day").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    c = camps.select(*[F.col(k).alias(f"__c_{k}") for k in camp_key], "__camp_off")
    d = days.select(*[F.col(k).alias(f"__d_{k}") for k in day_key], "__day_off")
    on_camp = F.lit(True)
    for k in camp_key:
        on_camp = on_camp & F.col(k).eqNullSafe(F.col(f"__c_{k}"))
    on_day = F.lit(True)
    for k in day_key:
        on_day = on_day & F.col(k).eqNullSafe(F.col(f"__d_{k}"))
    joined = inner.join(c, on_camp).join(d, on_day)
    rank = (F.col("__day_off") + F.col("__camp_off") + F.col("__r")).cast("bigint")
    return joined.withColumn("rank", rank).select(*rows.columns, "rank")


def tiktok_spend(records: DataFrame, names: DataFrame, days: int = config.TIKTOK_WINDOW_DAYS,
                 prior: DataFrame | None = None) -> DataFrame:
    """The stored TikTok table after replaying every run in (run_day, account) order.

    ``records`` come from ``tiktok_report_records(..., keep_position=True)``.
    With ``prior`` (a stored table), the runs continue from it: its rows act
    as an earlier run whose ranks are their ids.
    """
    payload = ["advertiser_id", "campaign_id", "ad_type", "stat_day", "impressions", "clicks", "spend",
               "conversion", "result", "currency"]
    batch = tiktok_run_batches(records, days)
    # One row per run (days x advertisers): numbering it needs no partitioning.
    runs = batch.select("run_day", "advertiser_id").distinct() \
        .withColumn("run", F.row_number().over(Window.orderBy("run_day", "advertiser_id")).cast("bigint"))
    rows = batch.join(runs, ["run_day", "advertiser_id"])
    ranked = _rank_within_run(rows).select("run", "rank", *payload)
    if prior is not None:
        ranked = ranked.unionByName(prior.select(F.lit(0).cast("bigint").alias("run"),
                                                 F.col("id").alias("rank"), *payload))
    # The run that deletes a row: the next run whose batch has the same key.
    key_runs = ranked.select(*TIKTOK_KEY, "run").distinct()
    nxt = key_runs.withColumn("death", F.lead("run").over(Window.partitionBy(*TIKTOK_KEY).orderBy("run")))
    # A key with a null part matches nothing, so its rows are never replaced.
    ranked = ranked.join(nxt, TIKTOK_KEY + ["run"], "left")
    summary = ranked.groupBy("run", "death").agg(F.max("rank").alias("max_rank"))
    offsets = run_offsets(summary)
    survivors = ranked.where(F.col("death").isNull()).join(offsets, "run")
    out = survivors.withColumn("id", (F.col("offset") + F.col("rank")).cast("bigint")) \
        .join(names.select("campaign_id", "campaign_name"), "campaign_id", "left") \
        .withColumn("source", F.lit("TikTok"))
    return out.select(*TIKTOK_COLUMNS)


def tiktok_latest_rows(records: DataFrame, days: int = config.TIKTOK_WINDOW_DAYS) -> DataFrame:
    """The records that ``tiktok_spend`` keeps, without ids: those of the last run of
    each key.  A key with a null part is never replaced."""
    batch = tiktok_run_batches(records, days).where(F.col("advertiser_id").isNotNull()) \
        .withColumn("run", F.struct("run_day", "advertiser_id"))
    # A key has few rows in each run, and only the runs of two weeks cover its day.
    keyed = batch.withColumn("last_run", F.max("run").over(Window.partitionBy(*TIKTOK_KEY)))
    incomplete = F.col("campaign_id").isNull() | F.col("ad_type").isNull()
    return keyed.where(incomplete | (F.col("run") == F.col("last_run"))).drop("run", "last_run")


def tiktok_result_metrics(pages: DataFrame) -> DataFrame:
    """Unit costs, rates and completed video views of each row of the stored table.

    They come from the report record that the row was appended from.  Values that
    aren't plain numbers are null, whatever an earlier report had.
    """
    latest = tiktok_latest_rows(ap.tiktok_report_records(pages, metrics=RESULT_METRICS))
    return latest.select(*TIKTOK_KEY, *RESULT_METRICS)


def tiktok_merge_run(target: DataFrame, batch: DataFrame, run_day: dt.date, names: DataFrame,
                     days: int = config.TIKTOK_WINDOW_DAYS) -> DataFrame:
    """Apply one run to the stored table (the incremental form of ``tiktok_spend``).

    ``batch`` holds the run's records.  An empty window batch changes nothing.
    """
    lo = run_day - dt.timedelta(days=days - 1)
    recent = batch.where((F.col("stat_day") >= F.lit(lo)) & (F.col("stat_day") <= F.lit(run_day)))
    if recent.isEmpty():
        return target
    rows = recent.join(names.select("campaign_id", "campaign_name"), "campaign_id", "left") \
        .withColumn("source", F.lit("TikTok")).withColumn("id", F.lit(None).cast("bigint"))
    merged = replace_in_window(target, rows.select(*TIKTOK_COLUMNS), TIKTOK_KEY, "stat_day", run_day, days)
    kept = merged.where(F.col("id").isNotNull())
    order = TIKTOK_ID_ORDER + (["page", "pos"] if "page" in recent.columns else [])
    fresh = rows.select(*[c for c in rows.columns if c != "id"])
    numbered = assign_ids(kept, fresh, order)
    return kept.unionByName(numbered.select(*TIKTOK_COLUMNS))


# --------------------------------------------------------------------------- Amazon

def amazon_ads_reload(records: DataFrame) -> DataFrame:
    """The stored Amazon table after replaying every report in fetch order.

    A report deletes stored rows whose asin is among its non-blank asins and
    whose date is among its dates (each combination), then appends its rows.
    A row therefore survives iff no later report has both its asin and its
    date.  The asins and dates of one report are combined, which is about one
    row per asin for daily reports, and the latest report of each pair is kept.
    """
    order = F.struct("fetched_at", "page_id")
    rec = records.withColumn("report", order)
    asins = rec.where(~is_blank("asin")).select("report", "asin").distinct()
    dates = rec.where(F.col("date").isNotNull()).select("report", "date").distinct()
    last_cover = asins.join(dates, "report").groupBy("asin", "date").agg(F.max("report").alias("last_report"))
    marked = rec.join(last_cover, ["asin", "date"], "left")
    survive = F.col("last_report").isNull() | (F.col("report") == F.col("last_report"))
    return marked.where(survive).withColumn("source", F.lit("Amazon")).select(*AMAZON_COLUMNS)


def amazon_restated_rows(records: DataFrame) -> DataFrame:
    """(date, asin) delivered more than once whose numbers changed."""
    order = F.struct("fetched_at", "page_id", "pos")
    vals = F.struct(*[F.col(c) for c in AMAZON_MEASURES])
    agg = records.groupBy("date", "asin").agg(
        F.countDistinct("page_id").alias("deliveries"),
        F.min(F.struct(order.alias("o"), vals.alias("v"))).alias("first"),
        F.max(F.struct(order.alias("o"), vals.alias("v"))).alias("last"))
    changed = F.lit(False)
    for c in AMAZON_MEASURES:
        changed = changed | ~F.col(f"first.v.{c}").eqNullSafe(F.col(f"last.v.{c}"))
    return agg.where((F.col("deliveries") > 1) & changed).select(
        "date", "asin", "deliveries", F.col("first.v.spend").alias("first_spend"),
        F.col("last.v.spend").alias("last_spend"))


def amazon_asin_performance(table: DataFrame) -> DataFrame:
    return table.groupBy("asin").agg(
        F.countDistinct("date").alias("days"),
        *[F.sum(c).alias(c) for c in AMAZON_MEASURES])


# --------------------------------------------------------------------------- all platforms

NO_PRODUCT = "Не определен"


def product_ad_returns(shopping: DataFrame, dictionary: DataFrame, amazon: DataFrame) -> DataFrame:
    """Advertising cost and sales per product over Google Shopping and Amazon.

    Google items find their asin in the product dictionary; what has none is kept
    under ``NO_PRODUCT``, so totals equal those of both tables.
    """
    asin = F.when(is_blank("asin"), F.lit(NO_PRODUCT)).otherwise(F.col("asin")).alias("asin")
    items = shopping.groupBy("item_id").agg(F.sum("cost").alias("google_cost"), F.sum("conversions_value").alias("google_value"))
    google = items.join(dictionary.select(F.col("id").alias("item_id"), "asin"), "item_id", "left") \
        .select(asin, F.lit(1).alias("items"), "google_cost", "google_value")
    other = amazon.select(asin, F.col("spend").alias("amazon_spend"), F.col("sales30d").alias("amazon_sales"))
    totals = google.unionByName(other, allowMissingColumns=True).groupBy("asin").agg(
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ["google_cost", "google_value", "amazon_spend", "amazon_sales"]])
    return totals.withColumn("return_ratio", F.try_divide(
        F.col("google_value") + F.col("amazon_sales"), F.col("google_cost") + F.col("amazon_spend")))


def ad_spend_daily(tiktok: DataFrame, amazon: DataFrame, search: DataFrame, shopping: DataFrame,
                   facebook: DataFrame) -> DataFrame:
    """Spend per platform and day, as reported (no currency conversion)."""
    parts = [
        tiktok.select(F.lit("TikTok").alias("platform"), F.col("stat_day").alias("day"), F.col("spend")),
        amazon.select(F.lit("Amazon").alias("platform"), F.col("date").alias("day"), F.col("spend")),
        search.select(F.lit("Google Search").alias("platform"), F.col("date").alias("day"),
                      F.col("cost").alias("spend")),
        shopping.select(F.lit("Google Shopping").alias("platform"), F.col("date").alias("day"),
                        F.col("cost").alias("spend")),
        facebook.select(F.lit("Facebook").alias("platform"), F.col("day"), F.col("amount_spent").alias("spend")),
    ]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("platform", "day").agg(F.sum("spend").cast("double").alias("spend"))


# --------------------------------------------------------------------------- jobs

def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "api_pages")


def tiktok_report_records_job(spark: SparkSession, base: str) -> DataFrame:
    return ap.tiktok_report_records(_pages(spark, base))


def tiktok_metric_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return ap.tiktok_metric_rejects(_pages(spark, base))


def tiktok_campaign_names_job(spark: SparkSession, base: str) -> DataFrame:
    return ap.tiktok_campaign_names(_pages(spark, base))


def tiktok_result_metrics_job(spark: SparkSession, base: str) -> DataFrame:
    return tiktok_result_metrics(_pages(spark, base))


def tiktok_spend_job(spark: SparkSession, base: str) -> DataFrame:
    pages = _pages(spark, base)
    # The parsed records feed the run numbering, the deleting-run lookup and
    # the ranks: parse the JSON pages once and checkpoint the records.
    records = materialize(ap.tiktok_report_records(pages, keep_position=True))
    return tiktok_spend(records, ap.tiktok_campaign_names(pages))


def amazon_report_records_job(spark: SparkSession, base: str) -> DataFrame:
    return ap.amazon_report_records(_pages(spark, base))


def amazon_ads_reload_job(spark: SparkSession, base: str) -> DataFrame:
    return amazon_ads_reload(ap.amazon_report_records(_pages(spark, base)))


def amazon_restated_rows_job(spark: SparkSession, base: str) -> DataFrame:
    return amazon_restated_rows(ap.amazon_report_records(_pages(spark, base)))


def amazon_asin_performance_job(spark: SparkSession, base: str) -> DataFrame:
    return amazon_asin_performance(amazon_ads_reload_job(spark, base))


def api_failures_job(spark: SparkSession, base: str) -> DataFrame:
    return ap.api_failures(_pages(spark, base))


def advertiser_id_list_job(spark: SparkSession, base: str) -> DataFrame:
    """Advertiser ids of the landed TikTok pages, turned from a text list into rows.

    The accounts of each request day are gathered into the text list the
    scheduler passes around (``"['id1', 'id2']"``) and parsed back, one row
    per (request_day, advertiser_id).
    """
    pages = ap.pages_of(_pages(spark, base), ap.TIKTOK, ap.TIKTOK_REPORT)
    lists = pages.where(F.col("account").isNotNull()).groupBy("request_day").agg(
        F.concat(F.lit("["), F.array_join(F.transform(F.array_sort(F.collect_set("account")),
                                                      lambda a: F.concat(F.lit("'"), a, F.lit("'"))), ", "),
                 F.lit("]")).alias("id_list"))
    return lists.select("request_day", "id_list", F.explode(ap.parse_id_list("id_list")).alias("advertiser_id"))


def ad_spend_daily_job(spark: SparkSession, base: str) -> DataFrame:
    from bazaar.plans import marketing

    sheets = read_table(spark, base, "sheet_rows")
    tiktok = tiktok_latest_rows(ap.tiktok_report_records(_pages(spark, base), keep_position=True))
    return ad_spend_daily(tiktok, amazon_ads_reload_job(spark, base),
                          marketing.google_search_table(sheets)[0], marketing.google_shopping_table(sheets)[0],
                          marketing.facebook_table(sheets)[0])


def amazon_report_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return ap.amazon_report_rejects(_pages(spark, base))


def product_ad_returns_job(spark: SparkSession, base: str) -> DataFrame:
    from bazaar.plans import marketing

    return product_ad_returns(marketing.google_shopping_table_job(spark, base), marketing.product_dictionary_job(spark, base),
                              amazon_ads_reload_job(spark, base))
