"""Landed API responses (one row per page) turned into records.

Each function takes the ``api_pages`` DataFrame (page_id, source, endpoint,
account, request_day, page, fetched_at, http_status, body) and parses the
bodies with ``from_json`` against a declared schema: parsing runs in the JVM,
a page is one row, and every record of a page is produced by ``explode``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.json import is_json_array, is_json_object
from bazaar.functions.numbers import is_plain_unsigned, plain_unsigned_double
from bazaar.functions.time import parse_day, strip_timezone
from bazaar.operators.dedup import last_per_key

TIKTOK = "tiktok"
TIKTOK_REPORT = "report/integrated/get"
TIKTOK_CAMPAIGNS = "campaign/get"
AMAZON = "amazon"
AMAZON_REPORT = "reports/spAdvertisedProduct"
OZON = "ozon"
OZON_RATING = "product/rating-by-sku"
WB = "wb"
WB_FEEDBACKS = "feedbacks"

# TikTok metrics read as numbers; other metric keys stay in the raw map.
TIKTOK_METRICS = ("impressions", "clicks", "spend", "conversion", "result")
# Keys of the metrics object that are not metrics.
TIKTOK_NON_METRICS = ("currency", "campaign_id")

_TIKTOK_REPORT_SCHEMA = (
    "struct<code:bigint, message:string, data:struct<page_info:struct<page:int,total_page:int>,"
    "list:array<struct<dimensions:map<string,string>, metrics:map<string,string>>>>>"
)
_TIKTOK_CAMPAIGN_SCHEMA = (
    "struct<code:bigint, data:struct<list:array<struct<campaign_id:string, campaign_name:string>>>>"
)
_AMAZON_RECORD = (
    "struct<campaignId:bigint, campaignName:string, advertisedSku:string, advertisedAsin:string,"
    "date:string, impressions:bigint, clicks:bigint, spend:double, purchases30d:bigint,"
    "sales30d:double, costPerClick:double>"
)
_OZON_RATING_SCHEMA = (
    "struct<products:array<struct<sku:bigint, rating:double, groups:array<struct<key:string,"
    "name:string, rating:double, conditions:array<struct<key:string, description:string,"
    "fulfilled:boolean>>>>>>>"
)
_WB_FEEDBACK_SCHEMA = (
    "struct<data:struct<feedbacks:array<struct<id:string, nmId:bigint, productValuation:int,"
    "createdDate:string, text:string>>>>"
)


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
API_FAILURES_SQL = """
SELECT source, endpoint, CAST(fetched_at AS DATE) AS fetch_date,
  SUM(CASE WHEN http_status <> 200 OR body IS NULL OR NOT COALESCE(json_valid(body), false)
            OR (source = 'tiktok' AND COALESCE(TRY_CAST(json_extract(body, '$.code') AS BIGINT) <> 0, true)) THEN 1 ELSE 0 END) AS failed,
  COUNT(*) AS pages
FROM api_pages GROUP BY 1, 2, 3 HAVING failed > 0
"""


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
AMAZON_REPORT_RECORDS_SQL = """
WITH p AS (SELECT page_id, account, fetched_at, body FROM api_pages
           WHERE source = 'amazon' AND endpoint = 'reports/spAdvertisedProduct' AND json_valid(body) AND json_type(body) = 'ARRAY'),
u AS (SELECT page_id, account, fetched_at, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS i, body FROM p),
e AS (SELECT page_id, CAST(i AS INTEGER) AS pos, account AS profile, fetched_at, json_extract(body, '$[' || i || ']') AS r FROM u)
SELECT page_id, pos, profile, fetched_at, CAST(json_extract(r, '$.campaignId') AS BIGINT) AS campaign_id,
  json_extract_string(r, '$.campaignName') AS campaign_name, json_extract_string(r, '$.advertisedSku') AS advertised_sku,
  json_extract_string(r, '$.advertisedAsin') AS asin, CAST(json_extract_string(r, '$.date') AS DATE) AS date,
  CAST(json_extract(r, '$.impressions') AS BIGINT) AS impressions, CAST(json_extract(r, '$.clicks') AS BIGINT) AS clicks,
  CAST(json_extract(r, '$.spend') AS DOUBLE) AS spend, CAST(json_extract(r, '$.purchases30d') AS BIGINT) AS purchases30d,
  CAST(json_extract(r, '$.sales30d') AS DOUBLE) AS sales30d, CAST(json_extract(r, '$.costPerClick') AS DOUBLE) AS cost_per_click
FROM e
"""


TIKTOK_REPORT_RECORDS_SQL = """
WITH rep AS (
  SELECT *, json_valid(body) AND json_type(body) = 'OBJECT' AS readable FROM api_pages
  WHERE source = 'tiktok' AND endpoint = 'report/integrated/get'),
st AS (SELECT *, NOT (http_status = 200 AND readable AND COALESCE(TRY_CAST(json_extract(body, '$.code') AS BIGINT) = 0, false)
                     AND COALESCE(json_array_length(json_extract(body, '$.data.list')) > 0, false)) AS bad FROM rep),
cut AS (SELECT account, request_day, min(page) FILTER (WHERE bad) AS first_bad FROM st GROUP BY 1, 2),
ok AS (SELECT st.* FROM st JOIN cut USING (account, request_day) WHERE NOT bad AND (first_bad IS NULL OR page < first_bad)),
el AS (SELECT account, request_day, page, unnest(range(CAST(json_array_length(json_extract(body, '$.data.list')) AS BIGINT))) AS i, body FROM ok),
r AS (SELECT account AS advertiser_id, request_day AS run_day, page, i,
        json_extract(body, '$.data.list[' || i || '].dimensions') AS d, json_extract(body, '$.data.list[' || i || '].metrics') AS m FROM el)
SELECT advertiser_id, run_day, COALESCE(json_extract_string(m, '$.campaign_id'), json_extract_string(d, '$.campaign_id')) AS campaign_id,
  json_extract_string(d, '$.ad_type') AS ad_type, CAST(substr(json_extract_string(d, '$.stat_time_day'), 1, 10) AS DATE) AS stat_day,
  CASE WHEN regexp_full_match(json_extract_string(m, '$.impressions'), '([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(json_extract_string(m, '$.impressions') AS DOUBLE) END AS impressions, CASE WHEN regexp_full_match(json_extract_string(m, '$.clicks'), '([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(json_extract_string(m, '$.clicks') AS DOUBLE) END AS clicks, CASE WHEN regexp_full_match(json_extract_string(m, '$.spend'), '([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(json_extract_string(m, '$.spend') AS DOUBLE) END AS spend, CASE WHEN regexp_full_match(json_extract_string(m, '$.conversion'), '([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(json_extract_string(m, '$.conversion') AS DOUBLE) END AS conversion, CASE WHEN regexp_full_match(json_extract_string(m, '$.result'), '([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN CAST(json_extract_string(m, '$.result') AS DOUBLE) END AS result,
  json_extract_string(m, '$.currency') AS currency
FROM r
"""

TIKTOK_METRIC_REJECTS_SQL = """
WITH rep AS (
  SELECT *, json_valid(body) AND json_type(body) = 'OBJECT' AS readable FROM api_pages
  WHERE source = 'tiktok' AND endpoint = 'report/integrated/get'),
st AS (SELECT *, NOT (http_status = 200 AND readable AND COALESCE(TRY_CAST(json_extract(body, '$.code') AS BIGINT) = 0, false)
                     AND COALESCE(json_array_length(json_extract(body, '$.data.list')) > 0, false)) AS bad FROM rep),
cut AS (SELECT account, request_day, min(page) FILTER (WHERE bad) AS first_bad FROM st GROUP BY 1, 2),
ok AS (SELECT st.* FROM st JOIN cut USING (account, request_day) WHERE NOT bad AND (first_bad IS NULL OR page < first_bad)),
el AS (SELECT account, request_day, page, unnest(range(CAST(json_array_length(json_extract(body, '$.data.list')) AS BIGINT))) AS i, body FROM ok),
r AS (SELECT account AS advertiser_id, request_day AS run_day, page, i,
        json_extract(body, '$.data.list[' || i || '].dimensions') AS d, json_extract(body, '$.data.list[' || i || '].metrics') AS m FROM el),
k AS (SELECT advertiser_id, run_day, COALESCE(json_extract_string(m, '$.campaign_id'), json_extract_string(d, '$.campaign_id')) AS campaign_id,
        json_extract_string(d, '$.ad_type') AS ad_type, CAST(substr(json_extract_string(d, '$.stat_time_day'), 1, 10) AS DATE) AS stat_day,
        unnest(json_keys(m)) AS metric, m FROM r)
SELECT advertiser_id, run_day, campaign_id, ad_type, stat_day, metric, json_extract_string(m, '$."' || metric || '"') AS raw FROM k
WHERE metric NOT IN ('currency', 'campaign_id') AND json_extract_string(m, '$."' || metric || '"') IS NOT NULL
  AND NOT regexp_full_match(json_extract_string(m, '$."' || metric || '"'), '([0-9]+[.]?[0-9]*|[.][0-9]+)')
"""

TIKTOK_CAMPAIGN_NAMES_SQL = """
WITH c AS (SELECT account, fetched_at, page, body FROM api_pages WHERE source = 'tiktok' AND endpoint = 'campaign/get'
           AND json_valid(body) AND TRY_CAST(json_extract(body, '$.code') AS BIGINT) = 0),
u AS (SELECT account, fetched_at, page, unnest(range(CAST(json_array_length(json_extract(body, '$.data.list')) AS BIGINT))) AS i, body FROM c),
e AS (SELECT json_extract_string(body, '$.data.list[' || i || '].campaign_id') AS campaign_id,
             json_extract_string(body, '$.data.list[' || i || '].campaign_name') AS campaign_name, account AS advertiser_id,
             row_number() OVER (PARTITION BY json_extract_string(body, '$.data.list[' || i || '].campaign_id')
                                ORDER BY fetched_at DESC, page DESC, i DESC) AS rn FROM u)
SELECT campaign_id, campaign_name, advertiser_id FROM e WHERE rn = 1 AND campaign_id IS NOT NULL
"""


def pages_of(pages: DataFrame, source: str, endpoint: str) -> DataFrame:
    return pages.where((F.col("source") == source) & (F.col("endpoint") == endpoint))


def _readable(body: Column) -> Column:
    return is_json_object(body) | is_json_array(body)


# --------------------------------------------------------------------------- TikTok

def tiktok_counted_pages(pages: DataFrame) -> DataFrame:
    """Report pages that count: per run (account, request_day), pages in page
    order up to, not including, the first failed, unreadable or empty page.

    Output: page_id, account, run_day, page, fetched_at, list (array of
    dimensions/metrics maps).
    """
    rep = pages_of(pages, TIKTOK, TIKTOK_REPORT) \
        .withColumn("doc", F.when(is_json_object("body"), F.from_json("body", _TIKTOK_REPORT_SCHEMA))) \
        .withColumn("list", F.col("doc.data.list"))
    bad = (F.col("http_status") != 200) | F.col("doc").isNull() \
        | F.coalesce(F.col("doc.code") != 0, F.lit(True)) \
        | F.coalesce(F.size("list") <= 0, F.lit(True))
    runs = ["account", "request_day"]
    # One row per run: the first bad page (null when every page is good).
    cut = rep.groupBy(*runs).agg(F.min(F.when(bad, F.col("page"))).alias("first_bad"))
    counted = rep.join(cut, runs, "inner") \
        .where(F.col("first_bad").isNull() | (F.col("page") < F.col("first_bad"))) \
        .where(~bad)
    return counted.select("page_id", "account", F.col("request_day").alias("run_day"), "page",
                          "fetched_at", "list")


def _tiktok_elements(pages: DataFrame) -> DataFrame:
    counted = tiktok_counted_pages(pages)
    return counted.select("page_id", "account", "run_day", "page", "fetched_at",
                          F.posexplode("list").alias("pos", "el"))


def tiktok_report_records(pages: DataFrame, keep_position: bool = False,
                          metrics: Sequence[str] = TIKTOK_METRICS) -> DataFrame:
    """One row per report record of the counted pages, ``metrics`` as doubles."""
    el = _tiktok_elements(pages)
    dims, mets = F.col("el.dimensions"), F.col("el.metrics")
    cols = [
        F.col("account").alias("advertiser_id"),
        F.col("run_day"),
        F.coalesce(F.try_element_at(mets, F.lit("campaign_id")),
                   F.try_element_at(dims, F.lit("campaign_id"))).alias("campaign_id"),
        F.try_element_at(dims, F.lit("ad_type")).alias("ad_type"),
        F.to_date(strip_timezone(F.try_element_at(dims, F.lit("stat_time_day")))).alias("stat_day"),
    ]
    cols += [plain_unsigned_double(F.try_element_at(mets, F.lit(m))).alias(m) for m in metrics]
    cols.append(F.try_element_at(mets, F.lit("currency")).alias("currency"))
    if keep_position:
        cols += [F.col("page"), F.col("pos"), F.col("fetched_at")]
    return el.select(*cols)


def tiktok_metric_rejects(pages: DataFrame) -> DataFrame:
    """Metric values present but not plain unsigned numbers, kept as text."""
    el = _tiktok_elements(pages)
    dims, mets = F.col("el.dimensions"), F.col("el.metrics")
    metric_only = F.map_filter(mets, lambda k, v: ~k.isin(*TIKTOK_NON_METRICS))
    exploded = el.select(
        F.col("account").alias("advertiser_id"),
        F.col("run_day"),
        F.coalesce(F.try_element_at(mets, F.lit("campaign_id")),
                   F.try_element_at(dims, F.lit("campaign_id"))).alias("campaign_id"),
        F.try_element_at(dims, F.lit("ad_type")).alias("ad_type"),
        F.to_date(strip_timezone(F.try_element_at(dims, F.lit("stat_time_day")))).alias("stat_day"),
        F.explode(metric_only).alias("metric", "raw"))
    return exploded.where(F.col("raw").isNotNull() & ~is_plain_unsigned(F.col("raw")))


def tiktok_campaign_names(pages: DataFrame) -> DataFrame:
    """One name per campaign id: the last listing by fetched_at, page, position."""
    camp = pages_of(pages, TIKTOK, TIKTOK_CAMPAIGNS) \
        .withColumn("doc", F.when(is_json_object("body"), F.from_json("body", _TIKTOK_CAMPAIGN_SCHEMA))) \
        .where(F.col("doc.code") == 0)
    el = camp.select("account", "fetched_at", "page", F.posexplode("doc.data.list").alias("pos", "el"))
    flat = el.select(F.col("el.campaign_id").alias("campaign_id"),
                     F.col("el.campaign_name").alias("campaign_name"),
                     F.col("account").alias("advertiser_id"), "fetched_at", "page", "pos") \
        .where(F.col("campaign_id").isNotNull())
    latest = last_per_key(flat, ["campaign_id"], ["fetched_at", "page", "pos"])
    return latest.select("campaign_id", "campaign_name", "advertiser_id")


def parse_id_list(col: Column | str) -> Column:
    """Text list of ids (JSON or Python style, quoted or not) -> array<string>."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, "array<string>", {"allowSingleQuotes": "true"})


# --------------------------------------------------------------------------- Amazon

def amazon_report_pages(pages: DataFrame) -> DataFrame:
    return pages_of(pages, AMAZON, AMAZON_REPORT)


def amazon_report_records(pages: DataFrame) -> DataFrame:
    """One row per element of each daily report's JSON array."""
    rep = amazon_report_pages(pages).where(is_json_array("body")) \
        .withColumn("arr", F.from_json("body", f"array<{_AMAZON_RECORD}>"))
    el = rep.select("page_id", F.col("account").alias("profile"), "fetched_at",
                    F.posexplode("arr").alias("pos", "r"))
    return el.select(
        "page_id", F.col("pos").cast("int").alias("pos"), "profile", "fetched_at",
        F.col("r.campaignId").alias("campaign_id"),
        F.col("r.campaignName").alias("campaign_name"),
        F.col("r.advertisedSku").alias("advertised_sku"),
        F.col("r.advertisedAsin").alias("asin"),
        parse_day(F.col("r.date")).alias("date"),
        F.col("r.impressions").alias("impressions"),
        F.col("r.clicks").alias("clicks"),
        F.col("r.spend").alias("spend"),
        F.col("r.purchases30d").alias("purchases30d"),
        F.col("r.sales30d").alias("sales30d"),
        F.col("r.costPerClick").alias("cost_per_click"))


def amazon_report_rejects(pages: DataFrame) -> DataFrame:
    """Report pages whose body is not a JSON array (they give no records)."""
    return amazon_report_pages(pages).where(~F.coalesce(is_json_array("body"), F.lit(False))) \
        .select("page_id", F.col("account").alias("profile"), "fetched_at",
                F.lit("body is not a JSON array").alias("reason"), F.col("body").alias("raw"))


# --------------------------------------------------------------------------- Ozon

def ozon_rating_products(pages: DataFrame) -> DataFrame:
    """One row per products[] element of readable rating pages.

    Output: page_id, fetched_at, account, sku, rating, groups.
    """
    rep = pages_of(pages, OZON, OZON_RATING).where(is_json_object("body")) \
        .withColumn("doc", F.from_json("body", _OZON_RATING_SCHEMA))
    prod = rep.select("page_id", "fetched_at", "account", F.explode("doc.products").alias("p"))
    return prod.select("page_id", "fetched_at", "account", F.col("p.sku").alias("sku"),
                       F.col("p.rating").alias("rating"), F.col("p.groups").alias("groups"))


def flatten_ratings(products: DataFrame) -> DataFrame:
    """products -> groups -> conditions, one row per condition.

    Products without groups and groups without conditions give no rows.
    """
    g = products.select("page_id", "fetched_at", "sku", "rating", F.explode("groups").alias("g"))
    c = g.select("page_id", "fetched_at", "sku", "rating",
                 F.col("g.key").alias("group_key"), F.col("g.name").alias("group_name"),
                 F.col("g.rating").alias("group_rating"), F.explode("g.conditions").alias("c"))
    return c.select("page_id", "fetched_at", "sku", "rating", "group_key", "group_name", "group_rating",
                    F.col("c.key").alias("condition_key"), F.col("c.description").alias("description"),
                    F.col("c.fulfilled").alias("fulfilled"))


# --------------------------------------------------------------------------- WB

def wb_review_elements(pages: DataFrame) -> DataFrame:
    """Every feedback element of readable WB pages, with its page's fetch time."""
    rep = pages_of(pages, WB, WB_FEEDBACKS).where(is_json_object("body")) \
        .withColumn("doc", F.from_json("body", _WB_FEEDBACK_SCHEMA))
    el = rep.select("page_id", "fetched_at", F.explode("doc.data.feedbacks").alias("f"))
    return el.select(
        "page_id", "fetched_at",
        F.col("f.id").alias("review_id"),
        F.col("f.nmId").alias("sku"),
        F.col("f.productValuation").alias("rating"),
        strip_timezone(F.col("f.createdDate")).alias("created_at"),
        F.col("f.text").alias("text"))


def wb_review_records(pages: DataFrame) -> DataFrame:
    """One row per review id, from the page fetched last."""
    el = wb_review_elements(pages).where(F.col("review_id").isNotNull())
    latest = last_per_key(el, ["review_id"], ["fetched_at", "page_id"])
    return latest.select("review_id", "sku", "rating", "created_at", "text")


# --------------------------------------------------------------------------- monitoring

def api_failures(pages: DataFrame) -> DataFrame:
    """Failed or unusable pages per source, endpoint and fetch date."""
    code = F.get_json_object("body", "$.code")
    failed = (F.col("http_status") != 200) | F.col("body").isNull() \
        | ~F.coalesce(_readable(F.col("body")), F.lit(False)) \
        | ((F.col("source") == TIKTOK) & F.coalesce(code.try_cast("bigint") != 0, F.lit(True)))
    grouped = pages.withColumn("fetch_date", F.to_date("fetched_at")) \
        .groupBy("source", "endpoint", "fetch_date") \
        .agg(F.sum(F.when(failed, 1).otherwise(0)).cast("bigint").alias("failed"),
             F.count(F.lit(1)).alias("pages"))
    return grouped.where(F.col("failed") > 0)
