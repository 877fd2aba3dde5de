"""Marketing tables reloaded from worksheet exports.

Every table is read from the long ``sheet_rows`` export by header name, so a
sheet whose columns moved still loads.  Cleaning returns ``(table, rejects)``:
rows that cannot be keyed and values that cannot be read are reported, never
silently turned into zeros.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.functions.numbers import (blank_or_number, money_unreadable, parse_money, parse_number,
                                      parse_whole)
from bazaar.functions.text import blank_to_null, is_blank, strip
from bazaar.functions.time import parse_day
from bazaar.operators.dedup import last_per_key
from bazaar.operators.joins import merge_preferring
from bazaar.operators.maintenance import replay_exports
from bazaar.sources.sheets import SHEET_RECORDS_SQL, sheet_frame, sheet_records
from bazaar.sources.tables import read_table

PRODUCT_FIELDS = ["id", "title", "asin", "link"]

SHOPPING_FIELDS = {
    "segments.product_item_id": "item_id", "segments.date": "date_text", "metrics.clicks": "clicks",
    "metrics.impressions": "impressions", "metrics.cost": "cost", "metrics.conversions": "conversions",
    "metrics.conversions_value": "conversions_value", "metrics.value_per_conversion": "value_per_conversion",
    "metrics.ctr": "ctr",
}
SEARCH_FIELDS = {
    "campaign.name": "campaign_name", "segments.date": "date_text", "metrics.clicks": "clicks",
    "metrics.impressions": "impressions", "metrics.cost": "cost", "metrics.conversions": "conversions",
    "metrics.value_per_conversion": "value_per_conversion",
}
FACEBOOK_FIELDS = {
    "Day": "day_text", "Campaign Name": "campaign_name", "Amount Spent": "amount_spent",
    "Purchases": "purchases", "Purchases Conversion Value": "purchases_value", "Reach": "reach",
    "Impressions": "impressions", "Link Clicks": "link_clicks", "CPC (All)": "cpc_all",
    "CTR (Link Click-Through Rate)": "ctr_link_pct",
}
#: Worksheets whose cells are dates, keys and numbers.
VALUE_SHEETS = ("site_daily", "google_shopping", "google_search", "facebook")
FUNNEL_FIELDS = {
    "Adds to Cart": "adds_to_cart", "Checkouts Initiated": "checkouts", "Frequency": "frequency",
    "CPM (Cost per 1,000 Impressions)": "cpm", "Cost per Purchase": "cost_per_purchase",
}


MARKETING_VALUE_REJECTS_SQL = """
WITH c AS (SELECT *, trim(value, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM (""" + SHEET_RECORDS_SQL + """)
           WHERE sheet IN ('site_daily', 'google_shopping', 'google_search', 'facebook') AND column_name <> 'Campaign Name'),
r AS (SELECT sheet, row_no, pos, column_name, value AS raw, CASE
        WHEN column_name IN ('Day', 'segments.date') THEN
          CASE WHEN NOT regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(t AS DATE) IS NULL THEN 'date' END
        WHEN column_name IN ('segments.product_item_id', 'campaign.name') THEN CASE WHEN t = '' THEN 'key' END
        WHEN t <> '' AND NOT regexp_full_match(trim(regexp_replace(trim(regexp_replace(t, '[$,]', '', 'g')), '%$', '')),
                                               '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?', 'i') THEN 'number' END AS reason FROM c)
SELECT * FROM r WHERE reason IS NOT NULL
"""


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
SITE_DAILY_MAX_SQL = """
WITH h AS (SELECT sheet, cells AS header FROM sheet_rows WHERE row_no = 0),
r AS (SELECT s.row_no, s.cells, h.header FROM sheet_rows s JOIN h USING (sheet) WHERE s.row_no > 0 AND s.sheet = 'site_daily'),
c AS (SELECT row_no, COALESCE(cells[list_position(header, 'Day')], '') AS "Day", COALESCE(cells[list_position(header, 'Revenue')], '') AS "Revenue", COALESCE(cells[list_position(header, 'Visitors')], '') AS "Visitors", COALESCE(cells[list_position(header, 'Orders')], '') AS "Orders" FROM r)

SELECT TRY_CAST(trim("Day") AS DATE) AS day,
  MAX(TRY_CAST(trim("Revenue") AS DECIMAL(18,2))) AS revenue,
  MAX(CASE WHEN regexp_full_match(trim("Visitors"), '[+-]?[0-9]+') THEN CAST(trim("Visitors") AS BIGINT) END) AS visitors,
  MAX(CASE WHEN regexp_full_match(trim("Orders"), '[+-]?[0-9]+') THEN CAST(trim("Orders") AS BIGINT) END) AS orders
FROM c WHERE regexp_full_match(trim("Day"), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(trim("Day") AS DATE) IS NOT NULL GROUP BY 1
"""


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
FACEBOOK_TABLE_SQL = """
WITH h AS (SELECT sheet, cells AS header FROM sheet_rows WHERE row_no = 0),
r AS (SELECT s.row_no, s.cells, h.header FROM sheet_rows s JOIN h USING (sheet) WHERE s.row_no > 0 AND s.sheet = 'facebook'),
c AS (SELECT row_no, COALESCE(cells[list_position(header, 'Day')], '') AS "Day", COALESCE(cells[list_position(header, 'Campaign Name')], '') AS "Campaign Name", COALESCE(cells[list_position(header, 'Amount Spent')], '') AS "Amount Spent", COALESCE(cells[list_position(header, 'Purchases')], '') AS "Purchases", COALESCE(cells[list_position(header, 'Purchases Conversion Value')], '') AS "Purchases Conversion Value", COALESCE(cells[list_position(header, 'Reach')], '') AS "Reach", COALESCE(cells[list_position(header, 'Impressions')], '') AS "Impressions", COALESCE(cells[list_position(header, 'Link Clicks')], '') AS "Link Clicks", COALESCE(cells[list_position(header, 'CPC (All)')], '') AS "CPC (All)", COALESCE(cells[list_position(header, 'CTR (Link Click-Through Rate)')], '') AS "CTR (Link Click-Through Rate)" FROM r)

SELECT row_no, CAST(trim("Day") AS DATE) AS day, "Campaign Name" AS campaign_name,
  CASE WHEN trim(replace(replace("Amount Spent", '$', ''), ',', '')) = '' THEN 0.0 ELSE TRY_CAST(trim(replace(replace("Amount Spent", '$', ''), ',', '')) AS DOUBLE) END AS amount_spent, CAST(trunc(CASE WHEN trim(replace(replace("Purchases", '$', ''), ',', '')) = '' THEN 0.0 ELSE TRY_CAST(trim(replace(replace("Purchases", '$', ''), ',', '')) AS DOUBLE) END) AS BIGINT) AS purchases,
  CASE WHEN trim(replace(replace("Purchases Conversion Value", '$', ''), ',', '')) = '' THEN 0.0 ELSE TRY_CAST(trim(replace(replace("Purchases Conversion Value", '$', ''), ',', '')) AS DOUBLE) END AS purchases_value, CASE WHEN trim(replace("Reach", ',', '')) = '' THEN 0 WHEN regexp_full_match(trim(replace("Reach", ',', '')), '[+-]?[0-9]+') THEN CAST(trim(replace("Reach", ',', '')) AS BIGINT) END AS reach,
  CASE WHEN trim(replace("Impressions", ',', '')) = '' THEN 0 WHEN regexp_full_match(trim(replace("Impressions", ',', '')), '[+-]?[0-9]+') THEN CAST(trim(replace("Impressions", ',', '')) AS BIGINT) END AS impressions, CASE WHEN trim(replace("Link Clicks", ',', '')) = '' THEN 0 WHEN regexp_full_match(trim(replace("Link Clicks", ',', '')), '[+-]?[0-9]+') THEN CAST(trim(replace("Link Clicks", ',', '')) AS BIGINT) END AS link_clicks,
  CASE WHEN trim("CPC (All)") = '' THEN 0.0 ELSE TRY_CAST(trim("CPC (All)") AS DOUBLE) END AS cpc_all,
  TRY_CAST(trim(regexp_replace("CTR (Link Click-Through Rate)", '%\\s*$', '')) AS DOUBLE) AS ctr_link_pct
FROM c WHERE regexp_full_match(trim("Day"), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(trim("Day") AS DATE) IS NOT NULL
"""


FACEBOOK_FUNNEL_SQL = """
WITH h AS (SELECT cells AS header FROM sheet_rows WHERE row_no = 0 AND sheet = 'facebook'),
c AS (SELECT row_no, trim(cells[list_position(header, 'Day')]) AS d, COALESCE(cells[list_position(header, 'Campaign Name')], '') AS campaign_name,
        list_transform(['Adds to Cart', 'Checkouts Initiated', 'Frequency', 'CPM (Cost per 1,000 Impressions)', 'Cost per Purchase'],
                       lambda n: trim(regexp_replace(COALESCE(cells[list_position(header, n)], ''), '[$,]', '', 'g'))) AS v
      FROM sheet_rows, h WHERE row_no > 0 AND sheet = 'facebook'),
n AS (SELECT *, list_transform(v, lambda x: CASE WHEN x = '' THEN 0.0 ELSE TRY_CAST(x AS DOUBLE) END) AS m FROM c)
SELECT row_no, CAST(d AS DATE) AS day, campaign_name, m[1] AS adds_to_cart, m[2] AS checkouts, m[3] AS frequency, m[4] AS cpm, m[5] AS cost_per_purchase
FROM n WHERE regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(d AS DATE) IS NOT NULL
"""


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
GOOGLE_SEARCH_TABLE_SQL = """
WITH h AS (SELECT sheet, cells AS header FROM sheet_rows WHERE row_no = 0),
r AS (SELECT s.row_no, s.cells, h.header FROM sheet_rows s JOIN h USING (sheet) WHERE s.row_no > 0 AND s.sheet = 'google_search'),
c AS (SELECT row_no, COALESCE(cells[list_position(header, 'campaign.name')], '') AS "campaign_name", COALESCE(cells[list_position(header, 'segments.date')], '') AS "d", COALESCE(cells[list_position(header, 'metrics.clicks')], '') AS "clicks", COALESCE(cells[list_position(header, 'metrics.impressions')], '') AS "impressions", COALESCE(cells[list_position(header, 'metrics.cost')], '') AS "cost", COALESCE(cells[list_position(header, 'metrics.conversions')], '') AS "conversions", COALESCE(cells[list_position(header, 'metrics.value_per_conversion')], '') AS "vpc" FROM r)

SELECT row_no, campaign_name, CAST(trim(d) AS DATE) AS date,
  TRY_CAST(trim(clicks) AS DOUBLE) AS clicks, TRY_CAST(trim(impressions) AS DOUBLE) AS impressions,
  TRY_CAST(trim(cost) AS DOUBLE) AS cost, TRY_CAST(trim(conversions) AS DOUBLE) AS conversions,
  CASE WHEN trim(vpc) = '' THEN 0.0 ELSE TRY_CAST(trim(vpc) AS DOUBLE) END AS value_per_conversion
FROM c WHERE trim(campaign_name) <> '' AND regexp_full_match(trim(d), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(trim(d) AS DATE) IS NOT NULL
"""


PRODUCT_DICTIONARY_SQL = """
WITH h AS (SELECT sheet, cells AS header FROM sheet_rows WHERE row_no = 0),
r AS (SELECT s.sheet, s.row_no, s.cells, h.header FROM sheet_rows s JOIN h USING (sheet)
      WHERE s.row_no > 0 AND s.sheet IN ('products_main', 'products_test')),
c AS (SELECT sheet, row_no,
        NULLIF(trim(COALESCE(cells[list_position(header, 'id')], '')), '') AS id,
        NULLIF(COALESCE(cells[list_position(header, 'title')], ''), '') AS title,
        NULLIF(COALESCE(cells[list_position(header, 'asin')], ''), '') AS asin,
        NULLIF(COALESCE(cells[list_position(header, 'link')], ''), '') AS link FROM r),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sheet, id ORDER BY row_no DESC) AS rn FROM c WHERE id IS NOT NULL) WHERE rn = 1),
m AS (SELECT * FROM d WHERE sheet = 'products_main'), t AS (SELECT * FROM d WHERE sheet = 'products_test')
SELECT COALESCE(m.id, t.id) AS id, COALESCE(m.title, t.title) AS title, COALESCE(m.asin, t.asin) AS asin,
       COALESCE(m.link, t.link) AS link, m.id IS NOT NULL AS in_main, t.id IS NOT NULL AS in_test
FROM m FULL OUTER JOIN t ON m.id = t.id
"""

GOOGLE_SHOPPING_TABLE_SQL = """
WITH h AS (SELECT sheet, cells AS header FROM sheet_rows WHERE row_no = 0),
r AS (SELECT s.row_no, s.cells, h.header FROM sheet_rows s JOIN h USING (sheet) WHERE s.row_no > 0 AND s.sheet = 'google_shopping'),
c AS (SELECT row_no,
        trim(cells[list_position(header, 'segments.product_item_id')], ' ' || chr(9) || chr(10) || chr(13)) AS item_id,
        trim(cells[list_position(header, 'segments.date')]) AS d,
        trim(cells[list_position(header, 'metrics.clicks')]) AS clicks, trim(cells[list_position(header, 'metrics.impressions')]) AS impressions,
        trim(cells[list_position(header, 'metrics.cost')]) AS cost, trim(cells[list_position(header, 'metrics.conversions')]) AS conversions,
        trim(cells[list_position(header, 'metrics.conversions_value')]) AS conversions_value,
        trim(cells[list_position(header, 'metrics.value_per_conversion')]) AS vpc, trim(cells[list_position(header, 'metrics.ctr')]) AS ctr
      FROM r)
SELECT row_no, item_id, CAST(d AS DATE) AS date, TRY_CAST(clicks AS DOUBLE) AS clicks, TRY_CAST(impressions AS DOUBLE) AS impressions,
  TRY_CAST(cost AS DOUBLE) AS cost, TRY_CAST(conversions AS DOUBLE) AS conversions,
  TRY_CAST(conversions_value AS DOUBLE) AS conversions_value,
  CASE WHEN vpc = '' THEN 0.0 ELSE TRY_CAST(vpc AS DOUBLE) END AS value_per_conversion,
  CASE WHEN ctr = '' THEN 0.0 ELSE TRY_CAST(ctr AS DOUBLE) END AS ctr, 'Google Shopping' AS source
FROM c WHERE item_id IS NOT NULL AND item_id <> '' AND regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(d AS DATE) IS NOT NULL
"""


def _reject(df: DataFrame, table: str, reason: Column, raw: Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), "row_no", reason.alias("reason"),
                     raw.cast("string").alias("raw"))


def product_dictionary(sheet_rows: DataFrame, primary: str = "products_main",
                       secondary: str = "products_test") -> DataFrame:
    """Main and test product sheets merged by id, main values winning unless missing."""
    def one(sheet: str) -> DataFrame:
        df = sheet_frame(sheet_rows, sheet, PRODUCT_FIELDS)
        df = df.select("row_no", blank_to_null(strip("id")).alias("id"),
                       *[blank_to_null(c).alias(c) for c in PRODUCT_FIELDS[1:]])
        return last_per_key(df.where(F.col("id").isNotNull()), ["id"], ["row_no"]).drop("row_no")

    return merge_preferring(one(primary), one(secondary), "id", PRODUCT_FIELDS[1:], ("in_main", "in_test"))


def site_daily_max(sheet_rows: DataFrame) -> DataFrame:
    """Per day the largest revenue, visitors and orders, each independently."""
    df = sheet_frame(sheet_rows, "site_daily", ["Day", "Revenue", "Visitors", "Orders"])
    typed = df.select(parse_day("Day").alias("day"),
                      parse_number("Revenue", "decimal(18,2)").alias("revenue"),
                      parse_whole("Visitors").alias("visitors"), parse_whole("Orders").alias("orders")) \
        .where(F.col("day").isNotNull())
    return typed.groupBy("day").agg(F.max("revenue").alias("revenue"), F.max("visitors").alias("visitors"),
                                    F.max("orders").alias("orders"))


def google_shopping_table(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    df = sheet_frame(sheet_rows, "google_shopping", SHOPPING_FIELDS, missing=None) \
        .withColumn("item_id", strip("item_id")).withColumn("date", parse_day("date_text"))
    bad = is_blank("item_id") | F.col("date").isNull()
    rejects = _reject(df.where(bad), "google_shopping",
                      F.when(is_blank("item_id"), F.lit("blank item id")).otherwise(F.lit("unreadable date")),
                      F.concat_ws("|", "item_id", "date_text"))
    good = df.where(~bad).select(
        "row_no", "item_id", "date",
        *[parse_number(c).alias(c) for c in ["clicks", "impressions", "cost", "conversions", "conversions_value"]],
        blank_or_number("value_per_conversion").alias("value_per_conversion"),
        blank_or_number("ctr").alias("ctr"),
        F.lit("Google Shopping").alias("source"))
    return good, rejects


def google_search_table(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    df = sheet_frame(sheet_rows, "google_search", SEARCH_FIELDS, missing=None) \
        .withColumn("date", parse_day("date_text"))
    bad = is_blank("campaign_name") | F.col("date").isNull()
    rejects = _reject(df.where(bad), "google_search",
                      F.when(is_blank("campaign_name"), F.lit("blank campaign")).otherwise(F.lit("unreadable date")),
                      F.concat_ws("|", "campaign_name", "date_text"))
    good = df.where(~bad).select(
        "row_no", "campaign_name", "date",
        *[parse_number(c).alias(c) for c in ["clicks", "impressions", "cost", "conversions"]],
        blank_or_number("value_per_conversion").alias("value_per_conversion"))
    return good, rejects


def _count_text(c: str) -> Column:
    """Count text: ',' removed, whole number, blank 0."""
    cleaned = F.regexp_replace(F.col(c), ",", "")
    return F.when(F.col(c).isNotNull() & (strip(cleaned) == ""), F.lit(0).cast("bigint")) \
        .otherwise(parse_whole(cleaned))


def facebook_table(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    df = sheet_frame(sheet_rows, "facebook", FACEBOOK_FIELDS, missing=None) \
        .withColumn("day", parse_day("day_text"))
    day_rejects = _reject(df.where(F.col("day").isNull()), "facebook", F.lit("unreadable day"), F.col("day_text"))
    rows = df.where(F.col("day").isNotNull())
    money = ["amount_spent", "purchases", "purchases_value"]
    money_rejects = [
        _reject(rows.where(money_unreadable(c)), "facebook", F.lit(f"unreadable {c}"), F.col(c)) for c in money
    ]
    purchases = parse_money("purchases")
    good = rows.select(
        "row_no", "day", "campaign_name",
        parse_money("amount_spent").alias("amount_spent"),
        F.when(purchases.isNotNull(), F.floor(F.abs(purchases)) * F.signum(purchases)).cast("bigint").alias("purchases"),
        parse_money("purchases_value").alias("purchases_value"),
        _count_text("reach").alias("reach"), _count_text("impressions").alias("impressions"),
        _count_text("link_clicks").alias("link_clicks"),
        blank_or_number("cpc_all").alias("cpc_all"),
        parse_number(F.regexp_replace(F.col("ctr_link_pct"), r"%\s*$", "")).alias("ctr_link_pct"))
    rejects = day_rejects
    for r in money_rejects:
        rejects = rejects.unionByName(r)
    return good, rejects


def facebook_funnel(sheet_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Carts, checkouts, frequency and unit costs of each row of the Facebook table,
    as reported, and the values that cannot be read."""
    head = {name: FACEBOOK_FIELDS[name] for name in ("Day", "Campaign Name")}
    df = sheet_frame(sheet_rows, "facebook", head | FUNNEL_FIELDS, missing=None) \
        .withColumn("day", parse_day("day_text")).where(F.col("day").isNotNull())
    values = list(FUNNEL_FIELDS.values())
    unread = F.array(*[F.when(money_unreadable(c), F.struct(F.lit(f"unreadable {c}").alias("reason"), F.col(c).alias("raw")))
                       for c in values])
    rejects = df.select(F.lit("facebook").alias("table_name"), "row_no", F.inline(F.filter(unread, lambda r: r.isNotNull())))
    return df.select("row_no", "day", "campaign_name", *[parse_money(c).alias(c) for c in values]), rejects


def marketing_value_rejects(sheet_rows: DataFrame) -> DataFrame:
    """Cells that the site, Google and Facebook tables can't use, with the reason:
    an unreadable ``date``, a blank ``key``, or text in place of a ``number``.

    Currency signs, thousands separators and a final percent sign belong to a number;
    blank numbers are missing values, not rejects.
    """
    cells = sheet_records(sheet_rows.where(F.col("sheet").isin(*VALUE_SHEETS))).where(F.col("column_name") != "Campaign Name")
    number = strip(F.regexp_replace(strip(F.regexp_replace("value", "[$,]", "")), "%$", ""))
    reason = F.when(F.col("column_name").isin("Day", "segments.date"), F.when(parse_day("value").isNull(), "date")) \
        .when(F.col("column_name").isin("segments.product_item_id", "campaign.name"), F.when(is_blank("value"), "key")) \
        .when(~is_blank("value") & parse_number(number).isNull(), "number")
    return cells.select("sheet", "row_no", "pos", "column_name", F.col("value").alias("raw"), reason.alias("reason")).where("reason IS NOT NULL")


#: Stored tables that daily exports are loaded into, and the key that a load replaces by.
RELOAD_KEYS = {"google_shopping": ["item_id", "date"], "google_search": ["campaign_name", "date"],
               "facebook": ["date"], "site": ["date"]}


def reload_tables(exports: dict[str, DataFrame], stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """New contents of the stored marketing tables after loading ``exports``.

    Exports restate the last days, so each load replaces what the earlier ones wrote
    for its keys (``replay_exports``).  The tables have the exports' columns and
    ``loaded_on``; a table without stored rows starts empty.
    """
    out = {}
    for name, rows in exports.items():
        old = (stored or {}).get(name)
        if old is None:
            old = rows.drop("first_export", "last_export").withColumn("loaded_on", F.lit(None).cast("date")).limit(0)
        out[name] = replay_exports(old, rows, RELOAD_KEYS[name])
    return out


def stored_days(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, amount and last load of each date of the stored marketing tables, to see
    which days are still provisional."""
    parts = [table.groupBy(F.lit(name).alias("target"), "date").agg(
        F.count("*").alias("stored_rows"), F.sum("amount").alias("amount"), F.max("loaded_on").alias("loaded_on"))
        for name, table in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def marketing_tables(sheet_rows: DataFrame) -> DataFrame:
    """Load summary of the daily reload: rows, rejects and date span per table."""
    tables = {
        "product_dictionary": product_dictionary(sheet_rows),
        "site_daily": site_daily_max(sheet_rows),
        "google_shopping": google_shopping_table(sheet_rows)[0],
        "google_search": google_search_table(sheet_rows)[0],
        "facebook": facebook_table(sheet_rows)[0],
    }
    rejects = google_shopping_table(sheet_rows)[1].unionByName(google_search_table(sheet_rows)[1]) \
        .unionByName(facebook_table(sheet_rows)[1])
    day_col = {"product_dictionary": None, "site_daily": "day", "google_shopping": "date",
               "google_search": "date", "facebook": "day"}
    parts = []
    for name, df in tables.items():
        d = day_col[name]
        parts.append(df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                            (F.min(d) if d else F.lit(None).cast("date")).alias("first_day"),
                            (F.max(d) if d else F.lit(None).cast("date")).alias("last_day")))
    summary = parts[0]
    for p in parts[1:]:
        summary = summary.unionByName(p)
    rej = rejects.groupBy("table_name").agg(F.count(F.lit(1)).alias("rejects"))
    return summary.join(rej, "table_name", "left").withColumn("rejects", F.coalesce("rejects", F.lit(0)))


# --------------------------------------------------------------------------- jobs

def _sheets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sheet_rows")


def product_dictionary_job(spark: SparkSession, base: str) -> DataFrame:
    return product_dictionary(_sheets(spark, base))


def site_daily_max_job(spark: SparkSession, base: str) -> DataFrame:
    return site_daily_max(_sheets(spark, base))


def google_shopping_table_job(spark: SparkSession, base: str) -> DataFrame:
    return google_shopping_table(_sheets(spark, base))[0]


def google_search_table_job(spark: SparkSession, base: str) -> DataFrame:
    return google_search_table(_sheets(spark, base))[0]


def facebook_table_job(spark: SparkSession, base: str) -> DataFrame:
    return facebook_table(_sheets(spark, base))[0]


def marketing_tables_job(spark: SparkSession, base: str) -> DataFrame:
    return marketing_tables(_sheets(spark, base))


def marketing_value_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return marketing_value_rejects(_sheets(spark, base))


def sheet_records_job(spark: SparkSession, base: str) -> DataFrame:
    return sheet_records(_sheets(spark, base))


def sheet_missing_columns_job(spark: SparkSession, base: str) -> DataFrame:
    from bazaar.sources.sheets import sheet_missing_columns

    return sheet_missing_columns(_sheets(spark, base))


def facebook_funnel_job(spark: SparkSession, base: str) -> DataFrame:
    return facebook_funnel(read_table(spark, base, "sheet_rows"))[0]
