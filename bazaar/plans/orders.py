"""Order lines: validation, daily order counts, sales velocity, trends, top lists.

``order_lines`` is the largest table.  Every job filters it first (the
predicates reach the Parquet scan as pushed filters) and only then drops the
repeated copies of a line, so the de-duplicating shuffle sees as few rows as
possible.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar import config
from bazaar.functions.numbers import parse_sku
from bazaar.functions.text import blank_to_null, is_blank
from bazaar.functions.time import days_before
from bazaar.sources.files import write_table
from bazaar.sources.tables import read_table

ORDER = "Заказ"
WB = "WB"
OZON = "OZON"

CLEAN_COLUMNS = ["line_id", "operation", "order_ts", "article", "barcode", "brand", "marketplace",
                 "block", "mp_sku", "warehouse", "qty"]


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
_LINES_WITH_SKU_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
sku AS (
  SELECT *, CASE WHEN marketplace = 'WB' THEN trim(wb_sku) WHEN marketplace = 'OZON' THEN trim(ozon_sku) END AS sku_text
  FROM lines)
SELECT *, CASE WHEN regexp_full_match(sku_text, '[+-]?[0-9]+') AND CAST(sku_text AS BIGINT) <> 0
               THEN CAST(sku_text AS BIGINT) END AS mp_sku
FROM sku
"""

ORDER_LINES_CLEAN_SQL = """
WITH l AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
s AS (SELECT *, CASE WHEN marketplace = 'WB' THEN trim(wb_sku) WHEN marketplace = 'OZON' THEN trim(ozon_sku) END AS t FROM l),
k AS (SELECT *, CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') AND CAST(t AS BIGINT) <> 0 THEN CAST(t AS BIGINT) END AS mp_sku FROM s)
SELECT line_id, operation, order_ts, article, NULLIF(barcode, '') AS barcode, brand, marketplace, block, mp_sku, warehouse, qty
FROM k WHERE article IS NOT NULL AND trim(article) <> '' AND mp_sku IS NOT NULL AND qty IS NOT NULL AND qty > 0
"""

SALES_VELOCITY_SQL = """
WITH l AS (""" + _LINES_WITH_SKU_SQL + """)
SELECT marketplace, mp_sku, COALESCE(SUM(qty), 0) AS qty_sum,
       CAST((COALESCE(SUM(qty), 0) * 20 + 3) // 6 AS DECIMAL(12, 0)) / 10 AS velocity
FROM l WHERE mp_sku IS NOT NULL AND CAST(order_ts AS DATE) >= DATE '2026-08-28'
GROUP BY 1, 2
"""

DAILY_SKU_ORDERS_SQL = """
WITH l AS (""" + _LINES_WITH_SKU_SQL + """)
SELECT marketplace, mp_sku, CAST(order_ts AS DATE) AS order_date, COUNT(*) AS lines, SUM(qty) AS qty
FROM l
WHERE operation = 'Заказ' AND article IS NOT NULL AND trim(article) <> '' AND mp_sku IS NOT NULL
  AND qty IS NOT NULL AND qty > 0
GROUP BY 1, 2, 3
"""

TOP_ARTICLES_BY_QTY_SQL = """
WITH t AS (
  SELECT marketplace, article, SUM(COALESCE(qty, 0)) AS qty
  FROM (SELECT DISTINCT ON (line_id) * FROM order_lines)
  WHERE operation = 'Заказ' AND article IS NOT NULL
    AND CAST(order_ts AS DATE) BETWEEN DATE '2026-08-25' AND DATE '2026-08-31'
  GROUP BY 1, 2)
SELECT marketplace, CAST(rank AS INTEGER) AS rank, article, qty FROM (
  SELECT *, row_number() OVER (PARTITION BY marketplace ORDER BY qty DESC, article) AS rank FROM t)
WHERE rank <= 10
"""

SALES_TREND_SQL = """
WITH d AS (
  SELECT article, CAST(order_ts AS DATE) AS order_date, SUM(COALESCE(qty, 0)) AS qty
  FROM (SELECT DISTINCT ON (line_id) * FROM order_lines)
  WHERE operation = 'Заказ' AND article IS NOT NULL GROUP BY 1, 2)
SELECT article, order_date, qty,
  CASE WHEN lag(qty) OVER w IS NULL THEN 'Нейтрально'
       WHEN qty > lag(qty) OVER w THEN 'Рост'
       WHEN qty < lag(qty) OVER w THEN 'Падение' ELSE 'Нейтрально' END AS trend
FROM d WINDOW w AS (PARTITION BY article ORDER BY order_date)
"""

def marketplace_sku(wb_sku: Column | str = "wb_sku", ozon_sku: Column | str = "ozon_sku",
                    marketplace: Column | str = "marketplace") -> Column:
    """The marketplace's own sku text read as a whole number; 0 or junk is null."""
    mp = F.col(marketplace) if isinstance(marketplace, str) else marketplace
    wb = F.col(wb_sku) if isinstance(wb_sku, str) else wb_sku
    oz = F.col(ozon_sku) if isinstance(ozon_sku, str) else ozon_sku
    return F.when(mp == WB, parse_sku(wb)).when(mp == OZON, parse_sku(oz))


#: Most lines, on average, of which a task looks for copies.
LINES_PER_TASK = 500_000


def one_per_line(lines: DataFrame) -> DataFrame:
    """Rows sharing a line_id are copies of one line; keep one.

    Copies agree on every column, so a ``distinct`` over the columns a job
    reads is the same as keeping one row per line_id, and it runs as a hash
    aggregate instead of a sort-based one.  Copies are rare (about one row
    in a hundred), so a map-side combine would only cost time: the rows are
    hash-partitioned by line_id once and de-duplicated inside each
    partition, which satisfies the aggregate without a second exchange.
    Callers project to the columns they need first.

    A task holds the lines of its partition in memory, so the number of
    partitions follows the number of lines once the default one leaves too many
    in each.
    """
    parts = math.ceil(lines.count() / LINES_PER_TASK)
    if parts <= lines.sparkSession.sparkContext.defaultParallelism:
        return lines.repartition("line_id").distinct()
    return lines.repartition(parts, "line_id").distinct()


def checked_lines(order_lines: DataFrame) -> DataFrame:
    """De-duplicated lines with their marketplace sku and the reason to reject them, if any."""
    reason = F.when(is_blank("article"), F.lit("blank article")) \
        .when(F.col("mp_sku").isNull(), F.lit("missing marketplace sku")) \
        .when(F.col("qty").isNull() | (F.col("qty") <= 0), F.lit("qty not positive"))
    return one_per_line(order_lines).withColumn("mp_sku", marketplace_sku()).withColumn("reason", reason)


def validate_lines(order_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split de-duplicated lines into (clean, rejects).

    A line is rejected when its article is blank, its marketplace sku is
    missing, zero or unreadable, or its quantity is null or not positive.
    Rejects carry a ``reason``.
    """
    tagged = checked_lines(order_lines)
    clean = tagged.where(F.col("reason").isNull()) \
        .withColumn("barcode", blank_to_null("barcode")).select(*CLEAN_COLUMNS)
    rejects = tagged.where(F.col("reason").isNotNull())
    return clean, rejects


def clean_units(order_lines: DataFrame, operations: list[str]) -> DataFrame:
    """Clean lines of some operations with the columns that sums over products need."""
    columns = ["line_id", "operation", "article", "barcode", "brand", "marketplace", "wb_sku", "ozon_sku", "qty"]
    lines = checked_lines(order_lines.where(F.col("operation").isin(operations)).select(*columns))
    return lines.where(F.col("reason").isNull()).withColumn("barcode", blank_to_null("barcode"))


def write_clean_lines(clean: DataFrame, path: str) -> None:
    """Write the clean table, partitioned by order date, to a new location.

    The table is a pure function of the order lines, so a rerun into another
    folder gives the same table.
    """
    write_table(clean.withColumn("order_date", F.to_date("order_ts")), path, ["order_date"])


def daily_sku_orders(clean: DataFrame) -> DataFrame:
    """Ordered lines and units per marketplace sku and day."""
    return clean.where(F.col("operation") == ORDER) \
        .groupBy("marketplace", "mp_sku", F.to_date("order_ts").alias("order_date")) \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").alias("qty"))


def sales_velocity(order_lines: DataFrame, as_of: dt.date = config.AS_OF,
                   lookback_days: int = config.VELOCITY_LOOKBACK_DAYS,
                   divisor: int = config.VELOCITY_DIVISOR) -> DataFrame:
    """Average daily units per marketplace sku over ``as_of - lookback ...``.

    The window has no upper bound and counts every operation; the divisor is
    fixed, so the default sums four dates and divides by three.
    """
    since = days_before(as_of, lookback_days)
    recent = order_lines.where(F.col("order_ts") >= F.lit(since).cast("timestamp_ntz")) \
        .select("line_id", "marketplace", "wb_sku", "ozon_sku", "qty")
    lines = one_per_line(recent).withColumn("mp_sku", marketplace_sku()).where(F.col("mp_sku").isNotNull())
    agg = lines.groupBy("marketplace", "mp_sku").agg(F.coalesce(F.sum("qty"), F.lit(0)).alias("qty_sum"))
    velocity = F.round(F.col("qty_sum").cast("decimal(20,0)") / F.lit(divisor).cast("decimal(10,0)"), 1)
    return agg.withColumn("velocity", velocity.cast("decimal(12,1)"))


def sales_trend(order_lines: DataFrame) -> DataFrame:
    """Daily ordered units per article with the direction from its previous day.

    The window runs over the per-(article, day) totals, so a partition holds
    at most one row per calendar day however hot the article is.
    """
    from bazaar.operators.windows import trend

    orders = order_lines.where((F.col("operation") == ORDER) & F.col("article").isNotNull()) \
        .select("line_id", "article", "order_ts", "qty")
    daily = one_per_line(orders).groupBy("article", F.to_date("order_ts").alias("order_date")) \
        .agg(F.sum(F.coalesce(F.col("qty"), F.lit(0))).alias("qty"))
    return trend(daily, "qty", "order_date", ["article"])


def top_articles_by_qty(order_lines: DataFrame, as_of: dt.date = config.AS_OF, days: int = 7,
                        k: int = 10) -> DataFrame:
    """The ``k`` articles with most ordered units per marketplace over ``days``.

    ``row_number() <= k`` is planned as a window group limit, which keeps
    only the top rows of each partition before the shuffle.
    """
    lo = days_before(as_of, days - 1)
    hi = as_of + dt.timedelta(days=1)
    orders = order_lines.where((F.col("operation") == ORDER) & F.col("article").isNotNull()
                               & (F.col("order_ts") >= F.lit(lo).cast("timestamp_ntz"))
                               & (F.col("order_ts") < F.lit(hi).cast("timestamp_ntz"))) \
        .select("line_id", "marketplace", "article", "qty")
    totals = one_per_line(orders).groupBy("marketplace", "article") \
        .agg(F.sum(F.coalesce(F.col("qty"), F.lit(0))).alias("qty"))
    w = Window.partitionBy("marketplace").orderBy(F.col("qty").desc(), F.col("article").asc())
    return totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .select("marketplace", F.col("rank").cast("int").alias("rank"), "article", "qty")


# --------------------------------------------------------------------------- jobs

def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "order_lines")


def order_lines_clean_job(spark: SparkSession, base: str) -> DataFrame:
    return validate_lines(_lines(spark, base))[0]


def order_line_rejects_job(spark: SparkSession, base: str) -> DataFrame:
    return validate_lines(_lines(spark, base))[1]


def daily_sku_orders_job(spark: SparkSession, base: str) -> DataFrame:
    lines = _lines(spark, base).where(F.col("operation") == ORDER) \
        .select("line_id", "operation", "marketplace", "wb_sku", "ozon_sku", "article", "qty", "order_ts")
    return daily_sku_orders(checked_lines(lines).where(F.col("reason").isNull()))


def sales_velocity_job(spark: SparkSession, base: str) -> DataFrame:
    return sales_velocity(_lines(spark, base))


def sales_trend_job(spark: SparkSession, base: str) -> DataFrame:
    return sales_trend(_lines(spark, base))


def top_articles_by_qty_job(spark: SparkSession, base: str) -> DataFrame:
    return top_articles_by_qty(_lines(spark, base))

