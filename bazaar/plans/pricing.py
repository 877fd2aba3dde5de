"""Prices and gross margins per marketplace card.

All money is decimal and rounded half away from zero only at the end.  A
zero or missing divisor gives null (``try_divide``) instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import config
from bazaar.functions.numbers import clamp
from bazaar.functions.time import days_before
from bazaar.operators.dedup import last_per_key
from bazaar.operators.positions import with_positions
from bazaar.plans.orders import ORDER, ORDER_LINES_CLEAN_SQL, OZON, WB, clean_units
from bazaar.sources.tables import read_table

# Last-mile fee: 5.5% of the price, bounded to [20, 500].
LAST_MILE_RATE = Decimal("0.055")
LAST_MILE_MIN = Decimal("20")
LAST_MILE_MAX = Decimal("500")


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
WB_EFFECTIVE_PRICE_SQL = """
SELECT mp_sku AS wb_sku, price, discount, actual_ts,
       CAST(price - price * discount / 100 AS DECIMAL(20, 6)) AS effective_price
FROM (
  SELECT *, row_number() OVER (PARTITION BY mp_sku ORDER BY actual_ts DESC, price DESC) AS rn
  FROM price_snapshots
  WHERE marketplace = 'WB' AND mp_sku IS NOT NULL AND price IS NOT NULL AND price <> 0
    AND CAST(actual_ts AS DATE) >= DATE '2026-08-28')
WHERE rn = 1
"""

OZON_LATEST_PRICE_SQL = """
WITH p AS (SELECT mp_sku AS product_id, price, actual_ts,
                  row_number() OVER (PARTITION BY mp_sku ORDER BY actual_ts DESC, price DESC) AS rn
           FROM price_snapshots WHERE marketplace = 'OZON' AND mp_sku IS NOT NULL AND price IS NOT NULL),
c AS (SELECT product_id, fbo_sku, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, fbo_sku DESC) AS rn
      FROM card_info WHERE fbo_sku IS NOT NULL AND fbo_sku <> 0)
SELECT p.product_id, c.fbo_sku, p.price, p.actual_ts FROM p LEFT JOIN c ON c.product_id = p.product_id AND c.rn = 1
WHERE p.rn = 1
"""


MARGIN_SHARE_DRIFT_SQL = """
WITH l AS (""" + ORDER_LINES_CLEAN_SQL + """),
u AS (SELECT mp_sku AS sku, SUM(qty) FILTER (operation = 'Заказ') AS o, SUM(qty) FILTER (operation = 'Выкуп') AS b,
             SUM(qty) FILTER (operation = 'Возврат') AS r FROM l WHERE marketplace = 'OZON' GROUP BY 1),
c AS (SELECT DISTINCT sku, barcode, buyout_share, return_share FROM margin_coefficients WHERE marketplace = 'OZON')
SELECT c.*, COALESCE(o, 0) AS ordered, COALESCE(b, 0) AS bought_out, COALESCE(r, 0) AS returned,
       COALESCE(b, 0) / o AS seen_buyout_share, COALESCE(r, 0) / o AS seen_return_share
FROM c LEFT JOIN u USING (sku)
"""

SKU_ABC_CLASSES_SQL = """
WITH l AS (""" + ORDER_LINES_CLEAN_SQL + """), w AS (""" + WB_EFFECTIVE_PRICE_SQL + """), o AS (""" + OZON_LATEST_PRICE_SQL + """),
op AS (SELECT * FROM o WHERE fbo_sku IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY fbo_sku ORDER BY actual_ts DESC, price DESC, product_id DESC) = 1),
p AS (SELECT 'WB' AS marketplace, wb_sku AS mp_sku, effective_price AS price FROM w UNION ALL SELECT 'OZON', fbo_sku, price FROM op),
u AS (SELECT marketplace, mp_sku, SUM(qty) AS qty FROM l WHERE operation = 'Заказ' GROUP BY 1, 2),
r AS (SELECT u.*, CAST(qty AS DECIMAL(12,0)) * CAST(price AS DECIMAL(20,6)) AS revenue FROM u LEFT JOIN p USING (marketplace, mp_sku)),
s AS (SELECT *, row_number() OVER w AS position, SUM(revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS reached,
             SUM(revenue) OVER (PARTITION BY marketplace) AS whole
      FROM r WINDOW w AS (PARTITION BY marketplace ORDER BY revenue DESC NULLS LAST, mp_sku))
SELECT marketplace, mp_sku, qty, revenue, position,
       CASE WHEN revenue IS NOT NULL AND whole <> 0 THEN CAST(reached AS DOUBLE) / CAST(whole AS DOUBLE) END AS cum_share,
       CASE WHEN revenue IS NULL OR whole = 0 THEN NULL WHEN (reached - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (reached - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM s
"""


def wb_effective_price(prices: DataFrame, as_of: dt.date = config.AS_OF, days: int = 3) -> DataFrame:
    """Latest recent WB price per card with the seller discount applied."""
    since = days_before(as_of, days)
    rows = prices.where((F.col("marketplace") == "WB") & F.col("mp_sku").isNotNull()
                        & F.col("price").isNotNull() & (F.col("price") != 0)
                        & (F.col("actual_ts") >= F.lit(since).cast("timestamp_ntz")))
    latest = last_per_key(rows.select("mp_sku", "price", "discount", "actual_ts"), ["mp_sku"],
                          ["actual_ts", "price"])
    effective = F.when(F.col("discount").isNotNull(),
                       F.col("price") - F.col("price") * F.col("discount") / F.lit(100))
    return latest.select(F.col("mp_sku").alias("wb_sku"), "price", "discount", "actual_ts",
                         effective.cast("decimal(20,6)").alias("effective_price"))


def ozon_latest_price(prices: DataFrame, cards: DataFrame) -> DataFrame:
    """Newest Ozon seller price per product with the product's FBO sku."""
    rows = prices.where((F.col("marketplace") == "OZON") & F.col("mp_sku").isNotNull()
                        & F.col("price").isNotNull()).select("mp_sku", "price", "actual_ts")
    latest = last_per_key(rows, ["mp_sku"], ["actual_ts", "price"]) \
        .withColumnRenamed("mp_sku", "product_id")
    skus = cards.where(F.col("fbo_sku").isNotNull() & (F.col("fbo_sku") != 0)) \
        .select("product_id", "fbo_sku", "updated_at")
    newest_sku = last_per_key(skus, ["product_id"], ["updated_at", "fbo_sku"]).select("product_id", "fbo_sku")
    return latest.join(newest_sku, "product_id", "left").select("product_id", "fbo_sku", "price", "actual_ts")


def last_mile_fee(x: Column) -> Column:
    """5.5% of ``x`` bounded to [20, 500]; null for null."""
    return clamp(x * F.lit(LAST_MILE_RATE), LAST_MILE_MIN, LAST_MILE_MAX)


def wb_margin(coefficients: DataFrame, effective: DataFrame) -> DataFrame:
    """Margin percent of each distinct WB coefficient row at the effective price."""
    coef = coefficients.where(F.col("marketplace") == "WB").distinct()
    p = effective.select(F.col("wb_sku").alias("sku"), F.col("effective_price").alias("p"))
    joined = coef.join(p, "sku", "left")
    ratio = F.try_divide(F.col("p") * F.col("a") + F.col("b"), F.col("p"))
    margin = F.when(F.col("p").isNull() | (F.col("p") == 0) | F.col("b").isNull(), F.lit(None)) \
        .otherwise(F.round(ratio * F.lit(100), 1))
    return joined.select("sku", "barcode", "a", "b", F.col("p").cast("decimal(20,6)").alias("p"),
                         margin.cast("decimal(12,1)").alias("margin"))


def ozon_sku_price(latest_prices: DataFrame) -> DataFrame:
    """Newest price ``p`` of each FBO sku."""
    return last_per_key(latest_prices.where(F.col("fbo_sku").isNotNull())
                        .select("fbo_sku", "price", "actual_ts", "product_id"),
                        ["fbo_sku"], ["actual_ts", "price", "product_id"]) \
        .select(F.col("fbo_sku").alias("sku"), F.col("price").alias("p"))


def ozon_margin(coefficients: DataFrame, latest_prices: DataFrame) -> DataFrame:
    """Margin percent of each distinct Ozon coefficient row, with the
    last-mile fee difference scaled by returns over buyouts."""
    coef = coefficients.where(F.col("marketplace") == "OZON").distinct()
    joined = coef.join(ozon_sku_price(latest_prices), "sku", "left") \
        .withColumn("fee_base", last_mile_fee(F.col("base_price"))) \
        .withColumn("fee_price", last_mile_fee(F.col("p")))
    # Over one divisor, so that only the final quotient is rounded.
    fees = (F.col("fee_base") - F.col("fee_price")).cast("decimal(16,6)") * (F.col("buyout_share") + F.col("return_share"))
    numer = (F.col("a") * F.col("p") + F.col("b")) * F.col("buyout_share") + fees
    margin = F.when(F.col("p").isNull() | (F.col("p") == 0) | F.col("buyout_share").isNull()
                    | (F.col("buyout_share") == 0), F.lit(None)) \
        .otherwise(F.round(F.try_divide(numer * F.lit(100), F.col("p") * F.col("buyout_share")), 1))
    return joined.select("sku", "barcode", F.col("p").cast("decimal(12,2)").alias("p"),
                         F.col("fee_base").cast("decimal(20,4)").alias("fee_base"),
                         F.col("fee_price").cast("decimal(20,4)").alias("fee_price"),
                         margin.cast("decimal(12,1)").alias("margin"))


def margins_by_product(wb_margins: DataFrame, ozon_margins: DataFrame) -> DataFrame:
    """Price and smallest known margin of each marketplace sku and barcode."""
    both = wb_margins.select(F.lit(WB).alias("marketplace"), "sku", "barcode", "p", "margin") \
        .unionByName(ozon_margins.select(F.lit(OZON).alias("marketplace"), "sku", "barcode", F.col("p").cast("decimal(20,6)"), "margin"))
    return both.groupBy("marketplace", F.col("sku").alias("mp_sku"), "barcode") \
        .agg(F.max("p").alias("p"), F.min("margin").alias("margin"))


def gross_profit_by_brand(order_lines: DataFrame, margins: DataFrame) -> DataFrame:
    """Revenue and gross profit of all ordered units at today's prices and margins.

    Lines are added up per product before they meet the margins.  Units without a
    known margin count in ``qty`` only.
    """
    product = ["marketplace", "mp_sku", "barcode"]
    units = clean_units(order_lines, [ORDER]).groupBy("brand", *product).agg(F.sum("qty").alias("qty"))
    priced = units.join(margins.where(F.col("margin").isNotNull()), product, "left")
    valued = F.when(F.col("margin").isNotNull(), F.col("qty"))
    revenue = valued * F.col("p").cast("double")
    return priced.groupBy("brand", "marketplace").agg(
        F.sum("qty").alias("qty"), F.coalesce(F.sum(valued), F.lit(0)).alias("valued_qty"),
        F.sum(revenue).alias("revenue"), F.sum(revenue * F.col("margin").cast("double") / 100).alias("gross_profit"))


def sku_abc_classes(order_lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Products of each marketplace by ordered revenue, split into classes.

    Class A has the products before which less than 80 % of the marketplace's revenue
    lies, B those up to 95 %.  ``prices`` has ``marketplace``, ``mp_sku`` and ``price``;
    products without a price come last and have no class.
    """
    sku = ["marketplace", "mp_sku"]
    units = clean_units(order_lines, [ORDER]).groupBy(*sku).agg(F.sum("qty").alias("qty"))
    revenue = F.col("qty").cast("decimal(17,0)") * F.col("price").cast("decimal(20,6)")
    rows = units.join(prices, sku, "left").select(*sku, "qty", revenue.cast("decimal(38,6)").alias("revenue"))
    ranked = with_positions(rows, [F.desc_nulls_last("revenue"), F.asc("mp_sku")], ["marketplace"], {"reached": "revenue"})
    whole = ranked.groupBy("marketplace").agg(F.sum("revenue").cast("decimal(38,6)").alias("whole"))
    share = F.when(F.col("revenue").isNotNull() & (F.col("whole") != 0), F.col("reached").cast("double") / F.col("whole").cast("double"))
    before = (F.col("reached") - F.col("revenue")) * 100
    abc = F.when(before < F.col("whole") * 80, "A").when(before < F.col("whole") * 95, "B").otherwise("C")
    return ranked.join(whole, "marketplace").select(*sku, "qty", "revenue", "position", share.alias("cum_share"), F.when(share.isNotNull(), abc).alias("abc_class"))


def margin_share_drift(coefficients: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Stored buyout and return shares of Ozon skus beside those of the order lines.

    Large gaps show coefficients that should be calculated again.
    """
    stored = coefficients.where(F.col("marketplace") == OZON).select("sku", "barcode", "buyout_share", "return_share").distinct()
    kinds = {"ordered": ORDER, "bought_out": "Выкуп", "returned": "Возврат"}
    seen = clean_units(order_lines.where(F.col("marketplace") == OZON), list(kinds.values())).groupBy(F.col("mp_sku").alias("sku")) \
        .agg(*[F.sum(F.when(F.col("operation") == kind, F.col("qty"))).alias(name) for name, kind in kinds.items()])
    out = stored.join(seen, "sku", "left").select(*stored.columns, *[F.coalesce(c, F.lit(0)).alias(c) for c in kinds])
    return out.select("*", F.try_divide(F.col("bought_out").cast("double"), "ordered").alias("seen_buyout_share"),
                      F.try_divide(F.col("returned").cast("double"), "ordered").alias("seen_return_share"))


# --------------------------------------------------------------------------- jobs

def wb_effective_price_job(spark: SparkSession, base: str) -> DataFrame:
    return wb_effective_price(read_table(spark, base, "price_snapshots"))


def ozon_latest_price_job(spark: SparkSession, base: str) -> DataFrame:
    return ozon_latest_price(read_table(spark, base, "price_snapshots"), read_table(spark, base, "card_info"))


def wb_margin_job(spark: SparkSession, base: str) -> DataFrame:
    return wb_margin(read_table(spark, base, "margin_coefficients"), wb_effective_price_job(spark, base))


def ozon_margin_job(spark: SparkSession, base: str) -> DataFrame:
    return ozon_margin(read_table(spark, base, "margin_coefficients"), ozon_latest_price_job(spark, base))


def sku_prices_job(spark: SparkSession, base: str) -> DataFrame:
    """Today's price of each WB card and Ozon sku."""
    wb = wb_effective_price_job(spark, base).select(F.lit(WB).alias("marketplace"), F.col("wb_sku").alias("mp_sku"), F.col("effective_price").alias("price"))
    ozon = ozon_sku_price(ozon_latest_price_job(spark, base)).select(F.lit(OZON).alias("marketplace"), F.col("sku").alias("mp_sku"), F.col("p").alias("price"))
    return wb.unionByName(ozon)


def sku_abc_classes_job(spark: SparkSession, base: str) -> DataFrame:
    return sku_abc_classes(read_table(spark, base, "order_lines"), sku_prices_job(spark, base))


def gross_profit_by_brand_job(spark: SparkSession, base: str) -> DataFrame:
    margins = margins_by_product(wb_margin_job(spark, base), ozon_margin_job(spark, base))
    return gross_profit_by_brand(read_table(spark, base, "order_lines"), margins)


def margin_share_drift_job(spark: SparkSession, base: str) -> DataFrame:
    return margin_share_drift(read_table(spark, base, "margin_coefficients"), read_table(spark, base, "order_lines"))
