"""Low-stock report: products whose stock covers under a week of sales.

Plan shape (one lazy plan up to the alert rows):

* recent orders of the chosen blocks are reduced to one row per
  (marketplace, article, barcode, sku) *before* any join - the earliest
  order - so the hot article is pre-aggregated on every partition;
* velocity, marketplace stock, extra (edp) stock and today's bookings are
  per-key aggregates, each one shuffle (or broadcast, as AQE decides);
* cover and the threshold are computed on the small joined result, and the
  earliest order per (marketplace, article, barcode) is kept.

The alert rows are persisted once and feed the two marketplace reports and
the manager digests.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import config
from bazaar.functions.json import parse_array
from bazaar.functions.text import blank_to_null, first_token, percent_label
from bazaar.operators.dedup import first_per_key, last_per_key, nulls_last_key
from bazaar.plans.orders import ORDER, OZON, WB, marketplace_sku, sales_trend, sales_velocity
from bazaar.plans.stock import booked_today, erp_stock_by_article, receiving_main_totals
from bazaar.sources.files import write_report
from bazaar.sources.tables import read_table

ALERT_COLUMNS = ["marketplace", "article", "barcode", "mp_sku", "manager", "order_ts", "velocity",
                 "stock", "edp", "booked", "cover"]

# Columns of the order line that the written reports show, and all of their columns.
LINE_DETAILS = ["brand", "block", "warehouse", "qty"]
FILE_COLUMNS = ["file_name", "marketplace", "article", "barcode", "mp_sku", "manager", "name", "brand", "block", "warehouse",
                "qty", "mp_name", "picture", "price", "margin", "main_warehouse", "incoming", "erp_stock", "stock", "edp",
                "booked", "velocity", "cover", "trend"]

# Label of a product with no main warehouse receiving it.
NO_WAREHOUSE = "Отсутствует"

# Report columns about the marketplace itself; written under its name (wb_price).
MARKETPLACE_COLUMNS = {"mp_sku": "sku", "mp_name": "name", "picture": "picture", "price": "price", "margin": "margin",
                       "stock": "stock", "velocity": "velocity"}


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
LOW_STOCK_REPORT_SQL = """
WITH lines AS (SELECT DISTINCT ON (line_id) * FROM order_lines),
l AS (SELECT *, CASE WHEN marketplace='WB' THEN TRY_CAST(trim(wb_sku) AS BIGINT)
                     WHEN marketplace='OZON' THEN TRY_CAST(trim(ozon_sku) AS BIGINT) END AS sku0 FROM lines),
l2 AS (SELECT *, CASE WHEN sku0 <> 0 THEN sku0 END AS mp_sku FROM l),
latest AS (SELECT max(CAST(order_ts AS DATE)) AS d FROM order_lines),
recent AS (SELECT * FROM l2 WHERE operation='Заказ' AND block IN ('Блок А','Блок Б','Блок В','Блок Г')
           AND CAST(order_ts AS DATE) >= (SELECT d FROM latest) - INTERVAL 3 DAY),
vel AS (SELECT marketplace, mp_sku, (COALESCE(SUM(qty),0)*20 + 3)//6 AS v10 FROM l2
        WHERE mp_sku IS NOT NULL AND CAST(order_ts AS DATE) >= DATE '2026-08-28' GROUP BY 1,2),
st AS (SELECT upper(source) AS marketplace, mp_sku, SUM(present) AS stock FROM stock_levels WHERE source IN ('wb','ozon') GROUP BY 1,2),
edp AS (SELECT barcode, SUM(present) AS edp FROM stock_levels WHERE source='edp' AND barcode IS NOT NULL AND barcode <> '' GROUP BY 1),
bk AS (SELECT barcode, SUM(qty) AS booked FROM erp_shipments WHERE ship_date = DATE '2026-08-31' AND qty > 0 AND barcode <> '' GROUP BY 1),
mg AS (SELECT article, min(manager) AS manager FROM product_catalog WHERE manager IS NOT NULL GROUP BY 1),
j AS (SELECT r.marketplace, r.article, r.barcode, r.mp_sku, mg.manager, r.order_ts, r.line_id, v.v10,
             COALESCE(st.stock,0) AS stock, COALESCE(edp.edp,0) AS edp, COALESCE(bk.booked,0) AS booked
      FROM recent r LEFT JOIN vel v USING (marketplace, mp_sku) LEFT JOIN st USING (marketplace, mp_sku)
      LEFT JOIN edp USING (barcode) LEFT JOIN bk USING (barcode) LEFT JOIN mg USING (article)),
c AS (SELECT *, CASE WHEN v10 > 0 THEN ((stock+edp+booked)*200 + v10) // (2*v10) END AS c10 FROM j),
k AS (SELECT *, row_number() OVER (PARTITION BY marketplace, article, barcode ORDER BY order_ts, line_id) rn FROM c WHERE c10 < 70)
SELECT marketplace, article, barcode, mp_sku, manager, order_ts, v10 / 10.0 AS velocity, stock, edp, booked,
       c10 / 10.0 AS cover
FROM k WHERE rn = 1
"""

LOW_STOCK_BY_MANAGER_SQL = """
WITH r AS (""" + LOW_STOCK_REPORT_SQL + """)
SELECT manager, marketplace, COUNT(*) AS alerts, MIN(cover) AS min_cover FROM r GROUP BY 1, 2
"""

MANAGER_EMAILS_SQL = """
WITH s AS (SELECT DISTINCT split_part(manager, ' ', 1) AS last_name FROM product_catalog WHERE manager IS NOT NULL),
c AS (SELECT DISTINCT trim(last_name) AS last_name, email FROM manager_contacts)
SELECT DISTINCT s.last_name, c.email FROM s LEFT JOIN c USING (last_name)
"""

def latest_order_day(order_lines: DataFrame) -> DataFrame:
    """One-row frame with the latest order date of the whole table."""
    return order_lines.agg(F.max(F.to_date("order_ts")).alias("__latest"))


def recent_orders(order_lines: DataFrame, blocks: Sequence[str] = config.LOW_STOCK_BLOCKS) -> DataFrame:
    """Orders of the last four days, with their marketplace sku."""
    # The window is anchored on the whole table's latest order date: a scalar
    # subquery evaluated once.
    latest = latest_order_day(order_lines).scalar()
    return order_lines.where((F.col("operation") == ORDER) & F.col("block").isin(*blocks)) \
        .where(F.to_date("order_ts") >= F.date_sub(latest, 3)) \
        .withColumn("mp_sku", marketplace_sku())


def low_stock_alerts(order_lines: DataFrame, stock_levels: DataFrame, shipments: DataFrame,
                     catalog: DataFrame, as_of: dt.date = config.AS_OF,
                     blocks: Sequence[str] = config.LOW_STOCK_BLOCKS,
                     threshold: int = config.LOW_STOCK_THRESHOLD, details: Sequence[str] = ()) -> DataFrame:
    """Alert rows: recent orders whose stock covers under ``threshold`` days.

    ``details`` are further columns of the order line that each row stands for.
    """
    recent = recent_orders(order_lines, blocks)
    # Copies of a line share every column, so the earliest order per product
    # key needs no de-duplication; this is a partial (map-side) aggregate.
    first_orders = recent.groupBy("marketplace", "article", "barcode", "mp_sku") \
        .agg(F.min(F.struct("order_ts", "line_id", *details)).alias("__first")) \
        .select("marketplace", "article", "barcode", "mp_sku", "__first.*")

    velocity = sales_velocity(order_lines, as_of).select("marketplace", "mp_sku", "velocity")
    mp_stock = stock_levels.where(F.col("source").isin("wb", "ozon")) \
        .groupBy(F.upper("source").alias("marketplace"), "mp_sku") \
        .agg(F.sum("present").alias("stock"))
    edp = stock_levels.where(F.col("source") == "edp").where(blank_to_null("barcode").isNotNull()) \
        .groupBy("barcode").agg(F.sum("present").alias("edp"))
    booked = booked_today(shipments, as_of)
    managers = catalog.where(F.col("manager").isNotNull()).groupBy("article") \
        .agg(F.min("manager").alias("manager"))

    joined = first_orders \
        .join(velocity, ["marketplace", "mp_sku"], "left") \
        .join(mp_stock, ["marketplace", "mp_sku"], "left") \
        .join(edp, "barcode", "left") \
        .join(booked, "barcode", "left") \
        .join(managers, "article", "left")
    total = F.coalesce("stock", F.lit(0)) + F.coalesce("edp", F.lit(0)) + F.coalesce("booked", F.lit(0))
    cover = F.when(F.col("velocity").isNull() | (F.col("velocity") == 0), F.lit(None)) \
        .otherwise(F.round(total.cast("decimal(20,0)") / F.col("velocity"), 1))
    scored = joined.withColumn("cover", cover.cast("decimal(12,1)")) \
        .where(F.col("cover") < threshold)
    earliest = first_per_key(scored, ["marketplace", "article", "barcode"], ["order_ts", "line_id", "mp_sku"])
    return earliest.select(
        "marketplace", "article", "barcode", "mp_sku", "manager", "order_ts", "velocity",
        F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock"),
        F.coalesce("edp", F.lit(0)).cast("bigint").alias("edp"),
        F.coalesce("booked", F.lit(0)).cast("bigint").alias("booked"),
        "cover", *details)


def product_cards(card_info: DataFrame, wb_cards: DataFrame) -> DataFrame:
    """``mp_name`` and ``picture`` of each marketplace sku, from its newest card row.

    On WB that is the newest row with a first photo (``/1.jpg``)."""
    photo = F.get(F.filter(parse_array("media_files", "string"), lambda f: F.lower(f).contains("/1.jpg")), F.lit(0))
    wb = wb_cards.select(F.lit(WB).alias("marketplace"), F.col("wb_sku").alias("mp_sku"), F.col("object_name").alias("mp_name"),
                         photo.alias("picture"), "updated_at").where(F.col("picture").isNotNull())
    ozon = card_info.where(F.col("fbo_sku") != 0).select(
        F.lit(OZON).alias("marketplace"), F.col("fbo_sku").alias("mp_sku"), F.col("name").alias("mp_name"),
        F.col("primary_image").alias("picture"), "updated_at")
    newest = -F.unix_micros(F.col("updated_at").cast("timestamp"))
    return first_per_key(wb.unionByName(ozon), ["marketplace", "mp_sku"],
                         [newest, nulls_last_key("mp_name"), nulls_last_key("picture")]).drop("updated_at")


def low_stock_files(alerts: DataFrame, order_lines: DataFrame, stock_levels: DataFrame, catalog: DataFrame,
                    prices: DataFrame, margins: DataFrame, cards: DataFrame) -> DataFrame:
    """Rows of the written reports, with the file that each belongs to.

    ``alerts`` carry ``LINE_DETAILS``; ``prices`` (``price``) are by marketplace and
    sku, ``margins`` by barcode too; ``cards`` come from ``product_cards``.
    """
    names = catalog.groupBy("article").agg(F.min("name").alias("name"))
    main = first_per_key(receiving_main_totals(stock_levels), ["article"], ["warehouse"]) \
        .select("article", F.col("warehouse").alias("main_warehouse"), "incoming")
    erp = erp_stock_by_article(stock_levels).select("article", F.col("on_hand_int").alias("erp_stock"))
    trend = sales_trend(order_lines).select("article", F.col("order_date").alias("day"), "trend")
    sku = ["marketplace", "mp_sku"]
    rows = alerts.withColumn("day", F.to_date("order_ts")) \
        .join(names, "article", "left").join(main, "article", "left").join(erp, "article", "left") \
        .join(trend, ["article", "day"], "left").join(cards, sku, "left").join(prices, sku, "left") \
        .join(margins.select(*sku, "barcode", "margin"), [*sku, "barcode"], "left")
    filled = {"main_warehouse": F.coalesce("main_warehouse", F.lit(NO_WAREHOUSE)), "margin": percent_label("margin"),
              "incoming": F.coalesce("incoming", F.lit(0)), "erp_stock": F.coalesce("erp_stock", F.lit(0)).cast("bigint"),
              "file_name": F.concat(F.lit("low_stock_"), "marketplace", F.lit(".csv")), "qty": F.col("qty").cast("bigint"),
              "price": F.col("price").cast("decimal(20,6)")}
    return rows.withColumns(filled).select(*FILE_COLUMNS)


def low_stock_report_frame(alerts: DataFrame, order_lines: DataFrame, stock_levels: DataFrame,
                           wb_margins: DataFrame | None = None,
                           ozon_margins: DataFrame | None = None) -> DataFrame:
    """Alert rows with the report's extra columns.

    Adds the main receiving warehouse ('Отсутствует' when none) and its
    incoming quantity, ERP stock of the base article, the units
    ordered lately of the article's alerted products and its sales trend, plus
    prices and margins of the sku and barcode when given.  Missing stock
    totals become 0.
    """
    main = first_per_key(receiving_main_totals(stock_levels), ["article"],
                         [-F.col("incoming"), "warehouse"]) \
        .select("article", F.col("warehouse").alias("main_warehouse"), "incoming")
    erp = erp_stock_by_article(stock_levels).select("article", F.col("on_hand_int").alias("erp_stock"))
    trend = sales_trend(order_lines).select("article", "order_date", F.col("trend").alias("sales_trend"))
    product = ["marketplace", "article", "mp_sku"]
    ordered = recent_orders(order_lines).select("line_id", "qty", *product).distinct() \
        .join(alerts.select(*product), product, "left_semi")
    totals = ordered.groupBy("article").agg(F.sum("qty").alias("article_ordered_units"))
    out = alerts.withColumn("order_date", F.to_date("order_ts")) \
        .join(main, "article", "left").join(erp, "article", "left") \
        .join(trend, ["article", "order_date"], "left").join(totals, "article", "left") \
        .withColumn("main_warehouse", F.coalesce("main_warehouse", F.lit(NO_WAREHOUSE))) \
        .withColumn("incoming", F.coalesce("incoming", F.lit(0))) \
        .withColumn("erp_stock", F.coalesce("erp_stock", F.lit(0)))
    if wb_margins is not None:
        wb = wb_margins.groupBy("sku", "barcode").agg(F.max("p").alias("wb_price"), F.max("margin").alias("wb_margin"))
        out = out.join(wb.withColumnRenamed("sku", "mp_sku").withColumn("marketplace", F.lit(WB)),
                       ["marketplace", "mp_sku", "barcode"], "left")
    if ozon_margins is not None:
        oz = ozon_margins.groupBy("sku", "barcode").agg(F.max("p").alias("ozon_price"), F.max("margin").alias("ozon_margin"))
        out = out.join(oz.withColumnRenamed("sku", "mp_sku").withColumn("marketplace", F.lit(OZON)),
                       ["marketplace", "mp_sku", "barcode"], "left")
    return out.drop("order_date")


def split_by_marketplace(report: DataFrame) -> dict[str, DataFrame]:
    """WB and OZON reports, each with its own marketplace's columns only."""
    def own(marketplace: str) -> DataFrame:
        names = {c: f"{marketplace.lower()}_{name}" for c, name in MARKETPLACE_COLUMNS.items()}
        return report.where(F.col("marketplace") == marketplace).withColumnsRenamed(names)

    return {WB: own(WB), OZON: own(OZON)}


def write_low_stock_reports(report: DataFrame, out_dir: str) -> None:
    """Write one CSV report per marketplace, shortest cover first; missing values are
    written as ``NaN``."""
    for mp, df in split_by_marketplace(report).items():
        write_report(df.drop("file_name").orderBy("cover", "article", "barcode"), f"{out_dir}/{mp}")


def low_stock_by_manager(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("manager", "marketplace") \
        .agg(F.count(F.lit(1)).alias("alerts"), F.min("cover").alias("min_cover"))


# --------------------------------------------------------------------------- managers

def contacts_by_surname(contacts: DataFrame) -> DataFrame:
    """Distinct contact rows with the surname trimmed of spaces."""
    return contacts.select(F.trim(F.col("last_name")).alias("last_name"), "email").distinct()


def manager_emails(catalog: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every distinct catalog manager surname with its addresses (right join).

    Unmatched surnames keep a null email; contacts outside the catalog drop.
    """
    surnames = catalog.where(F.col("manager").isNotNull()) \
        .select(first_token("manager", " ").alias("last_name")).distinct()
    return contacts_by_surname(contacts).join(surnames, "last_name", "right") \
        .select("last_name", "email").distinct()


def esc_col(c: F.Column) -> F.Column:
    """HTML-escape a text column (null gives '')."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        s = F.replace(s, F.lit(a), F.lit(b))
    return s


# Field labels shown on each product card of a digest, with their columns.
_CARD_FIELDS = [
    ("Маркетплейс", "marketplace"), ("Артикул", "article"), ("Баркод", "barcode"),
    ("SKU", "mp_sku"), ("Менеджер", "manager"), ("Дата заказа", "order_ts"),
    ("Продажи в день", "velocity"), ("Остаток МП", "stock"), ("ЕДП", "edp"),
    ("Забронировано", "booked"), ("Оборачиваемость, дней", "cover"),
]


def product_pictures(card_info: DataFrame, wb_cards: DataFrame) -> DataFrame:
    """The newest known picture of each marketplace sku; videos don't count."""
    files = F.filter(parse_array("media_files", "string"), lambda f: ~F.lower(f).endswith(".mp4"))
    ozon = card_info.where(F.col("fbo_sku") != 0) \
        .select(F.lit(OZON).alias("marketplace"), F.col("fbo_sku").alias("mp_sku"), blank_to_null("primary_image").alias("picture"), "updated_at")
    wb = wb_cards.select(F.lit(WB).alias("marketplace"), F.col("wb_sku").alias("mp_sku"), F.get(files, F.lit(0)).alias("picture"), "updated_at")
    known = ozon.unionByName(wb).where(F.col("picture").isNotNull())
    return last_per_key(known, ["marketplace", "mp_sku"], ["updated_at", "picture"]).drop("updated_at")


def manager_digests(alerts: DataFrame, contacts: DataFrame, pictures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(digests, rejects): one HTML body per contact address, and the alert
    surnames that have no address.  ``pictures`` come from ``product_pictures``;
    a product without one shows its sku as the link."""
    picture = F.concat(F.lit('<img src="'), esc_col(F.col("picture")), F.lit('" alt="" width="120">'))
    cards = alerts.join(pictures, ["marketplace", "mp_sku"], "left").withColumn("last_name", first_token("manager", " ")) \
        .withColumn("__html", F.concat(
            F.lit('<div class="card"><a href="'), esc_col(_product_link()), F.lit('">'),
            F.coalesce(F.when(F.col("picture").isNotNull(), picture), esc_col(F.col("mp_sku"))), F.lit("</a><table>"),
            *[F.concat(F.lit(f"<tr><th>{label}</th><td>"), esc_col(F.col(col)), F.lit("</td></tr>"))
              for label, col in _CARD_FIELDS],
            F.lit("</table></div>")))
    per_surname = cards.where(F.col("last_name").isNotNull()).groupBy("last_name").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.array_join(F.transform(
            F.array_sort(F.collect_list(F.struct("order_ts", "marketplace", "article", "barcode", "__html"))),
            lambda s: s["__html"]), "").alias("__cards"))
    addresses = contacts_by_surname(contacts).where(F.col("email").isNotNull())
    digests = addresses.join(per_surname, "last_name", "left").select(
        "last_name", "email",
        F.coalesce("alert_count", F.lit(0)).cast("bigint").alias("alert_count"),
        F.when(F.col("__cards").isNull(), F.lit("")).otherwise(F.concat(
            F.lit("<html><body><h3>Товары с низким остатком: "), esc_col(F.col("last_name")),
            F.lit("</h3>"), F.col("__cards"), F.lit("</body></html>"))).alias("body"))
    rejects = per_surname.join(addresses, "last_name", "left_anti") \
        .select("last_name", "alert_count", F.lit("no address").alias("reason"))
    return digests, rejects


def _product_link() -> F.Column:
    return F.when(F.col("marketplace") == WB,
                  F.format_string("https://www.wildberries.ru/catalog/%s/detail.aspx", F.col("mp_sku"))) \
        .otherwise(F.format_string("https://www.ozon.ru/product/%s/", F.col("mp_sku")))


# --------------------------------------------------------------------------- jobs

def _alerts(spark: SparkSession, base: str, details: Sequence[str] = ()) -> DataFrame:
    return low_stock_alerts(read_table(spark, base, "order_lines"), read_table(spark, base, "stock_levels"),
                            read_table(spark, base, "erp_shipments"), read_table(spark, base, "product_catalog"), details=details)


def _pictures(spark: SparkSession, base: str) -> DataFrame:
    return product_pictures(read_table(spark, base, "card_info"), read_table(spark, base, "wb_cards"))


def low_stock_report_job(spark: SparkSession, base: str) -> DataFrame:
    return _alerts(spark, base)


def low_stock_by_manager_job(spark: SparkSession, base: str) -> DataFrame:
    return low_stock_by_manager(_alerts(spark, base))


def manager_emails_job(spark: SparkSession, base: str) -> DataFrame:
    return manager_emails(read_table(spark, base, "product_catalog"), read_table(spark, base, "manager_contacts"))


def manager_digests_job(spark: SparkSession, base: str) -> DataFrame:
    return manager_digests(_alerts(spark, base), read_table(spark, base, "manager_contacts"), _pictures(spark, base))[0]


def low_stock_report_full_job(spark: SparkSession, base: str) -> DataFrame:
    """Alert rows with the written report's extra columns (both marketplaces)."""
    from bazaar.plans import pricing

    lines = read_table(spark, base, "order_lines")
    stock = read_table(spark, base, "stock_levels")
    return low_stock_report_frame(_alerts(spark, base), lines, stock,
                                  pricing.wb_margin_job(spark, base), pricing.ozon_margin_job(spark, base))


def _report_rows(spark: SparkSession, base: str, alerts: DataFrame) -> DataFrame:
    from bazaar.plans import pricing

    margins = pricing.margins_by_product(pricing.wb_margin_job(spark, base), pricing.ozon_margin_job(spark, base))
    return low_stock_files(alerts, read_table(spark, base, "order_lines"), read_table(spark, base, "stock_levels"),
                           read_table(spark, base, "product_catalog"), pricing.sku_prices_job(spark, base), margins,
                           product_cards(read_table(spark, base, "card_info"), read_table(spark, base, "wb_cards")))


def low_stock_report_files_job(spark: SparkSession, base: str) -> DataFrame:
    """Rows of both written low-stock reports."""
    return _report_rows(spark, base, _alerts(spark, base, LINE_DETAILS))


def publish_low_stock(spark: SparkSession, base: str, out_dir: str) -> DataFrame:
    """Compute the alert rows once, then write both marketplace reports and
    the manager digests from that stored copy.

    The alert rows and the report rows are written as tables under ``out_dir``
    and read back, so the reports and the digests reuse them instead of recomputing the plan
    (and a lost executor does not send the job back to the raw tables).
    Returns the digests.
    """
    from bazaar.sources.files import write_table

    write_table(_alerts(spark, base, LINE_DETAILS), f"{out_dir}/alerts")
    alerts = spark.read.parquet(f"{out_dir}/alerts")
    write_table(_report_rows(spark, base, alerts), f"{out_dir}/report_rows")
    write_low_stock_reports(spark.read.parquet(f"{out_dir}/report_rows"), f"{out_dir}/reports")
    digests, rejects = manager_digests(alerts, read_table(spark, base, "manager_contacts"), _pictures(spark, base))
    write_table(digests, f"{out_dir}/digests")
    write_table(rejects, f"{out_dir}/digest_rejects")
    return spark.read.parquet(f"{out_dir}/digests")
