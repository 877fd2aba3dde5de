"""Content audits: Ozon content rating and media gaps of WB and Ozon cards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import config
from bazaar.functions.json import is_json_array
from bazaar.functions.numbers import parse_whole
from bazaar.functions.text import strip
from bazaar.operators.dedup import first_per_key, last_per_key
from bazaar.operators.windows import batch_keys, join_strings
from bazaar.plans.stock import first_shipment
from bazaar.sources.api_pages import flatten_ratings, ozon_rating_products
from bazaar.sources.tables import read_table

# Rating condition descriptions the report reads (exact text).
VIDEO_CONDITION = "Добавлено видео"
THREE_IMAGES_CONDITION = "Добавлено 3 изображения и более"

# Labels of the media states.
PHOTO_ADDED = "Фото добавлено"
NOT_SHIPPED_YET = "Еще не отгружен"

RATING_COLUMNS = ["sku", "rating", "group_key", "group_name", "group_rating", "condition_key",
                  "description", "fulfilled"]


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
WATCHLIST_SKUS_SQL = """
SELECT DISTINCT CAST(trim(cells[3]) AS BIGINT) AS sku
FROM sheet_rows
WHERE sheet = 'watchlist' AND row_no > 0 AND regexp_full_match(trim(cells[3]), '[+-]?[0-9]+')
"""

RATING_REQUEST_BATCHES_SQL = """
WITH s AS (SELECT DISTINCT legal_entity, fbo_sku FROM product_catalog WHERE fbo_sku IS NOT NULL AND fbo_sku <> 0),
n AS (SELECT *, CAST(row_number() OVER (PARTITION BY legal_entity ORDER BY fbo_sku) // 100 AS INTEGER) AS batch FROM s)
SELECT legal_entity, batch, COUNT(*) AS sku_count,
       string_agg(chr(39) || CAST(fbo_sku AS VARCHAR) || chr(39), ',' ORDER BY fbo_sku) AS sku_list
FROM n GROUP BY 1, 2
"""

WB_MEDIA_FLAGS_SQL = """
WITH l AS (SELECT wb_sku, max(updated_at) AS m FROM wb_cards GROUP BY 1),
t AS (SELECT c.* FROM wb_cards c JOIN l ON c.wb_sku = l.wb_sku AND c.updated_at = l.m)
SELECT wb_sku, max(imt_id) AS imt_id,
  bool_or(COALESCE(contains(media_files, 'jpg'), false)) AS has_photo,
  bool_or(COALESCE(contains(media_files, 'mp4'), false)) AS has_video,
  CAST(max(CASE WHEN json_valid(media_files) AND json_type(media_files) = 'ARRAY' THEN json_array_length(media_files) ELSE 0 END) AS INTEGER) AS media_count
FROM t GROUP BY 1
"""

CONDITION_MATRIX_SQL = """
WITH p AS (SELECT page_id, fetched_at, unnest(from_json(body, '{"products":[{"sku":"BIGINT","rating":"DOUBLE","groups":[{"key":"VARCHAR","conditions":[{"key":"VARCHAR","description":"VARCHAR","fulfilled":"BOOLEAN"}]}]}]}').products) AS pr
           FROM api_pages WHERE source = 'ozon' AND endpoint = 'product/rating-by-sku' AND json_valid(body)),
g AS (SELECT page_id, fetched_at, pr.sku AS sku, pr.rating AS rating, unnest(pr.groups) AS gr FROM p),
c AS (SELECT page_id, fetched_at, sku, rating, gr.key AS gk, unnest(gr.conditions) AS co FROM g),
f AS (SELECT *, row_number() OVER (PARTITION BY sku, gk, co.key ORDER BY fetched_at DESC, page_id DESC) AS rn FROM c)
SELECT sku, arg_max(rating, (fetched_at, page_id)) AS rating,
  COALESCE(bool_or(co.description = 'Добавлено видео' AND COALESCE(co.fulfilled, false)), false) AS has_video,
  COALESCE(bool_or(co.description = 'Добавлено 3 изображения и более' AND COALESCE(co.fulfilled, false)), false) AS has_three_images
FROM f WHERE rn = 1 GROUP BY 1
"""

WB_CONTENT_REPORT_SQL = """
WITH flags AS (
WITH l AS (SELECT wb_sku, max(updated_at) AS m FROM wb_cards GROUP BY 1),
t AS (SELECT c.* FROM wb_cards c JOIN l ON c.wb_sku = l.wb_sku AND c.updated_at = l.m)
SELECT wb_sku, max(imt_id) AS imt_id,
  bool_or(COALESCE(contains(media_files, 'jpg'), false)) AS has_photo,
  bool_or(COALESCE(contains(media_files, 'mp4'), false)) AS has_video,
  CAST(max(CASE WHEN json_valid(media_files) AND json_type(media_files) = 'ARRAY' THEN json_array_length(media_files) ELSE 0 END) AS INTEGER) AS media_count
FROM t GROUP BY 1
),
fs AS (SELECT barcode, min(ship_date) AS first_ship_date FROM erp_shipments WHERE barcode IS NOT NULL AND barcode <> '' GROUP BY 1),
cat AS (SELECT wb_sku, barcode, marketplace_article, min(brand) AS brand FROM product_catalog
        WHERE wb_sku IS NOT NULL AND brand IS NOT NULL AND barcode IS NOT NULL GROUP BY 1, 2, 3),
j AS (SELECT f.wb_sku, c.barcode, c.marketplace_article, c.brand, f.has_photo, f.has_video, fs.first_ship_date,
             DATE '2026-08-31' - fs.first_ship_date AS gap
      FROM flags f JOIN cat c ON c.wb_sku = f.wb_sku LEFT JOIN fs ON fs.barcode = c.barcode)
SELECT wb_sku, barcode, marketplace_article, brand, has_photo, has_video, first_ship_date,
  CAST(CASE WHEN has_video THEN 0 WHEN gap >= 0 THEN gap END AS INTEGER) AS video_days,
  CASE WHEN NOT has_video AND gap < 0 THEN 'Еще не отгружен' END AS video_state,
  CAST(CASE WHEN NOT has_photo AND gap >= 0 THEN gap END AS INTEGER) AS photo_days,
  CASE WHEN has_photo THEN 'Фото добавлено' WHEN gap < 0 THEN 'Еще не отгружен' END AS photo_state
FROM j
"""

OZON_CONTENT_REPORT_SQL = """
WITH w AS (SELECT DISTINCT CAST(trim(cells[3]) AS BIGINT) AS sku FROM sheet_rows
           WHERE sheet = 'watchlist' AND row_no > 0 AND regexp_full_match(trim(cells[3]), '[+-]?[0-9]+')),
m AS (
WITH p AS (SELECT page_id, fetched_at, unnest(from_json(body, '{"products":[{"sku":"BIGINT","rating":"DOUBLE","groups":[{"key":"VARCHAR","conditions":[{"key":"VARCHAR","description":"VARCHAR","fulfilled":"BOOLEAN"}]}]}]}').products) AS pr
           FROM api_pages WHERE source = 'ozon' AND endpoint = 'product/rating-by-sku' AND json_valid(body)),
g AS (SELECT page_id, fetched_at, pr.sku AS sku, pr.rating AS rating, unnest(pr.groups) AS gr FROM p),
c AS (SELECT page_id, fetched_at, sku, rating, gr.key AS gk, unnest(gr.conditions) AS co FROM g),
f AS (SELECT *, row_number() OVER (PARTITION BY sku, gk, co.key ORDER BY fetched_at DESC, page_id DESC) AS rn FROM c)
SELECT sku, arg_max(rating, (fetched_at, page_id)) AS rating,
  COALESCE(bool_or(co.description = 'Добавлено видео' AND COALESCE(co.fulfilled, false)), false) AS has_video,
  COALESCE(bool_or(co.description = 'Добавлено 3 изображения и более' AND COALESCE(co.fulfilled, false)), false) AS has_three_images
FROM f WHERE rn = 1 GROUP BY 1
),
fs AS (SELECT barcode, min(ship_date) AS first_ship_date FROM erp_shipments WHERE barcode IS NOT NULL AND barcode <> '' GROUP BY 1),
cat AS (SELECT * FROM (SELECT fbo_sku AS sku, brand, marketplace_article, legal_entity, category, barcode,
          row_number() OVER (PARTITION BY fbo_sku, brand ORDER BY (barcode IS NULL OR barcode = ''), barcode,
                                                              marketplace_article, legal_entity, category) AS rn
        FROM product_catalog WHERE fbo_sku IS NOT NULL) WHERE rn = 1),
j AS (SELECT w.sku, c.brand, c.marketplace_article, c.legal_entity, c.category, m.rating, m.has_video,
             m.has_three_images, fs.first_ship_date, DATE '2026-08-31' - fs.first_ship_date AS gap
      FROM w LEFT JOIN m ON m.sku = w.sku LEFT JOIN cat c ON c.sku = w.sku LEFT JOIN fs ON fs.barcode = c.barcode)
SELECT sku, brand, marketplace_article, legal_entity, category, rating, has_video, has_three_images, first_ship_date,
  CAST(CASE WHEN has_video THEN 0 WHEN NOT has_video AND gap >= 0 THEN gap END AS INTEGER) AS video_days,
  CASE WHEN NOT has_video AND gap < 0 THEN 'Еще не отгружен' END AS video_state,
  CAST(CASE WHEN NOT has_three_images AND gap >= 0 THEN gap END AS INTEGER) AS photo_days,
  CASE WHEN has_three_images THEN 'Фото добавлено' WHEN NOT has_three_images AND gap < 0 THEN 'Еще не отгружен' END AS photo_state
FROM j
"""


_RATING_ROWS_SQL = """WITH p AS (SELECT page_id, fetched_at, unnest(from_json(body, '{"products":[{"sku":"BIGINT","rating":"DOUBLE","groups":[{"key":"VARCHAR","name":"VARCHAR","rating":"DOUBLE","conditions":[{"key":"VARCHAR","description":"VARCHAR","fulfilled":"BOOLEAN"}]}]}]}').products) AS pr
           FROM api_pages WHERE source = 'ozon' AND endpoint = 'product/rating-by-sku' AND json_valid(body) AND json_type(body) = 'OBJECT'),
g AS (SELECT page_id, fetched_at, pr.sku AS sku, pr.rating AS rating, unnest(pr.groups) AS gr FROM p),
c AS (SELECT page_id, fetched_at, sku, rating, gr.key AS group_key, gr.name AS group_name, gr.rating AS group_rating,
             unnest(gr.conditions) AS co FROM g),
flat AS (SELECT page_id, fetched_at, sku, rating, group_key, group_name, group_rating, co.key AS condition_key,
                co.description AS description, co.fulfilled AS fulfilled FROM c)"""

RATING_CONDITIONS_SQL = _RATING_ROWS_SQL + """
SELECT sku, rating, group_key, group_name, group_rating, condition_key, description, fulfilled FROM (
  SELECT *, row_number() OVER (PARTITION BY sku, group_key, condition_key ORDER BY fetched_at DESC, page_id DESC) AS rn FROM flat)
WHERE rn = 1
"""

RATING_DETAIL_REFRESH_SQL = _RATING_ROWS_SQL + """,
lastp AS (SELECT pr.sku AS sku, arg_max(page_id, (fetched_at, page_id)) AS page_id FROM p GROUP BY 1)
SELECT f.sku, rating, group_key, group_name, group_rating, condition_key, description, fulfilled
FROM flat f JOIN lastp l ON f.sku = l.sku AND f.page_id = l.page_id
"""

CONTENT_GAP_BY_BRAND_SQL = "WITH r AS (" + OZON_CONTENT_REPORT_SQL + """)
SELECT brand, COUNT(*) AS products, COUNT(*) FILTER (WHERE has_video = false) AS no_video,
       COUNT(*) FILTER (WHERE has_three_images = false) AS no_photo, max(video_days) AS max_video_days,
       max(photo_days) AS max_photo_days
FROM r WHERE brand IS NOT NULL GROUP BY 1
"""


# --------------------------------------------------------------------------- Ozon rating

def latest_rating_rows(pages: DataFrame) -> DataFrame:
    """Flattened rating rows, one per (sku, group, condition), from the latest
    page carrying that condition; keeps fetched_at and page_id."""
    flat = flatten_ratings(ozon_rating_products(pages))
    return last_per_key(flat, ["sku", "group_key", "condition_key"], ["fetched_at", "page_id"])


def rating_conditions(pages: DataFrame) -> DataFrame:
    """One row per (sku, group, condition); the latest page wins a repeat."""
    return latest_rating_rows(pages).select(*RATING_COLUMNS)


def rating_detail_refresh(pages: DataFrame) -> DataFrame:
    """Detail table after applying every rating page in fetch order.

    Each page replaces all stored rows of the skus it carries, so a sku's
    rows are exactly those of the last page that carried it.  That closed
    form is computed directly: the last page per sku (a small aggregate),
    then a semi join of the flattened rows against it.
    """
    products = ozon_rating_products(pages)
    page_order = F.struct("fetched_at", "page_id")
    last_page = products.groupBy("sku").agg(F.max(page_order).alias("__last")) \
        .select("sku", F.col("__last.page_id").alias("page_id"))
    flat = flatten_ratings(products)
    return flat.join(last_page, ["sku", "page_id"], "left_semi").select(*RATING_COLUMNS)


def condition_matrix(conditions: DataFrame) -> DataFrame:
    """Per sku: rating and whether the video / three-image conditions hold.

    ``conditions`` are rating rows; when they carry ``fetched_at`` and
    ``page_id`` the rating comes from the newest of them.
    """
    video = (F.col("description") == VIDEO_CONDITION) & F.coalesce(F.col("fulfilled"), F.lit(False))
    images = (F.col("description") == THREE_IMAGES_CONDITION) & F.coalesce(F.col("fulfilled"), F.lit(False))
    if "fetched_at" in conditions.columns:
        rating = F.max_by("rating", F.struct("fetched_at", "page_id"))
    else:
        rating = F.max("rating")
    return conditions.groupBy("sku").agg(
        rating.alias("rating"),
        F.coalesce(F.bool_or(video), F.lit(False)).alias("has_video"),
        F.coalesce(F.bool_or(images), F.lit(False)).alias("has_three_images"))


def condition_matrix_from_pages(pages: DataFrame) -> DataFrame:
    return condition_matrix(latest_rating_rows(pages))


def watchlist_skus(sheet_rows: DataFrame, sheet: str = "watchlist", position: int = 3) -> DataFrame:
    """Distinct whole-number skus of the watchlist's third column."""
    rows = sheet_rows.where((F.col("sheet") == sheet) & (F.col("row_no") > 0))
    cell = F.try_element_at("cells", F.lit(position))
    return rows.select(parse_whole(strip(cell)).alias("sku")).where(F.col("sku").isNotNull()).distinct()


# --------------------------------------------------------------------------- media gaps

def media_days(has: Column, first_ship: Column, as_of: dt.date, present_days: Column | None,
               present_state: Column | None) -> tuple[Column, Column]:
    """(days, state) of one media kind.

    Present media: ``present_days`` / ``present_state``.  Missing media: days
    since the first shipment; a negative count means not shipped yet; an
    unknown count stays null.
    """
    gap = F.datediff(F.lit(as_of), first_ship)
    missing_days = F.when(gap >= 0, gap)
    missing_state = F.when(gap < 0, F.lit(NOT_SHIPPED_YET))
    days = F.when(has, present_days).when(~has, missing_days)
    state = F.when(has, present_state).when(~has, missing_state)
    return days.cast("int"), state.cast("string")


def ozon_content_report(watchlist: DataFrame, matrix: DataFrame, catalog: DataFrame,
                        shipments: DataFrame, as_of: dt.date = config.AS_OF) -> DataFrame:
    """Watchlisted Ozon skus with rating, media conditions and media gaps.

    The watchlist is the preserved side: every listed sku gives a row even
    when nothing matches.  Catalog rows are cut to one per (fbo_sku, brand),
    the one with the smallest non-blank barcode.
    """
    cat = catalog.where(F.col("fbo_sku").isNotNull()).select(
        F.col("fbo_sku").alias("sku"), "brand", "marketplace_article", "legal_entity", "category", "barcode")
    blank_last = F.struct((F.col("barcode").isNull() | (F.col("barcode") == "")).alias("b"), F.col("barcode"))
    cat_one = first_per_key(cat.withColumn("__o", blank_last), ["sku", "brand"],
                            ["__o", "marketplace_article", "legal_entity", "category"]).drop("__o")
    first = first_shipment(shipments)
    rows = watchlist.join(matrix, "sku", "left").join(cat_one, "sku", "left") \
        .join(first, "barcode", "left")
    video_days, video_state = media_days(F.col("has_video"), F.col("first_ship_date"), as_of,
                                         F.lit(0), F.lit(None).cast("string"))
    photo_days, photo_state = media_days(F.col("has_three_images"), F.col("first_ship_date"), as_of,
                                         F.lit(None).cast("int"), F.lit(PHOTO_ADDED))
    return rows.select("sku", "brand", "marketplace_article", "legal_entity", "category", "rating",
                       "has_video", "has_three_images", "first_ship_date",
                       video_days.alias("video_days"), video_state.alias("video_state"),
                       photo_days.alias("photo_days"), photo_state.alias("photo_state"))


def content_gap_by_brand(report: DataFrame) -> DataFrame:
    rows = report.where(F.col("brand").isNotNull())
    return rows.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("has_video") == F.lit(False), 1)).alias("no_video"),
        F.count(F.when(F.col("has_three_images") == F.lit(False), 1)).alias("no_photo"),
        F.max("video_days").alias("max_video_days"),
        F.max("photo_days").alias("max_photo_days"))


def media_flags(media: Column) -> tuple[Column, Column]:
    """(has_photo, has_video): case-sensitive 'jpg' / 'mp4' substrings."""
    return (F.coalesce(media.contains("jpg"), F.lit(False)),
            F.coalesce(media.contains("mp4"), F.lit(False)))


def wb_media_flags(cards: DataFrame) -> DataFrame:
    """Media flags per WB card from its latest rows (tied rows: any flag, max count)."""
    has_photo, has_video = media_flags(F.col("media_files"))
    count = F.when(is_json_array("media_files"), F.json_array_length("media_files")).otherwise(F.lit(0))
    flagged = cards.select("wb_sku", "imt_id", "updated_at", has_photo.alias("has_photo"),
                           has_video.alias("has_video"), count.cast("int").alias("media_count"))
    latest = cards.groupBy("wb_sku").agg(F.max("updated_at").alias("updated_at"))
    tied = flagged.join(latest, ["wb_sku", "updated_at"], "left_semi")
    return tied.groupBy("wb_sku").agg(
        F.max("imt_id").alias("imt_id"), F.bool_or("has_photo").alias("has_photo"),
        F.bool_or("has_video").alias("has_video"), F.max("media_count").alias("media_count"))


def wb_content_report(cards: DataFrame, catalog: DataFrame, shipments: DataFrame,
                      as_of: dt.date = config.AS_OF) -> DataFrame:
    """WB cards with brand and barcode: media presence and media gaps."""
    flags = wb_media_flags(cards).select("wb_sku", "has_photo", "has_video")
    cat = catalog.where(F.col("wb_sku").isNotNull() & F.col("brand").isNotNull() & F.col("barcode").isNotNull()) \
        .select("wb_sku", "barcode", "marketplace_article", "brand")
    cat_one = first_per_key(cat, ["wb_sku", "barcode", "marketplace_article"], ["brand"])
    rows = flags.join(cat_one, "wb_sku", "inner").join(first_shipment(shipments), "barcode", "left")
    video_days, video_state = media_days(F.col("has_video"), F.col("first_ship_date"), as_of,
                                         F.lit(0), F.lit(None).cast("string"))
    photo_days, photo_state = media_days(F.col("has_photo"), F.col("first_ship_date"), as_of,
                                         F.lit(None).cast("int"), F.lit(PHOTO_ADDED))
    return rows.select("wb_sku", "barcode", "marketplace_article", "brand", "has_photo", "has_video",
                       "first_ship_date", video_days.alias("video_days"), video_state.alias("video_state"),
                       photo_days.alias("photo_days"), photo_state.alias("photo_state"))


def rating_request_batches(catalog: DataFrame, size: int = 100) -> DataFrame:
    """Ozon skus per legal entity in request batches of up to ``size``."""
    skus = catalog.where(F.col("fbo_sku").isNotNull() & (F.col("fbo_sku") != 0)) \
        .select("legal_entity", "fbo_sku")
    numbered = batch_keys(skus, "legal_entity", "fbo_sku", size)
    out = join_strings(numbered, ["legal_entity", "batch"], "fbo_sku", "sku_list")
    return out.select("legal_entity", F.col("batch").cast("int").alias("batch"),
                      F.col("__n").cast("bigint").alias("sku_count"), "sku_list")


# --------------------------------------------------------------------------- jobs

def rating_conditions_job(spark: SparkSession, base: str) -> DataFrame:
    return rating_conditions(read_table(spark, base, "api_pages"))


def rating_detail_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    return rating_detail_refresh(read_table(spark, base, "api_pages"))


def condition_matrix_job(spark: SparkSession, base: str) -> DataFrame:
    return condition_matrix_from_pages(read_table(spark, base, "api_pages"))


def watchlist_skus_job(spark: SparkSession, base: str) -> DataFrame:
    return watchlist_skus(read_table(spark, base, "sheet_rows"))


def ozon_content_report_job(spark: SparkSession, base: str) -> DataFrame:
    pages = read_table(spark, base, "api_pages")
    return ozon_content_report(watchlist_skus_job(spark, base), condition_matrix_from_pages(pages),
                               read_table(spark, base, "product_catalog"),
                               read_table(spark, base, "erp_shipments"))


def content_gap_by_brand_job(spark: SparkSession, base: str) -> DataFrame:
    return content_gap_by_brand(ozon_content_report_job(spark, base))


def wb_media_flags_job(spark: SparkSession, base: str) -> DataFrame:
    return wb_media_flags(read_table(spark, base, "wb_cards"))


def wb_content_report_job(spark: SparkSession, base: str) -> DataFrame:
    return wb_content_report(read_table(spark, base, "wb_cards"), read_table(spark, base, "product_catalog"),
                             read_table(spark, base, "erp_shipments"))


def rating_request_batches_job(spark: SparkSession, base: str) -> DataFrame:
    return rating_request_batches(read_table(spark, base, "product_catalog"))


def write_content_report(report: DataFrame, path: str) -> None:
    """Write a content report (one file, longest video gap first)."""
    from bazaar.sources.files import write_report

    key = "sku" if "sku" in report.columns else "wb_sku"
    write_report(report.orderBy(F.col("video_days").desc_nulls_last(), key), path)
