"""WB product reviews: records, recent negative reviews, per-product ratings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import config
from bazaar.functions.time import wall_clock
from bazaar.sources.api_pages import wb_review_records
from bazaar.sources.files import write_report
from bazaar.sources.tables import read_table


# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
WB_REVIEW_RECORDS_SQL = """
WITH p AS (SELECT page_id, fetched_at, unnest(json_extract(body, '$.data.feedbacks[*]')) AS f FROM api_pages
           WHERE source = 'wb' AND endpoint = 'feedbacks' AND json_valid(body) AND json_type(body) = 'OBJECT'),
r AS (SELECT json_extract_string(f, '$.id') AS review_id, CAST(json_extract(f, '$.nmId') AS BIGINT) AS sku,
             CAST(json_extract(f, '$.productValuation') AS INTEGER) AS rating,
             CAST(replace(replace(json_extract_string(f, '$.createdDate'), 'T', ' '), 'Z', '') AS TIMESTAMP) AS created_at,
             json_extract_string(f, '$.text') AS text,
             row_number() OVER (PARTITION BY json_extract_string(f, '$.id') ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM p),
rv AS (SELECT review_id, sku, rating, created_at, text FROM r WHERE rn = 1 AND review_id IS NOT NULL) SELECT * FROM rv
"""


NEGATIVE_REVIEWS_SQL = """
WITH p AS (SELECT page_id, fetched_at, unnest(json_extract(body, '$.data.feedbacks[*]')) AS f FROM api_pages
           WHERE source = 'wb' AND endpoint = 'feedbacks' AND json_valid(body) AND json_type(body) = 'OBJECT'),
r AS (SELECT json_extract_string(f, '$.id') AS review_id, CAST(json_extract(f, '$.nmId') AS BIGINT) AS sku,
             CAST(json_extract(f, '$.productValuation') AS INTEGER) AS rating,
             CAST(replace(replace(json_extract_string(f, '$.createdDate'), 'T', ' '), 'Z', '') AS TIMESTAMP) AS created_at,
             json_extract_string(f, '$.text') AS text,
             row_number() OVER (PARTITION BY json_extract_string(f, '$.id') ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM p),
rv AS (SELECT review_id, sku, rating, created_at, text FROM r WHERE rn = 1 AND review_id IS NOT NULL) SELECT * FROM rv WHERE created_at > TIMESTAMP '2026-08-31 22:00:00'
  AND created_at <= TIMESTAMP '2026-09-01 00:00:00' AND rating <= 3
"""


REVIEW_RATING_BY_SKU_SQL = """
WITH p AS (SELECT page_id, fetched_at, unnest(json_extract(body, '$.data.feedbacks[*]')) AS f FROM api_pages
           WHERE source = 'wb' AND endpoint = 'feedbacks' AND json_valid(body) AND json_type(body) = 'OBJECT'),
r AS (SELECT json_extract_string(f, '$.id') AS review_id, CAST(json_extract(f, '$.nmId') AS BIGINT) AS sku,
             CAST(json_extract(f, '$.productValuation') AS INTEGER) AS rating,
             CAST(replace(replace(json_extract_string(f, '$.createdDate'), 'T', ' '), 'Z', '') AS TIMESTAMP) AS created_at,
             json_extract_string(f, '$.text') AS text,
             row_number() OVER (PARTITION BY json_extract_string(f, '$.id') ORDER BY fetched_at DESC, page_id DESC) AS rn
      FROM p),
rv AS (SELECT review_id, sku, rating, created_at, text FROM r WHERE rn = 1 AND review_id IS NOT NULL) SELECT sku, COUNT(*) AS reviews, avg(rating) AS avg_rating,
  CAST(COUNT(*) FILTER (WHERE rating <= 3) AS DOUBLE) / NULLIF(COUNT(rating), 0) AS negative_share FROM rv GROUP BY 1
"""


def negative_reviews(reviews: DataFrame, report_time: dt.datetime = config.REVIEW_REPORT_TIME,
                     hours: int = config.REVIEW_WINDOW_HOURS,
                     max_rating: int = config.NEGATIVE_MAX_RATING) -> DataFrame:
    """Reviews rated ``max_rating`` or lower written in the ``hours`` before
    ``report_time`` (start exclusive, end inclusive)."""
    start = report_time - dt.timedelta(hours=hours)
    return reviews.where((F.col("created_at") > wall_clock(start))
                         & (F.col("created_at") <= wall_clock(report_time))
                         & (F.col("rating") <= max_rating))


def write_negative_reviews(df: DataFrame, path: str) -> None:
    """Detailed report file, newest reviews first."""
    write_report(df.orderBy(F.col("created_at").desc(), "review_id"), path)


def review_rating_by_sku(reviews: DataFrame, max_rating: int = config.NEGATIVE_MAX_RATING) -> DataFrame:
    rated = F.col("rating").isNotNull()
    return reviews.groupBy("sku").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        (F.count(F.when(rated & (F.col("rating") <= max_rating), 1)).cast("double")
         / F.nullif(F.count(F.when(rated, 1)), F.lit(0))).alias("negative_share"))


def wb_review_records_job(spark: SparkSession, base: str) -> DataFrame:
    return wb_review_records(read_table(spark, base, "api_pages"))


def negative_reviews_job(spark: SparkSession, base: str) -> DataFrame:
    return negative_reviews(wb_review_records_job(spark, base))


def review_rating_by_sku_job(spark: SparkSession, base: str) -> DataFrame:
    return review_rating_by_sku(wb_review_records_job(spark, base))
