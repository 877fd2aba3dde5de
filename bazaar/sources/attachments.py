"""Mailed partner reports: choosing messages and routing attachment files.

``attribution_rows`` holds the rows of CSV attachments already landed, one
row per CSV line with the message id, receive time and file name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.operators.dedup import last_per_key

CONVERSIONS = "partner_exports-conversions_30_day_from_install"
POSTATTR_FRAUD = "partner_exports-postattr_fraud_installs"
REALTIME_FRAUD = "partner_exports-realtime_fraud_installs"
REPORT_STEMS = (CONVERSIONS, POSTATTR_FRAUD, REALTIME_FRAUD)
FRAUD_STEMS = (POSTATTR_FRAUD, REALTIME_FRAUD)

FILE_KEY = ["message_id", "file_name"]

# Reference SQL (DuckDB dialect) over the raw tables, used by the tests.
ROUTED_REPORTS_SQL = """
WITH r AS (SELECT DISTINCT message_id, file_name, row_no, received_at FROM attribution_rows),
f AS (SELECT message_id, file_name, max(received_at) AS received_at, count(*) AS row_count,
             regexp_replace(lower(file_name), '(_[0-9]{4}-[0-9]{2}-[0-9]{2})?\\.csv$', '') AS stem
      FROM r GROUP BY 1, 2),
g AS (SELECT *, CAST(received_at AS DATE) AS received_date,
             row_number() OVER (PARTITION BY CAST(received_at AS DATE), stem ORDER BY received_at DESC, message_id DESC) AS rn
      FROM f WHERE stem IN ('partner_exports-conversions_30_day_from_install', 'partner_exports-postattr_fraud_installs',
                            'partner_exports-realtime_fraud_installs'))
SELECT received_date, stem, message_id, file_name, row_count FROM g WHERE rn = 1
"""


def file_stem(file_name: Column | str) -> Column:
    """File name lower-cased, without a trailing ``_YYYY-MM-DD.csv`` or ``.csv``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(F.lower(c), r"(_\d{4}-\d{2}-\d{2})?\.csv$", "")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Rows equal in (message, file, row number) are copies: keep one."""
    return rows.dropDuplicates(FILE_KEY + ["row_no"])


def routed_reports(rows: DataFrame, stems: Sequence[str] = REPORT_STEMS) -> DataFrame:
    """The file each (received day, report stem) load uses: the latest received,
    ties to the larger message id.  One row per (received_date, stem)."""
    files = distinct_rows(rows).groupBy(*FILE_KEY).agg(
        F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("row_count")) \
        .withColumn("stem", file_stem("file_name")).where(F.col("stem").isin(*stems)) \
        .withColumn("received_date", F.to_date("received_at"))
    chosen = last_per_key(files, ["received_date", "stem"], ["received_at", "message_id"])
    return chosen.select("received_date", "stem", "message_id", "file_name", "row_count")


def routed_rows(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Rows of the routed files, tagged with received_date and stem.

    Only rows of routed files are compared for copies.
    """
    return distinct_rows(rows.join(routes.select(*FILE_KEY, "received_date", "stem"), FILE_KEY))


# --------------------------------------------------------------------------- mailbox

def select_messages(mail: DataFrame, day, ts: str = "received_at") -> DataFrame:
    """Messages received in ``[day, day + 1)``; every one of them, no page cap."""
    start = F.lit(day).cast("timestamp_ntz")
    return mail.where((F.col(ts) >= start) & (F.col(ts) < start + F.expr("INTERVAL 1 DAY")))
