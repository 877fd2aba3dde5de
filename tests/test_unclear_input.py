"""Unreadable or incomplete input keeps rows and never passes as a value."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bazaar.functions.json import is_json_array, is_json_object
from bazaar.functions.time import strip_timezone
from bazaar.plans.conversions import activation_rows
from bazaar.plans.pricing import ozon_margin


def test_text_after_a_value_is_unreadable(spark):
    texts = ["2026-08-01 junk", "2026-08-01 10:00:00+03:00", "2026-08-01T10:00:00Z", "2026-08-01"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in df.select(strip_timezone("t")).collect()] == [None, dt.datetime(2026, 8, 1, 10), dt.datetime(2026, 8, 1, 10), dt.datetime(2026, 8, 1)]
    df = spark.createDataFrame([('{"a":1} xyz', "[1] x"), ('{"a":1}', "[1, 2]"), ("{}", "[]")], "o string, a string")
    assert [tuple(r) for r in df.select(is_json_object("o"), is_json_array("a")).collect()] == [(False, False), (True, True), (True, True)]


def test_margin_is_rounded_once(spark):
    # 46.95 exactly, so half away from zero gives 47.0
    row = (1, "b", "OZON", Decimal("0.6"), Decimal("-174.5"), Decimal("1600"), Decimal("0.3"), Decimal("0.1"))
    coefficients = spark.createDataFrame([row], "sku long, barcode string, marketplace string, a decimal(8,4), b decimal(12,2), base_price decimal(12,2), buyout_share decimal(6,4), return_share decimal(6,4)")
    prices = spark.createDataFrame([(1, Decimal("1000"), dt.datetime(2026, 8, 1), 5)], "fbo_sku long, price decimal(12,2), actual_ts timestamp_ntz, product_id long")
    assert ozon_margin(coefficients, prices).first()["margin"] == Decimal("47.0")


def test_install_date_for_files_without_event_times(spark):
    names = ["event_time_dt", "install_time_dt", "appsflyer_id", "media_source", "campaign_id", "country_code", "app_id"]
    rows = spark.createDataFrame([("m", "f.csv", 1, "partner_exports-conversions_30_day_from_install", "activation", "", "2026-08-01 10:00:00", "d1", "s", "c", "x", "a")],
                                 "message_id string, file_name string, row_no long, stem string, event_name string, " + ", ".join(f"{n} string" for n in names))
    rows = rows.withColumn("received_date", F.lit(dt.date(2026, 8, 2)))
    from bazaar.plans.conversions import ACTIVATION

    rows = rows.withColumn("event_name", F.lit(ACTIVATION))
    assert activation_rows(rows).first()["date"] == dt.date(2026, 8, 1)
