import datetime as dt
import json

from pyspark.sql import functions as F

from bazaar.operators.filters import latest_days, sort_by, valid_keys
from bazaar.sources import api_pages as ap
from bazaar.sources.attachments import select_messages
from bazaar.sources.sheets import sheet_frame, sheet_missing_columns, sheet_records
from helpers import rows

PAGE_SCHEMA = ("page_id long, source string, endpoint string, account string, request_day date, page int, "
               "fetched_at timestamp_ntz, http_status int, body string")
SHEET_SCHEMA = "sheet string, row_no long, cells array<string>"


def test_sheet_records_pad_short_rows_and_skip_headerless_sheets(spark):
    df = spark.createDataFrame([("s", 0, ["a", "b"]), ("s", 1, ["1"]), ("s", 2, ["1", "2", "3"]),
                                ("nohead", 1, ["x"])], SHEET_SCHEMA)
    assert rows(sheet_records(df)) == [("s", 1, 0, "a", "1"), ("s", 1, 1, "b", ""),
                                       ("s", 2, 0, "a", "1"), ("s", 2, 1, "b", "2")]
    wide = sheet_frame(df, "s", ["b", "a", "missing"])
    assert rows(wide) == [(1, "", "1", ""), (2, "2", "1", "")]


def test_missing_columns_report_headerless_sheets(spark):
    df = spark.createDataFrame([("site_daily", 0, ["Day", "Revenue", "Orders"])], SHEET_SCHEMA)
    out = rows(sheet_missing_columns(df, {"site_daily": ["Day", "Visitors"], "facebook": ["Day"]}))
    assert out == [("facebook", "Day"), ("site_daily", "Visitors")]


def test_api_failures_and_unreadable_pages(spark):
    t = dt.datetime(2026, 8, 1, 10)
    pages = spark.createDataFrame([
        (1, "tiktok", "report/integrated/get", "A", dt.date(2026, 8, 1), 1, t, 200, '{"code": 40100, "data": {}}'),
        (2, "tiktok", "report/integrated/get", "A", dt.date(2026, 8, 1), 2, t, 200, '{"code": 0, "data": {"list": []}}'),
        # deliberately truncated body, made up for the test
        (3, "amazon", "reports/spAdvertisedProduct", "P", None, 1, t, 200, '[{"advertisedAsin": "B1"'),
        (4, "amazon", "error", None, None, None, t, 503, None),
        (5, "ozon", "product/rating-by-sku", "E", None, 1, t, 200, '{"products": []}'),
    ], PAGE_SCHEMA)
    out = rows(ap.api_failures(pages))
    assert out == [("amazon", "error", dt.date(2026, 8, 1), 1, 1),
                   ("amazon", "reports/spAdvertisedProduct", dt.date(2026, 8, 1), 1, 1),
                   ("tiktok", "report/integrated/get", dt.date(2026, 8, 1), 1, 2)]
    assert [r.page_id for r in ap.amazon_report_rejects(pages).collect()] == [3]
    assert ap.amazon_report_records(pages).count() == 0


def test_parse_id_list(spark):
    df = spark.createDataFrame([("['1', '2']",), ('["3"]',)], "t string")
    assert sorted(r[0] for r in df.select(F.explode(ap.parse_id_list("t"))).collect()) == ["1", "2", "3"]


def test_messages_of_a_day(spark):
    mail = spark.createDataFrame([("m1", dt.datetime(2026, 8, 2, 7)), ("m2", dt.datetime(2026, 8, 3, 0))], "message_id string, received_at timestamp_ntz")
    assert [r.message_id for r in select_messages(mail, dt.date(2026, 8, 2)).collect()] == ["m1"]


def test_filters(spark):
    df = spark.createDataFrame([("1", dt.date(2026, 8, 1)), ("0", dt.date(2026, 8, 5)), (" ", None),
                                (None, dt.date(2026, 7, 1))], "k string, d date")
    assert rows(valid_keys(df, ["k"])) == [("1", dt.date(2026, 8, 1))]
    assert rows(latest_days(df, "d", 4)) == [("0", dt.date(2026, 8, 5)), ("1", dt.date(2026, 8, 1))]
    assert [r.k for r in sort_by(df, "d", descending=True).collect()][0] == " "


def test_gzip_json_reports_and_csv_rejects(spark, tmp_dir):
    import gzip

    from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

    from bazaar.sources.files import read_csv, read_gzip_json

    # a made-up daily report, gzipped as the ads API delivers it
    records = [{"advertisedAsin": "B1", "date": "2026-08-01", "impressions": 5, "spend": 1.5},
               {"advertisedAsin": "B2", "date": "2026-08-01", "impressions": 7, "spend": 2.0}]
    with gzip.open(f"{tmp_dir}/report.json.gz", "wt", encoding="utf-8") as f:
        json.dump(records, f)
    schema = StructType([StructField("advertisedAsin", StringType()), StructField("date", StringType()),
                         StructField("impressions", LongType()), StructField("spend", DoubleType())])
    got = read_gzip_json(spark, f"{tmp_dir}/report.json.gz", schema)
    assert sorted((r.advertisedAsin, r.impressions) for r in got.collect()) == [("B1", 5), ("B2", 7)]

    # a made-up CSV with one line that does not fit the schema
    with open(f"{tmp_dir}/flags.csv", "w", encoding="utf-8") as f:
        f.write('appsflyer_id,qty\n"a, b",1\nc,not-a-number\n')
    csv_schema = StructType([StructField("appsflyer_id", StringType()), StructField("qty", LongType())])
    df = read_csv(spark, f"{tmp_dir}/flags.csv", csv_schema).cache()
    assert sorted((r.appsflyer_id, r.qty) for r in df.where("_corrupt_record is null").collect()) == [("a, b", 1)]
    assert df.where("_corrupt_record is not null").count() == 1
