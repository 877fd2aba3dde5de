import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bazaar.functions import (blank_or_number, first_token, normalize_id, parse_day, parse_money,
                              parse_sku, plain_unsigned_double, strip_timezone, translate_codes, yes_no)
from bazaar.functions.codes import MODERATION_STATUS
from bazaar.plans.pricing import last_mile_fee


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_strip_timezone_keeps_wall_clock(spark):
    out = one_col(spark, ["2024-01-01 23:30:00-05:00", "2026-06-01T06:05:08Z", "2026-06-01 06:01:55+03:00",
                          "2026-06-01 06:05:08.000", "", None, "n/a", " 2026-06-02 01:02:03 "], strip_timezone)
    assert out == [dt.datetime(2024, 1, 1, 23, 30), dt.datetime(2026, 6, 1, 6, 5, 8),
                   dt.datetime(2026, 6, 1, 6, 1, 55), dt.datetime(2026, 6, 1, 6, 5, 8), None, None, None,
                   dt.datetime(2026, 6, 2, 1, 2, 3)]


def test_parse_money(spark):
    out = one_col(spark, ["$1,234.50", "", "n/a", None, " $12 "], parse_money)
    assert out == [1234.5, 0.0, None, None, 12.0]


def test_plain_unsigned_metric_text(spark):
    out = one_col(spark, ["12", "0.5", "-1", "1e3", "-", None, "1.2.3"], plain_unsigned_double)
    assert out == [12.0, 0.5, None, None, None, None, None]


def test_blank_or_number(spark):
    assert one_col(spark, ["", " ", "0.25", "x"], blank_or_number) == [0.0, 0.0, 0.25, None]


def test_normalize_id(spark):
    assert one_col(spark, [" AbC ", "abc", "\tX1\n", "", "  ", None], normalize_id) == \
        ["abc", "abc", "x1", None, None, None]


def test_parse_sku_treats_zero_and_junk_as_missing(spark):
    assert one_col(spark, [" 123 ", "0", "", "12a", None, "-5"], parse_sku) == [123, None, None, None, None, -5]


def test_first_token(spark):
    assert one_col(spark, ["1000_01", "1000", "Иванов И.И."], lambda c: first_token(c, "_")) == \
        ["1000", "1000", "Иванов И.И."]
    assert one_col(spark, ["Иванов И.И."], lambda c: first_token(c, " ")) == ["Иванов"]


def test_parse_day(spark):
    assert one_col(spark, ["2026-06-01", "2026-6-1", "", "junk"], parse_day) == [dt.date(2026, 6, 1), None, None, None]


def test_translate_codes_passes_unknown_through(spark):
    out = one_col(spark, ["approved", "rework", None], lambda c: translate_codes(c, MODERATION_STATUS))
    assert out == ["одобрено", "rework", None]


def test_yes_no(spark):
    assert one_col(spark, [True, False, None], yes_no, "boolean") == ["Да", "Нет", None]


def test_last_mile_fee_bounds(spark):
    out = one_col(spark, [Decimal("100"), Decimal("1000"), Decimal("10000"), None], last_mile_fee, "decimal(12,2)")
    assert out == [Decimal("20"), Decimal("55.00000"), Decimal("500"), None]


def test_percent_label(spark):
    from bazaar.functions import percent_label

    assert one_col(spark, ["12.5", None], percent_label) == ["12.5%", "%"]
