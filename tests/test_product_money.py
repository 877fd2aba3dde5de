"""Advertising returns and gross profit per product, with rows worked out by hand."""

from decimal import Decimal

import pytest

from bazaar.plans import low_stock
from bazaar.plans.ads import NO_PRODUCT, amazon_ads_reload_job, product_ad_returns, product_ad_returns_job
from bazaar.plans.marketing import google_shopping_table_job
from bazaar.plans.pricing import gross_profit_by_brand
from bazaar.sources.tables import read_table

from tests.helpers import rows


def test_ad_returns_by_product(spark):
    shopping = spark.createDataFrame(
        [("i1", 10.0, 30.0), ("i1", None, 10.0), ("i2", 5.0, 0.0), ("gone", 1.0, 2.0), ("blank", 2.0, None)],
        "item_id string, cost double, conversions_value double")
    products = spark.createDataFrame([("i1", "A"), ("i2", "A"), ("blank", " ")], "id string, asin string")
    amazon = spark.createDataFrame([("A", 5.0, 20.0), ("B", 0.0, 7.0), (None, 1.0, 1.0)], "asin string, spend double, sales30d double")
    got = {r["asin"]: tuple(r)[1:] for r in product_ad_returns(shopping, products, amazon).collect()}
    assert got == {"A": (2, 15.0, 40.0, 5.0, 20.0, 3.0), "B": (0, 0.0, 0.0, 0.0, 7.0, None),
                   NO_PRODUCT: (2, 3.0, 2.0, 1.0, 1.0, 0.75)}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_ad_returns_lose_no_money(spark, data_dir, sf):
    base = f"{data_dir}/{sf}"
    got = product_ad_returns_job(spark, base).groupBy().sum("google_cost", "amazon_spend").first()
    assert got[0] == pytest.approx(google_shopping_table_job(spark, base).groupBy().sum("cost").first()[0])
    assert got[1] == pytest.approx(amazon_ads_reload_job(spark, base).groupBy().sum("spend").first()[0])


def test_gross_profit_counts_each_line_once(spark):
    lines = spark.createDataFrame(
        [(1, "Заказ", "a", "b1", "X", "WB", "7", None, 2), (1, "Заказ", "a", "b1", "X", "WB", "7", None, 2),
         (2, "Заказ", "a", None, "X", "WB", "7", None, 3), (3, "Возврат", "a", "b1", "X", "WB", "7", None, 1),
         (4, "Заказ", "a", "b2", None, "OZON", None, "9", 4)],
        "line_id long, operation string, article string, barcode string, brand string, marketplace string, wb_sku string, ozon_sku string, qty long")
    margins = spark.createDataFrame(
        [("WB", 7, "b1", Decimal("100"), Decimal("12.5")), ("WB", 7, None, Decimal("100"), Decimal("50")), ("OZON", 9, "b2", Decimal("10"), None)],
        "marketplace string, mp_sku long, barcode string, p decimal(20,6), margin decimal(12,1)")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in gross_profit_by_brand(lines, margins).collect()}
    assert got == {("X", "WB"): (5, 2, 200.0, 25.0), (None, "OZON"): (4, 0, None, None)}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_report_files_have_every_alert(spark, data_dir, sf):
    base = f"{data_dir}/{sf}"
    shared = ["marketplace", "article", "barcode", "mp_sku", "manager", "stock", "edp", "booked", "velocity", "cover"]
    files = low_stock.low_stock_report_files_job(spark, base)
    got = files.collect()
    assert files.columns == low_stock.FILE_COLUMNS
    assert sorted((tuple(r[c] for c in shared) for r in got), key=repr) == rows(low_stock.low_stock_report_job(spark, base), shared)
    assert {(r["marketplace"], r["file_name"]) for r in got} <= {("WB", "low_stock_WB.csv"), ("OZON", "low_stock_OZON.csv")}
    assert all(r["margin"].endswith("%") for r in got)
    # The line's own values are copied, a missing quantity too.
    line = ["marketplace", "article", "barcode", *low_stock.LINE_DETAILS]
    orders = read_table(spark, base, "order_lines").where("operation = 'Заказ'")
    assert files.select(line).subtract(orders.select(line)).count() == 0
    # Lines without an article have no trend; every other article ordered on that day has one.
    assert all((r["trend"] is None) == (r["article"] is None) for r in got)


def test_newest_card_with_a_photo(spark):
    ozon = spark.createDataFrame([(5, "old", "o.png", "2026-01-01"), (5, "new", None, "2026-01-02"), (0, "none", "x", "2026-01-02")],
                                 "fbo_sku long, name string, primary_image string, updated_at string")
    wb = spark.createDataFrame([(7, "b", '["h/2.jpg", "h/1.JPG"]', "2026-01-01"), (7, "a", '["k/1.jpg"]', "2026-01-01"), (7, "late", '["v.mp4"]', "2026-01-03")],
                               "wb_sku long, object_name string, media_files string, updated_at string")
    ozon, wb = (df.withColumn("updated_at", df["updated_at"].cast("timestamp_ntz")) for df in (ozon, wb))
    got = rows(low_stock.product_cards(ozon, wb), ["marketplace", "mp_sku", "mp_name", "picture"])
    assert got == [("OZON", 5, "new", None), ("WB", 7, "a", "k/1.jpg")]
