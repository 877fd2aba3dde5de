import datetime as dt
from decimal import Decimal

from bazaar.plans.content import media_days
from bazaar.plans.low_stock import low_stock_alerts
from bazaar.plans.orders import sales_velocity
from bazaar.plans.pricing import ozon_margin, wb_effective_price, wb_margin
from pyspark.sql import functions as F

AS_OF = dt.date(2026, 8, 31)
LINE_SCHEMA = ("line_id long, operation string, order_ts timestamp_ntz, article string, barcode string, "
               "brand string, marketplace string, block string, wb_sku string, ozon_sku string, "
               "warehouse string, qty long")


def test_velocity_sums_four_days_over_three(spark):
    lines = [(i, "Заказ", dt.datetime(2026, 8, 27 + i), "A", "B", "x", "WB", "Блок А", " 11 ", None, "w", 1)
             for i in range(5)]
    # a copy of one line counts once
    lines.append((1, "Заказ", dt.datetime(2026, 8, 28), "A", "B", "x", "WB", "Блок А", " 11 ", None, "w", 1))
    df = spark.createDataFrame(lines, LINE_SCHEMA)
    out = sales_velocity(df, AS_OF).collect()
    assert [(r.mp_sku, r.qty_sum, r.velocity) for r in out] == [(11, 4, Decimal("1.3"))]


def _stock(spark, rows):
    return spark.createDataFrame(rows, "source string, warehouse string, mp_sku long, article string, barcode string, "
                                       "present long, reserved long, on_hand decimal(15,3), updated_at timestamp_ntz")


def _alerts_for(spark, qty_per_day):
    # velocity = round(sum / 3, 1); stock 5, edp null, booked 2
    lines = [(i, "Заказ", dt.datetime(2026, 8, 28, 12), "A", "BC", "x", "WB", "Блок А", "11", None, "w", q)
             for i, q in enumerate(qty_per_day)]
    df = spark.createDataFrame(lines, LINE_SCHEMA)
    stock = _stock(spark, [("wb", "w", 11, None, None, 5, None, None, dt.datetime(2026, 8, 31))])
    ships = spark.createDataFrame([("BC", "A_1", 2, AS_OF)], "barcode string, article string, qty long, ship_date date")
    catalog = spark.createDataFrame([("A", "Иванов И.И.")], "article string, manager string")
    return low_stock_alerts(df, stock, ships, catalog, AS_OF).collect()


def test_cover_thresholds(spark):
    low = _alerts_for(spark, [4])           # velocity 1.3 -> cover 5.4
    assert [(r.velocity, r.cover, r.stock, r.edp, r.booked) for r in low] == \
        [(Decimal("1.3"), Decimal("5.4"), 5, 0, 2)]
    assert _alerts_for(spark, [3]) == []    # velocity 1.0 -> cover 7.0, no alert
    assert _alerts_for(spark, [0]) == []    # velocity 0 -> cover null


def test_discounted_price_and_wb_margin(spark):
    prices = spark.createDataFrame([("WB", 11, Decimal("999"), Decimal("15"), dt.datetime(2026, 8, 30))],
                                   "marketplace string, mp_sku long, price decimal(12,2), discount decimal(5,2), "
                                   "actual_ts timestamp_ntz")
    eff = wb_effective_price(prices, AS_OF)
    assert eff.collect()[0].effective_price == Decimal("849.150000")
    coef = spark.createDataFrame([(11, "b", "WB", Decimal("0.6"), Decimal("-200"), None, None, None)],
                                 "sku long, barcode string, marketplace string, a decimal(8,4), b decimal(12,2), "
                                 "base_price decimal(12,2), buyout_share decimal(6,4), return_share decimal(6,4)")
    p1000 = spark.createDataFrame([(11, Decimal("1000"))], "wb_sku long, effective_price decimal(20,6)")
    assert wb_margin(coef, p1000).collect()[0].margin == Decimal("40.0")


def test_ozon_margin_example(spark):
    coef = spark.createDataFrame([(9, "b", "OZON", Decimal("0.6"), Decimal("-200"), Decimal("2000"), Decimal("0.8"),
                                   Decimal("0.2"))],
                                 "sku long, barcode string, marketplace string, a decimal(8,4), b decimal(12,2), "
                                 "base_price decimal(12,2), buyout_share decimal(6,4), return_share decimal(6,4)")
    latest = spark.createDataFrame([(1, 9, Decimal("1000"), dt.datetime(2026, 8, 30))],
                                   "product_id long, fbo_sku long, price decimal(12,2), actual_ts timestamp_ntz")
    r = ozon_margin(coef, latest).collect()[0]
    assert (r.fee_base, r.fee_price, r.margin) == (Decimal("110.0000"), Decimal("55.0000"), Decimal("46.9"))


def test_media_days(spark):
    df = spark.createDataFrame([(False, dt.date(2026, 8, 26)), (False, dt.date(2026, 9, 1)), (True, dt.date(2026, 8, 1)),
                                (None, dt.date(2026, 8, 1)), (False, None)], "has boolean, first date")
    days, state = media_days(F.col("has"), F.col("first"), AS_OF, F.lit(0), F.lit(None).cast("string"))
    out = [tuple(r) for r in df.select(days, state).collect()]
    assert out == [(5, None), (None, "Еще не отгружен"), (0, None), (None, None), (None, None)]
