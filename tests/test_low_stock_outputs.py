"""Digests, pictures and article totals of the low-stock report, from hand-made rows."""
import datetime as dt

from bazaar.plans import ads, low_stock
from tests.helpers import rows

DAY = dt.datetime(2026, 8, 30, 12)


def alerts(spark):
    return spark.createDataFrame(
        [("WB", "A", "b1", 11, "Ivanova Anna", DAY, 2.0, 3, 0, 0, 1.5), ("OZON", "A", "b2", 22, "Ivanova Anna", DAY, 2.0, 3, 0, 0, 1.5),
         ("OZON", "C", None, 33, "Petrov Oleg", DAY, 2.0, 3, 0, 0, 1.5)],
        "marketplace string, article string, barcode string, mp_sku long, manager string, order_ts timestamp_ntz, velocity double, "
        "stock long, edp long, booked long, cover double")


def pictures(spark):
    info = spark.createDataFrame([(22, "https://img/old.jpg", DAY), (22, "https://img/new.jpg?a=1&b=2", DAY + dt.timedelta(1)),
                                  (22, "", DAY + dt.timedelta(2)), (0, "https://img/none.jpg", DAY), (None, "https://img/none.jpg", DAY)],
                                 "fbo_sku long, primary_image string, updated_at timestamp_ntz")
    cards = spark.createDataFrame([(11, '["https://img/a.MP4", "https://img/a.webp"]', DAY), (12, '["https://img/b.mp4"]', DAY), (13, None, DAY), (14, "", DAY)],
                                  "wb_sku long, media_files string, updated_at timestamp_ntz")
    return low_stock.product_pictures(info, cards)


def test_newest_picture_of_each_sku(spark):
    assert rows(pictures(spark), ["marketplace", "mp_sku", "picture"]) == [
        ("OZON", 22, "https://img/new.jpg?a=1&b=2"), ("WB", 11, "https://img/a.webp")]


def test_digest_shows_pictures_and_rejects_surnames_without_address(spark):
    contacts = spark.createDataFrame([("Ivanova ", "a@example.com"), ("Sidorov", "s@example.com")], "last_name string, email string")
    digests, rejects = low_stock.manager_digests(alerts(spark), contacts, pictures(spark))
    found = {r.email: r for r in digests.collect()}
    assert found["a@example.com"].alert_count == 2 and found["s@example.com"].body == ""
    body = found["a@example.com"].body
    assert '<img src="https://img/a.webp"' in body and '<img src="https://img/new.jpg?a=1&amp;b=2"' in body
    assert rows(rejects) == [("Petrov", 1, "no address")]


def test_article_total_counts_ordered_units(spark):
    line = (1, "Заказ", DAY, "A", "b1", "x", "WB", "Блок А", "11", None, "w", 5)
    lines = [line, line, (2, *line[1:11], 2), (3, *line[1:6], "OZON", "Блок А", None, "22", "w", 4),
             (4, *line[1:8], "99", None, "w", 50), (5, "Заказ", DAY - dt.timedelta(9), *line[3:])]
    order_lines = spark.createDataFrame(lines, "line_id long, operation string, order_ts timestamp_ntz, article string, barcode string, "
                                               "brand string, marketplace string, block string, wb_sku string, ozon_sku string, warehouse string, qty long")
    stock = spark.createDataFrame([], "source string, warehouse string, mp_sku long, article string, barcode string, present long, "
                                      "reserved long, on_hand decimal(15,3), updated_at timestamp_ntz")
    margins = spark.createDataFrame([(11, "b1", 10.0, 1.0), (11, "b9", 10.0, 7.0)], "sku long, barcode string, p double, margin double")
    report = low_stock.low_stock_report_frame(alerts(spark), order_lines, stock, margins)
    assert rows(report, ["marketplace", "article", "article_ordered_units", "wb_margin"]) == [
        ("OZON", "A", 11, None), ("OZON", "C", None, None), ("WB", "A", 11, 1.0)]


def test_daily_spend_counts_the_rows_of_the_stored_table(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    daily = ads.ad_spend_daily_job(spark, base)
    assert "Python" not in daily._jdf.queryExecution().toString()
    found = {r.day: r.spend for r in daily.where("platform = 'TikTok'").collect()}
    stored = {r.stat_day: r.spend for r in ads.tiktok_spend_job(spark, base).groupBy("stat_day").agg({"spend": "sum"}).withColumnRenamed("sum(spend)", "spend").collect()}
    assert found.keys() == stored.keys() and all(abs(found[d] - stored[d]) < 1e-6 for d in found)
