import glob
import os

from bazaar.plans import low_stock


def test_marketplace_reports_leave_out_the_other_marketplace(spark, tmp_dir):
    # Made-up alert rows; the WB product has no picture and no price.
    row = {"file_name": "f", "article": "A", "barcode": "b", "manager": "", "cover": 1.5, "stock": 3}
    rows = [dict(row, marketplace="WB", mp_sku=11, price=None, picture=None), dict(row, marketplace="OZON", mp_sku=22, price=7.5, picture="p")]
    report = spark.createDataFrame(rows, "file_name string, marketplace string, article string, barcode string, manager string, cover double, "
                                         "stock long, mp_sku long, price double, picture string")
    low_stock.write_low_stock_reports(report, tmp_dir)
    lines = {mp: [line for f in glob.glob(os.path.join(tmp_dir, mp, "*.csv")) for line in open(f, encoding="utf-8").read().splitlines()] for mp in ("WB", "OZON")}
    assert lines == {"WB": ["marketplace,article,barcode,manager,cover,wb_stock,wb_sku,wb_price,wb_picture", "WB,A,b,,1.5,3,11,NaN,NaN"],
                     "OZON": ["marketplace,article,barcode,manager,cover,ozon_stock,ozon_sku,ozon_price,ozon_picture", "OZON,A,b,,1.5,3,22,7.5,p"]}


def test_publish_low_stock_writes_reports_and_digests(spark, data_dir, tmp_dir):
    digests = low_stock.publish_low_stock(spark, f"{data_dir}/sf0.01", tmp_dir)
    assert digests.count() > 0
    want = low_stock.low_stock_report_files_job(spark, f"{data_dir}/sf0.01").groupBy("marketplace").count().collect()
    for marketplace, n in want:
        written = spark.read.option("header", True).csv(f"{tmp_dir}/reports/{marketplace}")
        assert written.count() == n > 0
        assert {"name", "brand", "main_warehouse", f"{marketplace.lower()}_picture"} <= set(written.columns)


def test_publish_clean_conversions_and_review_report(spark, data_dir, tmp_dir):
    from bazaar.plans import content, conversions, reviews

    base = f"{data_dir}/sf0.01"
    conversions.publish_clean_conversions(spark, base, tmp_dir)
    stored = spark.read.parquet(f"{tmp_dir}/clean_conversions")
    assert stored.count() == conversions.clean_conversions_job(spark, base).count()
    assert spark.read.parquet(f"{tmp_dir}/fraud_store").count() == conversions.fraud_store_job(spark, base).count()
    neg = reviews.negative_reviews_job(spark, base)
    reviews.write_negative_reviews(neg, f"{tmp_dir}/negative")
    assert spark.read.option("header", True).csv(f"{tmp_dir}/negative").count() == neg.count()
    report = content.wb_content_report_job(spark, base)
    content.write_content_report(report, f"{tmp_dir}/wb_content")
    assert spark.read.option("header", True).csv(f"{tmp_dir}/wb_content").count() == report.count()
