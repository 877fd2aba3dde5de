import datetime as dt

from pyspark.sql import functions as F

from bazaar.operators.aggregates import condition_matrix
from bazaar.operators.dedup import first_per_key, last_per_key, nulls_last_key
from bazaar.operators.joins import attach_account, join_on_numeric, merge_preferring, restrict_to
from bazaar.operators.projections import conform_to, ensure_columns, merge_synonyms, require_columns
from bazaar.operators.windows import batch_keys, group_total, join_strings, trend
from bazaar.plans import orders
from helpers import rows


def test_condition_matrix(spark):
    df = spark.createDataFrame([(1, "video", True), (1, "video", False), (1, "3img", None), (2, "3img", True),
                                (None, "video", True)], "sku long, d string, ok boolean")
    out = rows(condition_matrix(df, "sku", "d", "ok", ["video", "3img"]))
    assert out == [(1, True, False), (2, False, True)]


def test_one_row_per_key(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 3, "y"), ("b", None, "z"), ("b", 2, "w")],
                               "k string, o int, v string")
    assert rows(last_per_key(df, ["k"], ["o"])) == [("a", 3, "y"), ("b", 2, "w")]
    assert rows(first_per_key(df, ["k"], ["o"])) == [("a", 1, "x"), ("b", None, "z")]
    assert rows(first_per_key(df, ["k"], [nulls_last_key("o")])) == [("a", 1, "x"), ("b", 2, "w")]


def test_batches_of_one_hundred(spark):
    df = spark.createDataFrame([("E", i) for i in range(1, 201)], "e string, sku long")
    numbered = batch_keys(df, "e", "sku", 100)
    counts = sorted((r.batch, r.n) for r in numbered.groupBy("batch").count().withColumnRenamed("count", "n").collect())
    assert counts == [(0, 99), (1, 100), (2, 1)]
    lists = join_strings(numbered.where("batch = 2"), ["e", "batch"], "sku", "skus").collect()
    assert lists[0].skus == "'200'"


def test_trend_and_group_total(spark):
    df = spark.createDataFrame([("a", dt.date(2026, 8, 1), 5), ("a", dt.date(2026, 8, 2), 7),
                                ("a", dt.date(2026, 8, 3), 7), ("a", dt.date(2026, 8, 4), 1),
                                ("b", dt.date(2026, 8, 1), 9), (None, dt.date(2026, 8, 1), 4)],
                               "k string, d date, q int")
    out = {(r.k, r.d.day): r.trend for r in trend(df, "q", "d", ["k"]).collect()}
    assert [out[("a", i)] for i in (1, 2, 3, 4)] == ["Нейтрально", "Рост", "Нейтрально", "Падение"]
    assert out[("b", 1)] == "Нейтрально"
    totals = {r.k: r.t for r in group_total(df, "k", "q", "t").collect()}
    assert totals == {"a": 20, "b": 9, None: None}


def test_merge_preferring_uses_null_precedence(spark):
    main = spark.createDataFrame([("1", "A", None), ("2", "B", "x")], "id string, title string, asin string")
    test = spark.createDataFrame([("1", "A2", "y"), ("3", "C", "z")], "id string, title string, asin string")
    out = rows(merge_preferring(main, test, "id", ["title", "asin"], ("in_main", "in_test")))
    assert out == [("1", "A", "y", True, True), ("2", "B", "x", True, False), ("3", "C", "z", False, True)]


def test_joins(spark):
    left = spark.createDataFrame([(" 12 ",), ("x",), ("0",)], "sku_text string")
    right = spark.createDataFrame([(12, "a"), (0, "zero")], "sku long, v string")
    assert rows(join_on_numeric(left, right, "sku_text", "sku"), ["sku_text", "v"]) == \
        [(" 12 ", "a"), ("0", "zero"), ("x", None)]
    products = spark.createDataFrame([("E1", 1), ("E2", 2)], "entity_name string, sku long")
    # made-up account row with a made-up key, for the test only
    accounts = spark.createDataFrame([("E1", "acc", "secret")], "entity_name string, account_id string, api_key string")
    joined = attach_account(products, accounts)
    assert joined.columns == ["entity_name", "sku", "account_id"] and joined.count() == 1
    listed = spark.createDataFrame([(1,), (5,)], "sku long")
    assert sorted(r.sku for r in restrict_to(products, listed, "sku").collect()) == [1, 5]


def test_schema_conforming(spark):
    df = spark.createDataFrame([("a", "", "r")], "id string, blocked_reason string, fraud_reason string")
    merged = merge_synonyms(df, {"blocked_reason": "fraud_reason"})
    assert merged.columns == ["id", "blocked_reason"] and merged.first().blocked_reason == "r"
    assert ensure_columns(df, {"id": "", "asin": ""}).first().asDict() == {"id": "a", "asin": ""}
    assert conform_to(df, ["id", "x"]).columns == ["id", "x"]
    try:
        require_columns(df, ["id", "missing"])
        raised = False
    except ValueError:
        raised = True
    assert raised


def test_number_within_spans_buckets(spark):
    from bazaar.operators.windows import number_within

    df = spark.createDataFrame([("E", k) for k in (5, 3, 1_000_007, 2_500_000, 3)] + [(None, 9), (None, 4)],
                               "g string, k long")
    out = rows(number_within(df, "g", "k", bucket_width=1_000_000))
    want = [("E", 3, 1), ("E", 5, 2), ("E", 1_000_007, 3), ("E", 2_500_000, 4), (None, 4, 1), (None, 9, 2)]
    assert out == sorted(want, key=repr)


def test_partitions_follow_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(orders, "LINES_PER_TASK", 100)
    lines = spark.range(4000).select(F.explode(F.array("id", "id")).alias("line_id"))
    sizes = [row["count"] for row in orders.one_per_line(lines).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 4000
    assert max(sizes) < 200
