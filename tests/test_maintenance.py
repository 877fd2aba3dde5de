import datetime as dt
import random

from pyspark.sql import functions as F

from bazaar.operators.maintenance import (append_with_retention, assign_ids, key_violations, replace_by_key,
                                          replace_by_key_sets, replace_in_window, replay_exports, upsert)
from helpers import rows

TARGET = [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("c", 1)]
BATCH = [("a", 1), ("b", 2)]


def frames(spark):
    t = spark.createDataFrame(TARGET, "k string, d int").withColumn("src", F.lit("old"))
    b = spark.createDataFrame(BATCH, "k string, d int").withColumn("src", F.lit("new"))
    return t, b


def test_replace_by_key_sets_deletes_the_cross_product(spark):
    t, b = frames(spark)
    out = replace_by_key_sets(t, b, ["k", "d"])
    assert rows(out) == [("a", 1, "new"), ("b", 2, "new"), ("c", 1, "old")]


def test_replace_by_key_deletes_exact_tuples(spark):
    t, b = frames(spark)
    out = replace_by_key(t, b, ["k", "d"])
    assert len(rows(out)) == 5
    assert ("a", 2, "old") in rows(out) and ("a", 1, "new") in rows(out)


def test_replace_by_key_sets_ignores_blank_values_and_empty_batch(spark):
    t = spark.createDataFrame([("", 1, "old"), ("x", 1, "old")], "k string, d int, src string")
    b = spark.createDataFrame([("", 1, "new")], "k string, d int, src string")
    assert len(rows(replace_by_key_sets(t, b, ["k", "d"]))) == 3
    empty = spark.createDataFrame([], "k string, d int, src string")
    assert rows(replace_by_key_sets(t, empty, ["k", "d"])) == rows(t)


def test_upsert_writes_nulls_and_keeps_other_columns(spark):
    t = spark.createDataFrame([(7, "d1", dt.date(2026, 1, 1), "x")], "id long, dev string, day date, v string")
    b = spark.createDataFrame([("d1", dt.date(2026, 1, 1), None), ("d2", dt.date(2026, 1, 1), "y")],
                              "dev string, day date, v string")
    out = rows(upsert(t, b, ["dev", "day"]), ["id", "dev", "v"])
    assert out == [(7, "d1", None), (None, "d2", "y")]


def test_retention_keeps_boundary_and_null_times(spark):
    as_of = dt.date(2026, 8, 31)
    batch = spark.createDataFrame([(1, dt.datetime(2026, 8, 20, 23, 59)), (2, dt.datetime(2026, 8, 21)), (3, None)],
                                  "n int, ts timestamp_ntz")
    empty = spark.createDataFrame([], "n int, ts timestamp_ntz")
    out = append_with_retention(empty, batch, "ts", as_of, 10)
    assert sorted(r.n for r in out.collect()) == [2, 3]


def test_assign_ids_continue_from_max(spark):
    target = spark.createDataFrame([(3, "x"), (5, "y")], "id long, k string")
    batch = spark.createDataFrame([(dt.date(2026, 1, 2), "b"), (dt.date(2026, 1, 1), "z"), (dt.date(2026, 1, 1), "a")],
                                  "day date, k string")
    out = assign_ids(target, batch, ["day", "k"])
    assert rows(out, ["id", "k"]) == [(6, "a"), (7, "z"), (8, "b")]
    empty = spark.createDataFrame([], "id long, k string")
    assert sorted(r.id for r in assign_ids(empty, batch, ["day", "k"]).collect()) == [1, 2, 3]


def test_replace_in_window_with_natural_and_measure_keys(spark):
    as_of = dt.date(2026, 8, 31)
    t = spark.createDataFrame([("c", dt.date(2026, 8, 30), 10.0)], "c string, day date, spend double")
    b = spark.createDataFrame([("c", dt.date(2026, 8, 30), 12.0), ("c", dt.date(2026, 8, 1), 1.0)],
                              "c string, day date, spend double")
    natural = rows(replace_in_window(t, b, ["c", "day"], "day", as_of, 7))
    assert natural == [("c", dt.date(2026, 8, 30), 12.0)]
    with_measure = rows(replace_in_window(t, b, ["c", "day", "spend"], "day", as_of, 7))
    assert len(with_measure) == 2


def test_key_violations(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1)], "k string, d int")
    assert rows(key_violations(df, ["k", "d"])) == [("a", 1, 2)]


def test_replayed_exports_equal_loading_each_in_turn(spark):
    day, pick = dt.date(2026, 8, 1), random.Random(3)
    forms = []  # (key, value, first day, last day); keys repeat, and some have gaps between their exports
    for i in range(120):
        first = pick.randint(0, 12)
        forms.append((pick.choice("abcdefgh") if i % 9 else None, i, first, first + pick.randint(0, 5)))
    table = [("a", -1, None), ("old", -2, None)]
    for load in range(20):
        brought = [(k, v, load) for k, v, first, last in forms if first <= load <= last]
        table = [row for row in table if row[0] not in {k for k, _, _ in brought}] + brought
    want = sorted(((k, v, None if load is None else day + dt.timedelta(load)) for k, v, load in table), key=repr)
    exports = spark.createDataFrame([(k, v, day + dt.timedelta(a), day + dt.timedelta(b)) for k, v, a, b in forms],
                                    "k string, v int, first_export date, last_export date")
    stored = spark.createDataFrame([("a", -1, None), ("old", -2, None)], "k string, v int, loaded_on date")
    once = replay_exports(stored, exports, ["k"])
    assert rows(once) == want
    assert rows(replay_exports(once, exports, ["k"])) == want
    assert rows(replay_exports(once, exports.limit(0), ["k"])) == want
