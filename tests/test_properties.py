"""Properties: reloads are idempotent, results do not depend on partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bazaar.operators.maintenance import assign_ids, replace_by_key, replace_by_key_sets, upsert
from bazaar.plans import conversions, low_stock, orders
from helpers import rows

keys = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(1, 3), st.integers(0, 9)),
                min_size=0, max_size=8)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=keys, batch=keys)
def test_reloads_are_idempotent(spark, target, batch):
    schema = "k string, d int, v int"
    t = spark.createDataFrame(target, schema)
    b = spark.createDataFrame(batch, schema)
    once = replace_by_key(t, b, ["k", "d"])
    assert rows(replace_by_key(once, b, ["k", "d"])) == rows(once)
    once = replace_by_key_sets(t, b, ["k", "d"])
    assert rows(replace_by_key_sets(once, b, ["k", "d"])) == rows(once)
    unique = b.dropDuplicates(["k", "d"])
    once = upsert(t.dropDuplicates(["k", "d"]), unique, ["k", "d"])
    assert rows(upsert(once, unique, ["k", "d"])) == rows(once)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(n=st.integers(0, 30), start=st.integers(0, 5))
def test_ids_are_unique_and_consecutive(spark, n, start):
    target = spark.createDataFrame([(i,) for i in range(1, start + 1)], "id long")
    batch = spark.createDataFrame([(dt.date(2026, 8, 1 + i % 5), i) for i in range(n)], "day date, k long") \
        .repartition(4)
    ids = sorted(r.id for r in assign_ids(target, batch, ["day", "k"]).collect())
    assert ids == list(range(start + 1, start + n + 1))


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    lines = spark.read.parquet(f"{base}/order_lines.parquet")
    assert rows(orders.sales_velocity(lines)) == rows(orders.sales_velocity(lines.repartition(7)))
    assert rows(orders.sales_trend(lines)) == rows(orders.sales_trend(lines.repartition(3, "article")))
    stock = spark.read.parquet(f"{base}/stock_levels.parquet")
    ships = spark.read.parquet(f"{base}/erp_shipments.parquet")
    cat = spark.read.parquet(f"{base}/product_catalog.parquet")
    a = low_stock.low_stock_alerts(lines, stock, ships, cat)
    b = low_stock.low_stock_alerts(lines.repartition(5), stock.repartition(3), ships, cat.repartition(2))
    assert rows(a) == rows(b)


def test_no_flagged_device_survives(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/attribution_rows.parquet")
    inputs_routes = conversions.routed_reports(df)
    routed = conversions.routed_rows(df, inputs_routes)
    clean = conversions.clean_conversions(conversions.activation_events(routed), conversions.fraud_rows(routed),
                                          inputs_routes)
    store = conversions.fraud_store(conversions.fraud_rows(routed), inputs_routes)
    flagged_now = store.select("device_id").where("device_id is not null").distinct()
    assert clean.join(flagged_now, "device_id", "left_semi").count() == 0
