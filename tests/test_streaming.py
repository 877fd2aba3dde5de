"""Streams split over several files (several micro-batches), restarted midway,
must end with the same tables as the batch jobs over the whole input."""

import datetime as dt
import glob
import json
import os
import time

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bazaar.plans import conversions
from bazaar.plans.orders import ORDER
from bazaar.sources.attachments import routed_reports, routed_rows
from bazaar.streaming.conversions import  run_clean_conversions
from bazaar.streaming.orders import run_daily_orders
from helpers import rows


def land(table: str, order: str, parts: int, folder: str) -> list[str]:
    """Write the table as ``parts`` files in ``order``, oldest first."""
    data = pq.read_table(table)
    data = data.take(pc.sort_indices(data, sort_keys=[(order, "ascending")]))
    os.makedirs(folder, exist_ok=True)
    paths = []
    now = time.time() - 1000
    bounds = np.linspace(0, data.num_rows, parts + 1).astype(int)
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (now + i, now + i))
        paths.append(path)
    return paths


def staged(folder, paths, upto):
    """A second folder that sees only the first ``upto`` files (a feed in progress)."""
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)
            st = os.stat(p)
            os.utime(target, (st.st_mtime, st.st_mtime))


def test_daily_orders_stream(spark, data_dir, tmp_dir):
    table = f"{data_dir}/sf0.001/order_lines.parquet"
    paths = land(table, "line_id", 4, f"{tmp_dir}/all")
    feed = f"{tmp_dir}/feed"
    staged(feed, paths, 2)
    run_daily_orders(spark, feed, f"{tmp_dir}/state", max_files=1)
    staged(feed, paths, 4)
    got = run_daily_orders(spark, feed, f"{tmp_dir}/state", max_files=1)
    lines = spark.read.parquet(table).where(F.col("operation") == "Заказ").dropDuplicates(["line_id"])
    want = lines.groupBy("marketplace", F.to_date("order_ts").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("qty", F.lit(0))).alias("qty"))
    assert rows(got) == rows(want)


def test_clean_conversions_stream(spark, data_dir, tmp_dir):
    table = f"{data_dir}/odd/attribution_rows.parquet"
    paths = land(table, "received_at", 6, f"{tmp_dir}/all")
    feed = f"{tmp_dir}/feed"
    staged(feed, paths, 4)
    run_clean_conversions(spark, feed, f"{tmp_dir}/state", max_files=1)
    staged(feed, paths, 6)
    clean, store = run_clean_conversions(spark, feed, f"{tmp_dir}/state", max_files=1)
    df = spark.read.parquet(table)
    routes = routed_reports(df)
    routed = routed_rows(df, routes)
    events, fraud = conversions.activation_events(routed), conversions.fraud_rows(routed)
    assert rows(clean) == rows(conversions.clean_conversions(events, fraud, routes))
    assert rows(store.select(*conversions.STORE_COLUMNS)) == rows(conversions.fraud_store(fraud, routes))


def test_very_late_order_line_counts_once(spark, tmp_dir):
    folder, newest = os.path.join(tmp_dir, "orders"), dt.datetime(2026, 8, 31, 12)
    late = newest - dt.timedelta(days=21)
    batches = [[(1, newest, 2)], [(2, newest, 1), (1, newest, 2)], [(3, late, 5)], [(3, late, 5), (4, newest, 1)]]
    for i, batch in enumerate(batches):
        lines = [(line, ORDER, at, "WB", qty) for line, at, qty in batch]
        spark.createDataFrame(lines, "line_id long, operation string, order_ts timestamp_ntz, marketplace string, qty long").coalesce(1).write.mode("append").parquet(folder)
        if i % 2:  # the stream starts again from its checkpoint
            result = run_daily_orders(spark, folder, os.path.join(tmp_dir, "state"), max_files=1)
    assert rows(result, ["order_date", "lines", "qty"]) == [(late.date(), 1, 5), (newest.date(), 3, 4)]


def test_landed_files_share_a_micro_batch(spark, data_dir, tmp_dir):
    land(f"{data_dir}/sf0.001/order_lines.parquet", "line_id", 6, f"{tmp_dir}/all")
    whole = run_daily_orders(spark, f"{tmp_dir}/all", f"{tmp_dir}/state")
    assert len(glob.glob(f"{tmp_dir}/state/checkpoint/commits/[0-9]*")) == 1
    assert rows(whole) == rows(run_daily_orders(spark, f"{tmp_dir}/all", f"{tmp_dir}/other", max_files=1))
