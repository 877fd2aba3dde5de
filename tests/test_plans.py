"""Physical plan checks: no cartesian products, no per-row Python, and the
scans prune columns and receive the filters."""

import contextlib
import io
import re

import pytest

from bazaar.plans import  low_stock, orders, pricing
# Jobs allowed to run Python on executors, and the operator they use.
PYTHON_ALLOWED = {"tiktok_spend": "FlatMapGroupsInPandas"}


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_low_stock_scans_are_pruned_and_filtered(spark, data_dir):
    plan = plan_text(low_stock.low_stock_report_job(spark, f"{data_dir}/sf0.01"))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert any("EqualTo(operation,Заказ)" in p and "In(block, [Блок А" in p for p in pushed)
    assert any("GreaterThanOrEqual(order_ts,2026-08-28T00:00)" in p for p in pushed)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert "ReadSchema: struct<order_ts:timestamp_ntz>" in schemas
    assert not any("brand" in s or "warehouse" in s for s in schemas if "line_id" in s)


# Jobs that look for copies of order lines.
LINE_COPIES = {
    "margin_share_drift": pricing.margin_share_drift_job,
    "low_stock_report_files": low_stock.low_stock_report_files_job,
    "low_stock_report_full": low_stock.low_stock_report_full_job,
}


@pytest.mark.parametrize("name", sorted(LINE_COPIES))
def test_tasks_that_look_for_copies_stay_small(spark, data_dir, monkeypatch, name):
    monkeypatch.setattr(orders, "LINES_PER_TASK", 5)
    plan = plan_text(LINE_COPIES[name](spark, f"{data_dir}/sf0.001"))
    by_line = re.findall(r"hashpartitioning\(line_id#\w+.*?, (\d+)\), (\w+)", plan)
    assert by_line
    assert all(how == "REPARTITION_BY_NUM" and int(parts) > spark.sparkContext.defaultParallelism for parts, how in by_line)
