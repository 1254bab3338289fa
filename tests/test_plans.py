"""Physical plans stay on the JVM, avoid Cartesian products and single-task windows, and push filters down."""

import contextlib
import io
import re

import pytest

from cartwheel.plans import jobs

REPORTS = ["top_customers", "monthly_category_revenue", "top_rated_products", "cohort_repeat_rate",
           "mismatched_orders", "product_return_rate", "segment_order_value", "category_yoy_growth",
           "top_categories", "customer_360", "revenue_cube", "order_status_mix", "category_rating_distribution",
           "top_products_per_category", "status_transitions", "repeat_purchase_gaps", "integrity_report",
           "daily_revenue_running_total", "new_vs_returning_revenue", "verified_reviews"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text, f"{name} plan has {banned}"
    for line in text.splitlines():
        if line.startswith("Arguments: [") and "windowspecdefinition" in line:
            assert window_partition(line), f"{name} has a window without partitioning: {line}"


def window_partition(arguments: str) -> str:
    """The partition list of a Window node's arguments ('' for a window over all rows)."""
    groups = re.findall(r"\[([^\]]*)\]", arguments.rsplit(" AS ", 1)[1])
    first = groups[0] if groups else ""
    return "" if ("ASC NULLS" in first or "DESC NULLS" in first) else first.strip()


def test_window_check_detects_global_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("g", F.col("id") % 2)
    lines = [line for line in plan_text(df.withColumn("r", F.sum("id").over(Window.orderBy("id")))).splitlines()
             if "windowspecdefinition" in line and line.startswith("Arguments: [")]
    assert lines and not window_partition(lines[0])
    lines = [line for line in plan_text(df.withColumn("r", F.sum("id").over(Window.partitionBy("g")))).splitlines()
             if "windowspecdefinition" in line and line.startswith("Arguments: [")]
    assert lines and window_partition(lines[0])


@pytest.mark.parametrize("name", ["monthly_category_revenue", "category_yoy_growth"])
def test_date_filter_reaches_scan(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("order_date" in line and "GreaterThanOrEqual" in line for line in pushed), pushed


def test_trailing_orders_and_top_n_lookups_reach_scan(spark, data_root):
    from cartwheel.functions.expressions import months_back
    from cartwheel.operators.common import completed_orders
    from cartwheel.sources.tables import Store
    store = Store(spark, f"{data_root}/sf0.01")
    text = plan_text(completed_orders(store, "customer_id", since=months_back("2026-10-01", 12)))
    pushed = " ".join(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(order_date" in pushed and "In(status" in pushed
    top = plan_text(jobs.top_customers(spark, f"{data_root}/sf0.01"))
    assert any(line.startswith("PushedFilters: [In(customer_id") for line in top.splitlines())


def test_scans_read_only_needed_columns(spark, data_root):
    text = plan_text(jobs.top_categories(spark, f"{data_root}/sf0.01"))
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<product_id:bigint,category:string>"]


@pytest.mark.parametrize("name", ["monthly_category_revenue", "category_yoy_growth", "product_return_rate", "mismatched_orders"])
def test_order_lines_are_shuffled_once(spark, data_root, name):
    """Between the scan of order_items and the first join or sum by order there is one exchange, by order_id."""
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.1"))
    moved = [line for line in text.splitlines() if "hashpartitioning(" in line and "order_item_id#" in line]
    assert not moved, moved
    assert "REPARTITION_BY_COL" in text
