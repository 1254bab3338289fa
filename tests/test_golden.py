"""The core analyses on the hand-made shop: exact rows, in order, at the boundaries."""

from decimal import Decimal as D

import pytest

from cartwheel.operators import catalog, customers, quality, repair, sales
from tests.fixtures import small_store

AS_OF = "2024-08-31"


@pytest.fixture(scope="module")
def store(spark):
    return small_store(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_top_customers_cutoff_is_inclusive(store):
    assert rows(sales.top_customers(store, AS_OF), "customer_id", "total_spend", "order_count") == [
        ("c1", D("80.01"), 2), ("c2", D("25.00"), 1)]


def test_monthly_category_revenue_month_overflow(store):
    # Aug 31 minus 6 months rolls to Mar 2, so the Mar 1 order is out.
    assert rows(sales.monthly_category_revenue(store, AS_OF), "month", "category", "revenue") == [
        ("2024-08", "books", D("20.00")), ("2024-08", "home", D("20.00"))]


def test_top_rated_products_threshold_inclusive(store):
    assert rows(catalog.top_rated_products(store, min_reviews=3), "product_id", "review_count", "avg_rating") == [
        (1, 3, D("4.33"))]


def test_cohort_repeat_rate_keeps_customers_without_orders(store):
    assert rows(customers.cohort_repeat_rate(store), "cohort_month", "total_customers", "repeat_customers",
                "repeat_rate_pct") == [("2023-02", 1, 0, D("0.00")), ("2023-01", 2, 1, D("50.00"))]


def test_mismatched_orders_skip_one_cent_and_no_lines(store):
    assert rows(quality.mismatched_orders(store), "order_id", "order_total", "calculated_total", "difference") == [
        (3, D("25.00"), D("21.00"), D("4.00"))]


def test_product_return_rate_counts_all_statuses(store):
    assert rows(catalog.product_return_rate(store), "product_id", "total_orders", "returned_orders",
                "return_rate_pct") == [(2, 3, 1, D("33.33"))]


def test_segment_order_value_rounds_half_up(store):
    assert rows(sales.segment_order_value(store), "customer_segment", "total_orders", "unique_customers",
                "avg_order_value", "total_revenue") == [
        ("Premium", 2, 1, D("40.01"), D("80.01")), ("Regular", 1, 1, D("25.00"), D("25.00"))]


def test_category_yoy_growth_null_current_sorts_last(store):
    assert rows(sales.category_yoy_growth(store, AS_OF), "category", "current_year_revenue",
                "previous_year_revenue", "yoy_growth_pct") == [
        ("home", D("40.00"), D("10.00"), D("300.00")), ("toys", None, D("11.00"), None)]


def test_top_order_details_keep_repeated_names(store):
    assert rows(sales.top_order_details(store), "order_id", "product_names", "product_count", "order_total") == [
        (2, "Lamp, Lamp, Novel", 2, D("40.01")), (1, "Lamp, Novel", 2, D("40.00")), (3, "Lamp, Kite", 2, D("25.00"))]


def test_top_categories_ties_by_name(store):
    assert rows(catalog.top_categories(store), "category", "product_count") == [
        ("books", 1), ("home", 1), ("toys", 1)]


def test_total_drift_counts_orders_without_lines(store):
    got = sorted(rows(quality.total_drift(store), "order_id", "current_total", "calculated_total"))
    assert got == [(3, D("25.00"), D("21.00")), (5, D("7.00"), D("0.00"))]


def test_repair_changes_only_drifted_totals_and_is_idempotent(spark, store):
    fixed = repair.repaired_orders(store)
    assert sorted(rows(fixed, "order_id", "total_amount")) == [
        (1, D("40.00")), (2, D("40.01")), (3, D("21.00")), (4, D("20.00")), (5, D("0.00"))]
    again = small_store(spark, shop_orders=[tuple(r) for r in fixed.collect()])
    assert quality.total_drift(again).count() == 0
    assert quality.mismatched_orders(again).count() == 0
    assert sorted(rows(repair.repaired_orders(again), "order_id", "total_amount")) == sorted(rows(fixed, "order_id", "total_amount"))
