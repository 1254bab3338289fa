"""How many tasks and how many rows the heavy steps take as the tables grow."""

import re
from decimal import Decimal

import pytest
from cartwheel.functions.joins import dealt, salted_join
from cartwheel.operators import catalog, customers, quality, sales, timeline
from cartwheel.operators.common import all_orders, completed_orders, order_lines
from cartwheel.plans import ingest
from tests.fixtures import small_store


def test_more_rows_take_more_tasks(spark):
    assert dealt(spark.range(10), 20_000_000, "id").rdd.getNumPartitions() == 20


@pytest.mark.parametrize("by_order", [True, False])
def test_order_lines_of_a_large_table_take_more_tasks(spark, by_order):
    store = small_store(spark)
    store.sizes["order_items"] = 20_000_000
    lines = order_lines(store, "order_id", "product_id", by_order=by_order)
    assert lines.rdd.getNumPartitions() == 20
    assert lines.count() == 8


@pytest.fixture
def shuffled_joins(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("hot", [{}, {3: 0.5}])
def test_joins_of_many_rows_take_more_tasks(spark, shuffled_joins, hot):
    joined = salted_join(spark.range(10), spark.range(5), "id", hot=hot, rows=20_000_000)
    assert joined.rdd.getNumPartitions() == 20
    assert joined.count() == 5


def test_purchases_of_a_large_table_take_more_tasks(spark, shuffled_joins):
    store = small_store(spark)
    store.sizes["order_items"] = 20_000_000
    found = customers.verified_reviews(store)
    assert found.rdd.getNumPartitions() == 20
    assert {r.review_id for r in found.filter("verified").collect()} == {1, 2, 4}


def test_only_purchases_of_reviewed_products_are_put_in_order(spark, monkeypatch):
    frame, kept = type(spark.range(1)), []
    real = frame.checkpoint

    def noted(df, *args, **kwargs):
        kept.append(real(df, *args, **kwargs))
        return kept[-1]

    monkeypatch.setattr(frame, "checkpoint", noted)
    found = catalog.review_after_purchase_days(small_store(spark)).collect()
    assert {(r.customer_id, r.product_id) for r in kept[0].collect()} == {("c1", 1), ("c2", 1), ("c3", 1), ("c1", 2)}
    assert {(r.category, r.reviews) for r in found} == {("home", 2), ("books", 1)}


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", [sales.monthly_category_revenue, sales.category_yoy_growth, timeline.revenue_cube,
                                    ])
def test_sums_by_category_hold_no_sum_for_every_product(spark, report):
    plan = physical_plan(report(small_store(spark)))
    assert "partial_sum(" in plan
    assert not re.search(r"keys=\[[^\]]*product_id[^\]]*\], functions=\[partial_sum", plan)


@pytest.mark.parametrize("read", [all_orders, completed_orders])
def test_orders_of_a_large_table_take_more_tasks(spark, read):
    store = small_store(spark)
    store.sizes["shop_orders"] = 20_000_000
    orders = read(store, "status")
    assert orders.rdd.getNumPartitions() == 20
    assert orders.count() == (5 if read is all_orders else 3)


def test_references_of_a_large_table_take_more_tasks(spark, shuffled_joins):
    items = [(1, 1, 1, 1, None), (2, 9, 1, 1, None), (3, None, 8, 1, None), (3, None, 8, 1, None)]
    store = small_store(spark, order_items=items)
    store.sizes["order_items"] = 20_000_000
    found = quality.fk_orphans(store)
    assert re.search(r"hashpartitioning\(order_id[^)]*, 20\)", physical_plan(found))
    assert {tuple(r) for r in found.collect()} == {("order_items.order_id", 3), ("order_items.product_id", 2)}


def test_keys_of_a_large_load_take_more_tasks(spark, monkeypatch):
    store = small_store(spark, products=[(1, "SKU-1", "Lamp", "home", None, None, None)] * 2)
    store.sizes["products"] = 20_000_000
    tasks, real = [], ingest.dealt

    def noted(df, rows, *by):
        tasks.append((by, real(df, rows, *by).rdd.getNumPartitions()))
        return real(df, rows, *by)

    monkeypatch.setattr(ingest, "dealt", noted)
    found = {(r.check, r.subject): r.violations for r in ingest.load_report(store, {}).collect()}
    assert found["duplicate_key", "products.sku"] == 1
    assert (("sku",), 20) in tasks


def test_largest_orders_of_a_large_table_take_more_tasks(spark, shuffled_joins, monkeypatch):
    joined, real = [], sales.salted_join

    def noted(many, one, on, *args, **kwargs):
        joined.append((on, real(many, one, on, *args, **kwargs)))
        return joined[-1][1]

    monkeypatch.setattr(sales, "salted_join", noted)
    store = small_store(spark)
    store.sizes["shop_orders"] = 20_000_000
    assert [r.order_total for r in sales.top_order_details(store, n=1).collect()] == [Decimal("40.01")]
    assert re.search(r"hashpartitioning\(customer_id[^)]*, 20\)", physical_plan(dict(joined)["customer_id"]))
