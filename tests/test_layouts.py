"""Stored layouts: joins without exchanges, and lookups that skip most row groups."""

import glob

import pyarrow.parquet as pq
import pytest

from cartwheel.operators import catalog, sales
from cartwheel.plans.export import LOOKUPS, lookup_layout
from cartwheel.session import run_folder
from cartwheel.sources.buckets import BUCKETED, _name, open_order_buckets, write_order_buckets
from cartwheel.sources.tables import Store
from tests.oracle import rows_of_spark
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def bucketed(spark, data_root):
    dest = run_folder(spark, "test_buckets")
    version = write_order_buckets(Store(spark, f"{data_root}/sf0.01"), dest, buckets=4)
    for t in BUCKETED:
        spark.sql(f"DROP TABLE {_name(f'{version}/{t}')}")  # as for a session that did not write them; the files stay
    return open_order_buckets(spark, dest, f"{data_root}/sf0.01")


@pytest.mark.parametrize("report", [sales.monthly_category_revenue, catalog.product_return_rate])
def test_orders_and_lines_join_where_they_lie(spark, data_root, bucketed, report):
    plain = Store(spark, f"{data_root}/sf0.01")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # small tables would not be joined by bucket
    try:
        df = report(bucketed)
        moved = [line for line in plan_text(df).splitlines() if "hashpartitioning(order_id" in line]
        assert not moved, moved
        assert any("hashpartitioning(order_id" in line for line in plan_text(report(plain)).splitlines())
        assert rows_of_spark(df) == rows_of_spark(report(plain))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_hot_keys_are_stored_with_the_buckets(spark, data_root, bucketed):
    plain = Store(spark, f"{data_root}/sf0.01")
    for key in (("order_items", "order_id"), ("order_items", "product_id"), ("shop_orders", "customer_id")):
        assert key in bucketed.hot_cache and bucketed.hot(*key) == pytest.approx(plain.hot(*key))
    assert bucketed.hot("order_items", "product_id")


@pytest.mark.parametrize("table", LOOKUPS)
def test_one_copy_serves_both_lookups(spark, data_root, table):
    given = spark.read.parquet(f"{data_root}/sf0.1/{table}.parquet")
    version = lookup_layout(given, run_folder(spark, "test_lookups"), LOOKUPS[table], row_group_bytes=64 << 10)
    stored = spark.read.parquet(f"{version}/table")
    assert stored.exceptAll(given).isEmpty() and stored.count() == given.count()
    groups = [meta.row_group(i) for path in glob.glob(f"{version}/table/*.parquet".removeprefix("file:"))
              for meta in [pq.ParquetFile(path).metadata] for i in range(meta.num_row_groups)]
    assert len(groups) >= 16
    for column in LOOKUPS[table]:
        at = given.columns.index(column)
        spans = [(s.min, s.max) for g in groups if (s := g.column(at).statistics) is not None and s.has_min_max]
        values = [r[0] for r in given.select(column).dropna().distinct().orderBy(column).limit(5000).collect()[::250]]
        read = sum(low <= v <= high for v in values for low, high in spans) / len(values)
        assert read < 0.5 * len(groups), (column, read, len(groups))
