"""CSV export/import, the all-or-nothing load, the dry run and the quarantine load."""

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from cartwheel.plans import export, ingest
from cartwheel.schema import CORE_TABLES, SCHEMAS
from cartwheel.sources.csv import SourceError, read_csv, write_csv
from cartwheel.sources.versions import VersionedRoot
from tests.fixtures import REVIEWS, small_store


def scratch():
    return tempfile.mkdtemp(prefix="cartwheel-ingest-")


# Made up for the test: text that is hard to carry through CSV.
TRICKY = [
    ("t1", "Comma, \"quoted\" name", "a@b.c", dt.datetime(2024, 1, 2, 3, 4, 5, 678901), "  padded  ", "True"),
    ("t2", "line\nbreak\tand tab", "", dt.datetime(2024, 1, 2), "Österreich 日本 🙂", "False"),
    ("t3", None, None, None, None, None),
    ("t4", "x" * 5000, "\\back\\slash", dt.datetime(1970, 1, 1), "", " True"),
]


def test_csv_round_trip_keeps_every_value(spark):
    df = spark.createDataFrame(TRICKY, SCHEMAS["customers"])
    path = os.path.join(scratch(), "customers")
    write_csv(df, path)
    back = read_csv(spark, path, SCHEMAS["customers"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_round_trip_report_on_store_tables(spark, data_root):
    from cartwheel.sources.tables import Store
    out = export.csv_round_trip(Store(spark, f"{data_root}/odd"), scratch())
    for r in out.collect():
        assert r.rows_written == r.rows_read and r.rows_differing == 0, r


def write_sources(spark, store, reorder=False):
    folder = scratch()
    sources = {}
    for t in CORE_TABLES:
        df = store.table(t)
        if reorder:
            df = df.select(*reversed(df.columns))
        sources[t] = os.path.join(folder, t)
        write_csv(df, sources[t])
    return sources


def test_clean_load_writes_repaired_tables(spark):
    store = small_store(spark)
    dest = os.path.join(scratch(), "store")
    report = ingest.csv_ingest(spark, write_sources(spark, store, reorder=True), dest)
    assert report.count() == 0
    root = VersionedRoot(spark, dest)
    totals = {r.order_id: r.total_amount for r in root.read("shop_orders").collect()}
    assert totals == {1: D("40.00"), 2: D("40.01"), 3: D("21.00"), 4: D("20.00"), 5: D("0.00")}
    assert root.read("reviews").count() == 4


def test_dirty_load_writes_nothing(spark):
    bad_review = (5, 3, "c9", 9, "Made up.", dt.datetime(2024, 8, 9))
    store = small_store(spark, reviews=[*REVIEWS, bad_review])
    dest = os.path.join(scratch(), "store")
    sources = write_sources(spark, store)
    report = {(r.check, r.subject): r.violations for r in ingest.csv_ingest(spark, sources, dest).collect()}
    assert report == {("rating_range", "reviews.rating"): 1, ("foreign_key", "reviews.customer_id"): 1}
    assert VersionedRoot(spark, dest).current() is None
    dry = {(r.check, r.subject): r.violations for r in ingest.ingest_dry_run(spark, sources).collect()}
    assert dry == report


def test_fields_are_checked_while_they_are_staged(spark, monkeypatch):
    """Null, range and conversion checks take no job of their own; nothing stays cached after a dry run."""
    sources = write_sources(spark, small_store(spark, reviews=[(9, None, "c1", 7, None, None), *REVIEWS]))
    store, found = ingest.stage_sources(spark, sources, os.path.join(scratch(), "staged"))
    assert found == {"not_null reviews.product_id": 1, "not_null reviews.review_text": 1, "not_null reviews.created_at": 1, "rating_range reviews.rating": 1}
    assert store.reviews.count() == len(REVIEWS) + 1
    held = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert ingest.ingest_dry_run(spark, sources).count() == 5  # and the missing reference
    assert spark.sparkContext._jsc.getPersistentRDDs().size() <= held


def test_header_problems_abort(spark):
    store = small_store(spark)
    sources = write_sources(spark, store)
    missing = dict(sources, products=os.path.join(scratch(), "nothing-here"))
    with pytest.raises(SourceError):
        ingest.ingest_dry_run(spark, missing)
    extra = os.path.join(scratch(), "customers")
    write_csv(store.customers.withColumn("extra", store.customers.name), extra)
    with pytest.raises(SourceError):
        ingest.ingest_dry_run(spark, dict(sources, customers=extra))
    short = os.path.join(scratch(), "customers")
    write_csv(store.customers.drop("email"), short)
    with pytest.raises(SourceError):
        ingest.ingest_dry_run(spark, dict(sources, customers=short))


def test_unconvertible_field_aborts(spark):
    store = small_store(spark)
    sources = write_sources(spark, store)
    text = store.order_items if hasattr(store, "order_items") else store.items
    bad = os.path.join(scratch(), "order_items")
    write_csv(text.selectExpr("order_item_id", "order_id", "product_id",
                              "CASE WHEN order_item_id = 3 THEN 'three' ELSE CAST(quantity AS STRING) END AS quantity",
                              "unit_price"), bad)
    with pytest.raises(ingest.ConversionError):
        ingest.csv_ingest(spark, dict(sources, order_items=bad), os.path.join(scratch(), "store"))


def test_quarantine_rejects_children_of_rejected_parents(spark):
    from tests.fixtures import CUSTOMERS, ORDERS
    conflicting = ("c2", "Bo", "other@example.com", CUSTOMERS[1][3], "USA", "False")
    store = small_store(spark, customers=[*CUSTOMERS, conflicting, CUSTOMERS[0]])
    dest = os.path.join(scratch(), "store")
    q = {(r.table_name, r.row_key): (r.reason, r.rows) for r in ingest.quarantine_ingest(store, dest).collect()}
    assert q[("customers", "c2")] == ("conflicting_key", 2)
    for order_id in (3, 4, 5):
        assert q[("shop_orders", str(order_id))] == ("orphan", 1)
    assert q[("order_items", "6")] == ("orphan", 1)
    assert q[("reviews", "2")] == ("orphan", 1)
    root = VersionedRoot(spark, dest)
    assert sorted(r.order_id for r in root.read("shop_orders").collect()) == [1, 2]
    assert len(ORDERS) == 5


def test_table_layout_prunes_partitions(spark, data_root):
    from pyspark.sql import functions as F

    from cartwheel.functions.expressions import month_text
    from cartwheel.sources.tables import Store
    orders = Store(spark, f"{data_root}/sf0.01").orders.withColumn("order_month", month_text("order_date"))
    version = export.table_layout(orders, os.path.join(scratch(), "orders"), ["order_month"], ["customer_id", "order_date"])
    back = spark.read.parquet(f"{version}/table")
    assert back.count() == orders.count()
    one_month = back.filter(F.col("order_month") == "2025-03")
    assert one_month.count() == orders.filter(F.col("order_month") == "2025-03").count()
    only_that_folder = spark.read.parquet(f"{version}/table/order_month=2025-03")
    assert only_that_folder.count() == one_month.count()


def test_parts_tell_empty_text_from_null(spark):
    from cartwheel.sources.tables import Store
    names = ["", None, "=", "==", "books", " books", "12", "2024-10-01"]
    products = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "product_id bigint, category string")
    orders = spark.createDataFrame([], "order_id bigint, order_date timestamp_ntz")
    parts = export.partitioned_order_store(Store.of(spark, products=products, shop_orders=orders), os.path.join(scratch(), "parts"))
    assert sorted(map(str, (r.part_value for r in parts.collect()))) == sorted(map(str, names))


def test_second_csv_export_replaces_the_first(spark, data_root):
    from cartwheel.sources.tables import Store
    dest = scratch()
    first = export.csv_round_trip(Store(spark, f"{data_root}/sf0.001"), dest) and VersionedRoot(spark, dest).current()
    export.csv_round_trip(Store(spark, f"{data_root}/sf0.001"), dest)
    assert VersionedRoot(spark, dest).current() != first


def test_partitioned_store_reads_back_exactly(spark, data_root):
    from pyspark.sql import functions as F

    from cartwheel.sources.tables import Store
    store = Store(spark, f"{data_root}/odd")
    dest = os.path.join(scratch(), "parts")
    parts = export.partitioned_order_store(store, dest)
    root = VersionedRoot(spark, dest)
    back = root.read("shop_orders").drop("order_month")
    assert back.exceptAll(store.orders).count() == 0 and store.orders.exceptAll(back).count() == 0
    totals = {r.table_name: r.n for r in parts.groupBy("table_name").agg(F.sum("row_count").alias("n")).collect()}
    assert totals == {"shop_orders": store.orders.count(), "products": store.products.count()}
