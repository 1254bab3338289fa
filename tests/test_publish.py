"""Storing jobs write what they promise beside their main table."""

import datetime as dt
import os
import tempfile

from cartwheel.plans import publish
from tests.fixtures import UPDATES, small_store


def scratch():
    return tempfile.mkdtemp(prefix="cartwheel-publish-")


def test_repair_reports_changed_totals(spark):
    store = small_store(spark)
    dest = os.path.join(scratch(), "repaired")
    fixed = publish.repair_order_totals(store, dest)
    assert fixed.count() == 5
    from cartwheel.sources.versions import VersionedRoot
    summary = VersionedRoot(spark, dest).read("summary").first()
    assert summary.totals_changed == 2


def test_status_merge_sets_aside_unknown_orders(spark):
    # Made-up feed rows: a shipment of order 1 and a change for an order the shop does not have.
    updates = [*UPDATES,
               (2, 1, " Shipped", dt.datetime(2024, 8, 2, 9), dt.datetime(2024, 8, 2, 9, 1)),
               (3, 999, "paid", dt.datetime(2024, 8, 3, 9), dt.datetime(2024, 8, 3, 9, 1))]
    store = small_store(spark, order_updates=updates)
    dest = os.path.join(scratch(), "merged")
    merged = {r.order_id: (r.status, r.update_count) for r in publish.order_status_upsert(store, dest).collect()}
    assert merged[1] == ("shipped", 2) and merged[2] == ("shipped", 0) and 999 not in merged
    from cartwheel.sources.versions import VersionedRoot
    unknown = VersionedRoot(spark, dest).read("unknown_changes").collect()
    assert [r.order_id for r in unknown] == [999]


def test_expired_customers_leave_orders_and_revenue(spark):
    # Made-up customer c9 signed up long ago and never came back; c3 of the small shop wrote a review in time.
    from cartwheel.sources.versions import VersionedRoot
    from tests.fixtures import CUSTOMERS, ORDERS, REVIEWS
    old = dt.datetime(2020, 1, 1)
    store = small_store(spark, customers=[*CUSTOMERS, *[("C9 ", "Di", "di@example.com", old, "UK", "False")] * 2],
                        shop_orders=[*ORDERS, (6, "c9", old, "paid", ORDERS[0][4], "UK")],
                        reviews=[*REVIEWS, (5, 1, "c9", 3, "Fine.", old)])
    dest = os.path.join(scratch(), "erased")
    erased = publish.expired_customer_erasure(store, dest, as_of="2024-09-01").collect()
    assert [tuple(r) for r in erased] == [("c9", old, 1, 1)]
    written = {t: VersionedRoot(spark, dest).read(t) for t in ("customers", "shop_orders", "reviews")}
    assert sorted(r.customer_id for r in written["customers"].collect()) == ["c1", "c2", "c3"]
    orders, reviews = ({r[0]: r for r in written[t].collect()} for t in ("shop_orders", "reviews"))
    assert orders[6].customer_id is None and orders[6].total_amount == ORDERS[0][4] and orders[1].customer_id == "c1"
    assert (reviews[5].customer_id, reviews[5].review_text, reviews[5].rating) == (None, None, 3)
    assert reviews[1].review_text == REVIEWS[0][4] and len(orders) == 6 and len(reviews) == 5
