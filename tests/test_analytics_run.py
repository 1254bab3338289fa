"""The analytics run stores each analysis and keeps going past a failing one."""

import os
import tempfile

from cartwheel.plans.analytics_run import analytics_run
from cartwheel.sources.tables import Store
from cartwheel.sources.versions import VersionedRoot
from tests.fixtures import small_store


def test_failing_analysis_gets_null_count_and_others_are_stored(spark):
    full = small_store(spark)
    without_reviews = Store.of(spark, **{t: df for t, df in full.frames.items() if t != "reviews"})
    dest = os.path.join(tempfile.mkdtemp(prefix="cartwheel-run-"), "reports")
    counts = {r.report_name: r.row_count for r in analytics_run(without_reviews, dest, as_of="2024-08-31").collect()}
    assert len(counts) == 10
    assert counts["top_rated_products"] is None
    assert counts["top_customers"] == 2 and counts["product_pairs"] == 2 and counts["mismatched_orders"] == 1
    root = VersionedRoot(spark, dest)
    assert root.read("top_customers").count() == 2
    again = {r.report_name: r.row_count for r in analytics_run(full, dest, as_of="2024-08-31").collect()}
    assert again["top_rated_products"] == 0 and root.read("top_rated_products").count() == 0
