"""Run the ten store analyses for one ``as_of`` date and store each result as a table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from cartwheel.operators import baskets, catalog, customers, quality, sales
from cartwheel.schema import DEFAULT_AS_OF
from cartwheel.sources.tables import Store
from cartwheel.sources.versions import VersionedRoot

log = logging.getLogger(__name__)


def analyses(as_of: str):
    """The ten analyses with their default parameters and the given ``as_of``."""
    return [
        ("top_customers", lambda s: sales.top_customers(s, as_of)),
        ("monthly_category_revenue", lambda s: sales.monthly_category_revenue(s, as_of)),
        ("product_pairs", baskets.product_pairs),
        ("top_rated_products", catalog.top_rated_products),
        ("cohort_repeat_rate", customers.cohort_repeat_rate),
        ("mismatched_orders", quality.mismatched_orders),
        ("product_return_rate", catalog.product_return_rate),
        ("segment_order_value", sales.segment_order_value),
        ("category_yoy_growth", lambda s: sales.category_yoy_growth(s, as_of)),
        ("top_order_details", sales.top_order_details),
    ]


def analytics_run(store: Store, dest: str, as_of: str = DEFAULT_AS_OF, only: list[str] | None = None) -> DataFrame:
    """Store each analysis under one new version of ``dest``; a failing analysis gets a null row count."""
    root = VersionedRoot(store.spark, dest)
    version = root.new_version()
    results = []
    for name, build in analyses(as_of):
        if only is not None and name not in only:
            continue
        try:
            build(store).write.mode("errorifexists").parquet(f"{version}/{name}")
            count = store.spark.read.parquet(f"{version}/{name}").count()
        except Exception as error:
            log.warning("analysis %s failed: %s", name, error)
            count = None
        results.append((name, count))
    root.publish(version)
    return store.spark.createDataFrame(results, "report_name string, row_count bigint")
