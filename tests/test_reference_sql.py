"""Every report that has a DuckDB formulation returns the same rows as it."""

import pytest

from cartwheel.operators import reference_sql, reference_sql_names
from cartwheel.plans import jobs
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark

ORDERED = {"top_customers", "monthly_category_revenue", "segment_order_value", "category_yoy_growth",
           "top_order_details", "top_categories", "top_rated_products", "product_return_rate",
           "cohort_repeat_rate", "mismatched_orders", "product_pairs"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    job = getattr(jobs, name)
    df = job(spark, folder)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(folder), reference_sql(name))
    assert_same(got, want, ordered=name in ORDERED)
