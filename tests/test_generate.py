"""Generated tables are reproducible, keep their integrity and follow the intended distributions."""

from pyspark.sql import functions as F

from cartwheel.operators import quality
from cartwheel.plans import generate
from cartwheel.sources.tables import Store

SIZES = {"customers": 300, "products": 60, "shop_orders": 2000, "reviews": 800}


def as_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_generated_tables_are_clean_and_reproducible(spark):
    tables = generate.generate_store_tables(spark, SIZES, seed=7)
    store = Store.of(spark, **tables)
    assert {r.table_name: r.row_count for r in quality.table_row_counts(store, tuple(tables)).collect()}["shop_orders"] == 2000
    assert quality.fk_orphans(store).count() == 0
    assert quality.duplicate_keys(store).count() == 0
    assert quality.total_drift(store).count() == 0
    assert quality.rating_out_of_range(store).count() == 0
    assert all(r.null_rows == 0 for r in quality.required_null_counts(store).collect())
    again = generate.generate_store_tables(spark, SIZES, seed=7)
    for t in tables:
        assert as_rows(tables[t]) == as_rows(again[t].repartition(5)), t
    other = generate.generate_store_tables(spark, SIZES, seed=8)
    assert as_rows(other["shop_orders"]) != as_rows(tables["shop_orders"])


def test_distributions(spark):
    tables = generate.generate_store_tables(spark, {"customers": 2000, "products": 200, "shop_orders": 20000,
                                                    "reviews": 5000}, seed=42)
    status = {r.status: r["count"] / 20000 for r in tables["shop_orders"].groupBy("status").count().collect()}
    assert abs(status["paid"] - 0.60) < 0.02 and abs(status["shipped"] - 0.25) < 0.02
    premium = tables["customers"].filter(F.col("is_premium") == "True").count() / 2000
    assert abs(premium - 0.25) < 0.03
    lines = tables["order_items"].groupBy("order_id").agg(F.count("*").alias("n"), F.countDistinct("product_id").alias("d"))
    assert lines.filter((F.col("n") != F.col("d")) | (F.col("n") > 6)).count() == 0
    five = tables["reviews"].filter(F.col("rating") == 5).count() / 5000
    assert abs(five - 0.40) < 0.03
    assert tables["reviews"].select("customer_id").distinct().count() <= 0.8 * 2000
