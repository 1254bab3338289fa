"""Revenue reports over completed orders (status exactly paid or shipped).

Each report filters and projects the orders before deduplicating them and sums
before it attaches names.  Where lines meet the catalog, the hot staple product
is spread over many tasks; the guest-checkout account is collapsed by map-side
partial aggregation instead of being shuffled row by row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import (as_date, cents, half_up_div, in_list, line_amount, money, month_text,
                                             months_back, pct, tidy)
from cartwheel.functions.joins import salted_join
from cartwheel.operators.common import (all_orders, catalog, category_lines, completed_orders, customer_ids, customer_profile,
                                        order_lines)
from cartwheel.schema import DEFAULT_AS_OF
from cartwheel.sources.tables import Store


def top_customers(store: Store, as_of: str = DEFAULT_AS_OF, months: int = 12, n: int = 10) -> DataFrame:
    """The ``n`` biggest spenders on completed orders since ``as_of`` minus ``months``.

    There is no upper date bound.  Orders must name a known customer exactly.
    The top ``n`` are chosen on the aggregated spend (only ``n`` rows reach the
    driver); names are then looked up for those customers only.
    Columns: customer_id, name, email, country, total_spend, order_count.
    """
    orders = completed_orders(store, "customer_id", "total_amount", since=months_back(as_of, months),
                              need=("customer_id",))
    spend = orders.groupBy("customer_id").agg(
        money(F.sum("total_amount")).alias("total_spend"), F.count("*").alias("order_count"))
    known = spend.join(customer_ids(store), "customer_id", "left_semi")
    best = known.orderBy(F.col("total_spend").desc_nulls_last(), F.col("customer_id")).limit(n).collect()
    top = store.spark.createDataFrame(
        [(r["customer_id"], r["total_spend"], r["order_count"], i) for i, r in enumerate(best)],
        "customer_id string, total_spend decimal(20,2), order_count bigint, position int")
    people = customer_profile(store, "name", "email", "country", ids=[r["customer_id"] for r in best])
    return (top.join(people, "customer_id").orderBy("position")
            .select("customer_id", "name", "email", "country", "total_spend", "order_count"))


def monthly_category_revenue(store: Store, as_of: str = DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Line revenue per order month and product category since ``as_of`` minus ``months``.

    Columns: month, category, revenue; sorted by month and revenue descending.
    """
    orders = completed_orders(store, "order_date", since=months_back(as_of, months)) \
        .select("order_id", month_text("order_date").alias("month"))
    return (category_lines(store, orders)
            .groupBy("month", "category").agg(money(F.sum("amount")).alias("revenue"))
            .orderBy(F.col("month").desc(), F.col("revenue").desc(), F.col("category").asc_nulls_last()))


def segment_order_value(store: Store) -> DataFrame:
    """Completed-order count, buyers, mean order value and revenue: Premium against Regular.

    A customer is Premium only when a row of it says exactly ``True``; a customer
    with conflicting rows can count in both segments, each order once per segment.
    """
    orders = completed_orders(store, "customer_id", "total_amount", need=("customer_id",))
    per_customer = orders.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("spend"),
        F.count("total_amount").alias("priced"))
    segments = store.customers.select(
        "customer_id",
        F.when(F.col("is_premium") == "True", "Premium").otherwise("Regular").alias("customer_segment"),
    ).distinct()
    by_segment = per_customer.join(segments, "customer_id").groupBy("customer_segment").agg(
        F.sum("orders").alias("total_orders"), F.count("*").alias("unique_customers"),
        F.sum("spend").alias("spend"), F.sum("priced").alias("priced"))
    return (by_segment.select(
        "customer_segment", "total_orders", "unique_customers",
        half_up_div(cents("spend"), F.col("priced") * 100, 1, 2, 20).alias("avg_order_value"),
        money("spend").alias("total_revenue"))
        .orderBy(F.col("avg_order_value").desc_nulls_last(), "customer_segment"))


def category_yoy_growth(store: Store, as_of: str = DEFAULT_AS_OF, n: int = 10) -> DataFrame:
    """Categories ranked by revenue growth of ``as_of``'s calendar year over the previous year.

    The current year counts whole (even days after ``as_of``).  Categories need a
    positive previous-year revenue; without current revenue they keep null
    revenue and null growth and sort last.
    """
    year = as_date(as_of).year
    orders = completed_orders(store, "order_date", since=dt.datetime(year - 1, 1, 1),
                              before=dt.datetime(year + 1, 1, 1)) \
        .select("order_id", F.year("order_date").alias("yr"))
    per_category = category_lines(store, orders).groupBy("category").agg(
        F.sum(F.when(F.col("yr") == year, F.col("amount"))).alias("cur"),
        F.sum(F.when(F.col("yr") == year - 1, F.col("amount"))).alias("prev"))
    return (per_category.filter(F.col("prev") > 0)
            .select("category",
                    money("cur").alias("current_year_revenue"),
                    money("prev").alias("previous_year_revenue"),
                    half_up_div(cents("cur") - cents("prev"), cents("prev"), 100, 2, 20).alias("yoy_growth_pct"))
            .orderBy(F.col("yoy_growth_pct").desc_nulls_last(), F.col("category").asc_nulls_last())
            .limit(n))


def top_order_details(store: Store, n: int = 10) -> DataFrame:
    """The ``n`` largest completed orders with their customer and product names.

    Orders need a known customer and at least one line of a known product.  The
    top ``n`` are chosen first (only they reach the driver); then just their
    lines are joined to product names (a comma-separated list in line order,
    repeats kept) and just their customers are looked up.
    """
    orders = completed_orders(store, "customer_id", "order_date", "status", "total_amount", need=("customer_id",))
    orders = salted_join(orders, customer_ids(store), "customer_id", "left_semi",
                         hot=store.hot("shop_orders", "customer_id"), rows=store.rows("shop_orders"))
    known = salted_join(order_lines(store, "order_id", "product_id"),
                        catalog(store), "product_id", "left_semi", hot=store.hot("order_items", "product_id"),
                        rows=store.rows("order_items"))
    with_lines = orders.join(known.select("order_id").distinct(), "order_id", "left_semi")
    best = with_lines.orderBy(F.col("total_amount").desc_nulls_last(), "order_id").limit(n).collect()
    top = store.spark.createDataFrame(
        [(r["order_id"], r["customer_id"], r["order_date"], r["status"], r["total_amount"], i) for i, r in enumerate(best)],
        "order_id bigint, customer_id string, order_date timestamp_ntz, status string, total_amount decimal(10,2), "
        "position int")
    top_lines = known.filter(in_list("order_id", [r["order_id"] for r in best]))
    names = (top_lines.join(catalog(store, "name"), "product_id")
             .groupBy("order_id").agg(
                 F.expr("listagg(name, ', ') WITHIN GROUP (ORDER BY order_item_id)").alias("product_names"),
                 F.countDistinct("product_id").alias("product_count")))
    people = customer_profile(store, "name", "email", "country", ids=list({r["customer_id"] for r in best}))
    return (top.join(names, "order_id").join(people, "customer_id")
            .orderBy("position")
            .select("order_id", F.col("name").alias("customer_name"), F.col("email").alias("customer_email"),
                    F.col("country").alias("customer_country"), "product_names", "product_count",
                    "order_date", "status", money("total_amount", 10).alias("order_total")))


def customer_spend_summary(store: Store) -> DataFrame:
    """Lifetime completed orders, spend and first/last completed order time per buyer id."""
    orders = completed_orders(store, "customer_id", "order_date", "total_amount", need=("customer_id",))
    return orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"), money(F.sum("total_amount")).alias("total_spend"),
        F.min("order_date").alias("first_order_at"), F.max("order_date").alias("last_order_at"))


def country_revenue(store: Store) -> DataFrame:
    """Completed orders, buyers, revenue and mean order value per shipping country as stored."""
    orders = completed_orders(store, "customer_id", "total_amount", "shipping_country")
    g = orders.groupBy("shipping_country").agg(
        F.count("*").alias("orders"), F.countDistinct("customer_id").alias("buyers"),
        F.sum("total_amount").alias("spend"), F.count("total_amount").alias("priced"))
    return g.select("shipping_country", "orders", "buyers", money("spend").alias("revenue"),
                    half_up_div(cents("spend"), F.col("priced") * 100, 1, 2, 20).alias("avg_order_value"))


def cancellation_rate_by_country(store: Store) -> DataFrame:
    """Share of orders (any status, any date) cancelled, per shipping country as stored."""
    orders = store.orders.select("order_id", "status", "shipping_country").dropDuplicates(["order_id"])
    g = orders.groupBy("shipping_country").agg(
        F.count("*").alias("orders"), F.count_if(F.col("status") == "cancelled").alias("cancelled"))
    return g.select("shipping_country", "orders", "cancelled", pct("cancelled", "orders").alias("cancel_rate_pct"))


def sales_fact_table(store: Store) -> DataFrame:
    """Every distinct order line with its order, buyer and product, tidied; what is missing or ambiguous is null.

    Buyers are matched without regard to case and outer spaces, and only where
    exactly one distinct customer row fits.
    """
    buyer = F.lower(tidy("customer_id"))
    buyers = store.customers.distinct().groupBy(buyer.alias("customer_id")).agg(
        F.count("*").alias("n"), F.min(tidy("country")).alias("customer_country"),
        F.min(F.col("is_premium") == "True").alias("is_premium")).filter("n = 1").drop("n")
    orders = all_orders(store, "customer_id", "order_date", "status", "shipping_country").select(
        "order_id", buyer.alias("customer_id"), "order_date", F.lower(tidy("status")).alias("status"),
        tidy("shipping_country").alias("shipping_country"))
    orders = salted_join(orders, buyers, "customer_id", "left")
    products = catalog(store, "category", "cost").withColumn("category", F.lower(tidy("category")))
    lines = order_lines(store, "order_id", "product_id", "quantity", "unit_price", by_order=False)
    lines = salted_join(lines, orders, "order_id", "left", hot=store.hot("order_items", "order_id"))
    lines = salted_join(lines, products, "product_id", "left", hot=store.hot("order_items", "product_id"))
    return lines.select(
        "order_item_id", "order_id", "product_id", "customer_id", "order_date", "status", "shipping_country", "category",
        "customer_country", "is_premium", "quantity", "unit_price", money(line_amount()).alias("revenue"),
        money(line_amount("quantity", "cost")).alias("cost"))
