"""Product and category reports.

Line-level work is pre-aggregated to one row per product (or per order and
product) before the catalog is joined, so the staple product that sits on a
large share of all lines becomes a handful of partial-aggregate rows rather
than a skewed join key.  Top-k per category uses a row-number window with a
``rank <= k`` filter, which Spark limits per group on the map side before the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import cents, half_up_div, midnight, money, pct
from cartwheel.functions.graphs import ancestors
from cartwheel.functions.joins import dealt, salted_join
from cartwheel.functions.windows import medians
from cartwheel.operators.common import all_orders, catalog, completed_orders, order_lines, valid_reviews
from cartwheel.schema import DEFAULT_AS_OF
from cartwheel.sources.tables import Store, unique


def top_categories(store: Store, n: int = 3) -> DataFrame:
    """Categories (text as stored, null its own group) with the most distinct products."""
    return (catalog(store, "category").groupBy("category").agg(F.count("*").alias("product_count"))
            .orderBy(F.col("product_count").desc(), F.col("category").asc_nulls_last())
            .limit(n))


def top_rated_products(store: Store, min_reviews: int = 10, n: int = 10) -> DataFrame:
    """Best mean valid rating (1-5) among catalog products with at least ``min_reviews`` reviews."""
    stats = (valid_reviews(store, "product_id", "rating").groupBy("product_id")
             .agg(F.count("*").alias("review_count"), F.sum("rating").alias("stars"))
             .filter(F.col("review_count") >= min_reviews))
    rated = stats.join(catalog(store, "name", "category"), "product_id").select(
        "product_id", "name", "category", "review_count",
        half_up_div("stars", "review_count", 1, 2).alias("avg_rating"))
    return (rated.orderBy(F.col("avg_rating").desc(), F.col("review_count").desc(), "product_id")
            .limit(n))


def _product_orders(store: Store) -> DataFrame:
    """Distinct (order_id, product_id) pairs of the stored lines."""
    return (order_lines(store, "order_id", "product_id")
            .filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct())


def product_return_rate(store: Store, n: int = 10) -> DataFrame:
    """Products most often in returned orders relative to all orders holding them.

    Orders of every status count in the denominator; each order once per product.
    """
    pairs = salted_join(_product_orders(store), all_orders(store, "status"), "order_id", hot=store.hot("order_items", "order_id"))
    per_product = pairs.groupBy("product_id").agg(
        F.count("*").alias("total_orders"),
        F.count_if(F.col("status") == "returned").alias("returned_orders")).filter(F.col("returned_orders") > 0)
    return (per_product.join(catalog(store, "name", "category"), "product_id")
            .select("product_id", "name", "category", "total_orders", "returned_orders",
                    pct("returned_orders", "total_orders").alias("return_rate_pct"))
            .orderBy(F.col("return_rate_pct").desc(), F.col("returned_orders").desc(), "product_id")
            .limit(n))


def return_rate_by_category(store: Store) -> DataFrame:
    """Per category: orders holding it (any status), how many were returned, and the rate."""
    rows = store.rows("order_items")
    held = salted_join(_product_orders(store), catalog(store, "category"), "product_id", hot=store.hot("order_items", "product_id"), rows=rows)
    order_categories = dealt(held.select("order_id", "category"), rows, "order_id").distinct()
    g = order_categories.join(all_orders(store, "status"), "order_id").groupBy("category").agg(
        F.count("*").alias("orders"), F.count_if(F.col("status") == "returned").alias("returned_orders"))
    return g.select("category", "orders", "returned_orders", pct("returned_orders", "orders").alias("return_rate_pct"))


def _completed_lines(store: Store, *cols: str, amount: bool = True, before: dt.datetime | None = None,
                     order_cols: tuple[str, ...] = ()) -> DataFrame:
    orders = completed_orders(store, *order_cols, before=before)
    lines = order_lines(store, "order_id", *cols, amount=amount)
    if order_cols:
        return salted_join(lines, orders, "order_id", hot=store.hot("order_items", "order_id"))
    return salted_join(lines, orders, "order_id", "left_semi", hot=store.hot("order_items", "order_id"))


def product_sales_summary(store: Store) -> DataFrame:
    """Units, orders, revenue and first/last sale per product id on completed-order lines."""
    lines = _completed_lines(store, "product_id", "quantity", order_cols=("order_date",)) \
        .filter(F.col("product_id").isNotNull())
    per_order = lines.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("units"), F.sum("amount").alias("revenue"), F.max("order_date").alias("at"))
    per_product = per_order.groupBy("product_id").agg(
        F.sum("units").alias("units"), F.count("*").alias("orders"), F.sum("revenue").alias("revenue"),
        F.min("at").alias("first_sold_at"), F.max("at").alias("last_sold_at"))
    return per_product.join(catalog(store, "name"), "product_id", "left").select(
        "product_id", "name", F.col("units").cast("bigint").alias("units"), "orders",
        money("revenue").alias("revenue"), "first_sold_at", "last_sold_at")


def category_margin(store: Store) -> DataFrame:
    """Revenue, cost (catalog unit cost x quantity) and gross margin per category on completed orders."""
    lines = _completed_lines(store, "product_id", "quantity", "unit_price") \
        .filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("qty"), F.sum("amount").alias("rev"))
    costed = (per_product.join(catalog(store, "category", "cost"), "product_id")
              .filter(F.col("cost").isNotNull())
              .withColumn("cst", F.col("qty").cast("decimal(20,0)") * F.col("cost")))
    g = costed.groupBy("category").agg(F.sum("rev").alias("rev"), F.sum("cst").alias("cst"))
    return g.select(
        "category", money("rev").alias("revenue"), money("cst").alias("cost"),
        money(F.col("rev") - F.col("cst")).alias("margin"),
        half_up_div(cents(F.col("rev") - F.col("cst")), cents("rev"), 100, 2, 20).alias("margin_pct"))


def top_products_per_category(store: Store, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products by completed-order revenue within each category."""
    lines = _completed_lines(store, "product_id")
    per_product = lines.groupBy("product_id").agg(F.sum("amount").alias("revenue"))
    ranked = per_product.join(catalog(store, "category"), "product_id").withColumn(
        "rank", F.row_number().over(Window.partitionBy("category")
                                    .orderBy(F.col("revenue").desc_nulls_last(), "product_id")))
    return ranked.filter(F.col("rank") <= k).select(
        "category", F.col("rank").cast("int").alias("rank"), "product_id", money("revenue").alias("revenue"))


def price_drift_lines(store: Store) -> DataFrame:
    """Lines charged at a price other than the product's current list price, with the discount."""
    lines = order_lines(store, "product_id", "unit_price").filter(F.col("unit_price").isNotNull())
    prices = catalog(store, "price").filter(F.col("price").isNotNull())
    j = salted_join(lines, prices, "product_id", hot=store.hot("order_items", "product_id")).filter(F.col("unit_price") != F.col("price"))
    return j.select("order_item_id", "product_id", "unit_price", F.col("price").alias("list_price"),
                    pct(cents("price") - cents("unit_price"), cents("price"), 20).alias("discount_pct"))


def dormant_products(store: Store, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Catalog products with no completed-order sale in the ``days`` before ``as_of``."""
    end = midnight(as_of)
    lines = _completed_lines(store, "product_id", amount=False, before=end, order_cols=("order_date",))
    last = lines.groupBy("product_id").agg(F.max("order_date").alias("last_sold_at"))
    from cartwheel.functions.expressions import ntz
    return (catalog(store, "name", "category").join(last, "product_id", "left")
            .filter(F.col("last_sold_at").isNull() | (F.col("last_sold_at") < ntz(end - dt.timedelta(days=days))))
            .select("product_id", "name", "category", "last_sold_at"))


def category_rating_distribution(store: Store) -> DataFrame:
    """Spread of valid ratings over 1-5 stars within each category (catalog products only)."""
    per_product = valid_reviews(store, "product_id", "rating").groupBy("product_id", "rating").count()
    g = per_product.join(catalog(store, "category"), "product_id").groupBy("category", "rating") \
        .agg(F.sum("count").alias("reviews"))
    g = g.withColumn("category_reviews", F.sum("reviews").over(Window.partitionBy("category")))
    return g.select("category", F.col("rating").cast("int").alias("rating"), "reviews",
                    pct("reviews", "category_reviews").alias("share_pct"))


def rating_trend_monthly(store: Store) -> DataFrame:
    """Mean valid rating per category and review month (catalog products only)."""
    from cartwheel.functions.expressions import month_text
    r = valid_reviews(store, "product_id", "rating", "created_at").filter(F.col("created_at").isNotNull())
    per_product = r.groupBy("product_id", month_text("created_at").alias("month")).agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars"))
    g = per_product.join(catalog(store, "category"), "product_id").groupBy("category", "month").agg(
        F.sum("n").alias("reviews"), F.sum("stars").alias("stars"))
    return g.select("category", "month", "reviews", half_up_div("stars", "reviews", 1, 2).alias("avg_rating"))


def price_change_history(store: Store) -> DataFrame:
    """Every price charged for a product: its lines, first and last use, and its discount on the list price."""
    lines = order_lines(store, "order_id", "product_id", "unit_price", by_order=False) \
        .filter(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
    dated = salted_join(lines, all_orders(store, "order_date"), "order_id", "left", hot=store.hot("order_items", "order_id"))
    used = dated.groupBy("product_id", "unit_price").agg(
        F.count("*").alias("lines"), F.min("order_date").alias("first_used_at"), F.max("order_date").alias("last_used_at"))
    listed = used.join(catalog(store, "price").withColumnRenamed("price", "list_price"), "product_id", "left")
    return listed.select("product_id", "unit_price", "lines", "first_used_at", "last_used_at", "list_price", half_up_div(
        cents("list_price") - cents("unit_price"), cents("list_price"), 100, 2, 20).alias("discount_pct"))


def review_after_purchase_days(store: Store) -> DataFrame:
    """Per category: reviews by buyers, and the mean and median days since their latest purchase before it.

    Purchases and reviews of a customer and product are put in order day by
    day, so that a shared account with many of both is not one task.  Only purchases
    of what the customer also reviewed are kept, and they are looked up once.
    """
    orders = all_orders(store, "customer_id", "order_date", "status").filter(
        F.col("status").isin("paid", "shipped", "returned") & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    lines = order_lines(store, "order_id", "product_id").filter(F.col("product_id").isNotNull())
    pair, none = ["customer_id", "product_id"], F.lit(None)
    written = store.reviews.filter("customer_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL") \
        .select(*pair, F.col("created_at").alias("at"), none.cast("timestamp_ntz").alias("bought"), "review_id").distinct()
    bought = salted_join(lines, orders, "order_id", hot=store.hot("order_items", "order_id")).select(*pair, F.col("order_date").alias("at")) \
        .join(written.select(*pair).distinct(), pair, "left_semi") \
        .select(*pair, "at", F.col("at").alias("bought"), none.cast("long").alias("review_id")).distinct()
    events = bought.unionByName(written).withColumn("day", F.to_date("at")).checkpoint()
    today = Window.partitionBy(*pair, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy(*pair, "day").agg(F.max("bought").alias("last")).withColumn("earlier", F.max("last").over(before)).drop("last")
    latest = events.withColumn("last", F.max("bought").over(today)).filter("review_id IS NOT NULL").join(days, [*pair, "day"]) \
        .withColumn("last", F.coalesce("last", "earlier")).filter("last IS NOT NULL")
    waited = latest.select("product_id", (F.expr("timestampdiff(MICROSECOND, last, at)") / 86_400_000_000).alias("days"))
    counted = salted_join(waited, catalog(store, "category"), "product_id").select("category", "days").checkpoint()
    mean = counted.groupBy("category").agg(F.count("*").alias("reviews"), F.avg("days").alias("avg_days"))
    middle = medians(counted, "category", "days", "median_days").withColumnRenamed("category", "_category")
    return mean.join(middle, F.col("category").eqNullSafe(F.col("_category"))).select("category", "reviews", "avg_days", "median_days")


def catalog_group_sales(store: Store) -> DataFrame:
    """Each catalog group with the products placed in it or below it, and their completed orders and revenue.

    Groups whose parents run in a circle lie below each other and share their figures.
    """
    groups = store.table("catalog_groups").distinct()
    places, above = ancestors(groups.select(F.col("group_id").alias("node"), F.col("parent_id").alias("parent")))
    placed = store.table("product_groups").filter("product_id IS NOT NULL AND group_id IS NOT NULL") \
        .select("product_id", F.col("group_id").alias("node")).distinct()
    held = placed.join(places, "node").join(above, "place").select("product_id", "top").distinct().checkpoint()
    rows = store.rows("order_items")
    lines = order_lines(store, "order_id", "product_id", amount=True).filter(F.col("product_id").isNotNull())
    sold = salted_join(lines, completed_orders(store), "order_id", hot=store.hot("order_items", "order_id")) \
        .groupBy("order_id", "product_id").agg(F.sum("amount").alias("amount")).checkpoint()
    buyers = salted_join(sold.select("order_id", "product_id"), held, "product_id", hot=store.hot("order_items", "product_id"), rows=rows)
    buyers = dealt(buyers.select("top", "order_id"), rows, "top", "order_id").distinct() \
        .groupBy("top").agg(F.count("*").alias("orders"))
    earned = held.join(sold.groupBy("product_id").agg(F.sum("amount").alias("amount")), "product_id", "left") \
        .groupBy("top").agg(F.count("*").alias("products"), F.sum("amount").alias("revenue"))
    figures = earned.join(buyers, "top", "left").withColumnRenamed("top", "place")
    named = groups.select("group_id", "name").join(places.withColumnRenamed("node", "group_id"), "group_id")
    return named.join(figures, "place", "left").na.fill(0, ["products", "orders"]) \
        .select("group_id", "name", "products", "orders", money(F.coalesce("revenue", F.lit(0))).alias("revenue"))


def review_complaint_terms(store: Store, min_reviews: int = 5) -> DataFrame:
    """Words that a larger share of a category's bad reviews (1 or 2 stars) than of its good ones (4 or 5) contains.

    A word is a run of letters of any script, in lower case; it counts once a review.
    """
    bad, good = F.col("rating").isin(1, 2), F.col("rating").isin(4, 5)
    rated = store.reviews.filter((bad | good) & F.col("review_text").isNotNull() & F.col("product_id").isNotNull())
    hot, products = store.hot("reviews", "product_id"), catalog(store, "category")

    def tally(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.count_if(bad).alias("bad_reviews"), F.count_if(good).alias("good_reviews"))

    reviews = unique(rated.select("review_id", "product_id", "rating", "review_text"), "review_id")
    words = F.array_distinct(F.regexp_extract_all(F.lower("review_text"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))
    said = salted_join(reviews, products, "product_id", hot=hot).select("category", "rating", F.explode(words).alias("term"))
    terms = tally(said, "category", "term").filter(F.col("bad_reviews") >= min_reviews)
    given = unique(rated.select("review_id", "product_id", "rating"), "review_id")
    totals = tally(salted_join(given, products, "product_id", hot=hot), "category") \
        .toDF("_category", "all_bad", "all_good")
    exact = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    more = F.when(F.col("all_good") > 0, exact("bad_reviews", "all_good") > exact("good_reviews", "all_bad")).otherwise(F.col("bad_reviews") > 0)
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))
    return terms.join(totals, F.col("category").eqNullSafe(F.col("_category"))).filter(more).select(
        "category", "term", "bad_reviews", "good_reviews", share("bad_reviews", "all_bad").alias("bad_share"),
        share("good_reviews", "all_good").alias("good_share"))
