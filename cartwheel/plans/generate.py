"""Reproducible synthetic store tables at any size.

Every value is a function of (seed, column, row id) through ``seeded_unit``,
so the tables are identical whatever the partitioning or cluster, and each
row is produced independently from ``spark.range`` - nothing is built on the
driver.  Distributions: 25% premium
customers, eight categories with category-specific product names, prices
9.99-999.99 with costs at 30-70% of price, statuses weighted 5/60/25/5/5,
1-6 distinct products per order with quantities 1-5 at list price, order
totals equal to their lines, reviews from 80% of customers about 75% of
products with ratings 5..1 weighted 40/30/15/10/5.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.expressions import midnight, ntz, seeded_unit
from cartwheel.functions.permutation import permuted
from cartwheel.schema import DEFAULT_AS_OF, SCHEMAS

# Value lists the generated tables draw from (categories, statuses, names, domains, countries, review words).
CATEGORIES = ["electronics", "home", "beauty", "books", "clothing", "sports", "toys", "automotive"]
ORDER_STATUSES = ["pending", "paid", "shipped", "cancelled", "returned"]
STATUS_WEIGHTS = [5, 60, 25, 5, 5]
FIRST_NAMES = ["Aisha", "Bruno", "Carmen", "Dmitri", "Elif", "Farid", "Greta", "Hugo", "Ines", "Jonas", "Kemal", "Lucia"]
LAST_NAMES = ["Adler", "Bianchi", "Castillo", "Dubois", "Eriksen", "Fischer", "Greco", "Horvat", "Ivanov", "Kowalski", "Lindgren", "Moreau"]
EMAIL_DOMAINS = ["example.com", "example.net", "example.org"]
COUNTRIES = ["Argentina", "Brazil", "Denmark", "Greece", "Ireland", "Kenya", "Mexico", "Norway", "Poland", "Portugal", "Spain", "Turkey"]
REVIEW_WORDS = ["arrived", "battered", "cheap", "comfortable", "does", "exactly", "fits", "flimsy", "handy", "later", "packaging",
                "sturdy", "than", "the", "week", "works"]
RATINGS = [5, 4, 3, 2, 1]
RATING_WEIGHTS = [40, 30, 15, 10, 5]
# What a product's name starts with and what it is, in any combination within its category.
MATERIALS = ["Amber", "Birch", "Cobalt", "Granite", "Harbour", "Juniper", "Meadow", "Onyx"]
PRODUCT_KINDS = {
    "electronics": ["headset", "router", "speaker", "webcam"],
    "home": ["blanket", "lamp", "shelf", "vase"],
    "beauty": ["balm", "brush set", "cream", "serum"],
    "books": ["atlas", "cookbook", "novel", "travel guide"],
    "clothing": ["cardigan", "jacket", "scarf", "trousers"],
    "sports": ["dumbbell", "helmet", "racket", "yoga mat"],
    "toys": ["kite", "marble run", "puppet", "puzzle"],
    "automotive": ["dash mount", "floor mat", "roof rack", "tyre gauge"],
}
MAX_LINES = 6


class Draw:
    """Seeded draws for one table: ``unit`` in [0, 1), ``int`` in [lo, hi], ``pick`` from a list."""

    def __init__(self, seed: int, table: str, key: str = "id"):
        self.seed, self.table, self.key = seed, table, key

    def unit(self, column: str, *extra: str | Column) -> Column:
        return seeded_unit(self.seed, f"{self.table}.{column}", self.key, *extra)

    def int(self, column: str, lo: int, hi: int, *extra) -> Column:
        return (F.floor(self.unit(column, *extra) * (hi - lo + 1)) + lo).cast("long")

    def pick(self, column: str, values: list, *extra) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), self.int(column, 1, len(values), *extra).cast("int"))

    def weighted(self, column: str, values: list, weights: list[int], *extra) -> Column:
        u, total, acc = self.unit(column, *extra) * sum(weights), 0, None
        for v, w in zip(values, weights):
            total += w
            acc = F.when(u < total, F.lit(v)) if acc is None else acc.when(u < total, F.lit(v))
        return acc.otherwise(F.lit(values[-1]))

    def days_back(self, column: str, end: dt.datetime, max_days: int) -> Column:
        seconds = self.int(column, 0, max_days * 86_400 - 1)
        return ntz(end) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))


def _uuid(seed: int, key: Column) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("customer_id"), key.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.concat(F.lit("4"), F.substring(h, 14, 3)),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def gen_customers(spark: SparkSession, n: int, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    d = Draw(seed, "customers")
    name = F.concat_ws(" ", d.pick("first", FIRST_NAMES), d.pick("last", LAST_NAMES))
    return spark.range(n).select(
        F.col("id").alias("ordinal"), _uuid(seed, F.col("id")).alias("customer_id"), name.alias("name"),
        F.concat(F.lower(F.regexp_replace(name, " ", ".")), F.lit("@"), d.pick("domain", EMAIL_DOMAINS)).alias("email"),
        d.days_back("signup", midnight(as_of), 1096).alias("signup_date"),
        d.pick("country", COUNTRIES).alias("country"),
        F.when(d.unit("premium") < 0.25, "True").otherwise("False").alias("is_premium"))


def gen_products(spark: SparkSession, n: int, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    d = Draw(seed, "products")
    category = d.pick("category", CATEGORIES)
    kinds = F.create_map(*[x for c in CATEGORIES for x in (F.lit(c), F.array(*[F.lit(k) for k in PRODUCT_KINDS[c]]))])
    kind = F.element_at(F.element_at(kinds, category), d.int("kind", 1, 4).cast("int"))
    price = F.round(F.lit(9.99) + d.unit("price") * F.lit(990.0), 2).cast("decimal(10,2)")
    base = spark.range(1, n + 1).select(F.col("id").alias("product_id"), category.alias("category"),
                                        kind.alias("kind"), price.alias("price"))
    p = Draw(seed, "products", "product_id")
    return base.select(
        "product_id",
        F.format_string("SKU-%05d-%s-%04d", p.int("sku", 10000, 99999).cast("int"),
                        p.pick("sku_suffix", ["A", "B", "C"]), F.col("product_id")).alias("sku"),
        F.concat(p.pick("material", MATERIALS), F.lit(" "), F.col("kind"), F.lit(", no. "), p.int("model", 100, 9999).cast("string")).alias("name"),
        "category", "price",
        F.round(F.col("price") * (F.lit(0.3) + p.unit("cost") * 0.4), 2)
        .cast("decimal(10,2)").alias("cost"),
        p.days_back("created", midnight(as_of), 731).alias("created_at"))


def gen_orders(customers: DataFrame, n: int, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    spark = customers.sparkSession
    d = Draw(seed, "orders")
    n_customers = customers.count()
    base = spark.range(1, n + 1).select(
        F.col("id").alias("order_id"), d.int("customer", 0, n_customers - 1).alias("ordinal"),
        d.days_back("date", midnight(as_of), 731).alias("order_date"),
        d.weighted("status", ORDER_STATUSES, STATUS_WEIGHTS).alias("status"))
    j = base.join(customers.select("ordinal", "customer_id", F.col("country").alias("shipping_country")), "ordinal")
    return j.select("order_id", "customer_id", "order_date", "status",
                    F.lit(0).cast("decimal(10,2)").alias("total_amount"), "shipping_country")


def gen_order_items(orders: DataFrame, products: DataFrame, seed: int = 42) -> DataFrame:
    """1-6 lines per order; its products are a random subset, the first places of a random order of its own."""
    n = products.count()
    if n < MAX_LINES:
        raise ValueError(f"need at least {MAX_LINES} products")
    d = Draw(seed, "order_items", "order_id")
    lines = orders.select("order_id", F.explode(F.sequence(F.lit(0), d.int("lines", 1, MAX_LINES) - 1)).alias("j"))
    q = Draw(seed, "order_items", "order_item_id")
    lines = lines.select(
        ((F.col("order_id") - 1) * MAX_LINES + F.col("j") + 1).alias("order_item_id"), "order_id",
        (permuted("j", n, F.lit(seed), "order_id") + 1).alias("product_id"))
    return lines.join(products.select("product_id", F.col("price").alias("unit_price")), "product_id").select(
        "order_item_id", "order_id", "product_id", q.int("quantity", 1, 5).cast("int").alias("quantity"), "unit_price")


def gen_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's total set to its exact line sum (rounded half up); orders without lines keep theirs."""
    sums = items.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("s"))
    j = orders.join(sums, "order_id", "left")
    return j.select("order_id", "customer_id", "order_date", "status",
                    F.coalesce(F.round("s", 2), F.col("total_amount")).cast("decimal(10,2)").alias("total_amount"),
                    "shipping_country")


def gen_reviews(customers: DataFrame, products: DataFrame, n: int, seed: int = 42, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Reviews drawn from 80% of customers and 75% of products (random subsets)."""
    spark = customers.sparkSession
    n_c, n_p = customers.count(), products.count()
    pool_c, pool_p = max(1, int(n_c * 0.8)), max(1, int(n_p * 0.75))
    d = Draw(seed, "reviews")
    words = F.transform(F.sequence(F.lit(1), d.int("length", 5, 20).cast("int")),
                        lambda i: F.element_at(F.array(*[F.lit(w) for w in REVIEW_WORDS]),
                                               (F.floor(seeded_unit(seed, "reviews.word", "id", i) * len(REVIEW_WORDS)) + 1)
                                               .cast("int")))
    text = F.array_join(words, " ")
    base = spark.range(1, n + 1).select(
        F.col("id").alias("review_id"),
        permuted(d.int("customer", 0, pool_c - 1), n_c, F.lit(seed), F.lit("customers")).alias("ordinal"),
        (permuted(d.int("product", 0, pool_p - 1), n_p, F.lit(seed), F.lit("products")) + 1).alias("product_id"),
        d.weighted("rating", RATINGS, RATING_WEIGHTS).cast("int").alias("rating"),
        F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)), F.lit(".")).alias("review_text"),
        d.days_back("created", midnight(as_of), 601).alias("created_at"))
    j = base.join(customers.select("ordinal", "customer_id"), "ordinal")
    return j.select("review_id", "product_id", "customer_id", "rating", "review_text", "created_at")


def generate_store_tables(spark: SparkSession, sizes: dict[str, int], seed: int = 42,
                          as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The five core tables with ``sizes`` rows of customers, products, shop_orders and reviews."""
    customers = gen_customers(spark, sizes["customers"], seed, as_of)
    products = gen_products(spark, sizes["products"], seed, as_of)
    orders = gen_orders(customers, sizes["shop_orders"], seed, as_of)
    items = gen_order_items(orders, products, seed)
    orders = gen_order_totals(orders, items)
    reviews = gen_reviews(customers, products, sizes["reviews"], seed, as_of)
    tables = {"customers": customers.drop("ordinal"), "products": products, "shop_orders": orders,
              "order_items": items, "reviews": reviews}
    return {t: df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[t].fields]) for t, df in tables.items()}
