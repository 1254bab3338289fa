"""Declared schemas of the store tables, their keys and references.

The source system declares every column of the five core tables as required,
the first column of each as its primary key, ``products.sku`` as unique and
ratings as lying between 1 and 5.  The loaders receive raw rows, so nothing here
is enforced by Spark; the checks in ``cartwheel.operators.quality`` report
violations instead.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
TOTAL = T.DecimalType(20, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("signup_date", T.TimestampNTZType()),
    T.StructField("country", T.StringType()),
    T.StructField("is_premium", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("cost", MONEY),
    T.StructField("created_at", T.TimestampNTZType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", MONEY),
    T.StructField("shipping_country", T.StringType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ORDER_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

# The five core tables, parents before children (load order).
CORE_TABLES = ("customers", "products", "shop_orders", "order_items", "reviews")
ALL_TABLES = CORE_TABLES + ("order_updates",)

SCHEMAS = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "reviews": REVIEWS,
    "order_updates": ORDER_UPDATES,
}

PRIMARY_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "shop_orders": "order_id",
    "order_items": "order_item_id",
    "reviews": "review_id",
}

# Columns whose values must be unique: the primary keys plus the product SKU.
UNIQUE_COLUMNS = (
    ("customers", "customer_id"),
    ("products", "product_id"),
    ("products", "sku"),
    ("shop_orders", "order_id"),
    ("order_items", "order_item_id"),
    ("reviews", "review_id"),
)

# References between the core tables: (child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("reviews", "customer_id", "customers", "customer_id"),
)

# Order statuses the shop defines; 'completed' orders are paid or shipped.
ORDER_STATUSES = ("pending", "paid", "shipped", "cancelled", "returned")
COMPLETED_STATUSES = ("paid", "shipped")

# The date the store tables are reported as of, unless a caller passes another.
DEFAULT_AS_OF = "2026-10-01"
