"""Sub-plans shared by several reports: the deduplicated views of each table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import in_list, is_completed, line_amount, ntz
from cartwheel.functions.joins import TASK_ROWS, dealt, salted_join
from cartwheel.sources.tables import Store, unique


def _distinct_orders(store: Store, orders: DataFrame) -> DataFrame:
    """``orders`` without copies, in more tasks if the table is large."""
    rows = store.rows("shop_orders")
    return unique(dealt(orders, rows, *orders.columns) if rows > TASK_ROWS and not store.by_order else orders, "order_id")


def completed_orders(store: Store, *cols: str, since: dt.datetime | None = None,
                     before: dt.datetime | None = None, need: tuple[str, ...] = ()) -> DataFrame:
    """Distinct completed orders (paid or shipped), filtered before the dedup.

    ``since``/``before`` bound ``order_date`` (inclusive/exclusive) and reach the
    Parquet scan as pushed filters; ``need`` lists columns that must be non-null.
    """
    o = store.orders.filter(is_completed())
    if since is not None:
        o = o.filter(F.col("order_date") >= ntz(since))
    if before is not None:
        o = o.filter(F.col("order_date") < ntz(before))
    for c in need:
        o = o.filter(F.col(c).isNotNull())
    return _distinct_orders(store, o.select("order_id", *[c for c in cols if c != "order_id"]))


def all_orders(store: Store, *cols: str) -> DataFrame:
    return _distinct_orders(store, store.orders.select("order_id", *[c for c in cols if c != "order_id"]))


def order_lines(store: Store, *cols: str, amount: bool = False, by_order: bool = True) -> DataFrame:
    """Distinct order lines, optionally with the exact line ``amount``.

    With ``by_order``, lines with an ``order_id`` are moved to their order's task
    once; copies are dropped there, and a join or sum by order needs no second
    shuffle; a store in buckets has them there already.  Leave it off where lines without an order are kept, as these
    would meet in one task.  If an order has too many lines for one task,
    lines are dealt by all their columns instead.  A larger table takes more tasks, not larger ones.
    """
    base = [c for c in cols if c != "order_item_id"]
    src = ["quantity", "unit_price"] if amount else []
    rows = store.items.select("order_item_id", *sorted(set(base + src)))
    if by_order and "order_id" in base and not store.hot("order_items", "order_id"):
        rows = rows.filter(F.col("order_id").isNotNull())
        rows = rows if store.by_order else dealt(rows, store.rows("order_items"), "order_id")
    elif store.rows("order_items") > TASK_ROWS:
        rows = dealt(rows, store.rows("order_items"), *rows.columns)
    lines = unique(rows, "order_item_id")
    if amount:
        lines = lines.withColumn("amount", line_amount())
    return lines.select("order_item_id", *base, *(["amount"] if amount else []))


def category_lines(store: Store, orders: DataFrame, *cols: str) -> DataFrame:
    """The lines of ``orders`` with their exact ``amount``, the columns of their order and the ``category`` of their product.

    Each line is joined with the catalog, so that sums by category need no sum for
    every product and period first, which a task would have to hold as the catalog grows.
    """
    lines = salted_join(order_lines(store, "order_id", "product_id", *cols, amount=True), orders, "order_id",
                        hot=store.hot("order_items", "order_id"))
    return salted_join(lines, catalog(store, "category"), "product_id", hot=store.hot("order_items", "product_id"),
                       rows=store.rows("order_items"))


def catalog(store: Store, *cols: str) -> DataFrame:
    """Distinct products with the requested columns."""
    return unique(store.products.select("product_id", *[c for c in cols if c != "product_id"]), "product_id")


def customer_ids(store: Store) -> DataFrame:
    return store.customers.select("customer_id").distinct()


def customer_profile(store: Store, *cols: str, ids: list | None = None) -> DataFrame:
    """One row per customer id; descriptive columns come from one of its rows.

    ``ids`` restricts the profile to those customers (the filter reaches the scan).
    """
    customers = store.customers if ids is None else store.customers.filter(in_list("customer_id", ids))
    pick = F.min(F.struct(*[F.col(c) for c in cols])).alias("_p")
    return customers.groupBy("customer_id").agg(pick).select("customer_id", *[F.col(f"_p.{c}").alias(c) for c in cols])


def valid_reviews(store: Store, *cols: str) -> DataFrame:
    """Distinct reviews with a rating from 1 to 5."""
    r = store.reviews.filter(F.col("rating").between(1, 5))
    return unique(r.select("review_id", *[c for c in cols if c != "review_id"]), "review_id")
