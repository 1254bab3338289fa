"""Order-total repairs derived from the order lines.

Both repairs read the stored tables and return a new orders DataFrame; the
stored tables are never changed in place.  Line sums are computed per order
with partial aggregation and joined 1:1 to the deduplicated orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.common import all_orders
from cartwheel.operators.quality import line_sums
from cartwheel.sources.tables import Store

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "shipping_country"]


def repair_order_totals(store: Store, tolerance: str = "0.01", sums: DataFrame | None = None) -> DataFrame:
    """Every distinct order; a non-null total more than ``tolerance`` off its line sum becomes the line sum.

    Orders without lines have a line sum of 0.  Running the repair on its own
    output changes nothing.  ``sums`` can give line sums that are already known.
    """
    orders = all_orders(store, *ORDER_COLUMNS[1:])
    j = orders.join(line_sums(store) if sums is None else sums, "order_id", "left").withColumn("calc", F.coalesce(F.col("line_sum"), F.lit(0)))
    drifted = F.col("total_amount").isNotNull() & (
        F.abs(F.col("total_amount") - F.col("calc")) > F.lit(tolerance).cast("decimal(10,2)"))
    return j.select(*ORDER_COLUMNS[:4],
                    F.when(drifted, F.round("calc", 2)).otherwise(F.col("total_amount")).cast("decimal(10,2)")
                    .alias("total_amount"), "shipping_country", drifted.alias("_changed"))


def repaired_orders(store: Store, tolerance: str = "0.01") -> DataFrame:
    return repair_order_totals(store, tolerance).drop("_changed")


def fill_order_totals(store: Store) -> DataFrame:
    """Each order's total set to its exact line sum; orders without lines keep theirs (null included)."""
    orders = all_orders(store, "total_amount")
    j = orders.join(line_sums(store), "order_id", "left")
    total = F.when(F.col("lines").isNotNull(), F.round(F.coalesce(F.col("line_sum"), F.lit(0)), 2)) \
        .otherwise(F.col("total_amount"))
    return j.select("order_id", total.cast("decimal(20,2)").alias("total_amount"))
