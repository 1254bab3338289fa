"""Reports over the order status change feed (order_updates).

The feed is delivered at least once: rows sharing an update_id are one change,
whatever their arrival time.  ``changes`` reduces the feed to one row per
change (its earliest delivery), with tidy status text; per-order orderings use
the skew-safe ``with_previous`` so a very busy order is not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import as_date, money, month_text, tidy
from cartwheel.functions.joins import salted_join
from cartwheel.functions.windows import medians, with_previous
from cartwheel.operators.common import all_orders
from cartwheel.sources.tables import Store

HOUR_MICROS = 3_600_000_000


def changes(store: Store, drop_null_status: bool = True) -> DataFrame:
    """One row per update_id from its earliest delivery, status trimmed and lower-cased."""
    feed = store.updates
    if drop_null_status:
        feed = feed.filter(F.col("status").isNotNull())
    first = feed.groupBy("update_id").agg(
        F.min_by(F.struct("order_id", "status", "updated_at", "received_at"),
                 F.struct("received_at", "order_id", "status", "updated_at")).alias("c"))
    return first.select("update_id", "c.order_id", F.lower(F.trim(F.col("c.status"))).alias("status"),
                        "c.updated_at", "c.received_at")


def _micros(start: str, end: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def late_order_updates(store: Store, threshold_seconds: int = 3600) -> DataFrame:
    """Changes whose first arrival came more than ``threshold_seconds`` after they happened."""
    c = changes(store, drop_null_status=False).withColumn("lag", _micros("updated_at", "received_at"))
    return c.filter(F.col("lag") > threshold_seconds * 1_000_000).select(
        "update_id", "order_id", "updated_at", "received_at",
        F.floor(F.col("lag") / 1_000_000).cast("bigint").alias("lag_seconds"))


def status_transitions(store: Store) -> DataFrame:
    """How orders move between statuses: counts of (from_status, to_status) steps, null from for first changes."""
    c = changes(store)
    paired = with_previous(c, "order_id", "updated_at", "update_id", ["status"])
    return paired.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status")).agg(
        F.count("*").alias("transitions"), F.countDistinct("order_id").alias("orders"))


def fulfilment_lead_time(store: Store) -> DataFrame:
    """Hours from first payment to first shipment per order, summarised by payment month."""
    c = changes(store)
    per_order = c.groupBy("order_id").agg(
        F.min(F.when(F.col("status") == "paid", F.col("updated_at"))).alias("paid_at"),
        F.min(F.when(F.col("status") == "shipped", F.col("updated_at"))).alias("shipped_at"))
    done = per_order.filter(F.col("paid_at").isNotNull() & F.col("shipped_at").isNotNull()
                            & (F.col("shipped_at") >= F.col("paid_at"))) \
        .withColumn("hours", _micros("paid_at", "shipped_at") / float(HOUR_MICROS))
    return done.groupBy(month_text("paid_at").alias("month")).agg(
        F.count("*").alias("orders"), F.avg("hours").alias("avg_hours"), F.max("hours").alias("max_hours"))


def latest_changes(store: Store) -> DataFrame:
    """Per order id: the latest change (greatest updated_at, then update_id) and the number of changes."""
    return changes(store).groupBy("order_id").agg(
        F.max_by(F.struct("status", "updated_at"), F.struct("updated_at", "update_id")).alias("last"),
        F.count("*").alias("update_count"))


def order_status_upsert(store: Store) -> DataFrame:
    """Orders carrying the status of their latest feed change; orders without changes keep theirs."""
    orders = all_orders(store, "customer_id", "order_date", "status", "total_amount", "shipping_country")
    j = orders.join(latest_changes(store), "order_id", "left")
    return j.select("order_id", "customer_id", "order_date",
                    F.coalesce(F.col("last.status"), F.col("status")).alias("status"), "total_amount",
                    "shipping_country", F.col("last.updated_at").alias("status_updated_at"),
                    F.coalesce("update_count", F.lit(0).cast("bigint")).alias("update_count"))


def unknown_order_changes(store: Store) -> DataFrame:
    """Feed changes naming orders missing from shop_orders (set aside by the upsert)."""
    return changes(store).join(store.orders.select("order_id").distinct(), "order_id", "left_anti")


def order_status_history(store: Store) -> DataFrame:
    """Each known order's statuses as periods without gaps; the last one is open (``valid_to`` is null).

    An order starts with its own status at its date, unless the feed has a
    change as early.  Of changes at the same moment the greatest update_id counts.
    """
    hot = store.hot("order_updates", "order_id")
    known = all_orders(store, "order_date", "status")
    moments = changes(store).groupBy("order_id", "updated_at").agg(F.max_by("status", "update_id").alias("status"))
    moments = salted_join(moments, known.select("order_id"), "order_id", "left_semi", hot=hot) \
        .select("order_id", "status", F.col("updated_at").alias("valid_from"))
    first = moments.groupBy("order_id").agg(F.min("valid_from").alias("first"))
    own = known.filter(F.col("status").isNotNull() & F.col("order_date").isNotNull()).join(first, "order_id", "left") \
        .filter(F.col("first").isNull() | (F.col("first") > F.col("order_date"))) \
        .select("order_id", F.lower(F.trim("status")).alias("status"), F.col("order_date").alias("valid_from"))
    entries = with_previous(moments.unionByName(own), "order_id", "valid_from", "status", ["status"], hot=hot)
    periods = entries.filter(F.col("prev_status").isNull() | (F.col("prev_status") != F.col("status")))
    ended = with_previous(periods, "order_id", "valid_from", "status", ["valid_from"], hot=hot, following=True)
    return ended.select("order_id", "status", "valid_from", F.col("next_valid_from").alias("valid_to"))


def daily_order_backlog(store: Store, first_day: str = "2024-10-01", last_day: str = "2026-09-30") -> DataFrame:
    """Orders and their value in each status at the end of every day from ``first_day`` to ``last_day``.

    Each period of an order adds to its status on one day and takes away on another.
    These changes are summed per day first; running sums then go over days, not over orders.
    """
    first, last = F.lit(as_date(first_day)), F.lit(as_date(last_day))
    periods = salted_join(order_status_history(store), all_orders(store, "total_amount"), "order_id", hot=store.hot("order_updates", "order_id"))
    days = periods.select("status", F.coalesce("total_amount", F.lit(0)).alias("amount"),
                          F.greatest(F.to_date("valid_from"), first).alias("start"),
                          F.coalesce(F.to_date("valid_to"), F.date_add(last, 1)).alias("end")).filter("start < end")
    steps = days.select("status", F.explode(F.array(
        F.struct(F.col("start").alias("day"), F.lit(1).alias("n"), F.col("amount").cast("decimal(11,2)").alias("amount")),
        F.struct(F.col("end").alias("day"), F.lit(-1).alias("n"), (-F.col("amount")).cast("decimal(11,2)").alias("amount")))).alias("s")) \
        .select("status", "s.*").filter(F.col("day") <= last)
    daily = steps.groupBy("status", "day").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    order = Window.partitionBy("status").orderBy("day")
    held = daily.select("status", "day", F.sum("n").over(order).alias("orders"), F.sum("amount").over(order).alias("value"),
                        F.coalesce(F.lead("day").over(order), F.date_add(last, 1)).alias("_next")).filter("orders > 0")
    return held.select(F.explode(F.sequence("day", F.date_sub("_next", 1))).alias("day"), "status", "orders", money("value").alias("value"))


def delivery_time_by_carrier(store: Store) -> DataFrame:
    """Parcels per carrier and warehouse: median hours from payment to hand-over and on to delivery, and those not delivered."""
    name = lambda c: F.lower(tidy(c)).alias(c)
    parcels = store.table("shipments").distinct().select("order_id", F.struct(name("carrier"), name("warehouse")).alias("place"),
                                                         "handed_over_at", "delivered_at")
    paid = store.updates.filter((F.lower(F.trim("status")) == "paid") & F.col("order_id").isNotNull()) \
        .groupBy("order_id").agg(F.min("updated_at").alias("paid"))
    since = all_orders(store, "order_date").join(paid, "order_id", "full").select("order_id", F.coalesce("paid", "order_date").alias("paid_at"))
    hours = lambda start, end: F.when(F.col(end) >= F.col(start), _micros(start, end) / float(HOUR_MICROS))
    timed = salted_join(parcels, since, "order_id", "left").select(
        "place", "order_id", F.col("delivered_at").isNull().alias("open"), hours("paid_at", "handed_over_at").alias("to_ship"),
        hours("handed_over_at", "delivered_at").alias("to_deliver")).checkpoint()
    counts = timed.groupBy("place", "order_id").agg(F.count("*").alias("n"), F.count_if("open").alias("open")) \
        .groupBy("place").agg(F.sum("n").alias("shipments"), F.count("order_id").alias("orders"), F.sum("open").alias("undelivered"))
    for column in ("to_ship", "to_deliver"):
        counts = counts.join(medians(timed, "place", column, f"median_hours_{column}"), "place", "left")
    return counts.select("place.*", "shipments", "orders", "undelivered", "median_hours_to_ship", "median_hours_to_deliver")
