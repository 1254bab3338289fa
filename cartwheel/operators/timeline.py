"""Reports over time: daily and monthly revenue, status mix, basket sizes and the revenue cube.

Per-day and per-month series are aggregated first; the windows that follow
(shares within a month) run over those small aggregates, and the running total
is a distributed prefix sum (``functions.windows.running_total``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import cents, half_up_div, money, month_text, ntz, pct
from cartwheel.functions.windows import running_total
from cartwheel.operators.common import all_orders, category_lines, completed_orders, order_lines
from cartwheel.schema import DEFAULT_AS_OF
from cartwheel.sources.tables import Store


def daily_revenue_running_total(store: Store) -> DataFrame:
    """Completed-order revenue per order day with the running total since the first day."""
    orders = completed_orders(store, "order_date", "total_amount", need=("order_date",))
    days = orders.groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue"))
    running = running_total(days, "order_day", "revenue", "running")
    return running.select("order_day", "orders", money("revenue").alias("revenue"), money("running").alias("running_revenue"))


def monthly_revenue_growth(store: Store) -> DataFrame:
    """Completed-order revenue per month and its change from the calendar month before."""
    orders = completed_orders(store, "order_date", "total_amount", need=("order_date",))
    months = orders.groupBy(F.trunc(F.to_date("order_date"), "month").alias("m")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue"))
    prev = months.select(F.add_months("m", 1).alias("m"), F.col("revenue").alias("prev"))
    j = months.join(prev, "m", "left")
    return j.select(F.date_format("m", "yyyy-MM").alias("month"), money("revenue").alias("revenue"),
                    money("prev").alias("prev_month_revenue"),
                    half_up_div(cents("revenue") - cents("prev"), cents("prev"), 100, 2, 20).alias("mom_growth_pct"))


def order_status_mix(store: Store) -> DataFrame:
    """Orders per month and status text as stored, with each status's share of the month."""
    orders = all_orders(store, "order_date", "status")
    g = orders.groupBy(month_text("order_date").alias("month"), "status").agg(F.count("*").alias("orders"))
    g = g.withColumn("month_orders", F.sum("orders").over(Window.partitionBy("month")))
    return g.select("month", "status", "orders", pct("orders", "month_orders").alias("share_pct"))


def basket_size_distribution(store: Store) -> DataFrame:
    """How many orders hold each number of lines, orders without lines included (0)."""
    per_order = order_lines(store, "order_id").groupBy("order_id").agg(F.count("*").alias("n"))
    orders = store.orders.select("order_id").distinct()
    sized = orders.join(per_order, "order_id", "left").select(F.coalesce("n", F.lit(0)).cast("bigint").alias("lines"))
    return sized.groupBy("lines").agg(F.count("*").alias("orders"))


def revenue_cube(store: Store) -> DataFrame:
    """Completed-order line revenue by category, shipping country and month with all subtotals.

    ``grouping_level`` adds 1 when category is rolled up, 2 for country and 4 for
    month (7 is the grand total).  Lines are summed by category, country and month
    before the eight-way cube expansion.
    """
    orders = completed_orders(store, "order_date", "shipping_country") \
        .select("order_id", "shipping_country", month_text("order_date").alias("month"))
    sums = category_lines(store, orders).groupBy("category", "shipping_country", "month").agg(F.sum("amount").alias("revenue"))
    cube = sums.cube("category", "shipping_country", "month").agg(
        F.sum("revenue").alias("revenue"),
        (F.grouping("category") + F.grouping("shipping_country") * 2 + F.grouping("month") * 4).alias("grouping_level"))
    return cube.select("category", "shipping_country", "month", F.col("grouping_level").cast("int"),
                       money("revenue").alias("revenue"))


def order_date_anomalies(store: Store, opened: str = "2024-10-01", as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per month of arrival: orders dated before the shop opened, after ``as_of``, after they arrived, or in an earlier month.

    An order arrives when the loader first logs it; orders it never logged have a null month.
    """
    arrived = store.table("order_arrivals").filter(F.col("order_id").isNotNull()) \
        .groupBy("order_id").agg(F.min("received_at").alias("arrived"))
    orders = all_orders(store, "order_date").join(arrived, "order_id", "left")
    date, start = F.col("order_date"), ntz(opened)
    return orders.groupBy(month_text("arrived").alias("month")).agg(
        F.count("*").alias("orders"), F.count_if(date < start).alias("before_opening"),
        F.count_if(date > ntz(as_of)).alias("after_report_date"), F.count_if(date > F.col("arrived")).alias("after_arrival"),
        F.count_if((date >= start) & (F.trunc("order_date", "month") < F.trunc("arrived", "month"))).alias("late"))


def month_end_close(store: Store, close_days: int = 5) -> DataFrame:
    """Completed orders and revenue booked in each month, and those among them that are dated in an earlier month.

    A month closes ``close_days`` days after its end.  An order that arrives later is
    booked in the earliest month still open, so the figures of closed months never change.
    """
    logged = store.table("order_arrivals").filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min("received_at").alias("logged"))
    orders = completed_orders(store, "order_date", "total_amount", need=("order_date",)).join(logged, "order_id", "left")
    arrived = F.greatest("order_date", "logged")
    own = F.trunc("order_date", "month")
    booked = orders.select("total_amount", own.alias("own"), F.greatest(
        own, F.trunc(arrived - F.make_dt_interval(days=F.lit(close_days)), "month")).alias("month"))
    late = F.col("own") < F.col("month")
    total = lambda which: money(F.coalesce(F.sum(F.when(which, F.col("total_amount"))), F.lit(0)))
    return booked.groupBy("month").agg(
        F.count_if(~late).alias("orders"), total(~late).alias("revenue"), F.count_if(late).alias("late_orders"),
        total(late).alias("late_revenue")).withColumn("month", F.date_format("month", "yyyy-MM"))
