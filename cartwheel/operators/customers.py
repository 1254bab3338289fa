"""Customer reports: cohorts, retention, purchase rhythm, profiles and RFM scores.

Customers carry no unique-key promise: one id may arrive with conflicting rows.
Cohort reports therefore count distinct (customer_id, cohort) members, and
orders match customer ids exactly (case and spaces matter).  Orders are
aggregated per customer before any join with the customer table, so the
guest-checkout account is one pre-aggregated row, not a skewed join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import half_up_div, midnight, money, month_text, ntz, pct, tidy
from cartwheel.functions.joins import dealt, salted_join
from cartwheel.functions.windows import global_positions, with_previous
from cartwheel.operators.common import all_orders, completed_orders, customer_ids, order_lines
from cartwheel.schema import DEFAULT_AS_OF
from cartwheel.sources.tables import Store, unique

DAY_MICROS = 86_400_000_000


def _days_between(start: str, end: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})") / float(DAY_MICROS)


def _month_index(month: F.Column) -> F.Column:
    return F.year(month) * 12 + F.month(month)


def cohort_repeat_rate(store: Store, min_orders: int = 2) -> DataFrame:
    """Per signup month: members, members with ``min_orders`` or more completed orders, and their share."""
    members = store.customers.select("customer_id", month_text("signup_date").alias("cohort_month")).distinct()
    counts = completed_orders(store, "customer_id", need=("customer_id",)).groupBy("customer_id").count()
    joined = members.join(counts, "customer_id", "left")
    g = joined.groupBy("cohort_month").agg(
        F.count("*").alias("total_customers"),
        F.count_if(F.coalesce(F.col("count"), F.lit(0)) >= min_orders).alias("repeat_customers"))
    return (g.select("cohort_month", "total_customers", "repeat_customers",
                     pct("repeat_customers", "total_customers").alias("repeat_rate_pct"))
            .orderBy(F.col("cohort_month").desc_nulls_last()))


def cohort_retention_matrix(store: Store) -> DataFrame:
    """Share of each signup-month cohort buying in each later calendar month (0 = signup month)."""
    members = (store.customers.filter(F.col("signup_date").isNotNull())
               .select("customer_id", F.trunc(F.to_date("signup_date"), "month").alias("cohort")).distinct())
    active = (completed_orders(store, "customer_id", "order_date", need=("customer_id", "order_date"))
              .select("customer_id", F.trunc(F.to_date("order_date"), "month").alias("active")).distinct())
    sizes = members.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    j = members.join(active, "customer_id").withColumn(
        "months_since", (_month_index(F.col("active")) - _month_index(F.col("cohort"))).cast("int")) \
        .filter(F.col("months_since") >= 0)
    g = j.groupBy("cohort", "months_since").agg(F.count("*").alias("active_customers")).join(sizes, "cohort")
    return g.select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "active_customers",
                    "cohort_size", pct("active_customers", "cohort_size").alias("retention_pct"))


def repeat_purchase_gaps(store: Store) -> DataFrame:
    """Per repeat buyer: completed orders and the mean, shortest and longest gap between consecutive ones, in days."""
    orders = completed_orders(store, "customer_id", "order_date", need=("customer_id", "order_date"))
    paired = with_previous(orders, "customer_id", "order_date", "order_id", ["order_date"])
    gaps = paired.withColumn(
        "gap", F.when(F.col("prev_order_date").isNotNull(), _days_between("prev_order_date", "order_date")))
    g = gaps.groupBy("customer_id").agg(
        F.count("*").alias("orders"), F.avg("gap").alias("avg_gap_days"),
        F.min("gap").alias("min_gap_days"), F.max("gap").alias("max_gap_days"))
    return g.filter(F.col("orders") >= 2)


def customer_360(store: Store) -> DataFrame:
    """One profile row per customer id: orders by status, completed spend, reviews and mean rating given."""
    orders = all_orders(store, "customer_id", "order_date", "status", "total_amount") \
        .filter(F.col("customer_id").isNotNull())
    completed = F.col("status").isin("paid", "shipped")
    o = orders.groupBy("customer_id").agg(
        F.count("*").alias("all_orders"), F.count_if(completed).alias("completed_orders"),
        F.sum(F.when(completed, F.col("total_amount"))).alias("spend"),
        F.count_if(F.col("status") == "returned").alias("returned_orders"),
        F.min("order_date").alias("first_order_at"), F.max("order_date").alias("last_order_at"))
    reviews = unique(store.reviews.select("review_id", "customer_id", "rating"), "review_id") \
        .filter(F.col("customer_id").isNotNull())
    valid = F.col("rating").between(1, 5)
    r = reviews.groupBy("customer_id").agg(
        F.count("*").alias("reviews_written"), F.count_if(valid).alias("rated"),
        F.sum(F.when(valid, F.col("rating"))).alias("stars"))
    j = customer_ids(store).join(o, "customer_id", "left").join(r, "customer_id", "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "customer_id", F.coalesce("all_orders", zero).alias("all_orders"),
        F.coalesce("completed_orders", zero).alias("completed_orders"),
        money(F.coalesce(F.col("spend"), F.lit(0))).alias("completed_spend"),
        F.coalesce("returned_orders", zero).alias("returned_orders"),
        "first_order_at", "last_order_at", F.coalesce("reviews_written", zero).alias("reviews_written"),
        half_up_div("stars", "rated", 1, 2).alias("avg_rating_given"))


def inactive_customers(store: Store, as_of: str = DEFAULT_AS_OF, days: int = 180) -> DataFrame:
    """Customers without a completed order in the ``days`` before ``as_of`` (or never)."""
    end = midnight(as_of)
    orders = completed_orders(store, "customer_id", "order_date", before=end, need=("customer_id",))
    o = orders.groupBy("customer_id").agg(F.count("*").alias("completed_orders"),
                                          F.max("order_date").alias("last_order_at"))
    j = customer_ids(store).join(o, "customer_id", "left")
    return j.filter(F.col("last_order_at").isNull() | (F.col("last_order_at") < ntz(end - dt.timedelta(days=days)))) \
        .select("customer_id", F.coalesce("completed_orders", F.lit(0).cast("bigint")).alias("completed_orders"),
                "last_order_at")


def signup_to_first_order(store: Store) -> DataFrame:
    """Per signup month: members, buyers, mean days from signup to first completed order, and how many within 30 days."""
    members = store.customers.filter(F.col("signup_date").isNotNull()).select("customer_id", "signup_date").distinct()
    first = (completed_orders(store, "customer_id", "order_date", need=("customer_id", "order_date"))
             .groupBy("customer_id").agg(F.min("order_date").alias("first_at")))
    j = members.join(first, "customer_id", "left").withColumn(
        "days", F.when(F.col("first_at").isNotNull(), _days_between("signup_date", "first_at")))
    return j.groupBy(month_text("signup_date").alias("cohort_month")).agg(
        F.count("*").alias("customers"), F.count("first_at").alias("buyers"),
        F.avg("days").alias("avg_days_to_first"),
        F.count_if(F.col("days").between(0, 30)).alias("within_30_days"))


def shared_email_customers(store: Store) -> DataFrame:
    """Normalised (trimmed, lower-case) email addresses held by two or more customer ids."""
    emails = (store.customers.select("customer_id", F.lower(tidy("email")).alias("email"))
              .filter(F.col("email").isNotNull() & (F.col("email") != "")).distinct())
    g = emails.groupBy("email").agg(F.count("*").alias("customer_count"),
                                    F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
    return g.filter(F.col("customer_count") >= 2)


def new_vs_returning_revenue(store: Store) -> DataFrame:
    """Per month: completed-order buyers and revenue split between first-time and returning buyers."""
    orders = completed_orders(store, "customer_id", "order_date", "total_amount", need=("customer_id", "order_date"))
    per_month = orders.groupBy("customer_id", month_text("order_date").alias("month")).agg(
        F.sum("total_amount").alias("revenue"))
    first = per_month.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    j = per_month.join(first, "customer_id").withColumn("new", F.col("month") == F.col("first_month"))
    g = j.groupBy("month").agg(
        F.count_if("new").alias("new_customers"), F.count_if(~F.col("new")).alias("returning_customers"),
        F.sum(F.when(F.col("new"), F.col("revenue"))).alias("nr"),
        F.sum(F.when(~F.col("new"), F.col("revenue"))).alias("rr"))
    return g.select("month", "new_customers", "returning_customers",
                    money(F.coalesce("nr", F.lit(0))).alias("new_revenue"),
                    money(F.coalesce("rr", F.lit(0))).alias("returning_revenue"))


def rfm_scores(store: Store, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 (5 best) per buyer, by global rank position.

    With N buyers and position p in a measure's order, score = 1 + floor(5 (p - 1) / N).
    Positions come from range-partitioned, checkpointed sorts, not a single-task window.
    """
    end = midnight(as_of)
    orders = (store.orders.filter(F.col("status").isin("paid", "shipped") & F.col("customer_id").isNotNull()
                                  & (F.col("order_date") <= ntz(end)))
              .select("order_id", "customer_id", "order_date", "total_amount").dropDuplicates(["order_id"]))
    per = orders.groupBy("customer_id").agg(
        F.datediff(F.lit(end.date()), F.to_date(F.max("order_date"))).cast("int").alias("recency_days"),
        F.count("*").alias("frequency"),
        money(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("monetary"))
    per = per.checkpoint(eager=True)
    n = per.count()

    def score(order_by: list, name: str) -> DataFrame:
        ranked = global_positions(per.select("customer_id", *[c for c in ("recency_days", "frequency", "monetary")]),
                                  order_by, "p")
        return ranked.select("customer_id", (F.lit(1) + F.floor(F.lit(5) * (F.col("p") - 1) / F.lit(n))).cast("int")
                             .alias(name))

    r = score([F.col("recency_days").desc(), F.col("customer_id")], "r_score")
    f = score([F.col("frequency"), F.col("customer_id")], "f_score")
    m = score([F.col("monetary"), F.col("customer_id")], "m_score")
    return per.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id") \
        .select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def customer_key_conflicts(store: Store) -> DataFrame:
    """Customer ids delivered with several distinct rows, and which columns disagree (null counts as a value)."""
    cols = ["country", "email", "is_premium", "name", "signup_date"]  # ascending name order
    rows = store.customers.distinct()
    conflicted = rows.groupBy("customer_id").count().filter(F.col("count") >= 2).select("customer_id")
    d = salted_join(rows, conflicted, "customer_id", "left_semi", hot=store.hot("customers", "customer_id"))
    g = d.groupBy("customer_id").agg(F.count("*").alias("distinct_rows"),
                                     *[F.countDistinct(F.struct(c)).alias(f"n_{c}") for c in cols])
    differing = F.filter(F.array(*[F.when(F.col(f"n_{c}") > 1, F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return g.select("customer_id", "distinct_rows", differing.alias("differing_columns"))


def clean_customers(store: Store) -> DataFrame:
    """One standardised row per customer id without conflicting rows.

    Email trimmed and lower-cased, country trimmed, name trimmed with inner white
    space runs reduced to one space, ``is_premium`` true only for the exact text
    ``True`` (null stays null).  Ids with conflicting rows are left out; see
    ``customer_key_conflicts``.
    """
    rows = store.customers.distinct()
    single = rows.groupBy("customer_id").count().filter(F.col("count") == 1).select("customer_id")
    kept = salted_join(rows, single, "customer_id", "left_semi", hot=store.hot("customers", "customer_id"))
    return kept.select(
        "customer_id",
        F.regexp_replace(tidy("name"), r"\s+", " ").alias("name"),
        F.lower(tidy("email")).alias("email"),
        "signup_date",
        tidy("country").alias("country"),
        F.when(F.col("is_premium").isNull(), F.lit(None).cast("boolean"))
        .otherwise(F.col("is_premium") == "True").alias("is_premium"))


def verified_reviews(store: Store) -> DataFrame:
    """Each distinct review, verified when its author bought the product on or before writing it.

    A purchase is an order with status paid, shipped or returned whose line holds
    the product.  Only the earliest such order per (customer, product) matters, so
    purchases are reduced to that before meeting the reviews.
    """
    orders = (store.orders.filter(F.col("status").isin("paid", "shipped", "returned")
                                  & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("order_id", "customer_id", "order_date").dropDuplicates(["order_id"]))
    lines = order_lines(store, "order_id", "product_id").filter(F.col("product_id").isNotNull())
    bought = salted_join(lines, orders, "order_id", hot=store.hot("order_items", "order_id"))
    bought = dealt(bought, store.rows("order_items"), "customer_id", "product_id") \
        .groupBy("customer_id", "product_id").agg(F.min("order_date").alias("first_bought"))
    reviews = unique(store.reviews.select("review_id", "product_id", "customer_id", "created_at"), "review_id")
    j = reviews.join(bought, ["customer_id", "product_id"], "left")
    return j.select("review_id", F.coalesce(F.col("first_bought") <= F.col("created_at"), F.lit(False))
                    .alias("verified"))
