"""Customer accounts: shared guest accounts, accounts of the same person, and ids replaced by pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import cents, col, money, month_text, months_back, ntz, pct, tidy
from cartwheel.functions.graphs import components
from cartwheel.functions.joins import salted_join
from cartwheel.operators.common import completed_orders
from cartwheel.schema import DEFAULT_AS_OF
from cartwheel.sources.tables import Store

PERSONAL = {"customers": ("name", "email"), "shop_orders": (), "reviews": ("review_text",)}


def guest_checkout_share(store: Store, guest_name: str = "Guest Checkout") -> DataFrame:
    """Completed orders and revenue per month, and the share placed through accounts named ``guest_name``.

    Orders are summed per month and customer before they meet the guest accounts.
    """
    name = F.lower(F.regexp_replace(tidy("name"), r"\s+", " "))
    guests = store.customers.filter(name == " ".join(guest_name.lower().split())).select("customer_id", F.lit(True).alias("guest")).distinct()
    orders = completed_orders(store, "customer_id", "order_date", "total_amount", need=("order_date",))
    each = orders.groupBy(month_text("order_date").alias("month"), "customer_id").agg(
        F.count("*").alias("n"), F.coalesce(F.sum("total_amount"), F.lit(0)).alias("amount"))
    months = each.join(guests, "customer_id", "left").groupBy("month").agg(
        F.sum("n").alias("orders"), F.coalesce(F.sum(F.when(F.col("guest"), F.col("n"))), F.lit(0)).alias("guest_orders"),
        F.sum("amount").alias("revenue"), F.coalesce(F.sum(F.when(F.col("guest"), F.col("amount"))), F.lit(0)).alias("guest_revenue"))
    return months.select("month", "orders", "guest_orders", pct("guest_orders", "orders", 20).alias("guest_order_pct"),
                         money("revenue").alias("revenue"), money("guest_revenue").alias("guest_revenue"),
                         pct(cents("guest_revenue"), cents("revenue"), 20).alias("guest_revenue_pct"))


def surviving_accounts(store: Store) -> DataFrame:
    """Each ``customer_id`` and the ``account_id`` it is merged into.

    Ids that share an email address, directly or through others, belong
    together; the one that signed up first survives.
    """
    emails = store.customers.select("customer_id", F.lower(tidy("email")).alias("email")).filter("email <> ''").distinct()
    lowest = emails.groupBy("email").agg(F.min("customer_id").alias("v"))
    links = salted_join(emails, lowest, "email").select(F.col("customer_id").alias("u"), "v")
    ids = store.customers.groupBy("customer_id").agg(F.min("signup_date").alias("since"))
    grouped = ids.join(components(links), ids["customer_id"] == F.col("u"), "left") \
        .select("customer_id", "since", F.coalesce("component_id", "customer_id").alias("group"))
    oldest = grouped.groupBy("group").agg(F.min(F.struct(F.col("since").isNull(), "since", "customer_id")).alias("o"))
    return salted_join(grouped, oldest, "group").select("customer_id", F.col("o.customer_id").alias("account_id"))


def under_accounts(store: Store, table: str, accounts: DataFrame) -> DataFrame:
    """The distinct rows of ``table`` with the surviving account as their customer; unknown customers stay."""
    rows = store.table(table).distinct()
    moved = salted_join(rows, accounts, "customer_id", "left", hot=store.hot(table, "customer_id"))
    return moved.withColumn("customer_id", F.coalesce("account_id", "customer_id")).select(*rows.columns)


def account_activity(store: Store, accounts: DataFrame) -> DataFrame:
    """``accounts`` with the numbers of distinct orders and reviews that each id had of its own."""
    def number(table: str, key: str, name: str) -> DataFrame:
        return store.table(table).select(key, "customer_id").distinct().groupBy("customer_id").agg(F.count("*").alias(name))

    return accounts.join(number("shop_orders", "order_id", "orders"), "customer_id", "left") \
        .join(number("reviews", "review_id", "reviews"), "customer_id", "left").na.fill(0, ["orders", "reviews"])


def pseudonym(value: str | Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, in hexadecimal; null stays null."""
    key = secret.encode().ljust(64, b"\0")
    if len(key) > 64:
        raise ValueError("the secret must not be longer than 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, col(value).cast("binary")), 256))), 256)


def without_identities(store: Store, table: str, secret: str) -> DataFrame:
    """All rows of a table with pseudonyms for customer ids, and null for names, addresses and free text."""
    rows = store.table(table).withColumn("customer_id", pseudonym("customer_id", secret))
    return rows.withColumns({c: F.lit(None).cast("string") for c in PERSONAL[table]})


def _account(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_account", F.lower(tidy("customer_id")))


def expired_customers(store: Store, as_of: str = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Customers last active more than ``months`` before ``as_of``, with their numbers of orders and reviews.

    Signing up, ordering and reviewing are activity; a customer without any date does not expire.
    """
    def last(table: str, key: str, date: str, name: str) -> DataFrame:
        rows = _account(store.table(table).filter(F.col("customer_id").isNotNull()).select(key, "customer_id", date).distinct())
        return rows.groupBy("_account").agg(F.max(date).alias(f"last_{name}"), F.count("*").alias(name))

    seen = last("customers", "customer_id", "signup_date", "signups") \
        .join(last("shop_orders", "order_id", "order_date", "orders"), "_account", "left") \
        .join(last("reviews", "review_id", "created_at", "reviews"), "_account", "left")
    active = F.greatest("last_signups", "last_orders", "last_reviews")
    return seen.filter(active < ntz(months_back(as_of, months))).na.fill(0, ["orders", "reviews"]) \
        .select(F.col("_account").alias("customer_id"), active.alias("last_active_at"), "orders", "reviews")


def without_customers(store: Store, table: str, gone: DataFrame) -> DataFrame:
    """All rows of ``table`` without the identity of the customers in ``gone``, who leave ``customers`` altogether."""
    rows, gone = store.table(table), gone.select(F.col("customer_id").alias("_account"), F.lit(True).alias("_gone"))
    if table == "customers":
        return salted_join(_account(rows), gone, "_account", "left_anti").select(*rows.columns)
    marked = salted_join(_account(rows), gone, "_account", "left")
    erased = {c: F.when(F.col("_gone").isNull(), F.col(c)) for c in ("customer_id", *PERSONAL[table])}
    return marked.withColumns(erased).select(*rows.columns)
