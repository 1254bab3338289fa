"""Jobs whose result is a stored table: each writes one new version under ``dest`` and returns the stored rows.

Returning the stored table (not the plan that produced it) cuts the lineage:
later work reads the written files instead of recomputing the job.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators import accounts, customers, feed, quality, repair, sales
from cartwheel.schema import DEFAULT_AS_OF
from cartwheel.sources.tables import Store
from cartwheel.sources.versions import VersionedRoot


def publish(store: Store, dest: str, tables: dict[str, DataFrame]) -> str:
    root = VersionedRoot(store.spark, dest)
    version = root.new_version()
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{version}/{name}")
    root.publish(version)
    return version


def clean_customers(store: Store, dest: str) -> DataFrame:
    """Write the cleaned customer table and, beside it, the conflicting ids set aside for review."""
    version = publish(store, dest, {"customers": customers.clean_customers(store),
                                    "conflicts": customers.customer_key_conflicts(store)})
    return store.spark.read.parquet(f"{version}/customers")


def clean_orders(store: Store, dest: str) -> DataFrame:
    version = publish(store, dest, {"shop_orders": quality.clean_orders(store)})
    return store.spark.read.parquet(f"{version}/shop_orders")


def order_quarantine(store: Store, dest: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    version = publish(store, dest, {"quarantine": quality.order_quarantine(store, as_of)})
    return store.spark.read.parquet(f"{version}/quarantine")


def order_status_upsert(store: Store, dest: str) -> DataFrame:
    """Write the merged order table and the feed changes for unknown orders."""
    version = publish(store, dest, {"shop_orders": feed.order_status_upsert(store),
                                    "unknown_changes": feed.unknown_order_changes(store)})
    return store.spark.read.parquet(f"{version}/shop_orders")


def repair_order_totals(store: Store, dest: str, tolerance: str = "0.01") -> DataFrame:
    """Write the repaired orders and a one-row summary with the number of totals changed."""
    spark = store.spark
    root = VersionedRoot(spark, dest)
    version = root.new_version()
    repair.repair_order_totals(store, tolerance).write.mode("errorifexists").parquet(f"{version}/_repair")
    stored = spark.read.parquet(f"{version}/_repair")
    stored.drop("_changed").write.mode("errorifexists").parquet(f"{version}/shop_orders")
    stored.agg(F.count_if("_changed").alias("totals_changed")).write.mode("errorifexists").parquet(f"{version}/summary")
    root.publish(version)
    return spark.read.parquet(f"{version}/shop_orders")


def sales_fact_table(store: Store, dest: str) -> DataFrame:
    version = publish(store, dest, {"sales": sales.sales_fact_table(store)})
    return store.spark.read.parquet(f"{version}/sales")


def order_status_history(store: Store, dest: str) -> DataFrame:
    """Write the status periods and, beside them, the changes for unknown orders."""
    version = publish(store, dest, {"history": feed.order_status_history(store),
                                    "unknown_changes": feed.unknown_order_changes(store)})
    return store.spark.read.parquet(f"{version}/history")


def merge_customer_accounts(store: Store, dest: str) -> DataFrame:
    """Write orders and reviews under the surviving accounts; returns which account each id went to."""
    merged = accounts.surviving_accounts(store).checkpoint()
    version = publish(store, dest, {"accounts": accounts.account_activity(store, merged),
                                    **{t: accounts.under_accounts(store, t, merged) for t in ("shop_orders", "reviews")}})
    return store.spark.read.parquet(f"{version}/accounts")


def pseudonymised_store(store: Store, dest: str, secret: str) -> DataFrame:
    """Write customers, orders and reviews without identities; returns counts of the written tables."""
    version = publish(store, dest, {t: accounts.without_identities(store, t, secret) for t in accounts.PERSONAL})
    written = {t: store.spark.read.parquet(f"{version}/{t}") for t in accounts.PERSONAL}
    known = written["customers"].select("customer_id", F.lit(1).alias("known")).distinct()
    counts = [df.groupBy("customer_id").agg(F.count("*").alias("n")).join(known, "customer_id", "left").agg(
        F.lit(t).alias("table_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.count("customer_id").alias("customer_count"), F.count("known").alias("known_customers")) for t, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


def expired_customer_erasure(store: Store, dest: str, as_of: str = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Write customers, orders and reviews without the expired customers' identity; returns who was erased."""
    expired = accounts.expired_customers(store, as_of, months).checkpoint()
    publish(store, dest, {t: accounts.without_customers(store, t, expired) for t in accounts.PERSONAL})
    return expired
