"""Orders and their lines stored in matching buckets, so that they join without moving a row.

Both tables are split by a hash of ``order_id`` into the same number of files.
Which keys are hot is stored beside them, so reports need no search for these.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.tables import SKEW_COLUMNS, Store
from cartwheel.sources.versions import VersionedRoot

KEY = "order_id"
BUCKETED = ("shop_orders", "order_items")


def _name(path: str) -> str:
    return f"cartwheel_{hashlib.sha256(path.encode()).hexdigest()[:20]}"


def write_order_buckets(store: Store, dest: str, buckets: int = 16) -> str:
    """Publish both tables under ``dest`` in ``buckets`` files each; returns the version folder.

    Size ``buckets`` for files of a few hundred MB.  Lines without an order meet in one of them.
    """
    spark, root = store.spark, VersionedRoot(store.spark, dest)
    version = root.new_version()
    for t in BUCKETED:
        path = f"{version}/{t}"
        store.table(t).repartition(buckets, KEY).write.bucketBy(buckets, KEY).sortBy(KEY).option("path", path) \
            .mode("errorifexists").saveAsTable(_name(path))
    hot = [(t, c, str(v), float(share)) for t in BUCKETED for c in SKEW_COLUMNS[t] for v, share in store.hot(t, c).items()]
    spark.createDataFrame(hot, "table_name string, column_name string, value string, share double").coalesce(1).write.parquet(f"{version}/hot_keys")
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.parquet(f"{version}/layout")
    root.publish(version)
    return version


def open_order_buckets(spark: SparkSession, dest: str, folder: str | None = None) -> Store:
    """The store with the latest buckets under ``dest``; all other tables come from ``folder``."""
    version = VersionedRoot(spark, dest).current()
    if version is None:
        raise FileNotFoundError(f"nothing published under {dest}")
    buckets = spark.read.parquet(f"{version}/layout").first()["buckets"]
    store = Store(spark, folder, by_order=True)
    for t in BUCKETED:
        path = f"{version}/{t}"
        if not spark.catalog.tableExists(_name(path)):  # written by another session
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema.fields)
            spark.sql(f"CREATE TABLE {_name(path)} ({columns}) USING parquet CLUSTERED BY ({KEY}) SORTED BY ({KEY}) "
                      f"INTO {buckets} BUCKETS LOCATION '{path}'")
        store.frames[t] = spark.table(_name(path))
        store.hot_cache |= {(t, c): {} for c in SKEW_COLUMNS[t]}
    for row in spark.read.parquet(f"{version}/hot_keys").collect():
        t, c = row["table_name"], row["column_name"]
        kind = int if store.frames[t].schema[c].dataType.typeName() == "long" else str
        store.hot_cache[t, c][kind(row["value"])] = row["share"]
    return store


def bucket_counts(store: Store, dest: str) -> DataFrame:
    """Write the buckets and count what they hold: ``table_name``, ``bucket_count`` (files with rows) and ``row_count``."""
    write_order_buckets(store, dest)
    stored = open_order_buckets(store.spark, dest)
    counts = [stored.table(t).groupBy(F.input_file_name().alias("file")).count()
              .agg(F.lit(t).alias("table_name"), F.count("*").alias("bucket_count"), F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"))
              for t in BUCKETED]
    return counts[0].unionByName(counts[1])
