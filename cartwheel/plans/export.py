"""Exporting the store tables: CSV round trip and a partitioned layout for pruning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.curves import curve_place
from cartwheel.functions.expressions import month_text
from cartwheel.schema import CORE_TABLES, SCHEMAS
from cartwheel.sources.csv import read_csv, write_csv
from cartwheel.sources.tables import Store
from cartwheel.sources.versions import VersionedRoot


def csv_round_trip(store: Store, dest: str) -> DataFrame:
    """Publish each core table as CSV under ``dest``, in place of the last export, and read it back with its schema.

    Returns rows_written, rows_read and rows_differing (multiset difference in
    both directions) per table; a lossless export has rows_differing = 0.
    """
    root = VersionedRoot(store.spark, dest)
    version, out = root.new_version(), []
    for t in CORE_TABLES:
        original = store.table(t).select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[t].fields])
        write_csv(original, f"{version}/{t}")
        back = read_csv(store.spark, f"{version}/{t}", SCHEMAS[t])
        both = original.withColumns({"_out": F.lit(1), "_in": F.lit(0)}).unionByName(back.withColumns({"_out": F.lit(0), "_in": F.lit(1)}))
        rows = both.groupBy(*original.columns).agg(F.sum("_out").alias("_out"), F.sum("_in").alias("_in"))
        out.append(rows.agg(F.lit(t).alias("table_name"), *[F.coalesce(F.sum(c), F.lit(0)).alias(name) for c, name in (
            (F.col("_out"), "rows_written"), (F.col("_in"), "rows_read"), (F.abs(F.col("_out") - F.col("_in")), "rows_differing"))]))
    root.publish(version)
    return reduce(DataFrame.unionByName, out)


ORDER_PART = "order_month"
PRODUCT_PART = "category_part"


def as_part(text: str) -> Column:
    """The text as a folder value: a folder cannot tell an empty text from null, so ``=`` stands for it (``==`` for ``=``)."""
    return F.when(F.col(text).rlike("^=*$"), F.concat(F.lit("="), text)).otherwise(F.col(text))


def from_part(part: str) -> Column:
    """The text that ``as_part`` was given."""
    return F.when(F.col(part).rlike("^=+$"), F.expr(f"substring({part}, 2)")).otherwise(F.col(part))


def _arranged(df: DataFrame, *by: str) -> DataFrame:
    """Ranges of rows in the order of ``by``: a large part or a frequent value spans several of them."""
    return df.repartitionByRange(*by).sortWithinPartitions(*by)


def partitioned_order_store(store: Store, dest: str) -> DataFrame:
    """Publish shop_orders split by order month and products split by category under ``dest``.

    The partition value is an extra column, so every stored column keeps its
    exact value inside the files; filters on ``order_month`` or
    ``category_part`` (see ``as_part``) read only the matching folders.  Returns one row per
    written part with its row count, read back from the stored files.
    """
    root, spark = VersionedRoot(store.spark, dest), store.spark
    version, counts = root.new_version(), []
    for table, part, value, key in (("shop_orders", ORDER_PART, month_text("order_date"), "order_id"),
                                    ("products", PRODUCT_PART, as_part("category"), "product_id")):
        rows = store.table(table).withColumn(part, value)
        _arranged(rows, part, key).write.partitionBy(part).mode("errorifexists").parquet(f"{version}/{table}")
        # The schema keeps Spark from guessing another type for the part's text.
        stored = spark.read.schema(rows.schema).parquet(f"{version}/{table}")
        counts.append(stored.groupBy(part).count().select(
            F.lit(table).alias("table_name"), from_part(part).alias("part_value"), F.col("count").alias("row_count")))
    root.publish(version)
    return reduce(DataFrame.unionByName, counts)


def table_layout(df: DataFrame, dest: str, partition_by: list[str] | None = None,
                 sort_by: list[str] | None = None) -> str:
    """Publish ``df`` under ``dest`` arranged for its filter and join columns; returns the version folder.

    ``partition_by`` columns become folders (filters on them read only the
    matching parts); rows are in the order of ``sort_by`` over all files of a
    part, so filters on those columns skip files and row groups by their
    Parquet statistics.  Typical layouts: orders by month, in order of customer and
    date; lines by order and product; reviews by product and customer.
    """
    root = VersionedRoot(df.sparkSession, dest)
    version = root.new_version()
    by = [*(partition_by or []), *(sort_by or [])]
    writer = (_arranged(df, *by) if by else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{version}/table")
    root.publish(version)
    return version


LOOKUPS = {"order_items": ["order_id", "product_id"], "reviews": ["product_id", "customer_id"]}


def lookup_layout(df: DataFrame, dest: str, columns: list[str], row_group_bytes: int = 16 << 20) -> str:
    """Publish ``df`` under ``dest`` along a curve through ``columns``; returns the version folder.

    One copy serves lookups by each of the columns: about the square root of all
    row groups (for two columns) can hold a value, and Parquet's statistics skip the others.
    """
    root = VersionedRoot(df.sparkSession, dest)
    version, place = root.new_version(), "_place"
    rows = df.withColumn(place, curve_place(df, columns))
    rows.repartitionByRange(place, *columns).sortWithinPartitions(place, *columns).drop(place) \
        .write.option("parquet.block.size", row_group_bytes).mode("errorifexists").parquet(f"{version}/table")
    root.publish(version)
    return version


def line_and_review_store(store: Store, dest: str) -> DataFrame:
    """Store order lines for lookups by order and by product, and reviews for those by product and by customer.

    Each table has one copy under ``dest/<table>``, all rows included, for both of
    its lookups.  Returns the rows and distinct values read back for each lookup.
    """
    counts = []
    for table, columns in LOOKUPS.items():
        version = lookup_layout(store.table(table), f"{dest}/{table}", columns)
        stored = store.spark.read.parquet(f"{version}/table")
        for column in columns:
            counts.append(stored.groupBy(column).agg(F.count("*").alias("n")).agg(
                F.lit(table).alias("table_name"), F.lit(column).alias("lookup_column"),
                F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"), F.count(column).alias("value_count")))
    return reduce(DataFrame.unionByName, counts)
