"""Access to the six store tables of one folder.

A folder holds one Parquet table per name (``<folder>/<table>.parquet``).
Reads are lazy: nothing is scanned until a report runs, and each report reads
only the columns and row groups it needs.

The loaders deliver raw rows, so tables repeat rows.  For products, shop_orders,
order_items and reviews, rows that share the key are exact copies; in
order_updates rows that share (update_id, received_at) are copies.  Customers
give no such promise: one id may come with conflicting rows.  ``unique``
collapses copies by key after filtering and projection, which keeps the
dedup shuffle narrow and lets map-side partial aggregation drop copies before
they move.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cartwheel.schema import ALL_TABLES, PRIMARY_KEYS, SCHEMAS


# Join columns of each table that can carry a hot key.
SKEW_COLUMNS = {
    "order_items": ("order_id", "product_id"),
    "shop_orders": ("customer_id",),
    "reviews": ("product_id", "customer_id"),
    "order_updates": ("order_id",),
}


@dataclass
class Store:
    """The store tables, either read from a folder or given as DataFrames."""

    spark: SparkSession
    folder: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    hot_cache: dict[tuple[str, str], dict] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    by_order: bool = False  # orders and lines lie in matching buckets (see ``sources.buckets``)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Store":
        return cls(spark, None, dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.folder is None:
                raise KeyError(f"table {name} was not given")
            self.frames[name] = self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")
        return self.frames[name]

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def reviews(self) -> DataFrame:
        return self.table("reviews")

    @property
    def updates(self) -> DataFrame:
        return self.table("order_updates")

    def hot(self, table: str, column: str) -> dict:
        """Heavy-hitter values of ``table.column`` with their shares (see ``functions.joins.hot_values``).

        All join columns of a table are scanned together, once per store.
        """
        from cartwheel.functions.joins import hot_share, hot_values
        if (table, column) not in self.hot_cache:
            columns = SKEW_COLUMNS.get(table, ())
            columns = list(columns) if column in columns else [column]
            for c, values in hot_values(self.table(table), columns, hot_share(self.table(table), self.rows(table))).items():
                self.hot_cache[(table, c)] = values
        return self.hot_cache[(table, column)]

    def rows(self, table: str) -> int:
        """The stored rows of ``table``, counted once per store (Parquet files state theirs)."""
        if table not in self.sizes:
            self.sizes[table] = self.table(table).count()
        return self.sizes[table]

    def empty(self, name: str) -> DataFrame:
        return self.spark.createDataFrame([], SCHEMAS[name])


def unique(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are copies.

    Because such rows are identical, a distinct over the projected columns is
    the same as keeping one row per key, and it runs as a hash aggregate with
    map-side partial aggregation (a keyed ``first`` over text columns would
    fall back to a sort-based aggregate).
    """
    return df.distinct()


def unique_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct, for tables without the copies promise (customers)."""
    return df.distinct()


__all__ = ["Store", "unique", "unique_rows", "ALL_TABLES", "PRIMARY_KEYS"]
