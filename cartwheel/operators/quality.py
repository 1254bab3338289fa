"""Data-quality checks of the store tables: nulls, duplicate keys, ranges, references, totals.

Checks that count "rows as stored" read the raw tables (repeats count every
time).  Reference checks are anti joins that spread the rows of a hot foreign key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import midnight, money, ntz, tidy
from cartwheel.functions.joins import TASK_ROWS, salted_join
from cartwheel.operators.common import all_orders, order_lines
from cartwheel.schema import CORE_TABLES, DEFAULT_AS_OF, FOREIGN_KEYS, ORDER_STATUSES, PRIMARY_KEYS, SCHEMAS, UNIQUE_COLUMNS
from cartwheel.sources.tables import Store, unique


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def required_null_counts(store: Store) -> DataFrame:
    """Null count of every column of the five core tables (every column is required)."""
    parts = []
    for t in CORE_TABLES:
        cols = [f.name for f in SCHEMAS[t].fields]
        counts = store.table(t).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(counts.select(F.lit(t).alias("table_name"),
                                   F.expr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)")))
    return _union(parts)


def duplicate_keys(store: Store) -> DataFrame:
    """Key values (five primary keys and the SKU) on more than one stored row.

    ``occurrences`` counts stored rows, ``distinct_rows`` the distinct whole rows
    among them (1 means exact repeats only).  Rows are told apart by two 64-bit
    hashes of all their columns, so no whole row is moved.  One pass counts keys and finds
    those with different rows; only these are counted row by row.
    """
    parts = []
    for t, c in UNIQUE_COLUMNS:
        df = store.table(t)
        nulls = [F.col(x).isNull() for x in df.columns]  # hashes pass over nulls
        row = F.struct(*[F.xxhash64(F.lit(seed), *df.columns, *nulls).alias(f"h{seed}") for seed in (1, 2)])
        keyed = df.filter(F.col(c).isNotNull()).select(F.col(c).alias("key"), row.alias("row"))
        repeated = keyed.groupBy("key").agg(F.count("*").alias("occurrences"), F.min("row").alias("low"), F.max("row").alias("high")) \
            .filter(F.col("occurrences") > 1)
        differing = repeated.filter(F.col("low") != F.col("high")).select("key")
        versions = keyed.distinct().join(differing, "key", "left_semi").groupBy("key").agg(F.count("*").alias("versions"))
        parts.append(repeated.join(versions, "key", "left").select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), F.col("key").cast("string").alias("key_value"),
            "occurrences", F.coalesce("versions", F.lit(1)).cast("bigint").alias("distinct_rows")))
    return _union(parts)


def rating_out_of_range(store: Store) -> DataFrame:
    """Distinct reviews whose non-null rating lies outside 1-5."""
    r = store.reviews.filter(F.col("rating").isNotNull() & ~F.col("rating").between(1, 5))
    return unique(r.select("review_id", "product_id", "customer_id", "rating"), "review_id")


def fk_orphans(store: Store, only_violations: bool = True) -> DataFrame:
    """Child rows (as stored) whose reference is null or has no parent, per relation.

    Each reference column meets the parent keys in an anti join whose tasks follow
    the size of the tables; the rows of a hot key, and those without one, are spread.
    """
    counts = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        references = store.table(child).select(PRIMARY_KEYS[child], col)
        known = store.table(parent).select(F.col(parent_col).alias(col)).filter(F.col(col).isNotNull())
        if store.rows(parent) > TASK_ROWS:  # its ids take little room in the files, but too much in each executor's memory
            known = known.hint("merge")
        missing = salted_join(references, known, col, "left_anti", hot=store.hot(child, col),
                              rows=max(store.rows(child), store.rows(parent)))
        counts.append(missing.agg(F.count("*").alias("violations")).select(F.lit(f"{child}.{col}").alias("relation"), "violations"))
    out = _union(counts)
    return out.filter(F.col("violations") > 0) if only_violations else out


def table_row_counts(store: Store, tables: tuple[str, ...] = CORE_TABLES + ("order_updates",)) -> DataFrame:
    """Stored rows of each table, repeats and invalid rows included."""
    return _union([store.table(t).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
                   for t in tables])


NULL_KEY_CHECKS = (
    ("shop_orders.customer_id", "shop_orders", ("customer_id",)),
    ("order_items.order_id_or_product_id", "order_items", ("order_id", "product_id")),
    ("reviews.product_id_or_customer_id", "reviews", ("product_id", "customer_id")),
)


def null_key_counts(store: Store) -> DataFrame:
    """Stored rows with a missing foreign key, once per row, for orders, lines and reviews."""
    parts = []
    for name, t, cols in NULL_KEY_CHECKS:
        missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        parts.append(store.table(t).agg(F.count_if(missing).alias("null_rows"))
                     .select(F.lit(name).alias("check_name"), "null_rows"))
    return _union(parts)


def line_sums(store: Store) -> DataFrame:
    """Per order id: exact line sum (null amounts add nothing; null if every amount is null) and line count."""
    lines = order_lines(store, "order_id", amount=True).filter(F.col("order_id").isNotNull())
    return lines.groupBy("order_id").agg(F.sum("amount").alias("line_sum"), F.count("*").alias("lines"))


def total_drift(store: Store, tolerance: str = "0.01", sums: DataFrame | None = None) -> DataFrame:
    """Orders whose non-null total differs from their line sum by more than ``tolerance`` (no lines sum to 0).

    ``sums`` can give line sums that are already known (``streaming.line_sums``), so that no line is read.
    """
    orders = all_orders(store, "total_amount").filter(F.col("total_amount").isNotNull())
    j = orders.join(line_sums(store) if sums is None else sums, "order_id", "left").withColumn(
        "calc", F.coalesce(F.col("line_sum"), F.lit(0)))
    return (j.filter(F.abs(F.col("total_amount") - F.col("calc")) > F.lit(tolerance).cast("decimal(10,2)"))
            .select("order_id", F.col("total_amount").alias("current_total"),
                    F.col("calc").cast("decimal(20,2)").alias("calculated_total")))


def mismatched_orders(store: Store, tolerance: str = "0.01") -> DataFrame:
    """Orders with lines whose stored total disagrees with the line sum by more than ``tolerance``."""
    orders = all_orders(store, "customer_id", "order_date", "total_amount").filter(F.col("total_amount").isNotNull())
    j = orders.join(line_sums(store).filter(F.col("line_sum").isNotNull()), "order_id")
    diff = F.abs(F.col("total_amount") - F.col("line_sum"))
    return (j.filter(diff > F.lit(tolerance).cast("decimal(10,2)"))
            .select("order_id", "customer_id", "order_date", F.col("total_amount").alias("order_total"),
                    money("line_sum").alias("calculated_total"), money(diff).alias("difference"))
            .orderBy(F.col("difference").desc(), "order_id"))


def integrity_report(store: Store) -> DataFrame:
    """Row counts, null foreign keys, orphaned references and the number of drifted totals; read-only.

    Each table is scanned once for its row count and null-key count together.
    """
    parts = []
    for t in CORE_TABLES:
        checks = [(name, cols) for name, table, cols in NULL_KEY_CHECKS if table == t]
        aggs = [F.count("*").alias("rows")] + [
            F.count_if(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])).alias(f"n{i}")
            for i, (_, cols) in enumerate(checks)]
        entries = [f"'row_count', '{t}', rows"] + [f"'null_keys', '{name}', n{i}" for i, (name, _) in enumerate(checks)]
        parts.append(store.table(t).agg(*aggs).select(
            F.expr(f"stack({len(entries)}, {', '.join(entries)}) as (section, subject, value)")))
    orphans = fk_orphans(store).select(F.lit("orphans").alias("section"), F.col("relation").alias("subject"),
                                       F.col("violations").alias("value"))
    drift = total_drift(store).agg(F.count("*").alias("value")).select(
        F.lit("totals").alias("section"), F.lit("mismatches").alias("subject"), "value")
    return _union([*parts, orphans, drift])


def order_quarantine(store: Store, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each distinct order row analyses cannot trust, with the first rule it breaks."""
    orders = all_orders(store, "customer_id", "order_date", "status", "total_amount")
    known = store.customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    j = salted_join(orders, known, "customer_id", "left", hot=store.hot("shop_orders", "customer_id"))
    reason = (F.when(F.col("customer_id").isNull(), "null_customer")
              .when(F.col("_known").isNull(), "unknown_customer")
              .when(F.col("order_date").isNull() | (F.col("order_date") > ntz(midnight(as_of))), "bad_date")
              .when(F.col("status").isNull() | ~F.col("status").isin(*ORDER_STATUSES), "bad_status")
              .when(F.col("total_amount").isNull(), "null_total"))
    return j.select("order_id", reason.alias("reason")).filter(F.col("reason").isNotNull())


def clean_orders(store: Store) -> DataFrame:
    """Standardised orders: tidy id and status text (unknown statuses become ``unknown``) and a ``usable`` flag."""
    orders = all_orders(store, "customer_id", "order_date", "status", "total_amount", "shipping_country")
    status = F.lower(tidy("status"))
    status = F.when(status.isin(*ORDER_STATUSES), status).otherwise(F.lit("unknown"))
    clean = orders.select("order_id", F.lower(tidy("customer_id")).alias("customer_id"), "order_date",
                          status.alias("status"), "total_amount", tidy("shipping_country").alias("shipping_country"))
    usable = (F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("total_amount").isNotNull()
              & (F.col("status") != "unknown"))
    return clean.withColumn("usable", usable)


def cost_above_price(store: Store) -> DataFrame:
    """Catalog products whose unit cost exceeds their list price (a loss on every sale)."""
    p = unique(store.products.select("product_id", "sku", "name", "category", "price", "cost"), "product_id")
    return p.filter(F.col("cost") > F.col("price")).withColumn(
        "unit_margin", (F.col("price") - F.col("cost")).cast("decimal(11,2)"))


def invalid_quantity_lines(store: Store) -> DataFrame:
    """Distinct order lines whose quantity is missing, zero or negative."""
    lines = store.items.filter(F.col("quantity").isNull() | (F.col("quantity") <= 0))
    return unique(lines.select("order_item_id", "order_id", "product_id", "quantity", "unit_price"), "order_item_id")


def _folded(c: str) -> F.Column:
    return F.lower(tidy(c))


def shipping_country_mismatch(store: Store) -> DataFrame:
    """Orders of known customers shipped to a country none of the customer's rows names.

    Countries compare trimmed and case-insensitively, so spelling variants of
    the same country do not count; orders without a shipping country are skipped.
    """
    countries = (store.customers.filter(F.col("country").isNotNull())
                 .groupBy("customer_id").agg(F.array_sort(F.collect_set(_folded("country"))).alias("customer_countries")))
    orders = all_orders(store, "customer_id", "shipping_country").filter(
        F.col("customer_id").isNotNull() & F.col("shipping_country").isNotNull())
    j = salted_join(orders, countries, "customer_id", hot=store.hot("shop_orders", "customer_id"))
    return j.filter(~F.array_contains("customer_countries", _folded("shipping_country"))).select(
        "order_id", "customer_id", "shipping_country", "customer_countries")
