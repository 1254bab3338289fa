"""Bring a stored table up to a new full delivery by writing only the parts that differ.

Both versions are first compared part by part through row counts and sums of
row hashes, which moves no rows.  Only the parts that differ are then joined by key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartwheel.functions.expressions import month_text
from cartwheel.sources.parts import PART, PartedTable

UNDATED = "undated"


def _digest(rows: DataFrame, columns: list[str]) -> DataFrame:
    """For each part its number of rows and two sums of row hashes; a null counts as such."""
    nulls = [F.col(c).isNull() for c in columns]
    sums = [F.sum(F.xxhash64(F.lit(seed), *columns, *nulls).cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)]
    return rows.groupBy(PART).agg(F.count("*").alias("n"), *sums)


def compare_parts(old: DataFrame, new: DataFrame, columns: list[str]) -> list[Row]:
    """Each part of either frame: ``PART``, its ``n`` rows in ``old``, and whether both have the ``same`` rows."""
    sides = _digest(old, columns).join(_digest(new, columns).select(*[F.col(c).alias(f"new_{c}") for c in (PART, "n", "sum1", "sum2")]),
                                       F.col(PART) == F.col(f"new_{PART}"), "full")
    equal = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in ("n", "sum1", "sum2")])
    return sides.select(F.coalesce(PART, f"new_{PART}").alias(PART), F.coalesce("n", F.lit(0)).alias("n"), equal.alias("same")).collect()


def refresh_table(table: PartedTable, delivered: DataFrame, key: str, part: Column) -> DataFrame:
    """Make ``table`` equal to ``delivered`` and report ``PART``, ``inserted``, ``deleted``, ``updated`` and ``unchanged`` rows.

    ``part`` gives each row's part as text; ``key`` is unique in both versions.  Null
    equals null and differs from any value.  A row that has moved to another part counts as
    updated there.  Refreshing with the same delivery again writes nothing.
    """
    spark, columns = table.spark, [f.name for f in table.schema.fields]
    old = table.read().withColumn(PART, part)
    new = delivered.select(*columns).withColumn(PART, part)
    parts = compare_parts(old, new, columns)
    touched = [r[PART] for r in parts if not r["same"]]
    still = spark.createDataFrame([(r[PART], 0, 0, 0, r["n"]) for r in parts if r["same"]],
                                  f"{PART} string, inserted long, deleted long, updated long, unchanged long")
    if not touched:
        return still
    values = F.struct(*columns)
    before = old.filter(F.col(PART).isin(touched)).select(key, F.col(PART).alias("_old_part"), values.alias("_old"))
    after = new.filter(F.col(PART).isin(touched)).select(key, PART, values.alias("_new"))
    both = before.join(after, key, "full")
    gone, came = F.col("_new").isNull(), F.col("_old").isNull()
    equal = F.col("_old").eqNullSafe(F.col("_new"))
    counts = both.groupBy(F.coalesce(PART, "_old_part").alias(PART)).agg(
        F.count_if(came).alias("inserted"), F.count_if(gone).alias("deleted"),
        F.count_if(~gone & ~came & ~equal).alias("updated"), F.count_if(equal).alias("unchanged"))
    report = spark.createDataFrame(counts.collect(), counts.schema)  # settled before the table changes; one small row a part
    table.replace(new.filter(F.col(PART).isin(touched)), touched)
    return still.unionByName(report)


def refresh_orders(table: PartedTable, delivered: DataFrame) -> DataFrame:
    """``refresh_table`` for orders in months of their date: ``month`` (null for orders without one) and the counts."""
    report = refresh_table(table, delivered, "order_id", F.coalesce(month_text("order_date"), F.lit(UNDATED)))
    return report.select(F.nullif(PART, F.lit(UNDATED)).alias("month"), "inserted", "deleted", "updated", "unchanged")
