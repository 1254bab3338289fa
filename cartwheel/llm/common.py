"""Helpers shared by the corpus operators: stable sampling, splits and distributed running totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOST_KEYS = 10_000  # values for which a sample of each can be drawn
RUNNING_ROWS = 20_000  # rows that one bucket of a running total holds on average


def crc_of(column: str | Column) -> Column:
    """Unsigned CRC-32 of a value written as text; null counts as the empty text."""
    c = F.col(column) if isinstance(column, str) else column
    return F.crc32(F.coalesce(c.cast("string"), F.lit("")).cast("binary"))


def hash_share(*columns: str | Column, seed: int = 0) -> Column:
    """A reproducible number in [0, 1) from the columns' values and a seed."""
    h = F.xxhash64(F.lit(seed), *columns)
    return (F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53))


def bounded_sample(df: DataFrame, rows: int, *by: str, key: str | None = None, counted: DataFrame | None = None,
                   seed: int = 0) -> DataFrame:
    """About ``rows`` rows of ``df`` (per value of ``key``, if given), chosen by a hash of the ``by`` columns.

    The rows are first counted, then each is kept with the share that gives the
    wanted number, so the sample has the same expected size whatever the size
    of the table, and the same rows are chosen on every run.  All rows are kept
    where there are no more than ``rows``.  ``counted`` may give a narrower
    frame to count.  Null keys are left out; more than ``MOST_KEYS`` keys are an error.
    """
    share = hash_share(*by, seed=seed)
    counted = df if counted is None else counted
    if key is None:
        return df.filter(share < rows / max(1, counted.count()))
    rates = counted.filter(F.col(key).isNotNull()).groupBy(key).agg((F.lit(float(rows)) / F.count("*")).alias("_rate"))
    found = rates.limit(MOST_KEYS + 1).collect()
    if len(found) > MOST_KEYS:
        raise ValueError(f"{key} has more than {MOST_KEYS} values")
    known = df.sparkSession.createDataFrame(found, rates.schema)
    return df.join(F.broadcast(known), key).filter(share < F.col("_rate")).drop("_rate")


def with_running_total(df: DataFrame, keys: list[str], order: list[str], value: str, total: str,
                       seed: int = 0, per_key: DataFrame | None = None) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows before this one in its key's shuffled order.

    The order within a key is a seeded hash of the ``order`` columns, so a
    running count or sum needs no single task per key: rows are dealt into
    hash ranges, each range is summed, the few range sums are accumulated, and
    only the rows of one range are ordered together.  The number of ranges
    follows the number of rows.  Keys must not be null.  The columns of ``per_key``,
    which has a row for each key, are added as well; they come with the range
    sums, so that a key with many rows is not joined in one task.
    """
    ranges = max(1, math.ceil(df.count() / RUNNING_ROWS))
    dealt = df.withColumn("_at", hash_share(*order, seed=seed)).withColumn("_range", F.floor(F.col("_at") * ranges))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*keys, "_range").agg(F.sum(value).alias("_sum")) \
        .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    added = [] if per_key is None else [c for c in per_key.columns if c not in keys]
    if per_key is not None:
        starts = starts.join(per_key, keys)
    inside = Window.partitionBy(*keys, "_range").orderBy("_at", *order, value).rowsBetween(Window.unboundedPreceding, -1)
    local = dealt.withColumn("_local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return local.join(starts, [*keys, "_range"]) \
        .select(*df.columns, (F.col("_local") + F.col("_start")).alias(total), *added)
