"""Joins that stay balanced when one key holds a large share of the rows.

Store data has hot keys: one staple product sits on a tenth of all order lines
and a shared guest account places a few percent of all orders; a single key may
hold far more.  A plain shuffle join sends every row of such a key to one task.

``salted_join`` finds the hot keys of the many-row side (``hot_keys``: at most
``1 / support`` candidates from ``freqItems``, verified by an exact count, so
the list that reaches the driver has a proven size bound), spreads the rows of those keys
over ``buckets`` salt values, and replicates only the matching one-side rows
once per salt value; each hot key gets salt buckets in proportion to its
share of the rows.  Cold keys join unchanged with salt 0.  The salt is a hash
of the row, so a retried task recomputes exactly the same split.

Small one-sides are still turned into broadcast joins by adaptive execution,
which measures their real size at run time; the salted shuffle join is the way
beyond that size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import in_list, lookup

_SALT = "_salt"
TASK_ROWS = 1_000_000  # more are not gathered or sorted by one task


def hot_share(df: DataFrame, rows: int = 0) -> float:
    """The share of ``df``'s about ``rows`` rows from which a key is hot: half of what a task holds on average."""
    return 0.5 / max(2, tasks_for(df, rows))


def hot_keys(df: DataFrame, key: str, support: float | None = None) -> dict:
    """The values of ``key`` held by at least ``support`` (see ``hot_share``) of ``df``'s rows, with their shares."""
    return hot_values(df, [key], support)[key]


def hot_values(df: DataFrame, keys: list[str], support: float | None = None) -> dict[str, dict]:
    """Heavy hitters of several columns with two passes over ``df``: ``{column: {value: share}}``.

    ``freqItems`` proposes at most ``1 / support`` candidates per column in one
    pass without a shuffle; a second pass counts exactly those candidates (all
    other values of a column form one group), so only true heavy hitters are
    returned, never more than ``1 / support`` per column, each with its exact
    share of the column's non-null rows.
    """
    support = support or hot_share(df)
    row = df.select(*keys).stat.freqItems(keys, support).first()
    candidates = {k: [v for v in (row[f"{k}_freqItems"] if row else []) if v is not None] for k in keys}
    if not any(candidates.values()):
        return {k: {} for k in keys}
    hits = F.explode(F.array(*[
        F.struct(F.lit(k).alias("col"), F.col(k).isNull().alias("null"),
                 F.when(in_list(k, candidates[k]), F.col(k).cast("string")).alias("value"))
        for k in keys]))
    counts = (df.select(hits.alias("h")).filter(~F.col("h.null"))
              .groupBy("h.col", "h.value").count().collect())  # at most sum of candidates + one row per column
    out = {}
    for k in keys:
        rows = [r for r in counts if r["col"] == k]
        total = sum(r["count"] for r in rows)
        share = {r["value"]: r["count"] / total for r in rows if r["value"] is not None and r["count"] >= support * total}
        out[k] = {v: share[str(v)] for v in candidates[k] if str(v) in share}
    return out


def salt_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def tasks_for(df: DataFrame, rows: int) -> int:
    """How many tasks ``rows`` rows take: the session's shuffle partitions, or more if those would exceed ``TASK_ROWS``."""
    return max(salt_buckets(df), math.ceil(rows / TASK_ROWS))


def dealt(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, with those of equal ``by`` in one task and ``TASK_ROWS`` in a task on average.

    Adaptive execution joins shuffle partitions until every core has one, however
    many rows that makes.  Above ``TASK_ROWS`` the number of tasks is therefore
    fixed here, and follows the table's size.
    """
    if rows <= TASK_ROWS:
        return df.repartition(*by)
    return df.repartition(tasks_for(df, rows), *by)


def buckets_for(hot: dict | list, partitions: int) -> dict:
    """Salt buckets per hot value: its share of the partitions, at least 2.

    A value holding a share ``s`` of the rows is spread over about ``s x
    partitions`` buckets, so each bucket is about one ordinary partition; the
    replicated one-side rows total at most ``partitions`` plus two per hot value.
    """
    if isinstance(hot, dict):
        return {v: max(2, min(partitions, math.ceil(s * partitions))) for v, s in hot.items()}
    return {v: max(2, partitions) for v in hot}


def salted_join(many: DataFrame, one: DataFrame, on: str, how: str = "inner", *, hot: dict | list | None = None,
                buckets: int | None = None, salt_by: list[str] | None = None, rows: int = 0) -> DataFrame:
    """Equi-join ``many`` to ``one`` on column ``on`` with hot keys spread out.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti`` (``many`` is
    the left side).  ``hot`` maps hot values to their share of ``many``'s rows
    (or lists them); it is computed from ``many`` when not given.  Rows with a
    null key match nothing, so those that the join returns are spread by their hash.
    ``rows`` tells about how many rows a large ``many`` has: if both sides have to be
    shuffled, ``many`` then takes as many tasks as ``one`` is dealt over.
    """
    if hot is None:
        hot = hot_keys(many, on, hot_share(many, rows))
    if not hot and how not in ("left", "left_anti"):
        return many.join(dealt(one, rows, on) if rows > TASK_ROWS else one, on, how)
    per_value = buckets_for(hot, buckets or tasks_for(many, rows))
    size = lookup(on, per_value)
    hot_col: Column = in_list(on, list(per_value))
    row_hash = F.xxhash64(*[F.col(c) for c in (salt_by or many.columns)])
    many_s = many.withColumn(_SALT, F.when(hot_col, F.pmod(row_hash, size))
                              .when(F.col(on).isNull(), F.pmod(row_hash, F.lit(1 << 20))).otherwise(F.lit(0)).cast("int"))
    one_s = one.withColumn(
        _SALT, F.explode(F.when(hot_col, F.sequence(F.lit(0), size.cast("int") - 1)).otherwise(F.array(F.lit(0)))))
    if rows > TASK_ROWS:
        one_s = dealt(one_s, rows, on, _SALT)
    return many_s.join(one_s, [on, _SALT], how).drop(_SALT)
