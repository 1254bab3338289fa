"""Mixing sources to target weights by hierarchical budgeting.

A tree of domains, languages and sources splits a token budget by weight.  What
a branch cannot supply goes to its siblings first, and only what they cannot
take reaches the level above.  Each leaf then reads its documents in a seeded
order, epoch after epoch, until its budget is used up.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import with_running_total


def word_count(text: str | Column) -> Column:
    """Words of a text by its spaces and line ends, at least one; a null text counts 0."""
    t = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.length(t) - F.length(F.translate(t, " \n\t\r", "")) + 1, F.lit(0)).cast("long")


def split_budget(nodes: DataFrame, parent: list[str], budget: str = "budget") -> DataFrame:
    """Split each parent's budget over its children by ``weight``, none above its ``supply``.

    ``nodes`` has a row per child with its parent's ``budget``.  Children are
    sorted by how soon they run out; those that run out give their whole
    supply, and the rest share what is left by weight.  Children without weight get nothing.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("supply") / F.col("weight"), F.xxhash64(*nodes.columns))
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col(budget) - F.coalesce(F.sum("supply").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(rest)  # tokens a unit of weight if all earlier children run out
    runs_out = F.col("supply") <= F.col("_level") * F.col("weight")
    group = Window.partitionBy(*parent)
    return nodes.filter("weight > 0 AND supply > 0").withColumn("_level", level) \
        .withColumn("_share", F.min(F.when(~runs_out, F.struct(F.col("supply") / F.col("weight"), (-F.col("_level")).alias("down")))).over(group)) \
        .withColumn("given", F.when(runs_out, F.col("supply")).otherwise(F.col("weight") * -F.col("_share.down"))) \
        .drop("_level", "_share")


def leaf_budgets(supplies: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], budget: float) -> DataFrame:
    """The token budget of each leaf: ``levels`` and ``given``.

    ``supplies`` has a row per leaf with its ``supply`` in tokens.  ``weights``
    maps a level to the weights of its values; a value without one weighs 1.
    """
    def weight_of(level: str) -> Column:
        named = weights.get(level, {})
        known = F.create_map(*[F.lit(x) for kv in named.items() for x in kv])[F.col(level)] if named else F.lit(None)
        return F.coalesce(known, F.lit(1.0)).cast("double")

    for level in levels:  # a leaf below a value without weight cannot lend its supply to others
        supplies = supplies.filter(weight_of(level) > 0)
    parents = supplies.sparkSession.createDataFrame([(float(budget),)], "budget double").withColumn("_root", F.lit(0))
    above = ["_root"]
    rooted = supplies.withColumn("_root", F.lit(0))
    for i, level in enumerate(levels):
        path = [*above, level]
        nodes = rooted.groupBy(*path).agg(F.sum("supply").cast("double").alias("supply")).withColumn("weight", weight_of(level))
        parents = split_budget(nodes.join(parents, above), above).select(*path, F.col("given").alias("budget"))
        above = path
    return parents.select(*levels, F.col("budget").alias("given"))


def mix(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[str, Mapping[str, float]], *, share: float | None = 0.5,
        max_epochs: int = 1, seed: int = 0, tokens: Column | None = None, id_col: str = "doc_id") -> DataFrame:
    """How often each document is taken: ``id_col``, the levels' values, ``tokens`` and ``epochs``.

    ``levels`` names the tree's levels from the root down, each with its column
    expression; null values form a branch ``unknown``.  The budget is ``share``
    of all tokens; without a share it is what lets every leaf with weight be read
    at least once and the others as often as their weights ask.  A leaf supplies its tokens at most ``max_epochs`` times.
    In its last epoch a leaf takes documents in seeded order as long as they
    begin within its budget, so it exceeds its budget by less than one
    document.  Documents that are not reached, or have no tokens, have 0
    epochs.  Repeated rows are separate documents.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    count = word_count("text") if tokens is None else tokens
    rows = docs.select(F.col(id_col), count.cast("long").alias("tokens"),
                       *[F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for n, c in zip(names, levels.values())]).checkpoint()
    totals = rows.groupBy(*names).agg(F.sum("tokens").alias("total"))
    supplies = totals.withColumn("supply", F.col("total") * max_epochs)
    named = {n: weights.get(k, {}) for n, k in zip(names, levels)}
    if share is None:
        endless = totals.filter("total > 0").withColumn("supply", F.lit(1e30))
        asked = leaf_budgets(endless, names, named, 1.0).join(totals, names)  # each leaf's part of any budget
        budget = (asked.agg(F.max(F.col("total") / F.col("given"))).first()[0] or 0) * (1 + 1e-9)  # rounding must not cost a document
    else:
        budget = (rows.agg(F.sum("tokens")).first()[0] or 0) * share
    given = leaf_budgets(supplies, names, named, budget)
    plan = totals.join(given, names, "left").select(
        *names, F.floor(F.coalesce("given", F.lit(0.0)) / F.col("total")).alias("_whole"),
        F.coalesce("given", F.lit(0.0)).alias("_given"), "total")
    ordered = with_running_total(rows, names, [id_col], "tokens", "_before", seed, per_key=plan)
    last = (F.col("_before") < F.floor(F.col("_given") - F.col("_whole") * F.col("total"))) & (F.col("_whole") < max_epochs)
    taken = F.when(F.col("tokens") > 0, F.coalesce("_whole", F.lit(0)) + F.coalesce(last.cast("int"), F.lit(0))).otherwise(0)
    return ordered.select(
        id_col, *[F.col(n).alias(k) for n, k in zip(names, levels)], "tokens", taken.cast("int").alias("epochs"))
