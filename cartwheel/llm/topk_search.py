"""Exact top-k search by distributed histogram selection.

Blocks of queries meet blocks of candidates.  Every pair is scored, but scores
are never kept: each round counts them in a histogram per query, which narrows
the range that holds the query's k-th best score, until that score is known
exactly.  A last round returns only the scores that reach it, and ties are
broken by id.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024  # queries scored together
CANDIDATE_BLOCK = 20_000  # vectors scored together
BINS = 4096  # of a query's histogram in one round


def quantized(vector: str | Column, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of every component as integers; null if the vector or a component is null or not finite."""
    v = F.col(vector) if isinstance(vector, str) else vector
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return F.when(whole, F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def _score(queries: pd.DataFrame, candidates: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inner products of all pairs, which pairs count (not a vector with itself), and the candidates' ids."""
    q, c = (np.array(x["vec"].to_list(), dtype=np.float64) for x in (queries, candidates))
    if len(q[0]) * np.abs(q).max(initial=0) * np.abs(c).max(initial=0) >= 2 ** 53:  # doubles would round
        q, c = q.astype(np.int64), c.astype(np.int64)
    ids = candidates["id"].to_numpy()
    return (q @ c.T).astype(np.int64), queries["id"].to_numpy()[:, None] != ids[None, :], ids


def _histogram(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Counts of each query's scores by bin within its range, from the best bin down to its k-th best score here."""
    out = []
    if len(queries) and len(candidates):
        scores, valid, _ = _score(queries, candidates)
        for q, row, use in zip(queries.itertuples(), scores, valid):
            bins, counts = np.unique((row[use & (row >= q.low) & (row <= q.high)] - q.low) // q.width, return_counts=True)
            needed = np.cumsum(counts[::-1])[::-1] - counts < k  # lower bins cannot hold the k-th best of all
            out.append(pd.DataFrame({"id": q.id, "bin": bins[needed], "n": counts[needed]}))
    return pd.concat(out) if out else pd.DataFrame({"id": [], "bin": [], "n": []}, dtype="int64")


def _winners(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The pairs that reach their query's k-th best score; of ties at that score the k smallest ids."""
    out = []
    if len(queries) and len(candidates):
        scores, valid, ids = _score(queries, candidates)
        for q, row, use in zip(queries.itertuples(), scores, valid):
            at = np.flatnonzero(use & (row >= q.low))
            at = at[np.lexsort((ids[at], -row[at]))][:k]
            out.append(pd.DataFrame({"query_id": q.id, "vec_id": ids[at], "score": row[at]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    Both frames have ``id`` (bigint) and ``vec`` (array of bigint, all of one
    length; null vectors take no part).  Ties go to the smaller id.  An id
    names one vector: a query is never its own answer, and of repeated rows of an
    id the smallest vector counts.  With fewer than ``k`` candidates all are returned, with
    none the result is empty.
    """
    spark = queries.sparkSession
    usable = [x.filter(F.col("id").isNotNull() & F.col("vec").isNotNull()).groupBy(F.col("id").alias("id")).agg(F.min("vec").alias("vec"))
              for x in (queries, candidates)]
    queries, candidates = (x.checkpoint() for x in usable)
    sizes = candidates.agg(F.count("*"), F.max(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x))).first()
    groups = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    cells = max(1, math.ceil(sizes[0] / CANDIDATE_BLOCK), int(spark.conf.get("spark.sql.shuffle.partitions")) // groups)
    everywhere = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    dealt = candidates.select("id", "vec", own(cells).alias("cell"), everywhere("block", groups)).groupBy("block", "cell")

    # No score exceeds the product of the vectors' lengths.
    reach = F.ceil(F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x)) * math.sqrt(sizes[1] or 0.0)).cast("long") + 1
    ranges = queries.select("id", (-reach).alias("low"), reach.alias("high"), F.lit(k).cast("long").alias("missing"))
    while True:
        ranges = ranges.withColumn("width", F.floor((F.col("high") - F.col("low")) / BINS) + 1).checkpoint()
        blocks = queries.join(ranges, "id").select(
            "id", "vec", "low", "high", "width", own(groups).alias("block"), everywhere("cell", cells)).groupBy("block", "cell")
        if ranges.filter("low < high").isEmpty():
            break
        counts = blocks.cogroup(dealt).applyInPandas(lambda q, c: _histogram(q, c, k), "id long, bin long, n long") \
            .groupBy("id", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("id").orderBy(F.desc("bin")))
        kth = counts.withColumn("above", above).join(ranges, "id").filter(F.col("above") >= F.col("missing")) \
            .groupBy("id").agg(F.max(F.struct("bin", (F.col("above") - F.col("n")).alias("better"))).alias("k"))
        edge = F.col("low") + F.col("k.bin") * F.col("width")
        ranges = ranges.join(kth, "id", "left").select(
            "id", F.coalesce(edge, "low").alias("low"),
            F.when(edge.isNull(), F.col("low")).otherwise(F.least(edge + F.col("width") - 1, "high")).alias("high"),  # too few: keep all
            F.coalesce(F.col("missing") - F.col("k.better"), "missing").alias("missing"))
    best = blocks.cogroup(dealt).applyInPandas(lambda q, c: _winners(q, c, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
