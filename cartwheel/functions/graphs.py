"""Connected components and ancestors in graphs given as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.joins import hot_keys, salted_join


def undirected(pairs: DataFrame) -> DataFrame:
    """Both directions of each (u, v) pair, without self loops or repeats."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.filter(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's neighbourhood."""
    low = edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    larger = edges.filter(F.col("v") > F.col("u"))
    out = salted_join(larger, low, "u", hot=hot_keys(larger, "u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return undirected(out)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them.

    Every edge is rewired by its larger end, so nodes without a smaller
    neighbour emit nothing themselves and stay linked through their neighbours.
    """
    smaller = edges.filter(F.col("v") < F.col("u"))
    low = smaller.groupBy("u").agg(F.min("v").alias("m"))
    moved = salted_join(smaller, low, "u", hot=hot_keys(smaller, "u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return undirected(moved.unionByName(low.select("u", F.col("m").alias("v"))))


def components(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Each linked node ``u`` with ``component_id``, the smallest node it reaches over links (``u``, ``v``).

    Alternating large-star and small-star steps (each a group-by and a join
    over the edges, checkpointed every round) turn every component into a star
    around its smallest node in a number of rounds that grows with the
    logarithm of the component size, not with its diameter.
    """
    edges = undirected(links).checkpoint(eager=True)
    for _ in range(max_rounds):
        after_large = _large_star(edges).checkpoint(eager=True)
        after_small = _small_star(after_large).checkpoint(eager=True)
        changed = not (after_small.exceptAll(edges).isEmpty() and edges.exceptAll(after_small).isEmpty())
        edges = after_small
        if not changed:
            return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component_id"))
    raise RuntimeError(f"components are not complete after {max_rounds} rounds")


def circles(parents: DataFrame) -> DataFrame:
    """Each ``node`` whose parent links lead back to it, with ``circle``, the smallest node on its way around.

    ``parents`` holds one row (``node``, ``parent``) a node.  Jumps along the links double in length
    until they only end within circles and have gone all the way around.  Each join meets one row
    a node, so a parent of very many nodes is streamed past, not gathered.
    """
    known = parents.select(F.col("node").alias("parent"), F.col("node").alias("ahead"))
    jumps = parents.join(known, "parent", "left").select("node", "ahead", F.col("node").alias("low"))
    before = None
    while True:
        jumps = jumps.checkpoint()
        reached = jumps.agg(F.countDistinct("ahead"), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if reached == before:
            return jumps.join(jumps.select(F.col("ahead").alias("node")).distinct(), "node", "left_semi") \
                .select("node", F.col("low").alias("circle"))
        before = reached
        onward = jumps.select(F.col("node").alias("ahead"), F.col("ahead").alias("_next"), F.col("low").alias("_low"))
        jumps = jumps.join(onward, "ahead", "left").select("node", F.col("_next").alias("ahead"), F.least("low", "_low").alias("low"))


def ancestors(parents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes above each node, where links may run in circles.

    Returns ``places`` (``node``, ``place``), in which the nodes of a circle share one place,
    and ``above`` (``place``, ``top``): every place at or above a place, itself included.
    So a circle costs as much as one node, not all pairs of its nodes.
    """
    places = parents.select("node").join(circles(parents), "node", "left") \
        .select("node", F.coalesce("circle", "node").alias("place")).checkpoint()
    upper = places.select(F.col("node").alias("parent"), F.col("place").alias("ahead"))
    jumps = parents.join(upper, "parent").join(places, "node").filter("place <> ahead").select("place", "ahead").checkpoint()
    above = places.select("place", F.col("place").alias("top")).distinct()
    while not jumps.isEmpty():
        higher = above.select(F.col("place").alias("ahead"), "top")
        above = above.unionByName(jumps.join(higher, "ahead").select("place", "top")).checkpoint()
        jumps = jumps.join(jumps.select(F.col("place").alias("ahead"), F.col("ahead").alias("_next")), "ahead") \
            .select("place", F.col("_next").alias("ahead")).checkpoint()
    return places, above
