"""Near-duplicate documents by SimHash, linked through a Gray-order hierarchical index.

Every document gets a 64-bit fingerprint; documents whose fingerprints differ
in few bits are linked, and linked documents form groups.  Copies share a
fingerprint, so only distinct fingerprints are compared.

Two fingerprints that differ in at most ``d`` bits agree on at least two of
``d + 2`` bit fields.  Each pair of fields is a mask; fingerprints with the same
masked bits meet in one bucket.  That is the top of the index, dealt over the
cluster.  Inside a bucket fingerprints are sorted by Gray rank, which puts
similar ones side by side, and packed into a tree whose nodes hold the bits all
their members share.  Two nodes are compared by those bits alone: either they
already differ too much and all their pairs are dropped at once, or they cannot
differ too much and are joined at once, or their children are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 42
BITS = 64
CELL_ROWS = 100_000  # fingerprints compared by one task at a time, on average
FAN_OUT = 8  # children of a node
FRONTIER = 1 << 20  # node pairs compared at a time


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """The 64-bit SimHash of each whole text, as a signed bigint.

    ASCII letters are lower-cased and words end at ASCII white space.  Shingles
    are ``shingle_words`` consecutive words joined by spaces, repeats included;
    a shorter text is one shingle.  A bit is set if it is set in more than half
    of the shingles' XXH64 hashes (seed 42).  Null and blank texts give 0.
    """

    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_simhash(t, shingle_words) for t in texts], dtype="int64")

    return of_texts(text)


def _simhash(text: str | None, size: int) -> int:
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    count = max(1, len(words) - size + 1)
    columns = [words[i:i + count] for i in range(min(size, len(words)))]
    hashes = np.fromiter([digest(b" ".join(s), SEED) for s in zip(*columns)], np.uint64, count)
    votes = np.zeros(BITS, np.int64)
    for i in range(0, count, 1 << 16):  # a part at a time bounds the memory of very long texts
        votes += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view(np.int64)[0])


def field_masks(max_distance: int) -> list[int]:
    """Masks over every pair of ``max_distance + 2`` bit fields, as signed 64-bit numbers."""
    edges = [BITS * i // (max_distance + 2) for i in range(max_distance + 3)]
    fields = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [m - (1 << BITS) if (m := a | b) >> (BITS - 1) else m for a, b in combinations(fields, 2)]


def near_fingerprints(distinct: DataFrame, max_distance: int = 3) -> DataFrame:
    """Links that connect all fingerprints differing in at most ``max_distance`` bits.

    ``distinct`` has one bigint column ``fp`` without repeats.  Returned links
    (``u``, ``v``) span the same groups as all close pairs would, but are no
    more than one for each fingerprint and mask, however many pairs are close.
    """
    masks = field_masks(max_distance)
    cells = max(1, math.ceil(distinct.count() * len(masks) / CELL_ROWS),
                int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("shared"))
                               for i, m in enumerate(masks)]))
    dealt = distinct.select("fp", keys.alias("k")).select("fp", "k.mask", "k.shared") \
        .withColumn("cell", F.pmod(F.xxhash64("mask", "shared"), F.lit(cells)))

    def link(cell: pd.DataFrame) -> pd.DataFrame:
        u, v = _link_buckets(cell["mask"].to_numpy(), cell["shared"].to_numpy(), cell["fp"].to_numpy(), max_distance)
        return pd.DataFrame({"u": u, "v": v})

    return dealt.groupBy("cell").applyInPandas(link, "u long, v long").distinct()


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _settle(root: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := root[root], root):
        root = up
    return root


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of ``a[i]`` and ``b[i]``; ``root`` maps every entry to the first of its group."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        root = _settle(root)
    return root


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``starts[i]`` to ``stops[i]``, exclusive, and the ``i`` of each."""
    sizes = stops - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes), owner


class _Level:
    """Nodes of one height: each covers ``codes[start:stop]`` and keeps the bits that all of these share."""

    def __init__(self, codes: np.ndarray, start: np.ndarray):
        self.start, self.stop = start, np.r_[start[1:], len(codes)]
        self.bits = np.bitwise_and.reduceat(codes, start)
        self.common = ~(np.bitwise_or.reduceat(codes, start) ^ self.bits)

    def children(self, below: "_Level", a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each child of ``a[i]`` with each child of ``b[i]``; a node with itself gives each pair once."""
        first, last = np.searchsorted(below.start, self.start), np.searchsorted(below.start, self.stop)
        left, owner = _ranges(first[a], last[a])
        right, of_left = _ranges(first[b][owner], last[b][owner])
        left = left[of_left]
        once = left <= right
        return left[once], right[once]


def _link_buckets(mask: np.ndarray, shared: np.ndarray, fps: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of the close fingerprints within the buckets (equal ``mask`` and ``shared``) of one cell."""
    codes = fps.view(np.uint64)
    order = np.lexsort((_gray_rank(codes), shared, mask))
    codes, mask, shared = codes[order], mask[order], shared[order]
    first = np.flatnonzero(np.r_[True, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])])
    size = np.diff(np.r_[first, len(codes)])
    codes, size = codes[np.repeat(size > 1, size)], size[size > 1]  # most fingerprints are alone
    if not len(codes):
        return fps[:0], fps[:0]
    first = np.cumsum(size) - size
    bucket = np.repeat(np.arange(len(size)), size)
    root = np.arange(len(codes))
    for turn in range(0, BITS, 8):  # neighbours in the Gray order of turned codes: this alone joins most of a dense group
        turned = codes << np.uint64(turn) | codes >> np.uint64((BITS - turn) % BITS) if turn else codes
        near = np.lexsort((_gray_rank(turned), bucket))
        for step in range(1, 4):
            a, b = near[:-step], near[step:]
            close = (bucket[a] == bucket[b]) & (np.bitwise_count(codes[a] ^ codes[b]) <= limit)
            root = _unite(root, a[close], b[close])

    levels, width = [_Level(codes, root * 0 + np.arange(len(codes)))], 1
    while width < size.max():
        width *= FAN_OUT
        levels.append(_Level(codes, np.flatnonzero((np.arange(len(codes)) - first[bucket]) % width == 0)))
    tops = np.arange(len(levels[-1].start))
    pending = [(len(levels) - 1, tops, tops)]
    while pending:
        height, a, b = pending.pop()
        if len(a) > FRONTIER:
            pending += [(height, a[i:i + FRONTIER], b[i:i + FRONTIER]) for i in range(0, len(a), FRONTIER)]
            continue
        level = levels[height]
        low, high = np.minimum.reduceat(root, level.start), np.maximum.reduceat(root, level.start)
        both = level.common[a] & level.common[b]
        differ = np.bitwise_count((level.bits[a] ^ level.bits[b]) & both)
        joined = (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b])
        a, b, differ, loose = (x[(differ <= limit) & ~joined] for x in (a, b, differ, np.bitwise_count(~both)))
        whole = differ + loose <= limit  # then every pair of their members is close
        for side in (a[whole], b[whole]):
            member, owner = _ranges(level.start[side], level.stop[side])
            root = _unite(root, level.start[a[whole]][owner], member)
        if height and not whole.all():
            pending.append((height - 1, *level.children(levels[height - 1], a[~whole], b[~whole])))
    linked = np.flatnonzero(root != np.arange(len(root)))
    return codes[linked].view(np.int64), codes[root[linked]].view(np.int64)


def components(links: DataFrame) -> DataFrame:
    """The groups that undirected links (``u``, ``v``) form: each linked node and the smallest node of its group.

    In turns every node is tied to the smallest neighbour of its larger and
    of its smaller neighbours, until each group is a star; the number of turns
    grows with the logarithm of a group's size.  Each turn is checkpointed.
    """
    def both_ways(edges: DataFrame) -> DataFrame:
        return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))

    edges = links.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    while True:
        lowest = both_ways(edges).groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        # Larger neighbours of a node move to its smallest neighbour.
        large = edges.join(lowest.withColumnRenamed("u", "v"), "v").select("u", F.col("m").alias("v")).distinct().checkpoint()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        # So do its smaller neighbours, and the node itself.
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(lowest.select("u", F.col("m").alias("v"))).filter("u <> v").distinct().checkpoint()
        moved = small.exceptAll(edges).isEmpty() and edges.exceptAll(small).isEmpty()
        edges = small
        if moved:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("group"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", *, shingle_words: int = 3,
                    max_distance: int = 3) -> DataFrame:
    """``id_col``, ``fp`` (bigint) and ``component_id`` of every document.

    ``component_id`` is the smallest id that the document reaches over links of
    at most ``max_distance`` differing bits, its own included.  Repeated rows
    are returned as they are.  A row without an id is returned, links others,
    but never names a group; if no row of a group has an id, ``component_id`` is null.
    """
    prints = docs.select(F.col(id_col), fingerprint(text, shingle_words).alias("fp")).checkpoint()
    classes = prints.groupBy("fp").agg(F.min(id_col).alias("_first")).checkpoint()
    groups = components(near_fingerprints(classes.select("fp"), max_distance))
    stars = groups.unionByName(groups.select(F.col("group").alias("node"), "group").distinct())
    named = classes.join(stars, classes["fp"] == stars["node"], "left") \
        .select("fp", "_first", F.coalesce("group", "fp").alias("group"))
    smallest = named.groupBy("group").agg(F.min("_first").alias("component_id"))
    ids = named.join(smallest, "group").select("fp", "component_id").checkpoint()
    return prints.join(ids, "fp").select(id_col, "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **parameters: int) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays.

    Documents are told apart by id and text, so unrelated texts that share an id
    all stay, and of repeated rows one does.  Rows without an id all stay.
    """
    own = "_document"
    rows = docs.withColumn(own, F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col), F.xxhash64(text))))
    found = near_duplicates(rows, own, text, **parameters).filter(F.col(own).isNotNull()) \
        .groupBy(own).agg(F.min("component_id").alias("component_id"), F.count("*").alias("_rows")).checkpoint()
    gone = found.filter((F.col(own) != F.col("component_id")) | (F.col("_rows") > 1)).select(own)
    repeated = found.filter((F.col(own) == F.col("component_id")) & (F.col("_rows") > 1)).select(own)
    kept = rows.join(gone, own, "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(rows.join(repeated, own, "left_semi").dropDuplicates([own]))
    return kept.select(*docs.columns)


def as_hex(fp: str | Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))
