"""Random orders of 0..n-1 without a shuffle: each place is computed from its number and a key."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.functions.expressions import col

ROUNDS = 8
MOST_WALKS = 24


def permuted(place: str | Column, n: int, *key: str | Column) -> Column:
    """The number at ``place`` (0..n-1) of the random order of 0..n-1 that ``key`` selects.

    Different places give different numbers, so the first k places are a random
    subset of k.  A number is split into a high and a low half on a grid just
    larger than n; a Feistel network shifts each half in turn by a hash of the other.
    Numbers that land beyond n are sent on through the network.  Few do, so ``MOST_WALKS``
    steps always suffice for small n and fail for larger n with a chance below 1e-30.
    """
    high = math.isqrt(max(n - 1, 0)) + 1
    low = -(-n // high)

    def shift(halves: Column, turn: Column) -> Column:
        h, l = halves["h"], halves["l"]
        moved = lambda half, other, size: F.pmod(half + F.pmod(F.xxhash64(*[col(k) for k in key], turn, other), F.lit(size)), F.lit(size))
        return F.when(turn % 2 == 0, F.struct(moved(h, l, high).alias("h"), l.alias("l"))) \
            .otherwise(F.struct(h.alias("h"), moved(l, h, low).alias("l")))

    def mixed(x: Column) -> Column:
        halves = F.struct(F.floor(x / low).cast("long").alias("h"), F.pmod(x, F.lit(low)).cast("long").alias("l"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, shift, lambda s: s["h"] * low + s["l"])

    walks = min(high * low - n, MOST_WALKS)
    first = mixed(col(place).cast("long"))
    if not walks:
        return first
    return F.aggregate(F.sequence(F.lit(1), F.lit(walks)), first, lambda x, _: F.when(x < n, x).otherwise(mixed(x)))
