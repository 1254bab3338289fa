"""Random orders hold every number once, and the subsets that they give are even."""

from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.permutation import permuted


@pytest.mark.parametrize("n", [1, 2, 7, 60, 1000, 10_007])
def test_every_number_once(spark, n):
    rows = spark.range(n).select(permuted("id", n, F.lit(1)).alias("a"), permuted("id", n, F.lit(2)).alias("b")).collect()
    assert sorted(r.a for r in rows) == sorted(r.b for r in rows) == list(range(n))
    assert n < 60 or [r.a for r in rows] != [r.b for r in rows]


def test_pairs_of_products_are_even(spark):
    """Chi-square of how often each pair of 13 numbers comes together: 77 degrees of freedom, below 125 but for one case in 2,500."""
    n, draws = 13, 15_600
    three = F.array(*[permuted(F.lit(j), n, "id") for j in range(3)])
    counts = Counter(p for r in spark.range(draws).select(three.alias("s")).collect() for p in combinations(sorted(r.s), 2))
    expected = 3 * draws / 78
    assert len(counts) == 78 and sum((c - expected) ** 2 / expected for c in counts.values()) < 125
