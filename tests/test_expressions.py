"""The shared rounding and cutoff helpers agree with exact arithmetic."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from cartwheel.functions.expressions import half_up_div, months_back


def exact(num: int, den: int, multiplier: int, scale: int):
    if den == 0:
        return None
    value = Fraction(num * multiplier, den)
    sign = -1 if value < 0 else 1
    units = abs(value) * 10 ** scale  # decide the half-up step on exact rationals
    whole = int(units)
    if units - whole >= Fraction(1, 2):
        whole += 1
    return (sign * Decimal(whole)).scaleb(-scale).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def test_half_up_div_matches_exact_rounding(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(-10**6, 10**6)) for _ in range(3000)]
    pairs += [(23, 40), (1, 8), (-1, 8), (5, 2), (-5, 2), (0, 3), (7, 0), (40005, 1000), (2, 3), (10**15, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", half_up_div("n", "d", 100, 2, 30).alias("pct"),
                    half_up_div("n", "d", 1, 0, 30).alias("whole")).collect()
    for r in got:
        assert r.pct == exact(r.n, r.d, 100, 2), (r.n, r.d, r.pct)
        assert r.whole == exact(r.n, r.d, 1, 0), (r.n, r.d, r.whole)


def test_months_back_rolls_past_month_end():
    assert months_back("2024-08-31", 6) == dt.datetime(2024, 3, 2)
    assert months_back("2025-08-31", 6) == dt.datetime(2025, 3, 3)
    assert months_back("2026-10-01", 12) == dt.datetime(2025, 10, 1)
    assert months_back("2026-03-31", 1) == dt.datetime(2026, 3, 3)
    assert months_back("2026-01-15", 13) == dt.datetime(2024, 12, 15)
