"""A space-filling curve over several columns, so that one order of the rows serves lookups by each of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import sql_literal

SAMPLED = 20_000  # values from which the cuts between ranges are taken


def range_cuts(df: DataFrame, columns: list[str], bits: int) -> dict[str, list]:
    """For each column up to ``2 ** bits - 1`` values that cut its rows into ranges of like size."""
    rows = df.select(*columns)
    found = rows.sample(min(1.0, SAMPLED / max(1, rows.count())), seed=1).collect()  # about SAMPLED small rows
    cuts = {}
    for c in columns:
        values = sorted(r[c] for r in found if r[c] is not None)
        cuts[c] = sorted({values[len(values) * i // 2 ** bits] for i in range(1, 2 ** bits)}) if values else []
    return cuts


def range_rank(column: str, cuts: list) -> Column:
    """How many of the ascending ``cuts`` a number or text has reached, found by halving; null counts as 0."""
    def halved(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        return f"IF(`{column}` >= {sql_literal(cuts[middle])}, {halved(middle + 1, high)}, {halved(low, middle)})"
    return F.expr(halved(0, len(cuts)))


def curve_place(df: DataFrame, columns: list[str], bits: int = 6) -> Column:
    """The place of a row on a Z-order curve: the bits of its range in each column, taken in turns.

    Rows near each other on the curve are near in every column, so a file or row
    group of them spans few values of each.
    """
    cuts = range_cuts(df, columns, bits)
    taken = [F.shiftleft(F.shiftright(range_rank(c, cuts[c]), bit).bitwiseAND(1), bit * len(columns) + i)
             for i, c in enumerate(columns) for bit in range(bits)]
    return reduce(Column.bitwiseOR, taken)
