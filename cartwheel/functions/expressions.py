"""Column expressions shared by the reports.

Money is exact: ``decimal(10,2)`` inputs are summed as decimals and ratios are
rounded half up with integer arithmetic, so a one-cent gap or an exact half is
never disturbed by floating point or by double rounding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartwheel.schema import COMPLETED_STATUSES


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_completed(status: str | Column = "status") -> Column:
    """Paid or shipped, compared exactly (case and spaces matter)."""
    return col(status).isin(*COMPLETED_STATUSES)


def month_text(ts: str | Column) -> Column:
    """Calendar month of a timestamp as ``yyyy-MM`` (null stays null)."""
    return F.date_format(col(ts), "yyyy-MM")


def tidy(c: str | Column) -> Column:
    """Text without white space at its ends."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def as_date(value: str | dt.date | dt.datetime) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def midnight(value: str | dt.date | dt.datetime) -> dt.datetime:
    d = as_date(value)
    return dt.datetime(d.year, d.month, d.day)


def months_back(as_of: str | dt.date, months: int) -> dt.datetime:
    """Midnight of ``as_of`` minus ``months`` calendar months.

    The day of month is kept and a day past the target month's end rolls into
    the next month: Aug 31 minus 6 months is Mar 3 (Mar 2 in a leap year).
    """
    d = as_date(as_of)
    index = d.year * 12 + (d.month - 1) - months
    first = dt.date(index // 12, index % 12 + 1, 1)
    return dt.datetime.combine(first + dt.timedelta(days=d.day - 1), dt.time())


def line_amount(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """Exact line value ``quantity x unit_price``; null when either is null."""
    return col(quantity).cast("decimal(12,0)") * col(unit_price)


def money(c: str | Column, precision: int = 20) -> Column:
    """Round half up to cents and type as ``decimal(precision,2)``."""
    return F.round(col(c), 2).cast(f"decimal({precision},2)")


def cents(c: str | Column) -> Column:
    """A money value as a whole number of cents (exact)."""
    return (col(c) * 100).cast("decimal(38,0)")


def half_up_div(num: str | Column, den: str | Column, multiplier: int = 1, scale: int = 2,
                precision: int = 10) -> Column:
    """``round_half_up(multiplier * num / den, scale)`` computed exactly.

    ``num`` and ``den`` must be integral (counts, or money already in cents).
    Ties round away from zero.  A zero or null denominator gives null.
    """
    n = F.abs(col(num)).cast("decimal(38,0)") * F.lit(2 * multiplier * 10 ** scale).cast("decimal(38,0)")
    d = F.abs(col(den)).cast("decimal(38,0)")
    top = n + d
    bottom = d * 2
    quotient = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    sign = F.when((col(num) < 0) != (col(den) < 0), F.lit(-1)).otherwise(F.lit(1))
    scaled = (quotient * sign).cast("decimal(38,0)") / F.lit(10 ** scale)
    return F.when(col(den) != 0, scaled.cast(f"decimal({precision},{scale})"))


def pct(part: str | Column, whole: str | Column, precision: int = 10) -> Column:
    """``100 x part / whole`` rounded half up to 2 places; null when whole is 0."""
    return half_up_div(part, whole, multiplier=100, scale=2, precision=precision)


def seeded_unit(seed: int, salt: str, *keys: str | Column) -> Column:
    """A reproducible draw in [0, 1) from the seed, a purpose label and row keys.

    It depends on nothing but its arguments, so it is stable across partitioning,
    retries and clusters.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(salt), *[col(k).cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("double") / float(16 ** 13)


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal (independent of the session time zone)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value) if len(value) > 10 else midnight(value)
    elif not isinstance(value, dt.datetime):
        value = midnight(value)
    return F.expr(f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'")


def sql_literal(value) -> str:
    """A Python value as a Spark SQL literal (ints, floats, decimals, strings, booleans)."""
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return str(value)
    if isinstance(value, (float,)):
        return repr(value) + "D"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def in_list(column: str, values) -> Column:
    """``column IN (values)`` built in one expression (a long value list stays one JVM call)."""
    values = [v for v in values if v is not None]
    if not values:
        return F.lit(False)
    return F.expr(f"{_ident(column)} IN ({', '.join(sql_literal(v) for v in values)})")


def lookup(column: str, mapping: dict) -> Column:
    """The value ``mapping[column]`` (null when absent), as one map-literal expression."""
    if not mapping:
        return F.lit(None)
    pairs = ", ".join(f"{sql_literal(k)}, {sql_literal(v)}" for k, v in mapping.items())
    return F.expr(f"element_at(map({pairs}), {_ident(column)})")
