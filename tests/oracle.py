"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("customers", "products", "shop_orders", "order_items", "reviews", "order_updates", "order_arrivals",
          "shipments", "catalog_groups", "product_groups")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def rows_of_spark(df):
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_rows, duck_rows, ordered=False, columns=None):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    if ordered:
        for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
            assert a == b, f"row {i} differs: spark {a} duckdb {b}"
    else:
        ca, cb = Counter(spark_rows), Counter(duck_rows)
        only_a = list((ca - cb).elements())[:5]
        only_b = list((cb - ca).elements())[:5]
        assert not only_a and not only_b, f"spark-only {only_a} duckdb-only {only_b}"
