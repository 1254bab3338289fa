"""Refreshing a stored table from full deliveries: what is reported, what is written, and what readers see."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.plans.refresh import refresh_orders
from cartwheel.schema import SHOP_ORDERS
from cartwheel.session import run_folder
from cartwheel.sources.parts import PartedTable


def order(key, month, status="paid", customer="c"):
    return (key, customer, dt.datetime(2026, month, 5) if month else None, status, None, None)


def reported(report):
    return {r["month"]: tuple(r)[1:] for r in report.collect()}


@pytest.fixture
def table(spark):
    return PartedTable(spark, run_folder(spark, "test_refresh"), SHOP_ORDERS)


def test_only_parts_that_differ_are_written(spark, table):
    first = [order(1, 1), order(2, 1), order(3, 2), order(4, 3), order(5, None), order(6, 4)]
    assert reported(refresh_orders(table, spark.createDataFrame(first, SHOP_ORDERS))) == \
        {"2026-01": (2, 0, 0, 0), "2026-02": (1, 0, 0, 0), "2026-03": (1, 0, 0, 0), "2026-04": (1, 0, 0, 0), None: (1, 0, 0, 0)}
    before = table.parts()
    # Order 2 loses its status to null, 3 moves to January, 4 goes, 7 comes.
    second = [order(1, 1), order(2, 1, None), order(3, 1), order(5, None), order(6, 4), order(7, 5)]
    earlier = table.read()
    assert reported(refresh_orders(table, spark.createDataFrame(second, SHOP_ORDERS))) == \
        {"2026-01": (0, 0, 2, 1), "2026-03": (0, 1, 0, 0), "2026-04": (0, 0, 0, 1), "2026-05": (1, 0, 0, 0), None: (0, 0, 0, 1)}
    after = table.parts()
    assert {p for p in after if after[p] != before.get(p)} == {"2026-01", "2026-05"} and set(before) - set(after) == {"2026-02", "2026-03"}
    assert sorted(map(tuple, table.read().collect()), key=str) == sorted(second, key=str)
    assert earlier.count() == len(first)  # a reader that started earlier keeps the earlier table
    again = refresh_orders(table, spark.createDataFrame(second, SHOP_ORDERS))
    assert again.agg(F.sum(F.col("inserted") + F.col("deleted") + F.col("updated"))).first()[0] == 0 and table.parts() == after


def test_empty_delivery_empties_the_table(spark, table):
    nothing = spark.createDataFrame([], SHOP_ORDERS)
    assert reported(refresh_orders(table, nothing)) == {}
    refresh_orders(table, spark.createDataFrame([order(1, 1)], SHOP_ORDERS))
    assert reported(refresh_orders(table, nothing)) == {"2026-01": (0, 1, 0, 0)}
    assert table.read().collect() == [] and table.parts() == {}


def test_nulls_in_other_columns_are_told_apart(spark, table):
    one, other = (1, None, None, "x", None, None), (1, "x", None, None, None, None)
    refresh_orders(table, spark.createDataFrame([one], SHOP_ORDERS))
    assert reported(refresh_orders(table, spark.createDataFrame([other], SHOP_ORDERS))) == {None: (0, 0, 1, 0)}
