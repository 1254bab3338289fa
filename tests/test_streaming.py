"""Streaming jobs resumed across runs end with the same tables as the one-shot jobs."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest

from cartwheel.operators import quality, repair
from cartwheel.plans import jobs
from cartwheel.schema import ORDER_ITEMS
from cartwheel.sources.tables import Store
from cartwheel.streaming.line_sums import line_sums_stream
from tests.oracle import assert_same, duck, rows_of_duck, rows_of_spark
from cartwheel.operators import reference_sql


def hidden(path):
    """The name under which streams do not see the file yet."""
    return os.path.join(os.path.dirname(path), "." + os.path.basename(path))


def write_chunks(folder, table, order_by, chunks, out):
    """Split a stored table, in arrival order, into numbered Parquet files under ``out``."""
    os.makedirs(out, exist_ok=True)
    con = duckdb.connect()
    n = con.execute(f"SELECT COUNT(*) FROM '{folder}/{table}.parquet'").fetchall()[0][0]
    size = -(-n // chunks)
    paths = []
    for i in range(chunks):
        path = os.path.join(out, f"part-{i:03d}.parquet")
        con.execute(f"COPY (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY {order_by}) AS _rn FROM "
                    f"'{folder}/{table}.parquet') WHERE _rn > {i * size} AND _rn <= {(i + 1) * size} "
                    f"ORDER BY _rn) TO '{hidden(path)}' (FORMAT PARQUET)")
        paths.append(path)
    return paths


def reveal(paths, upto, folder):
    """Make the first ``upto`` chunk files visible to the stream (an atomic rename per file)."""
    for p in paths[:upto]:
        if os.path.exists(hidden(p)):
            os.rename(hidden(p), p)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="cartwheel-stream-")


def drop_rn(df):
    return df.drop("_rn") if "_rn" in df.columns else df


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_sums_equal_a_recount(spark, data_root, scratch, scale):
    folder, src, dest = f"{data_root}/{scale}", os.path.join(scratch, "lines"), os.path.join(scratch, "sums")
    paths = write_chunks(folder, "order_items", "hash(order_item_id, 1)", 4, src)
    reveal(paths, 2, src)
    line_sums_stream(spark, src, dest, max_files_per_trigger=1)
    reveal(paths, 4, src)
    spark.read.parquet(paths[0]).drop("_rn").write.mode("append").parquet(src)  # lines of the first run arrive again
    store = Store(spark, folder)
    sums = line_sums_stream(spark, src, dest, max_files_per_trigger=1)
    assert_same(rows_of_spark(sums), rows_of_spark(quality.line_sums(store)))
    assert_same(rows_of_spark(quality.total_drift(store, sums=sums)), rows_of_duck(duck(folder), reference_sql("total_drift")))
    assert_same(rows_of_spark(repair.repair_order_totals(store, sums=sums)), rows_of_spark(repair.repair_order_totals(store)))


def test_line_sums_count_a_repeated_batch_once(spark, scratch):
    # Made-up lines of one order; the stream's own progress is lost after the first run, so its batch 0 runs again.
    src, dest = os.path.join(scratch, "lines"), os.path.join(scratch, "sums")
    spark.createDataFrame([(1, 7, 1, 2, Decimal("1.50")), (2, 7, 1, None, Decimal("9.00")), (3, None, 1, 1, Decimal("5.00"))], ORDER_ITEMS) \
        .write.parquet(src)
    first = line_sums_stream(spark, src, dest).collect()
    os.rename(os.path.join(dest, "_checkpoint"), os.path.join(dest, "_lost"))
    assert first == line_sums_stream(spark, src, dest).collect() == [(7, Decimal("3.00"), 2)]
