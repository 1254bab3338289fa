"""Ordered computations over groups, against plain Python."""

import statistics

from pyspark.sql import functions as F

from cartwheel.functions.graphs import components
from cartwheel.operators.accounts import pseudonym


def test_components_of_a_chain_and_a_pair(spark):
    links = [(f"n{i:02}", f"n{i + 1:02}") for i in range(20)] + [("x", "y"), ("y", "x"), ("z", "z")]
    found = {r.u: r.component_id for r in components(spark.createDataFrame(links, "u string, v string")).collect()}
    assert found == {**{f"n{i:02}": "n00" for i in range(21)}, "x": "x", "y": "x"}


def test_pseudonyms_are_keyed_hashes(spark):
    import hashlib
    import hmac
    row = spark.createDataFrame([("abc", None)], "a string, b string").select(pseudonym("a", "made-up key").alias("a"), pseudonym(F.col("b"), "k").alias("b")).first()
    assert row.a == hmac.new(b"made-up key", b"abc", hashlib.sha256).hexdigest() and row.b is None
