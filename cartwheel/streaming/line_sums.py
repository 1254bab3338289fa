"""Line sums per order, kept current while order lines arrive.

Each batch adds two small tables to the ledger: the lines not seen before, and
what they add to the sums of their orders.  An order's sum is the total of these
additions, so neither a new batch nor a report reads the old lines' amounts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.expressions import line_amount
from cartwheel.schema import ORDER_ITEMS
from cartwheel.streaming.jobs import read_stream, run_available
from cartwheel.streaming.ledger import BatchLedger

SEEN = "order_item_id bigint, order_id bigint"
ADDED = "order_id bigint, line_sum decimal(38,2), lines bigint"


def line_sums_stream(spark: SparkSession, source: str, dest: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``order_id``, its exact ``line_sum`` (null if no line has an amount) and its number of ``lines``.

    A line that is delivered again, in the same batch or a later one, adds nothing; nor does
    a batch that runs again after a failure.  Lines without an order are left out.
    """
    ledger = BatchLedger(spark, dest)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if ledger.applied(batch_id):
            return
        lines = batch.filter(F.col("order_id").isNotNull()).select("order_item_id", "order_id", line_amount().alias("amount")).distinct()
        low, high = lines.agg(F.min("order_id"), F.max("order_id")).first()
        seen = ledger.parts("seen", SEEN).filter(F.col("order_id").between(low, high))  # skips files and row groups of other orders
        new = lines.join(seen.select("order_item_id"), "order_item_id", "left_anti").checkpoint()
        ledger.apply(batch_id, {
            "seen": new.select("order_item_id", "order_id").repartitionByRange("order_id", "order_item_id").sortWithinPartitions("order_id"),
            "added": new.groupBy("order_id").agg(F.sum("amount").cast("decimal(38,2)").alias("line_sum"), F.count("*").alias("lines"))})

    run_available(read_stream(spark, source, ORDER_ITEMS, max_files_per_trigger).writeStream.foreachBatch(apply), dest)
    return ledger.parts("added", ADDED).groupBy("order_id").agg(
        F.sum("line_sum").alias("line_sum"), F.sum("lines").alias("lines"))
