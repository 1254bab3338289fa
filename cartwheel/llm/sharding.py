"""Sharding by longest processing time.

Documents with equal texts stay together.  Groups are placed from the largest
to the smallest, each on the shard with the least load so far.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import crc_of, with_running_total

PARCELS = 1000  # for each shard: how finely small groups are dealt


def least_loaded(sizes: dict[str, int], shards: int) -> dict[str, int]:
    """The shard of each item: largest first, always to the least-loaded shard (the lowest number of equals)."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        load, shard = loads[0]
        placed[item] = shard
        heapq.heapreplace(loads, (load + size, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Put every document on a shard so that the shards' sizes are nearly equal.

    Returns ``id_col``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard`` and ``slot`` (gapless from 0 within a shard).  A null text counts
    as the empty one.  Repeated rows each get a slot of their own.

    A group that is larger than a thousandth of a shard is placed by itself.
    There can be at most ``1000 * shards`` of these.  All smaller groups travel
    in as many parcels, by a hash of their text, so what is scheduled in one
    place stays small whatever the size of the table, and shards differ by
    about one parcel unless a single group outweighs a whole shard.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    items = docs.select(F.col(id_col), (F.octet_length(content) + 8).cast("long").alias("size"),
                        crc_of(content).alias("text_crc32"), F.xxhash64(content).alias("_group")).checkpoint()
    groups = items.groupBy("_group").agg(F.sum("size").alias("size")).checkpoint()
    limit = shards * PARCELS
    grain = (groups.agg(F.sum("size")).first()[0] or 0) / limit
    alone, parcel = F.concat(F.lit("g"), F.col("_group")), F.concat(F.lit("p"), F.pmod("_group", F.lit(limit)))
    scheduled = groups.groupBy(F.when(F.col("size") > grain, alone).otherwise(parcel).alias("item")).agg(F.sum("size").alias("size"))
    plan = least_loaded({r["item"]: r["size"] for r in scheduled.toLocalIterator()}, shards)  # at most 2 * limit items
    placed = docs.sparkSession.createDataFrame(list(plan.items()), "_item string, _shard int")
    by_group, by_parcel = (F.broadcast(placed.toDF("_item", name)) for name in ("_own", "_shared"))
    dealt = items.withColumn("_item", alone).join(by_group, "_item", "left") \
        .withColumn("_item", parcel).join(by_parcel, "_item", "left") \
        .select(id_col, "size", "text_crc32", F.coalesce("_own", "_shared").alias("shard"), F.lit(1).cast("long").alias("_one"))
    return with_running_total(dealt, ["shard"], [id_col, "text_crc32"], "_one", "slot") \
        .select(id_col, "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
