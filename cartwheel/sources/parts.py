"""A stored table in parts, of which a change writes only those it touches.

Every commit adds one small file to the table's log: a row for each part with
the folder that holds it.  Readers take the parts of the latest commit, so they
see the table before or after a change and never a mix.  Folders of earlier
commits stay where they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.sources.versions import read_log

PART = "_part"
MANIFEST = "commit string, part string, folder string, rows long"
NO_PART = ""  # stands for the whole table in the log of a table without rows


class PartedTable:
    """The table under ``root``, which must be in storage that the whole cluster shares.

    Part names are text that a folder can have, as ``2026-01`` or ``17``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def parts(self) -> dict[str, tuple[str, int]]:
        """The folder and the number of rows of each part, as of the latest commit."""
        log = read_log(self.spark, f"{self.root}/_log")
        if log is None:
            return {}
        last = log.agg(F.max("commit")).first()[0]
        rows = log.filter(F.col("commit") == last).collect()  # one small row a part
        return {r["part"]: (r["folder"], r["rows"]) for r in rows if r["part"] != NO_PART}

    def read(self, only: Iterable[str] | None = None) -> DataFrame:
        """The rows of all parts, or of ``only`` some."""
        found = self.parts()
        folders = [found[p][0] for p in (found if only is None else only) if p in found]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, touched: Iterable[str]) -> list[str]:
        """Write the ``touched`` parts anew from ``rows``, whose column ``PART`` names each row's part; returns the parts that have rows.

        A touched part without rows is gone afterwards; all other parts stay as they are.
        """
        stamp = f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"
        folder, columns = f"{self.root}/data-{stamp}", [f.name for f in self.schema.fields]
        rows.select(*columns, PART).hint("rebalance", F.col(PART)) \
            .write.partitionBy(PART).mode("errorifexists").parquet(folder)
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(PART, T.StringType())])).parquet(folder) \
            .groupBy(PART).count().collect()
        kept = {p: at for p, at in self.parts().items() if p not in set(touched)}
        new = {r[PART]: (f"{folder}/{PART}={r[PART]}", r["count"]) for r in written}
        manifest = [(stamp, p, at, n) for p, (at, n) in (kept | new).items()] or [(stamp, NO_PART, "", 0)]
        self.spark.createDataFrame(manifest, MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/_log")
        return sorted(new)
