"""A table folder whose contents are replaced by publishing new versions.

Each write goes to a fresh version folder under the root; publishing appends
one row to the root's commit log (``_commits``).  Readers use the latest
published version, so a replacement is all or nothing and nothing is ever
deleted: an unpublished or superseded version is simply not read.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.errors import AnalysisException


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """A small append-only Parquet log, or None when nothing was written to it yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error):
            return None
        raise


class VersionedRoot:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log(self) -> str:
        return f"{self.root}/_commits"

    def new_version(self) -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        return f"{self.root}/v-{stamp}-{uuid.uuid4().hex[:8]}"

    def publish(self, version: str) -> None:
        row = self.spark.createDataFrame([(version, datetime.now(timezone.utc).replace(tzinfo=None))],
                                         "version string, published_at timestamp_ntz")
        row.coalesce(1).write.mode("append").parquet(self.log)

    def current(self) -> str | None:
        log = read_log(self.spark, self.log)
        if log is None:
            return None
        latest = log.orderBy(F.col("published_at").desc(), F.col("version").desc()).first()
        return latest["version"] if latest else None

    def read(self, table: str) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.parquet(f"{version}/{table}")
