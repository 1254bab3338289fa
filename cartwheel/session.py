"""Spark session and shared-folder helpers.

Jobs that must cut lineage or keep state (iterative graph jobs, streams, table
writes made by the ``(spark, folder)`` job wrappers) work under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage; the library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def local_session(app: str = "cartwheel", cores: int = 8, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, memory: str = "12g") -> SparkSession:
    """A local session configured like the cluster jobs expect.

    AQE is on so that small join sides become broadcasts at run time (by measured
    size) and skewed shuffle partitions are split.  ``checkpoint_dir`` is applied
    only when the session has none yet.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_folder(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_folder(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster's shared checkpoint folder, read from the session.

    The configured ``spark.checkpoint.dir`` is preferred (it is stable across
    sessions); otherwise the context's checkpoint folder set at run time.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder and required:
        raise ValueError("spark.checkpoint.dir is not set; jobs that write or checkpoint need a shared folder")
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder.

    Each run gets its own folder, so nothing written earlier is touched.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{shared_folder(spark).rstrip('/')}/cartwheel/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def output_root(spark: SparkSession, job: str) -> str:
    """The stable destination root of ``job`` on the shared folder (versions live below it)."""
    return f"{shared_folder(spark).rstrip('/')}/cartwheel/{job}"
