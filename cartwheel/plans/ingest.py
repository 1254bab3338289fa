"""Loading the five store tables from CSV: all-or-nothing, dry run, and quarantine.

``csv_ingest`` reads each headered CSV source once (columns bound by name).  While
the typed rows are staged, nulls, ranges and unreadable fields are counted; keys and
references are checked on the staged tables.  The five tables - with drifted order
totals repaired - are published only when no check fails.
The tables are published as one new version of the destination root, so a
failed or interrupted load leaves the previously published tables in place.

``ingest_dry_run`` runs the same reading and checks and writes nothing.

``load_readable`` loads what can be read of a delivery and lists each refused
field with its file and record, for the sender to mend.

``quarantine_ingest`` keeps every valid row instead: each key is accepted or
rejected with the first reason that applies, parents before children, and the
accepted rows and the quarantine are written as one version.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.joins import dealt, salted_join
from cartwheel.operators import quality, repair
from cartwheel.schema import CORE_TABLES, FOREIGN_KEYS, PRIMARY_KEYS, SCHEMAS, UNIQUE_COLUMNS
from cartwheel.sources.csv import SourceError, accepted, read_csv_records, read_csv_text, refused, refused_fields, typed
from cartwheel.sources.tables import Store
from cartwheel.sources.versions import VersionedRoot

REPORT_SCHEMA = T.StructType([
    T.StructField("check", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("violations", T.LongType()),
])


class ConversionError(ValueError):
    """A CSV field does not convert to its column's type."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


RATING_RULE = ("rating_range", "reviews.rating")


def _observed(text: DataFrame, table: str, observation: Observation) -> DataFrame:
    """The text table with its types; while its rows pass, each check of single fields is counted."""
    fields = SCHEMAS[table].fields
    checks = [F.count_if(F.col(f.name).isNull()).alias(f"not_null {table}.{f.name}") for f in fields]
    checks += [F.count_if(refused(f)).alias(f"converts {f.name}") for f in fields]
    if table == "reviews":
        checks.append(F.count_if(~F.col("rating").try_cast("int").between(1, 5)).alias(" ".join(RATING_RULE)))
    return typed(text.observe(observation, *checks), SCHEMAS[table])


def stage_sources(spark: SparkSession, sources: dict[str, str], folder: str | None, multi_line: bool = True) -> tuple[Store, dict[str, int]]:
    """Read the five CSV sources once, check their fields on the way, and keep the typed tables.

    They are written under ``folder``, or kept by Spark if there is none.  Returns them with the
    violations of each ``<check> <subject>``; raises on a missing source, column or bad field.
    """
    if missing := [t for t in CORE_TABLES if t not in sources]:
        raise SourceError(f"missing sources: {missing}")
    texts = {t: read_csv_text(spark, sources[t], SCHEMAS[t], multi_line) for t in CORE_TABLES}
    frames, found = {}, {}
    for t, text in texts.items():
        observation = Observation()
        rows = _observed(text, t, observation)
        if folder:
            rows.write.mode("errorifexists").parquet(f"{folder}/{t}")
            frames[t] = spark.read.parquet(f"{folder}/{t}")
        else:
            frames[t] = rows.persist(StorageLevel.MEMORY_AND_DISK)
            frames[t].write.format("noop").mode("overwrite").save()
        counts = {name: n for name, n in observation.get.items() if n}
        failing = {name.split(" ")[1]: n for name, n in counts.items() if name.startswith("converts ")}
        if failing:
            _release(frames)
            raise ConversionError(f"{t}: fields that do not convert: {failing}")
        found |= counts
    return Store.of(spark, **frames), found


def _release(frames: dict[str, DataFrame]) -> None:
    for df in frames.values():
        df.unpersist()


def load_report(store: Store, found: dict[str, int]) -> DataFrame:
    """Every constraint that the staged tables break: (check, subject, violations), with keys and references checked here."""
    parts = []
    for t, c in UNIQUE_COLUMNS:
        keys = store.table(t).select(c).filter(F.col(c).isNotNull())
        repeated = (dealt(keys, store.rows(t), c).groupBy(c).count()
                    .filter(F.col("count") > 1).agg(F.count("*").alias("violations")))
        parts.append(repeated.select(F.lit("duplicate_key").alias("check"), F.lit(f"{t}.{c}").alias("subject"), "violations"))
    parts.append(quality.fk_orphans(store).select(F.lit("foreign_key").alias("check"), F.col("relation").alias("subject"), "violations"))
    rows = [tuple(r) for r in _union(parts).filter(F.col("violations") > 0).collect()]  # one row a constraint
    return store.spark.createDataFrame(rows + [(*name.split(" "), n) for name, n in found.items()], REPORT_SCHEMA)


def ingest_dry_run(spark: SparkSession, sources: dict[str, str], multi_line: bool = True) -> DataFrame:
    """The violations that would block a load of ``sources``; nothing is written."""
    store, found = stage_sources(spark, sources, None, multi_line)
    try:
        return load_report(store, found)
    finally:
        _release(store.frames)


def csv_ingest(spark: SparkSession, sources: dict[str, str], dest: str, tolerance: str = "0.01",
               multi_line: bool = True) -> DataFrame:
    """Load ``sources`` into ``dest`` all or nothing; returns the blocking violations (empty when loaded).

    The tables are staged in a new version, which is published only when no check fails.
    """
    root = VersionedRoot(spark, dest)
    version = root.new_version()
    store, found = stage_sources(spark, sources, f"{version}/staged", multi_line)
    report = load_report(store, found)
    if report.isEmpty():
        for t in CORE_TABLES:
            df = repair.repaired_orders(store, tolerance) if t == "shop_orders" else store.table(t)
            df.write.mode("errorifexists").parquet(f"{version}/{t}")
        root.publish(version)
    return report


def load_readable(spark: SparkSession, sources: dict[str, str], dest: str, multi_line: bool = True) -> DataFrame:
    """Load the readable records of CSV ``sources`` (table name to path) and list every refused field.

    Each source is parsed once, into the version's ``_records``.  The version
    holds the typed tables and ``rejects``, which is returned: ``table_name``
    and the columns of ``sources.csv.refused_fields``.
    """
    root = VersionedRoot(spark, dest)
    version, rejects = root.new_version(), []
    for t, path in sources.items():
        read_csv_records(spark, path, SCHEMAS[t], multi_line).write.mode("errorifexists").parquet(f"{version}/_records/{t}")
        records = spark.read.parquet(f"{version}/_records/{t}")
        accepted(records, SCHEMAS[t]).write.mode("errorifexists").parquet(f"{version}/{t}")
        rejects.append(refused_fields(records, SCHEMAS[t]).select(F.lit(t).alias("table_name"), "*"))
    _union(rejects).write.mode("errorifexists").parquet(f"{version}/rejects")
    root.publish(version)
    return spark.read.parquet(f"{version}/rejects")


QUARANTINE_SCHEMA = "table_name string, row_key string, reason string, rows bigint"


def quarantine_ingest(store: Store, dest: str) -> DataFrame:
    """Accept every valid row, quarantine the rest with the first failing reason; returns the quarantine.

    Per table and key: ``conflicting_key`` (several distinct rows), ``null_field``
    (any null column), ``bad_rating`` (reviews outside 1-5), ``orphan`` (a
    reference without an accepted parent).  Parents are decided first, so
    rejecting a parent rejects its children.
    """
    spark = store.spark
    accepted: dict[str, DataFrame] = {}
    rejected: list[DataFrame] = []
    for t in CORE_TABLES:
        key = PRIMARY_KEYS[t]
        cols = [f.name for f in SCHEMAS[t].fields]
        rows = store.table(t).distinct()
        per_key = rows.groupBy(key).agg(F.count("*").alias("rows"))
        d = salted_join(rows, per_key, key, hot=store.hot(t, key))
        reason = F.when(F.col("rows") > 1, F.lit("conflicting_key")) \
            .when(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols]), F.lit("null_field"))
        if t == "reviews":
            reason = reason.when(~F.col("rating").between(1, 5), F.lit("bad_rating"))
        d = d.withColumn("reason", reason)
        for child, col, parent, parent_col in FOREIGN_KEYS:
            if child != t:
                continue
            parents = accepted[parent].select(F.col(parent_col).alias(col)).distinct().withColumn(f"_ok_{col}", F.lit(True))
            d = salted_join(d, parents, col, "left", hot=store.hot(t, col))
            d = d.withColumn("reason", F.when(F.col("reason").isNull() & F.col(f"_ok_{col}").isNull(),
                                              F.lit("orphan")).otherwise(F.col("reason"))).drop(f"_ok_{col}")
        d = d.persist(StorageLevel.MEMORY_AND_DISK)
        accepted[t] = d.filter(F.col("reason").isNull()).select(*cols)
        rejected.append(d.filter(F.col("reason").isNotNull())
                        .groupBy(F.col(key).cast("string").alias("row_key"))
                        .agg(F.first("reason").alias("reason"), F.first("rows").alias("rows"))
                        .select(F.lit(t).alias("table_name"), "row_key", "reason", F.col("rows").cast("bigint")))
    root = VersionedRoot(spark, dest)
    version = root.new_version()
    for t in CORE_TABLES:
        accepted[t].write.mode("errorifexists").parquet(f"{version}/{t}")
    _union(rejected).write.mode("errorifexists").parquet(f"{version}/quarantine")
    root.publish(version)
    return spark.read.parquet(f"{version}/quarantine")
