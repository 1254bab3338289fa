"""Headered UTF-8 CSV import and export of the store tables.

Export writes RFC 4180 CSV: doubled quotes, quoted fields for commas, quotes
and newlines, timestamps with microseconds, money with two decimals, leading
and trailing spaces kept.  A null is an empty unquoted field and empty text is
``""``, so the two stay apart.

Import binds columns by header name, in any order; a missing path, a missing
column or an extra column is an error.  Fields are read as text and converted
with ``try_cast``; ``conversion_failures`` counts the fields that did not
convert, and ``refused_fields`` lists them with their place in the source.  Quoted newlines are legal, so files are parsed whole (``multiLine``);
Spark writes many part files, which keeps the read parallel.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "inferSchema": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "emptyValue": "\u0001\u0002empty\u0002\u0001",
}

# Quoted empty fields are read as this marker and turned back into empty text,
# because Spark's reader otherwise maps them to null like an empty unquoted field.
EMPTY_MARK = READ_OPTIONS["emptyValue"]
RAGGED = "_ragged"  # the record of a row whose fields do not match the header


class SourceError(ValueError):
    """A CSV source is missing or its header does not match the table's columns."""


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV parts under the new folder ``path``."""
    df.write.options(**WRITE_OPTIONS).mode("errorifexists").csv(path)


def _missing_path(error: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(error) or "Path does not exist" in str(error)


def _first_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``header``, the first line of each file; the lines' places are compared, so that no text is sorted."""
    lines = spark.read.text(path).filter("_metadata.file_block_start = 0") \
        .select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    first = lines.groupBy("file").agg(F.min("at").alias("at"))
    return lines.join(F.broadcast(first), ["file", "at"]).select("file", F.col("value").alias("header"))


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The source's files, grouped by their first line."""
    headers = _first_lines(spark, path)
    found: dict[str, list[str]] = {}
    for row in headers.orderBy("file").toLocalIterator():
        found.setdefault(row["header"].removeprefix("\ufeff"), []).append(row["file"])
    return found


def _parsed(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool) -> list[DataFrame]:
    """The source's records as text, with ``RAGGED``: a frame for each order of columns, as every file is bound by its own header."""
    try:
        groups = _files_by_header(spark, path)
    except AnalysisException as error:
        if _missing_path(error):
            raise SourceError(f"missing source: {path}") from error
        raise
    expected = [f.name for f in schema.fields]
    parts = []
    for line, files in (groups or {"": []}).items():
        header = next(csv.reader([line]), [])
        missing = [c for c in expected if c not in header]
        extra = [c for c in header if c not in expected]
        if missing:
            raise SourceError(f"{path}: missing columns {missing}")
        if extra or len(header) != len(expected):
            raise SourceError(f"{path}: extra columns {extra or header}")
        fields = ", ".join(f"`{c}` string" for c in [*header, RAGGED])
        raw = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()) \
            .option("columnNameOfCorruptRecord", RAGGED).schema(fields).csv(files)
        parts.append(raw)
    return parts


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read a headered CSV source as text columns named by ``schema``.

    Files may order their columns differently.  A row with too many or too few
    fields keeps its record in the columns that are not text, where it does not convert.
    """
    return reduce(DataFrame.unionByName, [raw.select(*[_field(f) for f in schema.fields]) for raw in _parsed(spark, path, schema, multi_line)])


FILE, BLOCK, PLACE = "_file", "_block", "_place"  # where a record stands: its file, the part of it, and the order within


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Every record as text with ``RAGGED`` and its place in the source, for ``accepted`` and ``refused_fields``.

    Store the result before you use it: places hold for one reading of the files.
    """
    places = [F.col("_metadata.file_path").alias(FILE), F.col("_metadata.file_block_start").alias(BLOCK), F.monotonically_increasing_id().alias(PLACE)]
    return reduce(DataFrame.unionByName, [raw.select(*[_text(f.name) for f in schema.fields], RAGGED, *places)
                                          for raw in _parsed(spark, path, schema, multi_line)])


def refused(field: T.StructField) -> Column:
    """Whether a field of a text table does not convert to its type."""
    return F.lit(False) if isinstance(field.dataType, T.StringType) else F.col(field.name).isNotNull() & _converted(field).isNull()


def accepted(records: DataFrame, schema: T.StructType) -> DataFrame:
    """The records whose fields all convert, with their types."""
    bad = reduce(Column.__or__, [refused(f) for f in schema.fields], F.col(RAGGED).isNotNull())
    return typed(records.filter(~bad), schema)


def refused_fields(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Each field that does not convert: ``file``, ``record``, ``record_key``, ``column_name`` and ``field_text``.

    ``record`` counts a file's records from 1, without its header, and
    ``record_key`` is the record's first field.  A record with too many or too few fields
    gives one row without column and text, as its fields cannot be told apart.
    """
    field = F.struct(F.lit(None).cast("string").alias("column_name"), F.lit(None).cast("string").alias("field_text"))
    fields = F.array(*[F.when(refused(f), F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("field_text"))) for f in schema.fields])
    bad = records.select(FILE, BLOCK, PLACE, F.col(schema.fields[0].name).alias("record_key"),
                         F.explode(F.when(F.col(RAGGED).isNotNull(), F.array(field)).otherwise(F.array_compact(fields))).alias("f"))
    before = Window.partitionBy(FILE).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    blocks = records.groupBy(FILE, BLOCK).agg(F.min(PLACE).alias("_first"), F.count("*").alias("_size")) \
        .withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0)) - F.col("_first") + 1)
    return bad.join(blocks, [FILE, BLOCK]).select(F.col(FILE).alias("file"), (F.col(PLACE) + F.col("_start")).alias("record"), "record_key", "f.*")


def _text(name: str) -> Column:
    return F.when(F.col(name) == EMPTY_MARK, F.lit("")).otherwise(F.col(name)).alias(name)


def _field(field: T.StructField) -> Column:
    value = _text(field.name)
    if not isinstance(field.dataType, T.StringType):
        value = F.when(F.col(RAGGED).isNotNull(), F.concat(F.lit("ragged row: "), RAGGED)).otherwise(value)
    return value.alias(field.name)


def _converted(field: T.StructField) -> Column:
    """The field's value in its type; null if it does not convert, or only by rounding."""
    value = F.col(field.name).try_cast(field.dataType)
    if isinstance(field.dataType, T.DecimalType):
        return F.when(F.col(field.name).try_cast("decimal(38,18)") == value, value)
    return value


def typed(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert text columns to the schema's types; fields that do not convert become null."""
    return text.select(*[F.col(f.name) if isinstance(f.dataType, T.StringType)
                         else _converted(f).alias(f.name) for f in schema.fields])


def conversion_failures(text: DataFrame, schema: T.StructType) -> DataFrame:
    """One row: per non-text column, the count of non-null fields that do not convert."""
    checks = [F.count_if(F.col(f.name).isNotNull() & _converted(f).isNull()).alias(f.name)
              for f in schema.fields if not isinstance(f.dataType, T.StringType)]
    return text.agg(*checks) if checks else text.limit(1).select(F.lit(0).alias("none"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = True) -> DataFrame:
    """Read a CSV source with the table's declared types (bound by header name)."""
    return typed(read_csv_text(spark, path, schema, multi_line), schema)
