"""Token totals by source, language and tokenizer version, kept up to date by changes.

A batch of changes is summed to signed differences per group and added to a
table of committed batches.  Totals are the sums over that table, so no text is
ever counted again because others changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, docs long, tokens long, batch string, attempt string, parts long"


def signed(changes: DataFrame) -> DataFrame:
    """Differences by group of inserts, deletes and revised counts.

    ``changes`` has ``op``, the ``GROUP`` columns, ``tokens``, and for revisions
    the row's old state in ``old_tokens`` and ``old_tokenizer`` (null: the
    tokenizer stays).  An ``insert`` adds a document, a ``delete`` takes it away
    with its tokens, and a ``revise`` takes the old count away and adds the new.  Null
    counts are 0, null groups are groups of their own, and rows with another ``op`` raise an error.
    """
    def part(tokenizer: str, sign: int, tokens: str):
        return F.struct(F.col(tokenizer).alias("tokenizer"), F.lit(sign).cast("long").alias("docs"),
                        (sign * F.coalesce(F.col(tokens), F.lit(0))).cast("long").alias("tokens"))

    known = changes.withColumn("old_tokenizer", F.coalesce("old_tokenizer", "tokenizer"))
    parts = F.when(F.col("op") == "insert", F.array(part("tokenizer", 1, "tokens"))) \
        .when(F.col("op") == "delete", F.array(part("tokenizer", -1, "tokens"))) \
        .when(F.col("op") == "revise", F.array(part("old_tokenizer", -1, "old_tokens"), part("tokenizer", 1, "tokens"))) \
        .otherwise(F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("op", F.lit("null")))))
    return known.select("source", "lang", F.explode(parts).alias("d")).select("source", "lang", "d.*") \
        .groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))


class TokenTotals:
    """Committed batches under ``folder``, which must be in storage that the whole cluster shares.

    A batch counts once however often it is applied: a second attempt is
    skipped, and if two run at the same time readers take one of them.  Each row
    says how many its attempt has, so an attempt that broke off is never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def committed(self) -> DataFrame:
        """The differences of every batch, from one whole attempt each."""
        try:
            rows = self.spark.read.schema(SCHEMA).parquet(self.folder)
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return self.spark.createDataFrame([], SCHEMA)
        whole = rows.groupBy("batch", "attempt").agg(F.count("*").alias("n"), F.first("parts").alias("parts")) \
            .filter("n = parts").groupBy("batch").agg(F.min("attempt").alias("attempt"))
        return rows.join(whole, ["batch", "attempt"], "left_semi")

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Commit a batch of changes (see ``signed``); False if it was committed before."""
        if not self.committed().filter(F.col("batch") == batch).isEmpty():
            return False
        marker = self.spark.createDataFrame([(0, 0)], "docs long, tokens long")  # so that a batch without changes is committed too
        differences = signed(changes).unionByName(marker, allowMissingColumns=True).checkpoint()
        differences.withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex), "parts": F.lit(differences.count())}) \
            .write.mode("append").parquet(self.folder)
        return True

    def totals(self) -> DataFrame:
        """``docs`` and ``tokens`` by source, language and tokenizer; groups without documents are left out."""
        return self.committed().groupBy(*GROUP).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens")) \
            .filter("docs <> 0 OR tokens <> 0")
