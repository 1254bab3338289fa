"""Prepare a text corpus: identify languages, drop near-duplicates, replace personal data, mix, and encode.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept.  ``run`` applies them to ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import bpe, jobs, language_id, mixing, simhash, surrogates
from cartwheel.session import run_folder

MOST_EPOCHS = 100  # a source of a few documents is not repeated without end


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language cannot be told; a missing ``lang`` is filled in."""
    model = language_id.fit_languages(docs)
    known = docs.withColumn("_found", language_id.predict_language("text", model)).filter("_found.accepted")
    return known.withColumn("lang", F.coalesce("lang", "_found.lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_distance=3)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in the place of personal data; ``n_chars`` follows the new text."""
    masked = surrogates.replace_personal_data(docs, jobs.SURROGATE_KEY)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``epochs``: how often each document is read, so that the corpus has the target weights and none with weight is left out."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))  # different texts can share an id
    levels = {"domain": jobs.domain_of(), "lang": F.col("lang"), "source": F.col("source")}
    taken = mixing.mix(rows, levels, jobs.LANGUAGE_WEIGHTS, share=None, max_epochs=MOST_EPOCHS, id_col="_row")
    epochs = taken.filter("epochs > 0").groupBy("_row").agg(F.max("epochs").alias("epochs"))
    return rows.drop("epochs").join(epochs, "_row").drop("_row")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids (packed little-endian unsigned 32-bit integers) and their number; the text goes, as the ids decode to it."""
    ids = docs.withColumn("token_ids", bpe.encode_text("text", jobs.ranks(spark)))
    return ids.withColumn("n_tokens", bpe.token_count("token_ids")).drop("text")


STAGES = [
    ("identify languages", identify_languages),
    ("drop near-duplicates", drop_near_duplicates),
    ("replace personal data", replace_personal_data),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the shared folder and read again."""
    docs, target = jobs.table(spark, folder, "documents"), run_folder(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
