"""The corpus operators applied to whole tables; each job takes ``(spark, folder)``.

``folder`` holds ``documents.parquet`` (doc_id, text, lang, source), and for some
jobs ``labels.parquet`` (doc_id, quality, toxic) or ``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import (bpe, collocations, language_id, mixing, page_text, prefix_tree, quality_rules, sharding, simhash, surrogates,
                           topk_search, toxicity)
from cartwheel.llm.common import bounded_sample, crc_of

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SURROGATE_KEY = "corpus-surrogates-1"  # keep it secret where real data are replaced: it links surrogates to people
#: Weights of languages in a mixture; any other language weighs 1.
LANGUAGE_WEIGHTS = {"lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
DOMAINS = 4


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _without_share(docs: DataFrame, parts: int, left_out: int) -> DataFrame:
    """The documents whose id does not fall into the share kept for tests."""
    return docs.filter(crc_of("doc_id") % parts != left_out)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them, marked ``held_out``, taught the model nothing."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_languages(_without_share(docs, 3, 1))
    found = docs.select("doc_id", (crc_of("doc_id") % 3 == 1).alias("held_out"), language_id.predict_language("text", model).alias("p"))
    return found.select("doc_id", "held_out", "p.*")


def nearest_vectors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` best inner products for each vector whose id is divisible by 100, over all other vectors."""
    vectors = table(spark, folder, "embeddings").select(F.col("vec_id").cast("long").alias("id"),
                                                        topk_search.quantized("embedding").alias("vec"))
    return topk_search.top_k(vectors.filter("id % 100 = 0"), vectors, k)


def line_model(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> quality_rules.LineModel:
    """Learn boilerplate from about ``rows`` of the labelled documents."""
    chosen = bounded_sample(labels.filter("quality IS NOT NULL").select("doc_id", "quality"), rows, "doc_id", seed=3)
    return quality_rules.fit_line_model(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), rows=rows)


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repeats for every document, and whether it is worth keeping."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = quality_rules.with_quality(docs, line_model(docs, table(spark, folder, "labels")))
    return judged.select("doc_id", "q.n_words", "q.word_chars", "q.n_symbols", "q.n_dup_lines", "q.n_repeat_words",
                         "q.base_failed", "q.kept", "q.content_share")


def domain_of(source: str = "source") -> Column:
    """Sources come without a domain; a hash of their name deals them into a few."""
    return F.concat(F.lit("domain"), F.pmod(F.crc32(F.col(source).cast("binary")), F.lit(DOMAINS)))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document is read when half of the corpus is drawn to the target weights."""
    return mixing.mix(table(spark, folder, "documents"),
                      {"domain": domain_of(), "lang": F.col("lang"), "source": F.col("source")}, LANGUAGE_WEIGHTS, max_epochs=2)


def shards(spark: SparkSession, folder: str, count: int = 24) -> DataFrame:
    """Every document's shard and place in it; shards have nearly equal sizes and equal texts stay together."""
    placed = sharding.shard_documents(table(spark, folder, "documents"), count)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def masked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with surrogates for personal data, and how many were put in."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return surrogates.replace_personal_data(docs, SURROGATE_KEY, count="n_replaced")


def ranks(spark: SparkSession, tokenizers: str | None = None, name: str = RANK_FILE) -> dict[bytes, int]:
    """A vocabulary from the folder ``tokenizers``, by default the one that ``TOKENIZER_DIR`` names."""
    return bpe.read_ranks(spark, f"{tokenizers or os.environ['TOKENIZER_DIR']}/{name}")


def encoded(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's token count, and digests of its ids and of the text decoded from them."""
    vocabulary = ranks(spark, tokenizers)
    ids = table(spark, folder, "documents").select("doc_id", bpe.encode_text("text", vocabulary).alias("ids"))
    both = ids.withColumn("decoded", bpe.decode_ids("ids", vocabulary))
    return both.select("doc_id", bpe.token_count("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the labels, marked ``held_out``, taught the model nothing."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = _without_share(table(spark, folder, "labels").filter("toxic IS NOT NULL"), 5, 0).select("doc_id", "toxic")
    chosen = bounded_sample(labels, 10_000, "doc_id", seed=4)
    words = toxicity.telling_words(docs.join(F.broadcast(chosen), "doc_id"))
    featured = docs.select("doc_id", toxicity.text_features("text", words).alias("features")).checkpoint()
    model = toxicity.fit_toxicity(featured.join(labels, "doc_id"))
    scored = model.score(featured)
    return scored.select("doc_id", (crc_of("doc_id") % 5 == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest id of its group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", simhash.as_hex("fp").alias("fingerprint"), "component_id")


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest-knit phrases of each language, of two to four words seen 30 times or more."""
    return collocations.collocations(table(spark, folder, "documents")).withColumnRenamed("group", "lang")


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One digest for all parts of a sequence, which come one after another."""
    sequence, first, digest = None, None, None
    for batch in batches:
        done = []
        for name, ids in zip(batch["sequence"], batch["conv_ids"]):
            if name != sequence:
                if digest:
                    done.append((first, digest.hexdigest()))
                sequence, first, digest = name, int(ids[0]), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids)).encode())
        yield pd.DataFrame(done, columns=["ends_id", "ends_sha256"])
    if digest:
        yield pd.DataFrame([(first, digest.hexdigest())], columns=["ends_id", "ends_sha256"])


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """The nodes of the conversations' prefix tree, each with a digest of the conversations that end there."""
    nodes, endings = prefix_tree.prefix_tree(conversations)
    digests = endings.repartition("sequence").sortWithinPartitions("sequence", "part") \
        .mapInPandas(_digests, "ends_id long, ends_sha256 string")
    none = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(digests, "ends_id", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)).drop("ends_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = table(spark, folder, "pages").select("page_id", "url", page_text.extract_text("html").alias("text"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
