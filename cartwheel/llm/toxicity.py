"""Toxicity scores from gradient-boosted trees over a few dense features.

Texts are reduced to densities: insults from a word list and from words that
labelled texts gave away, insults near a second person, disguised spellings,
capitals and punctuation.  Boosted trees score them, and isotonic regression on
rows the trees have not seen turns the scores into probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import bounded_sample, hash_share

# Insults in English, German, French and Spanish.
INSULTS = """
asshole bastard bitch clown coward cretin creep cunt degenerate dickhead disgusting douchebag dumbass fool freak garbage
idiot idiotic imbecile loser lowlife moron moronic pathetic pig retard scum scumbag shithead slut stupid trash vermin whore worthless
abschaum arschloch blöd depp dreckig dumm dummkopf hurensohn idioten missgeburt trottel versager vollidiot wertlos widerlich wichser
abruti connard connasse crétin débile enfoiré idiote imbécile minable ordure raclure salaud salope
asqueroso basura cabrón escoria estúpida estúpido gilipollas idiota imbécil inútil payaso perdedor pendejo puta
""".split()
SECOND_PERSON = """
you your yours yourself du dich dir dein deine deinen ihr euch euer tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros
""".split()
NEAR = 5  # words between an insult and a second person
LEARNED_WORDS = 300
FEATURES = ("listed", "learned", "near second person", "disguised", "capitals", "exclamations", "symbols", "any", "length")

_PUNCTUATION = b"!\"#$%&()*+,./:;<=>?@[\\]^_`{|}~-'"
_PLAIN = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_REST = _PUNCTUATION.translate(None, b"@$*")
_DISGUISE = bytes.maketrans(b"013457@$" + _REST, b"oieastas" + b" " * len(_REST))


def _masked(word: str) -> set[str]:
    """The word with one vowel starred out."""
    return {word[:i] + "*" + word[i + 1:] for i, c in enumerate(word) if c in "aeiou"}


def text_features(text: str | Column, learned: list[str]) -> Column:
    """``FEATURES`` of each whole text as an array of doubles; shares count per hundred words or characters."""
    listed, given, persons = ({w.encode() for w in words} for words in (INSULTS, learned, SECOND_PERSON))
    starred = {m.encode() for w in INSULTS for m in _masked(w)}

    def measure(value: str | None) -> list[float]:
        raw = (value or "").encode("utf-8")
        lower = raw.lower()
        words = lower.translate(_PLAIN).split()
        n, size = max(1, len(words)), max(1, len(raw))
        hits = [i for i, w in enumerate(words) if w in listed]
        taught = sum(map(given.__contains__, words)) if given else 0
        near = sum(not persons.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
        disguised = 0
        if len(lower.translate(None, b"013457@$*")) < len(lower):
            spelled = lower.translate(_DISGUISE).split()
            disguised = max(0, sum(w in listed or w in starred for w in spelled) - len(hits))
        count = lambda characters: size - len(raw.translate(None, characters)) if raw else 0
        return [100 * len(hits) / n, 100 * taught / n, 100 * near / n, 100 * disguised / n, 100 * count(bytes(range(65, 91))) / size,
                100 * count(b"!?") / size, 100 * count(b"#$%&*") / size, math.log1p(len(hits) + taught + disguised), math.log(n)]

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([measure(t) for t in texts], dtype=object)

    return features(text)


def telling_words(labelled: DataFrame, text: str = "text", label: str = "toxic", least: int = 8) -> list[str]:
    """At most ``LEARNED_WORDS`` words that stand in at least ``least`` toxic texts and hardly ever in others."""
    words = F.array_distinct(F.split(F.lower(F.col(text)), r"[^\p{L}\p{M}]+"))
    counts = labelled.select(F.explode(words).alias("word"), F.col(label).alias("bad")).filter("word <> ''") \
        .groupBy("word").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"))
    found = counts.filter((F.col("bad") >= least) & (F.col("bad") > 4 * F.col("good")))
    return [r["word"] for r in found.orderBy(F.desc("bad"), "word").limit(LEARNED_WORDS).collect()]


@dataclass(frozen=True)
class ToxicityModel:
    """Trees and calibration, or a constant ``share`` where the labels did not hold both classes."""

    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float = 0.0

    def score(self, featured: DataFrame, score: str = "score") -> DataFrame:
        """Add ``score`` (0 to 1) to rows with ``features``."""
        if self.trees is None:
            return featured.withColumn(score, F.lit(self.share))
        scored = self.calibration.transform(_margin(self.trees, featured))
        clipped = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("_calibrated")))
        return scored.withColumn(score, clipped).select(*featured.columns, score)


def _margin(trees: GBTClassificationModel, featured: DataFrame) -> DataFrame:
    scored = trees.transform(featured.withColumn("_vector", array_to_vector("features")))
    return scored.withColumn("_margin", vector_to_array("_raw")[1])


def fit_toxicity(featured: DataFrame, label: str = "toxic", by: str = "doc_id", *, rows: int = 20_000) -> ToxicityModel:
    """Train on about ``rows`` labelled rows with ``features``, chosen by a hash of ``by``.

    A quarter of them is kept from the trees and serves the calibration.
    """
    sample = bounded_sample(featured.filter(F.col(label).isNotNull()), rows, by, seed=1) \
        .select(by, "features", F.col(label).cast("double").alias("_label"), (hash_share(by, seed=2) < 0.25).alias("_later")).checkpoint()
    seen = {(r["_later"], r["_label"]) for r in sample.select("_later", "_label").distinct().collect()}
    if len(seen) < 4:
        return ToxicityModel(None, None, sample.agg(F.avg("_label")).first()[0] or 0.0)
    trees = GBTClassifier(featuresCol="_vector", labelCol="_label", predictionCol="_class", maxIter=15, maxDepth=3, stepSize=0.3, seed=7) \
        .setRawPredictionCol("_raw").setProbabilityCol("_probability") \
        .fit(sample.filter("NOT _later").withColumn("_vector", array_to_vector("features")))
    calibration = IsotonicRegression(featuresCol="_margin", labelCol="_label", predictionCol="_calibrated") \
        .fit(_margin(trees, sample.filter("_later")))
    return ToxicityModel(trees, calibration)
