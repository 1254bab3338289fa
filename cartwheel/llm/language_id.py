"""Language identification by compression.

A text is compressed once per language, each time with a Zstandard dictionary
of raw text in that language.  The language whose dictionary gives the fewest
bytes is the prediction: its dictionary shares the most strings with the text.
If the runner-up is almost as small, the prediction is marked as not accepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import bounded_sample

UNDETERMINED = "und"
BLOCK = 2048  # bytes compressed at a time, so that the dictionary matters throughout a long text
SLICE = 256  # characters that one place of a training text gives to the dictionary
LEVEL = 6
_NOT_LETTERS = re.compile(r"[\W\d_]+")


def plain_letters(text: str) -> str:
    """Lower-case words with single spaces: case, digits and symbols say nothing about the language."""
    return _NOT_LETTERS.sub(" ", text.lower()).strip()


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content dictionary per language, and the least relative margin of an accepted prediction."""

    dictionaries: dict[str, bytes]
    min_margin: float = 0.002

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        out = {}
        for lang, content in self.dictionaries.items():
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            out[lang] = zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False)
        return out


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", by: str = "doc_id", *,
                  rows_per_language: int = 1500, dictionary_bytes: int = 128 * 1024, min_margin: float = 0.002) -> LanguageModel:
    """Build the dictionaries from a bounded sample of labelled documents.

    About ``rows_per_language`` documents of each language are taken by a hash
    of their id.  Each gives a slice from its middle, until a dictionary holds
    ``dictionary_bytes``.  Null languages and texts without letters teach nothing.
    """
    usable = docs.filter(F.col(lang).isNotNull() & F.col(text).isNotNull())
    size = 4 * SLICE
    middle = F.substring(F.col(text), F.greatest(F.lit(1), (F.length(text) / 2 - size / 2).cast("int")), F.lit(size))
    sample = bounded_sample(usable.select(by, lang, middle.alias("_part")), rows_per_language, by, key=lang,
                            counted=docs.filter(F.col(lang).isNotNull()).select(lang))
    parts: dict[str, dict[str, None]] = {}
    for row in sample.orderBy(lang, F.xxhash64(by), "_part").toLocalIterator():
        words = plain_letters(row["_part"])[:SLICE]
        if words:
            parts.setdefault(row[lang], {})[words] = None  # repeated texts count once
    return LanguageModel({k: "\n".join(v).encode()[:dictionary_bytes] for k, v in sorted(parts.items())}, min_margin)


def predict_language(text: str | Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``accepted`` for each whole text.

    ``score`` is the relative margin between the best and the next language, 0
    to 1.  Null texts and texts without a letter get ``und``, score 0, not
    accepted; so does every text if the model knows no language.  Equal sizes
    go to the language whose name sorts first.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = model.compressors()
        for texts in batches:
            yield pd.DataFrame([_classify(t, compressors, model.min_margin) for t in texts],
                               columns=["lang_pred", "score", "accepted"])

    return classify.asNondeterministic()(text)  # else a filter on the result compresses every text again


def _classify(text: str | None, compressors: dict[str, zstandard.ZstdCompressor], least: float) -> tuple[str, float, bool]:
    letters = plain_letters(text or "")
    content = letters.encode("utf-8", "replace")
    if not compressors or not any(map(str.isalpha, letters)):  # ½ and Ⅷ are numbers
        return UNDETERMINED, 0.0, False
    blocks = [content[i:i + BLOCK] for i in range(0, len(content), BLOCK)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors.items())
    if len(sizes) == 1:
        return sizes[0][1], 1.0, True
    margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0]
    return sizes[0][1], margin, margin >= least
