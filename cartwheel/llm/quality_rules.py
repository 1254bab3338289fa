"""Document quality from the labels of its lines.

Every line is labelled content or boilerplate by a linear-chain conditional
random field: features of the line and the label of the line before it decide
together, and Viterbi decoding finds the best labelling of the whole text.  A
document is kept if enough of its characters lie in content lines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.common import bounded_sample

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words
CHUNK = 16  # lines of a training sequence
_CAPITALS, _SMALL = bytes(range(65, 91)), bytes(range(97, 123))
_NOTICE = re.compile(rb"licen[sc]ed? |copyright|all rights reserved|cookies?\b|privacy policy|terms of (?:use|service)"
                     rb"|subscribe|newsletter|log ?in\b|sign ?up\b|click here|share this")
FEATURES = ("any line", "under 4 words", "no closing punctuation", "some symbols", "many symbols", "bars", "mostly capitals",
            "doubled marks", "many digits", "repeated words", "mostly repeated words", "seen before", "notice")


def _count(line: bytes, characters: bytes) -> int:
    return len(line) - len(line.translate(None, characters))


def line_features(lines: list[bytes]) -> np.ndarray:
    """One row of 0 and 1 per UTF-8 line, in the order of ``FEATURES``."""
    rows, seen = [], set()
    for line in lines:
        words = line.split()
        size, n, new = max(1, len(line)), max(1, len(words)), len(set(words))
        symbols, capitals = _count(line, SYMBOLS.encode()), _count(line, _CAPITALS)
        rows.append((1, n < 4, line[-1:] not in b".!?:;\"')", symbols * 100 > size, symbols * 20 > size, b" | " in line,
                     capitals > 20 and capitals > _count(line, _SMALL), b"!!" in line or b"??" in line,
                     _count(line, b"0123456789") * 5 > size, new * 10 < n * 7 and n > 9, new * 10 < n * 3 and n > 9,
                     line in seen, bool(_NOTICE.search(line.lower()))))
        seen.add(line)
    return np.array(rows, dtype=np.float64).reshape(len(lines), len(FEATURES))


@dataclass(frozen=True)
class LineModel:
    """Weights for boilerplate against content: of each feature, and of the label pair of neighbouring lines."""

    weights: np.ndarray
    transitions: np.ndarray
    min_content: float = 0.5

    def boilerplate(self, lines: list[bytes]) -> np.ndarray:
        """Viterbi decoding: which lines are boilerplate in the best labelling (content, if all are equal)."""
        scores = (line_features(lines) @ self.weights).tolist()
        (cc, cb), (bc, bb) = self.transitions.tolist()
        content, boiler, back = 0.0, scores[0], []
        for score in scores[1:]:
            back.append((boiler + bc > content + cc, boiler + bb > content + cb))
            content, boiler = max(content + cc, boiler + bc), max(content + cb, boiler + bb) + score
        label = boiler > content
        labels = [label]
        for step in reversed(back):
            label = step[label]
            labels.append(label)
        return np.array(labels[::-1])


def fit_line_model(labelled: DataFrame, text: str = "text", good: str = "quality", by: str = "doc_id", *,
                   rows: int = 3000, min_content: float = 0.5) -> LineModel:
    """Train on about ``rows`` labelled documents, chosen by a hash of their id.

    ``good`` is 1 for good and 0 for bad documents; a bad document's lines
    count as boilerplate, a good one's as content.  The lines that both kinds
    share balance out, and the weights settle on what tells them apart.
    Without documents of both kinds all weights stay 0: every line is content.
    """
    usable = labelled.filter(F.col(text).isNotNull() & F.col(good).isNotNull())
    sample = bounded_sample(usable.select(by, text, good), rows, by, counted=labelled.select(by))
    pieces = []
    for row in sample.orderBy(F.xxhash64(by, text)).toLocalIterator():
        found = line_features([x for x in row[text].encode().split(b"\n") if x.strip()])
        pieces += [(found[i:i + CHUNK], row[good] == 0) for i in range(0, len(found), CHUNK)]
    weights, transitions = _maximise_likelihood(pieces)
    return LineModel(weights, transitions, min_content)


def _maximise_likelihood(pieces: list[tuple[np.ndarray, bool]], steps: int = 100, rate: float = 0.2,
                         penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Gradient ascent on the labels' conditional likelihood; marginals by the forward-backward recursions."""
    weights, transitions = np.zeros(len(FEATURES)), np.zeros((2, 2))
    if len({bad for _, bad in pieces}) < 2:
        return weights, transitions
    x = np.zeros((CHUNK, len(pieces), len(FEATURES)))
    there = np.zeros((CHUNK, len(pieces), 1))
    for i, (found, _) in enumerate(pieces):
        x[:len(found), i], there[:len(found), i] = found, 1
    truth = np.array([[not bad, bad] for _, bad in pieces], dtype=np.float64)
    pairs = there[1:].sum() if CHUNK > 1 else 1
    wanted_pairs = np.einsum("tsk,si,sj->ij", there[1:], truth, truth)
    first, second = [np.zeros(len(FEATURES) + 4) for _ in range(2)]
    for step in range(1, steps + 1):
        local = np.exp(np.stack([np.zeros(x.shape[:2]), np.clip(x @ weights, -30, 30)], axis=2)) * there + (1 - there)
        move = np.exp(transitions)
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[0] = local[0] / local[0].sum(1, keepdims=True)
        for t in range(1, CHUNK):
            ahead = np.where(there[t] > 0, (forward[t - 1] @ move) * local[t], forward[t - 1])
            forward[t] = ahead / ahead.sum(1, keepdims=True)
        for t in range(CHUNK - 2, -1, -1):
            behind = np.where(there[t + 1] > 0, (local[t + 1] * backward[t + 1]) @ move.T, backward[t + 1])
            backward[t] = behind / behind.sum(1, keepdims=True)
        marginal = forward * backward
        marginal /= marginal.sum(2, keepdims=True)
        joint = forward[:-1, :, :, None] * move * (local * backward)[1:, :, None, :]
        joint *= there[1:, :, :, None] / joint.sum((2, 3), keepdims=True)
        slope = np.einsum("tsf,ts->f", x, (truth[:, 1] - marginal[:, :, 1]) * there[:, :, 0]) / there.sum()
        gradient = np.r_[slope, ((wanted_pairs - joint.sum((0, 1))) / pairs).ravel()]
        gradient -= penalty * np.r_[weights, transitions.ravel()]
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient ** 2
        change = rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        weights, transitions = weights + change[:-4], transitions + change[-4:].reshape(2, 2)
    return weights, transitions


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of ``WINDOW`` words found twice or more, the first place included."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(count, np.uint64)
    for i in range(WINDOW):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    places = np.flatnonzero(np.isin(mixed, twice)).tolist()
    windows = [tuple(words[i:i + WINDOW]) for i in places]
    found = Counter(windows)  # equal hashes alone do not count
    inside = np.zeros(len(words) + 1, np.int64)
    for i, window in zip(places, windows):
        if found[window] > 1:
            inside[i] += 1
            inside[i + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(inside)))


def _measure(text: str | None, model: LineModel) -> tuple[int, int, int, int, int, float]:
    content = (text or "").encode("utf-8")
    words, symbols = content.split(), _count(content, SYMBOLS.encode())
    if not words:
        return 0, 0, symbols, 0, 0, 0.0
    lines = [x for x in content.split(b"\n") if x.strip()]
    sizes = np.array(list(map(len, lines)))
    share = sizes[~model.boilerplate(lines)].sum() / sizes.sum()
    return (len(words), len(text) - _count(content, SPACES.encode()), symbols, len(lines) - len(set(lines)),
            _repeated_words(words), float(share))


def judge_quality(text: str | Column, model: LineModel) -> Column:
    """A struct of counts and the share of content for each whole text.

    Words end at ASCII white space.  ``n_words``, ``word_chars`` (characters in
    words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in five-word windows found twice
    or more) and ``content_share`` (by bytes).  All are 0 for null and blank texts,
    but for the symbols.
    """

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_measure(t, model) for t in texts], columns=[
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share"])

    return measure(text)


def base_failed(measured: str = "q") -> Column:
    """Too short, or more than a fifth of the words repeated in passages."""
    return (F.col(f"{measured}.n_words") < 10) | \
        (100 * F.col(f"{measured}.n_repeat_words") > 20 * F.col(f"{measured}.n_words"))


def with_quality(docs: DataFrame, model: LineModel, text: str = "text", quality: str = "q") -> DataFrame:
    """Add the struct ``quality``: the measures of ``judge_quality``, ``base_failed`` and ``kept``."""
    measured = docs.withColumn(quality, judge_quality(text, model))
    kept = ~base_failed(quality) & (F.col(f"{quality}.content_share") >= model.min_content)
    return measured.withColumn(quality, F.struct(f"{quality}.*", base_failed(quality).alias("base_failed"), kept.alias("kept")))
