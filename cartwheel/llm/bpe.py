"""Byte-level byte-pair encoding and decoding.

A text is cut into words by a fixed pattern.  Each distinct word is encoded
once per Python worker: its bytes are folded by merging, again and again, the
neighbouring pair whose join has the lowest rank in the vocabulary.  Decoding
looks up the bytes of each id and concatenates them.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import re
import struct
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The pattern that cuts texts into words, as the rank files expect it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same for the faster standard library; it differs at characters of ``_unusual`` only.
PLAIN_PATTERN = r"""'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
KEPT_BYTES = 64 << 20  # words and ids that a worker remembers, for all its vocabularies together
ENTRY_BYTES = 200  # what a remembered word takes besides its letters and ids
LONG_WORD = 64  # bytes from which a heap finds the next pair


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` rank file: token bytes and their rank, which is also the id.

    The file lies on the machine that runs the program, or in any store that
    Spark reads.  A vocabulary is small enough to go to every task.
    """
    try:
        with open(path, encoding="ascii") as lines:
            rows = [line.split() for line in lines if line.strip()]
    except FileNotFoundError:
        rows = [r.value.split() for r in spark.read.text(path).collect() if r.value.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in rows}


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: the lowest-ranked neighbouring pair is merged first, the leftmost of equals."""
    if word in ranks:
        return [ranks[word]]
    if len(word) >= LONG_WORD:
        return _merge_long(word, ranks)
    none = sys.maxsize
    parts = [word[i:i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i:i + 2], none) for i in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) != none:
        i = pairs.index(lowest)
        parts[i] += parts.pop(i + 1)
        del pairs[i]
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
    return [ranks[p] for p in parts]


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """``merge_bytes`` with a heap of pairs, so that the time stays near the word's length."""
    end = list(range(1, len(word) + 1))  # of the part that starts at an index; 0: merged into an earlier part
    start_of = list(range(-1, len(word)))  # of the part that ends at an index
    heap = [(rank, i, i + 2) for i in range(len(word) - 1) if (rank := ranks.get(word[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle == len(word) or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[i], end[middle], start_of[stop] = stop, 0, i
        if i and (rank := ranks.get(word[start_of[i]:stop])) is not None:
            heapq.heappush(heap, (rank, start_of[i], stop))
        if stop < len(word) and (rank := ranks.get(word[i:end[stop]])) is not None:
            heapq.heappush(heap, (rank, i, end[stop]))
    ids, i = [], 0
    while i < len(word):
        ids.append(ranks[word[i:end[i]]])
        i = end[i]
    return ids


# Finds characters outside the Latin ranges in which both patterns agree.
_beyond_latin = re.compile("[^\x01-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f]").search


def _unusual(text: str) -> bool:
    """Whether the two patterns may differ: numbers other than decimal digits, old separators, unassigned characters."""
    return bool(_beyond_latin(text)) and any(
        c in "\0\x1c\x1d\x1e\x1f" or unicodedata.category(c) in ("Nl", "No", "Cn") for c in set(text))


class WordIds(dict):
    """Remembers the packed ids of words; a new word is encoded when it is first looked up.

    All vocabularies of a worker share ``KEPT_BYTES``; beyond that everything is forgotten and learned again.
    """

    held = 0

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.plain = re.compile(PLAIN_PATTERN).findall
        self.careful = regex.compile(SPLIT_PATTERN).findall
        self.loose_spaces = re.compile(r"\s (?:\s|\Z)").search

    def __missing__(self, chunk: str) -> bytes:
        words = self.plain(chunk)
        if len(words) > 1:
            ids = b"".join([self[w] for w in words])
        else:
            merged = merge_bytes(chunk.encode("utf-8"), self.ranks)
            ids = struct.pack(f"<{len(merged)}I", *merged)
        WordIds.held += len(chunk) + len(ids) + ENTRY_BYTES
        if WordIds.held > KEPT_BYTES:
            for known in (self, *_KNOWN.values()):
                known.clear()
            WordIds.held = 0
        self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if _unusual(text):
            return b"".join([struct.pack(f"<{len(m)}I", *m) for w in self.careful(text)
                             if (m := merge_bytes(w.encode("utf-8"), self.ranks))])
        # No word reaches over a single space between other characters, so texts are cut there first.
        chunks = self.plain(text) if self.loose_spaces(text) else text.replace(" ", "\0 ").split("\0")
        return b"".join(map(self.__getitem__, chunks)) if text else b""


_KNOWN: dict[str, WordIds] = {}  # of this Python worker, by vocabulary


def encode_text(text: str | Column, ranks: dict[bytes, int]) -> Column:
    """Token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    A null text has the ids of the empty text: none.  Every byte must be in
    the vocabulary, as in any byte-level one.
    """
    name = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if name not in _KNOWN:
            _KNOWN[name] = WordIds(ranks)
        words = _KNOWN[name]
        for texts in batches:
            yield pd.Series([words.encode(t or "") for t in texts], dtype=object)

    return encode(text)


def decode_ids(ids: str | Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed token ids stand for; null stays null."""
    longest = max(ranks.values(), default=-1) + 1
    pieces = [b""] * longest
    for token, rank in ranks.items():
        pieces[rank] = token

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        content = np.frombuffer(b"".join(pieces), np.uint8)
        lengths = np.array([len(p) for p in pieces], np.int64)
        starts = np.cumsum(lengths) - lengths
        for packed in batches:
            yield pd.Series([None if p is None else _concatenate(p, content, starts, lengths) for p in packed], dtype=object)

    return decode(ids)


def _concatenate(packed: bytes, content: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> bytes:
    ids = np.frombuffer(packed, "<u4")
    size = lengths[ids]
    ends = np.cumsum(size)
    places = np.repeat(starts[ids] - (ends - size), size)
    return content[places + np.arange(len(places))].tobytes()


def token_count(ids: str | Column) -> Column:
    """How many tokens a packed column of ids holds."""
    return (F.octet_length(ids) / 4).cast("long")
