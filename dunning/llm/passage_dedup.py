"""Remove repeated passages of words by backward search in compressed FM-indexes.

Each shard of passages gets an FM-index: the Burrows-Wheeler transform of its text, kept as
a wavelet tree of bit vectors.  The passages are then streamed through it.  For every place
backward search extends a match to the left, one symbol a step, as long as the range of
suffixes that start with it holds an earlier place.  The lengths reached are the matching
statistics, and matches of 20 words and more are the repeats.

A symbol is a window of 20 words.  Neighbouring windows overlap, so a match of ``n`` symbols
is one of ``n + 19`` words.  A window that occurs once can be in no match and ends a string.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm import sequences
from dunning.llm.common import materialise, read_table
from dunning.llm.repeats import Units, remove_passages, repeated_passages

WIDTH = 20
WORDS = Units(words=True, width=WIDTH, anchor=5)
#: Symbols that a match is followed for; a longer one is found in overlapping pieces.
LONGEST = 64
#: Places of the text that are searched for at once.
STREAMED = 1 << 20


class BitVector:
    """Bits in 64-bit words with counts before each word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.concatenate([bits, np.zeros(64 + -len(bits) % 64, bool)]), bitorder="little")
        self.words = packed.view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """How many bits are set before each of ``ends``."""
        at, rest = ends >> 6, (ends & 63).astype(np.uint64)
        return self.before[at] + np.bitwise_count(self.words[at] & ((np.uint64(1) << rest) - np.uint64(1)))


class RangeMinima:
    """The smallest of ``values[low:high]`` for many ranges at once."""

    def __init__(self, values: np.ndarray):
        self.tables = [values]

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp((high - low).astype(float))[1] - 1  # the largest power of two that fits
        while len(self.tables) <= level.max(initial=0):
            half, last = 1 << len(self.tables) - 1, self.tables[-1]
            self.tables.append(np.minimum(last[:-half], last[half:]))
        smallest = np.empty(len(low), np.int64)
        for i in np.unique(level):
            own = level == i
            smallest[own] = np.minimum(self.tables[i][low[own]], self.tables[i][high[own] - (1 << i)])
        return smallest


class FMIndex:
    """FM-index of a text of symbols from 1 on, in which 0 ends each string."""

    def __init__(self, text: np.ndarray):
        self.order = suffix_order(text)
        self.first_place = RangeMinima(self.order)
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text))])
        rest = text[self.order - 1]
        self.levels = []
        for shift in range(int(text.max(initial=0)).bit_length() - 1, -1, -1):
            bits = (rest >> shift & 1).astype(bool)
            self.levels.append((shift, BitVector(bits), len(bits) - int(bits.sum())))
            rest = np.concatenate([rest[~bits], rest[bits]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first ``ends`` of the transform."""
        begin = np.zeros_like(ends)
        for shift, bits, zeros in self.levels:
            one = (symbols >> shift & 1).astype(bool)
            a, b = bits.ones(begin), bits.ones(ends)
            begin, ends = np.where(one, zeros + a, begin - a), np.where(one, zeros + b, ends - b)
        return ends - begin

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the suffixes that continue ``symbol`` with those of ``low`` to ``high``."""
        base = self.starts[symbols]
        return base + self.rank(symbols, low), base + self.rank(symbols, high)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by doubling; the ends of strings are ordered by place."""
    n = len(text)
    ends = np.cumsum(text == 0)
    rank, width = np.where(text == 0, ends - 1, text + ends[-1]), 1
    while True:
        following = np.concatenate([rank[width:], np.zeros(min(width, n), np.int64)])[:n]
        key = rank * (int(rank.max()) + int(following.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2


def matching_statistics(index: FMIndex, text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Length and first place of the longest match that ends at each of ``ends``.

    ``text`` is the text of the index, and only matches that start earlier in it count.
    One of more than ``LONGEST`` symbols is cut to its last ones.
    """
    length, first = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
    open_, low, high = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), len(text))
    for step in range(LONGEST):
        start = ends[open_] - step
        inside = (start >= 0) & (text[start] > 0)
        open_, start = open_[inside], start[inside]
        low, high = index.extend(text[start], low[inside], high[inside])
        earliest = index.first_place(low, high)
        again = earliest < start
        open_, low, high = open_[again], low[again], high[again]
        if not len(open_):
            break
        length[open_], first[open_] = step + 1, earliest[again]
    return length, first


def repeats_by_backward_search(hashes: np.ndarray, begins: np.ndarray,
                               windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeats among passages: window, number of windows, first occurrence."""
    owner = np.repeat(np.arange(len(windows)), windows)
    places = begins[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    _, names, counts = np.unique(sequences.range_hashes(hashes, places, places + WIDTH), return_inverse=True, return_counts=True)
    repeated = counts > 1
    text = np.zeros(len(owner) + len(windows), np.int64)  # each passage ends with a 0
    slots = np.arange(len(owner)) + owner
    text[slots] = np.where(repeated, np.cumsum(repeated), 0)[names]
    index = FMIndex(text)
    window = np.zeros(len(text), np.int64)
    window[slots] = np.arange(len(owner))
    found = []
    for at in range(0, len(text), STREAMED):
        ends = at + np.flatnonzero(text[at:at + STREAMED])
        length, first = matching_statistics(index, text, ends)
        found.append((ends - length + 1, length, first))
    start, length, first = (np.concatenate(x) for x in zip(*found, strict=True))
    # A match that the next place extends to the right is part of that one.
    longest = (length > 0) & np.append((start[1:] != start[:-1]) | (length[1:] == 0), True)[:len(start)]
    return window[start[longest]], length[longest], window[first[longest]]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by 20 consecutive words that also start earlier.

    "Earlier" is a smaller id, or an earlier place in the same document.  Returns a row per
    input row: ``doc_id``, ``n_units`` (words), ``n_removed``, ``n_spans`` and ``kept``, the
    remaining words joined by single spaces, as UTF-8.  A null text has no words.  Rows
    that repeat an id are compared as one document and cut alike; rows without an id are
    neither cut nor compared.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return remove_passages(docs, repeated_passages(docs, WORDS, repeats_by_backward_search), WORDS)


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is removed of every document, and a digest of what stays."""
    cut = remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return materialise(cut.select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
