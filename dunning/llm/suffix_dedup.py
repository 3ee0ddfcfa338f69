"""Remove repeated strings with an enhanced suffix array and its tree of common prefixes.

The suffixes that start in the compared passages are sorted, and each gets the length of
the prefix it shares with its neighbour.  A scan with a stack turns these lengths into the
tree of common-prefix intervals.  An interval of at least the minimum length holds all
occurrences of one string, not only neighbours.  If all of them follow the same byte, the
string is part of a longer repeat one byte to the left and is reported with that; what
remains are the maximal repeats.

Suffixes are sorted as sequences of 100-byte windows.  Two suffixes share ``n`` windows if
they share ``n + 99`` bytes, so the tree is the same from 100 bytes on, and a window that
occurs once ends every common prefix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm import sequences
from dunning.llm.common import materialise, read_table
from dunning.llm.repeats import Units, remove_passages, repeated_passages

WIDTH = 100
BYTES = Units(words=False, width=WIDTH, anchor=24)
#: What precedes the occurrences of a string: a unit's hash, or one of these.
PASSAGE_START, SEVERAL = -1, -2


def suffix_array(names: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Order of all suffixes of ``names``, where suffix ``i`` has ``left[i]`` symbols.

    Equal suffixes stay in order of place.
    """
    values, rank = np.unique(names, return_inverse=True)
    width, different = 1, len(values)
    while width < left.max(initial=0):
        following = np.zeros(len(rank), np.int64)
        goes_on = np.flatnonzero(left > width)
        following[goes_on] = rank[goes_on + width] + 1
        values, rank = np.unique(rank * (different + 1) + following, return_inverse=True)
        if len(values) == different:
            break
        width, different = 2 * width, len(values)
    return np.argsort(rank, kind="stable")


def common_prefixes(hashes: np.ndarray, places: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Windows that each suffix shares with the one before it in the array; 0 for the first."""
    most = np.minimum(left[1:], left[:-1])
    low = np.zeros(len(most), np.int64)
    for step in 1 << np.arange(int(most.max(initial=0)).bit_length())[::-1]:
        near = np.flatnonzero(low + step <= most)
        a, b, length = places[1:][near], places[:-1][near], low[near] + step + WIDTH - 1
        same = sequences.range_hashes(hashes, a, a + length) == sequences.range_hashes(hashes, b, b + length)
        low[near[same]] += step
    return np.concatenate([np.zeros(min(len(places), 1), np.int64), low])


def maximal_repeats(order: np.ndarray, common: np.ndarray, before: np.ndarray) -> list[tuple[int, int, list[int]]]:
    """``(length, first occurrence, others)`` for every maximal repeat of a suffix array.

    ``common[i]`` is the prefix length that suffixes ``i - 1`` and ``i`` share, ``before[i]``
    what precedes suffix ``i``.  Where several occurrences go on as a longer repeat, only the
    first of them is listed and the rest stand with the longer one, so that all groups
    together are no longer than the array.
    """
    groups, open_nodes = [], []  # a node is its length and its members, each with what precedes it
    for place, shared, mark in zip(order.tolist(), [*common[1:].tolist(), 0], before.tolist(), strict=False):
        member = (place, mark)
        while open_nodes and open_nodes[-1][0] > shared:
            length, members = open_nodes.pop()
            members.append(member)
            first, marks = min(members)[0], {m for _, m in members}
            if len(marks) > 1 or marks & {PASSAGE_START, SEVERAL}:
                groups.append((length, first, [p for p, _ in members if p != first]))
                member = (first, SEVERAL)
            else:
                member = (first, mark)
        if open_nodes and open_nodes[-1][0] == shared:
            open_nodes[-1][1].append(member)
        elif shared:
            open_nodes.append((shared, [member]))
    return groups


def repeats_by_suffix_array(hashes: np.ndarray, begins: np.ndarray,
                            windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal repeats among passages: window, number of windows, first occurrence."""
    owner = np.repeat(np.arange(len(windows)), windows)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    places = begins[owner] + at
    _, names, counts = np.unique(sequences.range_hashes(hashes, places, places + WIDTH), return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[names] > 1)
    if not len(again):
        return again, again, again
    # A suffix goes on to the next window that occurs once, or to the end of its passage.
    last = np.flatnonzero(np.append((again[1:] != again[:-1] + 1) | (at[again[1:]] == 0), True))
    left = np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(again)) + 1
    order = suffix_array(names[again], left)
    before = np.where(at[again] > 0, (hashes[places[again] - 1] >> np.uint64(1)).astype(np.int64), PASSAGE_START)
    groups = maximal_repeats(order, common_prefixes(hashes, places[again][order], left[order]), before[order])
    sizes = np.array([len(others) for _, _, others in groups], np.int64)
    lengths, firsts = (np.repeat(np.array([g[i] for g in groups], np.int64), sizes) for i in range(2))
    return again[np.array([p for g in groups for p in g[2]], np.int64)], lengths, again[firsts]


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    "Earlier" is a smaller id, or an earlier place in the same document.  Returns a row per
    input row: ``doc_id``, ``n_units`` (bytes), ``n_removed``, ``n_spans`` and ``kept``, the
    remaining bytes (a cut can split a character).  A null text counts as empty.  Rows
    that repeat an id are compared as one document and cut alike; rows without an id are
    neither cut nor compared.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return remove_passages(docs, repeated_passages(docs, BYTES, repeats_by_suffix_array), BYTES)


def documents_without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is removed of every document, and a digest of what stays."""
    cut = remove_repeated_strings(read_table(spark, base_dir, "documents"))
    return materialise(cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
                                  F.sha2("kept", 256).alias("kept_sha256")))
