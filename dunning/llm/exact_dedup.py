"""Exact duplicates by mergeable counting quotient filters.

Every partition builds a counting quotient filter over the 64-bit fingerprints of its
documents.  The high bits of a fingerprint are its quotient, the others its remainder.  Only
remainders are stored, sorted into runs of equal quotients; one bit per quotient tells whether it has a
run, and one bit per remainder whether its run ends there, which gives the quotients back.
Remainders that occur more than once have a counter.  The filters of all partitions merge without
loss, by adding the counts of equal remainders.  Only fingerprints with a count above one go on
to verification over all bytes, by SHA-256; a fingerprint shared by different texts thus
never joins them.  A text with a million copies costs one counter per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.common import BLANKS, attach_groups, materialise, read_table

#: Fingerprints that one merged block holds on average.
BLOCK_ENTRIES = 1_000_000


_FILTER = ("block long, inner int, slots long, occupied binary, run_ends binary, remainders binary, repeated binary, "
           "counts binary")


def _packed(bits: np.ndarray) -> bytes:
    return np.packbits(bits).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(data, np.uint8), count=n).astype(bool)


def build_filter(prints: np.ndarray, bits: int) -> pd.DataFrame:
    """The counting quotient filter of some 64-bit fingerprints, cut into blocks by their ``bits`` highest bits.

    Within a block as many further bits belong to the quotient as it takes to have about one
    quotient per fingerprint.
    """
    values, counts = np.unique(prints.view(np.uint64), return_counts=True)
    blocks = (values >> np.uint64(64 - bits)).astype(np.int64)
    edges, rows = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1)), []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        own, inner = values[start:end], int(end - start).bit_length() - 1
        rest = 64 - bits - inner
        quotients = ((own >> np.uint64(rest)) & np.uint64((1 << inner) - 1)).astype(np.int64)
        remainders = (own & np.uint64((1 << rest) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-rest // 8)]
        occupied = np.zeros(1 << inner, bool)
        occupied[quotients] = True
        repeated = counts[start:end] > 1
        rows.append((int(blocks[start]), inner, len(own), _packed(occupied), _packed(np.diff(quotients, append=-1) != 0),
                     remainders.tobytes(), _packed(repeated), counts[start:end][repeated].astype(np.int64).tobytes()))
    return pd.DataFrame(rows, columns=[field.split()[0] for field in _FILTER.split(", ")])


def read_filter(row, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of one block, in ascending order, and their counts."""
    rest = 64 - bits - row.inner
    quotients = np.flatnonzero(_unpacked(row.occupied, 1 << row.inner))
    run = np.cumsum(np.concatenate([[False], _unpacked(row.run_ends, row.slots)[:-1]]))
    remainders = np.zeros((row.slots, 8), np.uint8)
    remainders[:, :-(-rest // 8)] = np.frombuffer(row.remainders, np.uint8).reshape(row.slots, -1)
    high = (np.uint64(row.block) << np.uint64(64 - bits)) | (quotients[run].astype(np.uint64) << np.uint64(rest))
    counts = np.ones(row.slots, np.int64)
    counts[_unpacked(row.repeated, row.slots)] = np.frombuffer(row.counts, np.int64)
    return high | remainders.view("<u8").ravel().astype(np.uint64), counts


def repeated_fingerprints(prints: DataFrame, column: str) -> DataFrame:
    """Fingerprints (64-bit ``column``) that occur more than once, with their counts."""
    bits = max(4, (prints.count() // BLOCK_ENTRIES).bit_length() + 1)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [batch[column].to_numpy(np.int64) for batch in batches]
        if parts and sum(map(len, parts)):
            yield build_filter(np.concatenate(parts), bits)

    def merge(blocks: pd.DataFrame) -> pd.DataFrame:
        values, counts = (np.concatenate(side) for side in zip(*[read_filter(row, bits) for row in blocks.itertuples()], strict=True))
        order = np.argsort(values, kind="stable")
        values, counts = values[order], counts[order]
        starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
        totals = np.add.reduceat(counts, starts)
        again = totals > 1
        return pd.DataFrame({column: values[starts][again].view(np.int64), "n_prints": totals[again]})

    blocks = prints.select(column).mapInPandas(build, _FILTER)
    return blocks.groupBy("block").applyInPandas(merge, f"{column} long, n_prints long")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the texts that are identical once all white space is deleted.

    Returns a row per input row: ``doc_id``, ``keep_id`` (the row with the most code
    points in its original text, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text.  A null text counts as empty; all empty texts
    are one group.  Rows without an id are kept only if no row with an id is as long.
    Repeated rows count in ``group_size`` and share one decision.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    normal = F.regexp_replace(text, BLANKS + "+", "")
    rows = materialise(docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(normal).alias("print"),
        F.sha2(normal.cast("binary"), 256).alias("text_sha256"), F.length(text).alias("length")))
    repeated = materialise(repeated_fingerprints(rows, "print"))
    suspects = attach_groups(rows, repeated, "print", "n_prints", "doc_id", ["n_prints"])
    groups = materialise(
        suspects.where(F.col("n_prints").isNotNull()).groupBy("text_sha256")
        .agg(F.min(F.struct((-F.col("length")).alias("rank"), F.col("doc_id").isNull().alias("no_id"),
                            F.col("doc_id").alias("keep_id"))).alias("best"),
             F.count("*").alias("group_size"))
        .select("text_sha256", "best.keep_id", "group_size"))
    found = attach_groups(rows, groups, "text_sha256", "group_size", "doc_id", ["keep_id", "group_size"])
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact-duplicate decision for every document."""
    return duplicate_groups(read_table(spark, base_dir, "documents"))
