"""Find passages that repeat anywhere in a corpus, and cut them from all but the first.

A *window* is a run of ``width`` units (bytes or words) of one document.  Comparing all
windows of a corpus would shuffle every position of every text.  Instead:

1. Of the short sequences in a window, the one with the smallest hash is its *anchor*.
   Equal windows have equal anchors, and neighbouring windows mostly share theirs.  A
   *segment* is a run of windows with one anchor; there is one for every 8 words or 40
   bytes.  Only anchors that occur twice matter from here on.
2. Equal segments are merged: any but the first repeats it as a whole.
3. The text of each different segment goes to the task of its anchor, where an index over
   all of them (``find_repeats``) finds what repeats and where it occurs first.  An anchor
   with very many different segments is dealt to several tasks, each of which sees a pair
   of blocks, so that every two segments still meet.

The result names all occurrences of a repeated passage with its first one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dunning.llm import sequences
from dunning.llm.common import materialise

#: Different segments of one anchor that a task compares at once.
BLOCK = 20_000
#: Segments that an index holds, unless one anchor has more.
INDEXED = 20_000

#: (unit hashes, first unit of each segment in them, windows in each segment) to the repeats:
#: number of the first window, number of windows, first window of the first occurrence.
FindRepeats = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Units:
    """What documents are made of, the width of a window and of an anchor."""

    words: bool
    width: int
    anchor: int

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Unit hashes, byte starts and ends of units, and each document's first unit."""
        if not self.words:
            places = np.arange(len(data))
            return sequences.byte_values(data), places, places + 1, offsets
        starts, ends, first = sequences.words(data, offsets)
        return sequences.word_hashes(data, starts, ends), starts, ends, first


def _segments(units: Units, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of a document's segments the anchor, a hash of the content, the start, the number of
    windows, and whether the anchor occurs more than once inside (windows may then be equal)."""
    begins = np.arange(len(hashes) - units.anchor + 1)
    short, reach = sequences.range_hashes(hashes, begins, begins + units.anchor), units.width - units.anchor + 1
    anchors = sequences.window_minima(short, reach)
    changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    starts = np.concatenate([[0], changes])
    ends = np.concatenate([changes, [len(anchors)]])
    # A sequence is some window's anchor if it equals the largest minimum of the windows around it.
    edge = np.full(reach - 1, ~np.uint64(0))
    largest = ~sequences.window_minima(np.concatenate([edge, ~anchors, edge]), reach)
    inside = np.zeros(len(starts), bool)
    if np.count_nonzero(largest == short) > len(starts):
        for i, (a, b) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
            inside[i] = np.count_nonzero(short[a:b + reach - 1] == anchors[a]) > 1
    return anchors[starts], sequences.range_hashes(hashes, starts, ends + units.width - 1), starts, ends - starts, inside


def _all_segments(docs: DataFrame, units: Units) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for first, data, offsets in sequences.chunks(batch.column("text")):
                hashes, _, _, bounds = units.split(data, offsets)
                parts, owners = [], []
                for i in np.flatnonzero(np.diff(bounds) >= units.width):
                    parts.append(_segments(units, hashes[bounds[i]:bounds[i + 1]]))
                    owners.append(np.full(len(parts[-1][0]), ids[first + i]))
                if parts:
                    anchor, content, start, windows, inside = (np.concatenate(x) for x in zip(*parts, strict=True))
                    yield pa.record_batch({
                        "anchor": anchor.view(np.int64), "content": content.view(np.int64),
                        "doc_id": np.concatenate(owners).astype(np.int64), "start": start, "windows": windows,
                        "inside": inside})

    return docs.where(F.col("doc_id").isNotNull()).mapInArrow(
        cut, "anchor long, content long, doc_id long, start long, windows long, inside boolean")


def _slices(segments: DataFrame, docs: DataFrame, units: Units) -> DataFrame:
    """Add each segment's own text, one row per segment."""
    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("segments")
            flat, counts = lists.flatten(), np.diff(lists.offsets.to_numpy())
            bundles, start, windows = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            bounds = np.concatenate([[0], np.cumsum(counts)])
            for first, data, offsets in sequences.chunks(batch.column("text")):
                _, begins, ends, own = units.split(data, offsets)
                rows = slice(bounds[first], bounds[first + len(offsets) - 1])
                doc = np.repeat(np.arange(len(offsets) - 1), counts[first:first + len(offsets) - 1])
                left, right = own[doc] + start[rows], own[doc] + start[rows] + windows[rows] + units.width - 1
                fits = right <= own[doc + 1]
                raw = data.tobytes()
                text = [raw[a:b] for a, b in zip(begins[left[fits]].tolist(), ends[right[fits] - 1].tolist(), strict=True)]
                yield pa.record_batch({
                    "bundle": bundles[rows][fits], "doc_id": batch.column("doc_id").take(pa.array(first + doc[fits])),
                    "start": start[rows][fits], "windows": windows[rows][fits], "text": pa.array(text, pa.binary())})

    listed = segments.groupBy("doc_id").agg(F.collect_list(F.struct("bundle", "start", "windows")).alias("segments"))
    return docs.join(listed, "doc_id").select("doc_id", "text", "segments").mapInArrow(
        take, "bundle long, doc_id long, start long, windows long, text binary")


def _indexes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join batches sorted by bundle until they fill an index; bundles stay whole."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= INDEXED:
            rows = pd.concat(held, ignore_index=True)
            last = int(np.searchsorted(rows["bundle"].to_numpy(), rows["bundle"].iloc[-1]))
            if last:
                yield rows.iloc[:last]
            held = [rows.iloc[last:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def repeated_passages(docs: DataFrame, units: Units, find_repeats: FindRepeats) -> DataFrame:
    """Passages of at least one window that also start earlier.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``start``, ``length`` (in
    units), ``of_doc`` and ``of_start``, the first occurrence; rows with the same first
    occurrence are one group.  A longer passage can come in several overlapping rows.
    """
    by_anchor, by_content = Window.partitionBy("anchor"), Window.partitionBy("anchor", "content")
    place = F.struct("doc_id", "start")
    segments = materialise(
        _all_segments(docs, units).repartition("anchor")
        .withColumn("n", F.count("*").over(by_anchor)).where("n > 1 or inside").drop("n")
        .withColumn("first", F.min(place).over(by_content)))
    again = segments.where(place != F.col("first")).select(
        "doc_id", "start", (F.col("windows") + units.width - 1).alias("length"),
        F.col("first.doc_id").alias("of_doc"), F.col("first.start").alias("of_start"))
    different = (
        segments.where(place == F.col("first")).withColumn("n", F.count("*").over(by_anchor)).where("n > 1 or inside")
        .withColumn("blocks", F.ceil(F.col("n") / BLOCK)).withColumn("block", F.pmod(F.xxhash64("content"), "blocks")))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.xxhash64(
        "anchor", F.least("block", other), F.greatest("block", other)))
    texts = _slices(different.select("doc_id", "start", "windows", F.explode(pairs).alias("bundle")), docs, units)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _indexes(batches):
            # A segment can come with several pairs of blocks.
            rows = rows.drop_duplicates(["doc_id", "start", "text"]).sort_values(["doc_id", "start"], ignore_index=True)
            sizes = np.array([len(t) for t in rows["text"]])
            data = np.frombuffer(b"".join(rows["text"]), np.uint8)
            hashes, _, _, begins = units.split(data, np.concatenate([[0], np.cumsum(sizes)]))
            windows = rows["windows"].to_numpy()
            window, length, first = find_repeats(hashes, begins[:-1], windows)
            owner = np.repeat(np.arange(len(rows)), windows)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + rows["start"].to_numpy()[owner]
            ids = rows["doc_id"].to_numpy()
            yield pd.DataFrame({
                "doc_id": ids[owner[window]], "start": place[window], "length": length + units.width - 1,
                "of_doc": ids[owner[first]], "of_start": place[first]})

    found = texts.repartition("bundle").sortWithinPartitions("bundle").mapInPandas(
        index, "doc_id long, start long, length long, of_doc long, of_start long")
    return again.union(materialise(found))


def remove_passages(docs: DataFrame, passages: DataFrame, units: Units) -> DataFrame:
    """Cut passages from texts.

    Returns ``doc_id``, ``n_units``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept``, the rest: bytes strung together, or words joined by one space.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("spans")
            flat, counts = lists.flatten(), np.diff(lists.offsets.to_numpy())
            start, length = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(2))
            bounds = np.concatenate([[0], np.cumsum(counts)])
            for first, data, offsets in sequences.chunks(batch.column("text")):
                _, begins, ends, own = units.split(data, offsets)
                n = len(offsets) - 1
                rows = slice(bounds[first], bounds[first + n])
                base = np.repeat(own[:-1], counts[first:first + n])
                limit = np.repeat(own[1:], counts[first:first + n])
                change = np.zeros(len(begins) + 1, np.int64)
                np.add.at(change, np.minimum(base + start[rows], limit), 1)
                np.add.at(change, np.minimum(base + start[rows] + length[rows], limit), -1)
                gone = np.cumsum(change[:-1]) > 0
                total = np.concatenate([[0], np.cumsum(gone)])
                heads = gone.copy()
                heads[1:] &= ~gone[:-1]
                inner = own[:-1][own[:-1] < len(gone)]
                heads[inner] = gone[inner]
                spans = np.concatenate([[0], np.cumsum(heads)])
                raw, kept = data.tobytes(), []
                for i in range(n):
                    stay = np.flatnonzero(~gone[own[i]:own[i + 1]]) + own[i]
                    if not units.words:
                        kept.append(data[stay].tobytes() if len(stay) < own[i + 1] - own[i] else raw[own[i]:own[i + 1]])
                    elif len(stay) < own[i + 1] - own[i]:
                        kept.append(b" ".join([raw[a:b] for a, b in zip(begins[stay].tolist(), ends[stay].tolist(), strict=True)]))
                    else:
                        kept.append(b" ".join(raw[offsets[i]:offsets[i + 1]].split()))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(first, n), "n_units": np.diff(own).astype(np.int64),
                    "n_removed": total[own[1:]] - total[own[:-1]], "n_spans": spans[own[1:]] - spans[own[:-1]],
                    "kept": pa.array(kept, pa.binary())})

    listed = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    joined = docs.join(listed, "doc_id", "left").select("doc_id", "text", F.coalesce(
        "spans", F.expr("cast(array() as array<struct<start: long, length: long>>)")).alias("spans"))
    return joined.mapInArrow(cut, "doc_id long, n_units long, n_removed long, n_spans long, kept binary")
