"""Near-duplicates by 64-bit SimHash fingerprints and BK-trees.

1. A text's fingerprint has those bits set that more than half of its shingle hashes have.
   Texts with equal fingerprints are one class from here on.
2. The 64 bits are cut into ``BLOCKS`` blocks.  Fingerprints that differ in at most
   ``RADIUS`` bits have at least ``BLOCKS - RADIUS`` blocks in common, so every class goes
   to one shard for each choice of that many blocks, named by their content.
3. Each shard becomes a BK-tree: a node's children are keyed by their Hamming distance to
   it.  A search for everything within the radius follows only the edges whose key is
   within the radius of the distance to the node.  Trees travel to the tasks that search
   them by shuffle, as their number grows with the corpus; none is broadcast.
4. A subtree whose fingerprints are all linked to the one searched for is skipped.  Shards
   thus return the links that connect what is similar, never all pairs, and a large group of
   near copies costs little more than its size.

Shards too large for one tree are dealt to slices, see ``near_dedup.pool_links``.  No link is
missed: steps 2 to 4 are exact for every number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.common import attach_groups, materialise, read_table
from dunning.llm.near_dedup import pool_links
from dunning.operators.components import connected_components

SHINGLE = 4
RADIUS = 4
#: More blocks make smaller shards but more of them per text: 15 for 6 blocks, 35 for 7.
BLOCKS = 6
#: Fingerprints in one tree.
TREE = 20_000
SEED = 42
#: Shingles hashed at once, and pairs of fingerprint and node visited at once.
CHUNK, VISITS = 1 << 16, 1 << 22


def fingerprint(text: str | None) -> int:
    """SimHash of a text as an unsigned number; 0 without words.

    A-Z count as a-z.  Shingles repeat as often as they occur; a text of fewer words than a
    shingle has its whole sequence as the only one.
    """
    words = (text or "").encode().lower().split()  # on bytes, both touch ASCII characters only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    width = min(SHINGLE, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes())


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py()) for text in batch.column("text")], np.uint64)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "print": pa.array(prints.view(np.int64))})


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after items ``a`` and ``b`` were linked pairwise; the smallest label stays."""
    while True:
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        if (low == high).all():
            return label
        new = np.arange(len(label))
        np.minimum.at(new, high, low)
        while (further := new[new] != new).any():
            new = np.where(further, new[new], new)
        label = new[label]


class BKForest:
    """BK-trees over 64-bit fingerprints, one for each run of equal ``groups``.

    All trees are built and searched together, a level at a time.  Every node comes before its
    descendants.
    """

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        n = len(values)
        self.values = values
        first = np.r_[True, groups[1:] != groups[:-1]] if n else np.zeros(0, bool)
        self.root = np.maximum.accumulate(np.where(first, np.arange(n), 0))
        self.parent, self.edge = np.full(n, -1), np.zeros(n, np.int64)
        self.levels: list[np.ndarray] = []
        at, falling = self.root.copy(), np.flatnonzero(~first)
        while len(falling):
            distance = np.bitwise_count(values[falling] ^ values[at[falling]]).astype(np.int64)
            places, index, inverse = np.unique(at[falling] * 65 + distance, return_index=True, return_inverse=True)
            children = falling[index]
            self.parent[children], self.edge[children] = places // 65, places % 65
            self.levels.append(children)
            at[falling] = children[inverse]
            falling = falling[at[falling] != falling]
        nodes = np.flatnonzero(~first)
        keys = self.parent[nodes] * 65 + self.edge[nodes]
        order = np.argsort(keys)
        self.keys, self.children = keys[order], nodes[order]

    def _label_spans(self, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The smallest and largest label below and at each node."""
        low, high = label.copy(), label.copy()
        for nodes in reversed(self.levels):
            np.minimum.at(low, self.parent[nodes], low[nodes])
            np.maximum.at(high, self.parent[nodes], high[nodes])
        return low, high

    def links(self, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Links that connect the fingerprints as all pairs within ``radius`` would."""
        n = len(self.values)
        near = np.flatnonzero((self.parent >= 0) & (self.edge <= radius))
        links = [(near, self.parent[near])]
        label = _merge(np.arange(n), near, self.parent[near])
        step = max(1, VISITS // int(np.bincount(self.root, minlength=1).max()))
        for start in range(0, n, step):
            low, high = self._label_spans(label)
            wanted, hits = np.arange(start, min(n, start + step)), []
            node = self.root[wanted]
            while len(wanted):
                # A pair is met when its later member is searched for.
                useful = (node < wanted) & ((low[node] != label[wanted]) | (high[node] != label[wanted]))
                wanted, node = wanted[useful], node[useful]
                distance = np.bitwise_count(self.values[wanted] ^ self.values[node]).astype(np.int64)
                hit = (distance <= radius) & (label[wanted] != label[node])
                hits.append((wanted[hit], node[hit]))
                begin = np.searchsorted(self.keys, node * 65 + np.maximum(distance - radius, 0))
                count = np.searchsorted(self.keys, node * 65 + np.minimum(distance + radius, 64), "right") - begin
                wanted = np.repeat(wanted, count)
                node = self.children[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())]
            a, b = (np.concatenate(side) for side in zip(*hits, strict=True))
            _, one = np.unique(np.minimum(label[a], label[b]) * n + np.maximum(label[a], label[b]), return_index=True)
            links.append((a[one], b[one]))
            label = _merge(label, a[one], b[one])
        return tuple(np.concatenate(side) for side in zip(*links, strict=True))


def _links_in_shards(members: DataFrame) -> DataFrame:
    """Links between the fingerprints (``class_id``) of each ``bundle``."""
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def linked(rows: pd.DataFrame) -> pd.DataFrame:
            prints = rows["class_id"].to_numpy()
            a, b = BKForest(prints.view(np.uint64), rows["bundle"].to_numpy()).links(RADIUS)
            return pd.DataFrame({"a": prints[a], "b": prints[b]})

        rest = pd.DataFrame({"bundle": [], "class_id": []}, dtype=np.int64)
        for batch in batches:
            rows = pd.concat([rest, batch], ignore_index=True)
            last = int(np.searchsorted(rows["bundle"], rows["bundle"].iloc[-1])) if len(rows) else 0
            yield linked(rows[:last])
            rest = rows[last:]
        yield linked(rest)

    return (members.select("bundle", "class_id").repartition("bundle").sortWithinPartitions("bundle", "class_id")
            .mapInPandas(search, "a long, b long").distinct())


def shards_of(prints: DataFrame, column: str) -> DataFrame:
    """``(pool, class_id)``: every fingerprint under each choice of blocks that two similar
    ones may have in common."""
    edges = np.linspace(0, 64, BLOCKS + 1).astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [sum(chosen) for chosen in combinations(blocks, BLOCKS - RADIUS)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    pools = F.array(*[F.xxhash64(F.lit(i), F.col(column).bitwiseAND(F.lit(mask).cast("long"))) for i, mask in enumerate(signed)])
    return prints.select(F.explode(pools).alias("pool"), F.col(column).alias("class_id"))


def similar_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose fingerprints differ in at most ``RADIUS`` bits, over any number of steps.

    Returns a row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id that links lead to.  Null texts and texts without words
    have the fingerprint zero and are linked like any other.  Repeated rows share one result;
    a row without an id is linked too, and its component has no id only if none of its rows has.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = materialise(docs.mapInArrow(_fingerprints, "doc_id long, print long"))
    classes = materialise(rows.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")))
    components = connected_components(pool_links(shards_of(classes, "print"), TREE, _links_in_shards))
    labelled = classes.join(components, F.col("print") == F.col("node"), "left").select(
        "print", "n", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = materialise(labelled.join(smallest, "component").select("print", "n", "component_id"))
    return attach_groups(rows, named, "print", "n", "doc_id", ["component_id"]).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return similar_fingerprints(read_table(spark, base_dir, "documents"))
