"""Near-duplicates by an inverted join of MinHash signature coordinates.

1. Every text becomes a set of five-word shingles and a MinHash signature.  Two texts
   agree in a coordinate with a probability equal to the similarity of their sets.
   Texts with equal sets are one class from here on.
2. Classes are posted under (coordinate, value) pairs.  Near-duplicates agree in at least
   ``POSTED_MATCHES`` of the ``POSTED`` coordinates, so it is enough to post a class under
   all but ``POSTED_MATCHES - 1`` of them (the prefix), in an order common to all classes.
   That order puts the most frequent values last: what a passage quoted everywhere adds to
   a signature is skipped, and no posting list grows with it.
3. In each posting list collisions are counted over whole signatures.  Lists give links
   that connect what agrees in ``MATCHES`` coordinates, never all pairs.  The connected
   classes are the candidates for one another.
4. Candidates are compared on their full shingle sets.  Again only the links that connect
   the similar ones are returned.

Posting lists and candidate groups too large for one task are dealt to slices.  A few
representatives go to every slice, which connects most members in one pass over them.
Members left outside the largest connected part then meet all others, so that no link is
missed.  Only a group with very many of these costs more than its size.

A pair at the threshold is missed in step 2 or 3 with a probability of about one in a
million; step 4 is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm import sequences
from dunning.llm.common import attach_groups, materialise, read_table, sorted_groups
from dunning.operators.components import connected_components

SHINGLE = 5
SIMILARITY = 75  # per cent
COORDINATES, MATCHES = 64, 31
POSTED, POSTED_MATCHES = 32, 12
#: So many of the most frequent (coordinate, value) pairs are posted last.
FREQUENT = 50_000
#: Members of a candidate group, and classes of a posting list, that a task compares at once.
BLOCK, POSTED_BLOCK = 2_000, 20_000
#: Members of a larger group that go to all its slices, on average.
REPRESENTATIVES = 64

_FACTORS = sequences.mix(np.arange(1, COORDINATES + SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, hashes, offsets)``: the sorted distinct shingles of each row.

    A text of fewer words than a shingle has its whole sequence as the only one.
    """
    for first, data, offsets in sequences.chunks(texts):
        starts, ends, first_word = sequences.words(data, offsets)
        words = sequences.word_hashes(data, starts, ends, lower=True)
        n = np.diff(first_word)
        sizes = np.where(n >= SHINGLE, n - SHINGLE + 1, np.minimum(n, 1))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - first_word[:-1], sizes)
        last = np.repeat(first_word[1:], sizes)
        padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
        total = np.zeros(len(at), np.uint64)
        for k in range(SHINGLE):
            total += np.where(at + k < last, padded[at + k], np.uint64(0)) * _FACTORS[COORDINATES + k]
        hashes = sequences.mix(total)
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            hashes[a:b].sort()
        owner = np.repeat(np.arange(len(n)), sizes)
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield first, hashes[new], np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(n)))])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, hashes, bounds in shingle_hashes(batch.column("text")):
            sizes, filled = np.diff(bounds), np.flatnonzero(np.diff(bounds))
            signature = np.zeros((len(sizes), COORDINATES), np.uint64)
            low, high = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
            if len(filled):
                begin = bounds[:-1][filled]
                for k in range(COORDINATES):
                    signature[filled, k] = np.minimum.reduceat(hashes * _FACTORS[k], begin)
                low[filled] = np.add.reduceat(hashes, begin).view(np.int64)
                high[filled] = np.add.reduceat(sequences.mix(hashes), begin).view(np.int64)
            data = signature.tobytes()
            width = COORDINATES * 8
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").slice(first, len(sizes)), "n_shingles": pa.array(sizes, pa.int64()),
                "set_low": pa.array(low), "set_high": pa.array(high),
                "signature": pa.array([data[i * width:(i + 1) * width] for i in range(len(sizes))], pa.binary())})


def _post_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each (coordinate, value) pair that classes are posted under."""
    return sequences.mix(signatures[:, :POSTED] + _FACTORS[:POSTED])


def _unpack(column: pd.Series, kind=np.uint64) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind).reshape(len(column), -1)


def frequent_keys(classes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent posting keys, rarest first, and their counts: at most ``FREQUENT``."""
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values, counts = np.unique(_post_keys(_unpack(batch["signature"])), return_counts=True)
            yield pd.DataFrame({"key": values.view(np.int64), "n": counts})

    counted = classes.select("signature").mapInPandas(keys, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    top = counted.where("n > 16").orderBy(F.desc("n"), "key").limit(FREQUENT).toPandas()
    return top["key"].to_numpy(np.int64).view(np.uint64)[::-1], top["n"].to_numpy(np.int64)[::-1]


def _joined_by(first_matches, n: int) -> list[tuple[int, int]]:
    """Links that connect ``n`` items as all matching pairs would.

    ``first_matches(i, others)`` tells which of ``others`` match item ``i``.  Each item is
    compared only with those not yet connected; when these are fewer than the items that
    wait for it, they are the ones to ask.
    """
    open_items, links = np.arange(n), []
    while len(open_items):
        queue, open_items = [int(open_items[0])], open_items[1:]
        while queue and len(open_items):
            if len(open_items) < len(queue):
                waiting, queue = np.array(queue), []
                for j in open_items.tolist():
                    hit = first_matches(j, waiting)
                    if hit.any():
                        links.append((int(waiting[hit.argmax()]), j))
                        queue.append(j)
                open_items = np.setdiff1d(open_items, queue)
                continue
            i = queue.pop()
            hit = first_matches(i, open_items)
            links += [(i, int(j)) for j in open_items[hit]]
            queue += open_items[hit].tolist()
            open_items = open_items[~hit]
    return links


def _first_bundles(members: DataFrame, counted: DataFrame, block: int) -> DataFrame:
    """Deal each pool to slices of about ``block`` members; representatives go to all."""
    sized = attach_groups(members, counted, "pool", "n", "class_id", ["n"])
    slices, n = F.ceil(F.col("n") / block), F.col("n")
    everywhere = (slices > 1) & (F.pmod(F.xxhash64("class_id", F.lit(1)), n) < REPRESENTATIVES)
    own = F.when(everywhere, F.sequence(F.lit(0).cast("long"), slices - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("class_id"), slices)))
    return sized.withColumn("bundle", F.explode(F.transform(own, lambda s: F.xxhash64("pool", s)))).drop("pool", "n")


def _open_bundles(members: DataFrame, labels: DataFrame, block: int) -> DataFrame:
    """Bundles in which members outside a pool's largest component meet all its members."""
    labelled = materialise(members.join(labels, F.col("class_id") == F.col("node"), "left").select(
        *members.columns, F.coalesce("component", "class_id").alias("label")))
    most = F.max(F.struct("m", "label"))
    pools = labelled.groupBy("pool", "label").agg(F.count("*").alias("m")).groupBy("pool").agg(
        most["label"].alias("main"), F.sum("m").alias("n"), (F.sum("m") - most["m"]).alias("n_open")).where("n_open > 0")
    slices, parts = F.ceil(F.col("n") / block), F.ceil(F.col("n_open") / block)
    slice_, part = F.pmod(F.xxhash64("class_id"), slices), F.pmod(F.xxhash64("class_id", F.lit(1)), parts)
    up_to = lambda end: F.sequence(F.lit(0).cast("long"), end - 1)
    met = F.transform(up_to(parts), lambda p: F.xxhash64("pool", slice_, p))
    meets = F.transform(up_to(slices), lambda s: F.xxhash64("pool", s, part))
    both = F.when(F.col("label") != F.col("main"), F.array_union(met, meets)).otherwise(met)
    # Only pools of more than ``block`` members come here, so they are few.
    return labelled.join(F.broadcast(pools), "pool").withColumn("bundle", F.explode(both)).select(
        "bundle", *[c for c in members.columns if c != "pool"])


def pool_links(members: DataFrame, block: int, links_in: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links that connect the members of each pool as all matching pairs would.

    ``members`` has ``pool``, ``class_id`` and what ``links_in`` needs.  That function
    gets the same rows with ``bundle`` for ``pool`` and compares within bundles.
    """
    counted = materialise(members.groupBy("pool").agg(F.count("*").alias("n")))
    links = links_in(_first_bundles(members, counted, block))
    large = counted.where(F.col("n") > block).select("pool")
    if large.isEmpty():
        return links
    links = materialise(links)
    in_large = members.join(F.broadcast(large), "pool", "left_semi")
    return links.union(links_in(_open_bundles(in_large, connected_components(links), block)))


def candidate_links(classes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all classes with ``MATCHES`` equal coordinates."""
    frequent, counts = frequent_keys(classes)
    order = np.argsort(frequent)
    known, ranks = frequent[order], order + POSTED
    long_lists = frequent[counts > POSTED_BLOCK].view(np.int64)

    def post(batches: Iterator[pd.DataFrame], long: bool) -> Iterator[pd.DataFrame]:
        for batch in batches:
            signatures = _unpack(batch["signature"])
            keys = _post_keys(signatures)
            rank = np.broadcast_to(np.arange(POSTED), keys.shape).copy()
            if len(known):
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                rank = np.where(known[at] == keys, ranks[at], rank)
            prefix = np.argsort(rank, axis=1, kind="stable")[:, :POSTED - POSTED_MATCHES + 1]
            marks = [row.tobytes() for row in (signatures >> np.uint64(56)).astype(np.uint8) ^ (signatures >> np.uint64(13)).astype(np.uint8)]
            times = prefix.shape[1]
            posted = pd.DataFrame({"key": np.take_along_axis(keys, prefix, 1).ravel().view(np.int64),
                                   "class_id": np.repeat(batch["class_id"].to_numpy(), times),
                                   "marks": np.repeat(np.array(marks, object), times)})
            yield posted[np.isin(posted["key"], long_lists) == long] if len(long_lists) else posted

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(_repeated(batches, "bundle"), "bundle"):
            marks, ids = _unpack(group["marks"], np.uint8), group["class_id"].to_numpy()
            links = _joined_by(lambda i, others: (marks[others] == marks[i]).sum(axis=1) >= MATCHES, len(ids))
            if links:
                yield pd.DataFrame(ids[np.array(links)], columns=["a", "b"])

    def posted(long: bool, name: str) -> DataFrame:
        return classes.select("class_id", "signature").mapInPandas(
            lambda batches: post(batches, long), "key long, class_id long, marks binary").withColumnRenamed("key", name)

    def merged(lists: DataFrame) -> DataFrame:
        return (lists.select("bundle", "class_id", "marks").repartition("bundle").sortWithinPartitions("bundle", "class_id")
                .mapInPandas(merge, "a long, b long").distinct())

    links = merged(posted(False, "bundle"))
    return links.union(pool_links(materialise(posted(True, "pool")), POSTED_BLOCK, merged)) if len(long_lists) else links


def _repeated(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Leave out rows whose key differs from both neighbours'; ends of batches stay."""
    for batch in batches:
        values = batch[key].to_numpy()
        same = np.ones(len(values) + 1, bool)
        same[1:-1] = values[1:] == values[:-1]
        yield batch[same[1:] | same[:-1]]


def similar_links(members: DataFrame) -> DataFrame:
    """Links between texts of one ``bundle`` whose shingle sets are similar enough.

    ``members`` has ``bundle``, ``class_id`` and ``text``.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in sorted_groups(batches, "bundle"):
            parts = [(h, b) for _, h, b in shingle_hashes(pa.array(group["text"], pa.large_string()))]
            sizes = np.concatenate([np.diff(b) for _, b in parts])
            owner = np.repeat(np.arange(len(sizes)), sizes)
            _, shingle, counts = np.unique(np.concatenate([h for h, _ in parts]), return_inverse=True, return_counts=True)
            posted = owner[np.argsort(shingle, kind="stable")]
            begin = np.concatenate([[0], np.cumsum(counts)])[:-1]
            ends = np.cumsum(sizes)

            def matches(i: int, others: np.ndarray) -> np.ndarray:
                own = shingle[ends[i] - sizes[i]:ends[i]]
                n = counts[own]
                places = np.repeat(begin[own] - np.cumsum(n) + n, n) + np.arange(n.sum())
                shared = np.bincount(posted[places], minlength=len(sizes))[others]
                return 100 * shared >= SIMILARITY * (sizes[i] + sizes[others] - shared)

            links = _joined_by(matches, len(sizes))
            if links:
                yield pd.DataFrame(group["class_id"].to_numpy()[np.array(links)], columns=["a", "b"])

    return (members.repartition("bundle").sortWithinPartitions("bundle", "class_id")
            .mapInPandas(compare, "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group texts whose sets of five-word shingles are at least 75% similar.

    Returns a row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id that links lead to) and ``kept`` (the id is its own component's).  A-Z count as
    a-z.  Null texts and texts without words have no shingles and link with nothing.  Rows
    that repeat an id are one document; rows without an id stay alone, unkept.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = materialise(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_low long, set_high long, signature binary"))
    with_set = rows.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = materialise(with_set.groupBy("set_low", "set_high").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("n"), F.first("signature").alias("signature")))
    candidates = connected_components(candidate_links(classes))

    def similar(bundles: DataFrame) -> DataFrame:
        bundles = materialise(bundles)
        return similar_links(docs.join(bundles, docs["doc_id"] == bundles["class_id"]).select("bundle", "class_id", "text"))

    pools = candidates.select(F.col("component").alias("pool"), F.col("node").alias("class_id"))
    components = connected_components(pool_links(pools, BLOCK, similar))
    named = materialise(classes.join(components, F.col("class_id") == F.col("node"), "left").select(
        F.xxhash64("set_low", "set_high").alias("class_key"), "n", F.coalesce("component", "class_id").alias("component_id")))
    keyed = rows.select("doc_id", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(),
                        F.xxhash64("set_low", "set_high")).otherwise(F.col("doc_id")).alias("class_key"))
    found = attach_groups(keyed, named, "class_key", "n", "doc_id", ["component_id"])
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", own.alias("component_id"),
                        F.coalesce(own == F.col("doc_id"), F.lit(False)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
