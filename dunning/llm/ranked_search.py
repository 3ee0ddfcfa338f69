"""Ranked lexical search with no random access (NRA).

1. One pass over the texts counts the queried terms of each document.  The sums over these
   counts give every term its weight.
2. The documents of an Arrow batch are one shard (several, if an item has very many terms).  A shard keeps a list per term, sorted by
   impact, the part of a score that one occurrence in the query adds per weight.
3. All lists of an item are read from the top, a block at a time.  What was read is a lower
   bound of a document's score; an unread list can add its last impact at most, and nothing
   once that is below the least impact that the document's length allows.  Reading ends
   when every document whose upper bound reaches the best ``k`` has equal bounds, so that
   membership, ties and scores are all settled.
4. A task carries its best scores from shard to shard, which ends later searches sooner,
   and Spark ranks what the tasks return: ``k`` rows per item and task.

Items are a stated set of queries.  They are searched in blocks of ``BLOCK_BYTES`` of text,
each with one pass over the documents, so that what a task holds does not grow with them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dunning.llm.common import materialise, read_table

BLOCK_BYTES = 8 << 20
#: Postings read from each list at first; every further block is ``GROWTH`` times as long.
FIRST_READ, GROWTH = 128, 4
#: Pairs of document and queried term that a shard tracks at once.
CELLS = 1 << 26
_NO_ID = np.iinfo(np.int64).max
#: Letters and digits stay, A-Z in lower case; other ASCII characters separate terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_TERM_BYTES).split()


def item_blocks(items: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The items as ``(id, text)`` in blocks of at most ``BLOCK_BYTES``, or of one item."""
    block, held = [], 0
    for item_id, text in items.toLocalIterator():
        if block and held + len(text) > BLOCK_BYTES:
            yield block
            block, held = [], 0
        block.append((item_id, text))
        held += len(text)
    if block:
        yield block


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of terms ``n``, and the numbers and counts of those in the
    vocabulary, for each document that has terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, numbers, counts = [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                held = Counter(map(vocabulary.get, found))
                held.pop(None, None)
                sizes.append(len(found))
                numbers.append(np.fromiter(held.keys(), np.int32, len(held)).tobytes())
                counts.append(np.fromiter(held.values(), np.int32, len(held)).tobytes())
            rows = pa.record_batch({"doc_id": batch.column("doc_id"), "n": pa.array(sizes, pa.int64()),
                                    "terms": pa.array(numbers, pa.binary()), "counts": pa.array(counts, pa.binary())})
            yield rows.filter(pa.array(np.array(sizes) > 0))

    return docs.mapInArrow(count, "doc_id long, n long, terms binary, counts binary")


def document_frequencies(index: DataFrame, size: int) -> np.ndarray:
    """For each of ``size`` terms the number of documents that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=size)
        held = np.flatnonzero(total)
        yield pa.record_batch({"term": pa.array(held), "df": pa.array(total[held])})

    found = np.zeros(size, np.int64)
    for row in index.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        found[row["term"]] = row["df"]
    return found


class Shard:
    """Impact-sorted lists over some documents."""

    def __init__(self, sizes: np.ndarray, terms_: np.ndarray, counts: np.ndarray, per_doc: np.ndarray,
                 vocabulary: int, n_docs: int, n_terms: int):
        lengths = 100 - 75 + 75 * sizes * n_docs // n_terms
        doc = np.repeat(np.arange(len(sizes)), per_doc)
        impact = 1_000_000_000 * counts // (1000 * counts + 8 * lengths[doc])
        order = np.lexsort((-impact, terms_))
        self.doc, self.impact = doc[order], impact[order]
        self.ends = np.cumsum(np.bincount(terms_, minlength=vocabulary))
        self.starts = np.concatenate([[0], self.ends[:-1]])
        #: What one occurrence adds; no posting of the document lies below.
        self.least = 1_000_000_000 // (1000 + 8 * lengths)

    def best(self, wanted: np.ndarray, weights: np.ndarray, k: int, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the best ``k``, and their final scores.

        ``scores`` are the best found elsewhere.  Documents tied with the last are returned too.
        """
        at, ends = self.starts[wanted], self.ends[wanted]
        lower = np.zeros(len(self.least), np.int64)
        unseen = np.ones((len(wanted), len(lower)), bool)
        block = FIRST_READ
        while True:
            n = np.minimum(ends - at, block)
            read = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
            of = np.repeat(np.arange(len(wanted)), n)
            np.add.at(lower, self.doc[read], weights[of] * self.impact[read])
            unseen[of, self.doc[read]] = False
            at, block = at + n, block * GROWTH
            last = np.where(at < ends, self.impact[np.maximum(at - 1, 0)], 0)
            ahead = np.concatenate([lower, scores])
            needed = max(1, int(np.partition(ahead, -k)[-k])) if len(ahead) >= k else 1
            alive = np.flatnonzero(lower + (weights * last).sum() >= needed)
            more = (weights * last) @ (unseen[:, alive] & (last[:, None] >= self.least[alive]))
            alive, more = alive[lower[alive] + more >= needed], more[lower[alive] + more >= needed]
            if not more.any():
                return alive, lower[alive]


def _search(index: DataFrame, queries: list[tuple[np.ndarray, np.ndarray]], vocabulary: int, n_docs: int, n_terms: int,
            k: int) -> DataFrame:
    """The best ``k`` documents of each task for every query: ``item``, ``doc_id``, ``score``."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        step = max(1, CELLS // max(len(wanted) for wanted, _ in queries))
        for batch in (whole.slice(at, step) for whole in batches for at in range(0, whole.num_rows, step)):
            numbers, counts = (batch.column(c).to_pylist() for c in ("terms", "counts"))
            if not any(numbers):
                continue
            shard = Shard(batch.column("n").to_numpy(), np.frombuffer(b"".join(numbers), np.int32),
                          np.frombuffer(b"".join(counts), np.int32).astype(np.int64),
                          np.array([len(b) // 4 for b in numbers], np.int64), vocabulary, n_docs, n_terms)
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            for i, (wanted, weights) in enumerate(queries):
                found, scores = shard.best(wanted, weights, k, best[i][1])
                found, scores = np.concatenate([best[i][0], ids[found]]), np.concatenate([best[i][1], scores])
                top = np.lexsort((found, -scores))[:k]
                best[i] = found[top], scores[top]
        item = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in best])
        ids, scores = (np.concatenate(side) for side in zip(*best, strict=True))
        yield pa.record_batch({"item": pa.array(item), "doc_id": pa.array(ids, mask=ids == _NO_ID), "score": pa.array(scores)})

    return index.mapInArrow(search, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` documents that score highest for each item.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` for scores above 0; equal
    scores rank by id, rows without an id last.  Terms are runs of letters, digits and characters
    beyond ASCII, A-Z as a-z.  Null texts have none, and neither they nor empty tables give rows.
    Repeated document rows rank as documents of their own; repeated item rows are one item,
    and different texts under one item id are ranked apart.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    ranked = [spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")]
    for block in item_blocks(items.where("text is not null").distinct()):
        counted = [Counter(terms(text)) for _, text in block]
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*counted)))}
        index = materialise(count_terms(docs, vocabulary))
        n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        frequencies = document_frequencies(index, len(vocabulary))
        weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) if df else 0 for df in frequencies]
        places, queries = [], []
        for i, held in enumerate(counted):
            found = [(vocabulary[t], n * weight[vocabulary[t]]) for t, n in held.items() if weight[vocabulary[t]]]
            if found:
                places.append((i, block[i][0]))
                queries.append(tuple(np.array(side, np.int64) for side in zip(*found, strict=True)))
        if not queries:
            continue
        names = spark.createDataFrame([(n, item_id) for n, (_, item_id) in enumerate(places)],
                                      f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best = (_search(index, queries, len(vocabulary), n_docs, n_terms, k)
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
        ranked.append(best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, ranked)


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
