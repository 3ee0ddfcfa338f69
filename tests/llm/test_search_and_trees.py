"""Fingerprints, ranked search and conversation trees against brute force.

Texts, questions and conversations below are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from dunning.llm import ranked_search, simhash_dedup
from dunning.llm.conversation_tree import prefix_tree
from dunning.llm.ranked_search import rank_documents
from dunning.llm.simhash_dedup import BKForest, similar_fingerprints
from tests.llm import brute

#: Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, print long, n long, term int, score long, pool long"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(23)
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 6))) for _ in range(150)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base = prose(300).split()
    odd = [None, "", " \n\t", "one", "ONE!", "one two, three", "?!", "x" * 3_000, "buy now " * 200, prose(40_000)]
    copies = [" ".join(base[:k] + ["edit"] + base[k + 1:]) for k in range(0, 300, 9)]
    return list(enumerate(odd + copies + [copies[0]] * 30 + [prose(rng.randint(1, 120)) for _ in range(60)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 1, 1, 1, 1, 1) for i, t in texts], SCHEMA).repartition(4).cache()


def test_similar_fingerprints(docs, texts):
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in similar_fingerprints(docs).collect()}
    assert found == brute.fingerprint_components(texts)


def test_large_shards_are_dealt_to_several_trees(docs, texts, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "TREE", 8)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in similar_fingerprints(docs).collect()}
    assert found == brute.fingerprint_components(texts)


@pytest.mark.parametrize("spread", [0, 5, 12])
def test_trees_link_what_all_pairs_would(spread, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "VISITS", 1 << 10)
    rng = np.random.default_rng(spread)
    values = np.full(600, 0x0123456789ABCDEF, np.uint64)
    for _ in range(spread):
        values ^= np.uint64(1) << rng.integers(0, 64, len(values), dtype=np.uint64)
    pairs = sorted({(g, v) for g, v in zip(rng.integers(0, 3, len(values)).tolist(), values.tolist(), strict=True)})
    groups, values = (np.array(side, kind) for side, kind in zip(zip(*pairs, strict=True), (np.int64, np.uint64), strict=True))
    near = (np.bitwise_count(values[:, None] ^ values) <= 4) & (groups[:, None] == groups)
    everyone = np.arange(len(values))
    want = simhash_dedup._merge(everyone, *np.nonzero(near))
    links = BKForest(values, groups).links(4)
    assert near[links].all() and (simhash_dedup._merge(everyone, *links) == want).all()


def test_ranking(spark, docs, texts, monkeypatch):
    words = texts[9][1].split()
    items = [(1, "one"), (2, "One one TWO"), (3, " ".join(words[:30])), (4, None), (5, "?!"), (6, "unheardof"), (7, "buy x edit"),
             (None, texts[10][1])]
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(brute.ranking(texts, items), key=str)
    assert sorted(map(tuple, rank_documents(docs, bench).collect()), key=str) == want
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 20)
    assert sorted(map(tuple, rank_documents(docs, bench.union(bench)).collect()), key=str) == want


def test_reading_ends_before_the_lists_do():
    """One document holds both terms often; the rest of the long lists is left unread."""
    n = 5_000
    counts = np.ones(2 * n, np.int64)
    counts[:2] = 50
    shard = ranked_search.Shard(np.full(n, 100), np.tile(np.arange(2, dtype=np.int32), n), counts, np.full(n, 2), 2, n, 100 * n)
    shard.doc[1_000:n] = shard.doc[n + 1_000:] = -1  # reading these would change the result
    found, scores = shard.best(np.arange(2), np.array([7, 9]), 1, np.zeros(0, np.int64))
    assert found.tolist() == [0] and scores.tolist() == [16 * (50 * 10**9 // (50_000 + 800))]


@pytest.mark.parametrize("chunk, merged", [(50_000, 64), (12, 2)])
def test_prefix_tree(spark, chunk, merged):
    """A third of all conversations are the same; another is long; some have no turns."""
    rng = random.Random(29)
    convs = {c: [(rng.choice("ab"), rng.choice(["", "x", "yé𝄞"])) for _ in range(rng.randint(0, 5))] for c in range(-50, 150)}
    convs |= {c: [("a", "hello"), ("b", "x"), ("", "bye")] for c in range(200, 300)} | {300: [("a", "hello")] * 400}
    rows = [(c, k or None, r or None, t or None, 1) for c, turns in convs.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "a", "b", 1)], "conv_id long, turn long, role string, text string, depth long").repartition(5)
    ids = spark.createDataFrame([(c,) for c in [*convs, None]], "conv_id long")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        found = [tuple(r) for r in prefix_tree(turns, ids, chunk, merged).collect()]
    finally:
        spark.conf.unset(coalesce)
    assert sorted(found, key=str) == sorted(brute.prefix_nodes(convs), key=str)


def test_empty_tables_and_missing_ids(spark, docs):
    none, text = docs.limit(0), "the same words here " * 9
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert similar_fingerprints(none).count() == rank_documents(none, items).count() == rank_documents(docs, items.limit(0)).count() == 0
    assert prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    repeated = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in similar_fingerprints(repeated).collect()) == [(0, 0), (0, 1), (1, 1), (1, 1)]
    assert [(r["rank"], r.doc_id) for r in rank_documents(repeated.union(docs.select("doc_id", "text").where("doc_id < 10")), items).collect()
            ] == [(1, 1), (2, 1), (3, None)]
