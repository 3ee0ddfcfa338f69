"""All stages of the corpus pipeline on rows without ids, with repeated ids and with clashing columns.

The texts, insults and the question below are made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from dunning.llm.source_mixing import source_targets
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string, Slot string, row_number long"
ITEM = "which of these rivers runs past the old stone bridge at noon"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """The rows that went into the pipeline and those that each stage returned."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(31)
    vocabulary = ["".join(rng.choices("bcdfgaeiou", k=6)) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts = [prose(40) + (" you miserable grumbler" if i % 4 == 0 else "") for i in range(240)]
    base = prose(60)
    texts += [base, base + " end", base, f"{prose(9)} {ITEM} {prose(5)}", f"{ITEM.upper()}?", None, None, "", " \n", "one", prose(900)] * 3
    ids = [*range(240), *[None if i % 3 == 0 else 5 if i % 3 == 1 else 1000 + i for i in range(len(texts) - 240)]]
    rows = [(d, t, "en", f"s{i % 4}" if i % 5 else None, i, "old", "old", i) for i, (d, t) in enumerate(zip(ids, texts, strict=True))]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(240)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {"documents": rows}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if name != "sharding":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        found[name] = docs.collect()
    return found


def place(rows):
    """Rows by the number that each was made with."""
    return {r[-1]: r for r in rows}


def test_toxic_rows_go(stages):
    assert place(stages["toxicity"]).keys() == {r[-1] for r in stages["documents"] if "grumbler" not in (r[1] or "")}


def test_one_row_of_each_group_stays(stages):
    before = [(n, r[1]) for n, r in place(stages["toxicity"]).items()]
    groups = {n: group for n, (size, group) in brute.near_components(before).items() if size}
    stayed = Counter(groups.get(n, n) for n in place(stages["near_duplicates"]))
    assert stayed == Counter({group: 1 for group in [*groups.values(), *[n for n, _ in before if n not in groups]]})


def test_rows_with_the_question_go(stages):
    before = [(n, r[1]) for n, r in place(stages["near_duplicates"]).items()]
    hit = brute.contamination(before, [(1, ITEM)])
    assert any(h[-1] for h in hit.values())
    assert place(stages["decontamination"]).keys() == {n for n, h in hit.items() if not h[-1]}


def test_mix_meets_its_targets_and_keeps_rows_without_words(stages):
    size = lambda r: len(brute.WORD.findall(r[1] or ""))
    before, after = stages["decontamination"], Counter(r[-1] for r in stages["mixing"])
    assert all(after[r[-1]] == 1 if size(r) == 0 else after[r[-1]] <= 2 for r in before) and after.keys() <= place(before).keys()
    totals = {s: sum(size(r) for r in before if r[3] == s) for s in {r[3] for r in before}}
    for source, target in source_targets(totals).items():
        own = [r for r in before if r[3] == source]
        assert abs(sum(after[r[-1]] * size(r) for r in own) - target) <= 5 + max(map(size, own)) / 2


def test_every_row_gets_a_place(stages):
    rows = stages["sharding"]
    assert [c for c in rows[0].__fields__ if c.lower() in ("shard", "slot")] == ["shard", "slot"]
    assert Counter(r.row_number for r in rows) == Counter(r[-1] for r in stages["mixing"])
    slots = [(r["shard"], r["slot"]) for r in rows]
    assert len(set(slots)) == len(slots) and all((s, n - 1) in slots for s, n in slots if n)
