"""Joins over time against plain Python; one key holds a third of all rows.

The rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from dunning.operators.temporal import as_of_join, common_spells
from dunning.plans import spans
from dunning.plans.recovery import survival_curves
from dunning.sources.schemas import SCHEMAS
from tests.builders import position

DAY = dt.date(2026, 1, 1)


def day(n):
    return None if n is None else DAY + dt.timedelta(days=n)


def test_as_of_join(spark):
    rng = random.Random(2)
    key = lambda: rng.choice([1, 1, *range(2, 6), None])
    rows = [(i, key(), day(rng.choice([None, *range(-40, 400)]))) for i in range(900)]
    history = [(key(), day(rng.choice([None, *range(0, 300, 7)])), rng.choice([None, "a", "b"]), i % 3) for i in range(150)]
    found = as_of_join(spark.createDataFrame(rows, "id long, k long, at date"),
                       spark.createDataFrame(history, "key long, since date, status string, n long").withColumnRenamed("key", "k"),
                       "k", "at", "since", ["since", "status", "n"], bucket_days=5)
    order = lambda h: (h[1], h[2] is not None, h[2] or "", h[3])
    want = {}
    for i, k, at in rows:
        earlier = [h for h in history if k is not None and at and h[0] == k and h[1] and h[1] <= at]
        want[i] = (k, at, *(max(earlier, key=order)[1:] if earlier else (None, None, None)))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want


def test_common_spells(spark):
    rng = random.Random(4)
    spells = []
    for _ in range(600):
        start = rng.randint(0, 200)
        spells.append((rng.choice([1, 1, *range(2, 40)]), rng.choice("ab"), day(start), day(rng.choice([start - 1, start, start + 1, start + 9]))))
    spells += [(50, "a", day(3), None), (50, "b", day(5), day(9)), (51, "a", day(1), None), (51, "b", day(0), None), (None, "a", day(1), None)]
    found = common_spells(spark.createDataFrame(spells, "k long, kind string, s date, e date"), "k", "kind", ["a", "b"], "s", "e")
    covered = {(k, kind): set() for k, kind, _, _ in spells}
    for k, kind, s, e in spells:
        covered[k, kind] |= {s + dt.timedelta(n) for n in range(((e or day(600)) - s).days)}
    want = set()
    for k in {s[0] for s in spells} - {None}:
        both = covered.get((k, "a"), set()) & covered.get((k, "b"), set())
        starts = [d for d in both if d - dt.timedelta(1) not in both]
        want |= {(k, s, min(d for n in range(1, 700) if (d := s + dt.timedelta(n)) not in both)) for s in starts}
    assert {tuple(r) for r in found.withColumn("to_date", F.coalesce("to_date", F.lit(day(600)))).collect()} == want


def test_survival_curves(spark):
    """Late entry: the third account is not at risk before its own start."""
    accounts = [("CARTAO", 0, 5, True), ("CARTAO", 0, 9, False), ("CARTAO", 6, 8, True), ("RENEG", 0, 5, True), ("RENEG", 2, 7, True)]
    found = {(r.product_group, r.age): r for r in survival_curves(spark.createDataFrame(
        accounts, "product_group string, start_age int, end_age int, recovered boolean")).collect()}
    assert {k: (r.at_risk, r.recovered, r.still_overdue) for k, r in found.items()} == {
        ("CARTAO", 5): (2, 1, 0.5), ("CARTAO", 8): (2, 1, 0.25), ("RENEG", 5): (2, 1, 0.5), ("RENEG", 7): (1, 1, 0.0)}
    # Excess 1 - 2*2/4, 0 - 2/3 and 0; variance 2*2*2*2 / (16*3), 2*1*1*2 / (9*2) and 0.
    assert abs(found["RENEG", 7].chi_square - (2 / 3) ** 2 / (1 / 3 + 2 / 9)) < 1e-12


def test_a_snapshot_loaded_again_replaces_its_summary(spark, tmp_path):
    rows = [position(i, i, 1, snapshot=s) for s in (20260105, 20260106) for i in range(50)]
    frame = lambda rows: spark.createDataFrame(rows, SCHEMAS["positions"])
    spans.store_summaries(frame(rows), f"{tmp_path}/store")
    answers = lambda: {tuple(r)[:2]: round(r.customers) for r in spans.customers_by_span(spark, f"{tmp_path}/store").collect()}
    assert answers() == {(20260105, 20260105): 50, (20260105, 20260106): 50, (20260106, 20260106): 50}
    spans.store_summaries(frame([position(i, 100 + i, 1, snapshot=20260106) for i in range(7)]), f"{tmp_path}/store")
    spans.store_summaries(frame([position(1, 1, 1, snapshot=20260107, days=3)]), f"{tmp_path}/store")
    assert answers() == {(20260105, 20260105): 50, (20260105, 20260106): 57, (20260106, 20260106): 7,
                         (20260105, 20260107): 57, (20260106, 20260107): 7, (20260107, 20260107): 0}
