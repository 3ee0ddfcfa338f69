"""Which customers get a notice, which account a notice concerns, and the audience kept by changes.

The rows are made up for the tests; names too.
"""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import numpy as np

from dunning.plans import budget, linkage, upkeep
from dunning.plans.notices import notice_keys
from dunning.sources.schemas import SCHEMAS
from tests.builders import CSNAP, contract, position, tables
from tests.compare import assert_same


def test_notices_are_divided_as_well_as_possible():
    rng = np.random.default_rng(3)
    for _ in range(100):
        counts, values = rng.integers(0, 3, (2, 3, 2)), -np.sort(-rng.integers(0, 20, (2, 3, 2)).astype(float), axis=2)
        limits = int(rng.integers(1, 6)), int(rng.integers(1, 4)), int(rng.integers(1, 8))
        keeps = lambda x: (x.sum(axis=1) <= limits[0]).all() and (x.sum(axis=0) <= limits[1]).all() and x.sum() <= limits[2]
        given = budget.divide_notices(counts, values, *limits)
        assert (given >= 0).all() and (given <= counts).all() and keeps(given.sum(axis=2))
        sums = [np.concatenate([[0], np.cumsum(np.repeat(v, n))]) for v, n in zip(values.reshape(6, 2), counts.reshape(6, 2), strict=True)]
        best = max(sum(s[n] for s, n in zip(sums, taken, strict=True)) for taken in itertools.product(*[range(len(s)) for s in sums])
                   if keeps(np.reshape(taken, (2, 3))))
        assert abs((given * values).sum() - best) < 1e-9


def test_chosen_notices_keep_their_limits(spark):
    """A third of the candidates live in one state; few bins, so that most are shared out."""
    rng = random.Random(8)
    rows = [(str(i), i, rng.choice(["A", "A", *"BCDE"]), rng.choice("xyz"), rng.choice([0.0, 50.0, rng.expovariate(0.01)])) for i in range(2_000)]
    frame = spark.createDataFrame(rows, "tax_id string, account_no long, state string, franchise string, value double")
    found = budget.choose_notices(frame, 1_000, 250, 400, bins=50).collect()
    chosen = [r for r in found if r.chosen]
    assert sorted(tuple(r)[:5] for r in found) == sorted(rows) and len(chosen) <= 1_000
    assert max(Counter(r.state for r in chosen).values()) <= 250 and max(Counter(r.franchise for r in chosen).values()) <= 400
    exact = budget.choose_notices(frame, 1_000, 250, 400, bins=2_000).collect()
    assert sum(r.value for r in chosen) >= 0.99 * sum(r.value for r in exact if r.chosen)
    assert budget.choose_notices(frame.limit(0), 0, 0, 0).count() == 0


def test_notices_without_a_number_find_their_account(spark):
    """One root holds a third of all accounts; some customers have several accounts, two share a name."""
    rng = random.Random(6)
    name = {root: f"Name{root} Of{root % 7}" for root in range(1, 400)} | {2: "Name1  OF1"}
    accounts = [(1_000 + i, 399 if i % 3 == 0 else rng.randint(1, 398), rng.choice([101, 102])) for i in range(900)]
    t = tables(
        spark, positions=[position(a, r, 1, product_code=p) for a, r, p in accounts],
        collection_contracts=[contract(a, f"CL{r}", product_code=str(p)) for a, r, p in accounts],
        debtors=[(f"CL{r}", CSNAP, n, None, None) for r, n in name.items()])
    feed, right = [], {}
    for i, (a, r, p) in enumerate(accounts):
        number, tax, month = (str(a * 10000), "n/a")[i % 5 == 0], None if i % 4 == 0 else f"{r:09d}00", 202601 if i % 2 else 202510
        feed += [(str(p), number, f" {name[r].upper()} ", tax, month)] * 2
        right[feed[-1]] = a
    feed += [("product_code",) * 4 + (202509,), ("101", "?", None, None, None)]
    details = linkage.account_details(t.positions, t.collection_contracts, t.debtors, t.notice_actions)
    found = linkage.link_notices(spark.createDataFrame(feed, SCHEMAS["notice_feed"]), details, notice_keys(t.positions)).collect()
    assert len(found) == len({f for f in feed if f[0] != "product_code" and (f[4] == 202601 or not f[1].isdigit())})
    groups = Counter((r, p) for _, r, p in accounts)
    of = {a: (r, p) for a, r, p in accounts}
    for row in found:
        account = right.get(tuple(row)[:5])
        if account and groups[of[account]] > 1:
            continue  # several accounts fit; none or a likely one may be named
        if row.tax_id and account:
            assert row.account_no == account
        elif account is None or of[account][0] in (1, 2):
            assert row.account_no in (None, account)


def test_upkeep_equals_full_runs_and_survives_a_stop(spark, sf_dir, duck, tmp_path):
    first = upkeep.audience_upkeep(spark, sf_dir, out_dir=str(tmp_path))
    assert_same(first, duck, upkeep.AUDIENCE_UPKEEP_SQL)
    written = lambda: {p: os.stat(p).st_mtime_ns for p in map(str, tmp_path.glob("audience/snapshot=*"))}
    before = written()
    # As after a stop inside the fourth snapshot: its mark is missing, so is the next one's.
    for day in (20260108, 20260109):
        for part in (tmp_path / f"applied/snapshot={day}").iterdir():
            part.unlink()
    assert_same(upkeep.audience_upkeep(spark, sf_dir, out_dir=str(tmp_path)), duck, upkeep.AUDIENCE_UPKEEP_SQL)
    assert {p[-8:] for p, at in written().items() if at != before[p]} == {"20260108", "20260109"}


def test_only_changed_customers_are_redone(spark):
    """Another load time changes nothing; another balance, a new and a lost account do."""
    days = {20260105: [position(1, 1, 60000), position(2, 2, 60000), position(3, 3, 60000), position(4, 4, 60000)],
            20260106: [position(1, 1, 60000, loaded_at=None), position(2, 2, 61000), position(4, 4, 60000), position(5, 4, 70000), position(6, None, 60000)]}
    rows = spark.createDataFrame([(*r[:11], day, r[12]) for day, own in days.items() for r in own], SCHEMAS["positions"])
    found = upkeep.changed_customers(rows, 20260106, 20260105)
    assert sorted(r.tax_root for r in found.collect()) == [2, 3, 4]
