"""Campaign series, text delivery, debtor groups and recovery scores."""

from __future__ import annotations

import datetime
import tempfile
from decimal import Decimal
from inspect import signature

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.plans import audience, scenarios, series, upkeep
from dunning.plans.audience import NOTICE_DELIVERY_FILE_SQL
from dunning.plans.debtors import debtor_groups
from dunning.plans.propensity import recovery_propensity, score_recovery
from dunning.sources.delimited import TextFormat, read_delimited, write_delimited
from dunning.sources.tables import read_later_positions, read_table
from tests.compare import assert_same
from tests.conftest import data_root


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_series_delivers_once_and_repeats_itself(spark, sf_dir, duck):
    out = scratch()
    assert_same(series.campaign_series(spark, sf_dir, out_dir=out), duck, series.CAMPAIGN_SERIES_SQL)
    recorded = lambda: sorted(map(tuple, spark.read.parquet(f"{out}/ledger").select("document", "run", "sent_at").collect()))
    before = recorded()
    assert before and len({row[0] for row in before}) == len(before)
    again = series.campaign_series(spark, sf_dir, out_dir=out)
    assert_same(again, duck, series.CAMPAIGN_SERIES_SQL)
    assert recorded() == before
    assert sorted(row[0] for row in before) == sorted(r.document for r in again.where("treated = 1").collect())


@pytest.mark.parametrize("job", [series.campaign_series, scenarios.threshold_scenarios, upkeep.audience_upkeep], ids=lambda job: job.__name__)
def test_contacts_are_worked_out_once_for_all_runs(spark, monkeypatch, job):
    """They depend neither on the snapshot nor on the thresholds."""
    base, calls, enrich = f"{data_root()}/sf0.001", [], audience.enrich_contacts
    monkeypatch.setattr(audience, "enrich_contacts", lambda *args, **options: calls.append(1) or enrich(*args, **options))
    job(spark, base, **({"out_dir": scratch()} if "out_dir" in signature(job).parameters else {})).count()
    assert len(calls) == 1


def test_csv_delivery_reads_back(spark, sf_dir, duck):
    assert_same(series.notice_delivery_csv(spark, sf_dir, out_dir=scratch()), duck, NOTICE_DELIVERY_FILE_SQL)


@pytest.mark.parametrize("fmt", [TextFormat(), TextFormat("|", "'", False, "UTF-8", "dd/MM/yyyy", ",")], ids=["default", "other"])
def test_delimited_text_loses_nothing(spark, fmt):
    """Texts made up to hold everything that a text format could break on."""
    texts = [None, "", " ", " a  b ", "\\", "\\N", "\\\\N", "\\n", "\\\n", "\n\\", "a\r\nb\r", '"', '""', "'", "a;b|c,d", '";"', "ção", "#x", "\t"]
    rows = [(t, datetime.date(2026, 1, 9) if i % 2 else None, Decimal("-1234.50") if i % 3 else None, 0.1 * i, i, texts[-i - 1])
            for i, t in enumerate(texts)]
    schema = T.StructType.fromDDL("a string, d date, m decimal(20,2), x double, n long, z string")
    out, df = scratch(), spark.createDataFrame(rows, schema)
    write_delimited(df, out, fmt)
    got = {r["n"]: tuple(r) for r in read_delimited(spark, out, schema, fmt).collect()}
    assert got == {r[4]: r for r in rows}
    write_delimited(df.limit(0), out, fmt)
    assert read_delimited(spark, out, schema, fmt).count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_debtor_groups_match_union_find(spark, request, folder):
    base, parent = request.getfixturevalue(folder), {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(a, b):
        if a[1] is not None:
            find(a)
        if a[1] is not None and b[1] is not None:
            parent[find(a)] = find(b)

    root = lambda n: None if n is None else str(n).rjust(9, "0")[:9]
    for r in read_table(spark, base, "positions").select("account_no", "tax_root").collect():
        link(("account", r[0]), ("root", root(r[1])))
    for r in read_table(spark, base, "contract_caps").select("account_no", "client_id").collect():
        link(("account", r[0]), ("cap", r[1]))
    for r in read_table(spark, base, "collection_contracts").select("contract_no", "client_key").collect():
        link(("account", None if r[0] is None else int(r[0]) // 10000), ("client", r[1]))
    for r in read_table(spark, base, "customer_caps").select("client_id", "tax_id").collect():
        link(("cap", r[0]), ("root", None if r[1] is None else root(int(r[1][:9]))))
    groups = {}
    for node in list(parent):
        if node[0] == "account":
            groups.setdefault(find(node), []).append(node[1])
    want = sorted((a, min(g), len(g)) for g in groups.values() for a in g)
    assert sorted(map(tuple, debtor_groups(spark, base).collect())) == want


def test_recovery_scores_rank_held_out_accounts(spark, sf_dir):
    base = sf_dir.replace("sf0.01", "sf0.1")
    rows = recovery_propensity(spark, base).collect()
    assert len({r.account_no for r in rows}) == len(rows)
    assert all(0 <= r.score <= 1 for r in rows)
    known = sorted((r.score, r.cured) for r in rows if r.held_out and r.cured is not None)
    uncured, wins = 0, 0
    for _, cured in known:
        wins += uncured * cured
        uncured += 1 - cured
    assert len(known) > 300
    assert wins / (uncured * (len(known) - uncured)) > 0.75


def test_recovery_scores_without_outcomes(spark, odd_dir):
    positions, later = read_table(spark, odd_dir, "positions"), read_later_positions(spark, odd_dir)
    for outcomes in (later.limit(0), later.withColumn("snapshot", F.lit(1)).withColumn("days_overdue", F.lit(0))):
        scores = score_recovery(positions, outcomes)
        assert scores.where("score is null or score < 0 or score > 1").count() == 0
    recovery_propensity(spark, odd_dir).collect()
