"""Jobs that write: reruns replace output, cohorts partition the audience, recording
in the ledger is idempotent and suppresses later runs."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from dunning.config import CampaignConfig
from dunning.functions.taxid import complete_tax_id
from dunning.plans import audience, ledger, notices, quality
from dunning.plans.changes import audience_change_report
from dunning.plans.sketches import (
    APPROX_CUSTOMERS_BY_SEGMENT_EXACT_SQL,
    APPROX_NOTIFIED_CONTRACTS_BY_MONTH_EXACT_SQL,
    approx_balance_quantiles,
    approx_customers_by_segment,
    approx_notified_contracts_by_month,
)
from dunning.plans.sqltext import POPULATION_WHERE, eligibility_sql
from dunning.sources.tables import read_table
from tests.compare import spark_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def keys(df):
    return sorted(r.DOCUMENTO_DE_ORIGEM for r in df.select("DOCUMENTO_DE_ORIGEM").collect())


def test_audience_rerun_replaces_and_cohorts_partition(spark, sf_dir):
    out = scratch()
    first = audience.notice_audience(spark, sf_dir, out_dir=f"{out}/aud")
    n = first.count()
    rows = spark_rows(first)
    again = audience.notice_audience(spark, sf_dir, out_dir=f"{out}/aud")
    assert again.count() == n
    assert spark_rows(again) == rows
    treated = audience.notice_delivery_file(spark, sf_dir, out_dir=f"{out}/deliver")
    control = audience.control_group_file(spark, sf_dir, out_dir=f"{out}/control")
    assert set(keys(treated)).isdisjoint(keys(control))
    assert sorted(keys(treated) + keys(control)) == keys(again)
    assert treated.where(F.col("JA_RECEBEU") != 1).count() == 0
    assert control.where(F.col("JA_RECEBEU") != 0).count() == 0
    assert again.select("DOCUMENTO_DE_ORIGEM").distinct().count() == n


def test_ledger_recording_is_idempotent_and_suppresses(spark, sf_dir):
    out = scratch()
    added = audience.ledger_record_sent(spark, sf_dir, out_dir=out)
    docs = sorted(r.document for r in added.collect())
    delivered = keys(audience.notice_delivery_file(spark, sf_dir, out_dir=f"{out}/check"))
    assert docs == sorted(str(k) for k in delivered)
    again = sorted(r.document for r in audience.ledger_record_sent(spark, sf_dir, out_dir=out).collect())
    assert again == docs
    full = ledger.read_ledger(spark, sf_dir, f"{out}/ledger")
    source = read_table(spark, sf_dir, "notary_ledger")
    assert full.count() == source.count() + len(docs)
    assert full.groupBy("document").count().where("count > 1").join(
        source.groupBy("document").count().where("count > 1"), "document", "left_anti").count() == 0
    later = audience.notice_audience(spark, sf_dir, out_dir=f"{out}/later", ledger_dir=f"{out}/ledger")
    assert set(keys(later)).isdisjoint(delivered)


def test_snapshot_load_replaces_only_its_partition(spark, sf_dir):
    out = scratch()
    a = quality.positions_snapshot_load(spark, sf_dir, 20260109, out_dir=out).count()
    b = quality.positions_snapshot_load(spark, sf_dir, 20260108, out_dir=out).count()
    assert quality.positions_snapshot_load(spark, sf_dir, 20260109, out_dir=out).count() == a
    table = spark.read.parquet(out)
    assert table.where("snapshot = 20260108").count() == b
    assert table.count() == a + b


def test_feed_ingest_quarantines_unparsable(spark, sf_dir):
    out = scratch()
    typed = notices.notice_feed_ingest(spark, sf_dir, out_dir=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert typed.where(F.col("notice_contract").isNull()).count() == 0
    assert quarantine.where(F.col("notice_contract").rlike(r"^-?[0-9]+\z")).count() == 0
    assert typed.where(F.col("product_code") == "product_code").count() == 0


def _within(estimates, exact, tol=0.05):
    for key, value in exact.items():
        assert abs(estimates[key] - value) <= tol * value, (key, estimates[key], value)


def test_approx_counts_within_five_percent(spark, sf_dir, duck):
    est = {(r.franchise, r.sub_channel): r.customers for r in approx_customers_by_segment(spark, sf_dir).collect()}
    exact = {(f, s): c for f, s, c in duck.execute(APPROX_CUSTOMERS_BY_SEGMENT_EXACT_SQL).fetchall()}
    assert est.keys() == exact.keys()
    _within(est, exact)
    est = {r.month: r.contracts for r in approx_notified_contracts_by_month(spark, sf_dir).collect()}
    exact = {m: c for m, c in duck.execute(APPROX_NOTIFIED_CONTRACTS_BY_MONTH_EXACT_SQL).fetchall()}
    assert est.keys() == exact.keys()
    _within(est, exact)


def test_approx_quantiles_within_five_percent(spark, sf_dir, duck):
    exact_sql = f"""
        SELECT franchise, list(CAST(book_balance AS DOUBLE) ORDER BY book_balance) AS balances
        FROM (SELECT DISTINCT * FROM positions WHERE snapshot = 20260109 AND {POPULATION_WHERE}
              AND {eligibility_sql()} AND book_balance IS NOT NULL)
        GROUP BY franchise"""
    exact = dict(duck.execute(exact_sql).fetchall())
    got = {r.franchise: r for r in approx_balance_quantiles(spark, sf_dir).collect()}
    assert got.keys() == exact.keys()
    for franchise, values in exact.items():
        row = got[franchise]
        assert row.rows == len(values)
        for q, estimate in [(0.5, row.p50), (0.9, row.p90)]:
            target = values[math.ceil(q * len(values)) - 1]
            assert abs(estimate - target) <= 0.05 * abs(target)


def test_late_rows_do_not_depend_on_session_time_zone(spark, sf_dir, duck):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = sorted(tuple(r) for r in quality.late_position_rows(spark, sf_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    want = sorted(tuple(r) for r in duck.execute(quality.LATE_POSITION_ROWS_SQL).fetchall())
    assert got == want


def test_audience_change_report_matches_two_runs(spark, sf_dir):
    def ids(snapshot):
        cfg = CampaignConfig(positions_snapshot=snapshot)
        return {r.NUM_CPF for r in audience.build_audience_from_dir(spark, sf_dir, cfg).collect()}

    before, after = ids(20260108), ids(20260109)
    report = audience_change_report(spark, sf_dir).select(
        "change", "current_stage", complete_tax_id(F.col("tax_root")).alias("tax_id")).collect()
    entered = {r.tax_id for r in report if r.change == "entered"}
    left = {r.tax_id for r in report if r.change == "left"}
    assert entered and left
    assert entered == after - before
    assert left == before - after
    assert all(r.current_stage != "audience" for r in report if r.change == "left")


def test_second_campaign_delivers_nothing_already_sent(spark, sf_dir):
    """Two runs share a ledger; a changed rerun erases nothing and keeps the send times."""
    out = scratch()
    cfg = CampaignConfig(positions_snapshot=20260108)
    first = {r.document for r in audience.ledger_record_sent(spark, sf_dir, cfg, out_dir=out).collect()}
    second = {r.document for r in audience.ledger_record_sent(spark, sf_dir, out_dir=out).collect()}
    assert first and second and not first & second
    rows = lambda: {(r.document, r.run, r.sent_at) for r in spark.read.parquet(f"{out}/ledger").collect()}
    before = rows()
    audience.ledger_record_sent(spark, sf_dir, cfg.with_(treatment_high=500), out_dir=out)
    assert rows() == before


def test_loading_an_emptied_day_removes_its_rows(spark, sf_dir):
    out, source = scratch(), scratch()
    other = quality.positions_snapshot_load(spark, sf_dir, 20260108, out_dir=out).count()
    assert quality.positions_snapshot_load(spark, sf_dir, 20260109, out_dir=out).count() > 0
    read_table(spark, sf_dir, "positions").where("snapshot <> 20260109").write.parquet(f"{source}/positions.parquet")
    assert quality.positions_snapshot_load(spark, source, 20260109, out_dir=out).count() == 0
    assert spark.read.parquet(out).where("snapshot = 20260108").count() == other
