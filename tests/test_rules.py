"""Edge cases of the campaign rules on hand-built rows.

Names, keys, phones and e-mails below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from dunning.config import CampaignConfig
from dunning.plans.audience import build_audience
from dunning.plans.caps import gate_pairs
from dunning.plans.contacts import choose_phone, enrich_contacts, preferred_email_rows, single_email
from dunning.plans.contracts import eligible_contract_rows
from dunning.plans.notices import feed_b_rows
from dunning.sources.schemas import SCHEMAS
from tests.builders import contract, debtor, notice_a, one_customer, position, tables

CFG = CampaignConfig()


def audience_accounts(spark, t, cfg=CFG):
    return sorted(r.DOCUMENTO_DE_ORIGEM for r in build_audience(t, cfg).collect())


def test_baseline_customer_is_selected(spark):
    rows = build_audience(one_customer(spark), CFG).collect()
    assert len(rows) == 1
    row = rows[0]
    assert row.DOCUMENTO_DE_ORIGEM == 7 and row.NUM_CPF == "00000012360" and row.TELEFONE_COMPLET == "tel-1"
    assert row.VALOR_DIVIDA == Decimal("1000.00") and row.RAZAO_SOCIAL == "A NAME"


def test_oldest_phone_wins_and_null_date_last(spark):
    phones = [("CL1", "old", "1", "20200101"), ("CL1", "new", "9", "20250101"), ("CL1", "nodate", "10", None),
              ("CL1", None, "10", "20000101")]
    df = spark.createDataFrame(phones, SCHEMAS["phones"])
    assert [r.phone for r in choose_phone(df).collect()] == ["old"]
    assert [r.phone for r in choose_phone(df, by_score=True).collect()] == ["nodate"]


def test_contactless_customer_kept_only_with_safe_cap_row(spark):
    no_contact = dict(phones=[])
    assert audience_accounts(spark, one_customer(spark, **no_contact)) == []
    caps = [(900, "00000012302", "within customer cap", dt.date(2025, 5, 1))]
    assert audience_accounts(spark, one_customer(spark, customer_caps=caps, **no_contact)) == [7]
    required = CFG.with_(require_contact=True)
    assert audience_accounts(spark, one_customer(spark, customer_caps=caps, **no_contact), required) == []


def test_larger_contract_chosen_with_one_cap_row(spark):
    t = one_customer(
        spark,
        positions=[position(7, 123, 60000), position(8, 123, 90000)],
        collection_contracts=[contract(7, "CL1"), contract(8, "CL1")],
        notice_actions=[notice_a(70000, 123), notice_a(80000, 123)],
        customer_caps=[(900, "00000012302", "within customer cap", dt.date(2025, 5, 1))],
    )
    assert audience_accounts(spark, t) == [8]


def test_unmatched_customers_need_contact(spark):
    t = tables(
        spark,
        positions=[position(7, 123, 60000), position(9, 456, 60000)],
        collection_contracts=[contract(7, "CL1"), contract(9, "CL2")],
        debtors=[debtor("CL1"), debtor("CL2")],
        phones=[("CL1", "tel-1", "5", "20240101")],
        notice_actions=[notice_a(70000, 123), notice_a(90000, 456)],
    )
    assert audience_accounts(spark, t) == [7]


def test_largest_contract_not_notified_drops_customer(spark):
    t = one_customer(
        spark,
        positions=[position(7, 123, 60000), position(8, 123, 90000)],
        collection_contracts=[contract(7, "CL1"), contract(8, "CL1")],
        notice_actions=[notice_a(70000, 123)],
    )
    assert audience_accounts(spark, t) == []
    assert audience_accounts(spark, t, CFG.with_(try_next_contract=True)) == [7]


def test_missing_contract_or_client_snapshot_drops(spark):
    assert audience_accounts(spark, one_customer(spark, debtors=[debtor("CL1", "20260114")])) == []
    assert audience_accounts(spark, one_customer(spark, collection_contracts=[contract(7, "CL1", snapshot="20260114")])) == []
    assert audience_accounts(spark, one_customer(spark, collection_contracts=[contract(7, "CL1", litigation="S")])) == []


def test_feed_b_cooldown_and_null_months(spark):
    rows = [("101", "1", "N", "1", 202511), ("101", "2", "N", "1", 202512), ("101", "3", "N", "1", 202601),
            ("101", "4", "N", "1", None), ("product_code", "notice_contract", "name", "tax_id", 202509)]
    df = spark.createDataFrame(rows, SCHEMAS["notice_feed"])
    assert sorted(r.notice_contract for r in feed_b_rows(df).collect()) == ["1", "3"]


def test_named_partner_under_threshold_never_defaults(spark):
    t = one_customer(spark, positions=[position(7, 123, 60000, sub_channel="PARTNER AIR")])
    assert audience_accounts(spark, t) == []
    t = one_customer(spark, positions=[position(7, 123, 60000, sub_channel=None)])
    assert audience_accounts(spark, t) == []


def test_email_ties_multiply_enrichment_but_not_output(spark):
    emails = [("CL1", 1, "b@example.test"), ("CL1", 1, "a@example.test"), ("CL1", 2, "0@example.test"),
              ("CL1", None, "z@example.test")]
    t = one_customer(spark, emails=emails)
    assert sorted(r.email for r in preferred_email_rows(t.emails).collect()) == ["a@example.test", "b@example.test"]
    assert [r.email for r in single_email(t.emails).collect()] == ["a@example.test"]
    enriched = enrich_contacts(eligible_contract_rows(t, CFG), t, CFG)
    assert enriched.count() == 2
    rows = build_audience(t, CFG).collect()
    assert [r.EMAIL_CLIENTE for r in rows] == ["a@example.test"]


def test_card_notice_must_end_in_four_zeros(spark):
    assert audience_accounts(spark, one_customer(spark, notice_actions=[notice_a(70001, 123)])) == []
    assert audience_accounts(spark, one_customer(spark, notice_actions=[notice_a(70000, 999)])) == []


def test_cap_texts_and_precedence(spark):
    def caps(status):
        return [(900, "00000012302", status, dt.date(2025, 5, 1))]

    assert audience_accounts(spark, one_customer(spark, customer_caps=caps(None))) == [7]
    assert audience_accounts(spark, one_customer(spark, customer_caps=caps("within customer cap"))) == [7]
    assert audience_accounts(spark, one_customer(spark, customer_caps=caps("within contract cap"))) == []
    assert audience_accounts(spark, one_customer(spark, customer_caps=caps(""))) == []
    vq = [(1, 7, "cap reached", dt.date(2025, 1, 1)), (1, 7, "within contract cap", dt.date(2025, 6, 1))]
    assert audience_accounts(spark, one_customer(spark, contract_caps=vq)) == [7]
    vq_undated = vq + [(2, 7, "breach", None)]
    assert audience_accounts(spark, one_customer(spark, contract_caps=vq_undated)) == []


def test_ledger_compares_account_as_text(spark):
    ledger = [(1, "7", "office", "SENT", dt.datetime(2025, 1, 1))]
    assert audience_accounts(spark, one_customer(spark, notary_ledger=ledger)) == []
    padded = [(1, "007", "office", "SENT", dt.datetime(2025, 1, 1)), (2, "7 ", "office", "SENT", dt.datetime(2025, 1, 1))]
    assert audience_accounts(spark, one_customer(spark, notary_ledger=padded)) == [7]


def test_null_and_long_roots(spark):
    assert audience_accounts(spark, one_customer(spark, positions=[position(7, None, 60000)])) == []
    t = one_customer(spark, positions=[position(7, 12345678901, 60000)], notice_actions=[notice_a(70000, 12345678901)])
    rows = build_audience(t, CFG).collect()
    assert [r.NUM_CPF for r in rows] == ["12345678909"]


def test_rounding_and_unrounded_eligibility(spark):
    t = one_customer(spark, positions=[position(7, 123, "49999.9960")])
    assert audience_accounts(spark, t) == []
    t = one_customer(spark, positions=[position(7, 123, "50000")], collection_contracts=[contract(7, "CL1", "10.005")])
    rows = build_audience(t, CFG).collect()
    assert rows[0].VALOR_DIVIDA == Decimal("10.01")


def test_arrears_window_edges(spark):
    for days, kept in [(89, []), (90, [7]), (364, [7]), (365, [])]:
        assert audience_accounts(spark, one_customer(spark, positions=[position(7, 123, 60000, days=days)])) == kept


def test_block_codes_exact(spark):
    assert audience_accounts(spark, one_customer(spark, positions=[position(7, 123, 60000, block="H")])) == []
    assert audience_accounts(spark, one_customer(spark, positions=[position(7, 123, 60000, block="h")])) == [7]


def test_gate_pairs_for_undated_rows(spark):
    caps = [(900, "00000012302", "within customer cap", None), (901, "00000012302", "breach", None)]
    t = one_customer(spark, customer_caps=caps)
    enriched = enrich_contacts(eligible_contract_rows(t, CFG), t, CFG)
    pairs = gate_pairs(enriched, t, CFG).collect()
    assert sorted((r.cap_client_id, r.customer_breach) for r in pairs) == [(900, 0), (901, 1)]
    # The breaching pair ranks first for the customer, so the customer is dropped.
    assert audience_accounts(spark, t) == []
    # One breaching pair fails the candidate, whatever its other pairs say.
    assert audience_accounts(spark, t, CFG.with_(try_next_contract=True)) == []


def test_next_contract_skips_the_breaching_first_candidate(spark):
    """A dated breach pairs with the largest contract only; an undated clean row keeps the others."""
    caps = [(900, "00000012302", "breach", dt.date(2025, 1, 1)), (900, "00000012302", "within customer cap", None)]
    t = one_customer(
        spark, customer_caps=caps, positions=[position(7, 123, 60000), position(8, 123, 50000)],
        collection_contracts=[contract(7, "CL1"), contract(8, "CL1")],
        notice_actions=[notice_a(70000, 123), notice_a(80000, 123)])
    assert audience_accounts(spark, t) == []
    assert audience_accounts(spark, t, CFG.with_(try_next_contract=True)) == [8]


def test_gate_keeps_repeated_pairs(spark):
    """A restated account and a repeated undated cap row give every combination."""
    caps = [(900, "00000012302", "breach", None)] * 2
    t = one_customer(spark, customer_caps=caps, positions=[position(7, 123, 60000), position(7, 123, 61000)])
    enriched = enrich_contacts(eligible_contract_rows(t, CFG), t, CFG)
    assert enriched.count() == 2
    assert gate_pairs(enriched, t, CFG).count() == 4


def test_one_row_per_root_and_stable_under_repartition(spark):
    t = one_customer(
        spark,
        positions=[position(a, 123 + a % 3, 60000 + a) for a in range(1, 30)],
        collection_contracts=[contract(a, f"CL{a}") for a in range(1, 30)],
        debtors=[debtor(f"CL{a}") for a in range(1, 30)],
        phones=[(f"CL{a}", f"tel-{a}", "5", "20240101") for a in range(1, 30)],
        notice_actions=[notice_a(a * 10000, 123 + a % 3) for a in range(1, 30)],
    )
    first = build_audience(t, CFG)
    assert first.count() == first.select("NUM_CPF").distinct().count() == 3
    shuffled = t.replace(positions=t.positions.repartition(7), collection_contracts=t.collection_contracts.repartition(5))
    assert sorted(map(tuple, build_audience(shuffled, CFG).collect())) == sorted(map(tuple, first.collect()))


def test_as_written_exempts_one_unmatched_row(spark):
    from dunning.plans.as_written import as_written_audience

    t = tables(
        spark,
        positions=[position(7, 123, 60000), position(9, 456, 70000)],
        collection_contracts=[contract(7, "CL1"), contract(9, "CL2")],
        debtors=[debtor("CL1"), debtor("CL2")],
        notice_actions=[notice_a(70000, 123), notice_a(90000, 456)],
    )
    assert audience_accounts(spark, t) == []
    assert [r.DOCUMENTO_DE_ORIGEM for r in as_written_audience(t, CFG).collect()] == [9]


def test_as_written_repeats_no_candidate(spark):
    """Equal e-mails, notices and cap loads decide as if the contract were joined to each of them."""
    from dunning.plans.as_written import as_written_audience, as_written_rows

    t = one_customer(
        spark, emails=[("CL1", 1, f"{c}@example.com") for c in "cab"],
        notice_actions=[notice_a(70000, 123, name, month) for name in ("B NAME", "A NAME") for month in (202506, 202507)],
        contract_caps=[(1, 7, "within contract cap", None)] * 2 + [(2, 7, "within contract cap", dt.date(2025, 1, d)) for d in (1, 2)],
        customer_caps=[(1, "00000012300", "within customer cap", None)] * 3)
    assert as_written_rows(t, CFG).count() == 1
    assert [(r.EMAIL_CLIENTE, r.RAZAO_SOCIAL) for r in as_written_audience(t, CFG).collect()] == [("a@example.com", "A NAME")]


def test_as_written_matches_audience_on_plain_customers(spark):
    from dunning.plans.as_written import as_written_audience

    t = one_customer(spark)
    assert sorted(map(tuple, as_written_audience(t, CFG).collect())) == sorted(map(tuple, build_audience(t, CFG).collect()))


def test_treatment_effect_counts(spark):
    from dunning.plans.measurement import measure_effect

    later = 20260209
    before = [position(a, a, 60000) for a in range(1, 9)]
    # Accounts 1 and 4 recover, 2 is missing, 3 is blocked and 5 has grown older than a year.
    after = [position(1, 1, 0, days=0, snapshot=later), position(3, 3, 60000, block="H", snapshot=later),
             position(4, 4, 30000, days=30, snapshot=later), position(5, 5, 60000, days=400, snapshot=later)]
    cohort = spark.createDataFrame([(a, int(a <= 3)) for a in range(1, 6)], "DOCUMENTO_DE_ORIGEM long, JA_RECEBEU int")
    row = measure_effect(cohort, tables(spark, positions=before).positions, tables(spark, positions=after).positions).first()
    assert (row.treated_observed, row.treated_missing, row.treated_cured) == (2, 1, 1)
    assert (row.control_observed, row.control_missing, row.control_cured) == (2, 0, 1)
    assert (row.treated_repaid, row.control_repaid) == (0.5, 0.25)
    assert row.effect == 0 and abs(row.std_error - 0.5) < 1e-9
