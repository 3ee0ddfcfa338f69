"""Each job compared with its SQL statement on the sf0.01 tables and on the odd tables
(nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from dunning.plans import audience, cap_audit, caps, contacts, contracts, measurement, notices, outcomes, positions, quality, recovery, scenarios
from tests.compare import assert_same

CASES = [
    (positions.position_snapshot, positions.POSITION_SNAPSHOT_SQL),
    (positions.overdue_population, positions.OVERDUE_POPULATION_SQL),
    (positions.tiered_eligibility, positions.TIERED_ELIGIBILITY_SQL),
    (positions.eligibility_by_segment, positions.ELIGIBILITY_BY_SEGMENT_SQL),
    (positions.notice_contract_keys, positions.NOTICE_CONTRACT_KEY_SQL),
    (positions.product_grouping, positions.PRODUCT_GROUPING_SQL),
    (positions.tax_id_completion, positions.TAX_ID_COMPLETION_SQL),
    (positions.hash_buckets, positions.HASH_BUCKET_SQL),
    (positions.cohort_assignment, positions.COHORT_ASSIGNMENT_SQL),
    (positions.bucket_histogram, positions.BUCKET_HISTOGRAM_SQL),
    (positions.tax_root_anomalies, positions.TAX_ROOT_ANOMALIES_SQL),
    (positions.minimum_audience, positions.MINIMUM_AUDIENCE_SQL),
    (contracts.active_collection_contracts, contracts.ACTIVE_COLLECTION_CONTRACTS_SQL),
    (contracts.eligible_contracts, contracts.ELIGIBLE_CONTRACTS_SQL),
    (contracts.unmatched_positions, contracts.UNMATCHED_POSITIONS_SQL),
    (contracts.contract_key_alignment, contracts.CONTRACT_KEY_ALIGNMENT_SQL),
    (contracts.debtor_snapshot_gaps, contracts.DEBTOR_SNAPSHOT_GAPS_SQL),
    (contracts.top_contract_per_customer, contracts.TOP_CONTRACT_PER_CUSTOMER_SQL),
    (contracts.ledger_suppression, contracts.LEDGER_SUPPRESSION_SQL),
    (contacts.best_phone, contacts.BEST_PHONE_SQL),
    (contacts.best_phone_by_score, contacts.BEST_PHONE_BY_SCORE_SQL),
    (contacts.lowest_email_preference, contacts.LOWEST_EMAIL_PREFERENCE_SQL),
    (contacts.preferred_emails, contacts.PREFERRED_EMAILS_SQL),
    (contacts.preferred_email, contacts.PREFERRED_EMAIL_SQL),
    (contacts.email_tie_report, contacts.EMAIL_TIE_REPORT_SQL),
    (contacts.contact_enrichment, contacts.CONTACT_ENRICHMENT_SQL),
    (contacts.contact_coverage, contacts.CONTACT_COVERAGE_SQL),
    (notices.feed_a_notices, notices.FEED_A_NOTICES_SQL),
    (notices.feed_b_notices, notices.FEED_B_NOTICES_SQL),
    (notices.notice_match, notices.NOTICE_MATCH_SQL),
    (notices.notice_recency, notices.NOTICE_RECENCY_SQL),
    (notices.cooldown_exclusions, notices.COOLDOWN_EXCLUSIONS_SQL),
    (notices.ledger_document_forms, notices.LEDGER_DOCUMENT_FORMS_SQL),
    (measurement.treatment_effect_measurement, measurement.TREATMENT_EFFECT_SQL),
    (caps.latest_contract_cap, caps.LATEST_CONTRACT_CAP_SQL),
    (caps.contract_cap_breach, caps.CONTRACT_CAP_BREACH_SQL),
    (caps.latest_customer_cap, caps.LATEST_CUSTOMER_CAP_SQL),
    (caps.customer_cap_gate, caps.CUSTOMER_CAP_GATE_SQL),
    (caps.cap_status_texts, caps.CAP_STATUS_TEXTS_SQL),
    (caps.tax_id_check, caps.TAX_ID_CHECK_SQL),
    (quality.repeated_row_counts, quality.REPEATED_ROW_COUNTS_SQL),
    (quality.restated_positions, quality.RESTATED_POSITIONS_SQL),
    (quality.late_position_rows, quality.LATE_POSITION_ROWS_SQL),
    (quality.snapshot_population_changes, quality.SNAPSHOT_POPULATION_CHANGES_SQL),
    (quality.customer_concentration, quality.CUSTOMER_CONCENTRATION_SQL),
    (quality.days_overdue_bands, quality.DAYS_OVERDUE_BANDS_SQL),
    (audience.notice_audience_contact_required, audience.NOTICE_AUDIENCE_CONTACT_REQUIRED_SQL),
    (audience.notice_audience_next_contract, audience.NOTICE_AUDIENCE_NEXT_CONTRACT_SQL),
    (audience.build_audience_from_dir, audience.NOTICE_AUDIENCE_SQL),
    (audience.cohort_balance, audience.COHORT_BALANCE_SQL),
    (audience.audience_funnel, audience.AUDIENCE_FUNNEL_SQL),
    (outcomes.customer_campaign_outcome, outcomes.CUSTOMER_CAMPAIGN_OUTCOME_SQL),
    (outcomes.arrears_migration, outcomes.ARREARS_MIGRATION_SQL),
    (caps.cap_breach_periods, caps.CAP_BREACH_PERIODS_SQL),
    (cap_audit.notice_cap_audit, cap_audit.NOTICE_CAP_AUDIT_SQL),
    (cap_audit.over_cap_overdue_spells, cap_audit.OVER_CAP_OVERDUE_SPELLS_SQL),
    (recovery.recovery_curves, recovery.RECOVERY_CURVES_SQL),
    (recovery.recovery_report, recovery.RECOVERY_REPORT_SQL),
    (scenarios.threshold_scenarios, scenarios.THRESHOLD_SCENARIOS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sf001(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)
