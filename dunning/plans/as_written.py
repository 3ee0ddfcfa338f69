"""The campaign exactly as its original statement computes it.

Kept for audits and for explaining run-over-run differences.  The statement multiplies
candidate rows (every preferred e-mail tie, every matching notice row of either feed, every
load of both cap histories) and keeps these rule quirks:

* contract caps: per (cap client, account) only the first joined row by load date
  survives, plus every row without a load date (unmatched rows included);
* customer caps: per (cap client, tax id) the first joined row survives regardless of
  contacts; other rows need a NULL load date and a contact.  All rows without a cap
  match share one group in the statement, so exactly one of them is exempt from the
  contact test;
* each customer's top row by rounded balance is chosen before the notice and cap tests;
* the name comes from the chosen row's feed-A notice, else its feed-B notice.

Where the statement leaves the row open, the choice here is deterministic (the same
order as the production audience, then every column).  Of the rows that a candidate is
multiplied into, that order can only choose the one with the smallest e-mail and names and
the worst cap status.  So every input is reduced to that before it is joined, and no
candidate is ever repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from dunning.config import CampaignConfig
from dunning.functions.rules import breach_flag
from dunning.operators.joins import spread_left_join
from dunning.operators.selection import asc, desc, sort_key
from dunning.plans.audience import delivery_layout, drop_sent
from dunning.plans.caps import gate_cap_summary
from dunning.plans.contacts import choose_phone, preferred_email_rows
from dunning.plans.contracts import eligible_contract_rows, frequent_clients, frequent_roots
from dunning.plans.notices import feed_a_rows, feed_b_rows, match_notices
from dunning.sources.sinks import cut_lineage
from dunning.sources.tables import CampaignTables

DEFAULT = CampaignConfig()

ROW_ORDER = [
    desc("book_balance"),
    asc("account_no"),
    desc("contract_cap_breach"),
    desc("customer_cap_breach"),
    asc("email"),
    asc("name_a"),
    asc("name_b"),
    desc("current_balance"),
    desc("last_overdue_date"),
    asc("phone"),
]


def _window_order(df: DataFrame, order) -> list[F.Column]:
    """Window sort expressions equal to ``order`` with NULLs last, then every column."""
    terms = [o.expr.desc_nulls_last() if o.descending else o.expr.asc_nulls_last() for o in order]
    return terms + [F.col(c).asc_nulls_last() for c in df.columns]


def _contract_cap_summary(contract_caps: DataFrame, cfg: CampaignConfig) -> DataFrame:
    """Per account: the worst breach of its cap clients' latest dated loads and that of its undated
    loads; NULL where it has none."""
    breach = breach_flag(F.col("cap_status"), cfg.contract_safe_text)
    dated = F.col("load_date").isNotNull()
    return contract_caps.groupBy("client_id", "account_no").agg(
        F.max(F.when(dated, F.struct("load_date", breach.alias("breach")))).alias("_latest"),
        F.max(F.when(~dated, breach)).alias("_undated"),
    ).groupBy("account_no").agg(
        F.max("_latest.breach").alias("_dated_breach"), F.max("_undated").alias("_undated_breach"))


def as_written_rows(t: CampaignTables, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The candidates that the contract-cap step leaves, with the customer-cap summary of their root."""
    extra = ["franchise", "sub_channel", "block_code", "days_overdue"]
    base = eligible_contract_rows(t, cfg, extra=extra)
    mails = preferred_email_rows(t.emails).groupBy("client_key").agg(F.min("email").alias("email"))
    phone = choose_phone(t.phones).select("client_key", "phone")
    clients = frequent_clients(t, cfg)
    rows = spread_left_join(base, mails, "client_key", clients, ["account_no"])
    rows = spread_left_join(rows, phone, "client_key", clients, ["account_no"])
    rows = match_notices(rows, feed_a_rows(t.notice_actions, cfg), feed_b_rows(t.notice_feed, cfg))

    rows = rows.join(_contract_cap_summary(t.contract_caps, cfg), "account_no", "left")
    # Dated loads keep an account's first candidate only, undated loads and accounts without loads keep all.
    order = [o for o in ROW_ORDER if o.term not in ("contract_cap_breach", "customer_cap_breach")]
    first = F.row_number().over(Window.partitionBy("account_no").orderBy(*_window_order(rows, order))) == 1
    dated, undated = F.col("_dated_breach"), F.col("_undated_breach")
    rows = (
        rows.withColumn("_first", first)
        .where(F.col("_first") | undated.isNotNull() | dated.isNull())
        .withColumn("contract_cap_breach", F.coalesce(F.greatest(F.when(F.col("_first"), dated), undated), F.lit(0)))
        .drop("_first", "_dated_breach", "_undated_breach")
    )
    summary = gate_cap_summary(t.customer_caps, cfg).withColumn("tax_root", F.col("root"))
    return spread_left_join(rows, summary, "tax_root", frequent_roots(t, cfg), ["account_no"])


def as_written_audience(t: CampaignTables, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The statement's output: top row per customer first, then notice and cap tests,
    ledger suppression and the delivery layout.

    The customer-cap step and the top row per customer are one aggregation per root: its first
    row if it has cap history, its best row with a contact if it has undated loads or no history,
    and its best unmatched row.  The one unmatched row the statement exempts from the contact
    test is the global minimum of the last, read as a scalar subquery over the same aggregate,
    which is stored so that both readers share it.
    """
    rows = as_written_rows(t, cfg)
    payload = ["tax_root", "account_no", "current_balance", "last_overdue_date", "email", "phone", "name", "notified", "contract_cap_breach"]
    has_caps, undated = F.col("root").isNotNull(), F.col("undated_breach")
    contactable = F.col("phone").isNotNull() | F.col("email").isNotNull()

    def top(breach: F.Column) -> F.Column:
        order = [desc(breach) if o.term == "customer_cap_breach" else o for o in ROW_ORDER]
        return F.struct(*sort_key(rows, order), *payload, breach.alias("customer_cap_breach"))

    per_root = cut_lineage(rows.groupBy("tax_root").agg(
        F.min(F.when(has_caps, top(F.coalesce("rank1_breach", F.lit(0))))).alias("_first"),
        F.min(F.when(contactable & (undated.isNotNull() | ~has_caps), top(F.coalesce(undated, F.lit(0))))).alias("_free"),
        F.min(F.when(~has_caps, top(F.lit(0)))).alias("_unmatched"),
    ))
    exempt = per_root.select(F.min("_unmatched")).scalar()
    is_exempt = F.col("_unmatched") == exempt
    choice = F.least("_first", "_free", F.when(is_exempt, F.col("_unmatched")))
    chosen = (
        per_root.where(F.col("tax_root").isNotNull()).select(choice.alias("_choice"))
        .where(F.col("_choice").isNotNull())
        .select(*[F.col("_choice")[c].alias(c) for c in [*payload, "customer_cap_breach"]])
    )
    passing = chosen.where((F.col("notified") == 1) & (F.col("contract_cap_breach") == 0) & (F.col("customer_cap_breach") == 0))
    return delivery_layout(drop_sent(passing, t.notary_ledger), cfg)


def notice_audience_as_written(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Reproduce the campaign output as the original statement computes it."""
    return as_written_audience(CampaignTables.load(spark, base_dir), cfg)
