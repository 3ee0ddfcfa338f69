"""Interest-cap histories: latest status per key, breach flags and the customer gate.

Histories are reduced per key with ``max(struct(load_date, breach))``: the struct's
order picks the latest load date and, on that date, any breach.  The reduction is an
ordinary aggregate, partial before the shuffle, so the cap tables never need a window
over all their loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dunning.config import CampaignConfig
from dunning.functions.rules import breach_flag
from dunning.functions.taxid import complete_padded, tax_id_is_valid
from dunning.operators.joins import spread_left_join
from dunning.operators.selection import asc, desc, top_one
from dunning.plans.contacts import enrich_contacts
from dunning.plans.contracts import eligible_contract_rows, frequent_roots
from dunning.plans.sqltext import ELIGIBLE_CONTRACTS_CTE, check_digits_sql
from dunning.sources.tables import CampaignTables, read_table

DEFAULT = CampaignConfig()


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    latest = F.max(F.struct(F.col("load_date"), F.col("breach"))).alias("_l")
    return df.groupBy(*keys).agg(latest).select(*keys, F.col("_l.load_date").alias("load_date"),
                                                F.col("_l.breach").alias("breach"))


def contract_cap_latest(contract_caps: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Latest non-NULL load per (cap client, account) and whether it breaches."""
    rows = contract_caps.where(F.col("load_date").isNotNull()).select(
        "client_id", "account_no", "load_date", breach_flag(F.col("cap_status"), cfg.contract_safe_text).alias("breach")
    )
    return _latest(rows, ["client_id", "account_no"])


def latest_contract_cap(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    return contract_cap_latest(read_table(spark, base_dir, "contract_caps"), cfg)


LATEST_CONTRACT_CAP_SQL = """
SELECT client_id, account_no, max(load_date) AS load_date,
       CAST(arg_max(b, (load_date, b)) AS INTEGER) AS breach
FROM (SELECT *, CASE WHEN cap_status IS NOT NULL AND cap_status <> 'within contract cap' THEN 1 ELSE 0 END AS b
      FROM contract_caps WHERE load_date IS NOT NULL)
GROUP BY client_id, account_no
"""


def contract_breach_by_account(contract_caps: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Per account: 1 when the latest dated status of any of its cap clients breaches, or
    when any undated status of the account breaches.  One scan, two aggregations."""
    breach = breach_flag(F.col("cap_status"), cfg.contract_safe_text)
    dated = F.col("load_date").isNotNull()
    per_client = contract_caps.groupBy("client_id", "account_no").agg(
        F.max(F.when(dated, F.struct(F.col("load_date"), breach.alias("breach")))).alias("_latest"),
        F.max(F.when(~dated, breach)).alias("_undated"),
    )
    return per_client.groupBy("account_no").agg(
        F.max(F.greatest(F.col("_latest.breach"), F.col("_undated"))).alias("contract_breach")
    )


def flag_contract_breach(rows: DataFrame, contract_caps: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    breach = contract_breach_by_account(contract_caps, cfg)
    return rows.join(breach, "account_no", "left").withColumn(
        "contract_breach", F.coalesce("contract_breach", F.lit(0))
    )


def contract_cap_breach(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Candidate accounts whose contract-level interest cap is breached."""
    t = CampaignTables.load(spark, base_dir)
    accounts = eligible_contract_rows(t, cfg).select("account_no").distinct()
    return flag_contract_breach(accounts, t.contract_caps, cfg)


CONTRACT_CAP_BREACH_SQL = f"""
WITH {ELIGIBLE_CONTRACTS_CTE},
flags AS (
    SELECT account_no, breach FROM ({LATEST_CONTRACT_CAP_SQL})
    UNION ALL
    SELECT account_no, CASE WHEN cap_status IS NOT NULL AND cap_status <> 'within contract cap' THEN 1 ELSE 0 END
    FROM contract_caps WHERE load_date IS NULL
)
SELECT a.account_no, CAST(coalesce(max(f.breach), 0) AS INTEGER) AS contract_breach
FROM (SELECT DISTINCT account_no FROM eligible) a LEFT JOIN flags f USING (account_no)
GROUP BY a.account_no
"""


def customer_cap_rows(customer_caps: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Customer cap rows with their breach flag and the root their tax id points to
    (first nine characters as an integer)."""
    return customer_caps.select(
        "client_id",
        "tax_id",
        "load_date",
        F.substring("tax_id", 1, 9).cast("long").alias("root"),
        breach_flag(F.col("cap_status"), cfg.customer_safe_text).alias("breach"),
    )


def latest_customer_cap(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Latest status per (cap client, tax id); a group without dates keeps NULL and
    breaches when any of its rows does."""
    rows = customer_cap_rows(read_table(spark, base_dir, "customer_caps"), cfg)
    return _latest(rows, ["client_id", "tax_id"]).select(
        "client_id", "tax_id", F.substring("tax_id", 1, 9).cast("long").alias("root"), "load_date", "breach"
    )


LATEST_CUSTOMER_CAP_SQL = """
SELECT client_id, tax_id, CAST(substring(tax_id, 1, 9) AS BIGINT) AS root, max(load_date) AS load_date,
       CAST(max(b) FILTER (WHERE load_date IS NOT DISTINCT FROM md) AS INTEGER) AS breach
FROM (SELECT *, CASE WHEN cap_status IS NOT NULL AND cap_status <> 'within customer cap' THEN 1 ELSE 0 END AS b,
             max(load_date) OVER (PARTITION BY client_id, tax_id) AS md
      FROM customer_caps)
GROUP BY client_id, tax_id
"""


# Order of candidate rows inside one cap group: largest balance, smallest account,
# smallest e-mail; the remaining terms only make the choice deterministic.
GATE_CANDIDATE_ORDER = [
    desc("book_balance"),
    asc("account_no"),
    asc("email"),
    desc("current_balance"),
    desc("last_overdue_date"),
    asc("phone"),
    asc("client_key"),
    asc("notice_contract"),
]


def gate_cap_summary(customer_caps: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Per root with cap history: ``rank1_breach``, the largest breach of the first pairs
    of the root's cap groups, and ``undated_breach``, the same over its undated rows
    (NULL when it has none).

    Pairs of a cap group rank by load date first, candidate terms next and the breach
    after them.  The candidate terms do not depend on the cap row, so the first pair of
    every group of a root is that group's best cap row (latest load, breaching first)
    with the root's first-ranked candidate.
    """
    rows = customer_cap_rows(customer_caps, cfg).where(F.col("root").isNotNull())
    undated_breach = F.when(F.col("load_date").isNull(), F.col("breach"))
    per_group = rows.groupBy("client_id", "tax_id", "root").agg(
        F.max(F.struct(F.col("load_date"), F.col("breach"))).alias("_g"),
        F.max(undated_breach).alias("_u_max"),
    )
    return per_group.groupBy("root").agg(
        F.max(F.col("_g.breach")).alias("rank1_breach"),
        F.max("_u_max").alias("undated_breach"),
    )


GATE_COLUMNS = ["account_no", "tax_root", "email", "phone", "cap_client_id", "cap_tax_id", "load_date", "customer_breach"]


def gate_pairs(enriched: DataFrame, t: CampaignTables, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Every surviving (cap row, candidate) pair and every surviving unmatched candidate.

    Repeated cap rows and restated candidates give repeated pairs.  Output grows with the
    pairs the rule keeps: one first pair per cap group, each undated cap row with each
    contactable candidate of its root (an equi-join that spreads roots with very many candidates),
    and contactable candidates of roots without history.
    """
    rows = customer_cap_rows(t.customer_caps, cfg).where(F.col("root").isNotNull())
    contactable = F.col("phone").isNotNull() | F.col("email").isNotNull()
    first = top_one(enriched.where(F.col("tax_root").isNotNull()), ["tax_root"], GATE_CANDIDATE_ORDER).select(
        "tax_root", "account_no", "email", "phone")
    group_best = rows.groupBy("client_id", "tax_id", "root").agg(
        F.max(F.struct(F.col("load_date"), F.col("breach"))).alias("_g")
    ).select(
        F.col("client_id").alias("cap_client_id"), F.col("tax_id").alias("cap_tax_id"), "root",
        F.col("_g.load_date").alias("load_date"), F.col("_g.breach").alias("customer_breach"),
    )
    # An undated first pair of a contactable candidate is one of the undated pairs below.
    rank1 = first.join(group_best, first["tax_root"] == group_best["root"]).where(
        F.col("load_date").isNotNull() | ~contactable).select(*GATE_COLUMNS)
    # Undated cap rows, plus one marker row per root with history: a contactable
    # candidate pairs with each undated row of its root, and survives unpaired only when
    # its root matches nothing at all (not even a marker).
    undated_rows = rows.where(F.col("load_date").isNull()).select(
        F.col("client_id").alias("cap_client_id"), F.col("tax_id").alias("cap_tax_id"), "root",
        "load_date", F.col("breach").alias("customer_breach"), F.lit(False).alias("_marker"),
    )
    markers = rows.select("root").distinct().select(
        F.lit(None).cast("long").alias("cap_client_id"), F.lit(None).cast("string").alias("cap_tax_id"), "root",
        F.lit(None).cast("date").alias("load_date"), F.lit(None).cast("int").alias("customer_breach"),
        F.lit(True).alias("_marker"),
    )
    by_root = undated_rows.unionByName(markers).withColumn("tax_root", F.col("root"))
    reachable = enriched.where(contactable).select("tax_root", "account_no", "email", "phone")
    paired = spread_left_join(reachable, by_root, "tax_root", frequent_roots(t, cfg), ["account_no", "email"])
    others = paired.where(F.col("root").isNull() | ~F.col("_marker")).select(
        "account_no", "tax_root", "email", "phone", "cap_client_id", "cap_tax_id", "load_date",
        F.coalesce("customer_breach", F.lit(0)).alias("customer_breach"),
    )
    return rank1.unionByName(others)


def customer_cap_gate(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The customer-cap gate applied to contact-enriched candidates, one row per
    surviving pair or unmatched candidate."""
    t = CampaignTables.load(spark, base_dir)
    return gate_pairs(enrich_contacts(eligible_contract_rows(t, cfg), t, cfg), t, cfg)


CUSTOMER_CAP_GATE_SQL = f"""
WITH {ELIGIBLE_CONTRACTS_CTE},
enriched AS (
    SELECT e.*, m.email, p.phone FROM eligible e
    LEFT JOIN (SELECT DISTINCT e.client_key, e.email FROM emails e
               JOIN (SELECT client_key, min(preference) AS p FROM emails GROUP BY 1) m
                 ON e.client_key = m.client_key AND e.preference = m.p) m ON e.client_key = m.client_key
    LEFT JOIN (SELECT client_key, phone FROM (
        SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY CAST(ref_date AS BIGINT) ASC NULLS LAST,
               CAST(score AS DOUBLE) DESC NULLS LAST, phone ASC) AS rn
        FROM phones WHERE phone IS NOT NULL) WHERE rn = 1) p ON e.client_key = p.client_key
),
caps AS (
    SELECT client_id, tax_id, load_date, CAST(substring(tax_id, 1, 9) AS BIGINT) AS root,
           CASE WHEN cap_status IS NOT NULL AND cap_status <> 'within customer cap' THEN 1 ELSE 0 END AS breach
    FROM customer_caps
),
pairs AS (
    SELECT en.account_no, en.tax_root, en.email, en.phone, c.client_id, c.tax_id, c.load_date, c.breach,
           row_number() OVER (PARTITION BY c.client_id, c.tax_id ORDER BY c.load_date DESC NULLS LAST,
               en.book_balance DESC NULLS LAST, en.account_no ASC NULLS LAST, c.breach DESC,
               en.email ASC NULLS LAST, en.current_balance DESC NULLS LAST, en.last_overdue_date DESC NULLS LAST,
               en.phone ASC NULLS LAST, en.client_key ASC NULLS LAST, en.notice_contract ASC NULLS LAST) AS rn
    FROM enriched en JOIN caps c ON c.root = en.tax_root
)
SELECT * FROM (
    SELECT account_no, tax_root, email, phone, client_id AS cap_client_id, tax_id AS cap_tax_id, load_date,
           breach AS customer_breach
    FROM pairs WHERE rn = 1 OR (load_date IS NULL AND (phone IS NOT NULL OR email IS NOT NULL))
    UNION ALL
    SELECT account_no, tax_root, email, phone, NULL, NULL, NULL, 0 FROM enriched
    WHERE (phone IS NOT NULL OR email IS NOT NULL)
      AND (tax_root IS NULL OR tax_root NOT IN (SELECT root FROM caps WHERE root IS NOT NULL))
)
"""


def cap_status_texts(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Every cap status text of both histories, with its row count and whether the
    exact-text rule counts it as a breach."""
    contract = read_table(spark, base_dir, "contract_caps").select(F.lit("contract").alias("feed"), "cap_status")
    customer = read_table(spark, base_dir, "customer_caps").select(F.lit("customer").alias("feed"), "cap_status")
    counted = contract.unionByName(customer).groupBy("feed", "cap_status").agg(F.count(F.lit(1)).alias("rows"))
    breach = F.when(
        F.col("feed") == "contract", breach_flag(F.col("cap_status"), cfg.contract_safe_text)
    ).otherwise(breach_flag(F.col("cap_status"), cfg.customer_safe_text))
    return counted.withColumn("breach", breach)


CAP_STATUS_TEXTS_SQL = """
SELECT feed, cap_status, count(*) AS rows,
       CASE WHEN cap_status IS NULL THEN 0
            WHEN feed = 'contract' AND cap_status = 'within contract cap' THEN 0
            WHEN feed = 'customer' AND cap_status = 'within customer cap' THEN 0 ELSE 1 END AS breach
FROM (SELECT 'contract' AS feed, cap_status FROM contract_caps
      UNION ALL SELECT 'customer', cap_status FROM customer_caps)
GROUP BY 1, 2
"""


def tax_id_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the full tax ids of the customer cap history against their check digits."""
    ids = read_table(spark, base_dir, "customer_caps").select("tax_id").where(F.col("tax_id").isNotNull()).distinct()
    prefix = F.substring("tax_id", 1, 9)
    return ids.select(
        "tax_id",
        tax_id_is_valid(F.col("tax_id")).alias("valid"),
        F.when(prefix.rlike(r"^[0-9]+\z"), complete_padded(F.lpad(prefix, 9, "0"))).alias("expected"),
    )


TAX_ID_CHECK_SQL = f"""
SELECT tax_id,
       COALESCE(regexp_full_match(tax_id, '[0-9]{{11}}') AND tax_id = {check_digits_sql('substring(tax_id, 1, 9)')}, false) AS valid,
       CASE WHEN regexp_full_match(substring(tax_id, 1, 9), '[0-9]+')
            THEN {check_digits_sql("lpad(substring(tax_id, 1, 9), 9, '0')")} END AS expected
FROM (SELECT DISTINCT tax_id FROM customer_caps WHERE tax_id IS NOT NULL)
"""


def breach_periods(contract_caps: DataFrame, customer_caps: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Both cap histories as periods within and over the cap.

    The loads of a subject are first reduced to one status per date, so a window sorts at
    most one row per date.
    """
    loads = contract_caps.select(
        F.lit("contract").alias("feed"), "client_id", F.col("account_no").cast("string").alias("subject"), "load_date",
        breach_flag(F.col("cap_status"), cfg.contract_safe_text).alias("breach"),
    ).unionByName(customer_caps.select(
        F.lit("customer").alias("feed"), "client_id", F.col("tax_id").alias("subject"), "load_date",
        breach_flag(F.col("cap_status"), cfg.customer_safe_text).alias("breach")))
    subject = ["feed", "client_id", "subject"]
    dated = loads.where(F.col("load_date").isNotNull()).groupBy(*subject, "load_date").agg(F.max("breach").alias("breach"))
    by_date = Window.partitionBy(*subject).orderBy("load_date")
    changed = (F.col("breach") != F.lag("breach").over(by_date)).cast("int")
    numbered = dated.withColumn("_changed", F.coalesce(changed, F.lit(0))).withColumn("_period", F.sum("_changed").over(by_date))
    periods = numbered.groupBy(*subject, "_period", "breach").agg(
        F.min("load_date").alias("valid_from"), F.count(F.lit(1)).alias("loads"))
    valid_to = F.lead("valid_from").over(Window.partitionBy(*subject).orderBy("valid_from"))
    return periods.select(*subject, "valid_from", valid_to.alias("valid_to"), "breach", "loads")


def cap_breach_periods(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Periods within and over the interest caps, of both feeds."""
    return breach_periods(*(read_table(spark, base_dir, name) for name in ("contract_caps", "customer_caps")), cfg)


CAP_BREACH_PERIODS_SQL = """
WITH loads AS (
    SELECT 'contract' AS feed, client_id, CAST(account_no AS VARCHAR) AS subject, load_date,
           CASE WHEN cap_status IS NOT NULL AND cap_status <> 'within contract cap' THEN 1 ELSE 0 END AS b FROM contract_caps
    UNION ALL
    SELECT 'customer', client_id, tax_id, load_date,
           CASE WHEN cap_status IS NOT NULL AND cap_status <> 'within customer cap' THEN 1 ELSE 0 END FROM customer_caps),
dated AS (SELECT feed, client_id, subject, load_date, max(b) AS breach FROM loads WHERE load_date IS NOT NULL GROUP BY ALL),
starts AS (
    SELECT * FROM dated QUALIFY breach IS DISTINCT FROM lag(breach) OVER (PARTITION BY feed, client_id, subject ORDER BY load_date)),
periods AS (
    SELECT *, lead(load_date) OVER (PARTITION BY feed, client_id, subject ORDER BY load_date) AS valid_to FROM starts)
SELECT p.feed, p.client_id, p.subject, p.load_date AS valid_from, p.valid_to, p.breach,
       (SELECT count(*) FROM dated d WHERE d.feed = p.feed AND d.client_id IS NOT DISTINCT FROM p.client_id
        AND d.subject IS NOT DISTINCT FROM p.subject AND d.load_date >= p.load_date
        AND (p.valid_to IS NULL OR d.load_date < p.valid_to)) AS loads
FROM periods p
"""
