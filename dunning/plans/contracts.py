"""Pairing of eligible positions with active collection contracts, and the data-quality
reports around that pairing.

The pairing is an equi-join on (product code, account number).  Account numbers are
high-cardinality and not skewed, so the join needs no skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.config import CampaignConfig
from dunning.functions.rules import account_from_contract, holder_label, notice_contract_key, product_group
from dunning.operators.filters import active_contract_rows, overdue_population_rows, qualifying_positions
from dunning.operators.joins import frequent_keys
from dunning.operators.selection import asc, desc, best_struct
from dunning.plans.positions import money2
from dunning.plans.sqltext import ACTIVE_CTE, ELIGIBLE_CONTRACTS_CTE, QUALIFYING_CTE
from dunning.sources.tables import CampaignTables

DEFAULT = CampaignConfig()

ELIGIBLE_COLUMNS = [
    "account_no",
    "tax_root",
    "product_group",
    "notice_contract",
    "book_balance",
    "current_balance",
    "client_key",
    "last_overdue_date",
    "holder_label",
]


def active_contracts(contracts: DataFrame, debtors: DataFrame, snapshot: str) -> DataFrame:
    """Active contracts of the snapshot, typed: account and product code as integers,
    current balance in cents."""
    return active_contract_rows(contracts, debtors, snapshot).select(
        "contract_no",
        account_from_contract().alias("account_no"),
        F.col("product_code").cast("long").alias("product_code"),
        "client_key",
        money2(F.col("current_balance")).alias("current_balance"),
        "last_overdue_date",
        holder_label().alias("holder_label"),
    )


def active_collection_contracts(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Open, non-litigated contracts of the run's contract snapshot whose client is in
    the client master of that snapshot."""
    t = CampaignTables.load(spark, base_dir)
    return active_contracts(t.collection_contracts, t.debtors, cfg.contracts_snapshot).drop("holder_label").distinct()


ACTIVE_COLLECTION_CONTRACTS_SQL = f"""
WITH {ACTIVE_CTE}
SELECT DISTINCT contract_no, account_no, product_code, client_key, current_balance, last_overdue_date FROM active
"""


def pair_contracts(positions: DataFrame, active: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Join qualifying positions to active contracts on product code and account, one
    row per distinct output row.  The join strategy is left to adaptive execution: a
    side that turns out small at run time is broadcast, otherwise both shuffle on the
    keys (accounts are high-cardinality, so no key is hot)."""
    extra = extra or []
    left = positions.select(
        "account_no",
        "tax_root",
        "product_code",
        product_group().alias("product_group"),
        notice_contract_key().alias("notice_contract"),
        money2(F.col("book_balance")).alias("book_balance"),
        *extra,
    )
    right = active.select(
        "account_no", "product_code", "current_balance", "client_key", "last_overdue_date", "holder_label"
    )
    return left.join(right, ["account_no", "product_code"], "inner").select(*ELIGIBLE_COLUMNS, *extra).distinct()


def eligible_contract_rows(t: CampaignTables, cfg: CampaignConfig = DEFAULT, extra: list[str] | None = None,
                           qualifying: DataFrame | None = None) -> DataFrame:
    """Candidate contracts of the campaign, before contacts, notices and caps, for the positions that
    qualify at the run's snapshot or for those given."""
    active = active_contracts(t.collection_contracts, t.debtors, cfg.contracts_snapshot)
    return pair_contracts(qualifying_positions(t.positions, cfg) if qualifying is None else qualifying, active, extra)


def frequent_clients(t: CampaignTables, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Clients with too many contracts for one task."""
    contracts = t.collection_contracts.where(F.col("snapshot") == F.lit(cfg.contracts_snapshot))
    return frequent_keys(contracts, "client_key", cfg.rows_per_task)


def frequent_roots(t: CampaignTables, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Taxpayer roots with too many overdue positions for one task."""
    return frequent_keys(overdue_population_rows(t.positions, cfg), "tax_root", cfg.rows_per_task)


def eligible_contracts(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each eligible overdue position paired with its active collection contract."""
    return eligible_contract_rows(CampaignTables.load(spark, base_dir), cfg)


ELIGIBLE_CONTRACTS_SQL = f"WITH {ELIGIBLE_CONTRACTS_CTE} SELECT * FROM eligible"


def unmatched_positions(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Qualifying positions that find no active contract, with the first reason that
    applies: no contract at all, only inactive contracts, or no client in the snapshot."""
    t = CampaignTables.load(spark, base_dir)
    snap = cfg.contracts_snapshot
    clients = t.debtors.where(F.col("snapshot") == F.lit(snap)).select("client_key").distinct().withColumn("_known", F.lit(True))
    active = (F.col("in_litigation") == F.lit("N")) & (F.col("closure_code") == F.lit("00"))
    per_key = (
        t.collection_contracts.where(F.col("snapshot") == F.lit(snap))
        .join(clients, "client_key", "left")
        .groupBy(
            F.col("product_code").cast("long").alias("product_code"),
            account_from_contract().alias("account_no"),
        )
        .agg(
            F.max(F.coalesce(active, F.lit(False))).alias("_active"),
            F.max(F.coalesce(active & F.col("_known"), F.lit(False))).alias("_paired"),
        )
    )
    rows = qualifying_positions(t.positions, cfg).select("account_no", "product_code", "book_balance").distinct()
    reason = (
        F.when(F.col("_active").isNull(), "no_contract")
        .when(~F.col("_active"), "inactive")
        .when(~F.col("_paired"), "no_client")
    )
    return (
        rows.join(per_key, ["product_code", "account_no"], "left")
        .select("account_no", "book_balance", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


UNMATCHED_POSITIONS_SQL = f"""
WITH {QUALIFYING_CTE},
per_key AS (
    SELECT CAST(c.product_code AS BIGINT) AS product_code, CAST(c.contract_no AS BIGINT) // 10000 AS account_no,
           bool_or(COALESCE(c.in_litigation = 'N' AND c.closure_code = '00', false)) AS active,
           bool_or(COALESCE(c.in_litigation = 'N' AND c.closure_code = '00'
                   AND c.client_key IN (SELECT client_key FROM debtors WHERE snapshot = '20260115'), false)) AS paired
    FROM collection_contracts c WHERE c.snapshot = '20260115' GROUP BY 1, 2
)
SELECT DISTINCT * FROM (
    SELECT q.account_no, q.book_balance,
           CASE WHEN k.active IS NULL THEN 'no_contract' WHEN NOT k.active THEN 'inactive'
                WHEN NOT k.paired THEN 'no_client' END AS reason
    FROM qualifying q LEFT JOIN per_key k ON q.product_code = k.product_code AND q.account_no = k.account_no
) WHERE reason IS NOT NULL
"""


def contract_key_alignment(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Per position account of the run snapshot: how many contract rows of the contract
    snapshot share its account number, and how many of those also share a product code."""
    t = CampaignTables.load(spark, base_dir)
    products = (
        t.positions.where(F.col("snapshot") == F.lit(cfg.positions_snapshot))
        .select("account_no", "product_code")
        .distinct()
    )
    accounts = products.select("account_no").distinct()
    counted = (
        t.collection_contracts.where(F.col("snapshot") == F.lit(cfg.contracts_snapshot))
        .groupBy(account_from_contract().alias("account_no"), F.col("product_code").cast("long").alias("product_code"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    matched = products.withColumn("_same", F.lit(1))
    per_account = (
        counted.join(matched, ["account_no", "product_code"], "left")
        .groupBy("account_no")
        .agg(
            F.sum("_rows").alias("contracts"),
            F.sum(F.when(F.col("_same").isNotNull(), F.col("_rows")).otherwise(0)).alias("same_product"),
        )
    )
    return accounts.join(per_account, "account_no", "left").select(
        "account_no",
        F.coalesce("contracts", F.lit(0)).cast("long").alias("contracts"),
        F.coalesce("same_product", F.lit(0)).cast("long").alias("same_product"),
    )


CONTRACT_KEY_ALIGNMENT_SQL = """
WITH acc AS (SELECT DISTINCT account_no, product_code FROM positions WHERE snapshot = 20260109),
c AS (SELECT CAST(contract_no AS BIGINT) // 10000 AS account_no, CAST(product_code AS BIGINT) AS product_code
      FROM collection_contracts WHERE snapshot = '20260115')
SELECT a.account_no,
       (SELECT count(*) FROM c WHERE c.account_no = a.account_no) AS contracts,
       (SELECT count(*) FROM c WHERE c.account_no = a.account_no
            AND c.product_code IN (SELECT product_code FROM acc p WHERE p.account_no = a.account_no)) AS same_product
FROM (SELECT DISTINCT account_no FROM acc) a
"""


def debtor_snapshot_gaps(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Clients of the contract snapshot missing from the client master of that snapshot,
    which silently drops their contracts from the campaign."""
    t = CampaignTables.load(spark, base_dir)
    snap = cfg.contracts_snapshot
    in_snapshot = t.debtors.where(F.col("snapshot") == F.lit(snap)).select("client_key")
    elsewhere = (
        t.debtors.where(F.col("snapshot") != F.lit(snap))
        .select("client_key")
        .distinct()
        .withColumn("in_previous", F.lit(True))
    )
    gaps = (
        t.collection_contracts.where((F.col("snapshot") == F.lit(snap)) & F.col("client_key").isNotNull())
        .join(in_snapshot, "client_key", "left_anti")
        .groupBy("client_key")
        .agg(F.countDistinct("contract_no").alias("contracts"))
    )
    return gaps.join(elsewhere, "client_key", "left").select(
        "client_key", "contracts", F.coalesce("in_previous", F.lit(False)).alias("in_previous")
    )


DEBTOR_SNAPSHOT_GAPS_SQL = """
SELECT client_key, count(DISTINCT contract_no) AS contracts,
       client_key IN (SELECT client_key FROM debtors WHERE snapshot <> '20260115') AS in_previous
FROM collection_contracts
WHERE snapshot = '20260115' AND client_key IS NOT NULL
  AND client_key NOT IN (SELECT client_key FROM debtors WHERE snapshot = '20260115')
GROUP BY client_key
"""


def top_contract_per_customer(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each customer's largest candidate contract by book balance, and how many
    distinct candidate accounts the customer has."""
    rows = eligible_contract_rows(CampaignTables.load(spark, base_dir), cfg).where(F.col("tax_root").isNotNull())
    best = best_struct(
        rows, [desc("book_balance"), asc("account_no"), desc("current_balance")],
        ["account_no", "book_balance", "current_balance"],
    )
    return rows.groupBy("tax_root").agg(best.alias("_b"), F.countDistinct("account_no").alias("contracts")).select(
        "tax_root",
        F.col("_b.account_no").alias("account_no"),
        F.col("_b.book_balance").alias("book_balance"),
        F.col("_b.current_balance").alias("current_balance"),
        "contracts",
    )


TOP_CONTRACT_PER_CUSTOMER_SQL = f"""
WITH {ELIGIBLE_CONTRACTS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tax_root ORDER BY book_balance DESC NULLS LAST,
               account_no ASC NULLS LAST, current_balance DESC NULLS LAST) AS rn,
           count(DISTINCT account_no) OVER (PARTITION BY tax_root) AS contracts
    FROM eligible WHERE tax_root IS NOT NULL
)
SELECT tax_root, account_no, book_balance, current_balance, contracts FROM ranked WHERE rn = 1
"""


def ledger_documents(ledger: DataFrame) -> DataFrame:
    """Distinct document texts of the notary ledger."""
    return ledger.select("document").where(F.col("document").isNotNull()).distinct()


def mark_suppressed(rows: DataFrame, ledger: DataFrame, account: str = "account_no") -> DataFrame:
    """Add ``suppressed``: the account's decimal text equals a ledger document exactly."""
    docs = ledger_documents(ledger).withColumn("suppressed", F.lit(True))
    keyed = rows.withColumn("_account_text", F.col(account).cast("string"))
    return (
        keyed.join(docs, keyed["_account_text"] == docs["document"], "left")
        .drop("document", "_account_text")
        .withColumn("suppressed", F.coalesce("suppressed", F.lit(False)))
    )


def ledger_suppression(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Candidate accounts whose notarial notice was already sent (text comparison, so
    padded or blank-trailed ledger documents never suppress)."""
    t = CampaignTables.load(spark, base_dir)
    accounts = eligible_contract_rows(t, cfg).select("account_no").distinct()
    return mark_suppressed(accounts, t.notary_ledger)


LEDGER_SUPPRESSION_SQL = f"""
WITH {ELIGIBLE_CONTRACTS_CTE}
SELECT account_no, CAST(account_no AS VARCHAR) IN (SELECT document FROM notary_ledger WHERE document IS NOT NULL) AS suppressed
FROM (SELECT DISTINCT account_no FROM eligible)
"""
