"""Why each customer is or is not in the campaign, and how arrears moved afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dunning.config import PRODUCT_GROUPS, CampaignConfig
from dunning.functions.rules import eligibility
from dunning.operators.filters import population_condition
from dunning.plans.audience import DEFAULT, NOTICE_AUDIENCE_CANDIDATES_SQL, TOP_ORDER_SQL, customer_choices
from dunning.plans.contracts import mark_suppressed
from dunning.plans.positions import latest_versions
from dunning.plans.sqltext import POPULATION_WHERE, eligibility_sql
from dunning.sources.tables import CampaignTables, read_later_positions, read_table

#: The first test that none of a customer's positions passes, by the number of tests passed.
POSITION_TESTS = ["population", "balance", "product", "contract"]


def customer_outcomes(t: CampaignTables, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """One row per taxpayer root of the run's positions: ``selected``, or the first test
    that dropped the customer, with the results of the chosen contract in each test."""
    in_population = F.coalesce(population_condition(cfg), F.lit(False))
    eligible = in_population & eligibility(cfg.thresholds)
    in_campaign = eligible & F.coalesce(F.col("product").isin(list(PRODUCT_GROUPS)), F.lit(False))
    passed = in_population.cast("int") + eligible.cast("int") + in_campaign.cast("int")
    customers = (
        t.positions.where((F.col("snapshot") == F.lit(cfg.positions_snapshot)) & F.col("tax_root").isNotNull())
        .groupBy("tax_root").agg(F.max(passed).alias("_passed")))
    choices = customer_choices(t, cfg).select(
        F.col("tax_root").alias("_root"), *[F.col("_choice")[c].alias(c) for c in (
            "account_no", "notified", "contract_breach", "customer_breach")])
    rows = mark_suppressed(customers.join(choices, F.col("tax_root") == F.col("_root"), "left"), t.notary_ledger)
    tests = F.element_at(F.array(*[F.lit(name) for name in POSITION_TESTS]), F.col("_passed") + 1)
    outcome = (
        F.when(F.col("_root").isNull(), tests)
        .when(F.col("account_no").isNull(), "contact")
        .when(F.col("notified") == 0, "notice")
        .when(F.col("contract_breach") == 1, "contract_cap")
        .when(F.col("customer_breach") == 1, "customer_cap")
        .when(F.col("suppressed"), "ledger")
        .otherwise("selected"))
    sent = F.when(F.col("account_no").isNotNull(), F.col("suppressed").cast("int"))
    return rows.select("tax_root", outcome.alias("outcome"), "account_no", "notified", "contract_breach",
                       "customer_breach", sent.alias("sent"))


def customer_campaign_outcome(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    return customer_outcomes(CampaignTables.load(spark, base_dir), cfg)


CUSTOMER_CAMPAIGN_OUTCOME_SQL = f"""
WITH {NOTICE_AUDIENCE_CANDIDATES_SQL},
chosen AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tax_root ORDER BY {TOP_ORDER_SQL}) AS rn
    FROM survivors WHERE tax_root IS NOT NULL) WHERE rn = 1),
tests AS (
    SELECT tax_root, bool_or(p) AS p, bool_or(p AND e) AS e, bool_or(p AND e AND g) AS g FROM (
        SELECT tax_root, COALESCE({POPULATION_WHERE}, false) AS p, {eligibility_sql()} AS e,
               COALESCE(product IN ('CARTAO', 'COMPOSICAO'), false) AS g
        FROM positions WHERE snapshot = 20260109 AND tax_root IS NOT NULL) GROUP BY 1),
results AS (
    SELECT t.*, c.account_no, c.notified, c.contract_breach, c.customer_breach,
           CASE WHEN c.account_no IS NOT NULL THEN CAST(CAST(c.account_no AS VARCHAR) IN (
               SELECT document FROM notary_ledger WHERE document IS NOT NULL) AS INTEGER) END AS sent
    FROM tests t LEFT JOIN chosen c USING (tax_root))
SELECT tax_root,
       CASE WHEN NOT p THEN 'population' WHEN NOT e THEN 'balance' WHEN NOT g THEN 'product'
            WHEN tax_root NOT IN (SELECT tax_root FROM eligible WHERE tax_root IS NOT NULL) THEN 'contract'
            WHEN account_no IS NULL THEN 'contact' WHEN notified = 0 THEN 'notice'
            WHEN contract_breach = 1 THEN 'contract_cap' WHEN customer_breach = 1 THEN 'customer_cap'
            WHEN sent = 1 THEN 'ledger' ELSE 'selected' END AS outcome,
       account_no, notified, contract_breach, customer_breach, sent
FROM results
"""


def arrears_band() -> F.Column:
    days = F.col("days_overdue")
    return (F.when(days.isNull(), "unknown").when(days < 90, "000-089").when(days < 180, "090-179")
            .when(days < 365, "180-364").otherwise("365+"))


def arrears_migration(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Accounts and balances by arrears band at the run and at each later snapshot.

    An account that has no row at one of the two dates is ``absent`` there.  Accounts are
    compared one by one; only the few snapshot dates are read ahead.
    """
    def banded(positions: DataFrame, side: str) -> DataFrame:
        return latest_versions(positions).select(
            "account_no", "snapshot", arrears_band().alias(f"{side}_band"), F.col("book_balance").alias(f"{side}_balance"))

    later = read_later_positions(spark, base_dir)
    dates = sorted(r["snapshot"] for r in later.select("snapshot").distinct().collect())
    run = read_table(spark, base_dir, "positions").where(F.col("snapshot") == F.lit(cfg.positions_snapshot))
    before = banded(run, "from").withColumn("snapshot", F.explode(F.array(*map(F.lit, dates)).cast("array<int>")))
    moves = before.join(banded(later, "to"), ["account_no", "snapshot"], "full_outer").groupBy(
        "snapshot", *[F.coalesce(c, F.lit("absent")).alias(c) for c in ("from_band", "to_band")]).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.sum("from_balance").cast("decimal(30,4)").alias("balance_before"),
        F.sum("to_balance").cast("decimal(30,4)").alias("balance_after"))
    of_band = F.sum("accounts").over(Window.partitionBy("snapshot", "from_band"))
    return moves.select("snapshot", "from_band", "to_band", "accounts", (F.col("accounts") / of_band).alias("share"),
                        "balance_before", "balance_after")


ARREARS_MIGRATION_SQL = """
WITH versions AS (
    SELECT *, CASE WHEN days_overdue IS NULL THEN 'unknown' WHEN days_overdue < 90 THEN '000-089'
                   WHEN days_overdue < 180 THEN '090-179' WHEN days_overdue < 365 THEN '180-364' ELSE '365+' END AS band
    FROM (SELECT * FROM positions WHERE snapshot = 20260109 UNION ALL SELECT * FROM later_positions)
    QUALIFY row_number() OVER (PARTITION BY account_no, snapshot ORDER BY loaded_at DESC NULLS LAST,
        book_balance DESC NULLS LAST, days_overdue DESC NULLS LAST) = 1),
run AS (SELECT * FROM versions WHERE snapshot = 20260109),
pairs AS (
    SELECT d.snapshot, a.account_no, r.band AS b, l.band AS a, r.book_balance AS before, l.book_balance AS after
    FROM (SELECT DISTINCT snapshot FROM later_positions) d
    CROSS JOIN (SELECT DISTINCT account_no FROM versions) a
    LEFT JOIN run r ON r.account_no = a.account_no
    LEFT JOIN versions l ON l.account_no = a.account_no AND l.snapshot = d.snapshot
    WHERE r.account_no IS NOT NULL OR l.account_no IS NOT NULL)
SELECT snapshot, COALESCE(b, 'absent') AS from_band, COALESCE(a, 'absent') AS to_band, count(*) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot, COALESCE(b, 'absent')) AS share,
       CAST(sum(before) AS DECIMAL(30,4)) AS balance_before, CAST(sum(after) AS DECIMAL(30,4)) AS balance_after
FROM pairs GROUP BY 1, 2, 3
"""
