"""How overdue accounts recover after the run: curves by age in arrears, and a report with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dunning.config import CampaignConfig
from dunning.functions.hashing import hash_bucket, treatment_flag
from dunning.functions.rules import product_group
from dunning.operators.filters import population_condition
from dunning.plans.measurement import CURED_BELOW
from dunning.plans.positions import latest_versions
from dunning.plans.sqltext import POPULATION_WHERE, bucket_sql, treated_sql
from dunning.sources.tables import read_later_positions, read_table, snapshot_scan

DEFAULT = CampaignConfig()


def observed_ages(positions: DataFrame, later: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """One row per account that is seen again: its group, its age in arrears at the run, the age at
    which it recovered or was last seen, and which of both it was."""
    start = latest_versions(snapshot_scan(positions, cfg.positions_snapshot)).select(
        "account_no", product_group().alias("product_group"), F.col("days_overdue").alias("start_age")).where(
        "product_group <> '' and start_age is not null")
    seen = latest_versions(later).where("days_overdue is not null").select(
        "account_no", "days_overdue", F.to_date(F.col("snapshot").cast("string"), "yyyyMMdd").alias("day"))
    better = F.min(F.when(F.col("days_overdue") < F.col("start_age"), F.col("day")))
    run_day = F.to_date(F.lit(str(cfg.positions_snapshot)), "yyyyMMdd")
    return start.join(seen, "account_no").groupBy("account_no", "product_group", "start_age").agg(
        better.alias("better"), F.max("day").alias("last")).select(
        "product_group", "start_age", (F.col("start_age") + F.datediff(F.coalesce("better", "last"), run_day)).alias("end_age"),
        F.col("better").isNotNull().alias("recovered"))


def survival_curves(accounts: DataFrame, groups: tuple[str, str] = ("CARTAO", "RENEG")) -> DataFrame:
    """Kaplan-Meier curves of two groups and the log-rank test between them.

    ``accounts`` has ``product_group``, ``start_age``, ``end_age`` and ``recovered``.  An account is at risk
    from the age after ``start_age`` to ``end_age``.  Accounts are counted per age before anything is
    sorted; the windows see one row per age in days.
    """
    first, second = groups
    age = F.explode(F.array(
        F.struct((F.col("start_age") + 1).alias("age"), F.lit(1).alias("step"), F.lit(0).alias("hit")),
        F.struct((F.greatest("start_age", "end_age") + 1).alias("age"), F.lit(-1).alias("step"), F.lit(0).alias("hit")),
        F.struct(F.col("end_age").alias("age"), F.lit(0).alias("step"), F.col("recovered").cast("int").alias("hit"))))
    steps = accounts.select("product_group", age.alias("_s")).groupBy("_s.age")
    of = lambda group, value: F.sum(F.when(F.col("product_group") == group, F.col(f"_s.{value}")).otherwise(0))
    by_age = Window.orderBy("age")
    ages = steps.agg(*[of(g, v).alias(f"{v}{i}") for i, g in enumerate(groups) for v in ("step", "hit")]).select(
        "age", *[F.sum(f"step{i}").over(by_age).alias(f"n{i}") for i in (0, 1)], "hit0", "hit1").where("hit0 + hit1 > 0")
    n, d = F.col("n0") + F.col("n1"), F.col("hit0") + F.col("hit1")
    excess = F.col("hit0") - d * F.col("n0") / n
    spread = F.when(n > 1, F.col("n0").cast("double") * F.col("n1") * d * (n - d) / (n.cast("double") * n * (n - 1))).otherwise(0.0)
    everywhere = Window.partitionBy()
    tested = ages.withColumn("_excess", F.sum(excess).over(everywhere)).withColumn("_spread", F.sum(spread).over(everywhere)).withColumn(
        "chi_square", F.when(F.col("_spread") > 0, F.col("_excess") * F.col("_excess") / F.col("_spread")))
    rows = tested.select("age", "chi_square", F.explode(F.array(
        F.struct(F.lit(first).alias("product_group"), F.col("n0").alias("at_risk"), F.col("hit0").alias("recovered")),
        F.struct(F.lit(second).alias("product_group"), F.col("n1").alias("at_risk"), F.col("hit1").alias("recovered")))).alias("_g")
    ).select("_g.*", "age", "chi_square").where("recovered > 0")
    so_far = F.collect_list(1 - F.col("recovered") / F.col("at_risk")).over(Window.partitionBy("product_group").orderBy("age"))
    still = F.aggregate(so_far, F.lit(1.0), lambda total, share: total * share)
    return rows.select("product_group", F.col("age").cast("int").alias("age"), "at_risk", "recovered",
                       still.alias("still_overdue"), "chi_square")


def recovery_curves(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """At which age in arrears cards and renegotiated debts still recover."""
    return survival_curves(observed_ages(read_table(spark, base_dir, "positions"), read_later_positions(spark, base_dir), cfg))


_VERSIONS = """versions AS (
    SELECT * FROM (SELECT * FROM positions WHERE snapshot = 20260109 UNION ALL SELECT * FROM later_positions)
    QUALIFY row_number() OVER (PARTITION BY account_no, snapshot ORDER BY loaded_at DESC NULLS LAST,
        book_balance DESC NULLS LAST, days_overdue DESC NULLS LAST, tax_root NULLS FIRST, product_code NULLS FIRST,
        product NULLS FIRST, person_type NULLS FIRST, managing_area NULLS FIRST, franchise NULLS FIRST,
        sub_channel NULLS FIRST, block_code NULLS FIRST) = 1)"""

RECOVERY_CURVES_SQL = f"""
WITH {_VERSIONS},
pairs AS (
    SELECT a.account_no, CASE a.product WHEN 'CARTAO' THEN 'CARTAO' ELSE 'RENEG' END AS g, a.days_overdue AS s, l.days_overdue AS days,
           strptime(CAST(l.snapshot AS VARCHAR), '%Y%m%d') AS day
    FROM versions a JOIN versions l USING (account_no)
    WHERE a.snapshot = 20260109 AND l.snapshot > 20260109 AND a.product IN ('CARTAO', 'COMPOSICAO')
      AND a.days_overdue IS NOT NULL AND l.days_overdue IS NOT NULL),
accounts AS (
    SELECT account_no, g, s, min(day) FILTER (days < s) IS NOT NULL AS hit,
           s + date_diff('day', TIMESTAMP '2026-01-09', COALESCE(min(day) FILTER (days < s), max(day))) AS e
    FROM pairs GROUP BY account_no, g, s),
ages AS (SELECT DISTINCT e AS age FROM accounts WHERE hit),
counts AS (
    SELECT age, count(*) FILTER (g = 'CARTAO' AND s < age AND e >= age) AS n0, count(*) FILTER (g = 'RENEG' AND s < age AND e >= age) AS n1,
           count(*) FILTER (g = 'CARTAO' AND hit AND e = age) AS d0, count(*) FILTER (g = 'RENEG' AND hit AND e = age) AS d1
    FROM ages CROSS JOIN accounts GROUP BY age),
test AS (
    SELECT sum(d0 - (d0 + d1) * n0 / (n0 + n1)) AS x,
           sum(CASE WHEN n0 + n1 > 1 THEN CAST(n0 AS DOUBLE) * n1 * (d0 + d1) * (n0 + n1 - d0 - d1)
               / (CAST(n0 + n1 AS DOUBLE) * (n0 + n1) * (n0 + n1 - 1)) ELSE 0 END) AS v FROM counts),
rows AS (SELECT 'CARTAO' AS g, age, n0 AS n, d0 AS d FROM counts UNION ALL SELECT 'RENEG', age, n1, d1 FROM counts)
SELECT g AS product_group, CAST(age AS INTEGER) AS age, n AS at_risk, d AS recovered,
       product(1 - d / n) OVER (PARTITION BY g ORDER BY age) AS still_overdue,
       (SELECT CASE WHEN v > 0 THEN x * x / v END FROM test) AS chi_square
FROM rows WHERE d > 0
"""


def report_recovery(positions: DataFrame, later: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Accounts, cures and balances of the overdue population at each later snapshot, by franchise,
    sub-channel and cohort, with every subtotal.

    Accounts are summed up once, by all three columns; subtotals are made from these few rows.
    """
    treated = treatment_flag(hash_bucket(F.col("tax_root"), cfg.salt, cfg.buckets), cfg.treatment_low, cfg.treatment_high)
    accounts = latest_versions(snapshot_scan(positions, cfg.positions_snapshot)).where(population_condition(cfg)).select(
        "account_no", "franchise", "sub_channel", F.when(F.col("tax_root").isNotNull(), treated).alias("treated"), "book_balance")
    dates = sorted(r["snapshot"] for r in later.select("snapshot").distinct().collect())  # one value per delivered day
    outcomes = latest_versions(later).select("account_no", "snapshot", "days_overdue")
    by = ["franchise", "sub_channel", "treated"]
    seen = accounts.withColumn("snapshot", F.explode(F.array(*map(F.lit, dates)).cast("array<int>"))).join(
        outcomes, ["account_no", "snapshot"], "left")
    finest = seen.groupBy("snapshot", *by).agg(
        F.count(F.lit(1)).alias("accounts"), F.count("days_overdue").alias("observed"),
        F.count(F.when(F.col("days_overdue") < CURED_BELOW, 1)).alias("cured"), F.sum("book_balance").alias("balance"))
    # The date is in every grouping set: rows that leave it out would mix the snapshots.
    sets = [["snapshot", *[c for i, c in enumerate(by) if kept >> i & 1]] for kept in range(8)]
    totals = finest.groupingSets([[F.col(c) for c in s] for s in sets], "snapshot", *by).agg(
        *[(1 - F.grouping(c)).cast("int").alias(f"by_{c}") for c in by],
        *[F.sum(c).alias(c) for c in ("accounts", "observed", "cured", "balance")])
    return totals.select("snapshot", *[f"by_{c}" for c in by], *by, "accounts", "observed", "cured",
                         F.try_divide("cured", "observed").alias("rate"), F.col("balance").cast("decimal(30,4)").alias("balance"))


def recovery_report(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    return report_recovery(read_table(spark, base_dir, "positions"), read_later_positions(spark, base_dir), cfg)


RECOVERY_REPORT_SQL = f"""
WITH {_VERSIONS},
accounts AS (
    SELECT account_no, franchise, sub_channel, book_balance,
           CASE WHEN tax_root IS NOT NULL THEN {treated_sql(bucket_sql('tax_root'))} END AS treated
    FROM versions WHERE snapshot = 20260109 AND {POPULATION_WHERE}),
seen AS (
    SELECT d.snapshot, a.*, l.days_overdue FROM accounts a CROSS JOIN (SELECT DISTINCT snapshot FROM later_positions) d
    LEFT JOIN versions l ON l.account_no = a.account_no AND l.snapshot = d.snapshot)
SELECT snapshot, CAST(1 - grouping(franchise) AS INTEGER) AS by_franchise, CAST(1 - grouping(sub_channel) AS INTEGER) AS by_sub_channel,
       CAST(1 - grouping(treated) AS INTEGER) AS by_treated, franchise, sub_channel, treated, count(*) AS accounts,
       count(days_overdue) AS observed, count(*) FILTER (days_overdue < 90) AS cured,
       count(*) FILTER (days_overdue < 90) / nullif(count(days_overdue), 0) AS rate, CAST(sum(book_balance) AS DECIMAL(30,4)) AS balance
FROM seen GROUP BY snapshot, CUBE (franchise, sub_channel, treated)
"""
