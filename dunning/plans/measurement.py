"""Effect of the notice: later recovery of treatment versus control customers.

Customers are split by the stable hash bucket before any notice goes out, so the
control cohort is a fair counterfactual.  Their accounts are looked up in the positions
snapshots taken after the run.  A settled account stays listed there with few days
overdue; an account that is not listed was not delivered that day and says nothing about
recovery, so it is counted apart and left out of all rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.config import CampaignConfig
from dunning.plans.audience import NOTICE_AUDIENCE_SQL, build_audience
from dunning.plans.positions import latest_versions
from dunning.sources.tables import CampaignTables, read_later_positions, snapshot_scan

DEFAULT = CampaignConfig()

#: An account with fewer days overdue has recovered.
CURED_BELOW = 90


def measure_effect(audience: DataFrame, positions: DataFrame, later: DataFrame,
                   cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """One row per snapshot of ``later``: per cohort the observed, missing and cured
    customers, the cure rate and the share of the balance repaid; then the difference of
    the rates and its standard error.  What can't be computed is NULL."""
    spark = audience.sparkSession
    snapshots = [r["snapshot"] for r in later.select("snapshot").distinct().collect()]  # one value per delivered day
    listed = spark.createDataFrame([(s,) for s in snapshots], T.StructType.fromDDL("snapshot int"))
    customers = audience.select(
        F.col("DOCUMENTO_DE_ORIGEM").alias("account_no"), (F.col("JA_RECEBEU") == 1).alias("treated"),
        F.explode(F.array(*map(F.lit, snapshots)).cast("array<int>")).alias("snapshot"))
    accounts = audience.select(F.col("DOCUMENTO_DE_ORIGEM").alias("account_no")).distinct()
    before = latest_versions(snapshot_scan(positions, cfg.positions_snapshot).join(accounts, "account_no", "left_semi"))
    after = latest_versions(later.join(accounts, "account_no", "left_semi"))
    found = customers.join(before.select("account_no", F.col("book_balance").alias("earlier")), "account_no", "left").join(
        after.select("account_no", "snapshot", "days_overdue", F.col("book_balance").alias("later")),
        ["account_no", "snapshot"], "left")
    observed = F.col("days_overdue").isNotNull()
    both = observed & F.col("earlier").isNotNull() & F.col("later").isNotNull()
    measures = []
    for cohort, member in (("treated", F.col("treated")), ("control", ~F.col("treated"))):
        count = lambda condition: F.count(F.when(member & condition, F.lit(1)))
        total = lambda column: F.sum(F.when(member & both, F.col(column)))
        measures += [
            count(observed).alias(f"{cohort}_observed"), count(~observed).alias(f"{cohort}_missing"),
            count(observed & (F.col("days_overdue") < CURED_BELOW)).alias(f"{cohort}_cured"),
            (1 - F.try_divide(total("later").cast("double"), total("earlier").cast("double"))).alias(f"{cohort}_repaid")]
    counted = listed.join(found.groupBy("snapshot").agg(*measures), "snapshot", "left")
    counts = [f"{cohort}_{what}" for what in ("observed", "missing", "cured") for cohort in ("treated", "control")]
    counted = counted.fillna(0, subset=counts)
    rate = {c: F.try_divide(f"{c}_cured", f"{c}_observed") for c in ("treated", "control")}

    def variance(cohort: str) -> Column:
        return F.try_divide(rate[cohort] * (1 - rate[cohort]), F.col(f"{cohort}_observed"))

    return counted.select(
        "snapshot", *counts, rate["treated"].alias("treated_rate"), rate["control"].alias("control_rate"),
        "treated_repaid", "control_repaid", (rate["treated"] - rate["control"]).alias("effect"),
        F.sqrt(variance("treated") + variance("control")).alias("std_error"))


def treatment_effect_measurement(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Recovery of the run's treatment and control customers at every later snapshot."""
    t = CampaignTables.load(spark, base_dir)
    return measure_effect(build_audience(t, cfg), t.positions, read_later_positions(spark, base_dir), cfg)


def _cohort_sql(cohort: str, flag: int) -> str:
    both = f"JA_RECEBEU = {flag} AND days_overdue IS NOT NULL AND earlier IS NOT NULL AND later IS NOT NULL"
    return f"""
       count(*) FILTER (JA_RECEBEU = {flag} AND days_overdue IS NOT NULL) AS {cohort}_observed,
       count(*) FILTER (JA_RECEBEU = {flag} AND days_overdue IS NULL) AS {cohort}_missing,
       count(*) FILTER (JA_RECEBEU = {flag} AND days_overdue < 90) AS {cohort}_cured,
       1 - sum(later) FILTER ({both})::DOUBLE / nullif(sum(earlier) FILTER ({both})::DOUBLE, 0) AS {cohort}_repaid"""


_LATEST = """SELECT account_no, snapshot, days_overdue, book_balance FROM (
    SELECT *, row_number() OVER (PARTITION BY account_no, snapshot ORDER BY loaded_at DESC NULLS LAST,
        book_balance DESC NULLS LAST, days_overdue DESC NULLS LAST) AS rn FROM {table}) WHERE rn = 1"""

TREATMENT_EFFECT_SQL = f"""
WITH audience AS ({NOTICE_AUDIENCE_SQL}),
found AS (
    SELECT s.snapshot, a.JA_RECEBEU, l.days_overdue, l.book_balance AS later, e.book_balance AS earlier
    FROM audience a CROSS JOIN (SELECT DISTINCT snapshot FROM later_positions) s
    LEFT JOIN ({_LATEST.format(table="later_positions")}) l ON l.account_no = a.DOCUMENTO_DE_ORIGEM AND l.snapshot = s.snapshot
    LEFT JOIN ({_LATEST.format(table="positions")}) e ON e.account_no = a.DOCUMENTO_DE_ORIGEM AND e.snapshot = 20260109),
counted AS (SELECT snapshot, {_cohort_sql("treated", 1)}, {_cohort_sql("control", 0)} FROM found GROUP BY 1),
rated AS (SELECT *, treated_cured / nullif(treated_observed, 0) AS treated_rate,
                 control_cured / nullif(control_observed, 0) AS control_rate FROM counted)
SELECT snapshot, treated_observed, control_observed, treated_missing, control_missing, treated_cured, control_cured,
       treated_rate, control_rate, treated_repaid, control_repaid, treated_rate - control_rate AS effect,
       sqrt(treated_rate * (1 - treated_rate) / nullif(treated_observed, 0)
            + control_rate * (1 - control_rate) / nullif(control_observed, 0)) AS std_error
FROM rated
"""
