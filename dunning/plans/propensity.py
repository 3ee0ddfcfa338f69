"""How likely each overdue account is to recover, learned from the outcomes of others."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.config import CampaignConfig
from dunning.functions.hashing import hash_bucket
from dunning.operators.filters import overdue_population_rows
from dunning.plans.measurement import CURED_BELOW
from dunning.plans.positions import latest_versions
from dunning.sources.sinks import cut_lineage
from dunning.sources.tables import read_later_positions, read_table

DEFAULT = CampaignConfig()
#: Customers in hash buckets from here on are never learned from.
HELD_OUT_FROM = 8000
FEATURES = ["days", "days_squared", "log_balance", "in_credit", "product", "managing_area", "segment"]


def score_recovery(positions: DataFrame, later: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """One row per account of the overdue population: ``cured`` (1 or 0, NULL if the outcome
    is unknown), ``held_out`` and ``score``, the chance of recovery seen from the run's day.

    A logistic regression learns from all known outcomes of accounts that aren't held out.
    If there are none, or they are all alike, every account scores their share, or 0.5.
    """
    population = overdue_population_rows(positions, cfg)
    roots = population.groupBy("account_no").agg(F.min("tax_root").alias("_root"))
    outcomes = latest_versions(later).select("account_no", (F.col("days_overdue") < CURED_BELOW).cast("int").alias("cured"))
    balance, days = F.col("book_balance").cast("double"), F.col("days_overdue") / 100
    held_out = F.coalesce(hash_bucket(F.col("_root"), cfg.salt, cfg.buckets) >= HELD_OUT_FROM, F.lit(False))
    accounts = cut_lineage(
        latest_versions(population).join(roots, "account_no").join(outcomes, "account_no", "left").select(
            "account_no", "cured", held_out.alias("held_out"),
            days.alias("days"), (days * days).alias("days_squared"),
            F.log1p(F.greatest(balance, F.lit(0.0))).alias("log_balance"), (balance <= 0).cast("double").alias("in_credit"),
            "product", "managing_area", F.upper(F.trim(F.concat_ws("/", "franchise", "sub_channel"))).alias("segment")))
    known = accounts.where("cured is not null and not held_out")
    share = known.agg(F.avg("cured")).first()[0]
    if share in (None, 0.0, 1.0):
        return accounts.select("account_no", "cured", "held_out", F.lit(0.5 if share is None else share).alias("score"))
    learner = Pipeline(stages=[
        FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=1024),
        LogisticRegression(labelCol="cured", regParam=0.001)])
    scored = learner.fit(known).transform(accounts)
    return scored.select("account_no", "cured", "held_out", vector_to_array("probability")[1].alias("score"))


def recovery_propensity(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                        outcome_snapshot: int = 20260409) -> DataFrame:
    """Chance of recovery by ``outcome_snapshot``, to spend costly notices where they matter."""
    later = read_later_positions(spark, base_dir).where(F.col("snapshot") == F.lit(outcome_snapshot))
    return score_recovery(read_table(spark, base_dir, "positions"), later, cfg)
