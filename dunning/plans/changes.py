"""Run-over-run change of the campaign audience.

Explains why the audience moved between two runs: customers who entered, and customers
who left together with the deepest campaign stage they still reach in the current run
(out of the population, in the population but not eligible, eligible without an active
contract, or a candidate dropped by contacts, notices, caps or the ledger).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.config import CampaignConfig
from dunning.operators.filters import overdue_population_rows, qualifying_positions
from dunning.plans.audience import select_customers
from dunning.plans.contracts import eligible_contract_rows
from dunning.sources.tables import CampaignTables

DEFAULT = CampaignConfig()
STAGES = ["outside_population", "population", "eligible", "contracted", "audience"]


def audience_customers(t: CampaignTables, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Root and chosen account of every customer in the audience of one run."""
    return select_customers(t, cfg).select("tax_root", "account_no")


def deepest_stage(t: CampaignTables, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Per root, the number of the deepest stage before the audience that it reaches in one run (1 to 3)."""
    def roots(df: DataFrame, stage: int) -> DataFrame:
        return df.where(F.col("tax_root").isNotNull()).select("tax_root", F.lit(stage).alias("stage"))

    reached = (
        roots(overdue_population_rows(t.positions, cfg), 1)
        .unionByName(roots(qualifying_positions(t.positions, cfg), 2))
        .unionByName(roots(eligible_contract_rows(t, cfg), 3))
    )
    return reached.groupBy("tax_root").agg(F.max("stage").alias("stage"))


def audience_changes(t: CampaignTables, previous: CampaignConfig, current: CampaignConfig) -> DataFrame:
    before = audience_customers(t, previous).select("tax_root", F.col("account_no").alias("previous_account"))
    after = audience_customers(t, current).select("tax_root", F.col("account_no").alias("current_account"))
    changed = before.join(after, "tax_root", "full_outer").where(
        F.col("previous_account").isNull() | F.col("current_account").isNull()
    )
    stage = F.when(F.col("current_account").isNotNull(), len(STAGES) - 1).otherwise(F.coalesce("stage", F.lit(0)))
    stage_name = F.element_at(F.array(*[F.lit(s) for s in STAGES]), stage + 1)
    return changed.join(deepest_stage(t, current), "tax_root", "left").select(
        "tax_root",
        F.when(F.col("previous_account").isNull(), "entered").otherwise("left").alias("change"),
        "previous_account",
        "current_account",
        stage_name.alias("current_stage"),
    )


def audience_change_report(spark: SparkSession, base_dir: str, previous: int = 20260108,
                           current: int = 20260109, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Customers entering or leaving the audience between the runs at two positions
    snapshots, with the stage each leaver still reaches in the current run."""
    t = CampaignTables.load(spark, base_dir)
    return audience_changes(t, cfg.with_(positions_snapshot=previous), cfg.with_(positions_snapshot=current))
