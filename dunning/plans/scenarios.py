"""What other balance thresholds would do to the campaign."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.config import PRODUCT_GROUPS, CampaignConfig
from dunning.functions.rules import eligibility
from dunning.operators.filters import overdue_population_rows
from dunning.plans.audience import DEFAULT, NOTICE_AUDIENCE_SQL, delivery_layout, for_runs, select_customers
from dunning.plans.sqltext import eligibility_sql
from dunning.sources.sinks import cut_lineage
from dunning.sources.tables import CampaignTables

FACTORS = (0.5, 0.75, 1.0, 1.5, 2.0)


def compare_thresholds(t: CampaignTables, factors: tuple[float, ...] = FACTORS, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Size and debt of the audience with every threshold multiplied by each factor, and the customers
    gained and lost against factor 1.  A factor without an audience has zeros.

    A position takes part once per factor whose thresholds it reaches, so one pass over the inputs
    serves all factors."""
    def reached_at(factor: float) -> Column:
        rules = tuple(replace(rule, minimum=rule.minimum * Decimal(str(factor))) for rule in cfg.thresholds)
        return F.when(eligibility(rules), F.lit(factor))

    tried = sorted({*map(float, factors), 1.0})
    population = overdue_population_rows(t.positions, cfg).where(F.col("product").isin(list(PRODUCT_GROUPS)))
    qualifying = population.withColumn("factor", F.explode(F.array_compact(F.array(*map(reached_at, tried)))))
    selected = select_customers(t, for_runs(cfg, len(tried)), qualifying, ("factor",))
    runs = cut_lineage(delivery_layout(selected, cfg, ("tax_root", "factor")).select(
        "tax_root", F.struct("factor", "JA_RECEBEU", "VALOR_DIVIDA").alias("run")))
    # A customer has one row per factor at most.
    customers = runs.groupBy("tax_root").agg(F.collect_list("run").alias("runs"), F.max(F.col("run.factor") == 1.0).alias("now"))
    reached = customers.select("now", F.explode("runs").alias("run")).groupBy("run.factor").agg(
        F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("run.JA_RECEBEU") == 1, 1)).alias("treated"),
        F.sum("run.VALOR_DIVIDA").alias("debt"), F.count(F.when(~F.col("now"), 1)).alias("gained"), F.count(F.when(F.col("now"), 1)).alias("kept"))
    now = customers.agg(F.count(F.when(F.col("now"), 1))).first()[0]
    listed = t.positions.sparkSession.createDataFrame([(f,) for f in factors], "factor double")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return listed.join(reached, "factor", "left").select(
        "factor", count("customers").alias("customers"), count("treated").alias("treated"),
        F.coalesce("debt", F.lit(0)).cast("decimal(30,2)").alias("debt"), count("gained").alias("gained"),
        (F.lit(now) - count("kept")).cast("long").alias("lost"))


def threshold_scenarios(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The campaign at half to twice its balance thresholds."""
    return compare_thresholds(CampaignTables.load(spark, base_dir), cfg=cfg)


def _scaled(factor: float) -> str:
    rule = eligibility_sql()
    run = NOTICE_AUDIENCE_SQL.replace(rule, eligibility_sql(balance=f"book_balance / {factor}"))
    return f"SELECT {factor} AS factor, NUM_CPF, HDG_APROX_AVAP, JA_RECEBEU, VALOR_DIVIDA FROM ({run})"


#: Customers are told apart by tax id and hash bucket.
THRESHOLD_SCENARIOS_SQL = f"""
WITH runs AS ({" UNION ALL ".join(map(_scaled, FACTORS))}),
now AS (SELECT NUM_CPF, HDG_APROX_AVAP FROM runs WHERE factor = 1),
factors AS (SELECT unnest([{", ".join(map(str, FACTORS))}]) AS factor)
SELECT CAST(f.factor AS DOUBLE) AS factor, count(NUM_CPF) AS customers, count(*) FILTER (JA_RECEBEU = 1) AS treated,
       CAST(COALESCE(sum(VALOR_DIVIDA), 0) AS DECIMAL(30,2)) AS debt,
       count(*) FILTER (NUM_CPF IS NOT NULL AND (NUM_CPF, HDG_APROX_AVAP) NOT IN (FROM now)) AS gained,
       (SELECT count(*) FROM now) - count(*) FILTER ((NUM_CPF, HDG_APROX_AVAP) IN (FROM now)) AS lost
FROM factors f LEFT JOIN runs USING (factor) GROUP BY f.factor
"""
