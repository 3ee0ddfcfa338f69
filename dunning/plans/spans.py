"""How many different customers were overdue over any span of snapshots, from stored summaries.

A day's customers are kept as a HyperLogLog sketch of fixed size.  Sketches of several days
merge into the sketch of all their customers, so a customer present on many days counts once, and no
question about a span reads the positions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dunning.config import CampaignConfig
from dunning.operators.filters import population_condition
from dunning.plans.sqltext import POPULATION_WHERE
from dunning.sources.sinks import output_dir
from dunning.sources.tables import read_later_positions, read_table

DEFAULT = CampaignConfig()
#: A sketch has 2**14 registers, 16 KB at most; its standard error is below one per cent.
REGISTERS = 14


def store_summaries(positions: DataFrame, store: str, cfg: CampaignConfig = DEFAULT) -> None:
    """Summarise each snapshot in ``positions`` and write it under ``store``, in a folder of its own.

    A snapshot stored before is replaced; the others stay as they are.  Every snapshot must be
    given whole.  One without overdue customers gets an empty summary.
    """
    customer = F.when(population_condition(cfg), F.col("tax_root"))
    summaries = positions.groupBy("snapshot").agg(F.hll_sketch_agg(customer, REGISTERS).alias("customers"))
    summaries.write.partitionBy("snapshot").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(store)


def customers_by_span(spark: SparkSession, store: str) -> DataFrame:
    """The estimated number of customers for every first and last stored snapshot."""
    summaries = spark.read.schema("customers binary, snapshot int").parquet(store)
    days = sorted(r["snapshot"] for r in summaries.select("snapshot").distinct().collect())  # one value per stored day
    firsts = F.filter(F.array(*map(F.lit, days)).cast("array<int>"), lambda first: first <= F.col("snapshot"))
    so_far = Window.partitionBy("first_snapshot").orderBy("snapshot").rowsBetween(Window.unboundedPreceding, 0)
    return summaries.withColumn("first_snapshot", F.explode(firsts)).select(
        "first_snapshot", F.col("snapshot").alias("last_snapshot"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far)), F.lit(0)).cast("double").alias("customers"))


def overdue_customers_by_span(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT, store: str | None = None) -> DataFrame:
    """Store the summaries of all snapshots in both positions tables, then answer every span from them."""
    store = output_dir(spark, "overdue_customers_by_span", store, base_dir)
    store_summaries(read_table(spark, base_dir, "positions").unionByName(read_later_positions(spark, base_dir)), store, cfg)
    return customers_by_span(spark, store)


#: The exact counts that the estimates are to meet.
EXACT_CUSTOMERS_BY_SPAN_SQL = f"""
WITH every AS (SELECT * FROM positions UNION ALL SELECT * FROM later_positions),
days AS (SELECT DISTINCT snapshot FROM every)
SELECT f.snapshot AS first_snapshot, l.snapshot AS last_snapshot,
       (SELECT count(DISTINCT tax_root) FROM every e WHERE e.snapshot BETWEEN f.snapshot AND l.snapshot AND {POPULATION_WHERE}) AS customers
FROM days f JOIN days l ON f.snapshot <= l.snapshot
"""
