"""Approximate counts and quantiles for fast sizing and threshold reviews.

HyperLogLog++ distinct counts and Greenwald-Khanna quantiles merge partial sketches
across tasks, so their cost stays one pass and one small shuffle however large the
population is.  The error settings keep estimates well inside 5% relative error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.config import CampaignConfig
from dunning.functions.rules import eligibility
from dunning.functions.text import parse_plain_integer
from dunning.operators.filters import drop_header_rows, overdue_population_rows
from dunning.sources.tables import read_table

DEFAULT = CampaignConfig()
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 100000


def approx_customers_by_segment(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Estimated distinct customers of the overdue population per franchise and sub-channel."""
    rows = overdue_population_rows(read_table(spark, base_dir, "positions"), cfg).where(F.col("tax_root").isNotNull())
    return rows.groupBy("franchise", "sub_channel").agg(
        F.approx_count_distinct("tax_root", DISTINCT_RSD).cast("double").alias("customers")
    )


def approx_balance_quantiles(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Exact row count and approximate median and 90th percentile of eligible balances per franchise."""
    rows = (
        overdue_population_rows(read_table(spark, base_dir, "positions"), cfg)
        .where(eligibility(cfg.thresholds) & F.col("book_balance").isNotNull())
        .distinct()
    )
    q = F.percentile_approx(F.col("book_balance").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("franchise").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q")).select(
        "franchise", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def approx_notified_contracts_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct notified contracts per month over both notice feeds."""
    a = read_table(spark, base_dir, "notice_actions").where(F.col("acted") == 1).select("month", "notice_contract")
    b = (
        drop_header_rows(read_table(spark, base_dir, "notice_feed"), "product_code")
        .select("month", parse_plain_integer(F.col("notice_contract")).alias("notice_contract"))
        .where(F.col("notice_contract").isNotNull())
    )
    return (
        a.unionByName(b)
        .where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(F.approx_count_distinct("notice_contract", DISTINCT_RSD).cast("double").alias("contracts"))
    )


# Exact answers, for checking the estimates' error.
APPROX_CUSTOMERS_BY_SEGMENT_EXACT_SQL = """
SELECT franchise, sub_channel, CAST(count(DISTINCT tax_root) AS DOUBLE) AS customers FROM positions
WHERE snapshot = 20260109 AND person_type = 'F' AND managing_area IN ('BANCO PF', 'CARTAO')
  AND days_overdue BETWEEN 90 AND 364 AND (block_code IS NULL OR block_code NOT IN ('H', 'T', 'C', 'Y'))
  AND tax_root IS NOT NULL
GROUP BY 1, 2
"""

APPROX_NOTIFIED_CONTRACTS_BY_MONTH_EXACT_SQL = """
SELECT month, CAST(count(DISTINCT nc) AS DOUBLE) AS contracts FROM (
    SELECT month, notice_contract AS nc FROM notice_actions WHERE acted = 1
    UNION ALL
    SELECT month, CAST(notice_contract AS BIGINT) FROM notice_feed
    WHERE product_code IS NOT NULL AND product_code <> 'product_code' AND regexp_full_match(notice_contract, '-?[0-9]+')
) WHERE month IS NOT NULL GROUP BY 1
"""
