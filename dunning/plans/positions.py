"""Position-level jobs: snapshot selection, overdue population, tiered eligibility,
notice keys, tax-id completion, hash buckets and cohorts.

All of them read only the positions table (and, for product grouping, the contracts),
so each is one scan with pushed-down filters and at most one shuffle for a distinct
or a per-customer reduction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.config import CampaignConfig
from dunning.functions.hashing import hash_bucket, treatment_flag
from dunning.functions.rules import eligibility, holder_label, notice_contract_key, product_group
from dunning.functions.taxid import complete_tax_id
from dunning.operators.filters import overdue_population_rows
from dunning.operators.selection import asc, desc, top_one
from dunning.plans.sqltext import (
    POPULATION_WHERE,
    bucket_sql,
    eligibility_sql,
    tax_id_sql,
    treated_sql,
)
from dunning.sources.tables import read_table, snapshot_scan

DEFAULT = CampaignConfig()


def money2(column) -> F.Column:
    """Money rounded to cents, half away from zero, as decimal(20,2)."""
    return F.round(column, 2).cast("decimal(20,2)")


# --- snapshot selection -------------------------------------------------------------

def position_snapshot(spark: SparkSession, base_dir: str, snapshot: int = DEFAULT.positions_snapshot) -> DataFrame:
    """Every positions row of one dated snapshot, repeats kept, all columns unchanged."""
    return snapshot_scan(read_table(spark, base_dir, "positions"), snapshot)


POSITION_SNAPSHOT_SQL = "SELECT * FROM positions WHERE snapshot = 20260109"


def latest_versions(positions: DataFrame) -> DataFrame:
    """Latest version of every account's position per snapshot: latest load, then larger
    balance, then more days overdue (NULLs last); the other columns break full ties."""
    order = [desc("loaded_at"), desc("book_balance"), desc("days_overdue")]
    return top_one(positions, ["account_no", "snapshot"], order).select(*positions.columns)


# --- overdue population --------------------------------------------------------------

POPULATION_COLUMNS = ["account_no", "tax_root", "product", "franchise", "sub_channel", "days_overdue", "book_balance"]


def overdue_population(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Individuals' positions in the managed areas, 90 to 364 days overdue, without a
    blocking contact code, at the run's snapshot.  Repeats are kept."""
    positions = read_table(spark, base_dir, "positions")
    return overdue_population_rows(positions, cfg).select(*POPULATION_COLUMNS)


OVERDUE_POPULATION_SQL = f"""
SELECT account_no, tax_root, product, franchise, sub_channel, days_overdue, book_balance
FROM positions WHERE snapshot = 20260109 AND {POPULATION_WHERE}
"""


# --- tiered eligibility -------------------------------------------------------------

def tiered_eligibility(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Whether each distinct (account, snapshot, segment, balance) reaches the threshold
    of its franchise and sub-channel, on the unrounded balance."""
    keys = ["account_no", "snapshot", "franchise", "sub_channel", "book_balance"]
    return (
        read_table(spark, base_dir, "positions")
        .select(*keys)
        .distinct()
        .withColumn("eligible", eligibility(cfg.thresholds))
    )


TIERED_ELIGIBILITY_SQL = f"""
SELECT *, {eligibility_sql()} AS eligible
FROM (SELECT DISTINCT account_no, snapshot, franchise, sub_channel, book_balance FROM positions)
"""


def eligibility_by_segment(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Size of the eligible population per franchise and sub-channel: contracts,
    customers and balance over distinct eligible population rows."""
    rows = (
        overdue_population_rows(read_table(spark, base_dir, "positions"), cfg)
        .where(eligibility(cfg.thresholds))
        .distinct()
    )
    return rows.groupBy("franchise", "sub_channel").agg(
        F.countDistinct("account_no").alias("contracts"),
        F.countDistinct("tax_root").alias("customers"),
        F.sum("book_balance").cast("decimal(30,4)").alias("balance"),
    )


ELIGIBILITY_BY_SEGMENT_SQL = f"""
SELECT franchise, sub_channel, count(DISTINCT account_no) AS contracts,
       count(DISTINCT tax_root) AS customers, CAST(sum(book_balance) AS DECIMAL(30,4)) AS balance
FROM (SELECT DISTINCT * FROM positions WHERE snapshot = 20260109 AND {POPULATION_WHERE} AND {eligibility_sql()})
GROUP BY franchise, sub_channel
"""


# --- keys and codes -----------------------------------------------------------------

def notice_contract_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct (account, product): the contract number the notice feeds use."""
    return (
        read_table(spark, base_dir, "positions")
        .select("account_no", "product")
        .distinct()
        .withColumn("notice_contract", notice_contract_key())
    )


NOTICE_CONTRACT_KEY_SQL = """
SELECT account_no, product,
       CASE WHEN product = 'CARTAO' THEN account_no * 10000 ELSE account_no END AS notice_contract
FROM (SELECT DISTINCT account_no, product FROM positions)
"""


def product_grouping(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of every product (notice product group) and holder-type code in the data."""
    products = (
        read_table(spark, base_dir, "positions")
        .select(F.col("product").alias("code"))
        .distinct()
        .select(F.lit("product").alias("kind"), "code", product_group(F.col("code")).alias("label"))
    )
    holders = (
        read_table(spark, base_dir, "collection_contracts")
        .select(F.col("holder_type").alias("code"))
        .distinct()
        .select(F.lit("holder").alias("kind"), "code", holder_label(F.col("code")).alias("label"))
    )
    return products.unionByName(holders)


PRODUCT_GROUPING_SQL = """
SELECT 'product' AS kind, product AS code,
       CASE product WHEN 'CARTAO' THEN 'CARTAO' WHEN 'COMPOSICAO' THEN 'RENEG' ELSE '' END AS label
FROM (SELECT DISTINCT product FROM positions)
UNION ALL
SELECT 'holder', holder_type,
       CASE CAST(holder_type AS BIGINT) WHEN 1 THEN 'Correntista' WHEN 2 THEN 'Nao Correntista'
            WHEN 3 THEN 'Ex Correntista' ELSE 'Não Correntista' END
FROM (SELECT DISTINCT holder_type FROM collection_contracts)
"""


# --- tax ids, buckets and cohorts ---------------------------------------------------

def _roots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "positions").select("tax_root").where(F.col("tax_root").isNotNull()).distinct()


def tax_id_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct root completed to its 11-character tax id."""
    return _roots(spark, base_dir).withColumn("tax_id", complete_tax_id(F.col("tax_root")))


TAX_ID_COMPLETION_SQL = f"""
SELECT tax_root, {tax_id_sql('tax_root')} AS tax_id
FROM (SELECT DISTINCT tax_root FROM positions WHERE tax_root IS NOT NULL)
"""


def hash_buckets(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Stable bucket 0 to buckets-1 of every distinct root."""
    return _roots(spark, base_dir).withColumn("bucket", hash_bucket(F.col("tax_root"), cfg.salt, cfg.buckets))


HASH_BUCKET_SQL = f"""
SELECT tax_root, {bucket_sql('tax_root')} AS bucket
FROM (SELECT DISTINCT tax_root FROM positions WHERE tax_root IS NOT NULL)
"""


def cohort_assignment(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Treatment (1) or control (0) of every distinct root, by its stable bucket."""
    return hash_buckets(spark, base_dir, cfg).withColumn(
        "treated", treatment_flag(F.col("bucket"), cfg.treatment_low, cfg.treatment_high)
    )


COHORT_ASSIGNMENT_SQL = f"""
SELECT tax_root, bucket, {treated_sql('bucket')} AS treated
FROM ({HASH_BUCKET_SQL})
"""


def bucket_histogram(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT, band_width: int = 500) -> DataFrame:
    """Customers per band of ``band_width`` buckets, to check the split is even."""
    return (
        hash_buckets(spark, base_dir, cfg)
        .groupBy(F.floor(F.col("bucket") / band_width).cast("int").alias("band"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


BUCKET_HISTOGRAM_SQL = f"""
SELECT CAST(floor(bucket / 500) AS INTEGER) AS band, count(*) AS customers
FROM ({HASH_BUCKET_SQL}) GROUP BY 1
"""


def tax_root_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position rows whose root cannot give a sound tax id: missing, negative, or longer
    than nine digits (silently truncated by the completion)."""
    root = F.col("tax_root")
    issue = (
        F.when(root.isNull(), "missing").when(root < 0, "negative").when(root > 999999999, "too_long")
    )
    return (
        read_table(spark, base_dir, "positions")
        .select("account_no", "tax_root")
        .where(root.isNull() | (root < 0) | (root > 999999999))
        .distinct()
        .withColumn("issue", issue)
        .withColumn("truncated_id", F.when(root > 999999999, complete_tax_id(root)))
    )


TAX_ROOT_ANOMALIES_SQL = f"""
SELECT account_no, tax_root,
       CASE WHEN tax_root IS NULL THEN 'missing' WHEN tax_root < 0 THEN 'negative' ELSE 'too_long' END AS issue,
       CASE WHEN tax_root > 999999999 THEN {tax_id_sql('tax_root')} END AS truncated_id
FROM (SELECT DISTINCT account_no, tax_root FROM positions
      WHERE tax_root IS NULL OR tax_root < 0 OR tax_root > 999999999)
"""


# --- minimum audience ---------------------------------------------------------------

def minimum_audience(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Positions-only slice of the campaign: per customer, the largest eligible overdue
    contract, its completed tax id and its cohort."""
    rows = (
        overdue_population_rows(read_table(spark, base_dir, "positions"), cfg)
        .where(eligibility(cfg.thresholds) & F.col("tax_root").isNotNull())
        .select("tax_root", "account_no", money2(F.col("book_balance")).alias("book_balance"), "loaded_at")
    )
    best = top_one(
        rows,
        ["tax_root"],
        [desc("book_balance"), asc("account_no"), desc("loaded_at")],
        ["account_no", "book_balance"],
    )
    bucket = hash_bucket(F.col("tax_root"), cfg.salt, cfg.buckets)
    return best.select(
        "tax_root",
        "account_no",
        "book_balance",
        complete_tax_id(F.col("tax_root")).alias("tax_id"),
        bucket.alias("bucket"),
        treatment_flag(bucket, cfg.treatment_low, cfg.treatment_high).alias("treated"),
    )


MINIMUM_AUDIENCE_SQL = f"""
WITH rows AS (
    SELECT tax_root, account_no, CAST(round(book_balance, 2) AS DECIMAL(20,2)) AS book_balance, loaded_at
    FROM positions
    WHERE snapshot = 20260109 AND {POPULATION_WHERE} AND {eligibility_sql()} AND tax_root IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY tax_root
        ORDER BY book_balance DESC NULLS LAST, account_no ASC NULLS LAST, loaded_at DESC NULLS LAST) AS rn
    FROM rows
)
SELECT tax_root, account_no, book_balance, {tax_id_sql('tax_root')} AS tax_id,
       {bucket_sql('tax_root')} AS bucket, {treated_sql(bucket_sql('tax_root'))} AS treated
FROM ranked WHERE rn = 1
"""
