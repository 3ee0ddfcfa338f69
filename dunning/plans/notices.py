"""Earlier out-of-court notices from the two feeds, and their match to candidates.

Each feed is reduced to one row per join key (a flag, the smallest name, the latest
month) before it meets the candidates, so repeated notices never multiply candidate
rows and the joins stay one-to-one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.config import CampaignConfig
from dunning.functions.rules import notice_contract_key
from dunning.functions.text import parse_plain_integer
from dunning.operators.filters import drop_header_rows
from dunning.plans.contracts import eligible_contract_rows
from dunning.plans.sqltext import ELIGIBLE_CONTRACTS_CTE
from dunning.sources import schemas
from dunning.sources.sinks import output_dir, read_back, write_replacing
from dunning.sources.tables import CampaignTables, read_table

DEFAULT = CampaignConfig()
FEED_A_COLUMNS = ["product_code", "notice_contract", "name", "tax_root", "month"]


def feed_a_rows(notice_actions: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Typed-feed notices that went out (acted = 1) since the first campaign month."""
    return notice_actions.where(
        (F.col("acted") == F.lit(1)) & (F.col("month") >= F.lit(cfg.first_notice_month))
    ).select(*FEED_A_COLUMNS)


def feed_a_notices(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    return feed_a_rows(read_table(spark, base_dir, "notice_actions"), cfg)


FEED_A_NOTICES_SQL = """
SELECT product_code, notice_contract, name, tax_root, month FROM notice_actions WHERE acted = 1 AND month >= 202501
"""


def feed_b_rows(notice_feed: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Text-feed notices without header lines, repeats, NULL months or the cooldown
    month (the month that would break the 30-day gap between two notices)."""
    return (
        drop_header_rows(notice_feed, "product_code")
        .where(F.col("month").isNotNull() & (F.col("month") != F.lit(cfg.cooldown_month)))
        .distinct()
    )


def feed_b_notices(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    return feed_b_rows(read_table(spark, base_dir, "notice_feed"), cfg)


FEED_B_NOTICES_SQL = """
SELECT DISTINCT * FROM notice_feed
WHERE product_code IS NOT NULL AND product_code <> 'product_code' AND month IS NOT NULL AND month <> 202512
"""


def notice_day(date: Column) -> Column:
    """The day on which the notices of a month go out, the 20th of the month of ``date``."""
    return F.date_add(F.trunc(date, "month"), 19)


def notice_keys(positions: DataFrame) -> DataFrame:
    """The number under which the notices of each account are filed: ``account_no``, ``notice_contract``."""
    return positions.select("account_no", notice_contract_key().alias("notice_contract")).distinct()


def account_notices(positions: DataFrame, notice_actions: DataFrame, notice_feed: DataFrame) -> DataFrame:
    """Earlier notices of both feeds per account: ``account_no``, ``source`` and ``notice_date``, once each.

    Notices that never went out, lack a month or have no readable contract number are left out.
    """
    sent = notice_actions.where("acted = 1").select(F.lit("actions").alias("source"), "notice_contract", "month").unionByName(
        notice_feed.select(F.lit("feed").alias("source"), parse_plain_integer(F.col("notice_contract")).alias("notice_contract"), "month"))
    day = notice_day(F.make_date(F.expr("month div 100"), F.col("month") % 100, F.lit(1)))
    return sent.where("month is not null").join(notice_keys(positions), "notice_contract").select(
        "account_no", "source", day.alias("notice_date")).distinct()


def match_notices(candidates: DataFrame, feed_a: DataFrame, feed_b: DataFrame) -> DataFrame:
    """Add notified_a, notified_b, notified, name_a, name_b and name to candidates.

    Feed A matches on (tax root, notice contract); feed B on the notice contract alone,
    parsed from text (unparsable texts never match).  Names are the smallest non-NULL
    name among matching rows; name prefers feed A.
    """
    a = feed_a.groupBy("tax_root", "notice_contract").agg(
        F.lit(1).alias("notified_a"), F.min("name").alias("name_a")
    )
    b = (
        feed_b.select(parse_plain_integer(F.col("notice_contract")).alias("notice_contract"), "name")
        .where(F.col("notice_contract").isNotNull())
        .groupBy("notice_contract")
        .agg(F.lit(1).alias("notified_b"), F.min("name").alias("name_b"))
    )
    return (
        candidates.join(a, ["tax_root", "notice_contract"], "left")
        .join(b, ["notice_contract"], "left")
        .withColumn("notified_a", F.coalesce("notified_a", F.lit(0)))
        .withColumn("notified_b", F.coalesce("notified_b", F.lit(0)))
        .withColumn("notified", F.greatest("notified_a", "notified_b"))
        .withColumn("name", F.coalesce("name_a", "name_b"))
    )


def notice_match(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Whether an earlier notice of either feed reached each candidate contract."""
    t = CampaignTables.load(spark, base_dir)
    keys = eligible_contract_rows(t, cfg).select("account_no", "tax_root", "notice_contract").distinct()
    matched = match_notices(keys, feed_a_rows(t.notice_actions, cfg), feed_b_rows(t.notice_feed, cfg))
    return matched.select(
        "account_no", "tax_root", "notice_contract", "notified_a", "notified_b", "notified", "name_a", "name_b", "name"
    )


NOTICE_MATCH_SQL = f"""
WITH {ELIGIBLE_CONTRACTS_CTE},
a AS (SELECT tax_root, notice_contract, min(name) AS name_a FROM ({FEED_A_NOTICES_SQL}) GROUP BY 1, 2),
b AS (SELECT CAST(notice_contract AS BIGINT) AS notice_contract, min(name) AS name_b
      FROM ({FEED_B_NOTICES_SQL}) WHERE regexp_full_match(notice_contract, '-?[0-9]+') GROUP BY 1),
k AS (SELECT DISTINCT account_no, tax_root, notice_contract FROM eligible)
SELECT k.account_no, k.tax_root, k.notice_contract,
       CASE WHEN a.notice_contract IS NULL THEN 0 ELSE 1 END AS notified_a,
       CASE WHEN b.notice_contract IS NULL THEN 0 ELSE 1 END AS notified_b,
       CASE WHEN a.notice_contract IS NULL AND b.notice_contract IS NULL THEN 0 ELSE 1 END AS notified,
       a.name_a, b.name_b, coalesce(a.name_a, b.name_b) AS name
FROM k LEFT JOIN a ON k.tax_root = a.tax_root AND k.notice_contract = a.notice_contract
       LEFT JOIN b ON k.notice_contract = b.notice_contract
"""


def notice_recency(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Last month each candidate contract received a notice, per feed and overall,
    over all months (acted notices of feed A, non-header rows of feed B)."""
    t = CampaignTables.load(spark, base_dir)
    keys = eligible_contract_rows(t, cfg).select("tax_root", "notice_contract").distinct()
    a = (
        t.notice_actions.where((F.col("acted") == F.lit(1)) & F.col("month").isNotNull())
        .groupBy("tax_root", "notice_contract")
        .agg(F.max("month").alias("last_month_a"))
    )
    b = (
        drop_header_rows(t.notice_feed, "product_code")
        .where(F.col("month").isNotNull())
        .select(parse_plain_integer(F.col("notice_contract")).alias("notice_contract"), "month")
        .where(F.col("notice_contract").isNotNull())
        .groupBy("notice_contract")
        .agg(F.max("month").alias("last_month_b"))
    )
    per_contract = keys.join(a, ["tax_root", "notice_contract"], "left").groupBy("notice_contract").agg(
        F.max("last_month_a").alias("last_month_a")
    )
    return (
        per_contract.join(b, "notice_contract", "left")
        .where(F.col("last_month_a").isNotNull() | F.col("last_month_b").isNotNull())
        .select("notice_contract", "last_month_a", "last_month_b",
                F.greatest("last_month_a", "last_month_b").alias("last_month"))
    )


NOTICE_RECENCY_SQL = f"""
WITH {ELIGIBLE_CONTRACTS_CTE},
k AS (SELECT DISTINCT tax_root, notice_contract FROM eligible),
a AS (SELECT k.notice_contract, max(n.month) AS last_month_a FROM k
      JOIN notice_actions n ON n.tax_root = k.tax_root AND n.notice_contract = k.notice_contract
      WHERE n.acted = 1 GROUP BY 1),
b AS (SELECT CAST(notice_contract AS BIGINT) AS notice_contract, max(month) AS last_month_b FROM notice_feed
      WHERE product_code IS NOT NULL AND product_code <> 'product_code' AND month IS NOT NULL
        AND regexp_full_match(notice_contract, '-?[0-9]+') GROUP BY 1),
c AS (SELECT DISTINCT notice_contract FROM k)
SELECT c.notice_contract, a.last_month_a, b.last_month_b, greatest(a.last_month_a, b.last_month_b) AS last_month
FROM c LEFT JOIN a USING (notice_contract) LEFT JOIN b USING (notice_contract)
WHERE a.last_month_a IS NOT NULL OR b.last_month_b IS NOT NULL
"""


def cooldown_exclusions(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Candidate contracts whose only text-feed notices fall in the cooldown month, so
    that feed does not count for them; with whether feed A still notified them."""
    t = CampaignTables.load(spark, base_dir)
    candidates = eligible_contract_rows(t, cfg).select("account_no", "tax_root", "notice_contract").distinct()
    in_cooldown = F.col("month") == F.lit(cfg.cooldown_month)
    b = (
        drop_header_rows(t.notice_feed, "product_code")
        .select(parse_plain_integer(F.col("notice_contract")).alias("notice_contract"), "month")
        .where(F.col("notice_contract").isNotNull())
        .groupBy("notice_contract")
        .agg(
            F.count(F.when(in_cooldown, F.lit(1))).alias("cooldown_rows"),
            F.count(F.when(F.col("month").isNotNull() & ~in_cooldown, F.lit(1))).alias("_other"),
        )
        .where((F.col("cooldown_rows") > 0) & (F.col("_other") == 0))
    )
    a = feed_a_rows(t.notice_actions, cfg).select("tax_root", "notice_contract").distinct().withColumn("_a", F.lit(1))
    notified_a = (
        candidates.join(a, ["tax_root", "notice_contract"], "left")
        .groupBy("notice_contract")
        .agg(F.coalesce(F.max("_a"), F.lit(0)).alias("notified_a"))
    )
    return b.join(notified_a, "notice_contract").select("notice_contract", "cooldown_rows", "notified_a")


COOLDOWN_EXCLUSIONS_SQL = f"""
WITH {ELIGIBLE_CONTRACTS_CTE},
fb AS (SELECT CAST(notice_contract AS BIGINT) AS nc, month FROM notice_feed
       WHERE product_code IS NOT NULL AND product_code <> 'product_code' AND regexp_full_match(notice_contract, '-?[0-9]+')),
k AS (SELECT DISTINCT account_no, tax_root, notice_contract FROM eligible),
na AS (SELECT k.notice_contract, max(CASE WHEN a.notice_contract IS NULL THEN 0 ELSE 1 END) AS notified_a
       FROM k LEFT JOIN (SELECT DISTINCT tax_root, notice_contract FROM ({FEED_A_NOTICES_SQL})) a
         ON a.tax_root = k.tax_root AND a.notice_contract = k.notice_contract GROUP BY 1)
SELECT na.notice_contract, count(*) FILTER (WHERE fb.month = 202512) AS cooldown_rows, na.notified_a
FROM na JOIN fb ON fb.nc = na.notice_contract
GROUP BY na.notice_contract, na.notified_a
HAVING count(*) FILTER (WHERE fb.month = 202512) > 0 AND count(*) FILTER (WHERE fb.month IS NOT NULL AND fb.month <> 202512) = 0
"""


INGESTED_FEED_SCHEMA = schemas._schema(
    ("product_code", schemas.T.StringType()),
    ("notice_contract", schemas.T.LongType()),
    ("name", schemas.T.StringType()),
    ("tax_id", schemas.T.StringType()),
    ("month", schemas.T.IntegerType()),
)


def ingest_notice_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw text feed into typed rows and quarantined rows.

    Header lines and NULL product codes are dropped and repeats collapse; rows whose
    contract text is a plain integer become typed rows, the others are quarantined with
    their original text.
    """
    rows = drop_header_rows(raw, "product_code").distinct()
    parsed = rows.withColumn("_contract", parse_plain_integer(F.col("notice_contract")))
    typed = parsed.where(F.col("_contract").isNotNull()).select(
        "product_code", F.col("_contract").alias("notice_contract"), "name", "tax_id", "month"
    ).distinct()
    quarantine = parsed.where(F.col("_contract").isNull()).drop("_contract")
    return typed, quarantine


def notice_feed_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the text feed into a typed table partitioned by month, quarantining rows
    whose contract text cannot match; returns the typed table as written."""
    root = output_dir(spark, "notice_feed_ingest", out_dir, base_dir)
    typed, quarantine = ingest_notice_feed(read_table(spark, base_dir, "notice_feed"))
    write_replacing(typed, f"{root}/typed", partition_by=["month"])
    write_replacing(quarantine, f"{root}/quarantine")
    return read_back(spark, f"{root}/typed", INGESTED_FEED_SCHEMA)


NOTICE_FEED_INGEST_SQL = """
SELECT DISTINCT product_code, CAST(notice_contract AS BIGINT) AS notice_contract, name, tax_id, month
FROM notice_feed
WHERE product_code IS NOT NULL AND product_code <> 'product_code' AND regexp_full_match(notice_contract, '-?[0-9]+')
"""


def document_form():
    """How a ledger document is written: plain digits, zero-padded digits, digits with
    surrounding blanks, or anything else."""
    doc = F.col("document")
    return (
        F.when(doc.rlike(r"^[1-9][0-9]*\z"), "plain")
        .when(doc.rlike(r"^0[0-9]*\z"), "padded")
        .when(doc.rlike(r"^\s*[0-9]+\s*\z"), "blanks")
        .otherwise("other")
    )


def ledger_document_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ledger rows and distinct documents per written form; only 'plain' can ever
    suppress a contract."""
    return (
        read_table(spark, base_dir, "notary_ledger")
        .groupBy(document_form().alias("form"))
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("document").alias("documents"))
    )


LEDGER_DOCUMENT_FORMS_SQL = r"""
SELECT CASE WHEN regexp_full_match(document, '[1-9][0-9]*') THEN 'plain'
            WHEN regexp_full_match(document, '0[0-9]*') THEN 'padded'
            WHEN regexp_full_match(document, '[ \t\n\r\f\v]*[0-9]+[ \t\n\r\f\v]*') THEN 'blanks'
            ELSE 'other' END AS form,
       count(*) AS rows, count(DISTINCT document) AS documents
FROM notary_ledger GROUP BY 1
"""
