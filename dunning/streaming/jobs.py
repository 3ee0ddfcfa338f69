"""Streaming jobs: latest positions, population counts, campaign phone, latest contract
cap and notified documents, each maintained from files as they arrive.

Each job reads its input folder as a file stream and reduces every micro-batch by key.
The reductions give the same result whatever the arrival order and however often a row
is replayed, so they need no state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.config import CampaignConfig
from dunning.functions.rules import breach_flag
from dunning.operators.filters import population_condition
from dunning.operators.selection import asc, desc, top_one
from dunning.plans.positions import latest_versions
from dunning.plans.quality import utc_day_start_micros
from dunning.sources.sinks import output_dir
from dunning.streaming.upsert import read_stream, run_to_completion

DEFAULT = CampaignConfig()


def positions_stream_latest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Latest version of every account's position per snapshot, from the positions stream."""
    root = output_dir(spark, "positions_stream_latest", out_dir, base_dir)
    return run_to_completion(read_stream(spark, base_dir, "positions", files_per_batch), latest_versions, root)


def population_stream_counts(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                             out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running distinct count of overdue-population accounts per snapshot.  Rows that
    land at or after 00:00 UTC of the third day after their snapshot date are late and
    never count; the rule depends on the row alone, so arrival order does not matter."""
    rows = read_stream(spark, base_dir, "positions", files_per_batch).where(
        population_condition(cfg) & (F.unix_micros("loaded_at") < utc_day_start_micros(3)))
    root = output_dir(spark, "population_stream_counts", out_dir, base_dir)
    accounts = run_to_completion(rows.select("snapshot", "account_no"), DataFrame.distinct, root)
    return accounts.groupBy("snapshot").agg(F.count(F.lit(1)).alias("accounts"))


def phone_stream_best(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Each client's campaign phone (oldest reference date, then highest score, then
    smallest phone text), kept current as phone records arrive."""
    order = [asc(F.col("ref_date").cast("long")), desc(F.col("score").cast("double")), asc("phone")]
    rows = read_stream(spark, base_dir, "phones", files_per_batch).where(F.col("phone").isNotNull())
    root = output_dir(spark, "phone_stream_best", out_dir, base_dir)
    best = run_to_completion(rows, lambda df: top_one(df, ["client_key"], order), root)
    return best.select("client_key", "phone", "score", "ref_date")


def contract_cap_stream_latest(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                               out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Latest dated contract-cap status per (cap client, account), breaching when any
    status on that date is not the safe text; undated loads never enter."""
    rows = read_stream(spark, base_dir, "contract_caps", files_per_batch).where(F.col("load_date").isNotNull())
    flagged = rows.select("client_id", "account_no", "load_date",
                          breach_flag(F.col("cap_status"), cfg.contract_safe_text).alias("breach"))

    def latest(df: DataFrame) -> DataFrame:
        return df.groupBy("client_id", "account_no").agg(F.max(F.struct("load_date", "breach")).alias("_l")).select(
            "client_id", "account_no", F.col("_l.load_date").alias("load_date"), F.col("_l.breach").alias("breach"))

    return run_to_completion(flagged, latest, output_dir(spark, "contract_cap_stream_latest", out_dir, base_dir))


def ledger_stream_documents(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Documents already notified, from ledger entries arriving as a stream: earliest
    send time and number of distinct protocols per document text as stored.  Protocols
    are kept one by one, so replayed input never counts twice."""
    rows = read_stream(spark, base_dir, "notary_ledger", files_per_batch).select("document", "protocol_id", "sent_at")

    def protocols(df: DataFrame) -> DataFrame:
        return df.groupBy("document", "protocol_id").agg(F.min("sent_at").alias("sent_at"))

    kept = run_to_completion(rows, protocols, output_dir(spark, "ledger_stream_documents", out_dir, base_dir))
    return kept.groupBy("document").agg(F.min("sent_at").alias("first_sent"), F.count(F.lit(1)).alias("notices"))


# Batch statements of the same final results.
POSITIONS_STREAM_LATEST_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_no, snapshot ORDER BY loaded_at DESC NULLS LAST,
        book_balance DESC NULLS LAST, days_overdue DESC NULLS LAST, tax_root ASC NULLS FIRST,
        product_code ASC NULLS FIRST, product ASC NULLS FIRST, person_type ASC NULLS FIRST,
        managing_area ASC NULLS FIRST, franchise ASC NULLS FIRST, sub_channel ASC NULLS FIRST,
        block_code ASC NULLS FIRST) AS rn
    FROM positions) WHERE rn = 1
"""

POPULATION_STREAM_COUNTS_SQL = """
SELECT snapshot, count(DISTINCT account_no) AS accounts FROM positions
WHERE person_type = 'F' AND managing_area IN ('BANCO PF', 'CARTAO') AND days_overdue BETWEEN 90 AND 364
  AND (block_code IS NULL OR block_code NOT IN ('H', 'T', 'C', 'Y'))
  AND loaded_at < strptime(CAST(snapshot AS VARCHAR), '%Y%m%d') + INTERVAL 3 DAY
GROUP BY snapshot
"""

LEDGER_STREAM_DOCUMENTS_SQL = """
SELECT document, min(sent_at) AS first_sent, count(DISTINCT protocol_id) AS notices FROM notary_ledger GROUP BY document
"""
