"""Jobs that follow up on notices while positions and notices keep arriving.

Both keep what they need as a log of reduced batches (see ``upsert``).  The log holds every waiting
notice across stops, and the result is worked out from it, so it depends neither on the order of
arrival nor on restarts, and late rows correct what was reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from dunning.functions.text import parse_plain_integer
from dunning.operators.temporal import as_of_join, utc_date
from dunning.plans.cap_audit import ledger_accounts
from dunning.plans.notices import account_notices, notice_day, notice_keys
from dunning.sources.schemas import SCHEMAS
from dunning.sources.sinks import cut_lineage, output_dir, read_if_exists, write_partition
from dunning.sources.tables import read_table, table_path
from dunning.streaming.upsert import read_stream, run_to_completion, stream_path

#: Days that an account has to improve, and of rest between two notices.
PATIENCE = 30


# --- accounts that don't improve after a notice ---------------------------------------

def _load_days(versions: DataFrame) -> DataFrame:
    """Per account, snapshot and day of loading: the last version and the fewest days overdue."""
    return versions.groupBy("account_no", "snapshot", "loaded_on").agg(
        F.max("version").alias("version"), F.min("fewest_days").alias("fewest_days"))


def overdue_alerts(states: DataFrame, notices: DataFrame) -> DataFrame:
    """Notices whose account was overdue and showed no later snapshot with fewer days in time.

    ``states`` comes from ``_load_days``, ``notices`` has ``account_no`` and ``notice_date``.  Only
    notices are judged whose time has run out by the newest row loaded.
    """
    newest = states.agg(F.max("loaded_on")).first()[0]
    latest = F.max(F.struct("snapshot", "version")).over(Window.partitionBy("account_no").orderBy("loaded_on"))
    history = states.select("account_no", F.date_add("loaded_on", 1).alias("since"), latest.alias("_l")).select(
        "account_no", "since", F.col("_l.snapshot").alias("base_snapshot"), F.col("_l.version.days_overdue").alias("base_days"))
    due = notices.where(F.date_add("notice_date", PATIENCE) <= F.lit(newest).cast("date"))
    based = cut_lineage(as_of_join(due, history, "account_no", "notice_date", "since", ["base_snapshot", "base_days"]).where("base_days > 0"))
    # A row can answer the notice of its own month or of the month before.
    answered = F.explode(F.array(*[notice_day(F.add_months("loaded_on", -k)) for k in (0, 1)]))
    later = states.where("fewest_days is not null").select("account_no", "snapshot", "fewest_days", "loaded_on", answered.alias("notice_date"))
    in_time = later.where(F.datediff("loaded_on", "notice_date").between(0, PATIENCE - 1))
    improved = based.join(in_time, ["account_no", "notice_date"]).where(
        (F.col("snapshot") > F.col("base_snapshot")) & (F.col("fewest_days") < F.col("base_days")))
    return based.join(improved.select("account_no", "notice_date").distinct(), ["account_no", "notice_date"], "left_anti").select(
        "account_no", "notice_date", F.date_add("notice_date", PATIENCE).alias("alert_date"), "base_days")


def stalled_notice_alerts(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Alerts for notified accounts that have not improved within 30 days, from the positions stream.

    Returns all alerts that hold by now.  Those that no earlier run raised are also written to
    ``<out_dir>/raised``, in a folder named after the newest day loaded, so that each is raised once; a
    run repeated after a stop replaces its own folder only.
    """
    root = output_dir(spark, "stalled_notice_alerts", out_dir, base_dir)
    later = spark.readStream.schema(SCHEMAS["positions"])
    later = (later.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else later).parquet(
        stream_path(table_path(base_dir, "later_positions")))
    rows = read_stream(spark, base_dir, "positions", files_per_batch).unionByName(later).select(
        "account_no", "snapshot", utc_date("loaded_at").alias("loaded_on"),
        F.struct("loaded_at", "book_balance", "days_overdue").alias("version"), F.col("days_overdue").alias("fewest_days"))
    states = cut_lineage(run_to_completion(rows, _load_days, root))
    sent = account_notices(*(read_table(spark, base_dir, name) for name in ("positions", "notice_actions", "notice_feed")))
    alerts = cut_lineage(overdue_alerts(states, sent.select("account_no", "notice_date").distinct()))
    newest = states.agg(F.date_format(F.max("loaded_on"), "yyyyMMdd").cast("int")).first()[0] or 0
    before = read_if_exists(spark, f"{root}/raised", T.StructType([*alerts.schema.fields, T.StructField("newest", T.IntegerType())]))
    new = alerts if before is None else alerts.join(before.where(F.col("newest") != newest), ["account_no", "notice_date"], "left_anti")
    write_partition(new.withColumn("newest", F.lit(newest)), f"{root}/raised", "newest", newest)
    return alerts


STALLED_NOTICE_ALERTS_SQL = """
WITH every AS (SELECT * FROM positions UNION ALL SELECT * FROM later_positions),
keys AS (SELECT DISTINCT account_no, CASE WHEN product = 'CARTAO' THEN account_no * 10000 ELSE account_no END AS n FROM positions),
sent AS (
    SELECT notice_contract AS n, month FROM notice_actions WHERE acted = 1
    UNION SELECT TRY_CAST(notice_contract AS BIGINT), month FROM notice_feed WHERE regexp_full_match(notice_contract, '-?[0-9]+')),
notices AS (
    SELECT DISTINCT account_no, make_date(month // 100, month % 100, 20) AS notice_date FROM sent JOIN keys USING (n) WHERE month IS NOT NULL),
bases AS (
    SELECT account_no, notice_date, snapshot, days_overdue FROM notices JOIN every USING (account_no) WHERE loaded_at < notice_date
    QUALIFY row_number() OVER (PARTITION BY account_no, notice_date ORDER BY snapshot DESC, loaded_at DESC,
        book_balance DESC NULLS LAST, days_overdue DESC NULLS LAST) = 1)
SELECT account_no, notice_date, notice_date + 30 AS alert_date, days_overdue AS base_days FROM bases b
WHERE days_overdue > 0 AND (SELECT max(loaded_at) FROM every) >= notice_date + 30
  AND NOT EXISTS (FROM every e WHERE e.account_no = b.account_no AND e.loaded_at >= notice_date AND e.loaded_at < notice_date + 30
                  AND e.snapshot > b.snapshot AND e.days_overdue < b.days_overdue)
"""


# --- notices that follow each other too soon -------------------------------------------

def episodes(notices: DataFrame, rest_days: int = PATIENCE) -> DataFrame:
    """Join notices of an account that lie less than ``rest_days`` apart.

    ``notices`` has one row per ``account_no``, ``source`` and ``notice_date``, so an account has few rows
    for each day at most.
    """
    by_date = Window.partitionBy("account_no").orderBy("notice_date", "source")
    rested = F.datediff("notice_date", F.lag("notice_date").over(by_date)) >= rest_days
    numbered = notices.withColumn("_new", F.coalesce(rested.cast("int"), F.lit(0))).withColumn("_episode", F.sum("_new").over(by_date))
    return numbered.groupBy("account_no", "_episode").agg(
        F.min("notice_date").alias("first_on"), F.max("notice_date").alias("last_on"), F.count(F.lit(1)).alias("notices")).drop("_episode")


def contact_episodes(spark: SparkSession, base_dir: str, out_dir: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Episodes of notices per account, from both notice feeds and the notary ledger as streams.

    A notice that arrives late can extend an episode or join two.
    """
    stream = lambda name: read_stream(spark, base_dir, name, files_per_batch)
    month = notice_day(F.make_date(F.expr("month div 100"), F.col("month") % 100, F.lit(1)))
    sent = (
        stream("notice_actions").where("acted = 1").select(
            F.lit("actions").alias("source"), F.col("notice_contract").cast("string").alias("document"), month.alias("notice_date"))
        .unionByName(stream("notice_feed").select(F.lit("feed").alias("source"), F.col("notice_contract").alias("document"), month.alias("notice_date")))
        .unionByName(stream("notary_ledger").select(F.lit("ledger").alias("source"), "document", utc_date("sent_at").alias("notice_date")))
        .where("notice_date is not null"))
    kept = run_to_completion(sent, DataFrame.distinct, output_dir(spark, "contact_episodes", out_dir, base_dir))
    positions = read_table(spark, base_dir, "positions")
    filed = kept.where("source <> 'ledger'").withColumn("notice_contract", parse_plain_integer(F.col("document")))
    found = filed.join(notice_keys(positions), "notice_contract").select("account_no", "source", "notice_date").unionByName(
        ledger_accounts(kept.where("source = 'ledger'"), positions).where("account_no is not null").select("account_no", "source", "notice_date"))
    return episodes(found.distinct())


CONTACT_EPISODES_SQL = """
WITH keys AS (SELECT DISTINCT account_no, CASE WHEN product = 'CARTAO' THEN account_no * 10000 ELSE account_no END AS n FROM positions),
accounts AS (SELECT DISTINCT account_no FROM positions),
sent AS (
    SELECT 'a' AS source, notice_contract AS n, month FROM notice_actions WHERE acted = 1
    UNION SELECT 'b', TRY_CAST(notice_contract AS BIGINT), month FROM notice_feed WHERE regexp_full_match(notice_contract, '-?[0-9]+')),
ledger AS (
    SELECT CASE WHEN regexp_full_match(trim(document), '-?[0-9]+') THEN TRY_CAST(trim(document) AS BIGINT) END AS n,
           CAST(sent_at AS DATE) AS day FROM notary_ledger),
notices AS (
    SELECT DISTINCT account_no, source, make_date(month // 100, month % 100, 20) AS day FROM sent JOIN keys USING (n) WHERE month IS NOT NULL
    UNION SELECT CASE WHEN n IN (FROM accounts) THEN n ELSE n // 10000 END, 'c', day FROM ledger
    WHERE n IN (FROM accounts) OR n % 10000 = 0 AND n // 10000 IN (FROM accounts)),
marked AS (
    SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY account_no ORDER BY day) >= 30 THEN 1 ELSE 0 END AS new FROM notices),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY account_no ORDER BY day) AS episode FROM marked)
SELECT account_no, min(day) AS first_on, max(day) AS last_on, count(*) AS notices FROM numbered GROUP BY account_no, episode
"""
