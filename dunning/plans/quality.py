"""Data-quality reports over the raw inputs: repeats, restatements, late loads,
population churn, concentration and arrears bands.  Each is one scan and one grouped
aggregation (partial before the shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from dunning.config import CampaignConfig
from dunning.operators.filters import overdue_population_rows
from dunning.plans.sqltext import POPULATION_WHERE
from dunning.sources.schemas import INPUT_TABLES, POSITIONS
from dunning.sources.sinks import output_dir, read_back, write_partition
from dunning.sources.tables import read_table

DEFAULT = CampaignConfig()


def repeated_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats of every input table."""
    parts = []
    for name in INPUT_TABLES:
        df = read_table(spark, base_dir, name)
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            counts.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
                F.lit(name).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                "distinct_rows",
            )
        )
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.withColumn("repeats", F.col("rows") - F.col("distinct_rows"))


REPEATED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, (SELECT count(*) FROM {n}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS distinct_rows, "
    f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS repeats"
    for n in INPUT_TABLES
)


def restated_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts with several distinct rows in one snapshot, with the latest version's
    balance (latest load; ties: larger balance, NULL last)."""
    rows = read_table(spark, base_dir, "positions").distinct()
    latest = F.max(
        F.struct(F.col("loaded_at"), F.col("book_balance").isNotNull(), F.col("book_balance"))
    ).alias("_latest")
    return (
        rows.groupBy("account_no", "snapshot")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            latest,
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
        .where(F.col("versions") >= 2)
        .select("account_no", "snapshot", "versions", F.col("_latest.book_balance").alias("latest_balance"),
                "first_loaded", "last_loaded")
    )


RESTATED_POSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM positions),
r AS (SELECT *, row_number() OVER (PARTITION BY account_no, snapshot
              ORDER BY loaded_at DESC NULLS LAST, book_balance DESC NULLS LAST) AS rn FROM d)
SELECT account_no, snapshot, count(*) AS versions, max(book_balance) FILTER (WHERE rn = 1) AS latest_balance,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM r GROUP BY account_no, snapshot HAVING count(*) >= 2
"""


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day_start_micros(days_after: int = 0) -> F.Column:
    """Microseconds since the epoch of 00:00 UTC, ``days_after`` days after the row's
    ``yyyyMMdd`` snapshot date; independent of the session time zone."""
    day = F.unix_date(F.to_date(F.col("snapshot").cast("string"), "yyyyMMdd"))
    return (day + F.lit(days_after)).cast("long") * F.lit(MICROS_PER_DAY)


def late_position_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per snapshot, rows that landed on or after 00:00 UTC of the second day after
    the snapshot date, and the largest delay in whole hours from the snapshot date."""
    rows = read_table(spark, base_dir, "positions")
    loaded = F.unix_micros("loaded_at")
    late = loaded >= utc_day_start_micros(2)
    hours = F.floor((loaded - utc_day_start_micros(0)) / F.lit(MICROS_PER_HOUR)).cast("long")
    return rows.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.max(hours).alias("max_delay_hours"),
    )


LATE_POSITION_ROWS_SQL = """
SELECT snapshot, count(*) AS rows,
       count(*) FILTER (WHERE loaded_at >= strptime(CAST(snapshot AS VARCHAR), '%Y%m%d') + INTERVAL 2 DAY) AS late_rows,
       max(CAST(floor((epoch_us(loaded_at) - epoch_us(strptime(CAST(snapshot AS VARCHAR), '%Y%m%d'))) / 3600000000) AS BIGINT)) AS max_delay_hours
FROM positions GROUP BY snapshot
"""


def snapshot_population_changes(spark: SparkSession, base_dir: str, previous: int = 20260108,
                                current: int = 20260109, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Accounts that entered or left the overdue population between two snapshots."""
    rows = overdue_population_rows(read_table(spark, base_dir, "positions"), cfg, snapshot=False).where(
        F.col("snapshot").isin(previous, current)
    )
    per_account = rows.groupBy("account_no").agg(
        F.max((F.col("snapshot") == current).cast("int")).alias("_cur"),
        F.max((F.col("snapshot") == previous).cast("int")).alias("_prev"),
    )
    return per_account.where(F.col("_cur") != F.col("_prev")).select(
        "account_no", F.when(F.col("_cur") == 1, "entered").otherwise("left").alias("change")
    )


SNAPSHOT_POPULATION_CHANGES_SQL = f"""
WITH p AS (SELECT DISTINCT account_no, snapshot FROM positions WHERE snapshot IN (20260108, 20260109) AND {POPULATION_WHERE})
SELECT account_no, CASE WHEN bool_or(snapshot = 20260109) THEN 'entered' ELSE 'left' END AS change
FROM p GROUP BY account_no HAVING bool_or(snapshot = 20260109) <> bool_or(snapshot = 20260108)
"""


def customer_concentration(spark: SparkSession, base_dir: str, snapshot: int = DEFAULT.positions_snapshot,
                           k: int = 10) -> DataFrame:
    """The ``k`` roots with most accounts in one snapshot (ties by root), exposing skew.

    Counting is a grouped aggregation; the ranking runs over one row per root, and the
    final global ordering only sorts those per-root rows.
    """
    rows = read_table(spark, base_dir, "positions").where(
        (F.col("snapshot") == F.lit(snapshot)) & F.col("tax_root").isNotNull()
    )
    accounts = rows.groupBy("tax_root").agg(F.countDistinct("account_no").alias("accounts"))
    balance = rows.distinct().groupBy("tax_root").agg(F.sum("book_balance").cast("decimal(30,4)").alias("balance"))
    top = accounts.orderBy(F.desc("accounts"), F.asc("tax_root")).limit(k)
    ranked = top.join(balance, "tax_root").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("accounts"), F.asc("tax_root"))).cast("int")
    )
    return ranked.select("rank", "tax_root", "accounts", "balance")


CUSTOMER_CONCENTRATION_SQL = """
WITH p AS (SELECT * FROM positions WHERE snapshot = 20260109 AND tax_root IS NOT NULL),
a AS (SELECT tax_root, count(DISTINCT account_no) AS accounts FROM p GROUP BY 1),
b AS (SELECT tax_root, CAST(sum(book_balance) AS DECIMAL(30,4)) AS balance FROM (SELECT DISTINCT * FROM p) GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY accounts DESC, tax_root ASC) AS INTEGER) AS rank, tax_root, accounts, balance
FROM a JOIN b USING (tax_root) ORDER BY accounts DESC, tax_root ASC LIMIT 10
"""


def days_overdue_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts and balance per snapshot and arrears band over distinct rows."""
    days = F.col("days_overdue")
    band = (
        F.when(days.isNull(), "unknown")
        .when(days < 90, "000-089")
        .when(days < 180, "090-179")
        .when(days < 365, "180-364")
        .otherwise("365+")
    )
    return (
        read_table(spark, base_dir, "positions")
        .distinct()
        .groupBy("snapshot", band.alias("band"))
        .agg(F.countDistinct("account_no").alias("accounts"), F.sum("book_balance").cast("decimal(30,4)").alias("balance"))
    )


DAYS_OVERDUE_BANDS_SQL = """
SELECT snapshot, CASE WHEN days_overdue IS NULL THEN 'unknown' WHEN days_overdue < 90 THEN '000-089'
                      WHEN days_overdue < 180 THEN '090-179' WHEN days_overdue < 365 THEN '180-364' ELSE '365+' END AS band,
       count(DISTINCT account_no) AS accounts, CAST(sum(book_balance) AS DECIMAL(30,4)) AS balance
FROM (SELECT DISTINCT * FROM positions) GROUP BY 1, 2
"""


def positions_snapshot_load(spark: SparkSession, base_dir: str, snapshot: int = DEFAULT.positions_snapshot,
                            out_dir: str | None = None) -> DataFrame:
    """Load one day's positions into a table partitioned by snapshot, replacing only
    that day's partition, also when the day has no rows left; returns the loaded partition."""
    path = output_dir(spark, "positions_snapshot_load", out_dir, base_dir)
    day = read_table(spark, base_dir, "positions").where(F.col("snapshot") == F.lit(snapshot)).distinct()
    write_partition(day, path, "snapshot", snapshot)
    return read_back(spark, path, POSITIONS).where(F.col("snapshot") == F.lit(snapshot))


POSITIONS_SNAPSHOT_LOAD_SQL = "SELECT DISTINCT * FROM positions WHERE snapshot = 20260109"
