"""Interest caps against what happened at the time: notices sent and days charged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dunning.config import CampaignConfig
from dunning.functions.text import parse_plain_integer
from dunning.operators.temporal import as_of_join, common_spells, utc_date
from dunning.plans.caps import CAP_BREACH_PERIODS_SQL, breach_periods
from dunning.plans.positions import latest_versions
from dunning.sources.tables import read_later_positions, read_table

DEFAULT = CampaignConfig()


def ledger_accounts(ledger: DataFrame, positions: DataFrame) -> DataFrame:
    """``ledger`` with the ``account_no`` that each document stands for.

    A document holds the account number, padded or not, or the number under which card notices
    are filed, ten thousand times as large.  Only accounts known to ``positions`` count.
    """
    accounts = positions.select("account_no").distinct()
    number = parse_plain_integer(F.trim("document"))
    read = ledger.withColumn("_number", number).withColumn(
        "_filed", F.when(F.col("_number") % 10000 == 0, F.expr("_number div 10000")))
    direct, filed = (accounts.select(F.col("account_no").alias(name)) for name in ("_direct", "_short"))
    return (read.join(direct, F.col("_number") == F.col("_direct"), "left").join(filed, F.col("_filed") == F.col("_short"), "left")
            .select(*ledger.columns, F.coalesce("_direct", "_short").alias("account_no")))


def breach_history(periods: DataFrame, key: str, loads: DataFrame | None = None) -> DataFrame:
    """For each ``key``, from which date on (``since``) any of its cap clients is over the cap.

    ``loads`` adds dates (``key`` and ``since``) on which nothing need have changed.
    """
    steps = periods.select(key, F.explode(F.array(
        F.struct(F.col("valid_from").alias("since"), F.col("breach").alias("step")),
        F.struct(F.col("valid_to").alias("since"), (-F.col("breach")).alias("step")))).alias("_s")).select(key, "_s.since", "_s.step")
    if loads is not None:
        steps = steps.unionByName(loads.select(key, "since", F.lit(0).alias("step")))
    daily = steps.where(F.col(key).isNotNull() & F.col("since").isNotNull()).groupBy(key, "since").agg(F.sum("step").alias("step"))
    over = F.sum("step").over(Window.partitionBy(key).orderBy("since"))
    return daily.select(key, "since", (over > 0).cast("int").alias("breach"))


def audit_notices(ledger: DataFrame, positions: DataFrame, contract_caps: DataFrame, customer_caps: DataFrame,
                  cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """For each notarial notice, whether the account or a holder was over a cap on the day it went out.

    A status holds from the day it was loaded; later loads never count.  NULL means that no
    status was known then.
    """
    periods = breach_periods(contract_caps, customer_caps, cfg)
    of_account = breach_history(
        periods.where("feed = 'contract'").withColumn("account_no", F.col("subject").cast("long")), "account_no",
        contract_caps.select("account_no", F.col("load_date").alias("since")))
    of_root = breach_history(periods.where("feed = 'customer'").withColumn(
        "tax_root", parse_plain_integer(F.substring("subject", 1, 9))), "tax_root").withColumnRenamed("breach", "root_breach")
    notices = ledger_accounts(ledger.select("protocol_id", "document", utc_date("sent_at").alias("sent_on")), positions).drop("document")
    audited = as_of_join(notices, of_account, "account_no", "sent_on", "since", ["breach", "since"])
    holders = positions.select("account_no", "tax_root").where("tax_root is not null").distinct()
    held = notices.select("protocol_id", "account_no", "sent_on").join(holders, "account_no")
    by_holder = as_of_join(held, of_root, "tax_root", "sent_on", "since", ["root_breach"]).groupBy("protocol_id").agg(
        F.max("root_breach").alias("customer_breach"))
    return audited.join(by_holder, "protocol_id", "left").select(
        "protocol_id", "account_no", "sent_on", F.col("breach").alias("contract_breach"), "customer_breach",
        F.col("since").alias("cap_loaded_on"))


def notice_cap_audit(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Notarial notices sent so far, with the cap status on the day that each went out."""
    return audit_notices(*(read_table(spark, base_dir, name) for name in (
        "notary_ledger", "positions", "contract_caps", "customer_caps")), cfg)


NOTICE_CAP_AUDIT_SQL = f"""
WITH periods AS ({CAP_BREACH_PERIODS_SQL}),
accounts AS (SELECT DISTINCT account_no FROM positions),
read AS (
    SELECT protocol_id, CAST(sent_at AS DATE) AS sent_on,
           CASE WHEN regexp_full_match(trim(document), '-?[0-9]+') THEN TRY_CAST(trim(document) AS BIGINT) END AS n FROM notary_ledger),
notices AS (
    SELECT protocol_id, sent_on,
           CASE WHEN n IN (FROM accounts) THEN n WHEN n % 10000 = 0 AND n // 10000 IN (FROM accounts) THEN n // 10000 END AS account_no
    FROM read),
contract AS (
    SELECT protocol_id, max(breach) AS breach FROM notices JOIN periods ON feed = 'contract' AND subject = CAST(account_no AS VARCHAR)
        AND valid_from <= sent_on AND (valid_to IS NULL OR sent_on < valid_to) GROUP BY 1),
holders AS (SELECT DISTINCT account_no, tax_root FROM positions),
customer AS (
    SELECT protocol_id, max(breach) AS breach FROM notices JOIN holders USING (account_no)
    JOIN periods ON feed = 'customer' AND TRY_CAST(substring(subject, 1, 9) AS BIGINT) = tax_root
        AND valid_from <= sent_on AND (valid_to IS NULL OR sent_on < valid_to) GROUP BY 1),
loaded AS (
    SELECT protocol_id, max(load_date) AS day FROM notices JOIN contract_caps USING (account_no) WHERE load_date <= sent_on GROUP BY 1)
SELECT protocol_id, account_no, sent_on, contract.breach AS contract_breach, customer.breach AS customer_breach, day AS cap_loaded_on
FROM notices LEFT JOIN contract USING (protocol_id) LEFT JOIN customer USING (protocol_id) LEFT JOIN loaded USING (protocol_id)
"""


def over_cap_spells(positions: DataFrame, contract_caps: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Runs of days on which an account was overdue and over its interest cap.

    Each snapshot tells that the account was overdue on its last ``days_overdue`` days.
    """
    day = F.to_date(F.col("snapshot").cast("string"), "yyyyMMdd")
    overdue = latest_versions(positions).where("days_overdue > 0").select(
        "account_no", F.lit("overdue").alias("kind"), F.date_sub(day, F.col("days_overdue")).alias("start"), day.alias("end"))
    no_customers = contract_caps.sparkSession.createDataFrame([], "client_id long, tax_id string, cap_status string, load_date date")
    over = breach_periods(contract_caps, no_customers, cfg).where("breach = 1").select(
        F.col("subject").cast("long").alias("account_no"), F.lit("over").alias("kind"),
        F.col("valid_from").alias("start"), F.col("valid_to").alias("end"))
    return common_spells(overdue.unionByName(over), "account_no", "kind", ["overdue", "over"], "start", "end").withColumn(
        "days", F.datediff("to_date", "from_date").cast("long"))


def over_cap_overdue_spells(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Days on which interest was charged on an account over its cap, from all snapshots."""
    positions = read_table(spark, base_dir, "positions").unionByName(read_later_positions(spark, base_dir))
    return over_cap_spells(positions, read_table(spark, base_dir, "contract_caps"), cfg)


OVER_CAP_OVERDUE_SPELLS_SQL = f"""
WITH versions AS (
    SELECT account_no, days_overdue AS days, CAST(strptime(CAST(snapshot AS VARCHAR), '%Y%m%d') AS DATE) AS day
    FROM (SELECT * FROM positions UNION ALL SELECT * FROM later_positions)
    QUALIFY row_number() OVER (PARTITION BY account_no, snapshot ORDER BY loaded_at DESC NULLS LAST,
        book_balance DESC NULLS LAST, days_overdue DESC NULLS LAST) = 1),
periods AS ({CAP_BREACH_PERIODS_SQL}),
days AS (
    SELECT DISTINCT v.account_no, CAST(d.day AS DATE) AS day
    FROM versions v, LATERAL (SELECT unnest(generate_series(v.day - v.days, v.day - 1, INTERVAL 1 DAY)) AS day) d
    JOIN periods p ON p.feed = 'contract' AND p.breach = 1 AND p.subject = CAST(v.account_no AS VARCHAR)
        AND p.valid_from <= d.day AND (p.valid_to IS NULL OR d.day < p.valid_to)
    WHERE v.days > 0),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY account_no ORDER BY day) AS INTEGER) AS run FROM days)
SELECT account_no, min(day) AS from_date, max(day) + 1 AS to_date, count(*) AS days FROM runs GROUP BY account_no, run
"""
