"""Contact resolution: one phone and the preferred e-mail addresses per client.

Every per-client choice is a grouped aggregation (partial on the map side), so a
client key that owns a large share of the rows never lands whole in one task.
Contacts are reduced to at most one row per client before they are joined to the
candidate contracts, so the joins cannot multiply candidates except for genuine
e-mail ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.config import CampaignConfig
from dunning.operators.joins import spread_left_join
from dunning.operators.selection import asc, desc, top_one
from dunning.plans.contracts import ELIGIBLE_COLUMNS, eligible_contract_rows, frequent_clients
from dunning.plans.sqltext import ELIGIBLE_CONTRACTS_CTE
from dunning.sources.tables import CampaignTables, read_table

DEFAULT = CampaignConfig()
PHONE_COLUMNS = ["client_key", "phone", "score", "ref_date"]


def choose_phone(phones: DataFrame, by_score: bool = False) -> DataFrame:
    """One phone per client among rows with a phone.

    The campaign's order is the oldest reference date first, then the highest score;
    ``by_score`` ranks the best score first and the newest date next.  Dates and scores
    are read as numbers (non-numeric text is an input error); the phone text breaks
    remaining ties.
    """
    ref = F.col("ref_date").cast("long")
    score = F.col("score").cast("double")
    order = [desc(score), desc(ref)] if by_score else [asc(ref), desc(score)]
    return top_one(
        phones.where(F.col("phone").isNotNull()),
        ["client_key"],
        order + [asc("phone")],
        ["phone", "score", "ref_date"],
    )


def best_phone(spark: SparkSession, base_dir: str) -> DataFrame:
    """The campaign's phone per client: oldest reference date, then highest score."""
    return choose_phone(read_table(spark, base_dir, "phones"))


def best_phone_by_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best-rated phone per client, newest reference date breaking ties."""
    return choose_phone(read_table(spark, base_dir, "phones"), by_score=True)


BEST_PHONE_SQL = """
SELECT client_key, phone, score, ref_date FROM (
    SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY CAST(ref_date AS BIGINT) ASC NULLS LAST,
               CAST(score AS DOUBLE) DESC NULLS LAST, phone ASC) AS rn
    FROM phones WHERE phone IS NOT NULL
) WHERE rn = 1
"""

BEST_PHONE_BY_SCORE_SQL = """
SELECT client_key, phone, score, ref_date FROM (
    SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY CAST(score AS DOUBLE) DESC NULLS LAST,
               CAST(ref_date AS BIGINT) DESC NULLS LAST, phone ASC) AS rn
    FROM phones WHERE phone IS NOT NULL
) WHERE rn = 1
"""


def lowest_preferences(emails: DataFrame) -> DataFrame:
    """Lowest non-NULL preference code per client (NULL when all are NULL)."""
    return emails.groupBy("client_key").agg(F.min("preference").alias("preference"))


def lowest_email_preference(spark: SparkSession, base_dir: str) -> DataFrame:
    return lowest_preferences(read_table(spark, base_dir, "emails"))


LOWEST_EMAIL_PREFERENCE_SQL = "SELECT client_key, min(preference) AS preference FROM emails GROUP BY client_key"


def preferred_email_rows(emails: DataFrame) -> DataFrame:
    """Every distinct address of a client at its lowest preference code (ties kept).

    The lowest code is aggregated per client and joined back as a semi join on
    (client, code), so no client is sorted whole inside a window.
    """
    lowest = lowest_preferences(emails).where(F.col("preference").isNotNull())
    return (
        emails.join(lowest, ["client_key", "preference"], "left_semi")
        .select("client_key", "email", "preference")
        .distinct()
    )


def preferred_emails(spark: SparkSession, base_dir: str) -> DataFrame:
    return preferred_email_rows(read_table(spark, base_dir, "emails"))


PREFERRED_EMAILS_SQL = """
SELECT DISTINCT e.client_key, e.email, e.preference
FROM emails e JOIN (SELECT client_key, min(preference) AS p FROM emails GROUP BY 1) m
  ON e.client_key = m.client_key AND e.preference = m.p
"""


def single_email(emails: DataFrame) -> DataFrame:
    """One address per client: lowest preference code, smallest address text among ties."""
    best = F.min(F.struct(F.col("preference"), F.col("email"))).alias("_b")
    return (
        emails.where(F.col("preference").isNotNull())
        .groupBy("client_key")
        .agg(best)
        .select("client_key", F.col("_b.email").alias("email"))
    )


def preferred_email(spark: SparkSession, base_dir: str) -> DataFrame:
    return single_email(read_table(spark, base_dir, "emails"))


PREFERRED_EMAIL_SQL = f"SELECT client_key, min(email) AS email FROM ({PREFERRED_EMAILS_SQL}) GROUP BY client_key"


def email_tie_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients with two or more addresses at their lowest preference code."""
    return (
        preferred_emails(spark, base_dir)
        .groupBy("client_key", "preference")
        .agg(F.count(F.lit(1)).alias("addresses"))
        .where(F.col("addresses") >= 2)
    )


EMAIL_TIE_REPORT_SQL = f"""
SELECT client_key, preference, count(*) AS addresses FROM ({PREFERRED_EMAILS_SQL})
GROUP BY client_key, preference HAVING count(*) >= 2
"""


def enrich_contacts(candidates: DataFrame, t: CampaignTables, cfg: CampaignConfig = DEFAULT,
                    all_ties: bool = True) -> DataFrame:
    """Attach the client's preferred e-mail(s) and campaign phone to candidate rows.

    With ``all_ties`` a candidate appears once per preferred address; otherwise it gets
    the single smallest address.  Candidates without contacts keep NULLs.  The contracts
    of a client with very many are spread over several tasks.
    """
    mails = preferred_email_rows(t.emails).select("client_key", "email") if all_ties else single_email(t.emails)
    phone, frequent = choose_phone(t.phones).select("client_key", "phone"), frequent_clients(t, cfg)
    with_mail = spread_left_join(candidates, mails, "client_key", frequent, ["account_no"])
    return spread_left_join(with_mail, phone, "client_key", frequent, ["account_no"])


def contact_enrichment(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Candidate contracts with their client's preferred e-mails and campaign phone."""
    t = CampaignTables.load(spark, base_dir)
    return enrich_contacts(eligible_contract_rows(t, cfg), t, cfg).select(
        *ELIGIBLE_COLUMNS, "email", "phone"
    )


CONTACT_ENRICHMENT_SQL = f"""
WITH {ELIGIBLE_CONTRACTS_CTE},
mails AS ({PREFERRED_EMAILS_SQL}),
phone AS ({BEST_PHONE_SQL})
SELECT e.*, m.email, p.phone
FROM eligible e LEFT JOIN mails m ON e.client_key = m.client_key LEFT JOIN phone p ON e.client_key = p.client_key
"""


def contact_coverage(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Candidate customers per franchise reachable by phone, e-mail, both or neither."""
    t = CampaignTables.load(spark, base_dir)
    rows = eligible_contract_rows(t, cfg, extra=["franchise"]).where(F.col("tax_root").isNotNull())
    phone_keys = choose_phone(t.phones).select("client_key").withColumn("_phone", F.lit(1))
    mail_keys = (
        lowest_preferences(t.emails).where(F.col("preference").isNotNull()).select("client_key").withColumn("_mail", F.lit(1))
    )
    reach = (
        rows.select("tax_root", "client_key")
        .distinct()
        .join(phone_keys, "client_key", "left")
        .join(mail_keys, "client_key", "left")
        .groupBy("tax_root")
        .agg(F.max("_phone").alias("_phone"), F.max("_mail").alias("_mail"))
    )
    channel = (
        F.when(F.col("_phone").isNotNull() & F.col("_mail").isNotNull(), "both")
        .when(F.col("_phone").isNotNull(), "phone")
        .when(F.col("_mail").isNotNull(), "email")
        .otherwise("none")
    )
    return (
        rows.select("franchise", "tax_root")
        .distinct()
        .join(reach, "tax_root")
        .groupBy("franchise", channel.alias("channel"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )


CONTACT_COVERAGE_SQL = f"""
WITH {ELIGIBLE_CONTRACTS_CTE.replace("SELECT DISTINCT q.account_no, q.tax_root,", "SELECT DISTINCT q.franchise, q.account_no, q.tax_root,")},
reach AS (
    SELECT e.tax_root,
           bool_or(e.client_key IN (SELECT client_key FROM phones WHERE phone IS NOT NULL)) AS has_phone,
           bool_or(e.client_key IN (SELECT client_key FROM emails WHERE preference IS NOT NULL)) AS has_mail
    FROM eligible e WHERE e.tax_root IS NOT NULL GROUP BY e.tax_root
)
SELECT franchise,
       CASE WHEN has_phone AND has_mail THEN 'both' WHEN has_phone THEN 'phone' WHEN has_mail THEN 'email' ELSE 'none' END AS channel,
       count(*) AS customers
FROM (SELECT DISTINCT franchise, tax_root FROM eligible WHERE tax_root IS NOT NULL) f JOIN reach USING (tax_root)
GROUP BY 1, 2
"""
