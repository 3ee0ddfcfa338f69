"""The notice campaign: candidates, gates, one contract per customer, delivery layout.

Stage order follows the campaign's rules: candidates get contacts, notice flags and
the contract-cap flag, pass the customer-cap gate, then each customer's top contract is
chosen *before* the notice, cap and ledger tests (a failing top contract drops the
customer; the ``try_next_contract`` variant tests first).  Every per-customer choice
is a partial aggregation, so a customer holding a large share of the contracts is
reduced on the map side.

Jobs that run the campaign several times, for other days or thresholds, give the qualifying
positions of all runs at once.  Contacts, notices and caps are then read and reduced once for
all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning import config as C
from dunning.config import CampaignConfig
from dunning.functions.hashing import hash_bucket, treatment_flag
from dunning.functions.taxid import complete_tax_id
from dunning.operators.filters import overdue_population_rows, qualifying_positions
from dunning.operators.joins import frequent_keys, spread_left_join
from dunning.operators.selection import asc, desc, sort_key
from dunning.plans.caps import GATE_CANDIDATE_ORDER, flag_contract_breach, gate_cap_summary
from dunning.plans.contacts import enrich_contacts
from dunning.plans.contracts import eligible_contract_rows, frequent_roots, ledger_documents, mark_suppressed
from dunning.plans.ledger import read_ledger, record_sent
from dunning.plans.notices import feed_a_rows, feed_b_rows, match_notices
from dunning.plans.sqltext import ELIGIBLE_CONTRACTS_CTE, POPULATION_WHERE, bucket_sql, eligibility_sql, tax_id_sql, treated_sql
from dunning.sources.schemas import LAYOUT_SCHEMA
from dunning.sources.sinks import output_dir, read_back, write_replacing
from dunning.sources.tables import CampaignTables

DEFAULT = CampaignConfig()

# Choice of each customer's contract: largest rounded balance, smallest account, then
# breaching rows first (so a breach on the top contract drops the customer), then the
# contact and name texts; the last terms only make the choice deterministic.
TOP_CONTRACT_ORDER = [
    desc("book_balance"),
    asc("account_no"),
    desc("contract_breach"),
    desc("customer_breach"),
    asc("email"),
    asc("name_a"),
    asc("name_b"),
    desc("current_balance"),
    desc("last_overdue_date"),
    asc("phone"),
    asc("client_key"),
    asc("notice_contract"),
]


CAP_COLUMNS = ["root", "rank1_breach", "undated_breach"]


def audience_candidates(t: CampaignTables, cfg: CampaignConfig = DEFAULT, qualifying: DataFrame | None = None,
                        runs: tuple[str, ...] = ()) -> DataFrame:
    """Candidate contracts with contacts, notice flags and the contract-cap flag."""
    eligible = flag_contract_breach(eligible_contract_rows(t, cfg, list(runs), qualifying), t.contract_caps, cfg)
    contacts = enrich_contacts(eligible, t, cfg, all_ties=False)
    return match_notices(contacts, feed_a_rows(t.notice_actions, cfg), feed_b_rows(t.notice_feed, cfg))


def passes_tests() -> F.Column:
    return (F.col("notified") == 1) & (F.col("contract_breach") == 0) & (F.col("customer_breach") == 0)


def drop_sent(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Remove rows whose account number, as decimal text, is already a ledger document."""
    docs = ledger_documents(ledger)
    keyed = rows.withColumn("_account_text", F.col("account_no").cast("string"))
    return keyed.join(docs, keyed["_account_text"] == docs["document"], "left_anti").drop("_account_text")


def _top_struct(rows: DataFrame, cols: list[str], breach: str) -> F.Column:
    """The top-contract ordering struct of a row, reading its customer breach from ``breach``."""
    order = [desc(breach) if o.term == "customer_breach" else o for o in TOP_CONTRACT_ORDER]
    return F.struct(*sort_key(rows, order), *[F.col(c).alias(c) for c in cols],
                    F.col(breach).alias("customer_breach"))


def for_runs(cfg: CampaignConfig, count: int) -> CampaignConfig:
    """``cfg`` for ``count`` runs at once: a client's contracts then count once per run."""
    return cfg.with_(rows_per_task=max(1, cfg.rows_per_task // count))


def gate_candidates(t: CampaignTables, cfg: CampaignConfig = DEFAULT, qualifying: DataFrame | None = None,
                    runs: tuple[str, ...] = ()) -> DataFrame:
    """The candidates that have a root, each with the cap summary of its root.

    ``qualifying`` holds the qualifying positions of several runs, told apart by the columns
    ``runs``; without it there is one run, at the snapshot of ``cfg``.
    """
    candidates = audience_candidates(t, cfg, qualifying, runs)
    summary = gate_cap_summary(t.customer_caps, cfg).withColumn("tax_root", F.col("root"))
    frequent = frequent_roots(t, cfg) if qualifying is None else frequent_keys(qualifying, "tax_root", cfg.rows_per_task)
    return spread_left_join(candidates.where(F.col("tax_root").isNotNull()), summary, "tax_root", frequent, ["account_no"]).select(
        *candidates.columns, *CAP_COLUMNS)


def choose_contracts(rows: DataFrame, ledger: DataFrame, cfg: CampaignConfig = DEFAULT, runs: tuple[str, ...] = ()) -> DataFrame:
    """Each customer of ``gate_candidates`` and ``_choice``, the contract that the customer-cap gate and
    the choice of one contract leave, or NULL if none; every run by itself.

    The gate keeps, per root, the first candidate in the gate order when the root has cap
    history (exempt from the contact test unless ``require_contact``), and every
    contactable candidate when the root has undated cap rows or no history.  Both
    choices and the customer's top contract are computed in one aggregation per root
    over the candidates joined to a one-row-per-root cap summary:

    * ``_first``: the minimum of the gate-order struct over all the root's candidates,
      carrying that row's own top-contract struct (with the breach of its cap pairs);
    * ``_best``: the minimum of the top-contract struct over the contactable survivors.

    ``least`` of the two is the customer's choice.  No candidate is joined back to its
    root, and the join to the summary spreads roots with very many candidates.
    """
    cols = [c for c in rows.columns if c not in CAP_COLUMNS]
    contactable = F.col("phone").isNotNull() | F.col("email").isNotNull()
    has_caps = F.col("root").isNotNull()
    rows = rows.withColumns({
        "_contactable": contactable,
        "_survives": contactable & (F.col("undated_breach").isNotNull() | ~has_caps),
        "_breach_as_survivor": F.coalesce("undated_breach", F.lit(0)),
    })
    if cfg.try_next_contract:
        rows = mark_suppressed(rows, ledger)
        ok = (F.col("notified") == 1) & (F.col("contract_breach") == 0) & ~F.col("suppressed")
        # A first candidate that breaches through its first pairs fails as a whole.  The
        # join keys include the contract, so a root with many of them is spread out.
        failing = rows.where(F.col("rank1_breach") == 1).groupBy("tax_root", *runs).agg(
            F.min(F.struct(*sort_key(rows, GATE_CANDIDATE_ORDER), *[F.col(c) for c in cols])).alias("_f")
        ).select(*[F.col("_f")[c].alias(f"_f_{c}") for c in cols])
        same = [rows[c].eqNullSafe(failing[f"_f_{c}"]) for c in cols]
        rows = rows.join(failing, same, "left_anti")
    else:
        rows = rows.withColumn("suppressed", F.lit(False))
        ok = F.lit(True)
    # The pairs of a root's first candidate add the breach of the root's first-ranked cap rows.
    rows = rows.withColumn("_breach_as_first", F.greatest(
        "rank1_breach", F.when(F.col("_survives"), F.col("_breach_as_survivor"))))
    survivor_ok = F.col("_survives") & ok
    first_ok = has_caps
    if cfg.require_contact:
        first_ok = first_ok & F.col("_contactable")
    if cfg.try_next_contract:
        survivor_ok = survivor_ok & (F.col("_breach_as_survivor") == 0)
        first_ok = first_ok & ok & (F.col("_breach_as_first") == 0)
    gate_struct = F.struct(
        *sort_key(rows, GATE_CANDIDATE_ORDER),
        *[F.col(c) for c in cols],
        F.when(first_ok, _top_struct(rows, cols, "_breach_as_first")).alias("_as_first"),
    )
    per_root = rows.groupBy("tax_root", *runs).agg(
        F.min(gate_struct).alias("_first"),
        F.min(F.when(survivor_ok, _top_struct(rows, cols, "_breach_as_survivor"))).alias("_best"),
    )
    first_type = per_root.schema["_first"].dataType["_as_first"].dataType
    choice = F.least(F.col("_first._as_first"), F.col("_best").cast(first_type))
    return per_root.select("tax_root", *runs, choice.alias("_choice"))


def customer_choices(t: CampaignTables, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """``choose_contracts`` for every customer with candidates."""
    return choose_contracts(gate_candidates(t, cfg), t.notary_ledger, cfg)


def select_candidates(rows: DataFrame, ledger: DataFrame, cfg: CampaignConfig = DEFAULT, runs: tuple[str, ...] = ()) -> DataFrame:
    """One contract per customer and run of ``gate_candidates`` that is notified, within both caps and
    not yet sent to a notary."""
    choices = choose_contracts(rows, ledger, cfg, runs).where(F.col("_choice").isNotNull())
    columns = [c for c in choices.schema["_choice"].dataType.names if not c.startswith("_")]  # without sort terms
    chosen = choices.select(*[F.col("_choice")[c].alias(c) for c in columns])
    if cfg.try_next_contract:
        return chosen
    return drop_sent(chosen.where(passes_tests()), ledger)


def select_customers(t: CampaignTables, cfg: CampaignConfig = DEFAULT, qualifying: DataFrame | None = None,
                     runs: tuple[str, ...] = ()) -> DataFrame:
    """``select_candidates`` from the inputs; ``qualifying`` and ``runs`` as in ``gate_candidates``."""
    return select_candidates(gate_candidates(t, cfg, qualifying, runs), t.notary_ledger, cfg, runs)


def delivery_layout(selected: DataFrame, cfg: CampaignConfig = DEFAULT, extra: tuple[str, ...] = ()) -> DataFrame:
    """The vendor's 18-column layout, with the completed tax id and the cohort flag, then ``extra``
    columns of ``selected``."""
    tax_id = complete_tax_id(F.col("tax_root"))
    bucket = hash_bucket(F.col("tax_root"), cfg.salt, cfg.buckets)
    return selected.select(
        F.lit(C.LAYOUT_RELATIONSHIP).alias("RELACIONAMENTO"),
        F.col("name").alias("RAZAO_SOCIAL"),
        F.col("last_overdue_date").alias("DTA_ATU"),
        tax_id.alias("NUM_CPF"),
        F.lit(C.LAYOUT_LEGAL_REPRESENTATIVE).alias("REPRESENTANTE_LEGAL"),
        F.lit(C.LAYOUT_GUARANTOR).alias("AVALISTA"),
        F.col("name").alias("NOME_COMPLETO"),
        tax_id.alias("CGCCPF"),
        F.col("email").alias("EMAIL_CLIENTE"),
        F.col("phone").alias("TELEFONE_COMPLET"),
        tax_id.alias("NUM_CNPJ_RAIZ"),
        F.col("account_no").alias("DOCUMENTO_DE_ORIGEM"),
        F.col("current_balance").cast("decimal(20,2)").alias("VALOR_DIVIDA"),
        F.lit(C.LAYOUT_NOTICE_BAND).alias("NOTIFICA"),
        F.col("last_overdue_date").alias("DATA_VALOR"),
        treatment_flag(bucket, cfg.treatment_low, cfg.treatment_high).alias("JA_RECEBEU"),
        bucket.alias("HDG_APROX_AVAP"),
        F.lit(C.LAYOUT_GROUP).alias("grupo_APROX_AVAP"),
        *extra,
    )


def build_audience(t: CampaignTables, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The whole campaign as one lazy plan."""
    return delivery_layout(select_customers(t, cfg), cfg)


def load_tables(spark: SparkSession, base_dir: str, ledger_dir: str | None = None,
                own_run: str | None = None) -> CampaignTables:
    """The inputs; ``ledger_dir`` adds the recorded notices of all runs but ``own_run``."""
    t = CampaignTables.load(spark, base_dir)
    if ledger_dir:
        t = t.replace(notary_ledger=read_ledger(spark, base_dir, ledger_dir, exclude_run=own_run))
    return t


def notice_audience(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                    out_dir: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """Build the audience and write it with treatment and control rows in separate
    folders (``JA_RECEBEU=1`` and ``JA_RECEBEU=0``), replacing any earlier output.

    ``ledger_dir`` adds the documents recorded by earlier deliveries to the ledger.
    Returns the written rows.
    """
    path = output_dir(spark, "notice_audience", out_dir, base_dir)
    write_replacing(build_audience(load_tables(spark, base_dir, ledger_dir), cfg), path, ["JA_RECEBEU"])
    return read_back(spark, path, LAYOUT_SCHEMA)


def notice_audience_contact_required(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Variant in which every selected customer must have a phone or an e-mail."""
    return build_audience(CampaignTables.load(spark, base_dir), cfg.with_(require_contact=True))


def notice_audience_next_contract(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Variant that tests every contract first and keeps each customer's largest
    passing contract, instead of dropping customers whose largest contract fails."""
    return build_audience(CampaignTables.load(spark, base_dir), cfg.with_(try_next_contract=True))


def _cohort_file(spark, base_dir, cfg, out_dir, ledger_dir, name, flag) -> DataFrame:
    run = str(cfg.positions_snapshot)
    audience = build_audience(load_tables(spark, base_dir, ledger_dir, own_run=run), cfg)
    path = output_dir(spark, name, out_dir, base_dir)
    write_replacing(audience.where(F.col("JA_RECEBEU") == F.lit(flag)), path)
    return read_back(spark, path, LAYOUT_SCHEMA)


def notice_delivery_file(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                         out_dir: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """Write the treatment cohort as the delivery file for the notary vendor.

    ``ledger_dir`` keeps out what other runs have delivered; a run repeated after it was
    recorded writes its own rows again.
    """
    return _cohort_file(spark, base_dir, cfg, out_dir, ledger_dir, "notice_delivery_file", 1)


def control_group_file(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                       out_dir: str | None = None, ledger_dir: str | None = None) -> DataFrame:
    """Store the control cohort apart, for later measurement of the notice's effect."""
    return _cohort_file(spark, base_dir, cfg, out_dir, ledger_dir, "control_group_file", 0)


def ledger_record_sent(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                       out_dir: str | None = None) -> DataFrame:
    """Deliver, then record the delivered contracts in the ledger (``<out>/ledger``, one
    partition per run) so later runs never notify them again; safe to rerun.  The
    delivery leaves out what any other recorded run has sent.  Returns the documents
    this run has added."""
    root = output_dir(spark, "ledger_record_sent", out_dir, base_dir)
    delivered = notice_delivery_file(spark, base_dir, cfg, out_dir=f"{root}/delivery", ledger_dir=f"{root}/ledger")
    return record_sent(spark, base_dir, delivered, f"{root}/ledger", str(cfg.positions_snapshot))


def cohort_balance(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Size, debt and reachability of the treatment and control cohorts."""
    audience = build_audience(CampaignTables.load(spark, base_dir), cfg)
    return audience.groupBy("JA_RECEBEU").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("VALOR_DIVIDA").cast("decimal(30,2)").alias("debt"),
        F.count("EMAIL_CLIENTE").alias("with_email"),
        F.count("TELEFONE_COMPLET").alias("with_phone"),
    )


def audience_funnel(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Customers left after each stage of the campaign."""
    t = CampaignTables.load(spark, base_dir)
    audience = build_audience(t, cfg)

    def stage(no: int, name: str, df: DataFrame, column: str) -> DataFrame:
        return df.select(F.countDistinct(column).alias("customers")).select(
            F.lit(no).alias("stage_no"), F.lit(name).alias("stage"), "customers"
        )

    population = overdue_population_rows(t.positions, cfg)
    return (
        stage(1, "population", population, "tax_root")
        .unionByName(stage(2, "eligible", qualifying_positions(t.positions, cfg), "tax_root"))
        .unionByName(stage(3, "contracted", eligible_contract_rows(t, cfg), "tax_root"))
        .unionByName(
            audience.agg(F.count(F.lit(1)).alias("a"), F.count_if(F.col("JA_RECEBEU") == 1).alias("t"))
            .selectExpr("stack(2, 4, 'audience', a, 5, 'treatment', t) AS (stage_no, stage, customers)")
        )
    )


def _candidates_sql(email_join: str) -> str:
    return f"""
{ELIGIBLE_CONTRACTS_CTE},
phone AS (SELECT client_key, phone FROM (
    SELECT *, row_number() OVER (PARTITION BY client_key ORDER BY CAST(ref_date AS BIGINT) ASC NULLS LAST,
           CAST(score AS DOUBLE) DESC NULLS LAST, phone ASC) AS rn
    FROM phones WHERE phone IS NOT NULL) WHERE rn = 1),
mail AS ({email_join}),
fa AS (SELECT tax_root, notice_contract, min(name) AS name_a FROM notice_actions
       WHERE acted = 1 AND month >= 202501 GROUP BY 1, 2),
fb AS (SELECT CAST(notice_contract AS BIGINT) AS notice_contract, min(name) AS name_b FROM (
           SELECT DISTINCT * FROM notice_feed WHERE product_code IS NOT NULL AND product_code <> 'product_code'
           AND month IS NOT NULL AND month <> 202512)
       WHERE regexp_full_match(notice_contract, '-?[0-9]+') GROUP BY 1),
account_caps AS (SELECT account_no, max(b) AS contract_breach FROM (
           SELECT account_no, CAST(arg_max(b, (load_date, b)) AS INTEGER) AS b FROM (
               SELECT *, CASE WHEN cap_status IS NOT NULL AND cap_status <> 'within contract cap' THEN 1 ELSE 0 END AS b
               FROM contract_caps WHERE load_date IS NOT NULL) GROUP BY client_id, account_no
           UNION ALL
           SELECT account_no, CASE WHEN cap_status IS NOT NULL AND cap_status <> 'within contract cap' THEN 1 ELSE 0 END
           FROM contract_caps WHERE load_date IS NULL) GROUP BY 1),
cand AS (
    SELECT e.*, m.email, p.phone,
           CASE WHEN fa.notice_contract IS NULL AND fb.notice_contract IS NULL THEN 0 ELSE 1 END AS notified,
           fa.name_a, fb.name_b, coalesce(fa.name_a, fb.name_b) AS name,
           coalesce(account_caps.contract_breach, 0) AS contract_breach
    FROM eligible e
    LEFT JOIN mail m ON e.client_key = m.client_key
    LEFT JOIN phone p ON e.client_key = p.client_key
    LEFT JOIN fa ON e.tax_root = fa.tax_root AND e.notice_contract = fa.notice_contract
    LEFT JOIN fb ON e.notice_contract = fb.notice_contract
    LEFT JOIN account_caps ON e.account_no = account_caps.account_no
),
caps AS (
    SELECT client_id, tax_id, load_date, CAST(substring(tax_id, 1, 9) AS BIGINT) AS root,
           CASE WHEN cap_status IS NOT NULL AND cap_status <> 'within customer cap' THEN 1 ELSE 0 END AS breach
    FROM customer_caps
),
pairs AS (
    SELECT cand.*, c.load_date AS cap_load_date, c.breach AS customer_breach,
           row_number() OVER (PARTITION BY c.client_id, c.tax_id ORDER BY c.load_date DESC NULLS LAST,
               cand.book_balance DESC NULLS LAST, cand.account_no ASC NULLS LAST, c.breach DESC,
               cand.email ASC NULLS LAST, cand.current_balance DESC NULLS LAST,
               cand.last_overdue_date DESC NULLS LAST, cand.phone ASC NULLS LAST,
               cand.client_key ASC NULLS LAST, cand.notice_contract ASC NULLS LAST) AS gate_rn
    FROM cand JOIN caps c ON c.root = cand.tax_root
),
survivors AS (
    SELECT * EXCLUDE (cap_load_date, gate_rn) FROM pairs
    WHERE gate_rn = 1 {{rank1_contact}} OR (cap_load_date IS NULL AND (phone IS NOT NULL OR email IS NOT NULL))
    UNION ALL
    SELECT *, 0 AS customer_breach FROM cand
    WHERE (phone IS NOT NULL OR email IS NOT NULL)
      AND (tax_root IS NULL OR tax_root NOT IN (SELECT root FROM caps WHERE root IS NOT NULL))
)"""


TOP_ORDER_SQL = """book_balance DESC NULLS LAST, account_no ASC NULLS LAST, contract_breach DESC,
               customer_breach DESC, email ASC NULLS LAST, name_a ASC NULLS LAST, name_b ASC NULLS LAST,
               current_balance DESC NULLS LAST, last_overdue_date DESC NULLS LAST, phone ASC NULLS LAST,
               client_key ASC NULLS LAST, notice_contract ASC NULLS LAST"""

_TESTS_SQL = """notified = 1 AND contract_breach = 0 AND customer_breach = 0
      AND CAST(account_no AS VARCHAR) NOT IN (SELECT document FROM notary_ledger WHERE document IS NOT NULL)"""

_LAYOUT_SQL = f"""
SELECT '1-SOCIO MAJORITARIO' AS RELACIONAMENTO, name AS RAZAO_SOCIAL, last_overdue_date AS DTA_ATU,
       {tax_id_sql('tax_root')} AS NUM_CPF, 'S' AS REPRESENTANTE_LEGAL, 'S' AS AVALISTA, name AS NOME_COMPLETO,
       {tax_id_sql('tax_root')} AS CGCCPF, email AS EMAIL_CLIENTE, phone AS TELEFONE_COMPLET,
       {tax_id_sql('tax_root')} AS NUM_CNPJ_RAIZ, account_no AS DOCUMENTO_DE_ORIGEM,
       CAST(current_balance AS DECIMAL(20,2)) AS VALOR_DIVIDA, '31 - 40' AS NOTIFICA,
       last_overdue_date AS DATA_VALOR, {treated_sql(bucket_sql('tax_root'))} AS JA_RECEBEU,
       {bucket_sql('tax_root')} AS HDG_APROX_AVAP, 2 AS grupo_APROX_AVAP
FROM chosen
"""

_SINGLE_EMAIL_SQL = """SELECT client_key, min(email) AS email FROM (
    SELECT e.client_key, e.email FROM emails e
    JOIN (SELECT client_key, min(preference) AS p FROM emails GROUP BY 1) m
      ON e.client_key = m.client_key AND e.preference = m.p) GROUP BY 1"""


def _audience_sql(rank1_contact: str = "", test_first: bool = False) -> str:
    body = _candidates_sql(_SINGLE_EMAIL_SQL).replace("{rank1_contact}", rank1_contact)
    if test_first:
        chosen = f"""tested AS (
    SELECT * EXCLUDE (customer_breach), max(customer_breach) OVER (PARTITION BY tax_root, account_no, client_key,
           notice_contract, book_balance, current_balance, last_overdue_date, email, phone) AS customer_breach
    FROM survivors),
chosen AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tax_root ORDER BY {TOP_ORDER_SQL}) AS rn
    FROM tested WHERE tax_root IS NOT NULL AND {_TESTS_SQL}) WHERE rn = 1)"""
    else:
        chosen = f"""chosen AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY tax_root ORDER BY {TOP_ORDER_SQL}) AS rn
    FROM survivors WHERE tax_root IS NOT NULL) WHERE rn = 1 AND {_TESTS_SQL})"""
    return f"WITH {body},\n{chosen}\n{_LAYOUT_SQL}"


NOTICE_AUDIENCE_CANDIDATES_SQL = _candidates_sql(_SINGLE_EMAIL_SQL).replace("{rank1_contact}", "")
NOTICE_AUDIENCE_SQL = _audience_sql()
NOTICE_AUDIENCE_CONTACT_REQUIRED_SQL = _audience_sql(
    rank1_contact="AND (phone IS NOT NULL OR email IS NOT NULL)"
)
NOTICE_AUDIENCE_NEXT_CONTRACT_SQL = _audience_sql(test_first=True)
NOTICE_DELIVERY_FILE_SQL = f"SELECT * FROM ({NOTICE_AUDIENCE_SQL}) WHERE JA_RECEBEU = 1"
CONTROL_GROUP_FILE_SQL = f"SELECT * FROM ({NOTICE_AUDIENCE_SQL}) WHERE JA_RECEBEU = 0"
COHORT_BALANCE_SQL = f"""
SELECT JA_RECEBEU, count(*) AS customers, CAST(sum(VALOR_DIVIDA) AS DECIMAL(30,2)) AS debt,
       count(EMAIL_CLIENTE) AS with_email, count(TELEFONE_COMPLET) AS with_phone
FROM ({NOTICE_AUDIENCE_SQL}) GROUP BY 1
"""


def build_audience_from_dir(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The campaign audience as a lazy DataFrame over the tables in ``base_dir``."""
    return build_audience(CampaignTables.load(spark, base_dir), cfg)


AUDIENCE_FUNNEL_SQL = f"""
SELECT 1 AS stage_no, 'population' AS stage, count(DISTINCT tax_root) AS customers
FROM positions WHERE snapshot = 20260109 AND {POPULATION_WHERE}
UNION ALL
SELECT 2, 'eligible', count(DISTINCT tax_root) FROM positions
WHERE snapshot = 20260109 AND {POPULATION_WHERE} AND {eligibility_sql()} AND product IN ('CARTAO', 'COMPOSICAO')
UNION ALL
SELECT 3, 'contracted', count(DISTINCT tax_root) FROM (WITH {ELIGIBLE_CONTRACTS_CTE} SELECT * FROM eligible)
UNION ALL
SELECT 4, 'audience', count(*) FROM ({NOTICE_AUDIENCE_SQL})
UNION ALL
SELECT 5, 'treatment', count(*) FROM ({NOTICE_AUDIENCE_SQL}) WHERE JA_RECEBEU = 1
"""

LEDGER_RECORD_SENT_SQL = f"""
SELECT DISTINCT CAST(DOCUMENTO_DE_ORIGEM AS VARCHAR) AS document FROM ({NOTICE_DELIVERY_FILE_SQL})
WHERE CAST(DOCUMENTO_DE_ORIGEM AS VARCHAR) NOT IN (SELECT document FROM notary_ledger WHERE document IS NOT NULL)
"""
