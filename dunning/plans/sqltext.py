"""SQL fragments shared by the DuckDB statements that check the Spark jobs."""

from __future__ import annotations

from dunning.config import DEFAULT_THRESHOLDS, CampaignConfig


def check_digits_sql(padded: str) -> str:
    """SQL that appends both mod-11 check digits to a nine-character text expression."""
    digits = [f"CAST(substring({padded}, {i}, 1) AS INTEGER)" for i in range(1, 10)]
    s1 = " + ".join(f"{d} * {w}" for d, w in zip(digits, range(10, 1, -1)))
    d1 = f"(CASE WHEN 11 - ({s1}) % 11 >= 10 THEN 0 ELSE 11 - ({s1}) % 11 END)"
    s2 = " + ".join(f"{d} * {w}" for d, w in zip(digits + [d1], range(11, 1, -1)))
    d2 = f"(CASE WHEN 11 - ({s2}) % 11 >= 10 THEN 0 ELSE 11 - ({s2}) % 11 END)"
    return f"({padded} || CAST({d1} AS VARCHAR) || CAST({d2} AS VARCHAR))"


def tax_id_sql(root: str) -> str:
    return check_digits_sql(f"lpad(CAST({root} AS VARCHAR), 9, '0')")


def bucket_sql(root: str, salt: str = CampaignConfig.salt, buckets: int = 10000) -> str:
    return (
        f"CAST(CAST(('0x' || right(md5(CAST({root} AS VARCHAR) || '{salt}'), 8)) AS BIGINT) "
        f"% {buckets} AS DOUBLE)"
    )


def treated_sql(bucket: str) -> str:
    return f"(CASE WHEN {bucket} BETWEEN 1 AND 2000 THEN 1 ELSE 0 END)"


def _quote(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def eligibility_sql(franchise="franchise", sub_channel="sub_channel", balance="book_balance") -> str:
    named: dict[str, list[str]] = {}
    for rule in DEFAULT_THRESHOLDS:
        if rule.sub_channels is not None:
            named.setdefault(rule.franchise, []).extend(rule.sub_channels)
    branches = []
    for rule in DEFAULT_THRESHOLDS:
        if rule.sub_channels is not None:
            seg = f"{sub_channel} IN ({_quote(rule.sub_channels)})"
        else:
            seg = f"{sub_channel} IS NOT NULL"
            if rule.franchise in named:
                seg += f" AND {sub_channel} NOT IN ({_quote(named[rule.franchise])})"
        branches.append(f"({franchise} = '{rule.franchise}' AND {seg} AND {balance} >= {rule.minimum})")
    return "COALESCE(" + " OR ".join(branches) + ", false)"


POPULATION_WHERE = (
    "person_type = 'F' AND managing_area IN ('BANCO PF', 'CARTAO') "
    "AND days_overdue BETWEEN 90 AND 364 "
    "AND (block_code IS NULL OR block_code NOT IN ('H', 'T', 'C', 'Y'))"
)

# Positions that qualify for the campaign before the contract pairing.
QUALIFYING_CTE = f"""qualifying AS (
    SELECT DISTINCT * FROM positions
    WHERE snapshot = 20260109 AND {POPULATION_WHERE}
      AND {eligibility_sql()} AND product IN ('CARTAO', 'COMPOSICAO')
)"""

# Active collection contracts of the run's contract snapshot, typed.
ACTIVE_CTE = """active AS (
    SELECT DISTINCT c.contract_no,
           CAST(c.contract_no AS BIGINT) // 10000 AS account_no,
           CAST(c.product_code AS BIGINT) AS product_code,
           c.client_key,
           CAST(round(c.current_balance, 2) AS DECIMAL(20,2)) AS current_balance,
           c.last_overdue_date,
           CASE CAST(c.holder_type AS BIGINT) WHEN 1 THEN 'Correntista' WHEN 2 THEN 'Nao Correntista'
                WHEN 3 THEN 'Ex Correntista' ELSE 'Não Correntista' END AS holder_label
    FROM collection_contracts c
    WHERE c.snapshot = '20260115' AND c.in_litigation = 'N' AND c.closure_code = '00'
      AND c.client_key IN (SELECT client_key FROM debtors WHERE snapshot = '20260115')
)"""

# Candidate contracts: qualifying positions paired with active contracts.
ELIGIBLE_CTE = """eligible AS (
    SELECT DISTINCT q.account_no, q.tax_root,
           CASE q.product WHEN 'CARTAO' THEN 'CARTAO' ELSE 'RENEG' END AS product_group,
           CASE WHEN q.product = 'CARTAO' THEN q.account_no * 10000 ELSE q.account_no END AS notice_contract,
           CAST(round(q.book_balance, 2) AS DECIMAL(20,2)) AS book_balance,
           a.current_balance, a.client_key, a.last_overdue_date, a.holder_label
    FROM qualifying q JOIN active a ON q.product_code = a.product_code AND q.account_no = a.account_no
)"""

ELIGIBLE_CONTRACTS_CTE = ",\n".join([QUALIFYING_CTE, ACTIVE_CTE, ELIGIBLE_CTE])
