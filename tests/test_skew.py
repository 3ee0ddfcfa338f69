"""A customer holding a third of all contracts, mixed with messy rows, checked against
the brute-force SQL statements.  All rows are generated for the test."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from dunning.config import CampaignConfig
from dunning.operators.joins import frequent_keys, spread_left_join
from dunning.plans import as_written, audience, caps, contacts, contracts, positions
from dunning.sources.schemas import SCHEMAS
from tests.builders import contract, debtor, notice_a, position
from tests.compare import assert_same, spark_rows

HOT_ROOT = 999000111


def generated_rows(seed: int = 7) -> dict[str, list]:
    rnd = random.Random(seed)
    rows: dict[str, list] = {name: [] for name in SCHEMAS}
    account = 1000
    for customer in range(120):
        root = HOT_ROOT if customer < 60 else 100000 + customer
        key = "CL-HOT" if root == HOT_ROOT else f"CL{customer}"
        account += 1
        balance = rnd.choice([50000, 60000, 60000, 75000.5, 120000])
        product = rnd.choice(["CARTAO", "CARTAO", "COMPOSICAO"])
        rows["positions"].append(position(account, root, balance, product=product))
        if rnd.random() < 0.2:
            rows["positions"].append(position(account, root, balance + 1, product=product))
        rows["collection_contracts"].append(contract(account, key, current_balance=rnd.randint(1, 9000)))
        notice = account * 10000 if product == "CARTAO" else account
        if rnd.random() < 0.8:
            rows["notice_actions"].append(notice_a(notice, root, name=rnd.choice(["ANA", "BIA", None])))
        if rnd.random() < 0.3:
            rows["notice_feed"].append(("101", str(notice), "FEED NAME", "1", rnd.choice([202511, 202512, 202601])))
        if rnd.random() < 0.25:
            rows["contract_caps"].append(
                (rnd.randint(1, 3), account, rnd.choice(["within contract cap", "breach", None, ""]),
                 rnd.choice([dt.date(2025, 5, 1), dt.date(2025, 6, 1), None])))
        if rnd.random() < 0.05:
            rows["notary_ledger"].append((account, str(account), "office", "SENT", dt.datetime(2025, 1, 1)))
        if customer % 7 == 0 or root != HOT_ROOT:
            rows["debtors"].append(debtor(key))
        if rnd.random() < 0.5:
            rows["phones"].append((key, f"tel-{customer}", str(rnd.randint(0, 10)), rnd.choice(["20240101", "20230101"])))
        if rnd.random() < 0.5:
            rows["emails"].append((key, rnd.choice([1, 1, 2, None]), f"u{customer}@example.test"))
    for root in [HOT_ROOT] + [100000 + c for c in range(60, 120, 4)]:
        for client in range(rnd.randint(1, 3)):
            rows["customer_caps"].append(
                (client, f"{root:09d}00", rnd.choice(["within customer cap", "breach", None, "WITHIN CUSTOMER CAP"]),
                 rnd.choice([dt.date(2025, 3, 1), dt.date(2025, 4, 1), None])))
    return rows


@pytest.fixture(scope="module")
def generated(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    con = duckdb.connect()
    for name, data in generated_rows().items():
        spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.parquet(f"{base}/{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet/*.parquet')")
    return base, con


CASES = [
    (audience.build_audience_from_dir, audience.NOTICE_AUDIENCE_SQL),
    (audience.notice_audience_next_contract, audience.NOTICE_AUDIENCE_NEXT_CONTRACT_SQL),
    (audience.notice_audience_contact_required, audience.NOTICE_AUDIENCE_CONTACT_REQUIRED_SQL),
    (caps.customer_cap_gate, caps.CUSTOMER_CAP_GATE_SQL),
    (contracts.top_contract_per_customer, contracts.TOP_CONTRACT_PER_CUSTOMER_SQL),
    (positions.minimum_audience, positions.MINIMUM_AUDIENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_hot_customer_matches_sql(spark, generated, job, sql):
    base, con = generated
    assert_same(job(spark, base), con, sql)


SPREAD = [audience.build_audience_from_dir, caps.customer_cap_gate, contacts.contact_enrichment,
          as_written.notice_audience_as_written]


@pytest.mark.parametrize("job", SPREAD, ids=[j.__name__ for j in SPREAD])
def test_spreading_changes_no_result(spark, generated, job):
    base, _ = generated
    assert spark_rows(job(spark, base, CampaignConfig(rows_per_task=4))) == spark_rows(job(spark, base))


def test_rows_of_a_frequent_key_meet_in_no_single_task(spark):
    """Keys 0 to 9 and NULL; key 1 has 900 of 1,000 rows."""
    rows = spark.range(1000).select(F.col("id"), F.when(F.col("id") < 900, 1).when(F.col("id") < 950, None)
                                    .otherwise(F.col("id") % 10).cast("long").alias("key"))
    lookup = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key long, value string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = spread_left_join(rows, lookup, "key", frequent_keys(rows, "key", 20), ["id"])
        assert spark_rows(joined.select("key", "id", "value")) == spark_rows(rows.join(lookup, "key", "left"))
        for key in (F.col("key") == 1, F.col("key").isNull()):
            tasks = [r["count"] for r in joined.where(key).groupBy(F.spark_partition_id()).count().collect()]
            assert len(tasks) > 1 and max(tasks) < 0.6 * sum(tasks)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
