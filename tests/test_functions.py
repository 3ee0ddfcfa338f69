"""Column expressions checked against plain Python and the stated examples."""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dunning.config import DEFAULT_THRESHOLDS
from dunning.functions import (
    breach_flag,
    complete_tax_id,
    eligibility,
    hash_bucket,
    holder_label,
    notice_contract_key,
    parse_plain_integer,
    tax_id_is_valid,
    treatment_flag,
)


def python_tax_id(root: int) -> str:
    padded = str(root).rjust(9, "0")[:9]
    digits = [int(c) for c in padded]
    first = 11 - sum(d * w for d, w in zip(digits, range(10, 1, -1))) % 11
    first = 0 if first >= 10 else first
    second = 11 - sum(d * w for d, w in zip(digits + [first], range(11, 1, -1))) % 11
    second = 0 if second >= 10 else second
    return f"{padded}{first}{second}"


def python_bucket(root: int, salt: str) -> float:
    digest = hashlib.md5(f"{root}{salt}".encode()).hexdigest()
    return float(int(digest[-8:], 16) % 10000)


def test_tax_id_examples(spark):
    roots = [1, 6, 18, 123456789, 12345678901]
    df = spark.createDataFrame([(r,) for r in roots], "root long").select(complete_tax_id(F.col("root")).alias("id"))
    assert [r.id for r in df.collect()] == ["00000000191", "00000000604", "00000001830", "12345678909", "12345678909"]


def test_tax_id_matches_python(spark):
    roots = list(range(0, 2000, 7)) + [999000111, 10000011, 98991995080]
    got = spark.createDataFrame([(r,) for r in roots], "root long").select(
        "root", complete_tax_id(F.col("root")).alias("id")
    ).collect()
    assert {r.root: r.id for r in got} == {r: python_tax_id(r) for r in roots}


def test_null_root_gives_null_id(spark):
    df = spark.createDataFrame([(None,)], "root long").select(complete_tax_id(F.col("root")).alias("id"))
    assert df.collect()[0].id is None


def test_tax_id_validation(spark):
    ids = ["12345678909", "12345678900", "1234567890", "123456789a9", "12345678909 "]
    df = spark.createDataFrame([(i,) for i in ids], "t string").select("t", tax_id_is_valid(F.col("t")).alias("v"))
    assert {r.t: r.v for r in df.collect()} == {
        "12345678909": True, "12345678900": False, "1234567890": False, "123456789a9": False, "12345678909 ": False,
    }


def test_bucket_examples_with_demo_salt(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (42,)], "root long").select(
        "root", hash_bucket(F.col("root"), "demo").alias("b")
    )
    assert {r.root: r.b for r in df.collect()} == {0: 1444.0, 1: 9632.0, 2: 6395.0, 42: 4257.0}


def test_bucket_matches_python(spark):
    roots = list(range(0, 5000, 13))
    df = spark.createDataFrame([(r,) for r in roots], "root long").select(
        "root", hash_bucket(F.col("root"), "Carta_Cartoraria_2025").alias("b")
    )
    assert {r.root: r.b for r in df.collect()} == {r: python_bucket(r, "Carta_Cartoraria_2025") for r in roots}


def test_treatment_range_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2000.0,), (2001.0,)], "b double").select(
        "b", treatment_flag(F.col("b")).alias("t")
    )
    assert {r.b: r.t for r in df.collect()} == {0.0: 0, 1.0: 1, 2000.0: 1, 2001.0: 0}


@pytest.mark.parametrize(
    "text,value",
    [("123", 123), ("-5", -5), ("007", 7), ("n/a", None), ("", None), (" 12", None), ("12 ", None),
     ("+3", None), ("1.5", None), ("99999999999999999999", None), ("12\n", None)],
)
def test_plain_integer(spark, text, value):
    df = spark.createDataFrame([(text,)], "t string").select(parse_plain_integer(F.col("t")).alias("v"))
    assert df.collect()[0].v == value


def test_eligibility_thresholds(spark):
    rows = [
        ("INTERNOS", "BRANCH", "50000"),
        ("INTERNOS", "BRANCH", "49999.9999"),
        ("INTERNOS", "MIDDLE DIGITAL", "99999"),
        ("INTERNOS", "PREMIUM", "500000"),
        ("INTERNOS", "LEGACY", "9000000"),
        ("EXTERNOS", "PARTNER AIR", "60000"),
        ("EXTERNOS", "PARTNER AIR ", "60000"),
        ("EXTERNOS", "PARTNER FUEL", "60000"),
        ("EXTERNOS", None, "60000"),
        ("FINANCEIRAS", "FINCO EAST", "50000"),
        ("internos", "BRANCH", "900000"),
        (None, "BRANCH", "900000"),
        ("EXTERNOS", "PARTNER FUEL", None),
    ]
    schema = "franchise string, sub_channel string, book_balance decimal(20,4)"
    df = spark.createDataFrame([(f, s, Decimal(b) if b else None) for f, s, b in rows], schema)
    got = [r.e for r in df.select(eligibility(DEFAULT_THRESHOLDS).alias("e")).collect()]
    assert got == [True, False, False, True, False, False, True, True, False, True, False, False, False]


def test_breach_flag_texts(spark):
    texts = [None, "within customer cap", "within contract cap", "", "WITHIN CUSTOMER CAP", "within customer cap "]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select(
        breach_flag(F.col("s"), "within customer cap").alias("b")
    )
    assert [r.b for r in df.collect()] == [0, 0, 1, 1, 1, 1]


def test_notice_key_and_holder_labels(spark):
    df = spark.createDataFrame([(7, "CARTAO", "1"), (7, "COMPOSICAO", "4"), (8, None, None)],
                               "account_no long, product string, holder_type string")
    got = df.select(notice_contract_key().alias("k"), holder_label().alias("h")).collect()
    assert [(r.k, r.h) for r in got] == [(70000, "Correntista"), (7, "Não Correntista"), (8, "Não Correntista")]


def test_negative_roots_have_no_tax_id(spark):
    rows = spark.createDataFrame([(-5,), (None,), (1,)], "root long").select(complete_tax_id(F.col("root")).alias("id"))
    assert [r.id for r in rows.collect()] == [None, None, "00000000191"]
