"""Small hand-built input tables for edge-case tests; every name, key, phone and
e-mail in them is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from dunning.sources.schemas import SCHEMAS
from dunning.sources.tables import CampaignTables

SNAP = 20260109
CSNAP = "20260115"
LOADED = dt.datetime(2026, 1, 10, 3, 0, 0)
DAY = dt.date(2025, 11, 1)


def position(account_no, tax_root, balance, product="CARTAO", product_code=101, franchise="EXTERNOS",
             sub_channel="PARTNER FUEL", days=120, block=None, person="F", area="CARTAO", snapshot=SNAP,
             loaded_at=LOADED):
    return (account_no, tax_root, product_code, product, person, area, franchise, sub_channel, block, days,
            Decimal(str(balance)) if balance is not None else None, snapshot, loaded_at)


def contract(account_no, client_key, current_balance=1000, product_code="101", suffix="0001", litigation="N",
             closure="00", holder="1", last_overdue=DAY, snapshot=CSNAP):
    return (f"{account_no}{suffix}", product_code, client_key, Decimal(str(current_balance)), litigation, closure,
            holder, last_overdue, "SP", "Cidade", snapshot)


def debtor(client_key, snapshot=CSNAP):
    return (client_key, snapshot, "Nome", None, LOADED)


def notice_a(notice_contract, tax_root, name="A NAME", month=202506, acted=1, product_code=101):
    return (notice_contract, product_code, name, tax_root, acted, month)


def tables(spark, **rows) -> CampaignTables:
    """Campaign tables built from the given rows; unspecified tables are empty."""
    frames = {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in SCHEMAS}
    return CampaignTables(**frames)


def one_customer(spark, **extra):
    """One notified, contactable customer with one card contract; extra rows override tables."""
    base = dict(
        positions=[position(7, 123, 60000)],
        collection_contracts=[contract(7, "CL1")],
        debtors=[debtor("CL1")],
        phones=[("CL1", "tel-1", "5.0", "20240101")],
        notice_actions=[notice_a(70000, 123)],
    )
    base.update(extra)
    return tables(spark, **base)
