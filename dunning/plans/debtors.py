"""Which accounts belong to one debtor, whatever id a source system knows them by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.config import CampaignConfig
from dunning.functions.rules import account_from_contract
from dunning.operators.components import connected_components
from dunning.operators.joins import frequent_keys, spread_left_join
from dunning.sources.sinks import cut_lineage
from dunning.sources.tables import CampaignTables

DEFAULT = CampaignConfig()
ACCOUNT, ROOT, CLIENT, CAP_CLIENT = range(4)


def _node(kind: int, value: Column) -> Column:
    """An account or id as a point of the graph; accounts sort first, by number.  NULL if
    the value is."""
    number = value if kind == ACCOUNT else F.lit(0).cast("long")
    text = F.lit("") if kind == ACCOUNT else value.cast("string")
    return F.when(value.isNotNull(), F.struct(F.lit(kind).alias("kind"), number.alias("number"), text.alias("text")))


def _root_text(root: Column) -> Column:
    """Nine digits; a root written with its check digits loses them."""
    return F.lpad(root.cast("string"), 9, "0")


def group_accounts(t: CampaignTables, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """One row per account of any table: ``debtor_id``, the smallest account that a chain of
    shared taxpayer roots, client keys or cap client ids leads to, and the group's size.

    An account without ids is a group of its own.
    """
    account = F.col("account_no")
    contracts = t.collection_contracts.select(account_from_contract().alias("account_no"), "client_key")
    links = (
        t.positions.select(_node(ACCOUNT, account).alias("a"), _node(ROOT, _root_text(F.col("tax_root"))).alias("b"))
        .union(contracts.select(_node(ACCOUNT, account), _node(CLIENT, F.col("client_key"))))
        .union(t.contract_caps.select(_node(ACCOUNT, account), _node(CAP_CLIENT, F.col("client_id"))))
        .union(t.customer_caps.select(
            _node(CAP_CLIENT, F.col("client_id")),
            _node(ROOT, _root_text(F.substring("tax_id", 1, 9).try_cast("long"))))))
    found = connected_components(links).where(F.col("node.kind") == ACCOUNT).select(
        F.col("node.number").alias("linked"), F.col("component.number").alias("smallest"))
    accounts = (
        t.positions.select("account_no").union(contracts.select("account_no")).union(t.contract_caps.select("account_no"))
        .where(account.isNotNull()).distinct())
    grouped = cut_lineage(accounts.join(found, account == F.col("linked"), "left").select(
        "account_no", F.coalesce("smallest", "account_no").alias("debtor_id")))
    sizes = grouped.groupBy("debtor_id").agg(F.count(F.lit(1)).alias("accounts"))
    frequent = frequent_keys(grouped, "debtor_id", cfg.rows_per_task)
    return spread_left_join(grouped, sizes, "debtor_id", frequent, ["account_no"]).select("account_no", "debtor_id", "accounts")


def debtor_groups(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    return group_accounts(CampaignTables.load(spark, base_dir), cfg)
