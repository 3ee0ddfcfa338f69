"""Find the account behind a notice whose contract number can't be read.

A rule proposes an account if it is the only one that shares certain details with the notice, such as
the taxpayer root and the product.  How far to trust a rule is learned from notices with a
readable number: for every way in which rules agree on an account or contradict it, the share of
cases in which it was the right one.

No pairs of notices and accounts are built.  Accounts are first grouped by the details of a
rule, and groups of more than one account propose nothing, so a holder of very many accounts
costs one row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dunning.functions.rules import account_from_contract
from dunning.functions.text import parse_plain_integer
from dunning.operators.filters import drop_header_rows
from dunning.plans.notices import notice_keys
from dunning.sources.sinks import cut_lineage
from dunning.sources.tables import read_table

#: Details that a notice must share with one account only.
RULES = (("root", "product"), ("name", "product"), ("root",), ("name",))
#: Share of right accounts that all trusted combinations of rules must reach together, and each alone.
TOGETHER, ALONE = 0.98, 0.8
#: Cases that a combination must have been seen in.
LEAST_CASES = 20


def plain_name(name: Column) -> Column:
    """A name without differences in case and blanks."""
    return F.upper(F.trim(F.regexp_replace(name, r"\s+", " ")))


def account_details(positions: DataFrame, contracts: DataFrame, debtors: DataFrame, notice_actions: DataFrame) -> DataFrame:
    """Accounts by ``root``, ``product`` and ``name``: the smallest and the largest, ``first`` and ``last``.

    Names come from the client master and from typed notices.  A name found for one account counts for
    all accounts of its root.  Accounts without a root keep neither.
    """
    held = positions.select("account_no", F.col("product_code").alias("product"), F.col("tax_root").alias("root")).where("root is not null")
    groups = held.groupBy("root", "product").agg(F.min("account_no").alias("first"), F.max("account_no").alias("last"))
    clients = contracts.select(account_from_contract().alias("account_no"), "client_key").distinct().join(
        debtors.select("client_key", plain_name(F.col("full_name")).alias("name")).distinct(), "client_key").select("account_no", "name")
    named = clients.join(held.select("account_no", "root").distinct(), "account_no").select("root", "name").unionByName(
        notice_actions.select(F.col("tax_root").alias("root"), plain_name(F.col("name")).alias("name")))
    return groups.join(named.where("name is not null").distinct(), "root", "left")


def _proposals(notices: DataFrame, details: DataFrame) -> DataFrame:
    """``notices`` with ``p0``, ``p1``, ...: the account that each rule proposes, or NULL."""
    for i, rule in enumerate(RULES):
        known = reduce(Column.__and__, [F.col(c).isNotNull() for c in rule])
        # Written out, the groups are an ordinary table, whose join partitions Spark can split.
        only = cut_lineage(details.where(known).groupBy(*rule).agg(
            F.min("first").alias(f"p{i}"), F.max("last").alias("_last")).where(F.col(f"p{i}") == F.col("_last")).drop("_last"))
        notices = notices.join(only, list(rule), "left")
    return notices


def link_notices(notice_feed: DataFrame, details: DataFrame, keys: DataFrame, held_out_month: int = 202601) -> DataFrame:
    """Distinct notices that are unreadable or of ``held_out_month``, with the account they most likely concern.

    ``keys`` says under which number each account's notices are filed.  The numbers of held-out notices
    are never used.  ``account_no`` is NULL where no account is likely enough.
    """
    feed = drop_header_rows(notice_feed, "product_code").distinct()
    number = parse_plain_integer(F.col("notice_contract"))
    rows = feed.select(
        F.struct(*feed.columns).alias("notice"), F.coalesce(F.col("month") == held_out_month, F.lit(False)).alias("held_out"), number.alias("number"),
        parse_plain_integer(F.substring("tax_id", 1, 9)).alias("root"), plain_name(F.col("name")).alias("name"),
        parse_plain_integer(F.col("product_code")).alias("product"))
    proposals = F.array(*[f"p{i}" for i in range(len(RULES))])
    stance = F.transform(proposals, lambda p: F.when(p.isNull(), "-").when(p == F.col("account_no"), "1").otherwise("0"))
    cases = _proposals(rows, details).withColumn(
        "account_no", F.explode_outer(F.array_distinct(F.filter(proposals, lambda p: p.isNotNull())))).withColumn("stance", F.array_join(stance, ""))
    cases = cut_lineage(cases.select("notice", "held_out", "number", "account_no", "stance"))
    readable = cases.where("not held_out and number is not null and account_no is not null")
    filed = keys.select(F.col("account_no").alias("_account"), F.col("notice_contract").alias("_number"))
    right = readable.join(keys.select(F.col("notice_contract").alias("number")).distinct(), "number", "left_semi").join(
        filed, (F.col("account_no") == F.col("_account")) & (F.col("number") == F.col("_number")), "left")
    learned = right.groupBy("stance").agg(F.avg(F.col("_account").isNotNull().cast("double")).alias("share"), F.count(F.lit(1)).alias("n"))
    surest = Window.orderBy(F.desc("share"), "stance")  # over one row per combination of rules
    together = F.sum(F.col("share") * F.col("n")).over(surest) / F.sum("n").over(surest)
    trust = learned.where((F.col("n") >= LEAST_CASES) & (F.col("share") >= ALONE)).withColumn("_together", together).where(
        F.col("_together") >= TOGETHER).select("stance", "share")
    best = F.max(F.when(F.col("share").isNotNull(), F.struct("share", (-F.col("account_no")).alias("account"))))
    return cases.where("held_out or number is null").join(F.broadcast(trust), "stance", "left").groupBy("notice", "held_out").agg(
        best.alias("best")).select("notice.*", "held_out", (-F.col("best.account")).alias("account_no"))


def notice_account_linkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts behind the text feed's notices that the campaign can't match by number."""
    feed, positions, contracts, debtors, actions = (read_table(spark, base_dir, name) for name in (
        "notice_feed", "positions", "collection_contracts", "debtors", "notice_actions"))
    return link_notices(feed, account_details(positions, contracts, debtors, actions), notice_keys(positions))
