"""Business rules of the campaign as column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunning.config import HOLDER_LABEL_OTHER, HOLDER_LABELS, PRODUCT_GROUPS, Threshold


def eligibility(
    thresholds: Iterable[Threshold],
    franchise: Column | None = None,
    sub_channel: Column | None = None,
    balance: Column | None = None,
) -> Column:
    """True when the unrounded balance reaches the threshold of the row's franchise and
    sub-channel.  Text compares exactly; NULL franchise, sub-channel or balance never
    qualify; unlisted franchises never qualify."""
    franchise = F.col("franchise") if franchise is None else franchise
    sub_channel = F.col("sub_channel") if sub_channel is None else sub_channel
    balance = F.col("book_balance") if balance is None else balance
    rules = list(thresholds)
    named: dict[str, list[str]] = {}
    for rule in rules:
        if rule.sub_channels is not None:
            named.setdefault(rule.franchise, []).extend(rule.sub_channels)
    branches = []
    for rule in rules:
        if rule.sub_channels is not None:
            segment = sub_channel.isin(list(rule.sub_channels))
        else:
            segment = sub_channel.isNotNull()
            others = named.get(rule.franchise)
            if others:
                segment = segment & ~sub_channel.isin(others)
        branches.append((franchise == F.lit(rule.franchise)) & segment & (balance >= F.lit(rule.minimum)))
    if not branches:
        return F.lit(False)
    any_rule = branches[0]
    for branch in branches[1:]:
        any_rule = any_rule | branch
    return F.coalesce(any_rule, F.lit(False))


def product_group(product: Column | None = None) -> Column:
    """Notice product group of a product; '' for products outside the campaign."""
    product = F.col("product") if product is None else product
    expr = None
    for source, group in PRODUCT_GROUPS.items():
        expr = (F.when if expr is None else expr.when)(product == F.lit(source), F.lit(group))
    return expr.otherwise(F.lit(""))


def holder_label(holder_type: Column | None = None) -> Column:
    """Label of a holder-type code read as an integer; any other value, NULL included,
    maps to the fourth label."""
    code = (F.col("holder_type") if holder_type is None else holder_type).cast("long")
    expr = None
    for value, label in HOLDER_LABELS.items():
        expr = (F.when if expr is None else expr.when)(code == F.lit(value), F.lit(label))
    return expr.otherwise(F.lit(HOLDER_LABEL_OTHER))


def breach_flag(status: Column, safe_text: str) -> Column:
    """1 when a cap status is present and not exactly the feed's safe text (case and
    blanks count, empty text breaches); 0 for NULL or the safe text."""
    return F.when(status.isNotNull() & (status != F.lit(safe_text)), F.lit(1)).otherwise(F.lit(0))


def notice_contract_key(account_no: Column | None = None, product: Column | None = None) -> Column:
    """Contract number under which notice feeds record a position: account times 10000
    for cards, the account itself otherwise (NULL product included)."""
    account_no = F.col("account_no") if account_no is None else account_no
    product = F.col("product") if product is None else product
    return F.when(product == F.lit("CARTAO"), account_no * F.lit(10000)).otherwise(account_no)


def account_from_contract(contract_no: Column | None = None) -> Column:
    """Short account number of a collection contract number: the number divided by
    10000, truncated toward zero.  The division is exact decimal arithmetic, so 16-digit
    contract numbers keep every digit.  Non-numeric text is an input error (strict cast)."""
    contract_no = F.col("contract_no") if contract_no is None else contract_no
    return (contract_no.cast("long").cast("decimal(20,0)") / F.lit(10000)).cast("long")
