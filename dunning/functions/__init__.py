"""Column expressions of the campaign: built-in Spark functions only, so they stay in codegen."""

from dunning.functions.taxid import complete_tax_id, tax_id_is_valid
from dunning.functions.hashing import hash_bucket, treatment_flag
from dunning.functions.text import parse_plain_integer, PLAIN_INTEGER_PATTERN
from dunning.functions.rules import (
    eligibility,
    product_group,
    holder_label,
    breach_flag,
    notice_contract_key,
    account_from_contract,
)

__all__ = [
    "complete_tax_id",
    "tax_id_is_valid",
    "hash_bucket",
    "treatment_flag",
    "parse_plain_integer",
    "PLAIN_INTEGER_PATTERN",
    "eligibility",
    "product_group",
    "holder_label",
    "breach_flag",
    "notice_contract_key",
    "account_from_contract",
]
