"""Completion and validation of 11-digit taxpayer ids (nine-digit root plus two mod-11 check digits).

The digit sums are unrolled into plain column arithmetic so the whole computation runs
inside whole-stage codegen; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _check_digit(weighted_sum: Column) -> Column:
    remainder = F.lit(11) - weighted_sum % 11
    return F.when(remainder >= 10, F.lit(0)).otherwise(remainder)


def complete_padded(padded: Column) -> Column:
    """Append both check digits to a nine-character root text.

    Digits 1 to 9 are weighted 10 down to 2 for the first check digit; digits 1 to 9
    and the first check digit are weighted 11 down to 2 for the second.  Each digit is
    ``11 - sum % 11``, or 0 when that is 10 or more.  A non-digit character is an
    input error (strict cast).
    """
    digits = [F.substring(padded, i, 1).cast("int") for i in range(1, 10)]
    first = _check_digit(sum(d * w for d, w in zip(digits, range(10, 1, -1))))
    second = _check_digit(sum(d * w for d, w in zip(digits + [first], range(11, 1, -1))))
    return F.concat(padded, first.cast("string"), second.cast("string"))


def complete_tax_id(root: Column) -> Column:
    """11-character tax id of a numeric root.

    The root's decimal text is left-padded with zeros to nine characters; a longer text
    keeps its first nine characters, without validation.  NULL and negative roots give NULL.
    """
    return complete_padded(F.lpad(F.when(root >= 0, root).cast("string"), 9, "0"))


def tax_id_is_valid(tax_id: Column) -> Column:
    """True when the text is exactly 11 ASCII digits whose last two are its check digits."""
    well_formed = tax_id.rlike(r"^[0-9]{11}\z")
    expected = complete_padded(F.substring(tax_id, 1, 9))
    return F.when(well_formed, expected == tax_id).otherwise(F.lit(False))
