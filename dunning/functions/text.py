"""Parsing of numbers delivered as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign and ASCII digits only, nothing else (no blanks, no plus sign).
PLAIN_INTEGER_PATTERN = r"^-?[0-9]+\z"


def parse_plain_integer(text: Column) -> Column:
    """The text as a 64-bit integer when it is a plain base-10 integer in range, else NULL."""
    return F.when(text.rlike(PLAIN_INTEGER_PATTERN), text.try_cast("long"))
