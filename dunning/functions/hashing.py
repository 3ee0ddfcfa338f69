"""Stable pseudo-random buckets for treatment/control splits.

The bucket depends only on the customer's root and a salt, so reruns and data growth
never move a customer between cohorts, and changing the salt draws a fresh split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_bucket(root: Column, salt: str, buckets: int = 10000) -> Column:
    """MD5 of the root's unpadded decimal text followed by the salt; the digest's last
    eight hex digits, read as an unsigned integer, modulo ``buckets``; as a double."""
    digest = F.md5(F.concat(root.cast("string"), F.lit(salt)))
    tail = F.conv(F.substring(digest, -8, 8), 16, 10).cast("long")
    return (tail % F.lit(buckets)).cast("double")


def treatment_flag(bucket: Column, low: int = 1, high: int = 2000) -> Column:
    """1 for buckets in [low, high] (treatment), else 0 (control)."""
    return F.when(bucket.between(low, high), F.lit(1)).otherwise(F.lit(0))
