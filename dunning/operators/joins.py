"""Left join that spreads the rows of frequent keys over several tasks.

A join by shuffle sends all rows of one key to one task.  Adaptive execution splits such a
task only if both sides come straight from a shuffle, which an aggregated side does not.
Here the rows of a frequent key are dealt to numbered parts, and the other side's few rows
for that key are repeated once per part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys that are spread at most; any other key has less than one part in so many of the rows.
MOST_KEYS = 10_000


def frequent_keys(rows: DataFrame, key: str, part_rows: int) -> DataFrame:
    """The keys with more than ``part_rows`` rows, each with its number of parts."""
    return (
        rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > part_rows).orderBy(F.desc("_n"), key).limit(MOST_KEYS)
        .select(F.col(key).alias("_frequent"), F.ceil(F.col("_n") / part_rows).cast("long").alias("_parts"))
    )


def spread_left_join(rows: DataFrame, lookup: DataFrame, key: str, frequent: DataFrame,
                     spread_by: Sequence[str]) -> DataFrame:
    """``rows.join(lookup, key, "left")`` with the keys of ``frequent`` dealt to several tasks.

    ``spread_by`` names columns that differ among the rows of one key.  Rows without a key
    match nothing and are dealt by these columns too.
    """
    def parted(df: DataFrame, part: Column) -> DataFrame:
        marked = df.join(F.broadcast(frequent), df[key] == F.col("_frequent"), "left")
        return marked.select(*df.columns, part.alias("_part"))

    spread, parts = F.xxhash64(*spread_by), F.coalesce("_parts", F.lit(1).cast("long"))
    left = parted(rows, F.when(F.col(key).isNull(), spread).otherwise(F.pmod(spread, parts)))
    right = parted(lookup, F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
    return left.join(right, [key, "_part"], "left").drop("_part")
