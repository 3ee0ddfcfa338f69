"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.sources.sinks import cut_lineage

#: Java pattern of the white space that separates words: space, tab, LF, VT, FF, CR.
BLANKS = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def materialise(df: DataFrame) -> DataFrame:
    """Write small per-document rows to the shared checkpoint folder, so that the steps
    built on them neither recompute the text functions nor depend on one executor.  The
    shuffle files behind them are deleted at once instead of when the driver collects
    its garbage."""
    spark = df.sparkSession
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        # The setting counts for DataFrames made while it is on.
        return cut_lineage(df.select("*"))
    finally:
        spark.conf.set(_CLEANUP, before)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only.  ``lower`` does the same, much faster, wherever no other
    upper-case letter occurs."""
    other_upper = text.rlike(r"[^\x00-\x7F&&[\p{IsUppercase}\p{Lt}]]")
    return F.when(other_upper, F.translate(text, _UPPER, _LOWER)).otherwise(F.lower(text))


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, spread: str,
                  columns: list[str], hot_groups: int = 1000, hot_rows: int = 1000) -> DataFrame:
    """Left join of ``rows`` to ``groups`` (one row per ``key``) that no large group slows.

    The ``hot_groups`` groups with the highest ``size`` are broadcast, at most that many
    rows, so the rows of a group that holds a third of the table stay where they are.
    They pass the second join on keys made unique by ``spread``; every other group has
    less than one part in ``hot_groups`` of the rows.  ``groups`` is read twice and
    should be materialised.
    """
    hot = (
        groups.where(F.col(size) >= hot_rows).orderBy(F.desc(size), key).limit(hot_groups)
        .select(F.col(key).alias("_hot_key"), F.struct(*columns).alias("_hot"))
    )
    cold = groups.select(F.col(key).alias("_cold_key"), F.lit(0).cast("long").alias("_cold_salt"),
                         F.struct(*columns).alias("_cold"))
    marked = rows.join(F.broadcast(hot), rows[key] == F.col("_hot_key"), "left").withColumn(
        "_salt", F.when(F.col("_hot_key").isNull(), F.lit(0).cast("long"))
        .otherwise(F.xxhash64(spread).bitwiseOR(F.lit(1))))
    joined = marked.join(
        cold, (F.col(key) == F.col("_cold_key")) & (F.col("_salt") == F.col("_cold_salt")), "left")
    found = F.coalesce("_hot", "_cold")
    return joined.select(*rows.columns, *[found[c].alias(c) for c in columns])


def sorted_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Runs of equal ``key`` from batches sorted by it; a run may span batches.

    Serves ``mapInPandas`` where millions of small groups would each cost a call.
    """
    rest: list[pd.DataFrame] = []
    for batch in batches:
        values = batch[key].to_numpy()
        edges = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(batch)] if len(batch) else []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if rest and rest[-1][key].iloc[-1] != values[start]:
                yield pd.concat(rest, ignore_index=True) if len(rest) > 1 else rest[0]
                rest = []
            rest.append(batch.iloc[start:end])
    if rest:
        yield pd.concat(rest, ignore_index=True)
