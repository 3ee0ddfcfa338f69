"""Prepare a text corpus for training: five stages, each working on all that the last kept.

``run(spark, folder)`` reads ``documents`` (and ``labels`` and ``benchmark``) from a folder
of Parquet tables and returns the finished documents with their shard and slot.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.common import read_table
from dunning.llm.decontamination import score_contamination
from dunning.llm.near_dedup import near_duplicates
from dunning.llm.sharding import shard_documents
from dunning.llm.source_mixing import mix_sources
from dunning.llm.toxicity import held_out, learn_toxicity
from dunning.sources.sinks import work_root


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number of its own for each row, and the name of that column.

    Stages decide by it, so rows without an id, and rows that share one, are decided one by one.  The
    number is the row's place in the files that ``docs`` is read from, the same each time they are read.
    """
    taken, name = {c.lower() for c in docs.columns}, "row_number"
    while name in taken:
        name += "_"
    return docs.withColumn(name, F.monotonically_increasing_id()), name


def _without(docs: DataFrame, number: str, rejected: DataFrame) -> DataFrame:
    """``docs`` but the rows whose numbers are the ids of ``rejected``; the number is dropped."""
    ids = rejected.select(F.col("doc_id").alias("_rejected"))
    return docs.join(ids, F.col(number) == F.col("_rejected"), "left_anti").drop(number)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity."""
    model = learn_toxicity(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates; texts without words stay."""
    rows, number = _numbered(docs)
    return _without(rows, number, near_duplicates(rows, id_col=number).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    rows, number = _numbered(docs)
    return _without(rows, number, score_contamination(rows, read_table(spark, sf_dir, "benchmark"), id_col=number).where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources wants: never, once or twice.

    Documents without words, which add nothing to any target, stay once.
    """
    rows, number = _numbered(docs)
    copies = mix_sources(rows, id_col=number).select(
        F.col("doc_id").alias("_mixed"), F.when(F.col("size") == 0, 1).otherwise(F.col("copies")).alias("_copies")).where("_copies > 0")
    taken = rows.join(copies, F.col(number) == F.col("_mixed"))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))).select(
        *[taken[c] for c in docs.columns])


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot``; shards hold nearly equal bytes.  Columns of these names are replaced."""
    rows, number = _numbered(docs.drop("shard", "slot"))
    places = shard_documents(rows, id_col=number).select(F.col("doc_id").alias("_placed"), "shard", "slot")
    return rows.join(places, F.col(number) == F.col("_placed")).drop(number, "_placed")


#: Every stage takes (spark, documents so far, folder of the input tables).
STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each is written as Parquet and read by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
