"""Stream sources and the batch log that every streaming job writes.

A micro-batch is reduced to one row per key and written to a folder of its own,
``batch=<id>``.  Nothing written earlier is touched, so a stop at any moment loses nothing:
on restart Spark replays the unfinished batch, which replaces that batch's folder.  The
job's table is the same reduction applied to all batches; it suits results that stay
equal when they are reduced again, such as the latest or best row of a key.

Once more than ``MERGE_AFTER`` batches have come in, they are reduced together into
``merged/upto=<id>``.  Readers use such a folder only after ``merges/upto=<id>`` says that it is
whole, and then read newer batches only.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.sources.schemas import SCHEMAS
from dunning.sources.sinks import read_if_exists, write_partition
from dunning.sources.tables import table_path


#: Batches that a reader reduces at most, besides those of the last run.
MERGE_AFTER = 50


def stream_path(path: str) -> str:
    """A path the file stream source can list: folders as they are; a single local file
    as a one-file pattern (the source needs a folder as its base)."""
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return path[:-1] + f"[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, base_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(table_path(base_dir, name)))


def run_to_completion(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], root: str) -> DataFrame:
    """Process everything available and return the reduction over all batches so far.

    Batches are kept in ``<root>/batches``, progress in ``<root>/checkpoint``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_partition(reduce(batch), f"{root}/batches", "batch", batch_id)

    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = reduce(stream.sparkSession.createDataFrame([], stream.schema)).schema
    return reduce(_reduced_log(stream.sparkSession, root, schema, reduce))


def _reduced_log(spark: SparkSession, root: str, schema: T.StructType, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """All batches of finished runs, old ones merged; merges what has piled up first."""
    def numbered(folder: str, column: str, fields: list[T.StructField]) -> DataFrame | None:
        return read_if_exists(spark, f"{root}/{folder}", T.StructType([*fields, T.StructField(column, T.LongType())]))

    batches, merges = numbered("batches", "batch", schema.fields), numbered("merges", "upto", [])
    if batches is None:
        return spark.createDataFrame([], schema)
    upto = -1 if merges is None else merges.agg(F.max("upto")).first()[0]
    rows = batches.where(F.col("batch") > upto)
    count, last = rows.agg(F.countDistinct("batch"), F.max("batch")).first()
    rows = rows.drop("batch")
    if upto >= 0:
        rows = rows.unionByName(numbered("merged", "upto", schema.fields).where(F.col("upto") == upto).drop("upto"))
    if count <= MERGE_AFTER:
        return rows
    write_partition(reduce(rows).withColumn("upto", F.lit(last)), f"{root}/merged", "upto", last)
    write_partition(spark.range(1).withColumn("upto", F.lit(last)), f"{root}/merges", "upto", last)
    return _reduced_log(spark, root, schema, reduce)
