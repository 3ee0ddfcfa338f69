"""The notary ledger: documents already sent, plus those recorded by this library.

The source ledger is read-only input.  Deliveries are recorded in a ledger folder as
one partition per campaign run (``run=<positions snapshot>``).  Recording only ever adds
documents that no run has recorded yet.  A rerun, changed or after a stop part-way, adds
what is missing and leaves all recorded rows as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.sources.schemas import NOTARY_LEDGER
from dunning.sources.sinks import cut_lineage, read_if_exists
from dunning.sources.tables import read_table

RECORDED_STATUS = "SENT"


RECORDED_SCHEMA = T.StructType(NOTARY_LEDGER.fields + [T.StructField("run", T.StringType(), True)])


def read_ledger(spark: SparkSession, base_dir: str, ledger_dir: str, exclude_run: str | None = None,
                before_run: str | None = None) -> DataFrame:
    """Source ledger rows plus every recorded run (optionally without one run, or only the
    runs of earlier days)."""
    source = read_table(spark, base_dir, "notary_ledger")
    recorded = read_if_exists(spark, ledger_dir, RECORDED_SCHEMA)
    if recorded is None:
        return source
    if exclude_run is not None:
        recorded = recorded.where(F.col("run") != F.lit(exclude_run))
    if before_run is not None:
        recorded = recorded.where(F.col("run") < F.lit(before_run))
    return source.unionByName(recorded.drop("run"))


def record_sent(spark: SparkSession, base_dir: str, delivered: DataFrame, ledger_dir: str, run: str) -> DataFrame:
    """Record the delivered accounts not yet in the ledger; returns the documents that
    this run has added, now or before."""
    known = read_ledger(spark, base_dir, ledger_dir).select("document").distinct()
    docs = delivered.select(F.col("DOCUMENTO_DE_ORIGEM").cast("string").alias("document")).distinct()
    rows = cut_lineage(
        docs.join(known, "document", "left_anti").select(
            F.xxhash64(F.lit(run), F.col("document")).alias("protocol_id"),
            "document",
            F.lit(None).cast("string").alias("office"),
            F.lit(RECORDED_STATUS).alias("status"),
            F.current_timestamp().alias("sent_at"),
            F.lit(run).alias("run"),
        )
    )
    rows.write.mode("append").partitionBy("run").parquet(ledger_dir)
    recorded = spark.read.schema(RECORDED_SCHEMA).parquet(ledger_dir)
    return recorded.where(F.col("run") == F.lit(run)).select("document")
