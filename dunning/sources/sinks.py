"""Output locations and writers.

Jobs write under a shared work folder: the session's ``spark.checkpoint.dir`` (a
shared file system on a cluster).  Only a local session without that setting gets a
fresh temporary folder, so tests and single-machine runs work without configuration.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def work_root(spark: SparkSession) -> str:
    """Shared folder for job outputs, stream state and lineage cuts."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds one folder per application; its parent is stable.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="dunning-")
    sc.setCheckpointDir(path)
    return path


def output_dir(spark: SparkSession, name: str, out_dir: str | None = None, base_dir: str | None = None) -> str:
    """``out_dir`` when given; otherwise a folder under the work root named after the job
    and, when ``base_dir`` is given, a digest of the input folder, so runs over different
    inputs (and their stream checkpoints) never share state."""
    if out_dir:
        return out_dir.rstrip("/")
    path = f"{work_root(spark)}/{name}"
    if base_dir:
        path += "/" + hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    return path


def write_replacing(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write Parquet, replacing this job's previous output (a rerun never appends)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partition(df: DataFrame, path: str, column: str, value: int | str) -> None:
    """Replace one partition of a table, also by nothing; other partitions stay untouched."""
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """A written table, or None if there is no such folder yet; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the checkpoint folder (reliable, survives executor loss)."""
    spark = df.sparkSession
    work_root(spark)
    return df.checkpoint(eager=True)
