"""Readers of the campaign's input tables.

Each table is a Parquet file or a folder of Parquet files (optionally partitioned by
``snapshot``) under one base folder, named after the table.  Reads use the declared
schema, so the scan reads only the columns a plan needs and snapshot filters reach the
Parquet reader as pushed filters (or prune partitions when the folder is partitioned).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_later_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions snapshots taken after the campaign run, in the layout of ``positions``."""
    return spark.read.schema(SCHEMAS["positions"]).parquet(table_path(base_dir, "later_positions"))


def snapshot_scan(df: DataFrame, value, column: str = "snapshot") -> DataFrame:
    """Rows of one dated snapshot; the literal keeps the column's type so the filter is pushed down."""
    return df.where(F.col(column) == F.lit(value))


@dataclass
class CampaignTables:
    """The ten inputs of the campaign as lazy DataFrames."""

    positions: DataFrame
    collection_contracts: DataFrame
    debtors: DataFrame
    phones: DataFrame
    emails: DataFrame
    notice_actions: DataFrame
    notice_feed: DataFrame
    contract_caps: DataFrame
    customer_caps: DataFrame
    notary_ledger: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "CampaignTables":
        return cls(**{name: read_table(spark, base_dir, name) for name in SCHEMAS})

    def replace(self, **tables: DataFrame) -> "CampaignTables":
        values = {name: getattr(self, name) for name in SCHEMAS}
        values.update(tables)
        return CampaignTables(**values)

