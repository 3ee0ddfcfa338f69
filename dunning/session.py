"""Session settings the campaign jobs are designed around.

The jobs work on any session, but these settings are what makes them hold at scale:
adaptive execution re-plans joins from runtime sizes (broadcasting only what is proven
small) and splits skewed join partitions; ANSI casts make malformed numeric text fail
instead of turning into NULL keys; the RocksDB state store keeps large stream state
off the JVM heap; timestamps are read in UTC; checkpoint files are deleted with the
DataFrames they belong to.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(builder: SparkSession.Builder, checkpoint_dir: str | None = None,
              **overrides: str) -> SparkSession.Builder:
    """Apply the recommended settings (and ``overrides``) to a session builder.

    ``checkpoint_dir`` must be a folder every executor can reach; jobs write their
    outputs, stream state and lineage cuts there.
    """
    for key, value in {**RECOMMENDED, **overrides}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder
