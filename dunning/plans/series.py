"""Campaigns for many days with one ledger, and delivery as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.config import CampaignConfig
from dunning.operators.filters import qualifying_positions
from dunning.plans.audience import (DEFAULT, NOTICE_AUDIENCE_SQL, build_audience, delivery_layout, for_runs, gate_candidates,
                                    load_tables, select_candidates)
from dunning.plans.ledger import read_ledger, record_sent
from dunning.sources.delimited import TextFormat, read_delimited, write_delimited
from dunning.sources.schemas import LAYOUT_SCHEMA
from dunning.sources.sinks import output_dir, read_back, write_replacing
from dunning.sources.tables import CampaignTables, read_table


def campaign_series(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT,
                    out_dir: str | None = None) -> DataFrame:
    """Run the campaign at every positions snapshot, oldest first, and record each delivery
    before the next run, so that no contract is notified twice.

    Each run's audience goes to ``<out>/campaigns/snapshot=<day>``, treatment and control
    rows apart; deliveries are added to ``<out>/ledger``.  A run reads only what earlier
    days delivered, so repeating the series, also after a stop, gives the same rows.

    Only the choice of contracts depends on earlier deliveries.  The candidates of all days are
    worked out together before it, into ``<out>/candidates``, so the other inputs are read once.
    Returns the distinct ``snapshot``, ``document`` and ``treated`` of all runs.
    """
    root = output_dir(spark, "campaign_series", out_dir, base_dir)
    t = CampaignTables.load(spark, base_dir)
    days = sorted(r["snapshot"] for r in t.positions.select("snapshot").distinct().collect())  # one value per delivered day
    if not days:
        return spark.createDataFrame([], "snapshot int, document string, treated int")
    qualifying = qualifying_positions(t.positions, cfg, snapshot=False)
    every = gate_candidates(t, for_runs(cfg, len(days)), qualifying, ("snapshot",))
    write_replacing(every, f"{root}/candidates", ["snapshot"])
    candidates = spark.read.schema(every.schema).parquet(f"{root}/candidates")
    for day in days:
        ledger = read_ledger(spark, base_dir, f"{root}/ledger", before_run=str(day))
        folder = f"{root}/campaigns/snapshot={day}"
        selected = select_candidates(candidates.where(F.col("snapshot") == F.lit(day)), ledger, cfg)
        write_replacing(delivery_layout(selected, cfg), folder, ["JA_RECEBEU"])
        delivered = read_back(spark, folder, LAYOUT_SCHEMA).where("JA_RECEBEU = 1")
        record_sent(spark, base_dir, delivered, f"{root}/ledger", str(day))
    schema = T.StructType([*LAYOUT_SCHEMA.fields, T.StructField("snapshot", T.IntegerType())])
    return read_back(spark, f"{root}/campaigns", schema).where(F.col("snapshot").isin(days)).select(
        "snapshot", F.col("DOCUMENTO_DE_ORIGEM").cast("string").alias("document"),
        F.col("JA_RECEBEU").alias("treated")).distinct()


def _series_sql(days: list[int]) -> str:
    runs = " UNION ALL ".join(
        f"SELECT {day} AS snapshot, CAST(DOCUMENTO_DE_ORIGEM AS VARCHAR) AS document, JA_RECEBEU AS treated "
        f"FROM ({NOTICE_AUDIENCE_SQL.replace('20260109', str(day))})" for day in days)
    return f"""
WITH runs AS ({runs}),
sent AS (SELECT document, min(snapshot) AS first_sent FROM runs WHERE treated = 1 GROUP BY 1)
SELECT DISTINCT r.* FROM runs r LEFT JOIN sent USING (document)
WHERE first_sent IS NULL OR snapshot <= first_sent
"""


#: The ledger test comes last, so a run loses just what an earlier run delivered.
CAMPAIGN_SERIES_SQL = _series_sql([20260105, 20260106, 20260107, 20260108, 20260109])


def notice_delivery_csv(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT, out_dir: str | None = None,
                        ledger_dir: str | None = None, fmt: TextFormat = TextFormat()) -> DataFrame:
    """Write the treatment cohort as delimited text for the notary vendor, in place of an
    earlier delivery.  Returns what a reader gets back from the files."""
    tables = load_tables(spark, base_dir, ledger_dir, own_run=str(cfg.positions_snapshot))
    path = output_dir(spark, "notice_delivery_csv", out_dir, base_dir)
    write_delimited(build_audience(tables, cfg).where("JA_RECEBEU = 1").select(*LAYOUT_SCHEMA.fieldNames()), path, fmt)
    return read_delimited(spark, path, LAYOUT_SCHEMA, fmt)
