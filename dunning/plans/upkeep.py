"""Keep the campaign audience up to date by applying what changed since the last snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dunning.config import CampaignConfig
from dunning.functions.rules import notice_contract_key, product_group
from dunning.operators.filters import qualifying_positions
from dunning.plans.audience import DEFAULT, NOTICE_AUDIENCE_SQL, delivery_layout, for_runs, select_customers
from dunning.plans.positions import money2
from dunning.sources.schemas import LAYOUT_SCHEMA
from dunning.sources.sinks import cut_lineage, output_dir, read_if_exists, write_partition
from dunning.sources.tables import CampaignTables

_ROOT = T.StructField("tax_root", T.LongType())
_DAY = T.StructField("snapshot", T.IntegerType())
_STORED = T.StructType([*LAYOUT_SCHEMA.fields, _ROOT, _DAY])
_CHANGES = T.StructType([*LAYOUT_SCHEMA.fields, _ROOT, T.StructField("change", T.IntegerType()), _DAY])
_APPLIED = T.StructType([T.StructField("rows", T.LongType()), T.StructField("digest", T.DecimalType(38, 0)),
                         T.StructField("after", T.IntegerType()), _DAY])


def _difference(now: DataFrame, before: DataFrame) -> DataFrame:
    """Distinct rows that only one side has, with ``change`` 1 (``now``) or -1 (``before``)."""
    signed = now.distinct().withColumn("change", F.lit(1)).unionByName(before.distinct().withColumn("change", F.lit(-1)))
    return signed.groupBy(*now.columns).agg(F.sum("change").cast("int").alias("change")).where("change <> 0")


def changes_by_snapshot(positions: DataFrame, steps: list[tuple[int, int | None]], cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The taxpayer roots whose campaign positions differ between two snapshots, for each of ``steps``, a
    ``snapshot`` and the one before it, if any.

    Only what the campaign reads of a position counts.  Nothing else that decides on a customer
    depends on the snapshot, and no customer's result depends on another's.
    """
    sides = [(day, day, 1) for day, _ in steps] + [(before, day, -1) for day, before in steps if before is not None]
    read = positions.sparkSession.createDataFrame(sides, "snapshot int, step int, side int")
    relevant = qualifying_positions(positions, cfg, snapshot=False).where("tax_root is not null").select(
        "account_no", "tax_root", "product_code", product_group().alias("product_group"), notice_contract_key().alias("notice_contract"),
        money2(F.col("book_balance")).alias("book_balance"), "snapshot")
    # Repeated rows count once: a row is on one side only if the smallest and largest side agree.
    sided = relevant.join(F.broadcast(read), "snapshot").drop("snapshot")
    only_one = sided.groupBy(*[c for c in sided.columns if c != "side"]).agg(F.min("side").alias("_a"), F.max("side").alias("_b")).where("_a = _b")
    return only_one.select("tax_root", F.col("step").alias("snapshot")).distinct()


def changed_customers(positions: DataFrame, day: int, before: int | None, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """``changes_by_snapshot`` for one snapshot."""
    return changes_by_snapshot(positions, [(day, before)], cfg).select("tax_root")


def redo_changed(t: CampaignTables, steps: list[tuple[int, int | None]], cfg: CampaignConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """The changed customers of each step and their new audience rows, with ``tax_root`` and ``snapshot``.

    Only changed customers go through the campaign, those of all steps in one pass.
    """
    changed = cut_lineage(changes_by_snapshot(t.positions, steps, cfg))
    own = qualifying_positions(t.positions, cfg, snapshot=False).join(changed, ["tax_root", "snapshot"], "left_semi")
    selected = select_customers(t, for_runs(cfg, len(steps)), own, ("snapshot",))
    return changed, cut_lineage(delivery_layout(selected, cfg, ("tax_root", "snapshot")))


def apply_snapshot(changed: DataFrame, fresh: DataFrame, day: int, before: int | None, root: str) -> None:
    """Bring the audience stored for snapshot ``before`` to ``day``; store it and what changed.

    ``changed`` and ``fresh`` come from ``redo_changed``.  Both outputs replace those of an earlier try.
    """
    spark = fresh.sparkSession
    changed, fresh = (rows.where(F.col("snapshot") == F.lit(day)).drop("snapshot") for rows in (changed, fresh))
    stored = spark.createDataFrame([], _STORED) if before is None else spark.read.schema(_STORED).parquet(f"{root}/audience").where(
        F.col("snapshot") == F.lit(before))
    stored = stored.drop("snapshot").select(*fresh.columns)
    changes = _difference(fresh, stored.join(changed, "tax_root", "left_semi").select(*fresh.columns))
    audience = stored.join(changed, "tax_root", "left_anti").select(*fresh.columns).unionByName(fresh)
    for name, rows in (("changes", changes), ("audience", audience)):
        write_partition(rows.withColumn("snapshot", F.lit(day)), f"{root}/{name}", "snapshot", day)


def audience_upkeep(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT, out_dir: str | None = None) -> DataFrame:
    """Apply every positions snapshot in turn and return the rows that each added and removed.

    A snapshot is marked as applied once its outputs are whole, with a digest of its rows.  A later
    run goes on after the last one marked, or from the first whose rows are no longer the same.
    """
    root, t = output_dir(spark, "audience_upkeep", out_dir, base_dir), CampaignTables.load(spark, base_dir)
    digest = F.sum(F.xxhash64(*t.positions.columns).cast("decimal(38,0)")).cast("decimal(38,0)")
    days = t.positions.groupBy("snapshot").agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest")).orderBy("snapshot").collect()
    applied = read_if_exists(spark, f"{root}/applied", _APPLIED)
    marks = {r["snapshot"]: (r["rows"], r["digest"], r["after"]) for r in applied.collect()} if applied else {}
    before, due = None, []
    for row in days:  # one value per delivered day
        day, mark = row["snapshot"], (row["rows"], row["digest"], before)
        if due or marks.get(day) != mark:
            due.append((day, before, mark))
        before = day
    if due:
        changed, fresh = redo_changed(t, [(day, before) for day, before, _ in due], cfg)
    for day, before, mark in due:
        apply_snapshot(changed, fresh, day, before, root)
        write_partition(spark.createDataFrame([(*mark, day)], _APPLIED), f"{root}/applied", "snapshot", day)
    found = spark.read.schema(_CHANGES).parquet(f"{root}/changes") if days else spark.createDataFrame([], _CHANGES)
    return found.where(F.col("snapshot").isin([r["snapshot"] for r in days])).select("snapshot", "change", *LAYOUT_SCHEMA.names)


def audience_upkeep_sql(days: list[int]) -> str:
    """The differences between full campaign runs at ``days``."""
    runs = [f"SELECT {day} AS snapshot, 1 AS change, * FROM ({NOTICE_AUDIENCE_SQL.replace('20260109', str(day))})" for day in days]
    ended = [f"SELECT {after}, -1, * EXCLUDE (snapshot, change) FROM run{i}" for i, after in enumerate(days[1:])]
    named = ", ".join(f"run{i} AS ({run})" for i, run in enumerate(runs))
    every = " UNION ALL ".join([*[f"FROM run{i}" for i in range(len(days))], *ended])
    columns = ", ".join(LAYOUT_SCHEMA.names)
    return f"""
WITH {named}
SELECT snapshot, CAST(sum(change) AS INTEGER) AS change, {columns} FROM ({every}) GROUP BY snapshot, {columns} HAVING sum(change) <> 0
"""


AUDIENCE_UPKEEP_SQL = audience_upkeep_sql([20260105, 20260106, 20260107, 20260108, 20260109])
