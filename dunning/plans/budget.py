"""Spend a limited number of costly notices where they recover the most.

Every notice costs the same; states and franchises have limits of their own besides the total.  The
candidates of a state and franchise are told apart by value only, so they are counted per bin of
value, a table whose size depends on the numbers of states, franchises and bins.  The best
division of the notices among the bins is a flow through this table, found exactly by best
augmenting paths on the driver.  Rows are ranked only within the few bins that get a part of their notices.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dunning.config import CampaignConfig
from dunning.functions.rules import account_from_contract
from dunning.operators.filters import active_contract_rows, qualifying_positions
from dunning.plans.audience import DEFAULT, build_audience
from dunning.plans.propensity import score_recovery
from dunning.sources.sinks import cut_lineage
from dunning.sources.tables import CampaignTables, read_later_positions

BINS = 1000


def divide_notices(counts: np.ndarray, values: np.ndarray, row_limit: int, column_limit: int, total: int) -> np.ndarray:
    """How many notices each bin gets so that their value is the largest within all limits.

    ``counts`` and ``values`` are indexed by row, column and bin, bins from the highest value down.  Each
    augmenting path adds notices in one cell and may move others between cells of a row or column.
    """
    rows, columns, bins = counts.shape
    given = np.zeros_like(counts)
    row_left, column_left = np.full(rows, row_limit), np.full(columns, column_limit)
    cell = np.ogrid[:rows, :columns]
    least = 1e-9 * values.max(initial=0)  # smaller gains are rounding errors
    while total > 0:
        open_bins, used_bins = given < counts, given > 0
        following = np.where(open_bins.any(axis=2), open_bins.argmax(axis=2), -1)
        latest = np.where(used_bins.any(axis=2), bins - 1 - used_bins[:, :, ::-1].argmax(axis=2), -1)
        gain = np.where(following >= 0, values[*cell, following], -np.inf)
        loss = np.where(latest >= 0, values[*cell, latest], np.inf)
        at_row, row_from = np.where(row_left > 0, 0.0, -np.inf), np.full(rows, -1)
        at_column, column_from = np.full(columns, -np.inf), np.full(columns, -1)
        moved = True
        while moved:
            through = at_row[:, None] + gain
            better = through.max(axis=0) > at_column + least
            at_column[better], column_from[better] = through.max(axis=0)[better], through.argmax(axis=0)[better]
            back = at_column[None, :] - loss
            better = back.max(axis=1) > at_row + least
            at_row[better], row_from[better] = back.max(axis=1)[better], back.argmax(axis=1)[better]
            moved = better.any()
        ends = np.where(column_left > 0, at_column, -np.inf)
        column = int(ends.argmax())
        if not ends[column] > 0:
            break
        steps, last_column = [], column
        while True:
            row = int(column_from[column])
            steps.append((row, column, 1))
            if row_from[row] < 0:
                break
            column = int(row_from[row])
            steps.append((row, column, -1))
        room = [counts[r, c, following[r, c]] - given[r, c, following[r, c]] if sign > 0 else given[r, c, latest[r, c]] for r, c, sign in steps]
        n = min(total, row_left[row], column_left[last_column], *room)
        for r, c, sign in steps:
            given[r, c, following[r, c] if sign > 0 else latest[r, c]] += sign * n
        row_left[row] -= n
        column_left[last_column] -= n
        total -= n
    return given


def choose_notices(candidates: DataFrame, total: int, per_state: int, per_franchise: int, bins: int = BINS) -> DataFrame:
    """``candidates`` with ``chosen``: whether the row gets a notice.

    Candidates need ``state``, ``franchise`` and ``value``, none of them negative or NULL.  The choice keeps all
    three limits, and its value falls short of the best by the differences within one bin at most.
    """
    spark = candidates.sparkSession
    edges = sorted({0.0, *candidates.approxQuantile("value", [i / bins for i in range(1, bins)], 0.1 / bins)})
    binned = cut_lineage(Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol="value", outputCol="_bin").transform(candidates))
    cell = ["franchise", "state", "_bin"]
    table = binned.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean")).collect()  # one row per bin
    franchises, states = (sorted({r[c] for r in table}) for c in ("franchise", "state"))
    counts, values = np.zeros((len(franchises), len(states), len(edges) + 1), np.int64), np.zeros((len(franchises), len(states), len(edges) + 1))
    places = [(franchises.index(r["franchise"]), states.index(r["state"]), len(edges) - int(r["_bin"])) for r in table]
    for place, row in zip(places, table, strict=True):
        counts[place], values[place] = row["n"], row["mean"]
    given = divide_notices(counts, values, per_franchise, per_state, total)
    quotas = spark.createDataFrame(
        [(r["franchise"], r["state"], r["_bin"], r["n"], int(given[place])) for place, r in zip(places, table, strict=True)],
        "franchise string, state string, _bin double, _n long, _quota long")
    marked = binned.join(F.broadcast(quotas), cell)
    in_part = (F.col("_quota") > 0) & (F.col("_quota") < F.col("_n"))
    best = Window.partitionBy(*cell).orderBy(F.desc("value"), *[c for c in candidates.columns if c != "value"])
    return marked.where(~in_part).withColumn("chosen", F.col("_quota") > 0).unionByName(
        marked.where(in_part).withColumn("chosen", F.row_number().over(best) <= F.col("_quota"))).select(*candidates.columns, "chosen")


def budget_candidates(t: CampaignTables, later: DataFrame, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The treatment cohort with state, franchise and what a notice may bring in: the chance of
    recovery times the debt."""
    cohort = build_audience(t, cfg).where("JA_RECEBEU = 1").select(
        F.col("NUM_CPF").alias("tax_id"), F.col("DOCUMENTO_DE_ORIGEM").alias("account_no"), "VALOR_DIVIDA")
    states = active_contract_rows(t.collection_contracts, t.debtors, cfg.contracts_snapshot).groupBy(
        account_from_contract().alias("account_no")).agg(F.min("state_code").alias("state"))
    franchises = qualifying_positions(t.positions, cfg).groupBy("account_no").agg(F.min("franchise").alias("franchise"))
    scores = score_recovery(t.positions, later, cfg).select("account_no", "score")
    return cohort.join(states, "account_no", "left").join(franchises, "account_no", "left").join(scores, "account_no", "left").select(
        "tax_id", "account_no", F.coalesce("state", F.lit("none")).alias("state"), "franchise",
        F.coalesce(F.col("score") * F.col("VALOR_DIVIDA").cast("double"), F.lit(0.0)).alias("value"))


def notice_budget_plan(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT, outcome_snapshot: int = 20260409,
                       shares: tuple[int, int, int] = (2, 25, 5)) -> DataFrame:
    """Which customers of the treatment cohort get a notice.

    ``shares`` limits the notices to a half of the candidates, to a 25th per state and a fifth per franchise.
    Control customers never get one.
    """
    later = read_later_positions(spark, base_dir).where(F.col("snapshot") == F.lit(outcome_snapshot))
    candidates = cut_lineage(budget_candidates(CampaignTables.load(spark, base_dir), later, cfg))
    n = candidates.count()
    return choose_notices(candidates, n // shares[0], -(-n // shares[1]), -(-n // shares[2]))
