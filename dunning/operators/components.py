"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunning.sources.sinks import cut_lineage

#: Each round leaves at most half of the open nodes.
MOST_ROUNDS = 60


def _measured(df: DataFrame) -> DataFrame:
    """Cut the lineage and let the planner know the true size.

    It takes a join for as large as the product of both sides, and a checkpoint keeps that
    estimate.  After some twenty joins of results with themselves, the number has millions
    of digits and takes longer to compute than the data.
    """
    held = df.persist(StorageLevel.DISK_ONLY)
    held.count()
    measured = cut_lineage(held.select(*held.columns))
    held.unpersist()
    return measured


def _to_roots(steps: DataFrame) -> DataFrame:
    """Follow pointers ``old`` to ``new``, which always lead to smaller nodes, to their end."""
    while True:
        further = steps.select(F.col("old").alias("new"), F.col("new").alias("next"))
        moved = cut_lineage(steps.join(further, "new", "left").select(
            "old", F.coalesce("next", "new").alias("new"), F.col("next").isNotNull().alias("moved")))
        steps = moved.select("old", "new")
        if moved.where("moved").isEmpty():
            return steps


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node of ``links`` with the smallest node reachable from it.

    Returns ``(node, component)``, one row per node.  Each round points a node at the
    smallest label among its neighbours and follows these pointers to their end; links are
    rewritten to the new labels, so those inside a finished component vanish.  Rounds
    aggregate before they shuffle, which spares a node with many links.  Links with a
    null end are ignored.
    """
    links = _measured(links.select(F.least(a, b).alias("low"), F.greatest(a, b).alias("high"))
                        .where(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct())
    labels = links.select(F.explode(F.array("low", "high")).alias("node")).distinct().withColumn("component", F.col("node"))
    for _ in range(MOST_ROUNDS):
        open_links = links.where("low <> high")
        if open_links.isEmpty():
            return labels
        steps = _to_roots(cut_lineage(open_links.groupBy(F.col("high").alias("old")).agg(F.min("low").alias("new"))))
        move = lambda df, column: df.join(steps, df[column] == steps["old"], "left").withColumn(
            column, F.coalesce("new", column)).drop("old", "new")
        labels = cut_lineage(move(labels, "component"))
        moved = move(move(open_links, "low"), "high")
        links = _measured(moved.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
                            .where("low <> high").distinct())
    raise RuntimeError(f"components did not settle in {MOST_ROUNDS} rounds")
