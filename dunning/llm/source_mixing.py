"""Mix sources to target weights by entropy balancing.

Each source gets a number of words to contribute.  Among all document rates between 0
and 2 that reach it, entropy balancing picks those closest to "every document once".
Their form is an exponential tilt by document size, with one multiplier per source,
the solution of a convex dual that Newton's method finds.  Rates are then rounded into
whole copies, carrying each rounding error on, so that a source ends within about one
short document of its target.

Sizes are first counted per (source, size): these counts are all the dual needs, so the
Newton steps of all sources run side by side on tables bounded by the number of distinct
sizes, whatever the number of documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from dunning.llm.common import WORD, materialise, read_table

#: Documents of one source and size are numbered in this many separate parts.
PARTS = 64
MOST_COPIES = 2


def source_targets(totals: dict[str | None, int], weights: tuple[float, ...] = (5, 2, 1),
                   share: float = 1.5) -> dict[str | None, float]:
    """Words wanted from each source: ``share`` times all words, dealt by ``weights``,
    which repeat over the sources in code-point order (a null source last).  No source
    gives more than twice what it has; what it can't give is dealt to the others."""
    names = sorted((s for s in totals if s is not None)) + [None] * (None in totals)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = share * sum(totals.values()), names
    while open_names:
        unit = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if unit * weight[s] > MOST_COPIES * totals[s]]
        if not full:
            return targets | {s: unit * weight[s] for s in open_names}
        targets |= {s: float(MOST_COPIES * totals[s]) for s in full}
        left -= sum(MOST_COPIES * totals[s] for s in full)
        open_names = [s for s in open_names if s not in targets]
    return targets


def tilted_rates(sizes: np.ndarray, counts: np.ndarray, target: float) -> np.ndarray:
    """Rate per size class with ``sum(counts * sizes * rates) == target``.

    Newton's method on the dual's single multiplier, kept inside a shrinking bracket.
    """
    mass = counts * sizes.astype(float)
    total = mass.sum()
    if total == 0 or target >= MOST_COPIES * total * (1 - 1e-12):
        return np.full(len(sizes), float(MOST_COPIES))
    if target <= 0:
        return np.zeros(len(sizes))
    feature = sizes * (counts.sum() / total)
    low, high, multiplier = -1e9, 1e9, 0.0
    for _ in range(200):
        rates = MOST_COPIES / (1 + np.exp(-np.clip(multiplier * feature, -500, 500)))
        gap = (mass * rates).sum() - target
        if abs(gap) <= 1e-9 * total:
            break
        low, high = (low, multiplier) if gap > 0 else (multiplier, high)
        slope = (mass * feature * rates * (1 - rates / MOST_COPIES)).sum()
        step = multiplier - gap / slope if slope > 0 else np.inf
        multiplier = step if low < step < high else (low + high) / 2
    return rates


def class_copies(classes: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each class of one source, long documents first."""
    classes = classes.sort_values(["size", "part"], ascending=[False, True])
    sizes, counts = classes["size"].to_numpy(np.int64), classes["n"].to_numpy(np.int64)
    wanted = tilted_rates(sizes, counts, float(classes["target"].iloc[0])) * counts
    copies, carried = np.zeros(len(sizes), np.int64), 0.0
    for i, (size, n, want) in enumerate(zip(sizes.tolist(), counts.tolist(), wanted.tolist(), strict=True)):
        if size:
            exact = want * size + carried
            copies[i] = min(max(round(exact / size), 0), MOST_COPIES * n)
            carried = exact - float(copies[i]) * size
    return classes.assign(copies=copies)[["source", "size", "part", "n", "copies", "source_size", "target"]]


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5) -> DataFrame:
    """How often the mix takes each document.

    Returns a row per input row: ``doc_id``, ``source``, ``size`` in words (null text: 0),
    ``source_size``, ``target`` (words wanted from its source), ``copies`` (0 to 2) and
    ``taken`` (copies times size).  The choice depends on ids and sizes only, so reruns
    agree.  A null source is a source of its own; documents without words get no copy.
    An empty table gives an empty result.  The driver holds one total per source.
    """
    spark = docs.sparkSession
    rows = materialise(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(PARTS)).cast("int").alias("part")))
    totals = {r["source"]: r["total"] for r in rows.groupBy("source").agg(F.sum("size").alias("total")).collect()}
    targets = spark.createDataFrame(
        [(s, totals[s], float(t)) for s, t in source_targets(totals, weights, share).items()],
        T.StructType.fromDDL("of string, source_size long, target double"))
    classes = rows.groupBy("source", "size", "part").agg(F.count("*").alias("n"))
    solved = (
        classes.join(targets, classes["source"].eqNullSafe(targets["of"])).drop("of").groupBy("source")
        .applyInPandas(class_copies, "source string, size long, part int, n long, copies long, "
                                     "source_size long, target double"))
    solved = solved.select(F.col("source").alias("of"), F.col("size").alias("of_size"), F.col("part").alias("of_part"),
                           "n", "copies", "source_size", "target")
    order = Window.partitionBy("source", "size", "part").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    ranked = rows.withColumn("rank", F.row_number().over(order))
    joined = ranked.join(solved, ranked["source"].eqNullSafe(solved["of"]) & (ranked["size"] == solved["of_size"])
                         & (ranked["part"] == solved["of_part"]))
    own = F.floor(F.col("copies") / F.col("n")) + (F.col("rank") <= F.col("copies") % F.col("n")).cast("long")
    return joined.select("doc_id", "source", "size", "source_size", "target", own.cast("long").alias("copies"),
                         (own * F.col("size")).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix_sources(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
