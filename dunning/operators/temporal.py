"""Joins over time: the last earlier row of a history, and what several spells have in common.

Neither builds pairs of rows, and neither gathers all rows of a key in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def utc_date(moment: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def as_of_join(rows: DataFrame, history: DataFrame, key: str, at: str, since: str, columns: Sequence[str],
               bucket_days: int = 7) -> DataFrame:
    """``rows`` with ``columns`` of the last ``history`` row of their key dated ``at`` or earlier.

    ``at`` and ``since`` are date columns; ``since`` may be among ``columns``.  Rows without a match
    get NULLs, and so do rows without a key or date.  Of several history rows on one date, the one
    with the largest ``columns`` counts.

    Time is cut into buckets of ``bucket_days``.  A bucket's last history row is carried forward to
    the next buckets of its key that need one, so a key with very many rows is worked on by as many
    tasks as it has buckets.
    """
    bucket = lambda date: F.floor(F.unix_date(date) / F.lit(bucket_days))
    found = F.struct(F.col(since).alias("_since"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(columns)])
    dated = F.col(key).isNotNull() & F.col(since).isNotNull()
    states = history.where(dated).groupBy(F.col(key).alias("_key"), F.col(since).alias("_at")).agg(F.max(found).alias("_found"))
    states = states.withColumn("_bucket", bucket("_at"))
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = rows.where(known).select(F.col(key).alias("_key"), F.col(at).alias("_at"), bucket(at).alias("_bucket"),
                                     F.struct(*rows.columns).alias("_row"))
    earlier = Window.partitionBy("_key").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        states.select("_key", "_bucket", "_found").unionByName(asked.select("_key", "_bucket"), allowMissingColumns=True)
        .groupBy("_key", "_bucket").agg(F.max("_found").alias("_last"))
        .select("_key", "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_found")).where("_found is not null"))
    so_far = Window.partitionBy("_key", "_bucket").orderBy(
        F.asc_nulls_first("_at"), F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    everything = states.unionByName(carried, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    joined = everything.withColumn("_found", F.last("_found", ignorenulls=True).over(so_far)).where("_row is not null")
    kept = [F.col("_row")[c].alias(c) for c in rows.columns]
    added = [F.col("_found")[f"_{i}"].alias(c) for i, c in enumerate(columns)]
    empty = [F.lit(None).cast(history.schema[c].dataType).alias(c) for c in columns]
    return joined.select(*kept, *added).unionByName(rows.where(~known).select("*", *empty))


def common_spells(spells: DataFrame, key: str, kind: str, kinds: Sequence[str], start: str, end: str) -> DataFrame:
    """The unbroken runs of days on which a key has a spell of each of ``kinds``.

    ``spells`` runs from ``start`` to the day before ``end``; a NULL ``end`` goes on for ever, and a spell
    that ends before it starts covers nothing.  Spells of one kind may overlap or repeat: each day
    counts once.  Returns ``key``, ``from_date`` and ``to_date``, the day after the last.  A run of all
    kinds without an end has a NULL ``to_date``.

    Every spell becomes a step up at its start and a step down at its end.  Steps are summed per
    day first, so a key never has more rows to sort than days.
    """
    real = spells.where(F.col(key).isNotNull() & F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    steps = real.select(key, kind, F.explode(F.array(
        F.struct(F.col(start).alias("day"), F.lit(1).alias("step")),
        F.struct(F.col(end).alias("day"), F.lit(-1).alias("step")))).alias("_s")).where("_s.day is not null")
    daily = steps.groupBy(key, "_s.day").agg(
        *[F.sum(F.when(F.col(kind) == F.lit(k), F.col("_s.step")).otherwise(0)).alias(f"_{i}") for i, k in enumerate(kinds)])
    by_day = Window.partitionBy(key).orderBy("day")
    together = F.lit(True)
    for i in range(len(kinds)):
        together = together & (F.sum(f"_{i}").over(by_day) > 0)
    states = daily.select(key, "day", together.alias("_in"))
    changes = states.withColumn("_before", F.lag("_in", 1, False).over(by_day)).where("_in <> _before")
    return changes.withColumn("to_date", F.lead("day").over(by_day)).where("_in").select(key, F.col("day").alias("from_date"), "to_date")
