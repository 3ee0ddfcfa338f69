"""Cut a corpus into shards of equal size with a k-d tree over document metadata.

The whole corpus is one box whose axes are text size, source and language.  A box is cut
at the weighted median of its widest axis, the weight being bytes, until each box is one
shard.  Documents of similar kind so end up together and shards still hold the same
number of bytes.

Medians are found over the cluster by narrowing histograms: the driver gets at most
``BINS`` sums per box and pass.  Documents are first merged into units of equal text,
which keeps copies in one shard.  A text whose copies hold a noticeable part of one shard
is several units, so that no group is too large to balance.  They lie side by side on
every axis and part only where a cut runs through them.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from dunning.llm.common import attach_groups, materialise, read_table

AXES = ("size", "source", "lang")
#: Bits of a place on an axis, and of the text's hash that orders documents at one place.
PLACE_BITS, TIE_BITS, BIN_BITS = 16, 40, 12
BINS = 1 << BIN_BITS
#: Copies of a text stay one unit up to one part in so many of a shard's bytes.
WHOLE_UNIT = 10
#: The units of a larger group hold about one part in so many, if ``BINS`` units suffice.
SMALL_UNIT = 256
NUMBERED_PARTS = 64


@dataclasses.dataclass
class Box:
    """A node of the tree: the shards it becomes and the cuts that lead to it."""

    first: int
    shards: int
    cuts: tuple[tuple[str, int, bool], ...] = ()

    def holds(self) -> Column:
        inside = F.lit(True)
        for axis, cut, above in self.cuts:
            inside &= (F.col(axis) >= cut) if above else (F.col(axis) < cut)
        return inside


def _box_of(boxes: list[Box]) -> Column:
    number = F.lit(None).cast("int")
    for box in boxes:
        number = F.when(box.holds(), F.lit(box.first)).otherwise(number)
    return number


def _widest_axes(units: DataFrame, boxes: list[Box]) -> dict[int, tuple[str, int]]:
    """For each box the axis with the largest spread, and the box's bytes."""
    ends = [f(F.shiftright(axis, TIE_BITS)).alias(f"{f.__name__}_{axis}") for axis in AXES for f in (F.min, F.max)]
    rows = units.groupBy(_box_of(boxes).alias("box")).agg(F.sum("bytes").alias("bytes"), *ends).collect()
    return {r["box"]: (max(AXES, key=lambda a: r[f"max_{a}"] - r[f"min_{a}"]), r["bytes"])
            for r in rows if r["box"] is not None}


def _medians(units: DataFrame, boxes: list[Box], axes: dict[int, tuple[str, int]], slack: float) -> dict[int, int]:
    """For each box the place on its axis below which its first shards' bytes lie."""
    low = {box.first: 0 for box in boxes}
    below = {box.first: 0 for box in boxes}
    wanted = {box.first: axes[box.first][1] * (box.shards // 2) / box.shards for box in boxes}
    cuts: dict[int, int] = {}
    shift = PLACE_BITS + TIE_BITS
    while len(cuts) < len(boxes):
        step = max(0, shift - BIN_BITS)
        cell = F.lit(None).cast("struct<box: int, bin: long>")
        for box in (b for b in boxes if b.first not in cuts):
            place = F.col(axes[box.first][0])
            near = box.holds() & (place >= low[box.first]) & (place < low[box.first] + (1 << shift))
            bin_ = F.shiftright(place - low[box.first], step).cast("long")
            cell = F.when(near, F.struct(F.lit(box.first).alias("box"), bin_.alias("bin"))).otherwise(cell)
        sums = units.groupBy(cell.alias("cell")).agg(F.sum("bytes").alias("bytes")).where("cell is not null")
        bins: dict[int, list[tuple[int, int]]] = {}
        for r in sums.collect():
            bins.setdefault(r["cell"]["box"], []).append((r["cell"]["bin"], r["bytes"]))
        for box, own in bins.items():
            for number, size in sorted(own):
                if below[box] + size >= wanted[box]:
                    break
                below[box] += size
            start = low[box] + (number << step)
            if size <= slack or step == 0:
                nearer_end = below[box] + size - wanted[box] < wanted[box] - below[box]
                cuts[box] = start + (1 << step) if nearer_end else start
            low[box] = start
        shift = step
    return cuts


def grow_tree(units: DataFrame, shards: int) -> list[Box]:
    """Cut until every box is one shard.  ``units`` has a column per axis, and bytes."""
    total = units.agg(F.sum("bytes")).first()[0] or 0
    boxes = [Box(0, shards)]
    while total and any(box.shards > 1 for box in boxes):
        axes = _widest_axes(units, boxes)
        full = [box for box in boxes if box.shards > 1 and box.first in axes]
        cuts = _medians(units, full, axes, slack=total / shards / 1000)
        grown = [box for box in boxes if box.shards == 1]
        for box in full:
            half, cut = box.shards // 2, (axes[box.first][0], cuts[box.first])
            grown += [Box(box.first, half, (*box.cuts, (*cut, False))),
                      Box(box.first + half, box.shards - half, (*box.cuts, (*cut, True)))]
        boxes = grown
    return boxes


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """Put every document into one of ``shards`` shards of nearly equal bytes.

    Returns a row per input row: ``doc_id``, ``size`` (UTF-8 bytes and one more; 1 for a
    null text), ``text_crc32`` (0 for a null text), ``shard`` from 0 and ``slot``, which
    numbers each shard's rows without gaps.  Copies share a shard unless they hold more
    than a tenth of a shard's bytes.  Null sources and languages have a place of their
    own.  Repeated rows get slots of their own; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialise(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        *[F.pmod(F.xxhash64(F.coalesce(F.col(c).cast("string"), F.lit("\0"))), F.lit(1 << PLACE_BITS)).alias(axis)
          for c, axis in ((source_col, "source"), (lang_col, "lang"))]))
    total = rows.agg(F.sum("size")).first()[0] or 1
    part_of_shard = F.col("bytes") * shards / total
    # At most WHOLE_UNIT texts a shard are split.
    split = rows.groupBy(F.col("text_hash").alias("large")).agg(
        F.sum("size").alias("bytes"), F.min("source").alias("one_source"), F.min("lang").alias("one_lang")
    ).where(part_of_shard * WHOLE_UNIT > 1).select(
        "large", "one_source", "one_lang", F.least(F.ceil(part_of_shard * SMALL_UNIT), F.lit(BINS)).alias("pieces"))
    piece = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("pieces")), F.lit(0))
    rows = rows.join(F.broadcast(split), F.col("text_hash") == F.col("large"), "left").select(
        "doc_id", "size", "text_crc32", "text_hash", piece.alias("piece"), F.xxhash64("text_hash", piece).alias("unit"),
        F.coalesce("one_source", "source").alias("source"), F.coalesce("one_lang", "lang").alias("lang"))
    merged = rows.groupBy("unit", "text_hash", "piece").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("n"), *[F.min(axis).alias(axis) for axis in AXES])
    tie = F.shiftleft(F.shiftrightunsigned("text_hash", 64 - TIE_BITS + BIN_BITS), BIN_BITS) + F.col("piece")
    size_place = F.least(F.floor(F.log2("size") * (1 << PLACE_BITS - 5)), F.lit((1 << PLACE_BITS) - 1)).cast("long")
    places = {axis: F.shiftleft(size_place if axis == "size" else F.col(axis).cast("long"), TIE_BITS) + tie for axis in AXES}
    units = materialise(merged.select("unit", "n", "bytes", *[p.alias(axis) for axis, p in places.items()]))
    placed = units.select("unit", "n", _box_of(grow_tree(units, shards)).alias("shard"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(NUMBERED_PARTS)).cast("int")
    placed_rows = materialise(
        attach_groups(rows.select("doc_id", "size", "text_crc32", "unit"), placed, "unit", "n", "doc_id", ["shard"])
        .select("doc_id", "size", "text_crc32", "shard", part.alias("part")))
    return number_slots(placed_rows)


def number_slots(rows: DataFrame) -> DataFrame:
    """Add ``slot``, gapless in each ``shard``, numbering the parts of a shard apart."""
    counts = sorted((r["shard"], r["part"], r["n"]) for r in
                    rows.groupBy("shard", "part").agg(F.count("*").alias("n")).collect())
    starts, last, offset = [], None, 0
    for shard, part, n in counts:
        offset = offset if shard == last else 0
        starts.append((shard, part, offset))
        last, offset = shard, offset + n
    offsets = rows.sparkSession.createDataFrame(starts, T.StructType.fromDDL("shard int, part int, offset long"))
    order = Window.partitionBy("shard", "part").orderBy("doc_id")
    return (rows.withColumn("rank", F.row_number().over(order)).join(F.broadcast(offsets), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("rank") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of equal bytes."""
    return shard_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
