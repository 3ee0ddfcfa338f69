"""Find and remove benchmark passages in training documents.

A benchmark item is cut into windows of ten words (an item of fewer words is one window).
Documents are compared with all windows in one pass over their text, with built-in
functions only:

* A document is cut into blocks of five words, side by side.  Any window of ten words in
  it holds at least one whole block, so a block that occurs nowhere in the benchmark rules
  out all windows around it.  Blocks are looked up by hash in the set of the benchmark's
  five-word sequences.
* Around each block that passes, the words of the block before and after are compared
  with the windows themselves, in full.

The set is broadcast if it has at most ``BROADCAST_ROWS`` rows and joined by shuffle
otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dunning.llm.common import ascii_lower, materialise, read_table

#: Java patterns of words and of what separates them: all ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORDS = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
BROADCAST_ROWS = 1_000_000


def _spaced(text: Column) -> Column:
    """The lower-cased words, each followed by one space."""
    words = F.regexp_replace(F.concat(ascii_lower(text), F.lit(" ")), SEPARATORS, " ")
    return F.when(words.startswith(" "), F.substr(words, F.lit(2))).otherwise(words)


def _sequences(words: Column, length: Column | int) -> Column:
    """All sequences of ``length`` neighbouring words, each followed by a space."""
    size = length if isinstance(length, Column) else F.lit(length)
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array())
    return F.transform(starts, lambda i: F.concat(F.concat_ws(" ", F.slice(words, i, size)), F.lit(" ")))


def _bounded(df: DataFrame) -> DataFrame:
    """Broadcast a materialised table if its number of rows allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Distinct ``(item_id, window, length)`` of all items that have words."""
    words = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(WORDS), F.lit(0))
    items = items.select(F.col(id_col).cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    return items.select("item_id", "length", F.explode(_sequences(F.col("words"), F.col("length"))).alias("window")).distinct()


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of a window: ``(doc_id, start, length, item_id)``, start from 0.

    ``docs`` has ``doc_id`` and ``text``; ``windows`` is a materialised result of
    ``benchmark_windows``.
    """
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # at most WINDOW values
    found = None
    for block in sorted({(n + 1) // 2 for n in lengths}):
        own = windows.where((F.floor((F.col("length") + 1) / 2)) == block)
        parts = F.regexp_extract_all("window", F.lit(WORDS), F.lit(0))
        known = materialise(own.select(F.explode(_sequences(parts, block)).alias("known"))
                            .select(F.xxhash64("known").alias("known")).distinct())
        blocks = F.regexp_extract_all(F.col("spaced"), F.lit(rf"(?:[^ ]++ ){{1,{block}}}"), F.lit(0))
        near = F.transform("blocks", lambda text, i: F.struct(
            F.xxhash64(text).alias("print"), (i * block - F.when(i > 0, F.lit(block)).otherwise(0)).alias("first"),
            F.concat(F.when(i > 0, F.get("blocks", i - 1)).otherwise(""), text,
                     F.coalesce(F.get("blocks", i + 1), F.lit(""))).alias("around")))
        places = (
            docs.select("doc_id", _spaced(F.col("text")).alias("spaced")).select("doc_id", blocks.alias("blocks"))
            .select("doc_id", F.explode(near).alias("near")).select("doc_id", "near.*")
            .join(_bounded(known), F.col("print") == F.col("known"), "left_semi"))
        words = F.regexp_extract_all("around", F.lit(WORDS), F.lit(0))
        for length in [n for n in lengths if (n + 1) // 2 == block]:
            candidates = places.select("doc_id", "first", F.posexplode(_sequences(words, length)).alias("at", "text"))
            hits = candidates.join(
                _bounded(own.where(F.col("length") == length)), F.col("text") == F.col("window")
            ).select("doc_id", (F.col("first") + F.col("at")).alias("start"), "length", "item_id")
            found = hits if found is None else found.union(hits)
    return found if found is None else found.distinct()


def score_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Words of each document that lie inside a benchmark window.

    Returns a row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``n_items`` (items
    with a window in the document), ``items`` (their ids, sorted as text, comma-joined)
    and ``contaminated``.  Null and empty texts have no words; items without words match
    nothing; an item without an id counts but is not named.  Rows that share an id share
    their hits, and rows without an id are reported clean.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    counted = docs.select("doc_id", n_words.alias("n_words"))
    found = find_windows(docs, materialise(benchmark_windows(items)))
    if found is None:
        return counted.select("*", F.lit(0).cast("long").alias("n_hit"), F.lit(0).cast("long").alias("n_items"),
                              F.lit("").alias("items"), F.lit(False).alias("contaminated"))
    found = materialise(found)
    covered = found.select("doc_id", "start", "length").distinct().select(
        "doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word")).distinct()
    hits = covered.groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    named = found.select("doc_id", "item_id").distinct().groupBy("doc_id").agg(
        F.count("*").alias("n_items"), F.array_join(F.array_sort(F.collect_list("item_id")), ",").alias("items"))
    return counted.join(hits, "doc_id", "left").join(named, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"), F.coalesce("items", F.lit("")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark contamination of every document."""
    scores = score_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return scores.select("doc_id", "n_words", "n_hit", "n_items",
                         F.sha2(F.col("items").cast("binary"), 256).alias("items_sha256"), "contaminated")
