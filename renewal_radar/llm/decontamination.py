"""Finds benchmark passages in training texts and removes them.

A benchmark item's windows of ten consecutive words are normalised, hashed and sent
to every task as a set. Every window of a text is hashed and looked up there, without
being written out. Only windows with a known hash go on, to be confirmed on their words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewal_radar.llm.tables import read_table

WINDOW = 10
#: Hashes that are sent to every task, at most (about 200 MB). For a larger benchmark all windows are shuffled.
MOST_HASHES = 8_000_000
#: Passages that are sent to every task for confirming, at most. Beyond that, windows with a known hash are shuffled.
MOST_PASSAGES = 200_000

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = GAP.replace("[", "[^")


def words_of(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.coalesce(F.array_remove(F.split(lowered, f"{GAP}+"), ""), F.array().cast("array<string>"))


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each distinct window of the benchmark: passage (its words), length and items (the ids of items that hold it)."""
    words = benchmark.select(F.col("item_id").cast("string"), words_of(F.col("text")).alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = words.select("item_id", length.alias("length"), F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("passage"))
    return windows.groupBy("passage", "length").agg(F.collect_set("item_id").alias("items"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where benchmark passages occur: doc_id, n_words, hit_words (ascending word numbers from 1) and items.

    A passage is a window of ``window`` consecutive words of an item; an item of fewer words
    is one window. ``items`` holds the ids, as text, of all items with a window in the text.
    Null texts, and texts and items without words, have no hits. Rows that repeat both doc_id
    and number of words come back as one. Items without an id mark words but aren't listed.
    """
    windows = item_windows(benchmark, window).withColumn("hash", F.xxhash64("passage"))
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most ``window`` numbers
    docs = docs.select("doc_id", words_of(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    if not lengths:
        return docs.select("doc_id", "n_words", F.array().cast("array<int>").alias("hit_words"), F.array().cast("array<string>").alias("items")).distinct()
    hashes = windows.select("hash").distinct()
    n_hashes = hashes.count()
    # Place 0 stands for the text itself, which keeps texts without hits. Its hash only spreads these rows.
    places = docs.withColumn("size", F.explode(F.array(*map(F.lit, lengths)))).withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.greatest(F.col("n_words") - F.col("size") + 1, F.lit(0))))
    )
    here = F.slice("words", F.greatest("start", F.lit(1)), F.col("size"))
    places = places.withColumn("hash", F.when(F.col("start") > 0, F.xxhash64(here)).otherwise(F.xxhash64("doc_id", "n_words")))
    if n_hashes <= MOST_HASHES:
        known = F.broadcast(hashes.withColumn("known", F.lit(True)))
        places = places.join(known, "hash", "left").where("known OR start = 0")
    rows = places.select("doc_id", "n_words", "start", "hash", F.when(F.col("start") > 0, here).alias("passage"))
    matched = rows.join(F.broadcast(windows) if n_hashes <= MOST_PASSAGES else windows, ["hash", "passage"], "left").where("length IS NOT NULL OR start = 0")
    covered = F.when(F.col("length").isNotNull(), F.sequence("start", F.col("start") + F.col("length") - 1))
    return matched.groupBy("doc_id", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(covered)))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )


def without_passages(docs: DataFrame, hits: DataFrame) -> DataFrame:
    """``docs`` with the hit words, and what separates them from the next word, cut out of the texts."""
    cut = hits.where(F.size("hit_words") > 0).select("doc_id", F.col("hit_words").alias("__cut")).dropDuplicates(["doc_id"])
    lead = F.regexp_extract("text", f"^{GAP}*", 0)
    pieces = F.regexp_extract_all("text", F.lit(f"{WORD}+{GAP}*"), F.lit(0))
    rest = F.filter(pieces, lambda _, i: ~F.array_contains("__cut", i + 1))
    text = F.when(F.col("__cut").isNull(), F.col("text")).otherwise(F.concat(lead, F.array_join(rest, "")))
    return docs.join(cut, "doc_id", "left").withColumn("text", text).select(*docs.columns)


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` without any benchmark passage."""
    hits = benchmark_hits(docs, benchmark, window).where(F.size("hit_words") > 0).select("doc_id")
    return docs.join(hits, "doc_id", "left_anti").select(*docs.columns)


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the words and benchmark items that it has in common with the benchmark."""
    hits = benchmark_hits(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return hits.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
