"""Benchmark passages in documents, by a prefix-filtered containment join.

Both sides are sequences of words.  A window of a benchmark item can stand in a
document only where its rarest word stands, so the join needs no more than that
one prefix word of each window, ordered by rarity over all documents.  It gives
a few candidate places; length and position bounds drop those that would
stick out of the document, and the rest are compared word by word.
Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.session import Scratch

WINDOW = 10                     # words
BROADCAST_ROWS = 1_000_000      # prefix rows of some 40 bytes; more are joined by a shuffle
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and letters parts words.
SEPARATORS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())


def words(text: Column) -> Column:
    """The words of a text in order, with A-Z lower-cased; none for null."""
    parted = F.translate(F.coalesce(text, F.lit("")), UPPER + SEPARATORS, LOWER + " " * len(SEPARATORS))
    return F.array_remove(F.split(parted, " "), "")


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """``(window_id, window, items)``: the distinct windows of all items and the items that hold them."""
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
    last = F.greatest(F.size("w") - size + 1, F.lit(1))
    return (items.select("item_id", "w", F.explode(F.sequence(F.lit(1), last)).alias("start"))
            .select("item_id", F.slice("w", F.col("start"), F.lit(size)).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items"))
            .select(F.xxhash64("window").alias("window_id"), "window", "items"))


def _small(table: DataFrame) -> DataFrame:
    """Broadcast a written table if its row count allows; else leave the join to a shuffle."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, items``.

    A window is ``size`` consecutive words of an item, or the whole of a
    shorter item.  ``n_hit`` counts the document's words inside any occurrence
    of a window, ``items`` holds the ids of the items with one.  Null and empty
    texts have no words and hit nothing, on either side, nor does anything with an empty benchmark; items without an id
    count as hits but can't be listed.  doc_id must be unique; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    tokens = scratch.keep(docs.select("doc_id", words(F.col("text")).alias("w")))
    windows = scratch.keep(benchmark_windows(benchmark.select("item_id", "text"), size))

    # The rarest word of each window, over all documents.
    vocabulary = scratch.keep(windows.select(F.explode("window").alias("word")).distinct())
    counted = scratch.keep(tokens.select(F.explode("w").alias("word")).join(_small(vocabulary), "word")
                           .groupBy("word").agg(F.count("*").alias("n")))
    placed = windows.select("window_id", F.size("window").alias("length"), F.posexplode("window").alias("at", "word"))
    prefix = scratch.keep(
        placed.join(_small(counted), "word")    # a window with a word that no document holds can't occur
        .groupBy("window_id", "length").agg(F.min(F.struct("n", "word", "at")).alias("p"), F.count("*").alias("known"))
        .where("known = length").select("window_id", "length", F.col("p.word").alias("word"), F.col("p.at").alias("at")))

    places = (tokens.select("doc_id", F.size("w").alias("n_words"), F.posexplode("w").alias("pos", "word"))
              .join(_small(prefix), "word")
              .select("doc_id", (F.col("pos") - F.col("at")).alias("start"), "length", "window_id", "n_words")
              .where("start >= 0 and start + length <= n_words"))
    candidates = places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "window_id")).alias("c"))
    equal = F.filter("c", lambda c: F.xxhash64(F.slice("w", c["start"] + 1, c["length"])) == c["window_id"])
    likely = scratch.keep(tokens.join(candidates, "doc_id", "left")
                          .select("doc_id", F.size("w").alias("n_words"), F.transform(equal, lambda c: F.struct(
                              c["start"].alias("start"), c["window_id"].alias("window_id"),
                              F.slice("w", c["start"] + 1, c["length"]).alias("window"))).alias("hits")))

    found = (likely.select("doc_id", F.explode("hits").alias("hit")).select("doc_id", "hit.*")
             .join(windows, ["window_id", "window"]))
    span = F.struct("start", (F.col("start") + F.size("window")).alias("end"))
    by_doc = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(span)).alias("spans"),
                                         F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda a, x: F.struct(F.greatest(a["end"], x["end"]).alias("end"),
                              (a["n"] + F.greatest(x["end"] - F.greatest(x["start"], a["end"]), F.lit(0))).alias("n")),
        lambda a: a["n"])
    return (likely.select("doc_id", "n_words")
            .join(by_doc.select("doc_id", covered.alias("n_hit"), "items"), "doc_id", "left")
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<long>")).alias("items")))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in whose."""
    found = find_benchmark_passages(spark.read.parquet(f"{base_dir}/documents.parquet"),
                                    spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    names = F.array_sort(F.col("items").cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
