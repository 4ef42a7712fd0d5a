"""Finding benchmark items inside documents by fingerprints of item-sized windows.

Windows start where a shingle of the document also occurs in an item, so every
window that can reach the similarity is looked at and no other.  SimHash
fingerprints within a Hamming radius pass on to the exact comparison of
weighted shingles; a shingle weighs as often as it occurs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.llm.rejection import with_text_hash, without_rows
from latchart.llm.staging import staged

SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: Of 64 fingerprint bits, texts at similarity 0.75 differ in 11 on average, with deviation 3.
RADIUS = 24
#: Item shingles that may be sent to every task (under 100 MB); larger sets are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000


def _with_shingles(rows: DataFrame) -> DataFrame:
    """`rows` with `shingles`, the hashes of all runs of five words in `text`, in order; null without any.

    Explode them with an outer explode only: a filter on `shingles` would be
    pushed below this projection and split the text again for every word.
    """
    spaces = " \t\n\x0b\x0c\r"
    words = F.split(F.btrim(F.lower("text"), F.lit(spaces)), r"[\x20\x09-\x0D]+")
    hashed = rows.withColumn("_words", F.transform(words, lambda x: F.xxhash64(x)))
    runs = F.transform(F.sequence(F.lit(0), F.size("_words") - SHINGLE_WORDS), lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(SHINGLE_WORDS))))
    return hashed.withColumn("shingles", F.when(F.size("_words") >= SHINGLE_WORDS, runs)).drop("_words", "text")


def _times(shingles: Column, one: Column) -> Column:
    return F.size(F.filter(shingles, lambda x: x == one))


def fingerprint(shingles: Column) -> Column:
    """64-bit SimHash: each bit as in the majority of the shingles."""

    def bit(total: Column, at: Column) -> Column:
        ones = F.size(F.filter(shingles, lambda x: F.getbit(x, at) == 1))
        return total.bitwiseOR(F.when(ones * 2 > F.size(shingles), F.call_function("shiftleft", F.lit(1).cast("long"), at)).otherwise(F.lit(0).cast("long")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), bit)


def weighted_similarity(left: Column, right: Column) -> Column:
    """Shared weight of two shingle lists over the weight of their union."""
    shared = F.aggregate(F.array_distinct(left), F.lit(0), lambda total, x: total + F.least(_times(left, x), _times(right, x)))
    return shared / (F.size(left) + F.size(right) - shared)


def _close_windows(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Windows at least 75% like an item, with all columns of `docs` but the text."""
    row = [x for x in docs.columns if x != "text"]
    items = _with_shingles(items.select("item_id", "text").distinct()).withColumnRenamed("shingles", "wanted")
    items = staged(items.withColumn("mark", fingerprint(F.col("wanted"))))
    index = items.select("item_id", F.posexplode("wanted").alias("at", "shingle"))
    if index.limit(BROADCAST_SHINGLES + 1).count() <= BROADCAST_SHINGLES:
        index = F.broadcast(index)
    found = _with_shingles(docs).select(*row, "shingles", F.posexplode_outer("shingles").alias("place", "shingle")).join(index, "shingle")
    # The window on the diagonal of the shared shingle, without what would lie before the text; it is cut to the item's length once that is known.
    start = F.col("place") - F.col("at")
    lengths = items.select("item_id", F.size("wanted").alias("length"), "wanted", "mark")
    windows = found.select(*row, "item_id", F.greatest(start, F.lit(0)).alias("first_word"), F.least(start, F.lit(0)).alias("clipped"), "shingles").join(lengths.select("item_id", "length"), "item_id")
    windows = windows.select(*row, "item_id", "first_word", F.slice("shingles", F.col("first_word") + 1, F.col("length") + F.col("clipped")).alias("window")).distinct()
    close = windows.join(lengths, "item_id").where(F.bit_count(fingerprint(F.col("window")).bitwiseXOR(F.col("mark"))) <= RADIUS)
    return close.withColumn("similarity", weighted_similarity(F.col("window"), F.col("wanted"))).where(F.col("similarity") >= SIMILARITY)


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, exactly or at least 75% alike.

    `docs` has doc_id and text, `items` has item_id and text; other columns are
    ignored.  Returns one row for each pair found: doc_id, item_id, similarity,
    first_word (where the best window starts, from 0) and n_words.  Documents
    without an item are absent.

    Texts that are null or have fewer than five words match nothing.  Rows that
    share an id are judged together and give one row for each item.
    """
    close = _close_windows(docs.select("doc_id", "text"), items)
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("before"), F.size("window").alias("n"))).alias("best")
    return close.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", F.col("best.similarity").alias("similarity"), (-F.col("best.before")).alias("first_word"), (F.col("best.n") + SHINGLE_WORDS - 1).alias("n_words")
    )


def drop_leaking_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a benchmark item."""
    return without_rows(docs, _close_windows(with_text_hash(docs), items))


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
