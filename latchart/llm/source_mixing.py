"""Mixing document sources to target weights by weighted sampling without replacement.

Every document draws an exponential key whose rate is its quality weight; in
key order, documents of a source are a weighted random sample at every length.
Sources above their size are repeated: whole epochs first, then the sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latchart.llm.ordered import uniform, with_running_total
from latchart.llm.staging import staged

#: No source, and so no document, is taken more often.
MOST_EPOCHS = 3
#: Source weights in code point order of the names, repeating.
SOURCE_WEIGHTS = (1, 2, 3)
#: Sampling weights of documents labelled good, unlabelled and labelled poor.
QUALITY_WEIGHTS = {"good": 2.0, "unlabelled": 1.0, "poor": 0.5}
SEED = 20260


def source_targets(sources: DataFrame) -> DataFrame:
    """`sources` (source, source_size) with the words to take from each.

    All words are shared out by weight.  A source stops at MOST_EPOCHS times its
    size and the others share the rest, which comes to one common level of
    target per weight: the largest level that any order of filling leaves.
    One row for each source meets in one task here.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), (rank % len(SOURCE_WEIGHTS) + 1).cast("int"))
    capped = sources.withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_EPOCHS)
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    ahead = F.coalesce(F.sum("most").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = capped.withColumn("level", (F.sum("source_size").over(Window.partitionBy()) - ahead) / rest)
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size", F.least(F.col("most").cast("double"), level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How often the mix takes each document.

    `docs` has doc_id, text and source; `labels` has doc_id and quality (0 or
    1), which sets sampling weights.  Other columns are ignored.  Returns for
    each row of `docs`: doc_id, text_hash, source, size (words), source_size, target
    (words wanted of its source), copies and taken (copies times size).  The last
    sampled document is taken if that brings its source nearer to the target.

    Null texts have size 0; null sources form one source, in the last place.
    Rows that agree in doc_id, source and text are treated alike.  Reruns agree.
    """
    quality = labels.where("doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rate = F.when(F.col("quality") > 0, QUALITY_WEIGHTS["good"]).when(F.col("quality") == 0, QUALITY_WEIGHTS["poor"]).otherwise(QUALITY_WEIGHTS["unlabelled"])
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", size.alias("size")).join(quality, "doc_id", "left")
    key = -F.log(uniform("doc_id", "text_hash", seed=SEED)) / rate
    rows = staged(rows.select("doc_id", "text_hash", "source", "size", (1 - F.exp(-key)).alias("draw")))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"))).withColumnRenamed("source", "_source")
    rows = with_running_total(rows, "source", "draw", "size", "drawn", ties=("doc_id", "text_hash"))
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(1))
    sampled = F.col("drawn") - F.col("size") / 2 < F.col("target") - epochs * F.col("source_size")
    rows = rows.withColumn("copies", (epochs + sampled.cast("int")).cast("int"))
    return rows.select("doc_id", "text_hash", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` as often as the mix takes them, with their columns unchanged.

    Equal rows are taken equally often.
    """
    taken = mix_sources(docs, labels).where("copies > 0").groupBy(F.struct("doc_id", "text_hash", "source").alias("key")).agg(F.max("copies").alias("copies"))
    rows = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text_hash"), "source").alias("key"), F.struct("*").alias("row"))
    return rows.join(taken, "key").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def documents_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
