"""The corpus pipeline: from raw documents to shuffled training shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from latchart.llm.decontamination import drop_leaking_documents
from latchart.llm.near_duplicates import drop_near_duplicates
from latchart.llm.sharding import shard_documents
from latchart.llm.source_mixing import mixed_documents
from latchart.llm.staging import staged
from latchart.llm.toxicity import drop_toxic_documents


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic."""
    return drop_toxic_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them."""
    return mixed_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def sharded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All rows with their shard and slot."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table after all stages; each stage is written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
