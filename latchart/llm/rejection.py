"""Removing judged rows from a table whose ids may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_text_hash(docs: DataFrame) -> DataFrame:
    """doc_id and text of `docs` with `text_hash`; both together tell rows apart."""
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))


def without_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` without the rows that agree with a row of `rejected` in doc_id and text_hash; null ids are equal."""
    gone = rejected.select(F.col("doc_id").alias("_gone_id"), F.col("text_hash").alias("_gone_text")).distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["_gone_id"]) & (F.xxhash64(docs["text"]) == gone["_gone_text"]), "left_anti")
