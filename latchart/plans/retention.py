"""Keeping the archive bounded: old days become small summaries per screen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.operators.cleaning import months_before, to_date
from latchart.plans.daily import ARCHIVE_SCHEMA
from latchart.schema import KEYS
from latchart.sinks.files import empty_folders, write_partitions

SUMMARY_SCHEMA = "log_date date, " + ", ".join(f"{key} string" for key in KEYS) + ", cnt long, sum_v double, sumsq_v double, min_v double, max_v double"


def store_summaries(spark: SparkSession, archive_path: str, summary_path: str, as_of, months: int) -> None:
    """Summarise the archived days on or before `as_of` less `months` that have no summary yet."""
    last = months_before(to_date(as_of), months)
    empty = spark.createDataFrame([], SUMMARY_SCHEMA)
    write_partitions(empty, summary_path, "log_date")  # the table exists from now on
    known = spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path).select("log_date").distinct()
    old = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path).where(F.col("log_date") <= F.lit(last)).join(known, "log_date", "left_anti")
    v = F.col("loading_time")
    summaries = old.groupBy("log_date", *KEYS).agg(
        F.count("*").alias("cnt"), F.sum(v).alias("sum_v"), F.sum(v * v).alias("sumsq_v"), F.min(v).alias("min_v"), F.max(v).alias("max_v"))
    write_partitions(summaries, summary_path, "log_date")


def clear_summarised_days(spark: SparkSession, archive_path: str, summary_path: str) -> None:
    """Replace the raw rows of every summarised day by none."""
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)
    days = spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path).select("log_date").distinct()
    left = archive.select("log_date").distinct().join(days, "log_date").collect()  # calendar days
    empty_folders(archive.drop("log_date"), [f"{archive_path}/log_date={row.log_date}" for row in left])


def retire_days(spark: SparkSession, archive_path: str, summary_path: str, as_of, months: int) -> DataFrame:
    """Summarise old days, then delete their raw rows; returns all stored summaries.

    A day is summarised once, as a whole, and deleted only when its summary is
    stored.  So a run that stopped anywhere is completed by the next one, which
    never summarises what is left of a half-deleted day.  Rows that reach a
    retired day later are deleted without a summary: `months` must exceed the
    delay of late rows.
    """
    store_summaries(spark, archive_path, summary_path, as_of, months)
    clear_summarised_days(spark, archive_path, summary_path)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(summary_path).select("log_date", *KEYS, "cnt", "sum_v", "sumsq_v", "min_v", "max_v")
