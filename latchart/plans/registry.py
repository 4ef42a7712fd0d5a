"""Screen registry: register new screens and inspect the registry against the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.functions.text import flag_contains
from latchart.functions.timetext import parse_compact_minutes
from latchart.operators.cleaning import clean_log
from latchart.operators.registry import MATCH_KEYS, anti_join_new_keys, key_conflicts, renamed_screens
from latchart.plans.tables import read_table
from latchart.schema import KEYS
from latchart.session import checkpointed


def new_screens(log: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct screens of the complete log rows that the registry lacks.

    The first access of each new screen is kept as 12-digit yyyyMMddHHmm text,
    the registry's own format, under access_time.
    """
    seen = clean_log(log).groupBy(*KEYS).agg(
        F.date_format(F.min("access_time"), "yyyyMMddHHmm").alias("access_time"))
    return anti_join_new_keys(seen, registry)


def registry_renamed_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered screens that the log shows under another name."""
    log = clean_log(read_table(spark, data_dir, "page_loads"))
    return renamed_screens(log, read_table(spark, data_dir, "screens"))


def first_seen_screens(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last use of every screen in the log and whether the registry knows it."""
    log = read_table(spark, data_dir, "page_loads")
    keyed = log.where(F.col("chain_id").isNotNull() & F.col("app_id").isNotNull()
                      & F.col("page_name").isNotNull() & F.col("page_type").isNotNull())
    usage = keyed.groupBy(*KEYS).agg(F.min("access_time").alias("first_access"),
                                     F.max("access_time").alias("last_access"),
                                     F.count(F.lit(1)).alias("rows"))
    known = (read_table(spark, data_dir, "screens").select(*MATCH_KEYS).distinct()
             .withColumn("registered", F.lit(True)))
    return (usage.join(known, MATCH_KEYS, "left")
            .select(*KEYS, "first_access", "last_access", "rows",
                    F.coalesce(F.col("registered"), F.lit(False)).alias("registered")))


def registry_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry entries breaking the (chain_id, app_id) key."""
    return key_conflicts(read_table(spark, data_dir, "screens"))


def flag_page_name_contains(spark: SparkSession, data_dir: str, text: str = "조회") -> DataFrame:
    """Each registry row with a flag: does its page_name contain `text`."""
    reg = read_table(spark, data_dir, "screens")
    return reg.select("chain_id", "app_id", "page_name",
                      flag_contains("page_name", text).alias("has_text"))


def parse_registry_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry's first-access text read as timestamps; bad text gives NULL."""
    reg = read_table(spark, data_dir, "screens")
    return reg.select("chain_id", "app_id", "page_type", "access_time",
                      parse_compact_minutes("access_time").alias("first_access"))
