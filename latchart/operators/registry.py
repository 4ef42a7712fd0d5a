"""Screen registry operators: which screens are new, renamed or conflicting.

A screen in the log is matched to the registry on chain_id, app_id and
page_type only; page_name takes no part, so a renamed screen is not new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latchart.schema import KEYS

MATCH_KEYS = ["chain_id", "app_id", "page_type"]


def distinct_keys(df: DataFrame) -> DataFrame:
    """Distinct screens (the four key columns) of a frame."""
    return df.select(*KEYS).distinct()


def anti_join_new_keys(seen: DataFrame, registry: DataFrame) -> DataFrame:
    """Screens of `seen` whose (chain_id, app_id, page_type) is in no registry row.

    Registry rows with a NULL in those columns match nothing (plain equality).
    The registry side is reduced to its distinct match keys before the join.
    """
    reg = registry.select(*MATCH_KEYS).where(
        F.col("chain_id").isNotNull() & F.col("app_id").isNotNull()
        & F.col("page_type").isNotNull()).distinct()
    return seen.join(reg, MATCH_KEYS, "left_anti")


def renamed_screens(clean_log: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry screens that the log shows under another page_name, with the log's row counts."""
    log_names = clean_log.groupBy(*MATCH_KEYS, F.col("page_name").alias("log_name")).agg(
        F.count(F.lit(1)).alias("log_rows"))
    reg = registry.select(*MATCH_KEYS, F.col("page_name").alias("registry_name")).distinct()
    return (reg.join(log_names, MATCH_KEYS)
            .where(~F.col("registry_name").eqNullSafe(F.col("log_name")))
            .select(*MATCH_KEYS, "registry_name", "log_name", "log_rows"))


def key_conflicts(registry: DataFrame) -> DataFrame:
    """(chain_id, app_id) groups holding several (page_name, page_type) pairs, or repeated rows.

    Distinct pairs and distinct rows are counted over structs, so NULL counts
    as a value.
    """
    return (
        registry.groupBy("chain_id", "app_id")
        .agg(F.count(F.lit(1)).alias("registry_rows"),
             F.count_distinct(F.struct("page_name", "page_type")).alias("variants"),
             F.count_distinct(F.struct(*registry.columns)).alias("_distinct"))
        .select("chain_id", "app_id", "registry_rows", "variants",
                (F.col("registry_rows") - F.col("_distinct")).alias("repeated"))
        .where((F.col("variants") > 1) | (F.col("repeated") > 0))
    )
