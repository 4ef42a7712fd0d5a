"""Approved latency standards: limits from standards and standards against the log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latchart.functions import factors
from latchart.functions.rounding import r4
from latchart.operators.charts import xbar_phases
from latchart.operators.cleaning import clean_log, slice_months, to_date
from latchart.operators.registry import MATCH_KEYS
from latchart.operators.subgroups import series_subgroups
from latchart.plans.charting import MIN_ROWS
from latchart.plans.tables import read_table, resolve_as_of
from latchart.session import checkpointed, materialize


def standards_in_force(targets: DataFrame, as_of=None) -> DataFrame:
    """Per (chain_id, app_id, page_type), the standard with the latest set_on (<= as_of).

    Ties go to the larger target_id.  The window runs over the standards
    table, a few versions per screen.
    """
    t = targets if as_of is None else targets.where(F.col("set_on") <= F.lit(to_date(as_of)))
    w = Window.partitionBy(*MATCH_KEYS).orderBy(F.col("set_on").desc(), F.col("target_id").desc())
    return t.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def known_sigma_factor_table(spark: SparkSession) -> DataFrame:
    """Known-sigma factors per subgroup size (three rows), broadcast to the standards."""
    rows = [(n, 3.0 / math.sqrt(n), f["c4"], f["B5"], f["B6"], f["d2"], f["D1"], f["D2"])
            for n, f in sorted(factors.KNOWN_SIGMA.items())]
    return spark.createDataFrame(
        rows, "n int, a double, c4 double, b5 double, b6 double, d2 double, d1 double, d2u double")


def known_sigma(targets: DataFrame, as_of=None) -> DataFrame:
    """X-bar, S and R limits from each screen's standard mean and deviation."""
    spark = targets.sparkSession
    std = standards_in_force(targets, as_of).where(F.col("target_sd").isNotNull())
    j = std.join(F.broadcast(known_sigma_factor_table(spark)),
                 F.col("subgroup_size") == F.col("n"))
    m, s = F.col("target_mean"), F.col("target_sd")

    def chart(name, lcl, cl, ucl):
        return F.struct(F.lit(name).alias("chart"), r4(lcl).alias("lcl"), r4(cl).alias("cl"),
                        r4(ucl).alias("ucl"))

    charts = F.array(
        chart("xbar", m - F.col("a") * s, m, m + F.col("a") * s),
        chart("S", F.col("b5") * s, F.col("c4") * s, F.col("b6") * s),
        chart("R", F.col("d1") * s, F.col("d2") * s, F.col("d2u") * s),
    )
    return j.select(*MATCH_KEYS, "target_id", F.col("subgroup_size").alias("group_size"),
                    F.inline(charts)).select(*MATCH_KEYS, "target_id", "chart", "group_size",
                                             "lcl", "cl", "ucl")


def known_sigma_limits(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Limits from approved standards; by default the latest standard of each screen."""
    return known_sigma(read_table(spark, data_dir, "screen_targets"), as_of)


def targets_against_log(targets: DataFrame, log: DataFrame, as_of, months: int = 3) -> DataFrame:
    """Each standard in force beside the loading time observed in the run window."""
    std = (standards_in_force(targets, as_of).where(F.col("target_sd").isNotNull())
           .select(*MATCH_KEYS, "target_id", "target_mean", "target_sd"))
    clean = clean_log(slice_months(log, as_of, months))
    obs = clean.groupBy(*MATCH_KEYS).agg(F.count(F.lit(1)).alias("cnt"),
                                         F.avg("loading_time").alias("_mean"),
                                         F.stddev_samp("loading_time").alias("_sd"))
    j = std.join(obs, MATCH_KEYS, "left")
    return j.select(*MATCH_KEYS, "target_id", "target_mean", "target_sd",
                    F.coalesce(F.col("cnt"), F.lit(0)).alias("cnt"),
                    r4(F.col("_mean")).alias("obs_mean"), r4(F.col("_sd")).alias("obs_sd"),
                    r4((F.col("_mean") - F.col("target_mean")) / F.col("target_sd")).alias("shift"))


def targets_vs_observed(spark: SparkSession, data_dir: str, as_of=None,
                        months: int = 3) -> DataFrame:
    """Standards in force against the observed loading time of their screens."""
    log = read_table(spark, data_dir, "page_loads")
    return targets_against_log(read_table(spark, data_dir, "screen_targets"), log,
                               resolve_as_of(log, as_of), months)


def limits_against_standards(targets: DataFrame, log: DataFrame, as_of, months: int = 3) -> DataFrame:
    """Each charted screen's revised X-bar limits beside the limits its standard implies.

    The standard in force on `as_of` (with a deviation) gives, at the chart's
    subgroup size of five, std limits r4(target_mean -/+ 3 * target_sd / sqrt(5)).
    `fits` is true when the revised limits lie inside them; screens are matched
    on chain, screen id and type, whatever the page name.
    """
    from latchart.plans.charting import N, limits_rows

    std = (standards_in_force(targets, as_of).where(F.col("target_sd").isNotNull())
           .select(*MATCH_KEYS, "target_id", "target_mean", "target_sd"))
    half = F.lit(3.0) * F.col("target_sd") / F.lit(math.sqrt(N))
    revised = limits_rows(log, as_of, months).where(F.col("qcc_tp") == "M")
    j = revised.join(std, MATCH_KEYS)
    return j.select(
        "chain_id", "app_id", "page_name", "page_type", "target_id",
        F.col("lcl").alias("rev_lcl"), F.col("cl").alias("rev_cl"), F.col("ucl").alias("rev_ucl"),
        r4(F.col("target_mean") - half).alias("std_lcl"), F.col("target_mean").alias("std_cl"),
        r4(F.col("target_mean") + half).alias("std_ucl"),
    ).withColumn("fits", (F.col("rev_lcl") >= F.col("std_lcl")) & (F.col("rev_ucl") <= F.col("std_ucl")))


def limits_vs_standards(spark: SparkSession, data_dir: str, as_of=None, months: int = 3) -> DataFrame:
    """Revised X-bar limits of each charted screen against its approved standard."""
    log = read_table(spark, data_dir, "page_loads")
    return limits_against_standards(read_table(spark, data_dir, "screen_targets"), log,
                                    resolve_as_of(log, as_of), months)


DRAFTED_BY = "draft from in-control history"


def draft_standards(log: DataFrame, standards_path: str, as_of, months: int = 3) -> DataFrame:
    """Append a standard for each charted screen that has none to the table at `standards_path`.

    Screens are told apart by chain, id and type, whatever their name.  The
    draft takes mean and deviation from the revised X-bar chart at subgroup size
    five; a screen without spread there gets none.  New ids follow the largest
    one, with gaps, so that no task numbers all rows.  Returns the drafts; a
    second run finds none to make.
    """
    spark, day, n = log.sparkSession, to_date(as_of), factors.LOG_SUBGROUP_SIZE
    standards = spark.read.parquet(standards_path)
    sub = materialize(series_subgroups(clean_log(slice_months(log, day, months)), MATCH_KEYS, "loading_time", n, MIN_ROWS))
    charted = xbar_phases(sub, MATCH_KEYS, factors.A3_LOG).where("rev_sbar <> 0")
    last = standards.agg(F.coalesce(F.max("target_id"), F.lit(0))).first()[0]
    drafts = charted.join(standards, MATCH_KEYS, "left_anti").select(
        (F.monotonically_increasing_id() + last + 1).alias("target_id"), *MATCH_KEYS, F.col("rev_cl").alias("target_mean"),
        r4(F.col("rev_sbar") / F.lit(factors.C4_LOG)).alias("target_sd"), F.lit(n).alias("subgroup_size"), F.lit(day).alias("set_on"), F.lit(DRAFTED_BY).alias("approved_by"))
    # The ids are fixed before they are written and returned.
    drafts = checkpointed(drafts)
    drafts.select(*standards.columns).write.mode("append").parquet(standards_path)
    return drafts
