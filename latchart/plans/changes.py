"""What changed in loading times: since when a screen is slower, and which screens moved the mean of a chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latchart.functions.rounding import r4
from latchart.operators.cleaning import clean_log, slice_months
from latchart.operators.shifts import level_shifts
from latchart.plans.charting import MONTHS, log_subgroups
from latchart.plans.tables import read_table, resolve_as_of
from latchart.schema import KEYS


def latency_shift_dates(spark: SparkSession, data_dir: str, as_of=None, months: int = MONTHS) -> DataFrame:
    """Since when each charted screen has been lastingly slower (score above 0) or faster, to trace it to a release."""
    log = read_table(spark, data_dir, "page_loads")
    return level_shifts(log_subgroups(log, resolve_as_of(log, as_of), months), KEYS)


def change_by_screen(log: DataFrame, as_of_a, as_of_b, months: int = 1) -> DataFrame:
    """How much each screen moved its chain's mean loading time from the months up to `as_of_a` to those up to `as_of_b`.

    speed_effect is the part due to the screen's own loading time, mix_effect the
    part due to its share of the accesses.  Over a chain both sum to the change of
    its mean.  A screen without accesses in one window takes its mean from the
    other.  Chains without complete rows in both windows are left out.  A row in
    both windows counts in both.
    """
    def window(as_of, name: str) -> DataFrame:
        return clean_log(slice_months(log, as_of, months)).groupBy(*KEYS).agg(
            F.count("*").alias(f"rows_{name}"), F.sum("loading_time").alias(f"sum_{name}"))

    totals = ["rows_a", "sum_a", "rows_b", "sum_b"]
    screens = window(as_of_a, "a").unionByName(window(as_of_b, "b"), allowMissingColumns=True).groupBy(*KEYS).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in totals))
    # One row for each screen, so a chain is small.
    chain = Window.partitionBy("chain_id")
    screens = screens.withColumns({f"chain_{name}": F.sum(name).over(chain) for name in totals}).where("chain_rows_a > 0 and chain_rows_b > 0")

    def mean(name: str) -> Column:
        return F.when(F.col(f"rows_{name}") > 0, F.col(f"sum_{name}") / F.col(f"rows_{name}"))

    screens = screens.withColumns({
        "mean_a": F.coalesce(mean("a"), mean("b")), "mean_b": F.coalesce(mean("b"), mean("a")),
        "share_a": F.col("rows_a") / F.col("chain_rows_a"), "share_b": F.col("rows_b") / F.col("chain_rows_b")})
    level = F.col("chain_sum_a") / F.col("chain_rows_a") + F.col("chain_sum_b") / F.col("chain_rows_b")
    speed = (F.col("share_a") + F.col("share_b")) / 2 * (F.col("mean_b") - F.col("mean_a"))
    mix = (F.col("share_b") - F.col("share_a")) * (F.col("mean_a") + F.col("mean_b") - level) / 2
    return screens.select(*KEYS, "rows_a", "rows_b", r4(F.col("mean_a"), 6).alias("mean_a"), r4(F.col("mean_b"), 6).alias("mean_b"),
                          r4(speed, 6).alias("speed_effect"), r4(mix, 6).alias("mix_effect"))


def explain_latency_change(spark: SparkSession, data_dir: str, as_of_a="2026-08-31", as_of_b="2026-09-30", months: int = 1) -> DataFrame:
    """Which screens became slower, and where use moved to slower screens, between two periods."""
    return change_by_screen(read_table(spark, data_dir, "page_loads"), as_of_a, as_of_b, months)
