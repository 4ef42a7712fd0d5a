"""Shewhart charts for variables: X-bar, S and R limits for every series at once.

All functions take a subgroup table (see `subgroups.series_subgroups`) with
columns keys, group_idx, n_rows, X, S, R and return one row per series.  Means
of subgroup statistics are unweighted; a one-row subgroup enters the mean of X
but not the means of S or R.  Limits are rounded with `r4` after the centre
line is rounded, as the statistics table stores them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latchart.functions.rounding import r4
from latchart.operators.subgroups import join_series
from latchart.session import materialize


def _inside(lcl: str, ucl: str) -> Column:
    return (F.col("X") > F.col(lcl)) & (F.col("X") < F.col(ucl))


def xbar_trial_limits(sub: DataFrame, keys: Sequence[str], a3: float) -> DataFrame:
    """Trial X-bar limits from S: cl = r4(mean X), sbar = r4(mean S), cl -/+ A3*sbar."""
    return (
        sub.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("subgroups"),
             r4(F.avg("X")).alias("cl"), r4(F.avg("S")).alias("sbar"))
        .withColumn("ucl", r4(F.col("cl") + F.lit(a3) * F.col("sbar")))
        .withColumn("lcl", r4(F.col("cl") - F.lit(a3) * F.col("sbar")))
    )


def xbar_phases(sub: DataFrame, keys: Sequence[str], a3: float) -> DataFrame:
    """Trial limits and limits revised once, side by side, one row per series.

    Revision keeps the subgroups strictly inside the trial limits (unrounded X
    against rounded limits) and forms the limits again from them; when none
    remain the revised limits are NULL.  Columns: keys, subgroups, trial_cl,
    trial_sbar, trial_ucl, trial_lcl, kept, out_subgroups, rev_cl, rev_sbar,
    rev_ucl, rev_lcl.

    Subgroups meet the one row of limits of their series without being sorted.
    """
    trial = xbar_trial_limits(sub, keys, a3).select(
        *keys, "subgroups",
        F.col("cl").alias("trial_cl"), F.col("sbar").alias("trial_sbar"),
        F.col("ucl").alias("trial_ucl"), F.col("lcl").alias("trial_lcl"))
    inside = _inside("trial_lcl", "trial_ucl")
    outside = (F.col("X") <= F.col("trial_lcl")) | (F.col("X") >= F.col("trial_ucl"))
    judged = join_series(sub.select(*keys, "X", "S"), trial, keys)
    wide = (
        judged.groupBy(*keys, "subgroups", "trial_cl", "trial_sbar", "trial_ucl", "trial_lcl")
        .agg(F.count(F.when(inside, True)).alias("kept"),
             F.count(F.when(outside, True)).alias("out_subgroups"),
             r4(F.avg(F.when(inside, F.col("X")))).alias("rev_cl"),
             r4(F.avg(F.when(inside, F.col("S")))).alias("rev_sbar"))
        .withColumn("rev_ucl", r4(F.col("rev_cl") + F.lit(a3) * F.col("rev_sbar")))
        .withColumn("rev_lcl", r4(F.col("rev_cl") - F.lit(a3) * F.col("rev_sbar")))
    )
    return wide


def stack_phases(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Two rows per series from `xbar_phases`: qcc_tp 'D' (trial) and 'M' (revised).

    Built with `inline` over a two-element array, so the wide table is read once.
    """
    def phase(tag, prefix):
        return F.struct(F.lit(tag).alias("qcc_tp"), F.col(f"{prefix}_ucl").alias("ucl"),
                        F.col(f"{prefix}_cl").alias("cl"), F.col(f"{prefix}_lcl").alias("lcl"))

    return wide.select(*keys, F.inline(F.array(phase("D", "trial"), phase("M", "rev"))))


def s_chart_limits(sub: DataFrame, keys: Sequence[str], b3: float, b4: float) -> DataFrame:
    """S chart: cl = Sbar = r4(mean S), limits r4(B3*Sbar), r4(B4*Sbar); counts subgroups with an S."""
    return (
        sub.groupBy(*keys)
        .agg(F.count("S").alias("subgroups"), r4(F.avg("S")).alias("cl"))
        .withColumn("lcl", r4(F.lit(b3) * F.col("cl")))
        .withColumn("ucl", r4(F.lit(b4) * F.col("cl")))
    )


def r_chart_limits(sub: DataFrame, keys: Sequence[str], d3: float, d4: float) -> DataFrame:
    """R chart: cl = Rbar = r4(mean R), limits r4(D3*Rbar), r4(D4*Rbar); counts subgroups with an R."""
    return (
        sub.groupBy(*keys)
        .agg(F.count("R").alias("subgroups"), r4(F.avg("R")).alias("cl"))
        .withColumn("lcl", r4(F.lit(d3) * F.col("cl")))
        .withColumn("ucl", r4(F.lit(d4) * F.col("cl")))
    )


def xbar_r_limits(sub: DataFrame, keys: Sequence[str], a2: float) -> DataFrame:
    """X-bar limits from ranges: cl = r4(mean X), rbar = r4(mean R), cl -/+ A2*rbar."""
    return (
        sub.groupBy(*keys)
        .agg(r4(F.avg("X")).alias("cl"), r4(F.avg("R")).alias("rbar"))
        .withColumn("ucl", r4(F.col("cl") + F.lit(a2) * F.col("rbar")))
        .withColumn("lcl", r4(F.col("cl") - F.lit(a2) * F.col("rbar")))
    )


def estimate_sigma(sub: DataFrame, keys: Sequence[str], d2: float, c4: float) -> DataFrame:
    """Process deviation estimated as Rbar/d2 and as Sbar/c4 (both rounded first)."""
    return (
        sub.groupBy(*keys)
        .agg(r4(F.avg("R")).alias("rbar"), r4(F.avg("S")).alias("sbar"))
        .withColumn("sigma_r", r4(F.col("rbar") / F.lit(d2)))
        .withColumn("sigma_s", r4(F.col("sbar") / F.lit(c4)))
    )


def chart_points(sub: DataFrame, limits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each subgroup with its series' limits and an out-of-control flag (X <= lcl or X >= ucl).

    `limits` holds keys, lcl, cl, ucl; x and s are the rounded subgroup mean and
    deviation, the flag is judged on the unrounded mean.
    """
    return (
        sub.join(limits, list(keys))
        .withColumn("out", (F.col("X") <= F.col("lcl")) | (F.col("X") >= F.col("ucl")))
        .withColumn("x", r4(F.col("X")))
        .withColumn("s", r4(F.col("S")))
    )


def xbar_until_stable(sub: DataFrame, keys: Sequence[str], a3: float) -> DataFrame:
    """X-bar limits revised until no kept subgroup falls outside them.

    Each round keeps the subgroups strictly inside the current limits (among
    those kept so far) and, if any were dropped, forms the limits again from
    them.  The kept set after a round is the intersection of all intervals
    used so far, so per series only that interval, the kept count and the
    limits are carried from round to round; the subgroup table itself is
    checkpointed once and re-read.  Each round is one distributed pass over
    the subgroups of the series still changing; the small per-series state is
    checkpointed so the plan does not grow with the number of rounds.  Without
    a shared checkpoint folder the same plan runs on lineage alone.
    Columns: keys, rounds, kept, ucl, cl, lcl.
    """
    keys = list(keys)
    base = materialize(sub.select(*keys, "X", "S"))
    trial = xbar_trial_limits(base, keys, a3)
    state = trial.select(
        *keys, F.lit(0).alias("rounds"), F.col("subgroups").alias("kept"), "ucl", "cl", "lcl",
        F.lit(float("-inf")).alias("lo"), F.lit(float("inf")).alias("hi"),
        F.col("ucl").isNull().alias("done"),
    )
    state = materialize(state)
    while state.where(~F.col("done")).limit(1).count() > 0:
        active = state.where(~F.col("done")).select(
            *keys, F.greatest("lo", "lcl").alias("nlo"), F.least("hi", "ucl").alias("nhi"))
        inside = (F.col("X") > F.col("nlo")) & (F.col("X") < F.col("nhi"))
        step = (base.join(active, keys)
                .groupBy(*keys, "nlo", "nhi")
                .agg(F.count(F.when(inside, True)).alias("nkept"),
                     r4(F.avg(F.when(inside, F.col("X")))).alias("ncl"),
                     r4(F.avg(F.when(inside, F.col("S")))).alias("nsbar")))
        s = state.join(step, keys, "left")
        changed = F.col("nkept").isNotNull() & (F.col("nkept") != F.col("kept"))
        ncl = F.col("ncl")
        nucl = r4(ncl + F.lit(a3) * F.col("nsbar"))
        nlcl = r4(ncl - F.lit(a3) * F.col("nsbar"))
        state = s.select(
            *keys,
            F.when(changed, F.col("rounds") + 1).otherwise(F.col("rounds")).alias("rounds"),
            F.when(changed, F.col("nkept")).otherwise(F.col("kept")).alias("kept"),
            F.when(changed, nucl).otherwise(F.col("ucl")).alias("ucl"),
            F.when(changed, ncl).otherwise(F.col("cl")).alias("cl"),
            F.when(changed, nlcl).otherwise(F.col("lcl")).alias("lcl"),
            F.when(changed, F.col("nlo")).otherwise(F.col("lo")).alias("lo"),
            F.when(changed, F.col("nhi")).otherwise(F.col("hi")).alias("hi"),
            (F.col("done") | ~changed | nucl.isNull() | nlcl.isNull()).alias("done"),
        )
        state = materialize(state)
    return state.select(*keys, F.col("rounds").cast("int").alias("rounds"),
                        F.col("kept").cast("long").alias("kept"), "ucl", "cl", "lcl")
