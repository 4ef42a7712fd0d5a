"""Attribute control charts (p, np, c, u) for inspected lots.

Line-level centre lines come from one aggregation; per-lot limits come from
joining that small table back to the lots, so no window holds a whole line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latchart.functions.rounding import r4


def usable_defectives(df: DataFrame) -> DataFrame:
    """Lots with a whole number of units (at least 1) and 0 <= defectives <= units."""
    u, d = F.col("units_inspected"), F.col("defectives")
    return df.where(u.isNotNull() & d.isNotNull() & ~F.isnan(u) & (u >= 1) & (u == F.floor(u))
                    & (d >= 0) & (d <= u))


def usable_defects(df: DataFrame, positive_units: bool) -> DataFrame:
    """Lots with a non-negative defect count and known units (above 0 when required)."""
    u, c = F.col("units_inspected"), F.col("defects")
    cond = c.isNotNull() & (c >= 0) & u.isNotNull() & ~F.isnan(u)
    if positive_units:
        cond = cond & (u > 0)
    return df.where(cond)


def _rate_chart(lots: DataFrame, count_col: str, centre: str, rate: str,
                spread, floor_one: bool) -> DataFrame:
    line = lots.groupBy("line_id").agg(
        (F.sum(count_col) / F.sum("units_inspected")).alias(centre))
    j = lots.join(line, "line_id")
    n = F.col("units_inspected")
    value = F.col(count_col) / n
    half = F.lit(3.0) * spread(F.col(centre), n)
    ucl = F.least(F.lit(1.0), F.col(centre) + half) if floor_one else F.col(centre) + half
    lcl = F.greatest(F.lit(0.0), F.col(centre) - half)
    return j.select(
        "inspection_id", "line_id", n.alias("n"), value.alias("_v"), lcl.alias("_lcl"),
        F.col(centre).alias("_cl"), ucl.alias("_ucl"),
    ).select(
        "inspection_id", "line_id", "n", r4(F.col("_v")).alias(rate), r4(F.col("_lcl")).alias("lcl"),
        r4(F.col("_cl")).alias("cl"), r4(F.col("_ucl")).alias("ucl"),
        ((F.col("_v") > F.col("_ucl")) | (F.col("_v") < F.col("_lcl"))).alias("out"))


def p_chart(lots: DataFrame) -> DataFrame:
    """Per lot: defective fraction p against limits from its line's pbar and its own size."""
    return _rate_chart(usable_defectives(lots), "defectives", "pbar", "p",
                       lambda p, n: F.sqrt(p * (F.lit(1.0) - p) / n), floor_one=True)


def u_chart(lots: DataFrame) -> DataFrame:
    """Per lot: defects per unit u against limits from its line's ubar and its own units."""
    return _rate_chart(usable_defects(lots, True), "defects", "ubar", "u",
                       lambda u, n: F.sqrt(u / n), floor_one=False)


def _constant_size_lines(lots: DataFrame, count_col: str) -> DataFrame:
    return (lots.groupBy("line_id")
            .agg(F.min("units_inspected").alias("_nmin"), F.max("units_inspected").alias("_nmax"),
                 F.count(F.lit(1)).alias("lots"), F.sum(count_col).alias("_sum"),
                 F.sum("units_inspected").alias("_units"))
            .where(F.col("_nmin") == F.col("_nmax")))


def _count_chart(lots: DataFrame, count_col: str, centre: Column, spread: Column,
                 with_n: bool) -> DataFrame:
    lines = _constant_size_lines(lots, count_col)
    limits = (lines.select("line_id", F.col("_nmin").alias("n"), "lots",
                           centre.alias("_cl"), spread.alias("_spread"))
              .withColumn("_ucl", F.col("_cl") + F.lit(3.0) * F.col("_spread"))
              .withColumn("_lcl", F.greatest(F.lit(0.0),
                                             F.col("_cl") - F.lit(3.0) * F.col("_spread"))))
    judged = lots.select("line_id", count_col).join(limits.select("line_id", "_ucl", "_lcl"),
                                                    "line_id")
    outs = judged.groupBy("line_id").agg(F.count(F.when(
        (F.col(count_col) > F.col("_ucl")) | (F.col(count_col) < F.col("_lcl")), True))
        .alias("out_lots"))
    cols = ["line_id"] + (["n"] if with_n else []) + ["lots"]
    return limits.join(outs, "line_id").select(
        *cols, r4(F.col("_lcl")).alias("lcl"), r4(F.col("_cl")).alias("cl"),
        r4(F.col("_ucl")).alias("ucl"), "out_lots")


def np_chart(lots: DataFrame) -> DataFrame:
    """Number-defective limits for lines inspecting one fixed sample size n."""
    usable = usable_defectives(lots)
    pbar = F.col("_sum") / F.col("_units")
    n = F.col("_nmin")
    centre = n * pbar
    spread = F.sqrt(n * pbar * (F.lit(1.0) - pbar))
    return _count_chart(usable, "defectives", centre, spread, with_n=True)


def c_chart(lots: DataFrame) -> DataFrame:
    """Defect-count limits for lines with a constant inspection unit."""
    usable = usable_defects(lots, False)
    cbar = F.col("_sum") / F.col("lots")
    return _count_chart(usable, "defects", cbar, F.sqrt(cbar), with_n=False)
