"""Variable charts for production lines: labelled, wide and individual measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latchart.functions import factors
from latchart.functions.rounding import r4
from latchart.operators.subgroups import hour_bucket, previous_value
from latchart.session import materialize


def clean_readings(readings: DataFrame) -> DataFrame:
    """Readings with each reading_id once and no NULL or NaN value.

    Rows equal in reading_id are copies, so any one of them may be kept.
    """
    return (readings.dropDuplicates(["reading_id"])
            .where(F.col("value").isNotNull() & ~F.isnan("value")))


def labelled_subgroups(readings: DataFrame) -> DataFrame:
    """Subgroups given by (line_id, sample_no): size, mean X, deviation S, first time."""
    return readings.groupBy("line_id", "sample_no").agg(
        F.count(F.lit(1)).alias("readings"), F.avg("value").alias("X"),
        F.stddev_samp("value").alias("S"), F.min("taken_at").alias("first_taken"))


def nominal_sizes(sub: DataFrame) -> DataFrame:
    """Each line's most frequent subgroup size, the larger one on ties."""
    counts = sub.groupBy("line_id", "readings").agg(F.count(F.lit(1)).alias("_k"))
    w = Window.partitionBy("line_id").orderBy(F.col("_k").desc(), F.col("readings").desc())
    return (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("line_id", F.col("readings").cast("int").alias("n")))


def xbar_s_factor_table(spark) -> DataFrame:
    """A3, B3, B4 for the subgroup sizes production lines use (a four-row table)."""
    rows = [(n, f["A3"], f["B3"], f["B4"]) for n, f in sorted(factors.XBAR_S.items())]
    return spark.createDataFrame(rows, "n int, a3 double, b3 double, b4 double")


def labelled_limits(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-line trial X-bar and S limits at the line's nominal size, and the subgroup table.

    Lines whose nominal size has no factors give no row.  The factor table has
    four rows and is broadcast.
    """
    spark = readings.sparkSession
    sub = materialize(labelled_subgroups(clean_readings(readings)))
    sizes = nominal_sizes(sub).join(F.broadcast(xbar_s_factor_table(spark)), "n")
    per_line = sub.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("subgroups"), r4(F.avg("X")).alias("xbar_cl"),
        r4(F.avg("S")).alias("sbar"))
    limits = per_line.join(sizes, "line_id").select(
        "line_id", "n", "subgroups",
        r4(F.col("xbar_cl") - F.col("a3") * F.col("sbar")).alias("xbar_lcl"),
        "xbar_cl",
        r4(F.col("xbar_cl") + F.col("a3") * F.col("sbar")).alias("xbar_ucl"),
        "sbar",
        r4(F.col("b3") * F.col("sbar")).alias("s_lcl"),
        r4(F.col("b4") * F.col("sbar")).alias("s_ucl"))
    return limits, sub


def out_of_control_subgroups(readings: DataFrame) -> DataFrame:
    """Labelled subgroups whose unrounded mean is on or beyond their line's X-bar limits."""
    limits, sub = labelled_limits(readings)
    j = sub.join(limits.select("line_id", "xbar_lcl", "xbar_ucl"), "line_id")
    return (j.where((F.col("X") <= F.col("xbar_lcl")) | (F.col("X") >= F.col("xbar_ucl")))
            .select("line_id", "sample_no", "readings", "first_taken",
                    r4(F.col("X")).alias("x"), "xbar_lcl", "xbar_ucl"))


def wide_limits(samples: DataFrame, cols=("x1", "x2", "x3", "x4", "x5"),
                a3: float = factors.A3_LOG, b4: float = factors.B4_LOG) -> DataFrame:
    """X-bar and S limits when each row is one subgroup held in measurement columns.

    Each row's non-NULL, non-NaN values are gathered into an array and
    summarised with higher-order functions, so rows are never exploded.
    """
    vals = F.filter(F.array(*[F.col(c) for c in cols]), lambda x: x.isNotNull() & ~F.isnan(x))
    rows = samples.select("line_id", vals.alias("_v")).where(F.size("_v") > 0)
    n = F.size("_v").cast("double")
    mean = F.aggregate("_v", F.lit(0.0), lambda acc, x: acc + x) / n
    rows = rows.withColumn("X", mean)
    ss = F.aggregate("_v", F.lit(0.0), lambda acc, x: acc + (x - F.col("X")) * (x - F.col("X")))
    rows = rows.withColumn("S", F.when(F.size("_v") > 1, F.sqrt(ss / (n - 1))))
    per_line = rows.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("subgroups"), r4(F.avg("X")).alias("xbar_cl"),
        r4(F.avg("S")).alias("sbar"))
    return per_line.select(
        "line_id", "subgroups",
        r4(F.col("xbar_cl") - F.lit(a3) * F.col("sbar")).alias("xbar_lcl"), "xbar_cl",
        r4(F.col("xbar_cl") + F.lit(a3) * F.col("sbar")).alias("xbar_ucl"), "sbar",
        F.lit(0.0).alias("s_lcl"), r4(F.lit(b4) * F.col("sbar")).alias("s_ucl"))


def individuals_limits(readings: DataFrame) -> DataFrame:
    """Individuals and moving-range limits per line, readings in (taken_at, reading_id) order.

    The moving range takes the previous reading from a lag inside (line, hour)
    slices, carried across slice edges by a one-row-per-slice table, so a busy
    line is spread over many tasks and the readings are shuffled once.
    """
    clean = materialize(
        clean_readings(readings).select("line_id", "taken_at", "reading_id", "value"))
    prev = previous_value(clean, ["line_id"], ["taken_at", "reading_id"], "value",
                          hour_bucket("taken_at"), out="_prev")
    mr = prev.where(F.col("_prev").isNotNull()).select(
        "line_id", F.abs(F.col("value") - F.col("_prev")).alias("mr"))
    level = clean.groupBy("line_id").agg(F.count(F.lit(1)).alias("readings"),
                                         r4(F.avg("value")).alias("cl"))
    ranges = mr.groupBy("line_id").agg(r4(F.avg("mr")).alias("mr_cl"))
    j = level.join(ranges, "line_id", "left")
    k = F.lit(3.0) / F.lit(factors.D2_MOVING)
    return j.select(
        "line_id", "readings",
        r4(F.col("cl") - k * F.col("mr_cl")).alias("lcl"), "cl",
        r4(F.col("cl") + k * F.col("mr_cl")).alias("ucl"), "mr_cl",
        r4(F.lit(factors.D4_MOVING) * F.col("mr_cl")).alias("mr_ucl"))
