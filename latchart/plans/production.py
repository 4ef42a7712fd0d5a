"""Control charts for production-line measurements and lot inspections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.functions.factors import factor_table
from latchart.operators import attributes, variables
from latchart.plans.tables import read_table


def chart_factor_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measured subgroup with the chart factors of its actual size.

    The factor table has one row per size 2..15 and is broadcast.
    """
    g = variables.clean_readings(read_table(spark, data_dir, "gauge_readings"))
    sub = g.groupBy("line_id", "sample_no").agg(F.count(F.lit(1)).cast("int").alias("n"))
    return (sub.join(F.broadcast(factor_table(spark)), "n", "left")
            .select("line_id", "sample_no", "n", "a2", "d2", "d3", "d4", "c4", "a3", "b3", "b4"))


def labelled_subgroup_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial X-bar and S limits per line from subgroups labelled by sample_no."""
    limits, _ = variables.labelled_limits(read_table(spark, data_dir, "gauge_readings"))
    return limits


def gauge_out_of_control_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled subgroups outside their line's trial X-bar limits."""
    return variables.out_of_control_subgroups(read_table(spark, data_dir, "gauge_readings"))


def wide_subgroup_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trial X-bar and S limits per line when each row holds one subgroup of five."""
    return variables.wide_limits(read_table(spark, data_dir, "wide_samples"))


def individuals_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individuals and moving-range limits per line."""
    return variables.individuals_limits(read_table(spark, data_dir, "gauge_readings"))


def p_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraction-defective chart, one row per usable lot."""
    return attributes.p_chart(read_table(spark, data_dir, "lot_inspections"))


def np_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number-defective limits for lines with a fixed sample size."""
    return attributes.np_chart(read_table(spark, data_dir, "lot_inspections"))


def c_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect-count limits for lines with a constant inspection unit."""
    return attributes.c_chart(read_table(spark, data_dir, "lot_inspections"))


def u_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defects-per-unit chart, one row per usable lot."""
    return attributes.u_chart(read_table(spark, data_dir, "lot_inspections"))
