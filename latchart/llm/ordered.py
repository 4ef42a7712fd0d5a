"""Positions and running totals inside groups of any size, in SQL functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Ranges into which each group's order is cut; one task sorts one range.
RANGES = 1024


def uniform(*values: Column | str, seed: int) -> Column:
    """A number in (0, 1) that depends on the values and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) + F.lit(0.5)) / F.lit(2.0**53)


def with_running_total(rows: DataFrame, group: str, order: str, amount: str, name: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """`rows` with the sum of `amount` over their group up to and including each row.

    `order` is a column spread over [0, 1).  Its ranges are summed first, so a
    group with a third of all rows is sorted by many tasks.  Rows equal in
    `order` and `ties` share their total.  `rows` is read twice.
    """
    ranged = rows.withColumn("_range", F.floor(F.col(order) * RANGES)).withColumn("_group", F.struct(group))
    sums = ranged.groupBy("_group", "_range").agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_group", "_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_group", "_range").orderBy(order, *ties).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(sums, ["_group", "_range"]).withColumn(name, F.col("_before") + F.sum(amount).over(inside)).drop("_group", "_range", "_before")


def with_position(rows: DataFrame, group: str, order: str, name: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """`rows` numbered from 0 without gaps in each group; only equal rows may swap places."""
    ranged = rows.withColumn("_range", F.floor(F.col(order) * RANGES))
    counts = ranged.groupBy(group, "_range").agg(F.count("*").alias("_count"))
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(group, "_range", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_range").orderBy(order, *ties)
    return ranged.join(counts, [group, "_range"]).withColumn(name, F.col("_before") + F.row_number().over(inside) - 1).drop("_range", "_before")
