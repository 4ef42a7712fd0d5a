"""Lasting shifts in the level of a series, found by ranks, so that single outliers move nothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latchart.functions.rounding import r4
from latchart.operators.stats import quartiles_grouped
from latchart.session import materialize

#: Consecutive points of a series that one task sums up together.
BLOCK_POINTS = 4096


def level_shifts(sub: DataFrame, keys: Sequence[str], block: int = BLOCK_POINTS) -> DataFrame:
    """The point of each series after which its values differ most from those before.

    `sub` has `keys`, group_idx (gapless from 0), the mean X and first_access.
    The score of a split is the number of pairs, one point before it and one
    after, in which the later mean is larger, minus those in which it is
    smaller.  Returns keys, subgroups, shifted_at (first_access after the split),
    the score, its approximate significance p, and the medians before_x and
    after_x.  The first split wins a tie.  Series without any difference give no row.

    Pairs are never formed.  Within the earlier points the comparisons cancel
    out, so the score is the sum, over the earlier points, of the points of the
    whole series above each minus those below.  These come from the counts of
    the distinct means, which rounding to 4 decimals bounds, and the sum runs in blocks.
    """
    keys = list(keys)
    points = materialize(sub.select(*keys, "group_idx", r4(F.col("X")).alias("x"), "first_access"))
    series, by_value = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("x")
    counts = points.groupBy(*keys, "x").agg(F.count("*").alias("equal"))
    upto, total = F.sum("equal").over(by_value), F.sum("equal").over(series)
    balance = counts.select(*keys, "x", total.alias("subgroups"), (total - 2 * upto + F.col("equal")).alias("balance"))

    place = F.floor(F.col("group_idx") / block)
    judged = points.join(balance, [*keys, "x"]).withColumn("_block", place)
    before = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = judged.groupBy(*keys, "_block").agg(F.sum("balance").alias("_sum")).select(
        *keys, "_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    running = F.sum("balance").over(Window.partitionBy(*keys, "_block").orderBy("group_idx")) + F.col("_before")
    scores = judged.join(blocks, [*keys, "_block"]).select(*keys, "subgroups", (F.col("group_idx") + 1).alias("split"), running.alias("score"))
    best = F.max(F.struct(F.abs("score").alias("size"), (-F.col("split")).alias("earliest"), "score")).alias("best")
    shifts = materialize(scores.groupBy(*keys).agg(F.max("subgroups").alias("subgroups"), best).where("best.size > 0").select(
        *keys, "subgroups", (-F.col("best.earliest")).alias("split"), "best.score"))

    sides = points.join(shifts.select(*keys, "split"), keys)
    medians = quartiles_grouped(sides.withColumn("_after", F.col("group_idx") >= F.col("split")), [*keys, "_after"], "x")
    levels = medians.groupBy(*keys).agg(F.max(F.when(~F.col("_after"), F.col("medi_v"))).alias("before_x"), F.max(F.when(F.col("_after"), F.col("medi_v"))).alias("after_x"))
    starts = sides.where("group_idx = split").select(*keys, F.col("first_access").alias("shifted_at"))
    m, score = F.col("subgroups").cast("double"), F.col("score").cast("double")
    chance = F.least(F.lit(1.0), 2 * F.exp(-6 * score * score / (m * m * m + m * m)))
    return shifts.join(starts, keys).join(levels, keys).select(*keys, "subgroups", "shifted_at", "score", r4(chance).alias("p"), "before_x", "after_x")
