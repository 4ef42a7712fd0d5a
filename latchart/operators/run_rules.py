"""Run rules for X-bar charts: drifts and shifts that stay inside the control limits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latchart.functions.rounding import r4

#: Consecutive subgroups of a series that one task judges together.
BLOCK_POINTS = 4096
#: How far back a rule looks.
LOOK_BACK = 7


def run_rule_signals(sub: DataFrame, limits: DataFrame, keys: Sequence[str], block: int = BLOCK_POINTS) -> DataFrame:
    """Subgroups that fulfil at least one of the four rules, with the side of the centre line.

    `sub` has `keys`, group_idx (gapless from 0) and the mean X; `limits` has
    `keys`, cl and ucl.  The distance from the centre is measured in thirds of
    the distance to the limit.  On one side of the centre, rule 1 takes one
    point at 3 or more, rule 2 two of three beyond 2, rule 3 four of five beyond
    1, and rule 4 eight in a row.  Series without limits, or with both limits
    equal, have no signals.

    A series is cut into blocks, and the last points of each block also go to
    the next one, so that no task needs a whole series.
    """
    keys = list(keys)
    judged = sub.select(*keys, "group_idx", r4(F.col("X")).alias("x")).join(limits.where("ucl > cl").select(*keys, "cl", "ucl"), keys)
    judged = judged.withColumn("_u", r4(3 * (F.col("x") - F.col("cl")) / (F.col("ucl") - F.col("cl"))))
    own = F.floor(F.col("group_idx") / block)
    near_end = F.col("group_idx") % block >= block - LOOK_BACK
    judged = judged.withColumn("_own", own).withColumn(
        "_block", F.explode(F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))))

    def beyond(level: int, points: int, least: int) -> Column:
        """At least `least` of the last `points` points, this one included, lie beyond `level` on one side."""
        recent = Window.partitionBy(*keys, "_block").orderBy("group_idx").rowsBetween(1 - points, 0)
        sides = [(F.col("_u") > level), (F.col("_u") < -level)]
        return (sides[0] & (F.count_if(sides[0]).over(recent) >= least)) | (sides[1] & (F.count_if(sides[1]).over(recent) >= least))

    rules = {"rule1": F.abs("_u") >= 3, "rule2": beyond(2, 3, 2), "rule3": beyond(1, 5, 4), "rule4": beyond(0, LOOK_BACK + 1, LOOK_BACK + 1)}
    side = F.when(F.col("_u") > 0, "high").otherwise("low")
    signals = judged.select(*keys, "group_idx", "x", side.alias("side"), "_own", "_block", *(rule.alias(name) for name, rule in rules.items()))
    return signals.where("_own = _block and (rule1 or rule2 or rule3 or rule4)").drop("_own", "_block")
