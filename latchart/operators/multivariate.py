"""Bivariate monitoring of two measures per series: Hotelling T-squared and MEWMA.

Per-series means and the sample covariance come from one aggregation; the
small per-series table is joined back to the rows, which are not sorted for it, so every row's statistic is a JVM expression.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latchart.functions.rounding import r4
from latchart.operators.subgroups import hour_bucket, join_series, number_rows
from latchart.session import materialize


def pair_moments(df: DataFrame, keys: Sequence[str], x: str, y: str,
                 min_rows: int) -> DataFrame:
    """Rows, means, sample variances and covariance of (x, y) per series with `min_rows` rows."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(x).alias("mx"), F.avg(y).alias("my"),
                 F.var_samp(x).alias("vx"), F.var_samp(y).alias("vy"),
                 F.covar_samp(x, y).alias("cxy"))
            .where(F.col("rows") >= min_rows)
            .withColumn("det", F.col("vx") * F.col("vy") - F.col("cxy") * F.col("cxy"))
            .withColumn("singular", singular_condition()))


def singular_condition() -> Column:
    """The covariance has zero determinant, judged at floating-point resolution.

    A variance negligible against the squared mean (a constant measure) or a
    correlation of +/-1 up to rounding makes the matrix singular; summation
    order alone can otherwise turn an exact zero into noise of either sign.
    """
    tiny = F.lit(1e-20)
    flat_x = F.col("vx") <= tiny * F.greatest(F.col("mx") * F.col("mx"), F.lit(1e-300))
    flat_y = F.col("vy") <= tiny * F.greatest(F.col("my") * F.col("my"), F.lit(1e-300))
    collinear = F.col("det") <= F.lit(1e-12) * F.col("vx") * F.col("vy")
    return flat_x | flat_y | collinear


def _quadratic(dx: Column, dy: Column) -> Column:
    """(dx, dy) C^-1 (dx, dy)' for the 2x2 covariance C of the joined moments."""
    num = F.col("vy") * dx * dx - F.lit(2.0) * F.col("cxy") * dx * dy + F.col("vx") * dy * dy
    return num / F.col("det")


def hotelling(df: DataFrame, keys: Sequence[str], x: str, y: str, limit: float,
              min_rows: int = 100) -> DataFrame:
    """Per series: rows, rows with T2 above `limit`, and the largest T2 (rounded).

    A singular covariance (see `singular_condition`) gives NULL signals and max_t2.
    """
    mom = pair_moments(df, keys, x, y, min_rows)
    j = join_series(df.select(*keys, x, y), mom, keys)
    t2 = _quadratic(F.col(x) - F.col("mx"), F.col(y) - F.col("my"))
    j = j.withColumn("t2", F.when(~F.col("singular"), t2))
    singular = F.max(F.col("singular").cast("int")) == 1
    return j.groupBy(*keys).agg(
        F.max("rows").alias("rows"),
        F.when(~singular, F.count(F.when(F.col("t2") > limit, True))).alias("signals"),
        F.when(~singular, r4(F.max("t2"))).alias("max_t2"))


#: Rows that one task smooths at a time, at least.
EWMA_CHUNK = 8192
#: A row counts for nothing once its share in the average has fallen this far, below double precision.
FORGOTTEN = 1e-18
SMALLEST_WEIGHT = 0.001
#: About as many rows as one task sorts into chunks.
TASK_ROWS = 500_000


def memory_rows(weight: float) -> int:
    """Rows after which an average with `weight` has forgotten a row."""
    return 1 if weight == 1 else math.ceil(math.log(FORGOTTEN) / math.log(1 - weight))


def _chunk_signals(thresholds: Mapping[float, float], chunk: int, time_col: str):
    """Grouped-map function: signals, first signal time and largest T2 of one chunk, for each weight."""

    # Defined here so that it travels with the tasks by value and executors do not need this package.
    def smooth(steps: np.ndarray, weight: float) -> np.ndarray:
        """z_i = weight * step_i + (1 - weight) * z_(i-1) from zero, one row of `steps` after the other."""
        keep = 1.0 - weight
        if keep == 0:
            return steps
        # Within a block z is a scaled running sum; its length keeps keep ** -length far from overflow.
        length = min(64, 1 + int(-250 / np.log10(keep)))
        power = keep ** np.arange(length + 1.0)[:, None]
        out, last = np.empty_like(steps), np.zeros(steps.shape[1])
        for start in range(0, len(steps), length):
            block = steps[start:start + length]
            n = len(block)
            sums = np.cumsum(block / power[:n], axis=0)
            out[start:start + n] = weight * power[:n] * sums + power[1:n + 1] * last
            last = out[start + n - 1]
        return out

    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("rn")
        own = ((pdf["rn"] - 1) // chunk == key[-1]).to_numpy()
        steps, times = pdf[["u", "v"]].to_numpy(dtype=float), pdf[time_col][own]
        found = []
        for weight, h in thresholds.items():
            t2 = (smooth(steps, weight)[own] ** 2).sum(axis=1) * (2 - weight) / weight
            signal = t2 > h
            found.append((*key[:-1], weight, int(signal.sum()), times[signal].min() if signal.any() else pd.NaT, t2.max(initial=0.0)))
        # A chunk past the end of its series holds no row of its own.
        return pd.DataFrame(found if own.any() else [], columns=[*pdf.columns[:len(key) - 1], "weight", "signals", "first_signal_at", "max_t2"])

    return run


def mewma_weights(df: DataFrame, keys: Sequence[str], x: str, y: str, order: Sequence[str], thresholds: Mapping[float, float],
                  time_col: str = "access_time", min_rows: int = 100, chunk: int = EWMA_CHUNK) -> DataFrame:
    """MEWMA of each series in `order`, for each weight of `thresholds` with its own limit on T2.

    z_i = w (x_i - m) + (1 - w) z_(i-1) from z_0 = 0, with m and C the mean and
    sample covariance of the series; T2_i = z_i' (w/(2 - w) C)^-1 z_i.  Returns
    keys, weight, h, rows, signals (T2 > h), first_signal_at and max_t2; the
    last three are NULL where C is singular.

    An average forgets: after `memory_rows` a row no longer changes it.  Series
    are therefore cut into chunks, and each chunk also gets the rows that its
    first average still remembers.  Chunks are smoothed independently, all
    weights in one pass, and only their totals leave the task.  The measures are
    made uncorrelated with unit variance first, so that T2 is a sum of squares.
    """
    keys = list(keys)
    if not all(SMALLEST_WEIGHT <= weight <= 1 for weight in thresholds):
        raise ValueError(f"weights must lie between {SMALLEST_WEIGHT} and 1")
    memory = max(map(memory_rows, thresholds))
    mom = materialize(pair_moments(df, keys, x, y, min_rows))
    regular = mom.where(~F.col("singular")).select(*keys, "mx", "my", "vx", "cxy", "det")
    dx, dy = F.col(x) - F.col("mx"), F.col(y) - F.col("my")
    numbered = number_rows(df.select(*keys, *dict.fromkeys([*order, x, y])), keys, order, bucket=hour_bucket(time_col), total=None, series=regular)
    rows = numbered.where("det is not null").select(
        *keys, "rn", time_col, (dx / F.sqrt("vx")).alias("u"), ((dy - F.col("cxy") / F.col("vx") * dx) / F.sqrt(F.col("det") / F.col("vx"))).alias("v"),
        F.explode(F.sequence(F.floor((F.col("rn") - 1) / chunk), F.floor((F.col("rn") - 1 + memory) / chunk))).alias("chunk"))
    layout = T.StructType([*(df.schema[key] for key in keys), T.StructField("weight", T.DoubleType()), T.StructField("signals", T.LongType()),
                           T.StructField("first_signal_at", df.schema[time_col].dataType), T.StructField("max_t2", T.DoubleType())])
    # A stated number of tasks keeps each one's share the same however long the log is.
    total = mom.agg(F.sum("rows")).first()[0] or 0
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(total / TASK_ROWS))
    chunks = rows.repartition(tasks, *keys, "chunk").groupBy(*keys, "chunk").applyInPandas(_chunk_signals(dict(thresholds), chunk, time_col), layout)
    found = chunks.groupBy(*keys, "weight").agg(
        F.sum("signals").alias("signals"), F.min("first_signal_at").alias("first_signal_at"), r4(F.max("max_t2")).alias("max_t2"))
    limits = F.explode(F.array(*(F.struct(F.lit(float(w)).alias("weight"), F.lit(float(h)).alias("h")) for w, h in thresholds.items())))
    series = mom.select(*keys, "rows", limits.alias("limit")).select(*keys, "limit.weight", "limit.h", "rows")
    return series.join(found, [*keys, "weight"], "left")


def mewma(df: DataFrame, keys: Sequence[str], x: str, y: str, order: Sequence[str], lam: float, h: float,
          time_col: str = "access_time", min_rows: int = 100, chunk: int = EWMA_CHUNK) -> DataFrame:
    """`mewma_weights` for the one weight `lam` with limit `h`: keys, rows, signals, first_signal_at, max_t2."""
    return mewma_weights(df, keys, x, y, order, {lam: h}, time_col, min_rows, chunk).drop("weight", "h")
