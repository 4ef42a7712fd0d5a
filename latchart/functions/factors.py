"""Shewhart control-chart factors by subgroup size.

Tabled constants are the published values (Montgomery, Introduction to
Statistical Quality Control, Appendix VI).  c4 and the factors derived from it
are computed from their defining formulas instead of being tabled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Published range-chart factors for subgroup sizes n = 2, 3, ..., 10.
RANGE_SIZES = list(range(2, 11))
A2 = [1.880, 1.023, 0.729, 0.577, 0.483, 0.419, 0.373, 0.337, 0.308]
D2_SMALL = [1.128, 1.693, 2.059, 2.326, 2.534, 2.704, 2.847, 2.970, 3.078]  # d2
D3_RANGE = [0, 0, 0, 0, 0, 0.076, 0.136, 0.184, 0.223]  # D3
D4_RANGE = [3.267, 2.575, 2.282, 2.115, 2.004, 1.924, 1.864, 1.816, 1.777]  # D4

# Published factors for charts with a known standard deviation, by subgroup size:
# c4, B5, B6, d2, D1, D2.
KNOWN_SIGMA = {
    4: {"c4": 0.9213, "B5": 0.0, "B6": 2.088, "d2": 2.059, "D1": 0.0, "D2": 4.698},
    5: {"c4": 0.9400, "B5": 0.0, "B6": 1.964, "d2": 2.326, "D1": 0.0, "D2": 4.918},
    10: {"c4": 0.9727, "B5": 0.276, "B6": 1.669, "d2": 3.078, "D1": 0.687, "D2": 5.469},
}

# Published X-bar/S factors A3, B3, B4 for the subgroup sizes the production
# lines use.
XBAR_S = {
    3: {"A3": 1.954, "B3": 0.0, "B4": 2.568},
    4: {"A3": 1.628, "B3": 0.0, "B4": 2.266},
    5: {"A3": 1.427, "B3": 0.0, "B4": 2.089},
    10: {"A3": 0.975, "B3": 0.284, "B4": 1.716},
}

# Subgroup size of the page-latency charts and its X-bar/S factors.
LOG_SUBGROUP_SIZE = 5
A3_LOG = XBAR_S[LOG_SUBGROUP_SIZE]["A3"]
B4_LOG = XBAR_S[LOG_SUBGROUP_SIZE]["B4"]
D4_LOG = D4_RANGE[RANGE_SIZES.index(LOG_SUBGROUP_SIZE)]
A2_LOG = A2[RANGE_SIZES.index(LOG_SUBGROUP_SIZE)]
D2_LOG = D2_SMALL[RANGE_SIZES.index(LOG_SUBGROUP_SIZE)]
C4_LOG = KNOWN_SIGMA[LOG_SUBGROUP_SIZE]["c4"]

# Moving ranges of two consecutive values use the n = 2 factors.
D2_MOVING = D2_SMALL[0]
D4_MOVING = D4_RANGE[0]


def c4(n: int) -> float:
    """Bias factor of the sample standard deviation, rounded to 4 decimals."""
    return round(math.sqrt(2.0 / (n - 1)) * math.gamma(n / 2) / math.gamma((n - 1) / 2), 4)


def s_chart_factors(n: int) -> dict[str, float]:
    """c4 and the X-bar/S factors A3, B3, B4 derived from it for subgroup size n."""
    c = c4(n)
    k = 3.0 * math.sqrt(1.0 - c * c) / c
    return {
        "c4": c,
        "a3": round(3.0 / (c * math.sqrt(n)), 3),
        "b3": round(max(0.0, 1.0 - k), 3),
        "b4": round(1.0 + k, 3),
    }


def xbar_s_factor(n: int) -> float:
    """A3 for subgroups of 2 to 15 rows."""
    if not 2 <= n <= 15:
        raise ValueError(f"subgroup size must be from 2 to 15, not {n}")
    return XBAR_S[n]["A3"] if n in XBAR_S else s_chart_factors(n)["a3"]


FACTOR_SCHEMA = T.StructType(
    [
        T.StructField("n", T.IntegerType(), False),
        T.StructField("a2", T.DoubleType()),
        T.StructField("d2", T.DoubleType()),
        T.StructField("d3", T.DoubleType()),
        T.StructField("d4", T.DoubleType()),
        T.StructField("c4", T.DoubleType()),
        T.StructField("a3", T.DoubleType()),
        T.StructField("b3", T.DoubleType()),
        T.StructField("b4", T.DoubleType()),
    ]
)


def factor_rows(max_n: int = 15) -> list[tuple]:
    """One tuple per subgroup size 2..max_n; range factors are NULL past n = 10."""
    rows = []
    for n in range(2, max_n + 1):
        s = s_chart_factors(n)
        if n in RANGE_SIZES:
            i = RANGE_SIZES.index(n)
            rng = (A2[i], D2_SMALL[i], float(D3_RANGE[i]), D4_RANGE[i])
        else:
            rng = (None, None, None, None)
        rows.append((n, *rng, s["c4"], s["a3"], s["b3"], s["b4"]))
    return rows


def factor_table(spark: SparkSession, max_n: int = 15) -> DataFrame:
    """Chart factors as a DataFrame keyed by subgroup size `n` (at most 14 rows)."""
    return spark.createDataFrame(factor_rows(max_n), FACTOR_SCHEMA)
