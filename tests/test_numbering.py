"""Bucketed row numbering and cross-slice lag agree with plain window functions.

The rows are made up: few keys, many equal times, values repeated on purpose.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from latchart.operators.subgroups import hour_bucket, number_rows, previous_value


def rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    t0 = dt.datetime(2026, 7, 1)
    out = []
    for _ in range(n):
        key = rnd.choice(["a", "b", "c"])
        t = t0 + dt.timedelta(minutes=rnd.choice([0, 7, 7, 61, 125, 125, 600, 1500]))
        out.append((key, t, float(rnd.randint(0, 3))))
    return out


@pytest.mark.parametrize("seed,minutes", [(1, 60), (2, 5), (3, 1440)])
def test_numbering_matches_row_number(spark, seed, minutes):
    df = spark.createDataFrame(rows(seed), "k string, t timestamp_ntz, v double")
    got = number_rows(df, ["k"], ["t", "v"], bucket=hour_bucket("t", minutes))
    w = Window.partitionBy("k").orderBy("t", "v")
    want = df.withColumn("rn", F.row_number().over(w)).withColumn(
        "series_rows", F.count(F.lit(1)).over(Window.partitionBy("k")))
    key = ["k", "rn", "t", "v", "series_rows"]
    assert sorted(got.select(*key).collect()) == sorted(want.select(*key).collect())


@pytest.mark.parametrize("seed,minutes", [(4, 60), (5, 5)])
def test_previous_value_matches_lag(spark, seed, minutes):
    data = [(k, t, v, i) for i, (k, t, v) in enumerate(rows(seed))]
    df = spark.createDataFrame(data, "k string, t timestamp_ntz, v double, id long")
    got = previous_value(df, ["k"], ["t", "id"], "v", hour_bucket("t", minutes), out="p")
    want = df.withColumn("p", F.lag("v").over(Window.partitionBy("k").orderBy("t", "id")))
    assert sorted(got.select("id", "p").collect()) == sorted(want.select("id", "p").collect())
