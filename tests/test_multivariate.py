"""MEWMA and T-squared against a direct computation on made-up series."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from latchart.operators import multivariate
from latchart.operators.multivariate import hotelling, mewma_weights
from latchart.operators.subgroups import hour_bucket, number_rows

KEYS = ["screen"]


def rows(seed=7, n=230):
    rnd = random.Random(seed)
    out = []
    t0 = dt.datetime(2026, 8, 1)
    for s in ("a", "b"):
        for i in range(n):
            t = t0 + dt.timedelta(minutes=17 * i)
            x = rnd.gauss(1.0, 0.3) + (0.8 if s == "a" and i > 180 else 0.0)
            out.append((s, t, round(x, 3), round(rnd.gauss(0.4, 0.1), 3)))
    # a series whose two measures move together exactly: singular covariance
    for i in range(120):
        out.append(("c", t0 + dt.timedelta(minutes=i), float(i % 7), float(i % 7) * 2))
    return out


def direct_t2(xs, ys, weight):
    x = np.array([xs, ys]).T
    inv = np.linalg.inv(np.cov(x.T, ddof=1) * weight / (2 - weight))
    z, t2 = np.zeros(2), []
    for step in x - x.mean(axis=0):
        z = weight * step + (1 - weight) * z
        t2.append(float(z @ inv @ z))
    return t2


@pytest.mark.parametrize("chunk", [7, 64, 100, 8192])
def test_mewma_matches_sequential_recurrence(spark, chunk):
    data = rows()
    df = spark.createDataFrame(data, "screen string, access_time timestamp_ntz, l double, r double")
    limits = {0.02: 7.0, 0.1: 8.6336, 0.5: 10.4405, 0.9: 10.5932, 1.0: 10.6}
    got = {(r.screen, r.weight): r for r in mewma_weights(df, KEYS, "l", "r", ["access_time", "l", "r"], limits, chunk=chunk).collect()}
    assert len(got) == 3 * len(limits)
    for (s, weight), found in got.items():
        series = sorted((t, l, r) for sc, t, l, r in data if sc == s)
        assert (found.rows, found.h) == (len(series), limits[weight])
        if s == "c":
            assert found.signals is None and found.first_signal_at is None and found.max_t2 is None
            continue
        t2 = direct_t2([v[1] for v in series], [v[2] for v in series], weight)
        signals = [t for (t, *_), value in zip(series, t2) if value > limits[weight]]
        assert (found.signals, found.first_signal_at) == (len(signals), min(signals, default=None))
        assert found.max_t2 == pytest.approx(max(t2), abs=1e-4)


def test_rows_of_one_series_are_numbered_in_many_tasks(spark):
    start = dt.datetime(2026, 8, 1)
    one = spark.createDataFrame([("a", start + dt.timedelta(minutes=7 * i), float(i)) for i in range(2000)], "screen string, access_time timestamp_ntz, l double")
    series = spark.createDataFrame([("a", 5.0)], "screen string, m double")
    numbered = number_rows(one, KEYS, ["access_time"], bucket=hour_bucket(), total=None, series=series)
    found = numbered.withColumn("task", F.spark_partition_id())
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = found.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [(r.rn, r.m) for r in sorted(rows, key=lambda r: r.l)] == [(i + 1, 5.0) for i in range(2000)]
    assert len({r.task for r in rows}) > 1


def test_mewma_uses_more_tasks_for_a_longer_log(spark, monkeypatch):
    monkeypatch.setattr(multivariate, "TASK_ROWS", 20)
    data = rows()
    df = spark.createDataFrame(data, "screen string, access_time timestamp_ntz, l double, r double")
    found = mewma_weights(df, KEYS, "l", "r", ["access_time", "l", "r"], {0.9: 10.5932}, chunk=10)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert f"{len(data) // 20}), REPARTITION_BY_NUM" in plan
    assert found.count() == 3


def test_mewma_rejects_weights_without_a_bounded_memory(spark):
    df = spark.createDataFrame(rows(), "screen string, access_time timestamp_ntz, l double, r double")
    for weight in (0.0, 0.0005, 1.5):
        with pytest.raises(ValueError):
            mewma_weights(df, KEYS, "l", "r", ["access_time", "l", "r"], {weight: 8.0})


def test_hotelling_counts_far_rows(spark):
    data = rows()
    df = spark.createDataFrame(data, "screen string, access_time timestamp_ntz, l double, r double")
    got = {r.screen: r for r in hotelling(df, KEYS, "l", "r", 11.829, 100).collect()}
    for s in ("a", "b"):
        x = np.array([(l, r) for sc, _, l, r in data if sc == s])
        d = x - x.mean(axis=0)
        t2 = np.einsum("ij,jk,ik->i", d, np.linalg.inv(np.cov(x.T, ddof=1)), d)
        assert got[s].signals == int((t2 > 11.829).sum())
        assert got[s].max_t2 == pytest.approx(t2.max(), abs=1e-3)
    assert got["c"].signals is None
