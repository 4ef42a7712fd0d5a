"""Worked examples and edge cases of the X-bar chart and the statistics table.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from latchart.plans.charting import limits_rows
from latchart.plans.registry import new_screens
from latchart.plans.statistics import loading_stats
from latchart.schema import PAGE_LOAD_SCHEMA

AS_OF = dt.date(2026, 9, 30)
T0 = dt.datetime(2026, 9, 1)


def log_rows(values, screen=("c1", "APP1", "home", "main"), start=T0, browser="chrome"):
    rows = []
    for i, v in enumerate(values):
        t = start + dt.timedelta(minutes=i)
        rows.append((t, *screen, v + 0.1, v, 0.1, "E1", "10.0.0.1", browser,
                     t + dt.timedelta(seconds=5)))
    return rows


def frame(spark, rows):
    return spark.createDataFrame(rows, PAGE_LOAD_SCHEMA)


GOLDEN = [1.0, 2.0, 3.0, 4.0, 5.0] * 19 + [11.0, 12.0, 13.0, 14.0, 15.0, 3.0]


def test_golden_statistics(spark):
    stats = loading_stats(frame(spark, log_rows(GOLDEN)), AS_OF, 3, exact=True).collect()
    assert len(stats) == 1
    r = stats[0]
    assert (r.cnt, r.mean_v, r.sd_v, r.var_v) == (101, 3.495, 2.5986, 6.7525)
    assert (r.min_v, r.max_v, r.q1_v, r.medi_v, r.q3_v) == (1.0, 15.0, 2.0, 3.0, 4.0)
    assert (r.aggr_dt, r.stat_tp, r.fact) == (AS_OF, "M", "A")


def test_golden_limits(spark):
    rows = {r.qcc_tp: r for r in limits_rows(frame(spark, log_rows(GOLDEN)), AS_OF, 3).collect()}
    assert (rows["D"].lcl, rows["D"].cl, rows["D"].ucl) == (1.22, 3.4762, 5.7324)
    assert (rows["M"].lcl, rows["M"].cl, rows["M"].ucl) == (0.7438, 3.0, 5.2562)
    assert rows["D"].group_size == 5 and rows["D"].use_tp == "X"


def test_minimum_series_length(spark):
    rows = log_rows([1.0, 2.0] * 50, ("c1", "A100", "p", "main")) + \
        log_rows([1.0, 2.0] * 49 + [1.0], ("c1", "A99", "p", "main"))
    df = frame(spark, rows)
    assert {r.app_id for r in loading_stats(df, AS_OF, 3).collect()} == {"A100", "A99"}
    assert {r.app_id for r in limits_rows(df, AS_OF, 3).collect()} == {"A100"}


def test_constant_series_has_no_revised_limits(spark):
    rows = {r.qcc_tp: r for r in limits_rows(frame(spark, log_rows([2.5] * 120)), AS_OF, 3).collect()}
    assert rows["D"].lcl == rows["D"].cl == rows["D"].ucl == 2.5
    assert rows["M"].cl is None and rows["M"].ucl is None and rows["M"].lcl is None


def test_no_eligible_series_gives_typed_empty_frame(spark):
    out = limits_rows(frame(spark, log_rows([1.0] * 10)), AS_OF, 3)
    assert out.count() == 0
    assert out.columns == ["aggr_dt", "chain_id", "app_id", "page_name", "page_type", "qcc_tp",
                           "use_tp", "ucl", "cl", "lcl", "group_size"]


def test_incomplete_rows_are_dropped(spark):
    rows = log_rows(GOLDEN)
    rows.append(log_rows([100.0], browser=None)[0])
    rows.append(log_rows([float("nan")])[0])
    stats = loading_stats(frame(spark, rows), AS_OF, 3, exact=True).first()
    assert stats.cnt == 101


def test_limits_follow_a_shift_and_stay_ordered(spark):
    base = {r.qcc_tp: r for r in limits_rows(frame(spark, log_rows(GOLDEN)), AS_OF, 3).collect()}
    shifted = {r.qcc_tp: r for r in limits_rows(
        frame(spark, log_rows([v + 10 for v in GOLDEN])), AS_OF, 3).collect()}
    for tp in "DM":
        assert shifted[tp].cl == pytest.approx(base[tp].cl + 10, abs=1e-4)
        assert base[tp].lcl <= base[tp].cl <= base[tp].ucl


def test_result_does_not_depend_on_partitioning(spark):
    df = frame(spark, log_rows(GOLDEN) + log_rows(GOLDEN[::-1], ("c2", "B", "x", "tab")))
    a = sorted(limits_rows(df, AS_OF, 3).collect())
    b = sorted(limits_rows(df.repartition(7).orderBy(F.rand(3)), AS_OF, 3).collect())
    assert a == b


def test_new_screens_ignore_page_name(spark):
    log = frame(spark, log_rows([1.0], ("c1", "A1", "renamed", "main"))
                + log_rows([1.0], ("c1", "N1", "first", "main"))
                + log_rows([1.0], ("c1", "N1", "second", "main")))
    registry = spark.createDataFrame(
        [("c1", "A1", "old name", "main", "202601010000"), ("c1", "X", "x", None, "202601010000")],
        "chain_id string, app_id string, page_name string, page_type string, access_time string")
    got = sorted((r.app_id, r.page_name) for r in new_screens(log, registry).collect())
    assert got == [("N1", "first"), ("N1", "second")]


def test_slice_width_does_not_change_limits(spark):
    from latchart.plans.charting import log_subgroups
    from latchart.operators import charts

    df = frame(spark, log_rows(GOLDEN * 3))
    a = charts.xbar_trial_limits(log_subgroups(df, AS_OF, 3, slice_minutes=60), ["chain_id"], 1.427)
    b = charts.xbar_trial_limits(log_subgroups(df, AS_OF, 3, slice_minutes=5), ["chain_id"], 1.427)
    assert sorted(a.collect()) == sorted(b.collect())
