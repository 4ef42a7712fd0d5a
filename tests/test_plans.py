"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import datetime as dt
import statistics as statistics_of

from latchart.operators.cleaning import slice_months
from latchart.plans import charting, statistics
from latchart.plans.tables import read_table
from latchart.schema import PAGE_LOAD_SCHEMA


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_limits_plan_is_keyed_and_jvm_only(spark, sf001):
    log = read_table(spark, sf001, "page_loads")
    text = plan_text(charting.log_subgroups(log, "2026-09-30", 3))
    assert "SinglePartition" not in text
    text = plan_text(charting.screen_xbar_limits(spark, sf001, as_of="2026-09-30"))
    assert "SinglePartition" not in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "FlatMapGroupsInPandas" not in text


def test_window_reaches_the_scan(spark, sf001):
    log = read_table(spark, sf001, "page_loads")
    df = slice_months(log, "2026-09-30", 1).select("chain_id", "loading_time")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text and "GreaterThanOrEqual(access_time" in text
    assert "ReadSchema: struct<access_time:timestamp_ntz,chain_id:string,loading_time:double>" in text


def test_statistics_is_one_aggregation_without_python(spark, sf001):
    text = plan_text(statistics.screen_loading_stats(spark, sf001, as_of="2026-09-30"))
    assert text.count("Exchange hashpartitioning") == 1
    assert "Python" not in text


def test_series_numbering_does_not_window_whole_series_over_raw_rows(spark, sf001):
    df = charting.log_subgroups(read_table(spark, sf001, "page_loads"), "2026-09-30", 3)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # The row-number window is partitioned by the screen and the hour bucket.
    assert "_bucket" in text


def test_rows_meet_the_figures_of_their_series_unsorted(spark, sf001):
    text = plan_text(charting.hotelling_t2(spark, sf001))
    assert "ShuffledHashJoin" in text and "Sort" not in text


def test_limits_by_size_deals_whole_subgroups_to_tasks_of_bounded_size(spark, monkeypatch):
    start = dt.datetime(2026, 8, 1)
    values = [round(1 + i * 37 % 101 / 100, 3) for i in range(1003)]
    rows = [(start + dt.timedelta(minutes=i), "c1", "A", "page", "main", v, v, 0.0, "E1", "10.0.0.1", "chrome", start) for i, v in enumerate(values)]
    dealt, form = [], charting.subgroup_stats

    def spy(grouped, *args, **options):
        dealt.append(grouped.rdd.getNumPartitions())
        return form(grouped, *args, **options)

    monkeypatch.setattr(charting, "subgroup_stats", spy)
    monkeypatch.setattr(charting, "SIZED_ROWS", 100)
    found = {r.group_size: r for r in charting.limits_by_size(spark.createDataFrame(rows, PAGE_LOAD_SCHEMA), "2026-08-31", [2, 3]).collect()}
    assert dealt == [11]
    for n in (2, 3):
        means = [statistics_of.fmean(values[i:i + n]) for i in range(0, len(values), n)]
        assert found[n].subgroups == len(means)
        assert abs(found[n].cl - statistics_of.fmean(means)) < 1e-4
