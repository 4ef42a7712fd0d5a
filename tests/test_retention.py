"""Retiring archive days, stopped at each step, and drafting standards, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from latchart.plans import charting, daily, retention, targets
from test_golden import frame, log_rows

TARGET_SCHEMA = "target_id long, chain_id string, app_id string, page_type string, target_mean double, target_sd double, subgroup_size int, set_on date, approved_by string"


@pytest.mark.parametrize("stop", ["nowhere", "before deletion", "within deletion"])
def test_retiring_survives_a_stop(spark, tmp_dir, monkeypatch, stop):
    archive, summaries = os.path.join(tmp_dir, "archive"), os.path.join(tmp_dir, "summaries")
    rows = [x for day in (1, 2, 30) for x in log_rows([1.0, 2.0, float(day)], start=dt.datetime(2026, 8, day))]
    daily.archive_rows(frame(spark, rows), archive)
    if stop != "nowhere":
        real = retention.empty_folders

        def stopped(like, folders):
            real(like, folders[:1] if stop == "within deletion" else [])
            raise KeyboardInterrupt

        monkeypatch.setattr(retention, "empty_folders", stopped)
        with pytest.raises(KeyboardInterrupt):
            retention.retire_days(spark, archive, summaries, "2026-09-15", 1)
        monkeypatch.setattr(retention, "empty_folders", real)
    for _ in range(2):
        found = retention.retire_days(spark, archive, summaries, "2026-09-15", 1).collect()
        assert sorted((x.log_date.day, x.cnt, x.sum_v, x.sumsq_v, x.min_v, x.max_v) for x in found) == [(1, 3, 4.0, 6.0, 1.0, 2.0), (2, 3, 5.0, 9.0, 1.0, 2.0)]
        assert {x.log_date.day for x in spark.read.parquet(archive).collect()} == {30}


def test_drafts_are_made_once_with_unused_ids(spark, tmp_dir):
    path = os.path.join(tmp_dir, "standards")
    values = [1.0 + i % 7 / 10 for i in range(200)]
    log = frame(spark, log_rows(values, start=dt.datetime(2026, 8, 1)))
    log = log.union(log.withColumn("app_id", F.lit("NEW1"))).union(log.withColumn("app_id", F.lit("NEW2")).withColumn("loading_time", F.lit(2.0)))
    log = log.union(log.withColumn("app_id", F.lit("NEW3")).limit(50))
    known = log.first()
    spark.createDataFrame([(70, known.chain_id, known.app_id, known.page_type, 1.0, None, 5, dt.date(2027, 1, 1), "team")], TARGET_SCHEMA).write.parquet(path)
    drafts = targets.draft_standards(log, path, "2026-08-31").collect()
    limits = charting.limits_rows(log.where("app_id = 'NEW1'"), "2026-08-31").where("qcc_tp = 'M'").first()
    assert [(x.app_id, x.target_mean, x.subgroup_size, x.set_on) for x in drafts] == [("NEW1", limits.cl, 5, dt.date(2026, 8, 31))]
    assert drafts[0].target_id > 70 and drafts[0].target_sd == pytest.approx((limits.ucl - limits.cl) / 1.427 / 0.94, abs=2e-4)
    assert targets.draft_standards(log, path, "2026-08-31").count() == 0
    assert spark.read.parquet(path).count() == 2


def test_sizes_without_a_factor_are_errors(spark):
    log = frame(spark, log_rows([1.0], start=dt.datetime(2026, 8, 1)))
    for size in (1, 16):
        with pytest.raises(ValueError):
            charting.limits_by_size(log, "2026-08-31", [5, size])
