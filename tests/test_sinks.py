"""Writers: archive partitions, keyed store, catalog insert, database append, resumable backfill.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from latchart.operators import subgroups
from latchart.plans import charting, daily
from latchart.schema import PAGE_LOAD_SCHEMA
from latchart.sinks.catalog import insert_by_position
from latchart.sinks.files import merge_into_store
from test_golden import GOLDEN, frame, log_rows


def test_archive_replaces_only_present_dates(spark, tmp_dir):
    path = os.path.join(tmp_dir, "archive")
    day1 = log_rows([1.0, 2.0], start=dt.datetime(2026, 8, 1))
    day2 = log_rows([3.0], start=dt.datetime(2026, 8, 2))
    daily.archive_rows(frame(spark, day1 + day2 + day2), path)
    again = daily.archive_rows(frame(spark, log_rows([9.0], start=dt.datetime(2026, 8, 2))), path)
    counts = {r.log_date: r["count"] for r in again.groupBy("log_date").count().collect()}
    assert counts == {dt.date(2026, 8, 1): 2, dt.date(2026, 8, 2): 1}
    rerun = daily.archive_rows(frame(spark, log_rows([9.0], start=dt.datetime(2026, 8, 2))), path)
    assert rerun.count() == 3


def test_keyed_store_upserts(spark, tmp_dir):
    path = os.path.join(tmp_dir, "store")
    schema = "aggr_dt date, k string, v double"
    a = spark.createDataFrame([(dt.date(2026, 1, 1), "x", 1.0), (dt.date(2026, 1, 1), "y", 2.0)], schema)
    b = spark.createDataFrame([(dt.date(2026, 1, 2), "x", 3.0)], schema)
    c = spark.createDataFrame([(dt.date(2026, 1, 1), "x", 5.0)], schema)
    for df in (a, b, c, c):
        merge_into_store(df, path, ["aggr_dt", "k"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("aggr_dt", "k", "v").collect())
    assert got == [(dt.date(2026, 1, 1), "x", 5.0), (dt.date(2026, 1, 1), "y", 2.0),
                   (dt.date(2026, 1, 2), "x", 3.0)]


def test_catalog_insert_by_position(spark, tmp_dir):
    table = "limits_test_catalog"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} (a STRING, b DOUBLE) USING parquet "
              f"LOCATION '{os.path.join(tmp_dir, 'cat')}'")
    spark.table(table).count()
    out = insert_by_position(spark.createDataFrame([(1.5, "q")], "b double, a string")
                             .select(F.col("a").alias("b"), F.col("b").alias("a")), table)
    assert [tuple(r) for r in out.collect()] == [("q", 1.5)]


def test_backfill_resumes_without_repeating(spark, tmp_dir):
    out, progress = os.path.join(tmp_dir, "bf"), os.path.join(tmp_dir, "bf-progress")
    log = frame(spark, log_rows(GOLDEN, start=dt.datetime(2026, 9, 1)))
    daily.backfill_limits(log, "2026-09-01", "2026-09-02", out, progress)
    res = daily.backfill_limits(log, "2026-09-01", "2026-09-04", out, progress)
    per_day = {r.aggr_dt: r["count"] for r in res.groupBy("aggr_dt").count().collect()}
    assert per_day == {dt.date(2026, 9, d): 2 for d in (1, 2, 3, 4)}
    assert spark.read.parquet(progress).count() == 4


def test_backfill_numbers_the_log_once_for_a_week(spark, tmp_dir, monkeypatch):
    numbered = []
    for module in (charting, subgroups):
        monkeypatch.setattr(module, "number_rows", lambda *args, number=module.number_rows, **options: numbered.append(1) or number(*args, **options))
    # Windows of one month start at different rows of the series, and each ends inside a subgroup.
    values = [round(1 + i * 37 % 101 / 100, 3) for i in range(1500)]
    log = frame(spark, [(row[0] + i * dt.timedelta(minutes=66), *row[1:]) for i, row in enumerate(log_rows(values, start=dt.datetime(2026, 8, 1)))]
                + log_rows(GOLDEN, ("c1", "APP2", "home", "main"), dt.datetime(2026, 9, 2, 23)))
    days = [dt.date(2026, 9, d) for d in range(1, 8)]
    found = daily.backfill_limits(log, days[0], days[-1], os.path.join(tmp_dir, "bf"), os.path.join(tmp_dir, "bf-progress"), months=1).collect()
    assert len(numbered) == 1
    assert {tuple(r) for r in found} == {tuple(r) for day in days for r in charting.limits_rows(log, day, 1).collect()}
    assert len({r.cl for r in found}) > 7


def test_neighbouring_runs_are_merged_from_one_numbering(spark, tmp_dir, monkeypatch):
    numbered = []
    for module in (charting, subgroups):
        monkeypatch.setattr(module, "number_rows", lambda *args, number=module.number_rows, **options: numbered.append(1) or number(*args, **options))
    # The windows start and end inside subgroups, and APP2 has enough rows in the later one only.
    values = [round(1 + i * 37 % 101 / 100, 3) for i in range(1500)]
    log = frame(spark, [(row[0] + i * dt.timedelta(minutes=130), *row[1:]) for i, row in enumerate(log_rows(values, start=dt.datetime(2026, 5, 20)))]
                + log_rows(GOLDEN, ("c1", "APP2", "home", "main"), dt.datetime(2026, 8, 31, 23)) + log_rows([float("nan")]) + log_rows([1.0], ("c1", None, "home", "main")))
    days = ["2026-08-31", "2026-09-30", "2026-09-30", "2026-06-30"]
    found = [tuple(r) for r in daily.merge_limits(log, days, os.path.join(tmp_dir, "store")).collect()]
    assert len(numbered) == 2
    expected = {tuple(r) for day in days for r in charting.limits_rows(log, day).collect()}
    assert set(found) == expected and len(found) == len(expected) == 8
