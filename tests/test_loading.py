"""Loading line by line, late rows and measurement sheets, on files and rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from latchart.operators import subgroups
from latchart.plans import charting, daily, loading
from latchart.sinks.files import write_partitions
from latchart.sources.export_lines import numbered_lines
from test_golden import frame, log_rows

GOOD = "2026-08-10 {:02}:{:02}:00,mart,APP1,home,main,0.5,0.4,0.1,E1,10.0.0.1,chrome"


def write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_line_numbers_hold_across_the_blocks_of_a_file(spark, tmp_dir):
    lines = [f"line {i} " + "x" * (i % 90) for i in range(1, 3000)]
    write(tmp_dir, "a.csv", lines)
    write(tmp_dir, "b.csv", lines[:5])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        rows = numbered_lines(spark, f"{tmp_dir}/*.csv")
        assert rows.rdd.getNumPartitions() > 1
        found = {(x.file_name, x.line_no): x.line for x in rows.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {("a.csv", i): x for i, x in enumerate(lines, 1)} | {("b.csv", i): x for i, x in enumerate(lines[:5], 1)}


def test_late_rows_correct_only_the_limits_they_touch(spark, tmp_dir):
    archive, limits = os.path.join(tmp_dir, "archive"), os.path.join(tmp_dir, "limits")
    start = dt.datetime(2026, 8, 1)
    rows = frame(spark, log_rows([1.0 + i % 7 / 10 for i in range(300)], start=start)).withColumn("received_at", F.col("access_time"))
    daily.archive_rows(rows, archive)
    stored = spark.read.schema(daily.ARCHIVE_SCHEMA).parquet(archive)
    runs = [dt.date(2026, 8, x) for x in (7, 8, 9)]
    for run in runs:
        daily.store_control_limits(stored, run, limits)
    received = F.lit("2026-08-10 05:00:00").cast("timestamp_ntz")
    late = frame(spark, log_rows([9.0] * 5, start=dt.datetime(2026, 8, 8, 12))).withColumn("received_at", received)
    log = rows.union(late)
    changed = loading.refresh_limits(log, "2026-08-10", archive, limits).collect()
    assert {(x.aggr_dt, x.qcc_tp) for x in changed} >= {(runs[1], "D"), (runs[2], "D")} and runs[0] not in {x.aggr_dt for x in changed}
    assert all(x.old_cl is not None and x.ucl > x.old_ucl for x in changed if x.qcc_tp == "D")
    assert spark.read.parquet(archive).count() == 305
    assert loading.refresh_limits(log, "2026-08-10", archive, limits).count() == 0
    assert spark.read.parquet(archive).count() == 305
    expected = {tuple(x) for run in runs for x in daily.limits_rows(log.where(F.to_date("access_time") <= F.lit(run)), run).collect()}
    assert {tuple(x) for x in spark.read.schema(daily.LIMITS_SCHEMA).parquet(limits).select(*daily.LIMITS_COLUMNS).collect()} == expected


def test_a_refresh_numbers_the_archive_once_for_all_run_dates(spark, tmp_dir, monkeypatch):
    archive, limits, numbered = os.path.join(tmp_dir, "archive"), os.path.join(tmp_dir, "limits"), []
    rows = frame(spark, log_rows([1.0 + i % 7 / 10 for i in range(203)], start=dt.datetime(2026, 8, 6, 22))).withColumn("received_at", F.col("access_time"))
    received = F.lit("2026-08-10 05:00:00").cast("timestamp_ntz")
    late = frame(spark, log_rows([9.0], start=dt.datetime(2026, 8, 7))).withColumn("received_at", received)
    daily.archive_rows(rows, archive)
    for day in (7, 8, 9):
        daily.store_control_limits(rows, dt.date(2026, 8, day), limits)
    for module in (charting, subgroups):
        monkeypatch.setattr(module, "number_rows", lambda *args, number=module.number_rows, **options: numbered.append(1) or number(*args, **options))
    changed = loading.refresh_limits(rows.union(late), "2026-08-10", archive, limits).collect()
    assert {r.aggr_dt.day for r in changed} == {7, 8, 9}
    assert len(numbered) == 1


def test_a_refresh_opens_only_the_archive_days_of_its_windows(spark, tmp_dir):
    archive, limits = os.path.join(tmp_dir, "archive"), os.path.join(tmp_dir, "limits")
    # Two of the windows begin inside the series; the first starts on 8 May.
    values = [1.0 + i % 7 / 10 for i in range(500)]
    rows = frame(spark, log_rows(values[:200], start=dt.datetime(2026, 5, 8)) + log_rows(values[200:], start=dt.datetime(2026, 5, 9, 22))).withColumn("received_at", F.col("access_time"))
    late = frame(spark, log_rows([9.0], start=dt.datetime(2026, 8, 7))).withColumn("received_at", F.lit("2026-08-10 05:00:00").cast("timestamp_ntz"))
    daily.archive_rows(rows, archive)
    daily.store_control_limits(rows, [dt.date(2026, 8, day) for day in (7, 8, 9)], limits)
    # Days around the windows, made up for the test, that cannot be read.
    for day in ("2026-05-07", "2026-08-10"):
        write(f"{archive}/log_date={day}", "part-0.parquet", ["no Parquet file"])
    changed = loading.refresh_limits(rows.union(late), "2026-08-10", archive, limits).collect()
    assert {r.aggr_dt.day for r in changed} == {7, 8, 9}
    expected = {tuple(x) for day in (7, 8, 9) for x in charting.limits_rows(rows.union(late), dt.date(2026, 8, day)).collect()}
    assert {tuple(x) for x in spark.read.schema(daily.LIMITS_SCHEMA).parquet(limits).select(*daily.LIMITS_COLUMNS).collect()} == expected


def test_a_named_partition_without_rows_is_emptied(spark, tmp_dir):
    path = os.path.join(tmp_dir, "table")
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "v int, k string")
    write_partitions(rows, path, "k", ["a", "b", "x"])
    write_partitions(rows.where("k = 'a'"), path, "k", ["a", "b"])
    assert {(x.k, x.v) for x in spark.read.parquet(path).collect()} == {("a", 1), ("c", 3)}
