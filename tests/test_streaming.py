"""Streaming jobs run over made-up log files, stopped midway and restarted."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from latchart.schema import PAGE_LOAD_SCHEMA
from latchart.streaming import export_streams, log_streams

T0 = dt.datetime(2026, 8, 1, 10, 0, 0)


def row(screen, minutes, value, recv_minutes, browser="chrome"):
    t = T0 + dt.timedelta(minutes=minutes)
    return (t, "c1", screen, "page", "main", value + 0.1, value, 0.1, "E1", "10.0.0.1", browser,
            T0 + dt.timedelta(minutes=recv_minutes))


def land(spark, rows, folder, name):
    spark.createDataFrame(rows, PAGE_LOAD_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, name))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_archive_and_dedup_survive_a_restart(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    first = [row("A", 0, 1.0, 1), row("A", 0, 1.0, 1), row("A", 0, 1.0, 60 * 24),
             row("B", 5, 2.0, 6), row("B", 6, 2.0, 7, browser=None)]
    second = [row("A", 0, 1.0, 60 * 49), row("A", 0, 1.0, 60 * 50), row("B", 5, 2.0, 60 * 60)]
    archive, ck_a = os.path.join(tmp_dir, "archive"), os.path.join(tmp_dir, "ck-a")
    dedup, ck_d = os.path.join(tmp_dir, "dedup"), os.path.join(tmp_dir, "ck-d")
    land(spark, first, src, "b1")

    def start_all():
        run(log_streams.archive_stream(log_streams.log_stream(spark, f"{src}/*"), archive, ck_a,
                                       available_now=True))
        run(log_streams.dedup_stream(log_streams.log_stream(spark, f"{src}/*"), dedup, ck_d,
                                     available_now=True))

    start_all()
    land(spark, second, src, "b2")
    start_all()
    assert spark.read.parquet(archive).count() == 7
    kept = sorted((r.app_id, r.received_at)
                  for r in log_streams.deduplicated_table(spark, dedup).collect())
    # A: kept at minute 1, copies within 48 h dropped, minute 49 h kept again, 50 h dropped.
    # B: the NULL-browser row is another access; minute 60 h is 60 h after the kept one.
    assert kept == [
        ("A", T0 + dt.timedelta(minutes=1)), ("A", T0 + dt.timedelta(minutes=60 * 49)),
        ("B", T0 + dt.timedelta(minutes=6)), ("B", T0 + dt.timedelta(minutes=7)),
        ("B", T0 + dt.timedelta(minutes=60 * 60)),
    ]


def test_dedup_lists_only_the_days_within_its_horizon(spark, tmp_dir, monkeypatch):
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("src", "out", "ck"))
    listed = []
    monkeypatch.setattr(log_streams, "partitions_from", lambda *args, find=log_streams.partitions_from: listed.append(find(*args)) or listed[-1])
    day = 60 * 24
    # After a pause longer than the horizon, no day is left to look back at.
    for i, arrivals in enumerate([[0, day, 3 * day], [4 * day, 5 * day], [9 * day]]):
        land(spark, [row("A", 0, 1.0, at) for at in arrivals], src, f"b{i}")
        run(log_streams.dedup_stream(log_streams.log_stream(spark, f"{src}/*"), out, ck, available_now=True))
    assert [[os.path.basename(folder) for folder in folders] for folders in listed] == [["_day=2026-08-04"], []]
    kept = sorted(r.received_at for r in log_streams.deduplicated_table(spark, out).collect())
    assert kept == [T0 + dt.timedelta(days=n) for n in (0, 3, 9)]


def test_subgroup_monitor_judges_complete_runs_only(spark, tmp_dir):
    src = os.path.join(tmp_dir, "src")
    values = [1.0, 1.0, 5.0, 5.0, 1.0, 9.0, 9.0]
    rows = [row("A", i, v, i + 1) for i, v in enumerate(values)]
    standards = spark.createDataFrame([("c1", "A", "main", 2, 0.5, 2.0)],
                                      "chain_id string, app_id string, page_type string, "
                                      "subgroup_size int, lcl double, ucl double")
    out, ck = os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "ck")
    land(spark, rows[:3], src, "b1")
    run(log_streams.subgroup_monitor_stream(log_streams.log_stream(spark, f"{src}/*"), standards,
                                            out, ck, available_now=True))
    land(spark, rows[3:], src, "b2")
    run(log_streams.subgroup_monitor_stream(log_streams.log_stream(spark, f"{src}/*"), standards,
                                            out, ck, available_now=True))
    got = sorted((r.seq, r.x) for r in log_streams.monitor_signals(spark, out).collect())
    # Runs: (1,1) in control, (5,5) out, (1,9) out; the last 9 waits for its pair.
    assert got == [(1, 5.0), (2, 5.0)]


def test_subgroup_monitor_orders_rows_received_together_across_files(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("src", "out", "ck"))
    standards = spark.createDataFrame([("c1", "A", "main", 2, 0.5, 4.0)],
                                      "chain_id string, app_id string, page_type string, "
                                      "subgroup_size int, lcl double, ucl double")
    # By access time the values are 1, 1, 9, 9, all received at the same moment.
    files = [[row("A", 1, 1.0, 9), row("A", 3, 9.0, 9)], [row("A", 2, 1.0, 9), row("A", 4, 9.0, 9)],
             [row("A", 5, 1.0, 10)]]
    for i, rows in enumerate(files):
        land(spark, rows, src, f"b{i}")
        run(log_streams.subgroup_monitor_stream(log_streams.log_stream(spark, f"{src}/*"),
                                                standards, out, ck, available_now=True))
    assert [(r.seq, r.x) for r in log_streams.monitor_signals(spark, out).collect()] == [(1, 9.0)]


def test_subgroup_monitor_continues_runs_over_batches_without_state(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("src", "out", "ck"))
    standards = spark.createDataFrame([("c1", screen, "main", 3, 0.5, 2.0) for screen in "AB"],
                                      "chain_id string, app_id string, page_type string, subgroup_size int, lcl double, ucl double")
    # Screen B pauses for a batch right after a complete run; C has no standard.
    files = [[row("A", i, 3.0, i) for i in range(4)] + [row("B", i, 1.0, i) for i in range(3)] + [row("C", 9, 9.0, 9)],
             [row("A", i, 1.0, i) for i in range(10, 14)],
             [row("B", i, 0.1 * (i - 19), i) for i in range(20, 23)] + [row("A", 22, 9.0, 22)]]
    found = []
    for i, rows in enumerate(files):
        land(spark, rows, src, f"b{i}")
        run(log_streams.subgroup_monitor_stream(log_streams.log_stream(spark, f"{src}/*"), standards, out, ck, available_now=True))
        found.append(sorted((r.app_id, r.seq, r.x, (r.last_received - T0) // dt.timedelta(minutes=1)) for r in log_streams.monitor_signals(spark, out).collect()))
    assert found == [[("A", 0, 3.0, 2)], [("A", 0, 3.0, 2)], [("A", 0, 3.0, 2), ("A", 2, 3.6667, 22), ("B", 1, 0.2, 22)]]
    assert not os.path.exists(os.path.join(ck, "state"))


def test_hours_are_emitted_once_when_closed_and_late_rows_set_aside(spark, tmp_dir):
    src, store, late, ck = (os.path.join(tmp_dir, n) for n in ("src", "store", "late", "ck"))

    def figures(rows, name, **options):
        land(spark, rows, src, name)
        for q in log_streams.hourly_stats_stream(log_streams.log_stream(spark, f"{src}/*"), store, late, ck, available_now=True):
            run(q)
        return sorted((r.window_start.day, r.window_start.hour, r.rows, r.mean_loading, r.max_loading)
                      for r in log_streams.hourly_stats_table(spark, store, **options).collect())

    # The access dated a day ahead closes nothing; the hour from 10 closes at minute 180.
    assert figures([row("A", 0, 1.0, 5), row("A", 60 * 24, 4.0, 6), row("A", 10, 3.0, 170)], "b1") == []
    assert figures([row("A", 20, 8.0, 180)], "b2") == []
    assert figures([row("A", 21, 4.0, 180), row("A", 22, 7.0, 181), row("A", 70, 2.0, 200)], "b3") == [(1, 10, 4, 4.0, 8.0)]
    assert figures([row("A", 23, 7.0, 230)], "b4", open_hours=True) == [(1, 10, 4, 4.0, 8.0), (1, 11, 1, 2.0, 2.0), (2, 10, 1, 4.0, 4.0)]
    assert figures([row("A", 250, 5.0, 251)], "b5") == [(1, 10, 4, 4.0, 8.0), (1, 11, 1, 2.0, 2.0)]
    assert spark.read.parquet(late).count() == 2


def test_a_replayed_batch_changes_no_hour(spark, tmp_dir):
    store = os.path.join(tmp_dir, "store")
    write = log_streams._hour_sink(store, 2)
    batches = [[row("A", 0, 1.0, 5)], [row("A", 1, 3.0, 9)], [row("A", 200, 1.0, 201)]]
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, PAGE_LOAD_SCHEMA).withColumn("window_start", F.date_trunc("hour", "access_time").cast("timestamp_ntz"))
        for _ in range(2):
            write(batch, number)
    assert [(r.rows, r.mean_loading) for r in log_streams.hourly_stats_table(spark, store).collect()] == [(2, 2.0)]
    assert log_streams.hourly_stats_table(spark, store, open_hours=True).count() == 2


def test_dedup_looks_back_one_horizon_only(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("src", "out", "ck"))
    hours = [0, 30, 48, 49, 97, 98, 300]
    for hour in hours:
        land(spark, [row("A", 0, 1.0, 60 * hour), row("A", 0, 1.0, 60 * hour), row("A", 0, float("nan"), 60 * hour, None)], src, f"h{hour}")
        run(log_streams.dedup_stream(log_streams.log_stream(spark, f"{src}/*"), out, ck, available_now=True))
    kept = log_streams.deduplicated_table(spark, out).groupBy("browser_type").agg(F.sort_array(F.collect_list("received_at")).alias("at")).collect()
    assert len(kept) == 2
    for found in kept:
        assert [(t - T0) // dt.timedelta(hours=1) for t in found["at"]] == [0, 49, 98, 300]


def test_dedup_keeps_very_late_future_dated_and_nearly_simultaneous_rows(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, n) for n in ("src", "out", "ck"))
    moment = row("A", 0, 1.0, 3)
    later = (moment[0] + dt.timedelta(microseconds=1), *moment[1:])
    land(spark, [row("A", 60 * 24 * 400, 1.0, 1), moment, later], src, "b1")
    run(log_streams.dedup_stream(log_streams.log_stream(spark, f"{src}/*"), out, ck, available_now=True))
    land(spark, [row("B", -60 * 24 * 30, 1.0, 5), row("B", 1, 1.0, 6)], src, "b2")
    run(log_streams.dedup_stream(log_streams.log_stream(spark, f"{src}/*"), out, ck, available_now=True))
    assert log_streams.deduplicated_table(spark, out).count() == 5


def test_registration_survives_a_batch_without_new_screens(spark, tmp_dir):
    src, store, ck = (os.path.join(tmp_dir, n) for n in ("src", "store", "ck"))
    registry = spark.createDataFrame([("c1", "A", "page", "main")], "chain_id string, app_id string, page_name string, page_type string")

    def register():
        run(log_streams.register_stream(log_streams.log_stream(spark, f"{src}/*"), registry, store, ck, available_now=True))
        return [r.app_id for r in log_streams.registered_table(spark, store).collect()]

    land(spark, [row("A", 0, 1.0, 1)], src, "b1")
    assert register() == []
    land(spark, [row("B", 5, 1.0, 6)], src, "b2")
    assert register() == ["B"]


def test_registration_keeps_the_earliest_access_without_state(spark, tmp_dir):
    src, store, ck = (os.path.join(tmp_dir, n) for n in ("src", "store", "ck"))
    registry = spark.createDataFrame([("c1", "A", None, "main")], "chain_id string, app_id string, page_name string, page_type string")
    found = []
    for i, rows in enumerate([[row("B", 9, 1.0, 10), row("A", 1, 1.0, 10)], [row("B", 3, 1.0, 11), row("C", 5, 1.0, 11)], [row("B", 7, 1.0, 12)]]):
        land(spark, rows, src, f"b{i}")
        run(log_streams.register_stream(log_streams.log_stream(spark, f"{src}/*"), registry, store, ck, available_now=True))
        found.append(sorted((r.app_id, (r.first_access - T0) // dt.timedelta(minutes=1)) for r in log_streams.registered_table(spark, store).collect()))
    assert found == [[("B", 9)], [("B", 3), ("C", 5)], [("B", 3), ("C", 5)]]
    # A state store costs each batch one task and several files for every shuffle partition.
    assert not os.path.exists(os.path.join(ck, "state"))


def test_export_ingest_takes_a_backlog_of_small_files_in_one_batch(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, name) for name in ("exports", "out", "ck"))
    os.mkdir(src)
    line = "2026-08-01 10:00:00,c1,A,page,main,1.1,1.0,0.1,E1,10.0.0.1,chrome"
    for i in range(6):
        with open(os.path.join(src, f"day{i}.csv"), "w") as f:
            f.write("a,b,c,d,e,f,g,h,i,j,k\n" + f"{line}\n" * (i + 1))
    run(export_streams.export_ingest_stream(spark, src, out, ck, available_now=True))
    found = {r.source_file: r["count"] for r in spark.read.parquet(out).groupBy("source_file").count().collect()}
    assert found == {f"day{i}.csv": i + 1 for i in range(6)}
    assert [name for name in os.listdir(os.path.join(ck, "commits")) if name.isdigit()] == ["0"]


def test_a_batch_is_read_once_for_its_hours(spark, tmp_dir):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    store = os.path.join(tmp_dir, "store")
    rows = [row("A", 0, 1.0, 5), row("A", 1, 3.0, 200), row("A", 210, 2.0, 211)]
    batch = spark.createDataFrame(rows, PAGE_LOAD_SCHEMA).withColumn("window_start", F.date_trunc("hour", "access_time").cast("timestamp_ntz"))
    log_streams._hour_sink(store, 2)(batch.mapInArrow(counted, batch.schema), 0)
    assert seen.value == len(rows)
    # The late row closes its hour, without counting for it.
    assert [(r.rows, r.mean_loading) for r in log_streams.hourly_stats_table(spark, store).collect()] == [(1, 1.0)]
