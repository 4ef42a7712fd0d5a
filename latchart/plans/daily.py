"""The daily job and its steps: validate the export batch, archive it, refresh the outputs.

Every output is written so that running a day again leaves it as after one
run: the archive and the statistics and limits tables replace the day's
partition, and the registry only receives screens it lacks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latchart.operators.cleaning import clean_log, months_before, slice_until, to_date
from latchart.plans.charting import DAYS_AT_ONCE, LIMITS_COLUMNS, LIMITS_SCHEMA, limits_of_days, limits_rows
from latchart.plans.registry import register_new_screens
from latchart.plans.statistics import loading_stats
from latchart.schema import PAGE_LOAD_COLUMNS, PAGE_LOAD_SCHEMA
from latchart.session import checkpointed
from latchart.sinks.files import archive_by_date, merge_into_store, write_partitions
from latchart.sources.export_csv import read_export_drop_malformed, validate_batches

ARCHIVE_SCHEMA = T.StructType([*PAGE_LOAD_SCHEMA.fields, T.StructField("log_date", T.DateType())])
OUTPUTS = ["archive", "registry", "stats", "limits"]


def archive_rows(df: DataFrame, archive_path: str) -> DataFrame:
    """Complete log rows landed by access date; returns the folder read back."""
    clean = clean_log(df).select(*PAGE_LOAD_COLUMNS)
    archive_by_date(clean, archive_path)
    return df.sparkSession.read.parquet(archive_path)


def _rows_in_partition(spark: SparkSession, path: str, col: str, value) -> int:
    return spark.read.schema(f"{col} date").parquet(path).where(F.col(col) == F.lit(value)).count()


def files_of_day(spark: SparkSession, paths: str | Sequence[str], day: dt.date) -> list[str]:
    """The files among `paths` (files or globs) whose name holds `day`."""
    found = []
    for pattern in [paths] if isinstance(paths, str) else paths:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found += [x.getPath() for x in fs.globStatus(p) or []]
    return [p.toString() for p in found if day.isoformat() in p.getName()]


def _summary(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    schema = T.StructType([T.StructField("output", T.StringType()),
                           T.StructField("rows_written", T.LongType())])
    return spark.createDataFrame([(k, int(counts.get(k, 0))) for k in OUTPUTS], schema)


def run_daily_job(spark: SparkSession, day, export_paths: str | Sequence[str],
                  archive_path: str, registry_path: str, stats_path: str, limits_path: str,
                  months: int = 3) -> DataFrame:
    """Load one day's export files and refresh the registry, statistics and limits.

    Only files that name `day` are read.  A batch that fails validation, or has
    no file, writes nothing and reports 0 for every output.
    Statistics and limits are computed for run date `day` over the archive.
    """
    d = to_date(day)
    export_paths = files_of_day(spark, export_paths, d)
    if not export_paths:
        return _summary(spark, {})
    report = validate_batches(spark, export_paths).where(F.col("day") == F.lit(d)).first()
    if report is None or not report["valid"]:
        return _summary(spark, {})

    # The export carries no receipt time per row; the file's landing time stands in.
    batch = read_export_drop_malformed(spark, export_paths, with_time=True)
    complete = clean_log(batch)
    archive_by_date(complete.select(*PAGE_LOAD_COLUMNS), archive_path, days=[d])
    counts = {"archive": _rows_in_partition(spark, archive_path, "log_date", d)}

    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)
    todays = archive.where(F.col("log_date") == F.lit(d))
    counts["registry"] = register_new_screens(todays, registry_path).count()

    counts["stats"] = store_screen_stats(archive, d, stats_path, months)
    counts["limits"] = store_control_limits(archive, d, limits_path, months)
    return _summary(spark, counts)


def days_between(first_day, last_day) -> list[dt.date]:
    a, b = to_date(first_day), to_date(last_day)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def finished_days(spark: SparkSession, progress_path: str) -> set[dt.date]:
    """Days recorded as finished in the progress folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(progress_path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return set()
    return {r[0] for r in spark.read.parquet(progress_path).select("day").distinct().collect()}


def backfill_limits(log: DataFrame, first_day, last_day, output_path: str, progress_path: str,
                    months: int = 3) -> DataFrame:
    """Limits for every day of a range, resumable: finished days are recorded and skipped.

    Day D is computed over rows with access date <= D, written by replacing
    partition aggr_dt = D, and only then recorded in the progress folder; a
    stop between the two just recomputes D on restart, which rewrites the same
    partition.  Open days are computed a week at a time, since they share most
    of their rows.  The driver loops over days (a bounded calendar range), never
    over data.
    """
    spark = log.sparkSession
    done = finished_days(spark, progress_path)
    todo = [d for d in days_between(first_day, last_day) if d not in done]
    for i in range(0, len(todo), DAYS_AT_ONCE):
        week = todo[i:i + DAYS_AT_ONCE]
        rows = checkpointed(limits_of_days(log, week, months))
        for d in week:
            write_partitions(rows.where(F.col("aggr_dt") == F.lit(d)), output_path, "aggr_dt", [d])
            spark.createDataFrame([(d,)], "day date").write.mode("append").parquet(progress_path)
    return spark.read.schema(LIMITS_SCHEMA).parquet(output_path).select(*LIMITS_COLUMNS)


def merge_limits(log: DataFrame, as_of_dates: Sequence, store_path: str,
                 months: int = 3) -> DataFrame:
    """Upsert the limits of each run date into the keyed store, in order; returns the store.

    A run date and the next one are computed from one pass over the log when they
    are at most a third of their window apart, so that they share most rows and a
    task has few more to number.
    """
    keys = ["aggr_dt", "chain_id", "app_id", "page_name", "page_type", "qcc_tp", "use_tp"]
    days, limits = [to_date(d) for d in as_of_dates], {}
    for i, day in enumerate(days):
        if day not in limits:
            near = sorted({d for d in days[i:i + 2] if months_before(max(d, day), months // 3) <= min(d, day)})
            rows = checkpointed(limits_rows(log, near, months))
            limits |= {d: rows.where(F.col("aggr_dt") == F.lit(d)) for d in near}
        merge_into_store(limits[day], store_path, keys)
    return log.sparkSession.read.schema(LIMITS_SCHEMA).parquet(store_path).select(*LIMITS_COLUMNS)


def store_screen_stats(log: DataFrame, as_of, stats_path: str, months: int = 3) -> int:
    """Statistics of run date `as_of` written to the statistics table; returns its rows."""
    d = to_date(as_of)
    write_partitions(loading_stats(slice_until(log, d), d, months), stats_path, "aggr_dt", [d])
    return _rows_in_partition(log.sparkSession, stats_path, "aggr_dt", d)


def store_control_limits(log: DataFrame, as_of, limits_path: str, months: int = 3) -> int:
    """Trial and revised limits of run date `as_of`, or of several, written to the limits table; returns their rows."""
    days = [to_date(d) for d in (as_of if isinstance(as_of, (list, tuple)) else [as_of])]
    write_partitions(limits_of_days(log, days, months), limits_path, "aggr_dt", days)
    return sum(_rows_in_partition(log.sparkSession, limits_path, "aggr_dt", d) for d in days)
