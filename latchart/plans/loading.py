"""Keeping the log archive complete: loading export files line by line, and rows that arrive days late."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.operators.cleaning import clean_log, first_day, months_before, to_date
from latchart.plans.charting import DAYS_AT_ONCE, LIMITS_COLUMNS, LIMITS_SCHEMA, MONTHS, limits_of_days
from latchart.plans.daily import ARCHIVE_SCHEMA
from latchart.schema import KEYS, PAGE_LOAD_COLUMNS
from latchart.session import checkpointed
from latchart.sinks.files import archive_by_date, write_partitions
from latchart.sources.export_lines import judged_lines

QUARANTINE_COLUMNS = ["file_name", "line_no", "reason", "line"]


def load_with_quarantine(spark: SparkSession, paths: str | Sequence[str], archive_path: str, quarantine_path: str) -> DataFrame:
    """Load export files into the archive and set aside every line that cannot be loaded.

    Each non-blank data line goes to one of both places.  `paths` must cover all
    files of the days they name: these days are replaced in the archive and in
    the quarantine table, so a rerun leaves both as they were, and a corrected
    file takes its lines out of quarantine.  Returns the quarantined lines:
    file_name, line_no, reason and the line as it stands in the file.
    """
    lines = checkpointed(judged_lines(spark, paths))
    days = [row.file_day for row in lines.select("file_day").distinct().collect()]  # calendar days
    loaded = lines.where("reason is null").withColumn("received_at", F.col("file_time"))
    archive_by_date(loaded.select(*PAGE_LOAD_COLUMNS), archive_path, days=days)
    quarantined = lines.where("reason is not null").select("file_day", *QUARANTINE_COLUMNS)
    write_partitions(quarantined, quarantine_path, "file_day", days)
    stored = spark.read.schema(quarantined.schema).parquet(quarantine_path)
    return stored.where(F.col("file_day").isin(days)).select(*QUARANTINE_COLUMNS)


def add_late_rows(late: DataFrame, archive_path: str, received_on: dt.date) -> list[dt.date]:
    """Add rows received on one day to their archive days, keeping the rows there; returns these days.

    Archived rows that were received on the same day give way to `late`, which
    holds all of them, so adding them again changes nothing.
    """
    spark = late.sparkSession
    late = checkpointed(late.select(*PAGE_LOAD_COLUMNS))
    days = sorted(row.day for row in late.select(F.to_date("access_time").alias("day")).distinct().collect())  # calendar days
    if days:
        archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)
        kept = archive.where(F.col("log_date").isin(days) & ~F.to_date("received_at").eqNullSafe(F.lit(received_on)))
        archive_by_date(checkpointed(kept.select(*PAGE_LOAD_COLUMNS).union(late)), archive_path)
    return days


def refresh_limits(log: DataFrame, received_on, archive_path: str, limits_path: str, days: int = 3, months: int = MONTHS) -> DataFrame:
    """Add the rows of `log` received on one day but accessed before it, and correct the limits they change.

    Of the `days` run dates before `received_on`, those with such a row in
    their window of `months` are computed again over the enlarged archive and
    replaced in the limits table.  Returns the rows that are new or differ, with
    their old limits.  A second run finds nothing to change.
    """
    spark, day = log.sparkSession, to_date(received_on)
    late = clean_log(log).where((F.to_date("received_at") == F.lit(day)) & (F.to_date("access_time") < F.lit(day)))
    added = add_late_rows(late, archive_path, day)
    runs = [day - dt.timedelta(days=back) for back in range(days, 0, -1)]
    runs = [run for run in runs if any(months_before(run, months) < x <= run for x in added)]
    key = ["aggr_dt", *KEYS, "qcc_tp"]
    limits = ["ucl", "cl", "lcl"]
    old = spark.read.schema(LIMITS_SCHEMA).parquet(limits_path).where(F.col("aggr_dt").isin(runs))
    old = checkpointed(old.select(*key, *(F.col(x).alias(f"old_{x}") for x in limits), F.lit(True).alias("stored")))
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)
    new = spark.createDataFrame([], LIMITS_SCHEMA)
    for i in range(0, len(runs), DAYS_AT_ONCE):
        some = runs[i:i + DAYS_AT_ONCE]
        # Named by its partitions, a window is read without opening the rest of the archive.
        window = archive.where(F.col("log_date").between(F.lit(first_day(some[0], months)), F.lit(some[-1])))
        rows = checkpointed(limits_of_days(window, some, months))
        write_partitions(rows, limits_path, "aggr_dt", some)
        new = new.union(rows.select(*LIMITS_COLUMNS))
    same = reduce(lambda a, b: a & b, (F.col(x).eqNullSafe(F.col(f"old_{x}")) for x in limits), F.coalesce("stored", F.lit(False)))
    return new.join(old, key, "left").where(~same).select(*key, *(f"old_{x}" for x in limits), *limits)
