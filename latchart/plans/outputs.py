"""Runs that append to the limits, statistics and plot tables and return the rows they wrote.

Each table is a Parquet folder partitioned by run date.  A rerun replaces the
rows of its date, so it adds no duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.plans.charting import MONTHS, limits_rows, plot_rows
from latchart.plans.statistics import loading_stats
from latchart.plans.tables import read_table, resolve_as_of
from latchart.session import new_table_path
from latchart.sinks.files import write_partitions


def append_run(rows: DataFrame, day, table_path: str) -> DataFrame:
    """`rows` of run date `day` written to the table at `table_path`, read back from it."""
    write_partitions(rows, table_path, "aggr_dt", [day])
    table = rows.sparkSession.read.schema(rows.schema).parquet(table_path)
    return table.where(F.col("aggr_dt") == F.lit(day)).select(*rows.columns)


def append_xbar_limits(spark: SparkSession, data_dir: str, as_of=None, months: int = MONTHS,
                       table_path: str | None = None) -> DataFrame:
    """Trial and revised X-bar limits per screen, appended to the limits table."""
    log = read_table(spark, data_dir, "page_loads")
    day = resolve_as_of(log, as_of)
    return append_run(limits_rows(log, day, months), day,
                      table_path or new_table_path(spark, "limits"))


def append_loading_stats(spark: SparkSession, data_dir: str, as_of=None, months: int = MONTHS,
                         table_path: str | None = None) -> DataFrame:
    """Loading-time statistics per screen, appended to the statistics table."""
    log = read_table(spark, data_dir, "page_loads")
    day = resolve_as_of(log, as_of)
    return append_run(loading_stats(log, day, months), day,
                      table_path or new_table_path(spark, "stats"))


def append_plot_pages(spark: SparkSession, data_dir: str, as_of=None, months: int = MONTHS,
                      table_path: str | None = None) -> DataFrame:
    """Chart pages per screen and phase, appended to the plot table."""
    log = read_table(spark, data_dir, "page_loads")
    day = resolve_as_of(log, as_of)
    return append_run(plot_rows(log, day, months), day,
                      table_path or new_table_path(spark, "plots"))
