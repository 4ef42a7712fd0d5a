"""Input checks and raw-row access over the log and the other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latchart.functions.timetext import calendar_quarter, format_timestamps
from latchart.operators.cleaning import clean_log, filter_series, slice_months
from latchart.operators.frames import limit_rows, zip_by_position
from latchart.operators.subgroups import hour_bucket
from latchart.plans.tables import read_table, resolve_as_of
from latchart.schema import LOG_COLUMNS, PAGE_LOAD_COLUMNS

HOME_SCREEN = ("hanbit_mart", "HOM00001", "메인 홈", "main")
STOCK_SCREEN = ("maru_express", "INV24470", "재고 현황", "main")


def trailing_months_slice(spark: SparkSession, data_dir: str, as_of=None,
                          months: int = 3) -> DataFrame:
    """Raw log rows of the trailing `months` months up to `as_of`, unchanged."""
    log = read_table(spark, data_dir, "page_loads")
    return slice_months(log, resolve_as_of(log, as_of), months).select(*PAGE_LOAD_COLUMNS)


def drill_down_screen(spark: SparkSession, data_dir: str,
                      screen: tuple[str, str, str, str] = HOME_SCREEN) -> DataFrame:
    """Every raw log row of one screen, matched exactly on its four keys."""
    log = read_table(spark, data_dir, "page_loads")
    return filter_series(log, *screen).select(*PAGE_LOAD_COLUMNS)


def zip_rows_by_position(spark: SparkSession, data_dir: str,
                         screen_a: tuple[str, str, str, str] = HOME_SCREEN,
                         screen_b: tuple[str, str, str, str] = STOCK_SCREEN) -> DataFrame:
    """The i-th complete access of screen A beside the i-th of screen B, in time order."""
    log = clean_log(read_table(spark, data_dir, "page_loads"))
    a = filter_series(log, *screen_a).select("access_time", "loading_time")
    b = filter_series(log, *screen_b).select("access_time", "loading_time")
    pairs = zip_by_position(a, b, ["access_time", "loading_time"],
                            {"access_time": "a_access", "loading_time": "a_loading"},
                            {"access_time": "b_access", "loading_time": "b_loading"},
                            bucket=hour_bucket("access_time"))
    return pairs.select("i", "a_access", "a_loading", "b_access", "b_loading")


def duplicate_rows_report(log: DataFrame) -> DataFrame:
    """Per access day: rows, distinct rows, distinct accesses, exact copies, re-deliveries.

    Distinctness treats NULL as equal to NULL and NaN as equal to NaN (Spark
    normalises NaN in grouping keys).  The log is shuffled once, by day and
    the eleven access fields; both distinct counts then group within those
    partitions, and only per-day counts move again.
    """
    day = F.to_date("access_time").alias("day")
    dated = log.select(day, *PAGE_LOAD_COLUMNS).repartition("day", *LOG_COLUMNS)
    per_row = dated.groupBy("day", *PAGE_LOAD_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_access = per_row.groupBy("day", *LOG_COLUMNS).agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows"))
    counts = per_access.groupBy("day").agg(
        F.sum("_n").alias("rows"), F.sum("_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_accesses"))
    return counts.select(
        "day", "rows", "distinct_rows", "distinct_accesses",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
        (F.col("distinct_rows") - F.col("distinct_accesses")).alias("redeliveries"))


def duplicate_log_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated log rows per access day."""
    return duplicate_rows_report(read_table(spark, data_dir, "page_loads"))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows arrive per access day: over an hour, after the day, longest delay."""
    log = read_table(spark, data_dir, "page_loads")
    delay_us = F.expr("timestampdiff(MICROSECOND, access_time, received_at)")
    delay_s = F.floor(delay_us / F.lit(1_000_000))
    day = F.to_date("access_time")
    return log.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("received_at") > F.col("access_time") + F.expr("INTERVAL 1 HOUR"),
                       True)).alias("late_rows"),
        F.count(F.when(F.to_date("received_at") > day, True)).alias("next_day_rows"),
        F.max(delay_s).cast("long").alias("max_delay_s"))


def first_inspections(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The `n` inspections with the smallest ids, all columns."""
    return limit_rows(read_table(spark, data_dir, "lot_inspections"), ["inspection_id"], n)


def format_reading_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurement times as 'yyyy-MM-dd HH:mm:ss' text."""
    g = read_table(spark, data_dir, "gauge_readings")
    return g.select("reading_id", format_timestamps("taken_at").alias("taken_text"))


def target_quarter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved standards and distinct screens by calendar quarter of their effective date."""
    t = read_table(spark, data_dir, "screen_targets")
    return t.groupBy(F.year("set_on").alias("year"), calendar_quarter("set_on").alias("quarter")) \
        .agg(F.count(F.lit(1)).alias("targets"),
             F.count_distinct("chain_id", "app_id", "page_type").alias("screens"))
