"""Descriptive statistics of the log: per screen, per day, per browser and global."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latchart.functions.rounding import r4
from latchart.operators import stats
from latchart.operators.cleaning import clean_log, slice_months, to_date
from latchart.operators.layouts import Field, conform_stats, conform_table, stats_layout
from latchart.plans.tables import read_table, resolve_as_of
from latchart.schema import KEYS, TIME_MEASURES

MONTHS = 3
MIN_ROWS = 100


def loading_stats(log: DataFrame, as_of, months: int = MONTHS, exact: bool = False,
                  accuracy: int = 10000) -> DataFrame:
    """Statistics table rows: loading-time summary per screen over the run window.

    Quartiles come from the mergeable sketch with rank error cnt/accuracy;
    `exact=True` switches to exact observed-value quartiles.
    """
    clean = clean_log(slice_months(log, as_of, months))
    desc = stats.describe_grouped(clean, KEYS, "loading_time", exact=exact, accuracy=accuracy)
    return conform_stats(desc, to_date(as_of))


def screen_loading_stats(spark: SparkSession, data_dir: str, as_of=None,
                         months: int = MONTHS) -> DataFrame:
    """Descriptive statistics of loading time per screen, as the statistics table."""
    log = read_table(spark, data_dir, "page_loads")
    return loading_stats(log, resolve_as_of(log, as_of), months)


def measure_stats(log: DataFrame, as_of, months: int = MONTHS, accuracy: int = 10000,
                  measures=TIME_MEASURES) -> DataFrame:
    """Statistics table rows for each time measure, tagged by `measure`.

    One grouped pass summarises every measure side by side, so each log row is
    read and shuffled once (partial aggregation and the quantile sketches merge
    on the map side); only the per-screen summary, a few rows per screen, is
    then unpivoted into one row per screen and measure.
    """
    clean = clean_log(slice_months(log, as_of, months))
    summary = clean.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("cnt"),
        *[F.struct(
            F.lit(m).alias("measure"),
            r4(F.avg(m)).alias("mean_v"),
            r4(F.stddev_samp(m)).alias("sd_v"),
            r4(F.var_samp(m)).alias("var_v"),
            F.min(m).alias("min_v"),
            F.max(m).alias("max_v"),
            F.percentile_approx(m, list(stats.QUARTILES), accuracy).alias("q"),
        ).alias(f"_{m}") for m in measures])
    rows = (summary
            .select(*KEYS, "cnt", F.explode(F.array(*[f"_{m}" for m in measures])).alias("s"))
            .select(*KEYS, "cnt", "s.measure", "s.mean_v", "s.sd_v", "s.var_v", "s.min_v",
                    "s.max_v", F.col("s.q")[0].alias("q1_v"), F.col("s.q")[1].alias("medi_v"),
                    F.col("s.q")[2].alias("q3_v")))
    layout = stats_layout(to_date(as_of))
    tagged = layout[:7] + [Field("measure", "string")] + layout[7:]
    return conform_table(rows, tagged)


def stats_per_measure(spark: SparkSession, data_dir: str, as_of=None,
                      months: int = MONTHS) -> DataFrame:
    """The statistics table for total, loading and rendering time, one row per screen and measure."""
    log = read_table(spark, data_dir, "page_loads")
    return measure_stats(log, resolve_as_of(log, as_of), months)


def describe_log_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: counts, moments, extremes and quartiles of the three time measures."""
    log = read_table(spark, data_dir, "page_loads")
    return stats.describe_global(log, TIME_MEASURES)


def global_loading_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles of every non-NULL, non-NaN loading time."""
    return stats.quartiles_global(read_table(spark, data_dir, "page_loads"), "loading_time")


def screen_quartiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact loading-time quartiles per screen key; NULL key parts form their own groups."""
    log = read_table(spark, data_dir, "page_loads")
    return stats.quartiles_grouped(log, KEYS, "loading_time", exact=True)


def approx_screen_quartiles(spark: SparkSession, data_dir: str,
                            accuracy: int = 1000) -> DataFrame:
    """Sketch quartiles per screen over complete rows, rank error at most cnt/accuracy."""
    clean = clean_log(read_table(spark, data_dir, "page_loads"))
    return stats.quartiles_grouped(clean, KEYS, "loading_time", exact=False, accuracy=accuracy)


def screen_shape_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness and excess kurtosis of loading time per screen."""
    clean = clean_log(read_table(spark, data_dir, "page_loads"))
    return stats.describe_shape(clean, KEYS, "loading_time")


def profile_page_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, size, missing values, distinct values and range of every log column."""
    return stats.profile_table(read_table(spark, data_dir, "page_loads"))


def count_non_null_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and the non-NULL values of each log column, in one pass."""
    return stats.count_values(read_table(spark, data_dir, "page_loads"))


def approx_distinct_users_by_screen(spark: SparkSession, data_dir: str,
                                    rsd: float = 0.02) -> DataFrame:
    """Rows, and HyperLogLog++ estimates of distinct users and addresses, per screen."""
    clean = clean_log(read_table(spark, data_dir, "page_loads"))
    return clean.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.approx_count_distinct("user_ip", rsd).alias("ips"))


def screen_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accesses and exact distinct users and addresses per screen and day."""
    clean = clean_log(read_table(spark, data_dir, "page_loads"))
    return clean.groupBy(*KEYS, F.to_date("access_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("user_ip").alias("ips"))


def daily_screen_latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rounded mean and maximum loading time per screen and day."""
    clean = clean_log(read_table(spark, data_dir, "page_loads"))
    return clean.groupBy(*KEYS, F.to_date("access_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        r4(F.avg("loading_time")).alias("mean_loading"),
        F.max("loading_time").alias("max_loading"))


def browser_latency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loading time per chain and browser, browser names trimmed and lower-cased."""
    clean = clean_log(read_table(spark, data_dir, "page_loads"))
    return clean.groupBy("chain_id", F.lower(F.trim("browser_type")).alias("browser")).agg(
        F.count(F.lit(1)).alias("rows"),
        r4(F.avg("loading_time")).alias("mean_loading"),
        F.max("loading_time").alias("max_loading"))


def slowest_screens(clean: DataFrame, k: int = 10, min_rows: int = MIN_ROWS) -> DataFrame:
    """Top `k` screens of each chain by mean loading time among screens with `min_rows` rows.

    The ranking window runs over the per-screen summary, one row per screen.
    """
    per_screen = (clean.groupBy(*KEYS)
                  .agg(F.count(F.lit(1)).alias("cnt"), F.avg("loading_time").alias("_mean"))
                  .where(F.col("cnt") >= min_rows))
    w = Window.partitionBy("chain_id").orderBy(F.col("_mean").desc(), "app_id",
                                               "page_name", "page_type")
    return (per_screen.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("chain_id", "rank", "app_id", "page_name", "page_type", "cnt",
                    r4(F.col("_mean")).alias("mean_v")))


def slowest_screens_by_chain(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The `k` slowest chartable screens of each chain."""
    return slowest_screens(clean_log(read_table(spark, data_dir, "page_loads")), k)
