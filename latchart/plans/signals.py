"""Signals beyond single points outside the limits: run rules, and hours in which a whole chain was slow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from latchart.functions import factors
from latchart.operators import charts
from latchart.operators.cleaning import clean_log
from latchart.operators.run_rules import run_rule_signals
from latchart.operators.stats import quartiles_grouped
from latchart.plans.charting import MONTHS, log_subgroups
from latchart.plans.tables import read_table, resolve_as_of
from latchart.schema import KEYS
from latchart.session import materialize

#: Accesses that a chain needs in an hour before the hour is judged.
MIN_HOUR_ROWS = 10
#: An access is slow beyond this many times its screen's median.
SLOW_TIMES = 2


def chart_rule_signals(spark: SparkSession, data_dir: str, as_of=None, months: int = MONTHS) -> DataFrame:
    """Subgroups of each charted screen that fulfil a run rule against the revised X-bar limits."""
    log = read_table(spark, data_dir, "page_loads")
    sub = materialize(log_subgroups(log, resolve_as_of(log, as_of), months))
    limits = charts.xbar_phases(sub, KEYS, factors.A3_LOG).select(*KEYS, F.col("rev_cl").alias("cl"), F.col("rev_ucl").alias("ucl"))
    return run_rule_signals(sub, limits, KEYS)


def slow_hours(log: DataFrame, min_rows: int = MIN_HOUR_ROWS) -> DataFrame:
    """Incidents of each chain: neighbouring hours in which at least half of its accesses were slow.

    Complete rows count, repeated ones each time.  Accesses are summed by
    screen and hour before anything is counted by chain, so a busy chain or
    screen never meets in one task.  Returns chain_id, started_at, hours, rows,
    slow_rows, screens (with a slow row) and lost_s, the seconds beyond the
    medians of their screens in slow rows.
    """
    clean = clean_log(log).select(*KEYS, "access_time", "loading_time")
    medians = quartiles_grouped(clean, KEYS, "loading_time").select(*KEYS, F.col("medi_v").alias("median"))
    slow = F.col("loading_time") > SLOW_TIMES * F.col("median")
    hourly = materialize(
        clean.join(medians, KEYS).groupBy(*KEYS, F.date_trunc("hour", "access_time").cast("timestamp_ntz").alias("hour")).agg(
            F.count("*").alias("rows"), F.count_if(slow).alias("slow_rows"), F.sum(F.when(slow, F.col("loading_time") - F.col("median"))).alias("lost_s")))
    chain = hourly.groupBy("chain_id", "hour").agg(F.sum("rows").alias("rows"), F.sum("slow_rows").alias("slow_rows"))
    bad = chain.where((F.col("rows") >= min_rows) & (2 * F.col("slow_rows") >= F.col("rows"))).select("chain_id", "hour")
    # One row for each bad hour of a chain: hours in a row keep their distance from their place in the order.
    place = F.row_number().over(Window.partitionBy("chain_id").orderBy("hour"))
    number = F.unix_date(F.to_date("hour")) * 24 + F.hour("hour")
    incidents = bad.withColumn("incident", number - place)
    found = hourly.join(incidents, ["chain_id", "hour"])
    screens = found.groupBy("chain_id", "incident", "app_id", "page_name", "page_type").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"), F.sum("rows").alias("rows"), F.sum("slow_rows").alias("slow_rows"), F.sum("lost_s").alias("lost_s"))
    hours = F.timestamp_diff("HOUR", F.min("first_hour"), F.max("last_hour")) + 1
    return screens.groupBy("chain_id", "incident").agg(
        F.min("first_hour").alias("started_at"), hours.cast("int").alias("hours"), F.sum("rows").alias("rows"), F.sum("slow_rows").alias("slow_rows"),
        F.count_if(F.col("slow_rows") > 0).alias("screens"), F.sum("lost_s").alias("lost_s")).drop("incident")


def chain_incidents(spark: SparkSession, data_dir: str, min_rows: int = MIN_HOUR_ROWS) -> DataFrame:
    """Hours in which a whole chain was slow, which point to the network or a server and not to one screen."""
    return slow_hours(read_table(spark, data_dir, "page_loads"), min_rows)
