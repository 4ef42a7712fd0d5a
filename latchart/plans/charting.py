"""X-bar, S and R charts of screen loading time, for every screen in one plan.

A series is one screen's complete log rows inside the run window, ordered by
access time and then by the measure; series with fewer than `min_rows` rows
are not charted.  Consecutive runs of `n` rows form the subgroups.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latchart.functions import factors
from latchart.functions.rounding import r4
from latchart.operators import charts
from latchart.operators.cleaning import clean_log, first_day, slice_day, slice_months, slice_until, to_date, ts_literal
from latchart.operators.layouts import conform_plot
from latchart.operators.subgroups import hour_bucket, number_rows, series_subgroups, subgroup_stats
from latchart.plans.tables import read_table, resolve_as_of
from latchart.session import materialize
from latchart.schema import KEYS

N = factors.LOG_SUBGROUP_SIZE
MIN_ROWS = 100
#: Subgroup sizes with a published factor.
SIZES = range(2, 16)
#: Rows that one task groups by all of these sizes, about.
SIZED_ROWS = 100_000
#: Run dates whose limits are computed together.
DAYS_AT_ONCE = 7
#: Subgroups on one page of a chart; their JSON stays below a million characters.
PAGE_POINTS = 5000
MONTHS = 3
EPOCH = dt.date(1970, 1, 1)
#: Limit on T2 for each smoothing weight of a multivariate EWMA chart of two measures.
MEWMA_THRESHOLDS = {0.1: 8.6336, 0.2: 9.6476, 0.3: 10.0830, 0.4: 10.3114, 0.5: 10.4405, 0.6: 10.5152, 0.7: 10.5581, 0.8: 10.5816, 0.9: 10.5932}

LIMITS_SCHEMA = T.StructType([
    T.StructField("aggr_dt", T.DateType()),
    T.StructField("chain_id", T.StringType()),
    T.StructField("app_id", T.StringType()),
    T.StructField("page_name", T.StringType()),
    T.StructField("page_type", T.StringType()),
    T.StructField("qcc_tp", T.StringType()),
    T.StructField("use_tp", T.StringType()),
    T.StructField("ucl", T.DoubleType()),
    T.StructField("cl", T.DoubleType()),
    T.StructField("lcl", T.DoubleType()),
    T.StructField("group_size", T.IntegerType()),
])
LIMITS_COLUMNS = LIMITS_SCHEMA.fieldNames()


def log_subgroups(log: DataFrame, as_of, months: int = MONTHS, measure: str = "loading_time",
                  n: int = N, min_rows: int = MIN_ROWS, slice_minutes: int = 60) -> DataFrame:
    """Subgroups of every eligible screen series in the window ending at `as_of`.

    Rows are numbered within (screen, `slice_minutes`) slices; shorter slices
    bound the task size when one screen receives tens of millions of rows an hour.
    For a list of run dates the log is numbered once, and the column `window`
    holds the run date of a subgroup.
    """
    clean = clean_log(slice_months(log, as_of, months))
    windows = None
    if isinstance(as_of, list):
        slices = 1440 // slice_minutes
        windows = {day: ((first_day(day, months) - EPOCH).days * slices, ((day - EPOCH).days + 1) * slices) for day in map(to_date, as_of)}
    return series_subgroups(clean, KEYS, measure, n, min_rows,
                            bucket=hour_bucket("access_time", slice_minutes), windows=windows)


def limits_rows(log: DataFrame, as_of, months: int = MONTHS, measure: str = "loading_time",
                n: int = N, min_rows: int = MIN_ROWS, a3: float | None = None) -> DataFrame:
    """The limits table for one run, or for a list of run dates: trial ('D') and once-revised ('M') rows per screen."""
    a3 = factors.xbar_s_factor(n) if a3 is None else a3
    run, keys = (F.col("window"), ["window", *KEYS]) if isinstance(as_of, list) else (F.lit(to_date(as_of)), KEYS)
    # Limits need no other figure of a subgroup, so none is computed and stored.
    sub = materialize(log_subgroups(log, as_of, months, measure, n, min_rows).select(*keys, "X", "S"))
    stacked = charts.stack_phases(charts.xbar_phases(sub, keys, a3), keys)
    return stacked.select(
        run.alias("aggr_dt"), *KEYS, "qcc_tp",
        F.lit("X").alias("use_tp"), "ucl", "cl", "lcl", F.lit(n).cast("int").alias("group_size"))


def limits_of_days(log: DataFrame, days: Sequence, months: int = MONTHS, n: int = N, min_rows: int = MIN_ROWS) -> DataFrame:
    """`limits_rows` for several run dates, at most `DAYS_AT_ONCE`, from one numbering of the log.

    Windows of neighbouring run dates hold nearly the same rows.  A subgroup is
    known by its first and last row in the series, so run dates whose subgroups
    consist of the same rows share them; only where a window cuts the series
    elsewhere does a row enter another subgroup.
    """
    days = sorted({to_date(day) for day in days})
    if not 1 <= len(days) <= DAYS_AT_ONCE:
        raise ValueError(f"give between 1 and {DAYS_AT_ONCE} run dates")
    starts = [first_day(day, months) for day in days]
    clean = clean_log(slice_until(log, days[-1]).where(F.col("access_time") >= ts_literal(min(starts))))
    edges = {f"_{side}{i}": (edge - EPOCH).days * 24
             for i, (start, day) in enumerate(zip(starts, days, strict=True)) for side, edge in (("skip", start), ("last", day + dt.timedelta(days=1)))}
    rows = number_rows(clean.select(*KEYS, "access_time", "loading_time"), KEYS, ["access_time", "loading_time"],
                       bucket=hour_bucket("access_time"), total=None, before_buckets=edges)

    def span(i: int) -> Column:
        """First row and size of the row's subgroup on run date `i`, in one number; NULL outside its window."""
        skip, last, rn = F.col(f"_skip{i}"), F.col(f"_last{i}"), F.col("rn")
        first = rn - (rn - 1 - skip) % n
        charted = (rn > skip) & (rn <= last) & (last - skip >= min_rows)
        return F.when(charted, first * n + F.least(F.lit(n - 1), last - first))

    spans = rows.select(*KEYS, "loading_time", *(span(i).alias(f"_span{i}") for i in range(len(days))))
    spans = spans.withColumn("span", F.explode(F.array_distinct(F.array(*(f"_span{i}" for i in range(len(days)))))))
    # One bit for each run date that has this subgroup.
    shared = reduce(lambda a, b: a + b, (F.when(F.col(f"_span{i}") == F.col("span"), 1 << i).otherwise(0) for i in range(len(days))))
    sub = materialize(spans.where("span is not null").groupBy(*KEYS, "span", shared.alias("shared")).agg(
        F.avg("loading_time").alias("X"), F.stddev_samp("loading_time").alias("S")).drop("span"))
    dated = sub.withColumn("aggr_dt", F.explode(F.array_compact(F.array(
        *(F.when(F.col("shared").bitwiseAND(1 << i) != 0, F.lit(day)) for i, day in enumerate(days))))))
    keys = ["aggr_dt", *KEYS]
    stacked = charts.stack_phases(charts.xbar_phases(dated, keys, factors.xbar_s_factor(n)), keys)
    return stacked.select(*keys, "qcc_tp", F.lit("X").alias("use_tp"), "ucl", "cl", "lcl", F.lit(n).cast("int").alias("group_size"))


def limits_by_size(log: DataFrame, as_of, sizes: Sequence[int] = SIZES, months: int = MONTHS) -> DataFrame:
    """Trial X-bar limits of every eligible screen for each subgroup size, with the subgroups outside them.

    Rows are numbered once and dealt in chunks that hold whole subgroups of every
    size, so that each task forms the subgroups of a bounded number of rows.  A
    size without a published factor raises ValueError.
    """
    sizes = sorted(set(sizes))
    a3 = F.element_at(F.create_map(*(F.lit(x) for n in sizes for x in (n, float(factors.xbar_s_factor(n))))), F.col("group_size"))
    window = slice_months(log, as_of, months)
    tasks = math.ceil(window.count() / SIZED_ROWS) or 1
    clean = clean_log(window).select(*KEYS, "access_time", "loading_time")
    numbered = number_rows(clean, KEYS, ["access_time", "loading_time"], bucket=hour_bucket("access_time")).where(F.col("series_rows") >= MIN_ROWS)
    chunks = numbered.select(*KEYS, "rn", "loading_time", F.floor((F.col("rn") - 1) / math.lcm(*sizes)).alias("chunk")).repartition(tasks, *KEYS, "chunk")
    sized = chunks.withColumn("group_size", F.explode(F.array(*map(F.lit, sizes))))
    grouped = sized.withColumn("group_idx", F.floor((F.col("rn") - 1) / F.col("group_size")).cast("int"))
    keys = [*KEYS, "group_size"]
    phases = charts.xbar_phases(materialize(subgroup_stats(grouped, [*keys, "chunk"], "loading_time", None)), keys, a3)
    return phases.select(*keys, "subgroups", F.col("trial_ucl").alias("ucl"), F.col("trial_cl").alias("cl"), F.col("trial_lcl").alias("lcl"), "out_subgroups")


def limits_by_subgroup_size(spark: SparkSession, data_dir: str, as_of=None, months: int = MONTHS) -> DataFrame:
    """Trial X-bar limits of each screen for every subgroup size from 2 to 15, to choose its chart's size."""
    log = read_table(spark, data_dir, "page_loads")
    return limits_by_size(log, resolve_as_of(log, as_of), months=months)


def screen_xbar_limits(spark: SparkSession, data_dir: str, as_of=None,
                       months: int = MONTHS) -> DataFrame:
    """Trial and once-revised X-bar limits of loading time per screen (the limits table)."""
    log = read_table(spark, data_dir, "page_loads")
    return limits_rows(log, resolve_as_of(log, as_of), months)


def chart_limit_rows(log: DataFrame, as_of, months: int = MONTHS, n: int = N,
                     min_rows: int = MIN_ROWS) -> DataFrame:
    """The limits table with every chart of a screen: X-bar trial and revised, S and R trial.

    `use_tp` names the chart ('X', 'S', 'R') and `qcc_tp` the phase.  The
    subgroup table is computed once; the S and R centre lines come from one
    grouped pass over it and are spread into two rows per screen.
    """
    xs = factors.XBAR_S[n]
    i = factors.RANGE_SIZES.index(n)
    d3, d4 = float(factors.D3_RANGE[i]), float(factors.D4_RANGE[i])
    sub = materialize(log_subgroups(log, as_of, months, "loading_time", n, min_rows))
    x_rows = (charts.stack_phases(charts.xbar_phases(sub, KEYS, xs["A3"]), KEYS)
              .withColumn("use_tp", F.lit("X")))
    centre = sub.groupBy(*KEYS).agg(r4(F.avg("S")).alias("sbar"), r4(F.avg("R")).alias("rbar"))

    def chart(code, cl, lo, hi):
        return F.struct(F.lit("D").alias("qcc_tp"), F.lit(code).alias("use_tp"),
                        r4(F.lit(hi) * F.col(cl)).alias("ucl"), F.col(cl).alias("cl"),
                        r4(F.lit(lo) * F.col(cl)).alias("lcl"))

    spread_rows = centre.select(*KEYS, F.inline(F.array(
        chart("S", "sbar", xs["B3"], xs["B4"]), chart("R", "rbar", d3, d4))))
    return x_rows.unionByName(spread_rows).select(
        F.lit(to_date(as_of)).alias("aggr_dt"), *KEYS, "qcc_tp", "use_tp", "ucl", "cl", "lcl",
        F.lit(n).cast("int").alias("group_size"))


def chart_limits_table(spark: SparkSession, data_dir: str, as_of=None,
                       months: int = MONTHS) -> DataFrame:
    """Limits table rows for the X-bar, S and R charts of loading time per screen."""
    log = read_table(spark, data_dir, "page_loads")
    return chart_limit_rows(log, resolve_as_of(log, as_of), months)


def xbar_chart_points(spark: SparkSession, data_dir: str, as_of=None,
                      months: int = MONTHS) -> DataFrame:
    """Every subgroup of every charted screen with its trial limits and out-of-control flag."""
    log = read_table(spark, data_dir, "page_loads")
    sub = materialize(log_subgroups(log, resolve_as_of(log, as_of), months))
    trial = charts.xbar_trial_limits(sub, KEYS, factors.A3_LOG).select(*KEYS, "lcl", "cl", "ucl")
    pts = charts.chart_points(sub, trial, KEYS)
    return pts.select(*KEYS, "group_idx", "n_rows", "first_access", "last_access",
                      "x", "s", "lcl", "cl", "ucl", "out")


def s_chart_limits(spark: SparkSession, data_dir: str, as_of=None,
                   months: int = MONTHS) -> DataFrame:
    """Trial S-chart limits of loading-time deviation per screen."""
    log = read_table(spark, data_dir, "page_loads")
    sub = log_subgroups(log, resolve_as_of(log, as_of), months)
    xs = factors.XBAR_S[N]
    res = charts.s_chart_limits(sub, KEYS, xs["B3"], xs["B4"])
    return res.select(*KEYS, "subgroups", "lcl", "cl", "ucl", F.lit(N).alias("group_size"))


def r_chart_limits(spark: SparkSession, data_dir: str, as_of=None,
                   months: int = MONTHS) -> DataFrame:
    """Trial R-chart limits of loading-time range per screen."""
    log = read_table(spark, data_dir, "page_loads")
    sub = log_subgroups(log, resolve_as_of(log, as_of), months)
    i = factors.RANGE_SIZES.index(N)
    res = charts.r_chart_limits(sub, KEYS, float(factors.D3_RANGE[i]), factors.D4_RANGE[i])
    return res.select(*KEYS, "subgroups", "lcl", "cl", "ucl", F.lit(N).alias("group_size"))


def xbar_r_limits(spark: SparkSession, data_dir: str, as_of=None,
                  months: int = MONTHS) -> DataFrame:
    """Trial X-bar limits per screen estimated from subgroup ranges."""
    log = read_table(spark, data_dir, "page_loads")
    sub = log_subgroups(log, resolve_as_of(log, as_of), months)
    res = charts.xbar_r_limits(sub, KEYS, factors.A2_LOG)
    return res.select(*KEYS, "rbar", "lcl", "cl", "ucl", F.lit(N).alias("group_size"))


def estimate_process_sigma(spark: SparkSession, data_dir: str, as_of=None,
                           months: int = MONTHS) -> DataFrame:
    """Process deviation of loading time per screen, from ranges and from deviations."""
    log = read_table(spark, data_dir, "page_loads")
    sub = log_subgroups(log, resolve_as_of(log, as_of), months)
    res = charts.estimate_sigma(sub, KEYS, factors.D2_LOG, factors.C4_LOG)
    return res.select(*KEYS, "rbar", "sbar", "sigma_r", "sigma_s")


def xbar_limits_per_measure(spark: SparkSession, data_dir: str, as_of=None,
                            months: int = MONTHS) -> DataFrame:
    """Trial and revised X-bar limits per screen for each of the three time measures.

    The three measures are stacked into one long frame keyed by (screen,
    measure), so the window is scanned once and all series are numbered,
    cut and charted in one plan; each series is ordered by time, then by its
    own measure.
    """
    log = read_table(spark, data_dir, "page_loads")
    day = resolve_as_of(log, as_of)
    clean = clean_log(slice_months(log, day, months))
    measures = ("total_time", "loading_time", "rendering_time")
    stacked = clean.select(*KEYS, "access_time", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures])))
    keys = [*KEYS, "measure"]
    sub = materialize(series_subgroups(stacked, keys, "value", N, MIN_ROWS))
    stacked_limits = charts.stack_phases(charts.xbar_phases(sub, keys, factors.A3_LOG), keys)
    return stacked_limits.select(*KEYS, "measure", "qcc_tp", "ucl", "cl", "lcl")


def screen_health_report(spark: SparkSession, data_dir: str, as_of=None,
                         months: int = MONTHS) -> DataFrame:
    """One line per charted screen: size, mean, trial and revised limits, share out of control."""
    log = read_table(spark, data_dir, "page_loads")
    day = resolve_as_of(log, as_of)
    clean = clean_log(slice_months(log, day, months))
    sub = materialize(series_subgroups(clean, KEYS, "loading_time", N, MIN_ROWS))
    wide = charts.xbar_phases(sub, KEYS, factors.A3_LOG)
    level = sub.groupBy(*KEYS).agg(F.sum("sum_x").alias("_sum"), F.sum("n_rows").alias("cnt"))
    return (
        wide.join(level, KEYS)
        .select(*KEYS, F.col("cnt").cast("long").alias("cnt"),
                r4(F.col("_sum") / F.col("cnt")).alias("mean_v"),
                F.col("subgroups").cast("long").alias("subgroups"),
                "trial_cl", "trial_ucl", F.col("rev_ucl").alias("revised_ucl"),
                F.col("out_subgroups").cast("long").alias("out_subgroups"),
                r4(F.col("out_subgroups") / F.col("subgroups")).alias("out_share"))
    )


def limits_drift_between_dates(spark: SparkSession, data_dir: str, as_of_a="2026-08-31",
                               as_of_b="2026-09-30", months: int = 1) -> DataFrame:
    """Change of each screen's trial limits between two run dates."""
    log = read_table(spark, data_dir, "page_loads")

    def trial(day, tag):
        sub = log_subgroups(log, day, months)
        t = charts.xbar_trial_limits(sub, KEYS, factors.A3_LOG)
        return t.select(*KEYS, F.col("cl").alias(f"cl_{tag}"), F.col("ucl").alias(f"ucl_{tag}"))

    both = trial(as_of_a, "a").join(trial(as_of_b, "b"), KEYS)
    return both.select(
        *KEYS, "cl_a", "ucl_a", "cl_b", "ucl_b",
        r4(F.col("cl_b") - F.col("cl_a")).alias("cl_change"),
        r4((F.col("ucl_b") - F.col("cl_b")) - (F.col("ucl_a") - F.col("cl_a"))).alias("width_change"))


def monitor_day(log: DataFrame, day, months: int = MONTHS, n: int = N) -> DataFrame:
    """Subgroups of one day judged against revised limits learned before that day."""
    d = to_date(day)
    history_end = d - dt.timedelta(days=1)
    sub = materialize(log_subgroups(log, history_end, months, n=n))
    wide = charts.xbar_phases(sub, KEYS, factors.XBAR_S[n]["A3"])
    limits = (wide.where(F.col("rev_cl").isNotNull() & F.col("rev_ucl").isNotNull()
                         & F.col("rev_lcl").isNotNull())
              .select(*KEYS, F.col("rev_lcl").alias("lcl"), F.col("rev_cl").alias("cl"),
                      F.col("rev_ucl").alias("ucl")))
    today = clean_log(slice_day(log, d))
    # A day's series is short; it is numbered within the day, bucketed by hour.
    day_sub = series_subgroups(today, KEYS, "loading_time", n, 1)
    pts = charts.chart_points(day_sub, limits, KEYS)
    return pts.select(*KEYS, "group_idx", "n_rows", "first_access", "x", "lcl", "cl", "ucl", "out")


def monitor_day_against_limits(spark: SparkSession, data_dir: str, day=None,
                               months: int = MONTHS) -> DataFrame:
    """Judge one day's subgroups against revised limits from the history before it."""
    log = read_table(spark, data_dir, "page_loads")
    return monitor_day(log, resolve_as_of(log, day), months)


def plot_rows(log: DataFrame, as_of, months: int = MONTHS, page: int = PAGE_POINTS) -> DataFrame:
    """Chart plot table: each screen's X-bar points and limits per phase, as pages of JSON.

    Page 0 holds the first `page` subgroups, page 1 the next and so on, so a
    row stays small however long the screen's series is.  Joined in order, the
    pages hold every subgroup once.
    """
    day = to_date(as_of)
    sub = materialize(log_subgroups(log, day, months))
    wide = charts.xbar_phases(sub, KEYS, factors.A3_LOG)
    phases = charts.stack_phases(wide, KEYS)
    pts = sub.select(*KEYS, "group_idx", "X").join(phases, KEYS)
    out = F.coalesce((F.col("X") <= F.col("lcl")) | (F.col("X") >= F.col("ucl")), F.lit(False))
    point = F.struct(F.col("group_idx").alias("i"), r4(F.col("X")).alias("x"),
                     "lcl", "cl", "ucl", out.alias("out"))
    opts = {"ignoreNullFields": "false"}
    pages = (
        pts.withColumn("page_no", F.floor(F.col("group_idx") / page).cast("int"))
        .groupBy(*KEYS, "qcc_tp", "page_no")
        .agg(F.sort_array(F.collect_list(F.struct(F.col("group_idx"), point.alias("p"))))
             .alias("_pts"))
        .withColumn("plot_content", F.to_json(F.col("_pts.p"), opts))
    )
    name = F.concat_ws("_", F.lit("xbar"), F.col("chain_id"), F.col("app_id"),
                       F.col("page_type"), F.col("qcc_tp"))
    title = F.concat(F.lit("X-bar chart of "), F.col("page_name"), F.lit(" ("),
                     F.when(F.col("qcc_tp") == "D", "trial").otherwise("revised"), F.lit(")"))
    file_name = F.concat(name, F.lit(f"_{day.strftime('%Y%m%d')}_"), F.col("page_no"), F.lit(".json"))
    return conform_plot(pages.withColumns({"plot_nm": title, "plot_file_nm": file_name}), day)


def chart_plot_rows(spark: SparkSession, data_dir: str, as_of=None,
                    months: int = MONTHS) -> DataFrame:
    """The chart plot table for one run, in pages."""
    log = read_table(spark, data_dir, "page_loads")
    return plot_rows(log, resolve_as_of(log, as_of), months)


def hotelling_t2(spark: SparkSession, data_dir: str, limit: float = 11.8290) -> DataFrame:
    """Bivariate T-squared screening of loading and rendering time per screen."""
    from latchart.operators.multivariate import hotelling

    clean = clean_log(read_table(spark, data_dir, "page_loads"))
    return hotelling(clean, KEYS, "loading_time", "rendering_time", limit, MIN_ROWS) \
        .select(*KEYS, "rows", "signals", "max_t2")


def mewma_signals(spark: SparkSession, data_dir: str, lam: float = 0.1,
                  h: float = 8.6336) -> DataFrame:
    """Multivariate EWMA of loading and rendering time per screen, in access order."""
    from latchart.operators.multivariate import mewma

    clean = clean_log(read_table(spark, data_dir, "page_loads"))
    res = mewma(clean, KEYS, "loading_time", "rendering_time",
                ["access_time", "loading_time", "rendering_time"], lam, h,
                min_rows=MIN_ROWS)
    return res.select(*KEYS, "rows", "signals", "first_signal_at", "max_t2")


def mewma_by_weight(spark: SparkSession, data_dir: str, thresholds: Mapping[float, float] = MEWMA_THRESHOLDS) -> DataFrame:
    """`mewma_signals` for several weights: small ones find slow drifts, large ones sudden jumps."""
    from latchart.operators.multivariate import mewma_weights

    clean = clean_log(read_table(spark, data_dir, "page_loads"))
    found = mewma_weights(clean, KEYS, "loading_time", "rendering_time", ["access_time", "loading_time", "rendering_time"], thresholds, min_rows=MIN_ROWS)
    return found.select(*KEYS, F.col("weight").cast("decimal(2,1)").alias("weight"), "h", "rows", "signals", "first_signal_at", "max_t2")


def xbar_limits_until_stable(spark: SparkSession, data_dir: str, as_of=None,
                             months: int = MONTHS) -> DataFrame:
    """X-bar limits per screen revised repeatedly until no subgroup falls outside."""
    log = read_table(spark, data_dir, "page_loads")
    sub = log_subgroups(log, resolve_as_of(log, as_of), months)
    return charts.xbar_until_stable(sub, KEYS, factors.A3_LOG)
