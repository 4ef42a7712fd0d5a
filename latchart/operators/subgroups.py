"""Ordered series cut into subgroups of consecutive rows, without one task per series.

A screen can hold a third of all rows, so a plain `row_number()` window over the
screen keys would put that whole series in one task.  Rows are instead numbered
inside (screen, time bucket) slices, and each slice adds the number of rows in
the slices before it.  The slice-count table has one row per screen and bucket
and stays small; only it is windowed by screen alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                bucket: Column | None = None, out: str = "rn",
                total: str | None = "series_rows", before_buckets: Mapping[str, int] | None = None,
                series: DataFrame | None = None) -> DataFrame:
    """Add gapless row numbers from 1 per key, in `order` order.

    `bucket` must never decrease along `order` (for instance the hour of the
    first order column).  Rows equal in every order column may be numbered in
    either order.  When `total` is given, the size of each key's series is
    added under that name.  `before_buckets` maps names to buckets: each adds the
    number of rows that the series has before that bucket.  `series` holds one row
    per key: its columns are added, NULL for keys that it lacks.  With buckets
    they travel with the slice counts, so rows are never gathered by key.
    """
    keys = list(keys)
    if bucket is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        res = df.withColumn(out, F.row_number().over(w).cast("long"))
        if total:
            res = res.withColumn(total, F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        return res if series is None else res.join(series, keys, "left")

    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if total:
        offsets = offsets.withColumn(total, F.sum("_n").over(Window.partitionBy(*keys)))
    offsets = offsets.withColumns({name: F.sum(F.when(F.col("_bucket") < at, F.col("_n")).otherwise(0)).over(Window.partitionBy(*keys))
                                   for name, at in (before_buckets or {}).items()})
    offsets = offsets.drop("_n")
    if series is not None:
        offsets = offsets.join(series, keys, "left")
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    numbered = (
        b.withColumn("_local", F.row_number().over(local))
        .join(offsets, [*keys, "_bucket"])
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_offset")
    )
    return numbered


def join_series(rows: DataFrame, series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`rows` with the columns of `series`, which holds one row per key.

    The hint makes a task look up the few series dealt to it while the rows
    stream by.  A sort would first hold all rows of a long series in memory.
    """
    return rows.join(series.hint("shuffle_hash"), list(keys))


def hour_bucket(time_col: str = "access_time", minutes: int = 60) -> Column:
    """Slices of `minutes` minutes (dividing a day) since 1970, read as wall-clock time.

    The bucket never decreases along time order.  One hour suits most logs; a
    screen with tens of millions of rows an hour wants shorter slices.
    """
    if minutes < 1 or 1440 % minutes:
        raise ValueError("minutes must divide a day")
    c = F.col(time_col)
    minute_of_day = F.hour(c) * 60 + F.minute(c)
    return (F.unix_date(F.to_date(c)).cast("long") * (1440 // minutes)
            + F.floor(minute_of_day / minutes))


def assign_subgroups(numbered: DataFrame, n: int, rn: str = "rn",
                     out: str = "group_idx") -> DataFrame:
    """Runs of `n` consecutive rows numbered from 0; the last run may be shorter."""
    if n < 1:
        raise ValueError("subgroup size must be at least 1")
    return numbered.withColumn(out, F.floor((F.col(rn) - 1) / F.lit(n)).cast("int"))


def subgroup_stats(grouped: DataFrame, keys: Sequence[str], measure: str,
                   time_col: str | None = "access_time",
                   group_col: str = "group_idx",
                   extra: Sequence[Column] = ()) -> DataFrame:
    """Size, mean X, sample deviation S and range R of `measure` per subgroup.

    S is NULL for a one-row subgroup and R is then NULL too, as a range needs
    two values.  With `time_col`, the first and last times of each subgroup are
    added as first_access and last_access.
    """
    aggs = [
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.avg(measure).alias("X"),
        F.sum(measure).alias("sum_x"),
        F.stddev_samp(measure).alias("S"),
        F.when(F.count(F.lit(1)) > 1, F.max(measure) - F.min(measure)).alias("R"),
    ]
    if time_col:
        aggs += [F.min(time_col).alias("first_access"), F.max(time_col).alias("last_access")]
    return grouped.groupBy(*keys, group_col).agg(*aggs, *extra)


def series_subgroups(clean: DataFrame, keys: Sequence[str], measure: str, n: int,
                     min_rows: int, time_col: str = "access_time",
                     bucket: Column | None = None,
                     windows: Mapping[object, tuple[int, int]] | None = None) -> DataFrame:
    """Subgroup table of every series with at least `min_rows` rows.

    Series are ordered by `time_col`, then by the measure itself, which fixes
    the sequence of values even when times tie.  Columns: keys, group_idx,
    n_rows, X, sum_x, S, R, first_access, last_access, series_rows.

    `windows` maps names to a first bucket and the one after the last.  Each
    window then has series and subgroups of its own, with its name in the
    column `window`, but all of them are cut from one numbering.
    """
    if bucket is None:
        bucket = hour_bucket(time_col)
    edges = {f"_{side}{i}": edge for i, window in enumerate((windows or {}).values()) for side, edge in zip(("before", "until"), window, strict=True)}
    numbered = number_rows(clean.select(*keys, time_col, measure), keys,
                           [time_col, measure], bucket=bucket, before_buckets=edges)
    if windows:
        places = [F.when((F.col("rn") > F.col(f"_before{i}")) & (F.col("rn") <= F.col(f"_until{i}")), F.struct(
            F.lit(name).alias("window"), (F.col("rn") - F.col(f"_before{i}")).alias("rn"),
            (F.col(f"_until{i}") - F.col(f"_before{i}")).alias("series_rows"))) for i, name in enumerate(windows)]
        numbered = numbered.select(*keys, time_col, measure, F.inline(F.array_compact(F.array(*places))))
        keys = ["window", *keys]
    grouped = assign_subgroups(numbered.where(F.col("series_rows") >= min_rows), n)
    if windows:
        # Adding up the subgroups of all windows in the tasks that sort the rows would take more memory there.
        grouped = grouped.repartition(*keys, "group_idx")
    return subgroup_stats(grouped, keys, measure, time_col,
                          extra=[F.max("series_rows").alias("series_rows")])


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str,
                   bucket: Column, out: str = "previous") -> DataFrame:
    """The value of `col` on the row before, per key in `order` order (NULL on the first row).

    `lag` runs inside (key, bucket) slices; the first row of a slice takes the
    last value of the key's previous non-empty slice from a small table with
    one row per key and slice, so no task ever holds a whole series.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = b.withColumn(out, F.lag(col).over(w)).withColumn("_pos", F.row_number().over(w))
    last = (local.groupBy(*keys, "_bucket")
            .agg(F.max_by(F.col(col), F.col("_pos")).alias("_last")))
    before = Window.partitionBy(*keys).orderBy("_bucket")
    carried = last.withColumn("_carry", F.lag("_last").over(before)).drop("_last")
    return (local.join(carried, [*keys, "_bucket"])
            .withColumn(out, F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col(out)))
            .drop("_bucket", "_pos", "_carry"))
