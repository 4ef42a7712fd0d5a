"""Row selection before any statistic: complete rows, run windows, one screen."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latchart.schema import KEYS, LOG_COLUMNS, TIME_MEASURES


def to_date(value) -> dt.date:
    """Accept a date, a datetime or 'yyyy-MM-dd' text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def months_before(day: dt.date, months: int) -> dt.date:
    """`day` moved back by whole calendar months: same day number, or the month's last day."""
    total = day.year * 12 + (day.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def first_day(as_of: dt.date, months: int) -> dt.date:
    """First day of the run window (as_of - months, as_of]."""
    if months < 1:
        raise ValueError("months must be at least 1")
    return months_before(as_of, months) + dt.timedelta(days=1)


def ts_literal(day: dt.date) -> Column:
    """Midnight of `day` as a TIMESTAMP_NTZ literal, foldable so scans can push it down."""
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def complete_rows_condition(columns: Sequence[str] = LOG_COLUMNS,
                            measures: Sequence[str] = TIME_MEASURES) -> Column:
    """No NULL in `columns` and no NaN in `measures`."""
    conds = [F.col(c).isNotNull() for c in columns]
    conds += [~F.isnan(F.col(m)) for m in measures]
    return reduce(lambda a, b: a & b, conds)


def clean_log(df: DataFrame) -> DataFrame:
    """Keep log rows with every one of the eleven fields present and no NaN time.

    An empty string is a value and is kept.  Repeated rows are kept.
    """
    return df.where(complete_rows_condition())


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop a row when any column is NULL or NaN, whether or not it is analysed."""
    return df.na.drop("any")


def slice_months(df: DataFrame, as_of, months: int, time_col: str = "access_time") -> DataFrame:
    """Rows whose date of `time_col` lies in (as_of - months, as_of], for at least one run date if `as_of` is a list.

    The bounds become timestamp literals on the raw column, so a Parquet scan
    receives them as pushed filters and a date-partitioned archive is pruned.
    """
    def inside(end: dt.date) -> Column:
        lo = ts_literal(first_day(end, months))
        hi = ts_literal(end + dt.timedelta(days=1))
        return (F.col(time_col) >= lo) & (F.col(time_col) < hi)

    return df.where(reduce(lambda a, b: a | b, map(inside, map(to_date, as_of if isinstance(as_of, list) else [as_of]))))


def slice_until(df: DataFrame, last_day, time_col: str = "access_time") -> DataFrame:
    """Rows whose date of `time_col` is on or before `last_day`."""
    hi = ts_literal(to_date(last_day) + dt.timedelta(days=1))
    return df.where(F.col(time_col) < hi)


def slice_day(df: DataFrame, day, time_col: str = "access_time") -> DataFrame:
    """Rows whose date of `time_col` is exactly `day`."""
    d = to_date(day)
    return df.where((F.col(time_col) >= ts_literal(d))
                    & (F.col(time_col) < ts_literal(d + dt.timedelta(days=1))))


def filter_series(df: DataFrame, chain_id: str, app_id: str, page_name: str,
                  page_type: str) -> DataFrame:
    """Every row of one screen, matched exactly on the four keys; NULL keys never match."""
    values = dict(zip(KEYS, (chain_id, app_id, page_name, page_type)))
    cond = reduce(lambda a, b: a & b, [F.col(k) == F.lit(v) for k, v in values.items()])
    return df.where(cond)


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace column names by position; surplus names are ignored, surplus columns keep theirs."""
    new = list(names[: len(df.columns)]) + df.columns[len(names):]
    return df.toDF(*new)
