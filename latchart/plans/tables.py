"""Table access for the plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table `name` under `data_dir`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def latest_day(df: DataFrame, time_col: str = "access_time") -> dt.date:
    """The last day with a row; the default run date of a job over `df`.

    Production runs pass the run date explicitly; this fallback is one
    aggregate over a single column, a plain MAX that Parquet footer statistics
    can answer when `spark.sql.parquet.aggregatePushdown` is enabled.
    """
    value = df.agg(F.max(time_col)).first()[0]
    if value is None:
        raise ValueError("the log has no rows to take a run date from")
    return value.date() if isinstance(value, dt.datetime) else value


def resolve_as_of(df: DataFrame, as_of, time_col: str = "access_time") -> dt.date:
    """`as_of` as a date, or the log's last day when it is None."""
    from latchart.operators.cleaning import to_date

    return latest_day(df, time_col) if as_of is None else to_date(as_of)
