"""Whole-frame operators: unions, positional pairing and ordered samples."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latchart.operators.subgroups import number_rows


def union_all(*frames: DataFrame, by_name: bool = False) -> DataFrame:
    """Stack frames of one layout, keeping duplicates; by position unless `by_name`."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    op = (lambda a, b: a.unionByName(b)) if by_name else (lambda a, b: a.union(b))
    return reduce(op, frames)


def zip_by_position(left: DataFrame, right: DataFrame, order: Sequence[str],
                    left_cols: dict[str, str], right_cols: dict[str, str],
                    bucket: Column | None = None) -> DataFrame:
    """Pair the i-th row of `left` with the i-th row of `right`, both in `order` order.

    Rows are numbered from 1 without gathering either side in one task (see
    `number_rows`); the pairs come from an equi-join on the ordinal, so the
    shorter side sets the length.  `*_cols` map source columns to output names.
    """
    def numbered(df, cols):
        n = number_rows(df.withColumn("_one", F.lit(1)), ["_one"], order, bucket=bucket,
                        out="i", total=None)
        return n.select("i", *[F.col(c).alias(a) for c, a in cols.items()])

    return numbered(left, left_cols).join(numbered(right, right_cols), "i")


def limit_rows(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """The first `n` rows in a total `order`, a reproducible sample (a top-n sort)."""
    return df.orderBy(*order).limit(n)
