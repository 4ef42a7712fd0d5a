"""Column helpers on made-up values, including malformed text."""

from __future__ import annotations

import datetime as dt

import pytest

from latchart.functions.rounding import r4
from latchart.functions.text import flag_contains
from latchart.functions.timetext import (calendar_quarter, format_timestamps,
                                         parse_compact_minutes, parse_timestamps)


def test_rounding_halves_away_from_zero(spark):
    df = spark.createDataFrame([(0.28445,), (-0.28445,), (1.00005,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(r4("x")).collect()]
    assert got[:3] == [0.2845, -0.2845, 1.0001]
    assert got[3] != got[3] and got[4] is None


def test_time_text_round_trip_and_bad_text(spark):
    df = spark.createDataFrame(
        [("2026-07-01 13:05:09",), ("2026/07/01 13:05:09",), ("2026-02-30 00:00:00",), (None,)], "s string")
    parsed = [r[0] for r in df.select(parse_timestamps("s")).collect()]
    assert parsed == [dt.datetime(2026, 7, 1, 13, 5, 9), None, None, None]
    text = df.select(format_timestamps(parse_timestamps("s"))).first()[0]
    assert text == "2026-07-01 13:05:09"
    with pytest.raises(Exception):
        df.select(parse_timestamps("s", strict=True)).collect()


def test_compact_minutes(spark):
    df = spark.createDataFrame([("202607011305",), ("202613011305",), ("20260701130",), ("2026070113ab",)], "s string")
    got = [r[0] for r in df.select(parse_compact_minutes("s")).collect()]
    assert got == [dt.datetime(2026, 7, 1, 13, 5), None, None, None]


def test_quarter_and_contains(spark):
    df = spark.createDataFrame([(dt.date(2026, 3, 31), "고객 조회"), (dt.date(2026, 4, 1), None)],
                               "d date, name string")
    rows = df.select(calendar_quarter("d"), flag_contains("name", "조회")).collect()
    assert [tuple(r) for r in rows] == [(1, True), (2, None)]


def test_xbar_factor_for_every_subgroup_size():
    from latchart.functions.factors import xbar_s_factor

    values = [xbar_s_factor(n) for n in range(2, 16)]
    assert values == sorted(values, reverse=True) and abs(values[0] - 2.659) < 0.002 and abs(values[-1] - 0.789) < 0.002
    with pytest.raises(ValueError, match="from 2 to 15"):
        xbar_s_factor(16)
