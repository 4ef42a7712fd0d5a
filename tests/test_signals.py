"""Run rules, chain incidents and screen names on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from latchart.functions.timetext import parse_compact_minutes, parse_timestamps
from latchart.operators.run_rules import run_rule_signals
from latchart.plans.names import standard_name
from latchart.plans.signals import slow_hours
from latchart.schema import PAGE_LOAD_SCHEMA


def scan(values: list[float]) -> dict:
    """The rules applied one point after the other, with limits 0 and 3."""
    found = {}
    for i, u in enumerate(values):
        side = 1 if u > 0 else -1
        same = [x * side for x in values[max(0, i - 7) : i + 1]]
        rules = (
            abs(u) >= 3,
            abs(u) > 2 and sum(x > 2 for x in same[-3:]) >= 2,
            abs(u) > 1 and sum(x > 1 for x in same[-5:]) >= 4,
            len(same) == 8 and all(x > 0 for x in same),
        )
        if u and any(rules):
            found[i] = ("high" if u > 0 else "low", *rules)
    return found


@pytest.mark.parametrize("block", [8, 50, 4096])
def test_run_rules_match_a_sequential_scan_across_blocks(spark, block):
    rng = random.Random(2)
    series = {"a": [round(rng.gauss(0.4, 1.4), 4) for _ in range(400)], "b": [round(rng.gauss(-0.3, 1), 4) for _ in range(9)], "c": [0.0] * 20}
    sub = spark.createDataFrame([(k, i, x) for k, v in series.items() for i, x in enumerate(v)], "k string, group_idx int, X double")
    limits = spark.createDataFrame([("a", 0.0, 3.0), ("b", 0.0, 3.0), ("c", 0.0, 3.0), ("d", None, None)], "k string, cl double, ucl double")
    found = {}
    for x in run_rule_signals(sub.repartition(5), limits, ["k"], block).collect():
        found.setdefault(x.k, {})[x.group_idx] = (x.side, x.rule1, x.rule2, x.rule3, x.rule4)
    assert found == {k: scan(v) for k, v in series.items() if scan(v)}
    assert run_rule_signals(sub, limits.withColumn("ucl", limits.cl), ["k"]).count() == 0


def test_bad_hours_across_midnight_are_one_incident(spark):
    def access(hour: int, minute: int, seconds: float, app: str = "A"):
        time = dt.datetime(2026, 8, 1, 20) + dt.timedelta(hours=hour, minutes=minute)
        return (time, "mart", app, "home", "main", seconds, seconds, 0.0, "u", "ip", "b", time)

    calm = [access(h, m, 1.0) for h in range(12) for m in range(30)]
    slow = [access(h, 30 + m % 20, 5.0, "AB"[m % 2]) for h in (3, 4, 5, 8) for m in range(40)]
    other = [access(h, m, 1.0, "B") for h in (0, 1) for m in range(59)] * 2
    found = slow_hours(spark.createDataFrame(calm + slow + other, PAGE_LOAD_SCHEMA)).orderBy("started_at").collect()
    assert [(x.started_at, x.hours, x.rows, x.slow_rows, x.screens, x.lost_s) for x in found] == [
        (dt.datetime(2026, 8, 1, 23), 3, 210, 120, 2, 480.0), (dt.datetime(2026, 8, 2, 4), 1, 70, 40, 2, 160.0)]


def test_standard_names_are_final():
    spaces = "".join(chr(x) for x in range(0x10000) if chr(x).isspace() and not 0x1C <= x <= 0x1F)
    accent, zero_width = chr(0x301), chr(0x200B)
    assert len(spaces) == 25
    assert standard_name(f"{spaces}a{spaces}e{accent}{spaces}") == "a " + chr(0xE9)
    assert standard_name(chr(0x1112) + chr(0x1161) + chr(0x11AB)) == chr(0xD55C)
    # Control characters and the zero-width space are no white space.
    assert standard_name(chr(0x1C) + "a" + zero_width) == chr(0x1C) + "a" + zero_width
    for name in [f"a {accent}b", f" {accent}a", spaces, ""]:
        assert standard_name(standard_name(name)) == standard_name(name)


def test_times_with_a_line_break_are_no_times(spark):
    rows = spark.createDataFrame([("202608011230", "2026-08-01 12:30:00"), ("202608011230\n", "2026-08-01 12:30:00\n")], "a string, b string")
    found = rows.select(parse_compact_minutes("a").alias("a"), parse_timestamps("b").alias("b")).collect()
    assert [(x.a is None, x.b is None) for x in found] == [(False, False), (True, True)]
