"""Level shifts and the parts of a latency change on small made-up series."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from latchart.operators.shifts import level_shifts
from latchart.plans.changes import change_by_screen
from latchart.schema import PAGE_LOAD_SCHEMA

T0 = dt.datetime(2026, 8, 1)


def best_split(values: list[float]) -> tuple[int, int]:
    """Split and score by comparing every pair."""
    scores = [(t, sum((b > a) - (b < a) for a in values[:t] for b in values[t:])) for t in range(1, len(values))]
    return max(scores, key=lambda x: (abs(x[1]), -x[0]))


@pytest.mark.parametrize("block", [3, 16, 4096])
def test_level_shifts_match_a_comparison_of_all_pairs(spark, block):
    rng = random.Random(4)
    series = {
        "slower": [round(rng.gauss(1 + (i >= 25), 0.5), 1) for i in range(60)],
        "faster": [round(rng.gauss(3 - (i >= 9), 0.5), 1) for i in range(20)],
        "tied": [1.0, 2.0, 1.0, 2.0, 1.0],
        "flat": [1.0] * 12,
        "single": [5.0],
    }
    sub = spark.createDataFrame([(k, i, x, T0 + dt.timedelta(hours=i)) for k, v in series.items() for i, x in enumerate(v)],
                                "k string, group_idx int, X double, first_access timestamp_ntz")
    found = {r.k: r for r in level_shifts(sub.repartition(4), ["k"], block).collect()}
    assert set(found) == {"slower", "faster", "tied"}
    for k, r in found.items():
        split, score = best_split(series[k])
        before, after = sorted(series[k][:split]), sorted(series[k][split:])
        assert (r.subgroups, r.shifted_at, r.score) == (len(series[k]), T0 + dt.timedelta(hours=split), score)
        assert (r.before_x, r.after_x) == (before[(len(before) - 1) // 2], after[(len(after) - 1) // 2])
    assert found["slower"].p < 0.01 and found["tied"].p == 1


def test_effects_of_a_chain_sum_to_the_change_of_its_mean(spark):
    def loads(chain, app, month, seconds, count):
        time = dt.datetime(2026, month, 10)
        return [(time, chain, app, "home", "main", seconds, seconds, 0.0, "u", "ip", "b", time)] * count

    # Chain m: A slows down, B is gone, C is new. Chain n has no access in the second period.
    rows = loads("m", "A", 8, 1.0, 6) + loads("m", "B", 8, 4.0, 2) + loads("m", "A", 9, 2.0, 3) + loads("m", "C", 9, 6.0, 1) + loads("n", "A", 8, 1.0, 3)
    found = {r.app_id: r for r in change_by_screen(spark.createDataFrame(rows, PAGE_LOAD_SCHEMA), "2026-08-31", "2026-09-30").collect()}
    assert set(found) == {"A", "B", "C"}
    assert sum(r.speed_effect + r.mix_effect for r in found.values()) == pytest.approx(12 / 4 - 14 / 8, abs=1e-5)
    assert (found["A"].speed_effect, found["B"].speed_effect, found["C"].speed_effect) == (0.75, 0.0, 0.0)
    assert (found["B"].rows_b, found["B"].mean_b, found["C"].rows_a, found["C"].mean_a) == (0, 4.0, 0, 6.0)
