"""Whitened coordinates against a full eigenvalue decomposition in memory."""

from __future__ import annotations

import numpy as np
import pytest

from latchart.llm.whitening import leading_components, minres, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, vector string, component int"


def rows_of(count: int, size: int) -> list:
    rng = np.random.default_rng(3)
    values = rng.standard_normal((count, size)) * np.linspace(2, 0.1, size) + rng.standard_normal(size)
    return [(i, x.tolist(), "own", 0) for i, x in enumerate(values.astype(np.float32))]


def test_minres_solves_indefinite_systems():
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((12, 12))
    matrix, right = matrix + matrix.T, rng.standard_normal((12, 3))
    assert np.allclose(matrix @ minres(lambda x: matrix @ x, right, 40, 1e-12), right, atol=1e-8)


@pytest.mark.parametrize("size, wanted", [(1, 1), (3, 3), (40, 5), (200, 4)])
def test_components_reach_double_precision(size, wanted):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((size, size)))[0]
    matrix = (turn * np.linspace(9, 1, size)) @ turn.T
    values, vectors = leading_components(lambda x: matrix @ x, size, wanted)
    assert np.allclose(values, np.linspace(9, 1, size)[:wanted], rtol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13


def test_whitened_rows_match_a_full_decomposition(spark):
    good = rows_of(300, 12)
    good += [good[5], (None, good[7][1], "own", 0), (900, good[8][1][:9], "short", 0)]
    bad = [(901, None, "", 0), (902, [*good[0][1][:11], None], "", 0), (903, [*good[0][1][:11], float("nan")], "", 0), (904, [float("inf")] * 12, "", 0)]
    found = whitened_vectors(spark.createDataFrame(good + bad, SCHEMA).repartition(4)).collect()
    x = np.array([np.floor(1024 * np.array([*map(float, v), *[0] * (12 - len(v))])) + 100000 for _, v, *_ in good])
    away = x - x.mean(0)
    values, vectors = np.linalg.eigh(away.T @ away / len(x))
    values, vectors = values[::-1][:8], vectors[:, ::-1][:, :8]
    white = away @ vectors / np.sqrt(values)
    deviation = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert len(found) == 8 * len(good)
    assert {r.n for r in found} == {len(good)}
    assert max(r.identity_error for r in found) < 1e-12
    by_id = {(r.vec_id, r.component): r for r in found}
    signs = np.sign([by_id[0, c + 1].whitened * white[0, c] for c in range(8)])
    for i, (vec_id, *_) in enumerate(good):
        for c in range(8):
            row = by_id[vec_id, c + 1]
            assert row.deviation == int(deviation[i])
            assert row.whitened == pytest.approx(signs[c] * white[i, c], abs=1e-9)
            assert row.explained == pytest.approx(values[c] / (away**2).sum() * len(x), rel=1e-9)


@pytest.mark.parametrize("count", [0, 1])
def test_nothing_to_whiten(spark, count):
    assert whitened_vectors(spark.createDataFrame(rows_of(3, 4)[:count], SCHEMA)).collect() == []
    assert whitened_vectors(spark.createDataFrame([(1, [], "", 0), (2, None, "", 0)], SCHEMA)).collect() == []


def test_flat_directions_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0], "", 0) for i in range(20)]
    assert {r.component for r in whitened_vectors(spark.createDataFrame(rows, SCHEMA)).collect()} == {1}
