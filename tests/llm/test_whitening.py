"""Whitened vectors against numpy on the whole small table."""

import math

import numpy as np
import pytest

from textloom.llm.whitening import squared_deviations, whiten

SCHEMA = "vec_id long, embedding array<float>, x int, digest string, copies int"


def expected(vectors, components, by_copies):
    """Grid vectors, mean, variances and axes, straight from their definitions."""
    grid = [tuple(math.floor(float(np.float32(c)) * 256) for c in v) for v in vectors]
    fit = np.array(grid if by_copies else sorted(set(grid)), dtype=float)
    cov = np.cov(fit.T, bias=True)
    values, axes = np.linalg.eigh(cov)
    order = np.argsort(-values)[:components]
    return np.array(grid), fit, values[order], axes[:, order], np.trace(cov)


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitened_vectors_match_numpy(spark, by_copies):
    random = np.random.default_rng(3)
    base = random.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]
    vectors = [list(map(float, v)) for v in base] + [list(map(float, base[0]))] * 200  # one vector fills two fifths
    odd = [None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, []]
    rows = [(i, v, 1, "d", 2) for i, v in enumerate(vectors)] + [(1000 + i, v, None, None, None) for i, v in enumerate(odd)]
    found = whiten(spark.createDataFrame(rows, SCHEMA), components=4, by_copies=by_copies).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i in range(500) for c in range(1, 5)]
    grid, fit, values, axes, total = expected(vectors, 4, by_copies)
    n, sums = len(fit), fit.sum(axis=0)
    white = np.zeros((500, 4))
    for r in found:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and abs(r.explained / (values[r.component - 1] / total) - 1) < 1e-9 and r.identity_error < 1e-9
        assert int(r.deviation) == sum((n * int(x) - int(s)) ** 2 for x, s in zip(grid[r.vec_id], sums))
    want = (grid - fit.mean(axis=0)) @ axes / np.sqrt(values)
    want *= np.sign((want * white).sum(axis=0))
    assert np.abs(white - want).max() < 1e-8


def test_vectors_without_spread_and_of_other_lengths(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0]), (4, [7.0]), (None, [7.0])]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = sorted(((r.vec_id or 0, r.component, r.n, r.whitened and round(r.whitened, 9), r.explained) for r in found.collect()), key=repr)
    assert got == [(0, 1, 2, 1.0, 1.0), (1, 1, 1, None, 0.0), (1, 2, 1, None, 0.0), (2, 1, 1, None, 0.0), (2, 2, 1, None, 0.0), (3, 1, 2, -1.0, 1.0), (4, 1, 2, 1.0, 1.0)]
    assert whiten(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_deviations_stay_exact_beyond_64_bits():
    x = np.array([[2**40, 3], [-(2**40), 5]])
    assert squared_deviations(x, 10**6, [7, -9]) == [(10**6 * a - 7) ** 2 + (10**6 * b + 9) ** 2 for a, b in x.tolist()]
