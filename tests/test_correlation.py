"""Correlated errors against the same model solved with whole matrices."""

import math

import numpy as np
import pytest

from pollwise.operators import correlation

YEARS = [2000, 2004, 2008, 2012, 2016, 2020]


@pytest.fixture
def panel(spark):
    errors = np.random.default_rng(5).normal(0, 0.05, (4, 6))
    errors[3] = 0  # never polled
    units = ["A", "B", "C", "D"]
    rows = [(u, y, float(e)) for u, line in zip(units, errors) for y, e in zip(YEARS, line)]
    scales = [0.05, 0.08, 0.03, 0.1]
    loadings = correlation.error_loadings(
        spark.createDataFrame(rows, "state string, year int, mean double"),
        spark.createDataFrame(list(zip(units, scales)), "state string, scale double"))
    unit = errors / np.where(errors.any(axis=1), np.linalg.norm(errors, axis=1), 1)[:, None]
    return units, np.array(scales), unit, loadings


def test_pair_correlations(spark, panel):
    units, _, unit, loadings = panel
    state_map = spark.createDataFrame([(u, "x" if u < "C" else "y") for u in units], "state string, division string")
    got = {(r.state_a, r.state_b): r for r in correlation.pair_correlations(loadings, state_map).collect()}
    assert sorted(got) == [(a, b) for a in units for b in units if a < b]
    for (a, b), row in got.items():
        assert row.correlation == pytest.approx(unit[units.index(a)] @ unit[units.index(b)])
        assert row.same_division == ((a < "C") == (b < "C"))
    chosen = correlation.pair_correlations(loadings, state_map, ["B", "A", "A", "?"]).collect()
    assert [(r.state_a, r.state_b, r.correlation) for r in chosen] == [("A", "B", got["A", "B"].correlation)]


def test_correlated_errors_match_dense_posterior(spark, panel):
    units, scales, unit, loadings = panel
    cells = [("p", 2004, "A", 0.04, 0.001), ("q", 2004, "A", 0.06, 0.002), ("p", 2004, "B", -0.02, 0.003),
             ("p", 2020, "C", 0.05, 0.001)]
    grid = spark.createDataFrame([(u, y) for u in units for y in YEARS], "state string, year int")
    got = correlation.correlated_state_errors(
        spark.createDataFrame(cells, "pollster string, year int, state string, z double, v double"), grid, loadings, 0.05)
    cov = np.outer(scales, scales) * (unit @ unit.T)
    cov[3, 3] = scales[3] ** 2
    rows = {(r.state, r.year): r for r in got.collect()}
    assert len(rows) == 24
    for year in YEARS:
        seen = [c for c in cells if c[1] == year]
        pick = np.array([[float(c[2] == u) for u in units] for c in seen]).reshape(-1, 4)
        noise = np.diag([c[4] + 0.0025 for c in seen])
        gain = cov @ pick.T @ np.linalg.inv(pick @ cov @ pick.T + noise) if seen else np.zeros((4, 0))
        mean, left = gain @ np.array([c[3] for c in seen]), cov - gain @ pick @ cov
        for k, u in enumerate(units):
            row = rows[u, year]
            assert (row.mean, row.variance) == pytest.approx((mean[k], left[k, k]), abs=1e-12)
            assert row.n_cells == sum(c[2] == u for c in seen)
            assert math.isfinite(row.variance) and row.variance <= scales[k] ** 2


def _planted_errors(n_cycles, seed=1):
    """Made-up errors of 30 units with known scales and one common factor."""
    rng = np.random.default_rng(seed)
    scale, share = rng.uniform(0.04, 0.12, 30), rng.uniform(-0.9, 0.9, 30)
    errors = scale[:, None] * (share[:, None] * rng.normal(size=n_cycles) + np.sqrt(1 - share[:, None] ** 2) * rng.normal(size=(30, n_cycles)))
    noise = rng.uniform(0.01, 0.04, errors.shape)
    return scale, np.outer(share, share), errors + noise * rng.normal(size=errors.shape), 1 / noise ** 2


def test_planted_scales_and_correlations_are_recovered():
    scale, true, seen, precision = _planted_errors(400)
    precision[3, :50], seen[3, :50] = 0.0, 0.0  # cycles without polls
    loadings, own = correlation.factor_model(precision, seen, 1)
    found = np.sqrt((loadings ** 2).sum(axis=1) + own)
    assert np.allclose(found, scale, rtol=0.15)
    off = ~np.eye(30, dtype=bool)
    assert np.abs((loadings @ loadings.T / np.outer(found, found) - true)[off]).max() < 0.15


def test_few_cycles_give_better_correlations_than_raw_ones():
    off, better = ~np.eye(30, dtype=bool), 0
    for seed in range(10):
        _, true, seen, precision = _planted_errors(6, seed)
        loadings, own = correlation.factor_model(precision, seen, 2)
        found = np.sqrt((loadings ** 2).sum(axis=1) + own)
        raw = seen / np.linalg.norm(seen, axis=1)[:, None]
        better += np.square((loadings @ loadings.T / np.outer(found, found) - true)[off]).mean() < np.square((raw @ raw.T - true)[off]).mean()
    assert better >= 9


def test_pairs_of_all_units(spark):
    cells = spark.createDataFrame([("P", "A", 2000, 0.1, 0.001), ("P", "B", 2000, 0.1, 0.001), ("P", "A", 2004, -0.1, 0.001), ("P", "B", 2004, -0.1, 0.001)],
                                  "pollster string, state string, year int, z double, v double")
    grid = spark.createDataFrame([(s, y) for s in "ABC" for y in (2000, 2004)], "state string, year int")
    found = {(r.state_a, r.state_b): r for r in correlation.joint_pairs(correlation.joint_scales(cells, grid, 0.01)).collect()}
    assert len(found) == 6 and found["C", "C"].correlation == 1.0
    assert found["A", "B"].correlation > 0.3 and abs(found["A", "C"].correlation) < 1e-3
