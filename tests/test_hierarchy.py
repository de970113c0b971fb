"""The tree smoother against a dense solve of the same Gaussian model."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pollwise.operators import hierarchy as H
from pollwise.operators import tree_model as M

UNITS = [("S1", "D1", "R1"), ("S2", "D1", "R1"), ("S3", "D2", "R1"), ("S4", "D3", "R2"), ("S5", "D3", "R2")]
PARAMS = {"nation": (0.6, 0.05), "region": (0.3, 0.03), "division": (-0.2, 0.02), "state": (0.5, 0.04)}
N = 4  # three observed cycles and one empty cycle to forecast


def _dense_posterior(J, h):
    nodes = [("nation", "all")] + [("region", r) for r in ("R1", "R2")] + \
            [("division", d) for d in ("D1", "D2", "D3")] + [("state", s) for s, _, _ in UNITS]
    index = {n: i for i, n in enumerate(nodes)}
    dim = len(nodes) * N
    prior_prec = np.zeros((dim, dim))
    for (level, _), i in index.items():
        rho, sigma = PARAMS[level]
        prior_prec[i * N:(i + 1) * N, i * N:(i + 1) * N] = np.linalg.inv(H.ar1_covariance(N, rho, sigma))
    prec, lin = prior_prec.copy(), np.zeros(dim)
    paths = {}
    for s, d, r in UNITS:
        A = np.zeros((N, dim))
        for node in (("nation", "all"), ("region", r), ("division", d), ("state", s)):
            i = index[node]
            A[:, i * N:(i + 1) * N] = np.eye(N)
        paths[s] = A
        prec += A.T @ J[s] @ A
        lin += A.T @ h[s]
    cov = np.linalg.inv(prec)
    return index, cov @ lin, cov, paths


def test_tree_pass_matches_dense_solve(spark):
    rng = np.random.default_rng(11)
    J, h = {}, {}
    for k, (s, _, _) in enumerate(UNITS):
        info = rng.uniform(50, 400, N)
        info[-1] = 0.0
        if s == "S3":
            info[:] = 0.0  # a unit never polled
        J[s] = np.diag(info)
        h[s] = info * rng.normal(0.0, 0.05, N)
    state_map = spark.createDataFrame([(s, s, r, d) for s, d, r in UNITS],
                                      "state string, state_name string, region string, division string")
    unit_info = spark.createDataFrame(
        [(2016, s, d, J[s].ravel().tolist(), h[s].tolist()) for s, d, _ in UNITS],
        "fold int, node string, parent string, j array<double>, h array<double>")
    params = spark.createDataFrame([(2016, lvl, rho, sig) for lvl, (rho, sig) in PARAMS.items()],
                                   "fold int, level string, rho double, sigma double")
    post = H.smooth(unit_info, F.broadcast(H.tree_edges(state_map)), params)
    got = {(r.level, r.node): r for r in post.collect()}
    index, mean, cov, paths = _dense_posterior(J, h)
    for (level, node), i in index.items():
        comp_mean = mean[i * N:(i + 1) * N]
        comp_cov = cov[i * N:(i + 1) * N, i * N:(i + 1) * N]
        row = got[(level, node)]
        assert np.allclose(row.comp_mean, comp_mean, rtol=1e-8, atol=1e-12)
        assert np.allclose(np.array(row.comp_cov).reshape(N, N), comp_cov, rtol=1e-7, atol=1e-14)
    for s, A in paths.items():
        row = got[("state", s)]
        assert np.allclose(row.mean, A @ mean, rtol=1e-8, atol=1e-12)
        assert np.allclose(np.array(row.cov).reshape(N, N), A @ cov @ A.T, rtol=1e-7, atol=1e-14)
    for r in H.joint_forecasts({"posterior": post}).collect():
        want = (paths[r.state_a] @ cov @ paths[r.state_b].T)[-1, -1]
        assert r.covariance == pytest.approx(want, rel=1e-7) and abs(r.correlation) <= 1
    # The never-polled unit forecasts its division's cumulative path.
    division = got[("division", "D2")]
    assert np.allclose(got[("state", "S3")].mean, division.mean, atol=1e-12)


def test_ar1_covariance_structure():
    K = H.ar1_covariance(3, 0.5, 2.0)
    # Var(e1) = s^2; Var(e2) = s^2 (1 + rho^2); Cov(e1, e2) = rho s^2.
    assert K[0, 0] == pytest.approx(4.0)
    assert K[1, 1] == pytest.approx(5.0)
    assert K[0, 1] == pytest.approx(2.0)


def test_forecast_coverage_matches_brute_force(spark):
    # Made-up estimates: a unit missing from the forecast, a null forecast
    # variance, a zero-variance forecast and a unit only in the forecast.
    full = [("A", 2008, 0.01), ("B", 2008, 0.20), ("C", 2008, -0.03), ("D", 2008, 0.0),
            ("A", 2012, 0.05), ("B", 2012, -0.02), ("E", 2012, 0.04), ("F", 2012, 0.10)]
    fc = [("A", 2008, 0.0, 0.0004), ("B", 2008, 0.0, 0.0004), ("C", 2008, 0.0, 0.0025),
          ("D", 2008, 0.0, None), ("A", 2012, 0.0, 0.01), ("B", 2012, 0.0, 0.0001),
          ("F", 2012, 0.10, 0.0), ("G", 2012, 0.3, 0.01)]
    f = spark.createDataFrame(full, "state string, year int, mean double")
    f = f.withColumn("variance", F.lit(0.001))
    g = spark.createDataFrame(fc, "state string, year int, mean double, variance double")
    got = {r.year: r for r in H.forecast_coverage(f, g).collect()}
    full_d = {(s, y): m for s, y, m in full}
    for year in (2008, 2012):
        rows = [(full_d[(s, y)], m, v) for s, y, m, v in fc
                if y == year and (s, y) in full_d and v is not None]
        gaps = [(abs(a - b), np.sqrt(v)) for a, b, v in rows]
        in50 = sum(gap <= 0.6744898 * sd for gap, sd in gaps)
        in80 = sum(gap <= 1.2815516 * sd for gap, sd in gaps)
        r = got[year]
        assert (r.n_units, r.inside_50, r.inside_80) == (len(rows), in50, in80)
        assert r.share_50 == pytest.approx(in50 / len(rows))
        assert r.share_80 == pytest.approx(in80 / len(rows))
    assert set(got) == {2008, 2012}


def test_residual_bin_masses_match_brute_force(spark):
    import math

    # Made-up residuals in points: two cycles, one with a single unit.
    rows = [("A", 2008, 1.5, 2.0), ("B", 2008, -3.0, 1.0), ("C", 2008, 0.2, 4.0), ("A", 2012, 6.0, 0.5)]
    compared = spark.createDataFrame(rows, "state string, year int, residual_pts double, residual_sd_pts double")
    bins = 20
    got = {(r.year, r.bin): r for r in H.residual_bin_masses(compared, bins).collect()}
    lo = min(m - 4 * s for _, _, m, s in rows)
    hi = max(m + 4 * s for _, _, m, s in rows)
    w = (hi - lo) / bins

    def phi(x):
        return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))

    for year in (2008, 2012):
        for b in range(1, bins + 1):
            a, c = lo + (b - 1) * w, lo + b * w
            units = [(m, s) for _, y, m, s in rows if y == year]
            want = sum(phi((c - m) / s) - phi((a - m) / s) for m, s in units)
            r = got[(year, b)]
            assert r.lower == pytest.approx(a) and r.upper == pytest.approx(c)
            # The column CDF is a polynomial approximation with error < 7.5e-8.
            assert r.mass == pytest.approx(want, abs=2 * 7.5e-8 * len(units))
    assert len(got) == 2 * bins
    assert sum(r.mass for (y, _), r in got.items() if y == 2008) == pytest.approx(3.0, abs=1e-3)


def _planted_cells(spark, late_shift=0.0):
    """Made-up cells of 48 units over six cycles with known components."""
    rng, rows = np.random.default_rng(7), []
    path = lambda sigma: [0.3 * sigma * rng.standard_normal() + sigma * rng.standard_normal() for _ in range(6)]
    nation, regions = path(0.1), [path(0.02) for _ in range(4)]
    divisions = [path(0.03) for _ in range(8)]
    for unit in range(48):
        own = path(0.06)
        for t in range(6):
            error = nation[t] + regions[unit % 8 // 2][t] + divisions[unit % 8][t] + own[t]
            for pollster in range(4):
                z = error + 0.04 * rng.standard_normal() + 0.02 * rng.standard_normal() + late_shift * (t == 5)
                rows.append((f"P{pollster}", 2000 + 4 * t, f"S{unit:02}", float(z), 0.02 ** 2))
    units = [(f"S{u:02}", f"R{u % 8 // 2}", f"D{u % 8}") for u in range(48)]
    return (spark.createDataFrame(rows, "pollster string, year int, state string, z double, v double"),
            spark.createDataFrame(units, "state string, region string, division string"))


def test_fit_settles_near_planted_parameters(spark):
    cells, units = _planted_cells(spark)
    fit = H.fit_folds(cells, units, [2020, 2024])
    found = {(r.fold, r.level): r for r in fit["params"].collect()}
    assert fit["converged"]
    assert found[2024, "state"].sigma == pytest.approx(0.06, rel=0.2)
    assert found[2024, "state"].sigma_zeta == pytest.approx(0.04, rel=0.15)
    shifted = H.fit_folds(_planted_cells(spark, late_shift=1.0)[0], units, [2020])
    for r in shifted["params"].collect():
        assert (r.rho, r.sigma) == pytest.approx((found[2020, r.level].rho, found[2020, r.level].sigma), abs=1e-3)


def _curves(spark, cells, units, folds):
    """Units and curves of each fold, as the estimators get them."""
    schema = "state string, division string, region string, fold int, t int, " + ", ".join(f"{c} array<double>" for c in M.CURVES)
    return M.per_fold(M.spread_curves(cells, 2000, 4), units, folds, 2000, 4, lambda fold, rows: rows, schema).toPandas()


def test_likelihood_and_moments_match_a_dense_solve(spark):
    cells, units = _planted_cells(spark)
    tree = M.UnitTree(_curves(spark, cells, units, [2024]), 6)
    rho, sigma, spread = np.array([0.6, 0.3, -0.2, 0.5]), np.array([0.05, 0.03, 0.02, 0.04]), 0.037
    place = {s: i for i, s in enumerate(tree.states)}
    u, n = len(tree.states), 6
    member = [np.ones((u, 1)), np.eye(4)[tree.region[tree.division]], np.eye(8)[tree.division], np.eye(u)]
    prior = sum(np.kron(m @ m.T, H.ar1_covariance(n, r, s)) for m, r, s in zip(member, rho, sigma))
    rows = cells.toPandas()
    at = rows["state"].map(place).to_numpy() * n + (rows["year"].to_numpy() - 2000) // 4
    total = prior[np.ix_(at, at)] + np.diag(rows["v"] + spread ** 2)
    want = -0.5 * np.linalg.slogdet(total)[1] - 0.5 * rows["z"] @ np.linalg.solve(total, rows["z"])
    priors = (-0.5 * ((rho - 0.5) ** 2).sum() - 0.5 * ((sigma / 0.1) ** 2).sum() - 0.5 * (spread / 0.2) ** 2)
    assert tree.log_posterior(rho[None], sigma[None], np.array([spread]))[0] == pytest.approx(want + priors, abs=1e-3)
    weight, shift, _ = tree.information(np.array([spread]))
    mean, cov, moments = tree.down(tree.up(rho[None], sigma[None], weight, shift)[1])
    gain = np.linalg.solve(total, prior[at]).T
    assert mean[0].ravel() == pytest.approx(gain @ rows["z"], abs=1e-6)
    assert np.allclose(cov[0, 3], (prior - gain @ prior[at])[3 * n:4 * n, 3 * n:4 * n], atol=1e-7)
    nation = np.kron(np.ones((1, u)), H.ar1_covariance(n, rho[0], sigma[0]))[:, at]
    path = nation @ np.linalg.solve(total, np.column_stack([rows["z"], nation.T]))
    second = np.outer(path[:, 0], path[:, 0]) + H.ar1_covariance(n, rho[0], sigma[0]) - path[:, 1:]
    assert np.allclose(moments[0, 0], second, atol=1e-6)


def test_intervals_match_a_random_walk(spark):
    cells, units = _planted_cells(spark)
    # Few units, so that the parameters stay uncertain.
    rows = _curves(spark, cells.where("state < 'S12'"), units.where("state < 'S12'"), [2012])
    tree, ahead = M.UnitTree(rows, 3), M.UnitTree(rows, 4)
    found = []
    for seed in (1, 2):
        sample = M.posterior_sample(tree, np.full(4, 0.3), np.full(4, 0.05), 0.04, seed=seed)
        found.append(100 / 4 * M.forecast_quantiles(ahead, [0.1, 0.5, 0.9], sample, seed))
    assert np.abs(found[0] - found[1]).max() < 0.15
    # A plain Metropolis walk over the same density, from the same priors.
    rng, at = np.random.default_rng(5), np.array([0.3] * 4 + [0.05] * 4 + [0.04])
    density = lambda x: (tree.log_posterior(x[None, :4], x[None, 4:8], x[None, 8])[0]
                         if (np.abs(x[:4]) < 1).all() and (x[4:8] >= 0.01).all() and x[8] > 0.001 else -np.inf)
    now, kept = density(at), []
    for turn in range(24000):
        new = at + rng.normal(size=9) * np.array([0.3] * 4 + [0.02] * 4 + [0.002]) * rng.choice([0.3, 1.0])
        value = density(new)
        if np.log(rng.random()) < value - now:
            at, now = new, value
        kept.append(at)
    walk = np.array(kept[4000::5])
    walked = M.forecast_quantiles(ahead, [0.1, 0.5, 0.9], (walk[:, :4], walk[:, 4:8], walk[:, 8], np.full(len(walk), 1 / len(walk))))
    assert np.abs(25 * walked - found[0]).max() < 0.3


def test_thousands_of_units_fit(spark):
    # Made-up errors of 3,000 units, one cell for each cycle.
    rng = np.random.default_rng(2)
    units = pd.DataFrame({"state": [f"U{i:04}" for i in range(3000)]})
    units["division"], units["region"] = [f"D{i % 60}" for i in range(3000)], [f"R{i % 6}" for i in range(3000)]
    rows = []
    nation, own = rng.normal(0, 0.1, 4), np.zeros(3000)
    for t in range(4):
        own = 0.5 * own + rng.normal(0, 0.08, 3000)
        for k in range(2):
            z = nation[t] + own + rng.normal(0, np.hypot(0.03, 0.02), 3000)
            rows.append(pd.DataFrame({"pollster": f"P{k}", "year": 2000 + 4 * t, "state": units["state"], "z": z, "v": 0.02 ** 2}))
    curves = M.spread_curves(spark.createDataFrame(pd.concat(rows)), 2000, 4)
    found = M.fit_parameters(curves, spark.createDataFrame(units), [2016], 2000, 4, H.DEFAULT_START).first()
    assert found.settled
    assert (found.rho[3], found.sigma[3], found.sigma_zeta) == pytest.approx((0.5, 0.08, 0.03), rel=0.1)
