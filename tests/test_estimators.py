"""Brute-force checks of the tables that have no reference SQL.

Each estimator is recomputed directly in NumPy from the cells (taken from
the reference SQL of the cell table) and compared with the Spark result.
"""

import numpy as np
import pandas as pd
import pytest

from compare import data_root, duck
from pollwise.plans import runs
from pollwise.plans.reference_sql import CELLS, COUNTS, REFERENCE_SQL, STATE_DRAWS

ROOT = "sf0.01"


@pytest.fixture(scope="module")
def root():
    return data_root(ROOT)


@pytest.fixture(scope="module")
def cells(root):
    return duck(root).execute(CELLS).df()


def _multi(cells):
    n = cells.groupby(["pollster", "year"]).state.transform("count")
    return cells[n >= 2]


def _grid_posterior(group):
    g = np.arange(1, 201)
    s = 4 * ((g - 0.5) / 200) ** 2
    spacing = 8 * (g - 0.5) / 40000
    u = 1.0 / (group.v.to_numpy()[:, None] + s[None, :] ** 2)
    z = group.z.to_numpy()[:, None]
    A = 1 + u.sum(0)
    B = (u * z).sum(0)
    C = (u * z * z).sum(0)
    lw = -s ** 2 / 2 + np.log(u).sum(0) / 2 - np.log(A) / 2 - (C - B ** 2 / A) / 2 + np.log(spacing)
    w = np.exp(lw - lw.max())
    return s, A, B, w / w.sum()


def test_cell_total_errors_match_grid_mixture(spark, root, cells):
    got = runs.cell_total_errors(spark, root).toPandas().set_index(["pollster", "year", "state"])
    multi = _multi(cells)
    assert len(got) == len(multi)
    for (p, y), grp in list(multi.groupby(["pollster", "year"]))[:25]:
        s, A, B, w = _grid_posterior(grp)
        for _, c in grp.iterrows():
            k = s ** 2 / (c.v + s ** 2)
            m = k * c.z + (1 - k) * B / A
            var = k * c.v + (1 - k) ** 2 / A
            mean = (w * m).sum()
            variance = (w * (var + m * m)).sum() - mean ** 2
            row = got.loc[(p, y, c.state)]
            assert row["mean"] == pytest.approx(mean, rel=1e-9, abs=1e-12)
            assert row["variance"] == pytest.approx(variance, rel=1e-6, abs=1e-12)


def test_pollster_bias_glm_is_the_penalised_maximiser(spark, root):
    counts = duck(root).execute(COUNTS).df()
    counts = counts[counts.n > 0]
    got = runs.pollster_bias_glm(spark, root).toPandas().set_index(["pollster", "year"])
    assert len(got) == counts.groupby(["pollster", "year"]).ngroups
    for (p, y), grp in list(counts.groupby(["pollster", "year"]))[:30]:
        off = np.log(grp.outcome / (1 - grp.outcome)).to_numpy()
        b = 0.0
        for _ in range(100):
            mu = 1 / (1 + np.exp(-(off + b)))
            g = (grp.y - grp.n * mu).sum() - b
            h = (grp.n * mu * (1 - mu)).sum() + 1
            b += g / h
        row = got.loc[(p, y)]
        assert row.coef == pytest.approx(b, abs=1e-9)
        assert row.n_polls == len(grp)


def test_state_error_scale_is_the_fixed_point(spark, root, cells):
    got = runs.state_error_scale(spark, root).toPandas().set_index("state")
    units = duck(root).execute("SELECT state FROM state_map").df().state
    assert sorted(got.index) == sorted(units)
    c = cells.assign(u=1 / (cells.v + 0.05 ** 2))
    sums = c.assign(uz=c.u * c.z).groupby(["state", "year"])[["u", "uz"]].sum()
    for state in list(units)[:20]:
        su = np.array([sums.u.get((state, y), 0.0) for y in range(2000, 2021, 4)])
        suz = np.array([sums.uz.get((state, y), 0.0) for y in range(2000, 2021, 4)])
        x = 0.01
        for _ in range(200000):
            var = 1 / (su + 1 / x)
            nxt = float(np.mean((suz * var) ** 2 + var))
            if abs(nxt - x) <= 1e-15 * x:
                break
            x = nxt
        expect = np.sqrt(x)
        if expect < 1e-3:
            assert got.loc[state, "scale"] < 1e-3
        else:
            assert got.loc[state, "scale"] == pytest.approx(expect, rel=1e-5)


def _loess(xs, ys, x0, span=0.75):
    n = len(xs)
    q = int(np.floor(span * n))
    if q < 3:
        return None
    d = np.abs(xs - x0)
    D = np.sort(d)[q - 1]
    w = np.where(d < D, (1 - (d / D) ** 3) ** 3, 0.0) if D > 0 else (d == 0).astype(float)
    if len(np.unique(xs[w > 0])) < 3:
        return None
    X = np.column_stack([np.ones(n), xs - x0, (xs - x0) ** 2])
    W = np.diag(w)
    beta = np.linalg.solve(X.T @ W @ X, X.T @ W @ ys)
    return beta[0]


def test_trends_match_direct_fits(spark, root):
    pce = duck(root).execute(REFERENCE_SQL["pollster_cycle_effects"]).df()
    xs = pce.year.to_numpy(float)
    spread = runs.spread_trend(spark, root).toPandas().set_index("year")
    for x0 in np.unique(xs):
        expect = _loess(xs, pce.sigma_q50.to_numpy(), x0)
        assert spread.loc[int(x0), "fit"] == pytest.approx(expect, rel=1e-7, abs=1e-12)
    band = runs.bias_trend(spark, root).toPandas().set_index("year")
    y = pce.mu_pts50.to_numpy()
    slope, intercept = np.polyfit(xs, y, 1)
    n = len(xs)
    s = np.sqrt(((y - intercept - slope * xs) ** 2).sum() / (n - 2))
    sxx = ((xs - xs.mean()) ** 2).sum()
    for x0 in np.unique(xs):
        row = band.loc[int(x0)]
        assert row.fit == pytest.approx(intercept + slope * x0, rel=1e-7)
        assert row.se == pytest.approx(s * np.sqrt(1 / n + (x0 - xs.mean()) ** 2 / sxx), rel=1e-7)


def test_approximate_tables_stay_within_their_bounds(spark, root):
    con = duck(root)
    exact = con.execute(REFERENCE_SQL["state_poll_coverage"]).df()
    exact = exact[exact.n_polls > 0].set_index(["state", "year"])
    approx = runs.approx_pollster_counts(spark, root).toPandas().set_index(["state", "year"])
    assert sorted(approx.index) == sorted(exact.index)
    rel = (approx.n_pollsters - exact.n_pollsters.reindex(approx.index)).abs() / exact.n_pollsters.reindex(approx.index)
    assert (rel <= 0.05).all()
    assert (approx.n_polls == exact.n_polls.reindex(approx.index)).all()

    long = con.execute(STATE_DRAWS).df()
    q = runs.approx_draw_quantiles(spark, root).toPandas()
    for _, r in q.iterrows():
        vals = np.sort(long[(long.state == r.state) & (long.year == r.year)].pts.to_numpy())
        m = len(vals)
        assert r.n_draws == m
        prev = -np.inf
        for name, p in (("q10", .1), ("q25", .25), ("q50", .5), ("q75", .75), ("q90", .9)):
            ranks = np.nonzero(np.isclose(vals, r[name], rtol=1e-12, atol=1e-15))[0] + 1
            assert len(ranks) > 0
            assert any(abs(rk - p * m) <= 0.001 * m + 1 for rk in ranks)
            assert r[name] >= prev
            prev = r[name]


def test_exceedance_density_matches_direct_kernel_sum(spark, root):
    con = duck(root)
    per = con.execute(REFERENCE_SQL["exceedance_by_cycle"]).df()
    got = runs.exceedance_density(spark, root).toPandas()
    for year, grp in per.dropna(subset=["p_bigger"]).groupby("year"):
        vals = grp.sort_values("state").p_bigger.to_numpy()
        m = len(vals)
        sd = vals.std(ddof=1)
        iqr = np.quantile(vals, 0.75) - np.quantile(vals, 0.25)
        lo = min(sd, iqr / 1.34)
        base = lo if lo > 0 else (sd if sd > 0 else (abs(vals[0]) if vals[0] != 0 else 1.0))
        bw = 0.9 * base * m ** -0.2
        xs = np.linspace(vals.min() - 3 * bw, vals.max() + 3 * bw, 512)
        dens = np.exp(-((xs[:, None] - vals[None, :]) / bw) ** 2 / 2).sum(1) / (m * bw * np.sqrt(2 * np.pi))
        g = got[got.year == year].sort_values("g")
        assert len(g) == 512
        assert g.x.to_numpy() == pytest.approx(xs, rel=1e-9, abs=1e-12)
        assert g.density.to_numpy() == pytest.approx(dens, rel=1e-6)


def test_sample_states_is_a_seeded_whole_subset(spark, root):
    comp = duck(root).execute(REFERENCE_SQL["forecast_comparison"]).df()
    a = runs.sample_states(spark, root, m=10, seed=5).toPandas()
    b = runs.sample_states(spark, root, m=10, seed=5).toPandas()
    chosen = set(a.state)
    assert len(chosen) == 10 and chosen == set(b.state)
    assert len(a) == int(comp.state.isin(chosen).sum())
    everything = runs.sample_states(spark, root, m=10_000, seed=5).toPandas()
    assert len(everything) == len(comp)
