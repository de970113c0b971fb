"""Hand-computed cases for the operators' semantics, on rows the tests build."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pollwise.functions.columns import normal_cdf, to_points
from pollwise.functions.distributions import t_quantile, t_two_sided_p
from pollwise.operators import cells, counts, draws, effects, keys, scores, stats


def test_poll_counts_follow_double_arithmetic(spark):
    df = spark.createDataFrame(
        [(1, "A", "S1", 2000, 47.5, 45.5, 803, 50.0), (2, "A", "S1", 2000, 29.0, 60.0, 100, 50.0)],
        "poll_id long, pollster string, state string, year int, dem_pct double, rep_pct double, "
        "respondents long, final_dem_pct double")
    got = {r.poll_id: (r.y, r.n) for r in counts.poll_counts(df).collect()}
    assert got == {1: (381, 746), 2: (28, 89)}


def test_points_and_normal_cdf(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (1.0,)], "x double")
    pts = [r[0] for r in df.select(to_points("x")).collect()]
    assert pts == pytest.approx([0.0, 2.497919, 23.105858], abs=1e-6)
    cdf = [r[0] for r in df.select(normal_cdf("x")).collect()]
    assert cdf == pytest.approx([0.5, 0.5398278, 0.8413447], abs=1e-7)


def test_points_before_quantiles(spark):
    df = spark.createDataFrame([("S", 2000, 0.0), ("S", 2000, 2.0)], "state string, year int, v double")
    q = draws.exact_quantiles(df.withColumn("pts", to_points("v")), ["state", "year"], "pts").first()
    assert q.q50 == pytest.approx(19.039854, abs=1e-6)


def test_exact_quantiles_type7(spark):
    df = spark.createDataFrame([("g", float(v)) for v in (8, 1, 4, 2)], "g string, x double")
    q = draws.exact_quantiles(df, ["g"], "x").first()
    assert [q.q10, q.q25, q.q50, q.q75, q.q90] == pytest.approx([1.3, 1.75, 3.0, 5.0, 6.8])
    assert q.n_draws == 4


def test_exact_quantiles_on_skewed_groups_match_numpy(spark):
    rng = np.random.default_rng(7)
    # One group holds most rows, as a hot key would; values repeat.
    groups = rng.choice(["hot", "a", "b", "c"], size=5000, p=[0.7, 0.1, 0.1, 0.1])
    vals = rng.integers(0, 50, size=5000).astype(float)
    df = spark.createDataFrame(list(zip(groups.tolist(), vals.tolist())), "g string, x double")
    got = {r.g: r for r in draws.exact_quantiles(df, ["g"], "x").collect()}
    for g in set(groups):
        expect = np.quantile(vals[groups == g], [0.1, 0.25, 0.5, 0.75, 0.9])
        r = got[g]
        assert [r.q10, r.q25, r.q50, r.q75, r.q90] == pytest.approx(expect.tolist())


def test_exact_quantiles_of_large_groups(spark):
    """Groups beyond the sketch's accuracy: spread out, mostly one value, and at its edge."""
    rng = np.random.default_rng(11)
    groups = {"spread": np.exp(rng.normal(size=60000) * 5), "one": np.r_[np.zeros(30000), rng.normal(size=40)],
              "edge": rng.normal(size=1001), "single": np.array([3.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("spread", None), ("none", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(16)
    for few in (False, True):
        got = {r.g: r for r in draws.exact_quantiles(df, ["g"], "x", few_groups=few).collect()}
        assert set(got) == set(groups)
        for g, values in groups.items():
            assert got[g].n_draws == len(values)
            assert list(got[g][2:]) == pytest.approx(np.quantile(values, [0.1, 0.25, 0.5, 0.75, 0.9]).tolist(), rel=1e-12)


def test_scores_of_draws_near_and_far(spark):
    cell = spark.createDataFrame([("P", 2020, "A", 0.1, 0.001), ("P", 2020, "B", 9.0, 0.001), ("Q", 2020, "A", 0.1, 0.001)],
                                 "pollster string, year int, state string, z double, v double")
    drawn = [("P", 0.05, 0.01), ("P", 0.2, 0.02), ("P", -0.4, 0.001), ("P", None, 0.1), ("P", 0.1, None), ("Q", 0.1, 0.1)]
    means = spark.createDataFrame([(p, 2020, m, s) for p, m, s in drawn],
                                  "pollster string, year int, mean double, sigma_zeta double")
    got = {r.state: r.score for r in scores.cell_scores(cell, means, ["pollster", "year"], "score").collect()}
    assert set(got) == {"A", "B"}  # Q has a single draw
    for state, z in (("A", 0.1), ("B", 9.0)):
        var = np.array([0.001 + s * s for _, _, s in drawn[:3]])
        logs = -(np.log(2 * np.pi * var) + (z - np.array([0.05, 0.2, -0.4])) ** 2 / var) / 2
        expect = np.logaddexp.reduce(logs) - math.log(3) - logs.var(ddof=1)
        assert got[state] == pytest.approx(expect, rel=1e-9)


def test_scores_of_many_cells_don_t_meet_every_draw(spark, monkeypatch):
    rng = np.random.default_rng(5)
    mean, sigma = rng.normal(0.02, 0.02, 3000), rng.normal(0.05, 0.004, 3000)
    means = spark.createDataFrame([("A", 2020, m, s) for m, s in zip(mean.tolist(), sigma.tolist())] + [("A", 2020, None, 0.1)],
                                  "state string, year int, mean double, sigma_zeta double")
    found = [(f"P{i}", 2020, "A", z, v) for i, (z, v) in enumerate([(0.02, 1e-5), (-0.2, 1e-3), (0.3, 0.01), (1.5, 0.9), (4.0, 1e-4)])]
    cells = spark.createDataFrame(found, "pollster string, year int, state string, z double, v double")
    met, direct = [], scores.cell_scores
    monkeypatch.setattr(scores, "cell_scores", lambda cells, *a: met.extend(cells.collect()) or direct(cells, *a))
    got = {r.pollster: r.score for r in scores.unit_cell_scores(cells, means, "score").collect()}
    assert [r.pollster for r in met] == ["P4"]  # too far from all draws for the grid
    for pollster, _, _, z, v in found:
        var = v + sigma ** 2
        logs = -(np.log(2 * np.pi * var) + (z - mean) ** 2 / var) / 2
        assert got[pollster] == pytest.approx(np.logaddexp.reduce(logs) - math.log(3000) - logs.var(ddof=1), rel=1e-9, abs=1e-9)


def test_number_rows_is_exact_under_skew(spark):
    rng = np.random.default_rng(3)
    n = 20000
    groups = rng.choice(["hot", "x", "y", None], size=n, p=[0.8, 0.1, 0.05, 0.05])
    order = rng.permutation(n)
    df = spark.createDataFrame([(g, int(o)) for g, o in zip(groups.tolist(), order.tolist())],
                               "g string, o long")
    out = keys.number_rows(df, ["o"], ["g"], name="k").toPandas()
    out["g"] = out["g"].fillna("<null>")
    out = out.sort_values(["g", "o"])
    expect = out.groupby("g").cumcount() + 1
    assert (out["k"].to_numpy() == expect.to_numpy()).all()
    assert len(out) == n


def test_exceedance_ties_and_nulls(spark):
    rows = [("S", 2000, 2.0, 1.0), ("S", 2000, 1.0, 1.0), ("S", 2000, 0.0, 1.0), ("S", 2000, 3.0, 1.0),
            ("T", 2000, 2.0, 1.0), ("T", 2000, 1.0, None)]
    df = spark.createDataFrame(rows, "state string, year int, full_pts double, forecast_pts double")
    got = {r.state: r.p_bigger for r in draws.exceedance_by_cycle(df).collect()}
    assert got == {"S": 0.5, "T": None}
    skip = {r.state: r.p_bigger for r in draws.exceedance_by_cycle(df, skip_nulls=True).collect()}
    assert skip == {"S": 0.5, "T": 1.0}


def test_cycle_pair_correlation_example(spark):
    vals = {2008: [1, 2, 3, 4], 2012: [2, 1, 4, None], 2016: [4, 3, None, 1], 2020: [5, 5, 5, 5]}
    rows = [("P", f"S{i}", y, float(v)) for y, vs in vals.items() for i, v in enumerate(vs) if v is not None]
    df = spark.createDataFrame(rows, "pollster string, state string, year int, mean double")
    got = {(r.year_a, r.year_b): r.correlation
           for r in stats.cycle_pair_correlation(df, "pollster", "state", "year", "mean").collect()}
    assert got[(2008, 2012)] == pytest.approx(0.654654, abs=1e-6)
    assert got[(2008, 2016)] == pytest.approx(-1.0)
    assert got[(2012, 2016)] == pytest.approx(1.0)
    assert got[(2008, 2020)] is None and got[(2012, 2020)] is None


def test_ols_summary_example(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (0.0, 1.0), (1.0, 3.0), (None, 9.0)],
                               "x double, y double")
    r = stats.ols_summary(df, "y", "x").first()
    assert r.n == 4
    assert r.slope == pytest.approx(1.5) and r.intercept == pytest.approx(1.0)
    assert r.slope_se == pytest.approx(0.353553, abs=1e-6)
    assert r.r2 == pytest.approx(0.9) and r.residual_se == pytest.approx(0.5)
    assert r.slope_p == pytest.approx(t_two_sided_p(1.5 / 0.35355339, 2), rel=1e-6)
    assert r.f_stat == pytest.approx(18.0)


def test_student_t_known_values():
    assert t_quantile(0.975, 10) == pytest.approx(2.228139, abs=1e-6)
    assert t_quantile(0.975, 1) == pytest.approx(12.706205, abs=1e-5)
    assert t_two_sided_p(2.228139, 10) == pytest.approx(0.05, abs=1e-6)
    assert t_two_sided_p(0.0, 5) == pytest.approx(1.0)


def test_previous_cycle_needs_exact_gap(spark):
    df = spark.createDataFrame([("P", 2000, 1.0), ("P", 2004, 2.0), ("P", 2012, 3.0), ("P", 2016, 4.0)],
                               "pollster string, year int, bias double")
    got = {r.year: r.prev for r in stats.previous_cycle(df, ["pollster"], "year", "bias").collect()}
    assert got == {2000: None, 2004: 1.0, 2012: None, 2016: 3.0}


def test_multi_state_pollsters_example(spark):
    rows = [(1, "X", 2000, "S1", 0.5, 10, 5), (2, "X", 2000, "S1", 0.5, 10, 5), (3, "X", 2000, "S1", 0.5, 10, 5),
            (4, "Y", 2000, "S1", 0.5, 10, 5), (5, "Y", 2000, "S2", 0.5, 10, 5)]
    df = spark.createDataFrame(rows, "poll_id long, pollster string, year int, state string, outcome double, "
                                     "n long, y long")
    got = sorted((r.poll_id, r.p, r.pt) for r in counts.multi_state_pollsters(df).collect())
    assert got == [(4, 1, 1), (5, 1, 2)]


def test_house_effect_example(spark):
    c = spark.createDataFrame([("P", 2000, "S", 0.2, 0.01)], "pollster string, year int, state string, z double, v double")
    se = spark.createDataFrame([("S", 2000, 0.1, 0.004)], "state string, year int, mean double, variance double")
    r = effects.house_effects(c, se, sigma_zeta=0.1).first()
    assert r.mean == pytest.approx(0.05) and r.variance == pytest.approx(0.006)


def test_cells_drop_conflicting_outcomes(spark):
    rows = [(1, "P", "S", 2000, 0.5, 100, 50), (2, "P", "S", 2000, 0.6, 100, 50),
            (3, "P", "T", 2000, 0.5, 100, 40), (4, "P", "T", 2000, 0.5, 200, 90)]
    df = spark.createDataFrame(rows, "poll_id long, pollster string, state string, year int, outcome double, "
                                     "n long, y long")
    out = cells.cell_errors(df).collect()
    assert [(r.state, r.y, r.n, r.n_polls) for r in out] == [("T", 130, 300, 2)]
    r = out[0]
    assert r.z == pytest.approx(math.log(130.5 / 170.5))
    assert r.v == pytest.approx(1 / 130.5 + 1 / 170.5)


def test_backtest_folds_exclude_later_cycles(spark):
    df = spark.createDataFrame([("P", y, "S", 1, 2, 0.0, 1.0) for y in (2000, 2008, 2016, 2020)],
                               "pollster string, year int, state string, y long, n long, z double, v double")
    got = sorted((r.cutoff, r.year) for r in cells.backtest_training_cells(df, [2008, 2012, 2016, 2020]).collect())
    assert got == [(2008, 2000), (2012, 2000), (2012, 2008), (2016, 2000), (2016, 2008),
                   (2020, 2000), (2020, 2008), (2020, 2016)]


def test_every_cycle_pair_has_a_row(spark):
    df = spark.createDataFrame([("P", "A", 2000, 1.0), ("P", "B", 2004, 2.0), ("P", "A", 2008, 3.0)],
                               "pollster string, state string, year int, mean double")
    got = stats.cycle_pair_correlation(df, "pollster", "state", "year", "mean").collect()
    assert sorted((r.year_a, r.year_b, r.n_pairs, r.correlation) for r in got) == [
        (2000, 2004, 0, None), (2000, 2008, 1, None), (2004, 2008, 0, None)]


def test_regression_on_a_constant_is_undefined(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "y double, x double")
    row = stats.ols_summary(df, "y", "x").first()
    assert row.n == 3 and all(row[c] is None for c in ("slope", "r2", "adj_r2", "residual_se", "f_stat"))


def test_draw_families_take_exact_names(spark):
    df = spark.createDataFrame([(1, 0.1, 0.2, 0.3)], "draw long, pred_7 double, pred_7_2 double, pred_x double")
    assert [r.variable for r in draws.family_draws(df, ["draw"], "pred_", 1).collect()] == ["pred_7"]


def test_convergence_of_two_chains(spark):
    rows = [(c, i, 10 * c + i, v, None) for c, values in ((1, (1.0, 3.0, 2.0, 4.0)), (2, (1.0, 3.0, 5.0, 7.0)))
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "chain int, iteration int, draw long, sigma double, empty double")
    row = draws.draw_convergence(df).first()
    assert (row.variable, row.n_draws, row.n_chains) == ("sigma", 8, 2)
    assert row.rhat == pytest.approx(1.513825, abs=1e-6)


def test_flat_draws_split_into_unit_and_cycle(spark):
    units = spark.createDataFrame([("B",), ("A",)], "state string")
    flat = spark.createDataFrame([(1, 3, 0.1, 0.2, None, 9.0), (2, 1, 0.4, 0.5, 0.6, 9.0)],
                                 "chain int, iteration int, mu_1 double, mu_2 double, mu_3 double, mu_scale double")
    got = sorted(tuple(r) for r in draws.flat_draws_long(flat, units).collect())
    assert got == [(1, 3, 3, "A", 2000, 0.1), (1, 3, 3, "B", 2000, 0.2),
                   (2, 1, 4, "A", 2000, 0.4), (2, 1, 4, "A", 2004, 0.6), (2, 1, 4, "B", 2000, 0.5)]


def test_pollster_draws_pool_equal_labels(spark):
    index = spark.createDataFrame([(1, "P", 2020), (2, "P", 2020), (3, "Q", 2016)], "p long, pollster string, year int")
    sampled = spark.createDataFrame(
        [(1, 0.0, 8.0), (1, None, 1.0), (2, 2.0, 4.0), (2, None, 2.0), (3, None, None), (9, 1.0, 1.0)],
        "p long, mu_zeta double, sigma_zeta double")
    got = {r.pollster: r for r in draws.pollster_draw_quantiles(sampled, index).collect()}
    assert set(got) == {"P", "Q"} and got["P"].n_draws == 4 and got["Q"].n_draws == 1
    assert got["P"].bias_q50 == pytest.approx(19.039854, abs=1e-6)
    assert [got["P"][f"spread_{q}"] for q in ("q10", "q25", "q50", "q75", "q90")] == pytest.approx([1.3, 1.75, 3, 5, 6.8])
    assert got["Q"].bias_q50 is None and got["Q"].spread_q90 is None


def test_pollster_cycle_quantiles_invert_the_mixture(spark):
    rows = [("P", 2020, s, z, 0.002) for s, z in zip("ABC", (0.3, -0.2, 0.05))] + [("Q", 2020, "A", 0.1, 0.002)]
    df = spark.createDataFrame(rows, "pollster string, year int, state string, z double, v double")
    post = effects.sigma_posterior(df).toPandas().sort_values("g")
    got = effects.pollster_cycle_quantiles(df).collect()
    assert [(r.pollster, r.n_states) for r in got] == [("P", 3)]
    for q, p in (("q10", 0.1), ("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)):
        x = math.log(1 / (1 / (got[0][f"bias_{q}"] / 100 + 0.5) - 1))
        below = [0.5 * (1 + math.erf((x - b / a) * math.sqrt(a / 2))) for a, b in zip(post.A, post.B)]
        assert float(np.dot(post.w, below)) == pytest.approx(p, abs=1e-6)
        assert got[0][f"spread_{q}"] == post.s[post.w.cumsum() >= p].min()
