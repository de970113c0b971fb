"""Reports by race against plain versions, on small made-up polls."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pollwise.functions.distributions import gamma_p
from pollwise.operators import counts, races, stats
from pollwise.sources import schemas


@pytest.fixture(scope="module")
def polls():
    """Versions of made-up polls: late, corrected, repeated and invalid ones."""
    rng, rows = random.Random(4), []
    for poll in range(120):
        election, state = dt.date(2020, 11, 3), rng.choice(["AA", "BB", "aa", "CC"])
        end = election - dt.timedelta(days=rng.randrange(30))
        at = dt.datetime.combine(end, dt.time(23, 30)) + dt.timedelta(hours=rng.randrange(60))
        for _ in range(rng.choice([1, 1, 2, 3])):
            dem = rng.choice([48.0, 51.5, 44.1, None, 0.0, 99.0])
            row = (poll, rng.choice(["P", " P ", "Q", "R", "", None]), state, 2020, election, None, end, dem, 40.0,
                   rng.choice([500, 801, 0, 3, None]), 52.25, at)
            rows += [row] * rng.choice([1, 1, 2])
            at += dt.timedelta(hours=rng.randrange(1, 90))
    return rows


def _valid(r):
    return (isinstance(r.pollster, str) and r.pollster.strip() and r.state in ("AA", "BB", "CC") and r.dem_pct == r.dem_pct
            and r.respondents == r.respondents and r.respondents > 0 and r.dem_pct + r.rep_pct <= 100)


def _counts(r):
    return math.floor(r.dem_pct / 100 * r.respondents), math.floor((r.rep_pct + r.dem_pct) / 100 * r.respondents)


def test_daily_averages_follow_arrivals(spark, polls):
    rows, want = polls, {}
    polls = pd.DataFrame(rows, columns=schemas.POLL_COLUMNS)
    for day in (dt.date(2020, 9, 20) + dt.timedelta(days=k) for k in range(60)):
        known = polls[polls["loaded_at"] < pd.Timestamp(day) + pd.Timedelta(days=1)].sort_values("loaded_at").drop_duplicates("poll_id", keep="last")
        for r in known.itertuples():
            if _valid(r) and day - dt.timedelta(days=21) <= r.end_date <= day <= r.election_date:
                want.setdefault((r.state, day), []).append((r.pollster.strip(), *_counts(r)))
    units = spark.createDataFrame([("AA",), ("BB",), ("CC",)], "state string")
    table = spark.createDataFrame(rows, schemas.POLLS)
    found = {(r.state, r.day): (r.n_polls, r.n_pollsters, r.dem_pct_2p) for r in races.daily_averages(table, units).collect()}
    assert set(found) == set(want) and len(want) > 50
    for key, seen in want.items():
        total = sum(n for *_, n in seen)
        share = 100 * sum(y for _, y, _ in seen) / total if total else None
        assert found[key] == (len(seen), len({p for p, *_ in seen}), pytest.approx(share))


def test_herding_and_ratings_match_plain_sums(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice("PQRS"), rng.choice(["AA", "BB", "CC"]), rng.choice([2016, 2020]), rng.uniform(40, 50), rng.uniform(40, 50), 900)
            for i in range(60)] + [(99, "P", "DD", 2020, 45.0, 45.0, 500), (100, "P", "EE", 2020, 0.0, 50.0, 9), (101, "Q", "EE", 2020, 0.0, 50.0, 9)]
    clean = spark.createDataFrame(rows, "poll_id long, pollster string, state string, year int, dem_pct double, rep_pct double, respondents long"
                                  ).withColumn("final_dem_pct", F.lit(51.0))
    table = counts.poll_counts(clean, "dem_pct", "rep_pct").toPandas()
    checked = {(r.state, r.year): r for r in races.herding_check(counts.poll_counts(clean)).collect()}
    assert ("DD", 2020) not in checked and checked["EE", 2020].chi2 is None and checked["EE", 2020].p_closer is None
    for key, race in table[table["state"] < "DD"].groupby(["state", "year"]):
        share = race["y"].sum() / race["n"].sum()
        chi2 = ((race["y"] - race["n"] * share) ** 2 / (race["n"] * share * (1 - share))).sum()
        assert (checked[key].chi2, checked[key].ratio) == pytest.approx((chi2, chi2 / (len(race) - 1)))
        assert checked[key].p_closer == pytest.approx(gamma_p((len(race) - 1) / 2, chi2 / 2))

    table["excess"] = (100 * table["dem_pct"] / (table["dem_pct"] + table["rep_pct"]) - 51).abs() - 100 * np.sqrt(2 * 0.51 * 0.49 / (np.pi * table["n"]))
    margins = {}
    for _, race in table.groupby(["state", "year"]):
        for pollster, own in race.groupby("pollster"):
            others = race[race["pollster"] != pollster]
            if len(others):
                margins.setdefault(pollster, []).append(own["excess"].mean() - others["excess"].mean())
    for r in races.pollster_ratings(clean).collect():
        known = margins.pop(r.pollster)
        assert (r.n_races, r.rating, r.rating_se) == pytest.approx((len(known), np.mean(known), np.std(known, ddof=1) / len(known) ** 0.5))
    assert not margins


def test_chi_square_probabilities():
    # Two degrees of freedom: 1 - exp(-x/2); one: erf(sqrt(x/2)).
    for x in (0.01, 0.7, 2.0, 9.0, 60.0):
        assert gamma_p(1.0, x / 2) == pytest.approx(1 - math.exp(-x / 2), abs=1e-12)
        assert gamma_p(0.5, x / 2) == pytest.approx(math.erf(math.sqrt(x / 2)), abs=1e-12)
    assert gamma_p(5000.0, 5000.0) == pytest.approx(0.5, abs=0.003)


def test_wins_of_joint_races(spark):
    # Three races of equal variance; two always go together.
    outlook = spark.createDataFrame([(2020, s, m, 1e-6) for s, m in [("A", 0.0), ("B", 0.0), ("C", 0.1)]],
                                    "cutoff int, state string, mean double, sampling double")
    cov = {("A", "A"): 0.01, ("B", "B"): 0.01, ("C", "C"): 0.01, ("A", "B"): 0.01 - 1e-9, ("A", "C"): 0.0, ("B", "C"): 0.0, ("A", "D"): 0.5, ("D", "D"): 0.5}
    joint = spark.createDataFrame([(2020, a, b, c) for (a, b), c in cov.items()] + [(2016, "A", "A", 0.1)],
                                  "cutoff int, state_a string, state_b string, covariance double")
    found = {r.wins: r for r in races.wins_distribution(outlook, joint).collect()}
    p = 0.5 * (1 + math.erf(1 / math.sqrt(2)))
    for wins, want in {0: 0.5 * (1 - p), 1: 0.5 * p, 2: 0.5 * (1 - p), 3: 0.5 * p}.items():
        assert found[wins].probability == pytest.approx(want, abs=0.02)
    assert found[0].at_least == pytest.approx(1.0) and found[0].n_states == 3


def test_band_matches_a_direct_fit(spark):
    rng = np.random.default_rng(9)
    x = np.repeat([2000, 2004, 2008, 2012, 2016, 2020], [4, 7, 3, 9, 5, 6])
    y = 0.1 + 0.002 * (x - 2010) + rng.normal(0, 0.02, len(x))
    h, q = np.zeros((len(x), len(x))), math.floor(0.75 * len(x))
    for i, at in enumerate(x):
        d = np.abs(x - at)
        reach = np.sort(d)[q - 1]
        w = np.where(d < reach, (1 - (d / reach) ** 3) ** 3, 0)
        m = np.column_stack([np.ones(len(x)), x - at, (x - at) ** 2.0])
        h[i] = np.linalg.solve(m.T @ (m * w[:, None]), (m * w[:, None]).T)[0]
    left = np.eye(len(x)) - h
    r = left @ left.T
    d1, d2 = np.trace(r), np.trace(r @ r)
    s = math.sqrt(((left @ y) ** 2).sum() / d1)
    table = spark.createDataFrame(pd.DataFrame({"year": x, "s": y}))
    found = {b.year: b for b in stats.local_quadratic_band(table, "year", "s").collect()}
    same = {b.year: b.fit for b in stats.local_quadratic(table, "year", "s").collect()}
    for i, at in enumerate(x):
        assert (found[at].fit, found[at].se, found[at].df) == pytest.approx((h[i] @ y, s * math.sqrt((h[i] ** 2).sum()), d1 ** 2 / d2))
        assert found[at].fit == pytest.approx(same[at])
        assert found[at].upper - found[at].fit == pytest.approx(stats.t_quantile(0.975, d1 ** 2 / d2) * found[at].se)
    few = stats.local_quadratic_band(table.where("year < 2008"), "year", "s").collect()
    assert len(few) == 2 and all(b.fit is None and b.se is None for b in few)
    assert stats.local_quadratic_band(table.limit(0), "year", "s").count() == 0
