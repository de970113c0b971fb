"""Parameters of the hierarchical error model: best values and uncertainty.

The model's parameters are each level's persistence ``rho`` and scale ``sigma``
and the spread ``sigma_zeta`` of house effects.  All that the polls say about them
is summed on Spark to a few curves per unit and cycle, functions of the spread on a
fixed grid.  Given those curves a fold's likelihood takes one pass up the tree of
units, divisions and regions, whose cost grows with the number of units, and the
expected moments of every component one pass down.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.functions.distributions import normal_cdf_array

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEVELS = ["nation", "region", "division", "state"]

# Priors and bounds: rho ~ N(0.5, 1) on [-1, 1]; sigma ~ half-N(0, 0.1) from 0.01
# on; sigma_zeta ~ half-N(0, 0.2).
RHO_PRIOR_MEAN, RHO_PRIOR_SD, RHO_BOUND = 0.5, 1.0, 0.999
SIGMA_PRIOR_SD, SIGMA_FLOOR = 0.1, 0.01
SIGMA_ZETA_PRIOR_SD = 0.2

#: Log spreads at which the curves are known; between them they are interpolated.
SPREADS = np.linspace(np.log(1e-3), np.log(2.0), 160)
CURVES = ["weight", "shift", "constant"]
#: Matrix elements that one block of parameter values may take.
BLOCK = 1 << 22


def spread_curves(cells: DataFrame, first_year: int, step: int) -> DataFrame:
    """``state``, ``t`` and three arrays over the grid of spreads ``s``.

    With ``u = 1 / (v + s^2)`` of each cell, ``weight`` sums ``u``, ``shift`` sums ``u z``
    and ``constant`` is minus half the sum of ``u z^2 - ln(u)``: the cells' log
    likelihood at an error ``x`` is ``constant + shift x - weight x^2 / 2``.
    """
    grid = F.array(*[F.lit(float(np.exp(2 * s))) for s in SPREADS])
    u, z = F.lit(1.0) / (F.col("v") + F.col("s2")), F.col("z")
    sums = (cells.select("state", ((F.col("year") - first_year) / step).cast("int").alias("t"), "z", "v", F.posexplode(grid).alias("k", "s2"))
            .groupBy("state", "t", "k").agg(F.sum(u).alias("weight"), F.sum(u * z).alias("shift"),
                                            (F.sum(u * z * z - F.log(u)) * -0.5).alias("constant")))
    packed = F.sort_array(F.collect_list(F.struct("k", *CURVES)))
    return sums.groupBy("state", "t").agg(packed.alias("p")).select(
        "state", "t", *[F.col(f"p.{c}").alias(c) for c in CURVES])


def ar1_covariances(n: int, rho: np.ndarray, sigma: np.ndarray) -> np.ndarray:
    """Covariances of AR(1) paths of ``n`` steps, one for each ``rho`` and ``sigma``."""
    behind = np.arange(n)[:, None] - np.arange(n)
    lower = np.where(behind >= 0, rho[:, None, None] ** np.maximum(behind, 0), 0.0)
    return sigma[:, None, None] ** 2 * lower @ lower.transpose(0, 2, 1)


class UnitTree:
    """One fold's units, in the order of region and division, and their curves."""

    def __init__(self, rows: pd.DataFrame, n_cycles: int):
        units = (rows[["region", "division", "state"]].drop_duplicates("state")
                 .sort_values(["region", "division", "state"], ignore_index=True))
        self.states = units["state"].to_numpy()
        new = (units["division"] != units["division"].shift()).to_numpy()
        self.divisions, self.division = np.flatnonzero(new), np.cumsum(new) - 1
        region = units["region"][self.divisions].to_numpy()
        new = np.append(True, region[1:] != region[:-1])
        self.regions, self.region = np.flatnonzero(new), np.cumsum(new) - 1
        self.counts = np.array([1, len(self.regions), len(self.divisions), len(units)])
        self.n = n_cycles
        self.curves = np.zeros((3, len(units), n_cycles, len(SPREADS)))
        place = {state: i for i, state in enumerate(self.states)}
        for row in rows.dropna(subset=["t"]).itertuples():
            for curve, name in zip(self.curves, CURVES):
                curve[place[row.state], int(row.t)] = getattr(row, name)

    def information(self, spread: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each curve's values at ``spread`` (cubic interpolation), ``constant`` summed."""
        at = (np.log(spread) - SPREADS[0]) / (SPREADS[1] - SPREADS[0])
        first = np.clip(np.floor(at).astype(int) - 1, 0, len(SPREADS) - 4)
        x, parts = (at - first)[:, None, None], 0
        for i in range(4):
            factor = np.prod([(x - j) / (i - j) for j in range(4) if j != i], axis=0)
            parts = parts + factor * np.moveaxis(self.curves[..., first + i], -1, 1)
        return parts[0], parts[1], parts[2].sum(axis=(1, 2))

    def up(self, rho: np.ndarray, sigma: np.ndarray, weight: np.ndarray, shift: np.ndarray) -> tuple[np.ndarray, list]:
        """Log likelihood for each row of parameters, and what each level was told."""
        eye, told, total = np.eye(self.n), [None] * 4, np.zeros(len(rho))
        j, h = weight[..., None] * eye, shift[..., None]
        for level, starts in ((3, self.divisions), (2, self.regions), (1, np.array([0])), (0, None)):
            prior = ar1_covariances(self.n, rho[:, level], sigma[:, level])[:, None]
            system = eye + j @ prior
            gain = np.linalg.inv(system)
            own = prior @ gain
            total += (0.5 * (h * (own @ h)).sum(axis=(2, 3)) - 0.5 * np.linalg.slogdet(system)[1]).sum(axis=1)
            told[level] = gain, own, h
            if level:
                j, h = np.add.reduceat(gain @ j, starts, axis=1), np.add.reduceat(gain @ h, starts, axis=1)
        return total, told

    def down(self, told: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Means and covariances of the units' errors, and each level's expected
        second moments, summed over its components."""
        rows = len(told[0][0])
        mean, cov, moments = np.zeros((rows, 1, self.n, 1)), np.zeros((rows, 1, self.n, self.n)), []
        for (gain, own, h), parent in zip(told, ([0], [0] * len(self.regions), self.region, self.division)):
            before, spread = mean[:, parent], cov[:, parent]
            gain = gain.transpose(0, 1, 3, 2)
            mean, cov = gain @ before + own @ h, own + gain @ spread @ gain.transpose(0, 1, 3, 2)
            part, change = mean - before, gain - np.eye(self.n)
            moments.append((own + change @ spread @ change.transpose(0, 1, 3, 2) + part @ part.transpose(0, 1, 3, 2)).sum(axis=1))
        return mean[..., 0], cov, np.stack(moments, axis=1)

    def log_posterior(self, rho: np.ndarray, sigma: np.ndarray, spread: np.ndarray) -> np.ndarray:
        """Log density of the parameters given the polls, up to a constant."""
        size, found = max(1, BLOCK // (len(self.states) * self.n ** 2)), []
        for at in range(0, len(rho), size):
            part = slice(at, at + size)
            weight, shift, constant = self.information(spread[part])
            found.append(self.up(rho[part], sigma[part], weight, shift)[0] + constant)
        return (np.concatenate(found) - 0.5 * (((rho - RHO_PRIOR_MEAN) / RHO_PRIOR_SD) ** 2).sum(axis=1)
                - 0.5 * ((sigma / SIGMA_PRIOR_SD) ** 2).sum(axis=1) - 0.5 * (spread / SIGMA_ZETA_PRIOR_SD) ** 2)


def level_update(sigma: np.ndarray, moments: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most probable (rho, sigma) of each level, given expected moments."""
    n = moments.shape[1]
    diagonal = np.diagonal(moments, axis1=1, axis2=2)
    s00, s11 = diagonal[:, :-1].sum(axis=1), diagonal[:, 1:].sum(axis=1)
    s01 = np.diagonal(moments, offset=1, axis1=1, axis2=2).sum(axis=1)
    rho = (s01 / sigma ** 2 + RHO_PRIOR_MEAN / RHO_PRIOR_SD ** 2) / (s00 / sigma ** 2 + 1.0 / RHO_PRIOR_SD ** 2)
    rho = np.clip(rho, -RHO_BOUND, RHO_BOUND)
    q, a, terms = diagonal[:, 0] + s11 - 2 * rho * s01 + rho * rho * s00, 1.0 / SIGMA_PRIOR_SD ** 2, counts * n
    return rho, np.maximum(SIGMA_FLOOR, np.sqrt((np.sqrt(terms ** 2 + 4 * a * q) - terms) / (2 * a)))


def best_parameters(tree: UnitTree, rho: np.ndarray, sigma: np.ndarray, spread: float, tol: float = 1e-6,
                    most_rounds: int = 200, most_steps: int = 3000) -> tuple[np.ndarray, np.ndarray, float, int, bool]:
    """The most probable parameters, from the given ones on.

    Expectation-maximisation steps for the levels, extrapolated (Varadhan and
    Roland, 2008), take turns with a search for the spread of house effects,
    until neither changes anything by ``tol``.  Returns also the number of
    rounds and whether they settled.
    """
    theta, k, settled, rounds = np.concatenate([rho, np.log(sigma)]), len(LEVELS), False, 0
    values = lambda x: (np.clip(x[:k], -RHO_BOUND, RHO_BOUND), np.maximum(np.exp(x[k:]), SIGMA_FLOOR))
    while not settled and rounds < most_rounds:
        weight, shift, _ = tree.information(np.array([spread]))

        def step(x: np.ndarray) -> np.ndarray:
            rho, sigma = values(x)
            moments = tree.down(tree.up(rho[None], sigma[None], weight, shift)[1])[2][0]
            rho, sigma = level_update(sigma, moments, tree.counts)
            return np.concatenate([rho, np.log(sigma)])

        still, steps = False, 0
        while not still and steps < most_steps:
            one = step(theta)
            two = step(one)
            first, bend = one - theta, two - 2 * one + theta
            still = np.abs(two - one).max() < tol
            length = max(1.0, np.linalg.norm(first) / max(np.linalg.norm(bend), 1e-300))
            ahead = theta + 2 * length * first + length ** 2 * bend
            sane = not still and np.abs(ahead - two).max() < 2
            theta, steps = step(ahead) if sane else two, steps + 3
        rho, sigma = values(theta)
        before, reach = spread, 1.0
        while reach > tol / 4:
            tried = np.exp(np.clip(np.log(spread) + np.linspace(-reach, reach, 9), SPREADS[1], SPREADS[-2]))
            at = int(tree.log_posterior(np.tile(rho, (9, 1)), np.tile(sigma, (9, 1)), tried).argmax())
            spread, reach = float(tried[at]), reach if at in (0, 8) and tried[0] < tried[8] and reach < 1 else reach / 4
            if tried[at] <= np.exp(SPREADS[1]) or tried[at] >= np.exp(SPREADS[-2]):
                reach /= 4
        settled, rounds = still and abs(np.log(spread / before)) < 10 * tol, rounds + 1
    return rho, sigma, spread, rounds, settled


def posterior_sample(tree: UnitTree, rho: np.ndarray, sigma: np.ndarray, spread: float, size: int = 16000,
                     seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Parameters and weights that stand for their joint posterior distribution.

    Population Monte Carlo: values are drawn around the best ones, weighted by
    the posterior, and the next ones drawn where the weight was, until the
    weights are even enough.
    """
    rng, k = np.random.default_rng(seed), len(LEVELS)

    def weigh(x: np.ndarray) -> tuple[np.ndarray, tuple]:
        rho, spread = np.tanh(x[:, :k]), np.exp(x[:, -1])
        sigma = SIGMA_FLOOR + np.exp(np.minimum(x[:, k:-1], 1.0))
        inside = (x[:, -1] > SPREADS[0]) & (x[:, -1] < SPREADS[-1]) & (x[:, k:-1] < 1.0).all(axis=1) & (np.abs(rho) < 1).all(axis=1)
        density = np.full(len(x), -np.inf)
        density[inside] = (tree.log_posterior(rho[inside], sigma[inside], spread[inside])
                           + np.log1p(-rho[inside] ** 2).sum(axis=1) + x[inside, k:].sum(axis=1))
        return density, (rho, sigma, spread)

    center = np.concatenate([np.arctanh(np.clip(rho, -0.9, 0.9)), np.log(np.maximum(sigma - SIGMA_FLOOR, 0.003)), [np.log(spread)]])
    cov, freedom, ready = np.diag([0.5] * k + [0.7] * k + [0.02]), 5.0, False
    for turn in range(30):
        last = ready or turn == 29
        n = size if last else 1000
        root = np.linalg.cholesky(cov)
        normal = rng.standard_normal((n, 2 * k + 1)) / np.sqrt(rng.chisquare(freedom, (n, 1)) / freedom)
        density, values = weigh(center + normal @ root.T)
        log_weight = density + 0.5 * (freedom + 2 * k + 1) * np.log1p((normal ** 2).sum(axis=1) / freedom)
        log_weight -= log_weight.max()
        if last:
            break
        power = 1.0
        while (w := np.exp(power * log_weight)).sum() ** 2 < n / 8 * (w ** 2).sum() and power > 1e-4:
            power *= 0.7
        x, w = center + normal @ root.T, w / w.sum()
        center = w @ x
        cov = 1.1 * (x - center).T @ ((x - center) * w[:, None]) + 1e-6 * np.eye(2 * k + 1)
        ready = power == 1.0 and turn > 2
    weight = np.exp(log_weight)
    return *values, weight / weight.sum()


def forecast_quantiles(tree: UnitTree, probabilities: list[float], sample: tuple, seed: int = 0, most: int = 4000) -> np.ndarray:
    """Quantiles of each unit's error one cycle after the tree's last polled one,
    averaged over the parameters of ``sample``.  The tree's last cycle is empty."""
    rho, sigma, spread, weight = sample
    # Equally weighted rows stand for all of them from here on.
    at = np.searchsorted(np.cumsum(weight), (np.arange(most) + np.random.default_rng(seed).random()) / most)
    rows, means, deviations = np.minimum(at, len(weight) - 1), [], []
    size = max(1, BLOCK // (len(tree.states) * tree.n ** 2))
    for first in range(0, most, size):
        part = rows[first:first + size]
        told = tree.up(rho[part], sigma[part], *tree.information(spread[part])[:2])[1]
        mean, cov, _ = tree.down(told)
        means.append(mean[..., -1])
        deviations.append(np.sqrt(cov[..., -1, -1]))
    mean, deviation = np.concatenate(means), np.concatenate(deviations)
    low = np.repeat((mean - 9 * deviation).min(axis=0)[:, None], len(probabilities), axis=1)
    high = np.repeat((mean + 9 * deviation).max(axis=0)[:, None], len(probabilities), axis=1)
    for _ in range(40):
        middle = (low + high) / 2
        below = np.stack([normal_cdf_array((middle[:, i] - mean) / deviation).mean(axis=0) for i in range(len(probabilities))], axis=1)
        low, high = np.where(below < probabilities, middle, low), np.where(below < probabilities, high, middle)
    return (low + high) / 2


def per_fold(curves: DataFrame, state_map: DataFrame, folds: list[int], first_year: int, step: int,
             work: Callable[[int, pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``work`` to the units of each fold, with the curves of cycles before it.

    A task gets one row per unit and cycle, whatever the number of polls.
    """
    units = state_map.select("state", "division", "region", F.explode(F.array(*[F.lit(int(f)) for f in folds])).alias("fold"))
    known = units.join(curves, "state").where(F.col("t") * step + first_year < F.col("fold"))
    rows = known.unionByName(units, allowMissingColumns=True)
    return rows.groupBy("fold").applyInPandas(lambda key, rows: work(int(key[0]), rows), schema)


def fit_parameters(curves: DataFrame, state_map: DataFrame, folds: list[int], first_year: int, step: int,
                   start: dict[str, float], tol: float = 1e-6) -> DataFrame:
    """``fold``, ``rho`` and ``sigma`` (arrays by level), ``sigma_zeta``, ``rounds``, ``settled``."""
    def fit(fold: int, rows: pd.DataFrame) -> pd.DataFrame:
        tree = UnitTree(rows, (fold - first_year) // step)
        found = best_parameters(tree, np.full(4, start["rho"]), np.full(4, start["sigma"]), start["sigma_zeta"], tol)
        return pd.DataFrame([(fold, *found)], columns=["fold", "rho", "sigma", "sigma_zeta", "rounds", "settled"])

    return per_fold(curves, state_map, folds, first_year, step, fit,
                    "fold int, rho array<double>, sigma array<double>, sigma_zeta double, rounds int, settled boolean")


def forecast_intervals(curves: DataFrame, state_map: DataFrame, folds: list[int], quantiles: dict[str, float],
                       first_year: int, step: int, start: dict[str, float]) -> DataFrame:
    """Per fold and unit, quantiles of the forecast error in log-odds.

    ``quantiles`` maps column names to probabilities.  The parameters are not held
    at their best values: the forecast is averaged over their posterior.
    """
    def forecast(fold: int, rows: pd.DataFrame) -> pd.DataFrame:
        n = (fold - first_year) // step
        tree = UnitTree(rows, n)
        best = best_parameters(tree, np.full(4, start["rho"]), np.full(4, start["sigma"]), start["sigma_zeta"], 1e-3)
        sample = posterior_sample(tree, *best[:3], seed=fold)
        found = forecast_quantiles(UnitTree(rows, n + 1), list(quantiles.values()), sample, seed=fold)
        return pd.DataFrame({"fold": fold, "state": tree.states, **dict(zip(quantiles, found.T))})

    return per_fold(curves, state_map, folds, first_year, step, forecast,
                    "fold int, state string, " + ", ".join(f"{name} double" for name in quantiles))
