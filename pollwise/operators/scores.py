"""Predictive scores of fitted error models, from their sampled draws.

A draw says how likely it finds a cell's observed error; a fit's score for the
cell is the log of that density averaged over all draws, less the variance of
the log densities, which charges a fit for its free parameters.  Cells meet
draws in an ordinary join and are summed before the shuffle, so no task holds a
cell's draws.

A pollster-cycle has one cell per state at most, so that join grows with the
draws.  A unit-cycle has a cell for each pollster, and all of them would meet all
draws.  Densities are smooth in a draw's mean and spread, so the draws are first
summed to the weights of a fixed grid of means and spreads (the transpose of
Chebyshev interpolation), which gives the same averages.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.polynomial.chebyshev import chebvander
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pollwise.operators.cells import CELL_KEYS
from pollwise.operators.draws import family_draws
from pollwise.operators.keys import unit_positions

# Ship this module's Python helpers with the UDFs by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Log densities are summed in steps this wide: e to its power is still a double,
# so that no density becomes zero however far a draw is from the cell.
STEP_WIDTH = 500

#: Means and log variances of the grid.  It replaces ``MANY_DRAWS`` draws or more,
#: for cells within ``FARTHEST`` standard deviations of the middle mean, where the
#: means reach ``WIDEST`` standard deviations to each side and the log variances
#: ``WIDEST_LOG``.  Densities are then right to eight digits.
GRID = tuple(np.cos(np.pi * (np.arange(size) + 0.5) / size) for size in (32, 24))
MANY_DRAWS, FARTHEST, WIDEST, WIDEST_LOG = 2000, 6.0, 2.5, 1.2


def state_fit_means(fit_draws: DataFrame, state_map: DataFrame, first_year: int = 2000, step: int = 4) -> DataFrame:
    """``state``, ``year``, ``mean`` and ``sigma_zeta`` per draw of the unit-cycle errors."""
    year = (F.lit(first_year) + (F.col("idx2") - 1) * step).cast("int")
    return (family_draws(fit_draws, ["sigma_zeta"], "mu_matrix_", 2).withColumnRenamed("idx1", "s")
            .join(unit_positions(state_map), "s").select("state", year.alias("year"), F.col("value").alias("mean"),
                                                         "sigma_zeta"))


def pollster_fit_means(fit_draws: DataFrame, index: DataFrame) -> DataFrame:
    """``pollster``, ``year``, ``mean`` and ``sigma_zeta`` per draw of the pollster-cycle biases."""
    return fit_draws.join(index.select("p", "pollster", "year"), "p").select(
        "pollster", "year", F.col("mu_zeta").alias("mean"), "sigma_zeta")


def cell_scores(cells: DataFrame, means: DataFrame, on: list[str], name: str) -> DataFrame:
    """Each cell's score ``name`` under the draws in ``means`` that share its ``on``.

    Draws without a mean or a spread are skipped, and so are cells with fewer
    than two draws.
    """
    variance, gap = F.col("v") + F.col("sigma_zeta") * F.col("sigma_zeta"), F.col("z") - F.col("mean")
    density = -(F.log(2 * math.pi * variance) + gap * gap / variance) / 2
    drawn = (cells.select(*CELL_KEYS, "z", "v").join(means.dropna(subset=["mean", "sigma_zeta"]), on)
             .select(*CELL_KEYS, density.alias("_l")).withColumn("_step", F.floor(F.col("_l") / STEP_WIDTH)))
    steps = drawn.groupBy(*CELL_KEYS, "_step").agg(
        F.count("*").alias("_n"), F.sum(F.exp(F.col("_l") - F.col("_step") * STEP_WIDTH)).alias("_sum"),
        F.avg("_l").alias("_mean"), F.var_pop("_l").alias("_var"))
    # A cell has a row for each step that its log densities span, mostly one.
    packed = steps.groupBy(*CELL_KEYS).agg(
        F.sum("_n").alias("_n"), F.max("_step").alias("_top"), (F.sum(F.col("_n") * F.col("_mean")) / F.sum("_n")).alias("_mean"),
        F.collect_list(F.struct("_step", "_n", "_sum", "_mean", "_var")).alias("_steps")).where("_n >= 2")

    def total(of):
        return F.aggregate("_steps", F.lit(0.0), lambda found, s: found + of(s))

    average = total(lambda s: s["_sum"] * F.exp((s["_step"] - F.col("_top")) * F.lit(float(STEP_WIDTH)))) / F.col("_n")
    squares = total(lambda s: s["_n"] * (s["_var"] + F.pow(s["_mean"] - F.col("_mean"), 2)))
    return packed.select(*CELL_KEYS, (F.log(average) + F.col("_top") * STEP_WIDTH - squares / (F.col("_n") - 1)).alias(name))


def _shares(x: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """What each of ``nodes`` counts in the polynomial through them, at every ``x``."""
    terms = chebvander(x, len(nodes) - 1) * (2 / len(nodes))
    terms[:, 0] /= 2
    return terms @ chebvander(nodes, len(nodes) - 1).T


def _summed_shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``state``, ``year``, ``i`` and ``weight``: what a task's draws give each grid point."""
    totals: dict[tuple, np.ndarray] = {}
    for draws in batches:
        means, spreads = (_shares(draws[c].to_numpy(), nodes) for c, nodes in zip(("x", "y"), GRID))
        for unit, rows in draws.groupby(["state", "year"]).indices.items():
            totals[unit] = totals.get(unit, 0.0) + means[rows].T @ spreads[rows]
    for (state, year), weights in totals.items():
        yield pd.DataFrame({"state": state, "year": year, "i": np.arange(weights.size), "weight": weights.ravel()})


@F.pandas_udf(DoubleType())
def _grid_score(z: pd.Series, v: pd.Series, n: pd.Series, mid: pd.Series, half: pd.Series, log_mid: pd.Series,
                log_half: pd.Series, weights: pd.Series) -> pd.Series:
    means, spreads = (points.ravel() for points in np.meshgrid(*GRID, indexing="ij"))
    found = []
    for z_, v_, n_, m, w, s, r, share in zip(z, v, n, mid, half, log_mid, log_half, weights):
        variance = v_ + np.exp(s + r * spreads)
        logs = -(np.log(2 * np.pi * variance) + (z_ - m - w * means) ** 2 / variance) / 2
        top, centre = logs.max(), share @ logs / n_
        found.append(top + np.log(share @ np.exp(logs - top) / n_) - share @ (logs - centre) ** 2 / (n_ - 1))
    return pd.Series(found, dtype="float64")


def unit_cell_scores(cells: DataFrame, means: DataFrame, name: str) -> DataFrame:
    """:func:`cell_scores` by ``state`` and ``year``, for any number of cells and draws.

    Cells that the grid doesn't suit meet the draws themselves.
    """
    on = ["state", "year"]
    drawn = means.dropna(subset=["mean", "sigma_zeta"]).withColumn("_q", F.col("sigma_zeta") * F.col("sigma_zeta"))
    middle = lambda low, high: (high + low) / 2
    # Equal draws still need a width to be divided by.
    half = lambda low, high: F.greatest((high - low) / 2, F.lit(1e-9))
    ends, logs = (F.min("mean"), F.max("mean")), (F.log(F.min("_q")), F.log(F.max("_q")))
    units = drawn.groupBy(*on).agg(
        F.count("*").alias("_n"), F.min("_q").alias("_least"), middle(*ends).alias("_mid"), half(*ends).alias("_half"),
        middle(*logs).alias("_log_mid"), half(*logs).alias("_log_half")).where(F.col("_n") >= MANY_DRAWS)
    placed = drawn.join(F.broadcast(units), on).select(
        *on, ((F.col("mean") - F.col("_mid")) / F.col("_half")).alias("x"),
        ((F.log("_q") - F.col("_log_mid")) / F.col("_log_half")).alias("y"))
    weights = (placed.mapInPandas(_summed_shares, "state string, year int, i int, weight double")
               .groupBy(*on, "i").agg(F.sum("weight").alias("weight"))
               .groupBy(*on).agg(F.array_sort(F.collect_list(F.struct("i", "weight")))["weight"].alias("_weights")))

    width = F.sqrt(F.col("v") + F.col("_least"))
    suits = ((F.abs(F.col("z") - F.col("_mid")) <= FARTHEST * width) & (F.col("_half") <= WIDEST * width)
             & (F.col("_log_half") <= WIDEST_LOG))
    known = cells.join(F.broadcast(units), on, "left").withColumn("_suits", F.coalesce(suits, F.lit(False)))
    by_grid = known.where("_suits").join(F.broadcast(weights), on).select(*CELL_KEYS, _grid_score(
        "z", "v", "_n", "_mid", "_half", "_log_mid", "_log_half", "_weights").alias(name))
    return by_grid.unionByName(cell_scores(known.where("not _suits"), means, on, name))


def compare_scores(scores: DataFrame) -> DataFrame:
    """Both fits' summed scores per cycle and their difference with its standard error.

    The error is null where a cycle has one cell.
    """
    diff = F.col("state_score") - F.col("pollster_score")
    return scores.groupBy("year").agg(
        F.count("*").alias("n_cells"), F.sum("state_score").alias("state_score"),
        F.sum("pollster_score").alias("pollster_score"), F.sum(diff).alias("diff"),
        F.sqrt(F.count("*") * F.var_samp(diff)).alias("diff_se"))


FIT_COMPARISON_SQL = """
WITH c AS ({cells}),
s AS (SELECT state, row_number() OVER (ORDER BY state) AS s FROM state_map),
u AS (
  UNPIVOT (SELECT sigma_zeta, COLUMNS('^mu_matrix_[0-9]+_[0-9]+$') FROM state_fit_draws)
  ON COLUMNS('^mu_matrix_[0-9]+_[0-9]+$') INTO NAME variable VALUE mean
),
drawn AS (
  SELECT 'state' AS fit, c.pollster, c.year, c.state, c.z - u.mean AS d, c.v + u.sigma_zeta ^ 2 AS var
  FROM u JOIN s ON CAST(split_part(variable, '_', 3) AS INTEGER) = s.s
  JOIN c ON c.state = s.state AND c.year = 2000 + 4 * (CAST(split_part(variable, '_', 4) AS INTEGER) - 1)
  UNION ALL
  SELECT 'pollster', c.pollster, c.year, c.state, c.z - f.mu_zeta, c.v + f.sigma_zeta ^ 2
  FROM pollster_fit_draws f JOIN pollster_fit_index i ON f.p = i.p
  JOIN c ON c.pollster = i.pollster AND c.year = i.year
),
l AS (SELECT fit, pollster, year, state, -(ln(2 * pi() * var) + d * d / var) / 2 AS l FROM drawn
      WHERE d IS NOT NULL AND var IS NOT NULL),
m AS (SELECT *, max(l) OVER (PARTITION BY fit, pollster, year, state) AS top FROM l),
f AS (SELECT fit, pollster, year, state, ln(avg(exp(l - top))) + max(top) - var_samp(l) AS score
      FROM m GROUP BY ALL HAVING count(*) >= 2),
b AS (SELECT a.year, a.score AS state_score, b.score AS pollster_score
      FROM f a JOIN f b ON a.pollster = b.pollster AND a.year = b.year AND a.state = b.state
      WHERE a.fit = 'state' AND b.fit = 'pollster')
SELECT year, count(*) AS n_cells, sum(state_score) AS state_score, sum(pollster_score) AS pollster_score,
       sum(state_score - pollster_score) AS diff,
       CASE WHEN count(*) > 1 THEN sqrt(count(*) * var_samp(state_score - pollster_score)) END AS diff_se
FROM b GROUP BY year
"""
