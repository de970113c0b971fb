"""Which units' poll errors go together, and what one says about another.

A unit's errors over the cycles, scaled to length 1, are its loadings; the
correlation of two units is the product of their loadings summed over the
cycles.  The unit-by-unit matrix has rank at most the number of cycles, so it
is kept as loadings and models with it are solved in that many dimensions.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Ship this module's Python helpers with the UDFs by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Scale of the half-normal prior on a unit's error scale, in log-odds.
SCALE_PRIOR = 0.1


def error_loadings(state_errors: DataFrame, scales: DataFrame) -> DataFrame:
    """``state``, ``year``, the unit's error ``scale`` and its ``loading``.

    Errors have mean zero in the model, so they are not centred.  A unit
    that was never polled has loadings of 0.
    """
    squares = state_errors.groupBy("state").agg(F.sum(F.col("mean") * F.col("mean")).alias("_ss"))
    loading = F.when(F.col("_ss") > 0, F.col("mean") / F.sqrt("_ss")).otherwise(F.lit(0.0))
    return state_errors.join(squares, "state").join(scales, "state", "left").select(
        "state", "year", "scale", loading.alias("loading"))


def pair_correlations(loadings: DataFrame, state_map: DataFrame, states: list[str] | None = None) -> DataFrame:
    """The correlation of every two units, or of those among ``states``.

    One row per pair, ``state_a`` before ``state_b`` in byte order, and whether
    both lie in one division.  Unknown and repeated codes make no rows.
    """
    units = state_map.select("state", "division")
    if states is not None:
        units = units.where(F.col("state").isin(list(states)))
    rows = loadings.join(units, "state")
    a = rows.select(F.col("state").alias("state_a"), "year", F.col("loading").alias("_a"), F.col("division").alias("_da"))
    b = rows.select(F.col("state").alias("state_b"), "year", F.col("loading").alias("_b"), F.col("division").alias("_db"))
    total = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.sum(F.col("_a") * F.col("_b"))))
    return a.join(b, "year").where("state_a < state_b").groupBy("state_a", "state_b").agg(
        total.alias("correlation"), F.first(F.col("_da") == F.col("_db")).alias("same_division"))


@pandas_udf(T.StructType().add("mean", T.ArrayType(T.DoubleType())).add("cov", T.ArrayType(T.DoubleType())))
def _factor_posterior(precision: pd.Series, shift: pd.Series) -> pd.DataFrame:
    """Mean and flattened covariance of each cycle's standard normal factors."""
    if not len(shift):
        return pd.DataFrame({"mean": [], "cov": []})
    h = np.stack(shift.to_numpy())
    size = h.shape[1]
    cov = np.linalg.inv(np.stack(precision.to_numpy()).reshape(-1, size, size) + np.eye(size))
    return pd.DataFrame({"mean": list(np.einsum("nij,nj->ni", cov, h)), "cov": list(cov.reshape(len(h), -1))})


def _weighted(values: Column, weights: Column) -> Column:
    return F.aggregate(F.zip_with(values, weights, lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)


def correlated_state_errors(cells: DataFrame, grid: DataFrame, loadings: DataFrame,
                            sigma_zeta: float, n_cycles: int = 6) -> DataFrame:
    """Average poll error of every unit and cycle, given all units' cells.

    A unit's error is its scale times its loadings times ``n_cycles``
    independent standard normal factors of the cycle.  The cells of a cycle are
    summed to what they say about its factors, and the factors' posterior gives
    the ``mean`` and ``variance`` of every unit, polled in that cycle or not.
    Units that were never polled keep mean 0 and their scale.
    """
    each = range(n_cycles)
    ordered = F.sort_array(F.collect_list(F.struct("year", "loading")))
    units = loadings.groupBy("state").agg(F.max("scale").alias("_scale"), ordered.alias("_l")).select(
        "state", "_scale", F.transform("_l", lambda x: x["loading"] * F.col("_scale")).alias("_w"))
    u = F.lit(1.0) / (F.col("v") + F.lit(sigma_zeta ** 2))
    seen = cells.groupBy("state", "year").agg(
        F.count("*").alias("n_cells"), F.sum(u).alias("_u"), F.sum(u * F.col("z")).alias("_uz"))
    w = [F.col("_w")[k] for k in each]
    sums = seen.join(units, "state").groupBy("year").agg(
        F.array(*[F.sum(F.col("_u") * w[i] * w[j]) for i in each for j in each]).alias("_precision"),
        F.array(*[F.sum(F.col("_uz") * w[i]) for i in each]).alias("_shift"))
    factors = sums.select("year", _factor_posterior("_precision", "_shift").alias("_f"))

    square = F.col("_scale") * F.col("_scale")
    products = F.flatten(F.transform("_w", lambda a: F.transform("_w", lambda b: a * b)))
    # Without loadings nothing is learned, so the whole variance is left.
    left = F.when(_weighted(F.col("_w"), F.col("_w")) > 0, _weighted(products, F.col("_f.cov"))).otherwise(square)
    return (grid.select("state", "year").join(units, "state").join(seen, ["state", "year"], "left")
            .join(factors, "year", "left").select(
                "state", "year", F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
                F.coalesce(_weighted(F.col("_w"), F.col("_f.mean")), F.lit(0.0)).alias("mean"),
                F.least(square, F.coalesce(left, square)).alias("variance")))


def factor_model(precision: np.ndarray, seen: np.ndarray, n_factors: int, scale_prior: float = SCALE_PRIOR,
                 tol: float = 1e-6, most_steps: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Loadings and own variances of units whose errors share ``n_factors`` factors.

    ``precision`` and ``seen`` (unit x cycle) tell how well and at what value a unit's
    error was seen, precision 0 where it wasn't.  Expectation-maximisation: each
    cycle's factors given all units, then each unit's loadings and variance given
    the factors.  Both have half-normal or normal priors of scale ``scale_prior``,
    which pull correlations that few cycles support towards 0.
    """
    n_units, n_cycles = seen.shape
    loadings = 0.5 * scale_prior * np.random.default_rng(0).uniform(0.5, 1.0, (n_units, n_factors))
    own, ridge = np.full(n_units, scale_prior ** 2 / 4), np.eye(n_factors) / scale_prior ** 2
    for _ in range(most_steps):
        weight = precision / (1 + own[:, None] * precision)
        spread = np.linalg.inv(np.eye(n_factors) + np.einsum("it,ik,il->tkl", weight, loadings, loadings))
        mean = np.einsum("tkl,it,il->tk", spread, weight * seen, loadings)
        second = spread + mean[:, :, None] * mean[:, None, :]
        new = np.linalg.solve(np.einsum("it,tkl->ikl", weight, second) + ridge, ((weight * seen) @ mean)[..., None])[..., 0]
        left = (seen - new @ mean.T) ** 2 + np.einsum("ik,tkl,il->it", new, spread, new)
        squares = ((own[:, None] * weight) ** 2 * left + own[:, None] - own[:, None] ** 2 * weight).sum(axis=1)
        variance = (np.sqrt(n_cycles ** 2 + 4 * squares / scale_prior ** 2) - n_cycles) * scale_prior ** 2 / 2
        change = max(np.abs(new - loadings).max(), np.abs(np.sqrt(variance) - np.sqrt(own)).max())
        loadings, own = new, variance
        if change < tol * scale_prior:
            break
    return loadings, own


def joint_scales(cells: DataFrame, grid: DataFrame, sigma_zeta: float, n_factors: int = 2) -> DataFrame:
    """``state``, ``scale`` and ``loadings`` of every unit, estimated together.

    The product of two units' ``loadings`` is the correlation of their errors.
    Cells are summed per unit and cycle first, so the fit gets one row for each.
    """
    u = F.lit(1.0) / (F.col("v") + F.lit(sigma_zeta ** 2))
    sums = cells.groupBy("state", "year").agg(F.sum(u).alias("u"), (F.sum(u * F.col("z")) / F.sum(u)).alias("seen"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        table = rows.pivot(index="state", columns="year", values=["u", "seen"]).fillna(0.0).sort_index()
        loadings, own = factor_model(table["u"].to_numpy(float), table["seen"].to_numpy(float), n_factors)
        scale = np.sqrt((loadings ** 2).sum(axis=1) + own)
        return pd.DataFrame({"state": table.index, "scale": scale, "loadings": list(loadings / scale[:, None])})

    return (grid.select("state", "year").join(sums, ["state", "year"], "left").withColumn("all", F.lit(1))
            .groupBy("all").applyInPandas(lambda rows: fit(rows), "state string, scale double, loadings array<double>"))


def joint_pairs(scales: DataFrame) -> DataFrame:
    """Every two units, each also with itself, with their scales and correlation."""
    a, b = scales.alias("a"), scales.alias("b")
    same = F.col("a.state") == F.col("b.state")
    return a.join(b, F.col("a.state") <= F.col("b.state")).select(
        F.col("a.state").alias("state_a"), F.col("b.state").alias("state_b"), F.col("a.scale").alias("scale_a"),
        F.col("b.scale").alias("scale_b"), F.when(same, F.lit(1.0)).otherwise(
            _weighted(F.col("a.loadings"), F.col("b.loadings"))).alias("correlation"))
