"""Closed-form error estimators over cells.

All models share the likelihood ``y ~ Binomial(n, inv_logit(logit(outcome)
+ error))``; a normal approximation per cell (``z``, ``v``) makes the
estimates below closed-form aggregations:

* state-cycle errors: precision-weighted means with a normal prior;
* house effects: each cell's shrunken deviation from its state-cycle mean;
* pollster-cycle effects: mean bias and between-state spread, integrating
  the spread over a fixed grid (Gelman et al., Bayesian Data Analysis 5.4);
* a penalised binomial regression per pollster-cycle, solved by Newton
  steps inside one SQL higher-order expression.

Group-level vectors (the 200-point spread grid, the six cycles of a unit)
have a size fixed by a parameter, never by the data, so holding them in one
row is bounded.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pollwise.functions.columns import (NORMAL_QUANTILES, QUANTILE_PROBS, inv_logit, log1p_exp, logit,
                                        to_points)
from pollwise.functions.distributions import normal_cdf_array

# Ship this module's Python helpers with the UDFs by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

S_PRIOR = 0.1          # prior scale of a state-cycle error (log-odds)
SIGMA_ZETA = 0.05      # spread of house effects (log-odds)
SIGMA_GRID_POINTS = 200


# ---------------------------------------------------------------- state-cycle

def state_cycle_errors(cells: DataFrame, grid: DataFrame, s: float = S_PRIOR,
                       sigma_zeta: float = SIGMA_ZETA) -> DataFrame:
    """Average poll error of every unit and cycle, independent across cycles.

    ``mean = sum(u*z) / (sum(u) + 1/s^2)``, ``variance = 1/(sum(u) + 1/s^2)``
    with ``u = 1/(v + sigma_zeta^2)``; a unit-cycle without cells gets the
    prior (mean 0, variance s^2).  One row per ``grid`` row.
    """
    u = F.lit(1.0) / (F.col("v") + F.lit(sigma_zeta ** 2))
    per = cells.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum(u).alias("_su"), F.sum(u * F.col("z")).alias("_suz"))
    out = grid.select("state", "year").join(per, ["state", "year"], "left")
    prec = F.coalesce("_su", F.lit(0.0)) + F.lit(1.0 / s ** 2)
    return out.select("state", "year", F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
                      (F.coalesce("_suz", F.lit(0.0)) / prec).alias("mean"),
                      (F.lit(1.0) / prec).alias("variance"))


def house_effects(cells: DataFrame, state_errors: DataFrame,
                  sigma_zeta: float = SIGMA_ZETA) -> DataFrame:
    """Each cell's shrunken deviation from its unit-cycle average error.

    With the unit-cycle mean ``m`` and variance ``c``: ``k = sigma_zeta^2 *
    u``, mean ``k*(z - m)``, variance ``k*v + k^2*c``.
    """
    se = state_errors.select("state", "year", F.col("mean").alias("_m"), F.col("variance").alias("_c"))
    u = F.lit(1.0) / (F.col("v") + F.lit(sigma_zeta ** 2))
    k = F.lit(sigma_zeta ** 2) * u
    joined = cells.join(se, ["state", "year"])
    return joined.select("pollster", "year", "state",
                         (k * (F.col("z") - F.col("_m"))).alias("mean"),
                         (k * F.col("v") + k * k * F.col("_c")).alias("variance"))


def normal_intervals(df: DataFrame, keys: list[str]) -> DataFrame:
    """Five quantiles in points from a log-odds mean and variance.

    ``q_p = points(mean + z_p*sqrt(variance))``; points are monotone, so
    the quantiles stay ordered.
    """
    sd = F.sqrt("variance")
    return df.select(*keys, *[to_points(F.col("mean") + F.lit(z) * sd).alias(name)
                              for name, z in NORMAL_QUANTILES.items()])


def house_effect_history(intervals: DataFrame, effects: DataFrame, min_cycles: int = 5) -> DataFrame:
    """Interval rows of pollster-states with house effects in >= min_cycles years."""
    pairs = (effects.groupBy("pollster", "state").agg(F.count_distinct("year").alias("_years"))
             .where(F.col("_years") >= min_cycles).select("pollster", "state"))
    return intervals.join(pairs, ["pollster", "state"], "left_semi").select(
        "pollster", "year", "state", "q10", "q25", "q50", "q75", "q90")


def house_effect_by_state(intervals: DataFrame, effects: DataFrame, vote_order: DataFrame,
                          min_states: int = 40) -> DataFrame:
    """Interval rows of pollster-cycles covering >= min_states units, in vote order."""
    cycles = (effects.groupBy("pollster", "year").agg(F.count_distinct("state").alias("_states"))
              .where(F.col("_states") >= min_states).select("pollster", "year"))
    kept = intervals.join(cycles, ["pollster", "year"], "left_semi")
    order = vote_order.select("state", "position")
    return kept.join(order, "state", "left").select(
        "pollster", "year", "state",
        F.concat_ws("-", "pollster", F.col("year").cast("string")).alias("label"),
        F.col("position").cast("int").alias("position"), "q10", "q25", "q50", "q75", "q90")


def state_error_intervals(state_errors: DataFrame, vote_order: DataFrame) -> DataFrame:
    """Unit-cycle errors as five quantiles in points, with the vote-order position."""
    q = normal_intervals(state_errors, ["state", "year"])
    order = vote_order.select("state", "position")
    return q.join(order, "state", "left").select(
        "state", "year", F.col("position").cast("int").alias("position"),
        "q10", "q25", "q50", "q75", "q90")


def score_polls(counts: DataFrame, state_errors: DataFrame, effects: DataFrame) -> DataFrame:
    """Linear predictor, fitted share and binomial log-likelihood kernel per poll.

    ``eta = logit(outcome) + m + h``: the unit-cycle mean plus the cell's house effect (0 if absent).
    """
    se = state_errors.select("state", "year", F.col("mean").alias("_m"))
    he = effects.select("pollster", "year", "state", F.col("mean").alias("_h"))
    joined = counts.join(se, ["state", "year"], "left").join(he, ["pollster", "year", "state"], "left")
    eta = logit("outcome") + F.coalesce("_m", F.lit(0.0)) + F.coalesce("_h", F.lit(0.0))
    scored = joined.select("poll_id", "y", "n", eta.alias("eta"))
    return scored.select("poll_id", "eta", inv_logit("eta").alias("fitted"),
                         (F.col("y") * F.col("eta") - F.col("n") * log1p_exp("eta")).alias("loglik"))


# ------------------------------------------------------------------ AR(1)

def ar1_paths(shocks: DataFrame, rho: float = 0.5, key: str = "state", time: str = "year",
              value: str = "shock") -> DataFrame:
    """Accumulate shocks into AR(1) paths: ``path_t = rho*path_(t-1) + shock_t``.

    A series holds one value per cycle (a parameter-sized vector), so it is
    gathered into a sorted array and folded with ``aggregate``.
    """
    per = shocks.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(time).alias("t"), F.col(value).alias("x")))).alias("_xs"))
    empty = F.array().cast("array<struct<t:int,x:double,path:double>>")

    def fold(acc, e):
        prev = F.try_element_at(acc, F.lit(-1))
        path = F.coalesce(F.lit(rho) * prev["path"], F.lit(0.0)) + e["x"]
        return F.concat(acc, F.array(F.struct(e["t"].cast("int").alias("t"),
                                              e["x"].cast("double").alias("x"),
                                              path.cast("double").alias("path"))))

    paths = per.select(key, F.explode(F.aggregate("_xs", empty, fold)).alias("_p"))
    return paths.select(key, F.col("_p.t").alias(time), F.col("_p.x").alias(value),
                        F.col("_p.path").alias("path"))


# ------------------------------------------------------------ unit scale

def _scale_fixed_point(su: np.ndarray, suz: np.ndarray, x0: float) -> float:
    """Limit of ``x <- mean_t(m_t^2 + var_t)`` from ``x0`` (``x = s^2``).

    With ``var_t = x/(1+U_t x)`` and ``m_t = B_t var_t`` the map is
    increasing, so the iteration converges monotonically to the nearest
    fixed point in the direction it starts moving.  That point is found by
    bracketing ``g(x) = f(x)/x - 1`` on a geometric grid and bisecting,
    which is exact where plain iteration would crawl (near zero the
    iteration only shrinks like 1/k).
    """
    def f(x):
        var = x / (1.0 + su * x)
        return float(np.mean((suz * var) ** 2 + var))

    def g(x):
        return f(x) / x - 1.0

    h0 = g(x0)
    if h0 == 0.0:
        return x0
    going_down = h0 < 0.0
    prev = x0
    bracket = None
    for _ in range(200):
        nxt = prev * (0.5 if going_down else 2.0)
        if nxt < 1e-40 or nxt > 1e40:
            break
        gn = g(nxt)
        if (going_down and gn >= 0.0) or ((not going_down) and gn <= 0.0):
            bracket = (min(prev, nxt), max(prev, nxt))
            break
        prev = nxt
    if bracket is None:
        return 0.0 if going_down else float("inf")
    lo, hi = bracket
    g_lo = g(lo)
    for _ in range(200):
        mid = np.sqrt(lo * hi)
        gm = g(mid)
        if (gm > 0.0) == (g_lo > 0.0) and gm != 0.0:
            lo, g_lo = mid, gm
        else:
            hi = mid
        if hi - lo <= 1e-15 * hi:
            break
    return 0.5 * (lo + hi)


@pandas_udf(T.DoubleType())
def _unit_scale_udf(su: pd.Series, suz: pd.Series, x0: pd.Series) -> pd.Series:
    out = []
    for a, b, start in zip(su, suz, x0):
        x = _scale_fixed_point(np.asarray(a, dtype=float), np.asarray(b, dtype=float), float(start))
        scale = float(np.sqrt(x)) if np.isfinite(x) else np.nan
        out.append(0.0 if scale < 1e-6 else scale)
    return pd.Series(out, dtype="float64")


def state_error_scale(cells: DataFrame, grid: DataFrame, sigma_zeta: float = SIGMA_ZETA,
                      start_variance: float = 0.01) -> DataFrame:
    """Each unit's error scale: the fixed point of alternating estimates.

    Per unit, the state-cycle estimate with scale ``s`` and the update
    ``s^2 = mean over cycles of (mean_t^2 + variance_t)`` alternate from
    ``s^2 = start_variance``.  Units are independent; a unit's cycle sums
    are a parameter-sized vector handed to a vectorised solver.
    """
    u = F.lit(1.0) / (F.col("v") + F.lit(sigma_zeta ** 2))
    per = cells.groupBy("state", "year").agg(F.sum(u).alias("_su"), F.sum(u * F.col("z")).alias("_suz"))
    cyc = grid.select("state", "year").join(per, ["state", "year"], "left").select(
        "state", "year", F.coalesce("_su", F.lit(0.0)).alias("_su"), F.coalesce("_suz", F.lit(0.0)).alias("_suz"))
    per_unit = cyc.groupBy("state").agg(F.collect_list(F.struct("_su", "_suz")).alias("_xs"))
    su = F.transform("_xs", lambda e: e["_su"])
    suz = F.transform("_xs", lambda e: e["_suz"])
    scale = _unit_scale_udf(su, suz, F.lit(float(start_variance)))
    return per_unit.select("state", F.when(F.isnan(scale), F.lit(None)).otherwise(scale).alias("scale"))


# -------------------------------------------------- pollster-cycle model

def multi_state_cells(cells: DataFrame) -> DataFrame:
    """Cells of pollster-cycles with cells in at least two units.

    A pollster-cycle has one cell per unit at most, which bounds the window.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("pollster", "year"))
    return cells.withColumn("_c", size).where(F.col("_c") >= 2).drop("_c")


def _sigma_grid(points: int = SIGMA_GRID_POINTS):
    g = F.explode(F.sequence(F.lit(1), F.lit(points))).alias("g")
    return g


def sigma_posterior(cells: DataFrame, points: int = SIGMA_GRID_POINTS) -> DataFrame:
    """Normalised posterior weights of the spread on a fixed grid.

    One row per pollster-cycle and grid point ``g``: ``s``, weight ``w``
    and the conditional bias moments ``A``, ``B``.  Cells are shuffled once, by
    pollster-cycle, and only then expanded over the grid, so its sums and
    weights are taken where the cells already are.
    """
    multi = multi_state_cells(cells)
    ex = multi.select("pollster", "year", "z", "v", _sigma_grid(points))
    s = F.lit(4.0) * F.pow((F.col("g") - 0.5) / F.lit(float(points)), 2)
    ex = ex.withColumn("_s2", s * s).withColumn("_u", F.lit(1.0) / (F.col("v") + F.col("_s2")))
    sums = ex.groupBy("pollster", "year", "g").agg(
        F.count(F.lit(1)).alias("n_states"),
        F.sum("_u").alias("_su"), F.sum(F.col("_u") * F.col("z")).alias("B"),
        F.sum(F.col("_u") * F.col("z") * F.col("z")).alias("C"), F.sum(F.log("_u")).alias("_slu"))
    s = F.lit(4.0) * F.pow((F.col("g") - 0.5) / F.lit(float(points)), 2)
    spacing = F.lit(8.0) * (F.col("g") - 0.5) / F.lit(float(points * points))
    A = F.lit(1.0) + F.col("_su")
    lw = (-(s * s) / 2 + F.col("_slu") / 2 - F.log(A) / 2
          - (F.col("C") - F.col("B") * F.col("B") / A) / 2 + F.log(spacing))
    grid = sums.select("pollster", "year", "g", "n_states", s.alias("s"), A.alias("A"), "B", lw.alias("_lw"))
    grp = Window.partitionBy("pollster", "year")
    shifted = F.exp(F.col("_lw") - F.max("_lw").over(grp))
    grid = grid.withColumn("_e", shifted)
    return grid.withColumn("w", F.col("_e") / F.sum("_e").over(grp)).drop("_e", "_lw")


def _cumulative_weight() -> Column:
    return F.sum("w").over(Window.partitionBy("pollster", "year").orderBy("g")
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def pollster_cycle_effects(cells: DataFrame, points: int = SIGMA_GRID_POINTS) -> DataFrame:
    """Mean bias and between-state spread of each multi-state pollster-cycle.

    Window frames here span one pollster-cycle's grid (``points`` rows),
    a size fixed by the parameter.
    """
    post = sigma_posterior(cells, points)
    post = post.withColumn("_cum", _cumulative_weight())
    ba = F.col("B") / F.col("A")
    agg = post.groupBy("pollster", "year").agg(
        F.max("n_states").cast("bigint").alias("n_states"),
        F.sum(F.col("w") * ba).alias("mu_mean"),
        F.sum(F.col("w") * (F.lit(1.0) / F.col("A") + ba * ba)).alias("_m2"),
        F.sum(F.col("w") * F.col("s")).alias("sigma_mean"),
        F.min(F.when(F.col("_cum") >= 0.5, F.col("s"))).alias("sigma_q50"))
    return agg.select("pollster", "year", "n_states", "mu_mean",
                      (F.col("_m2") - F.col("mu_mean") * F.col("mu_mean")).alias("mu_var"),
                      to_points("mu_mean").alias("mu_pts50"), "sigma_mean", "sigma_q50")


@pandas_udf(T.ArrayType(T.DoubleType()))
def _mixture_quantiles(weights: pd.Series, means: pd.Series, deviations: pd.Series) -> pd.Series:
    """Quantiles of mixtures of normals at the five reported probabilities.

    Each lies between the smallest and the largest quantile of the mixture's
    parts; the interval is halved until it is far below what is reported.
    """
    if not len(weights):
        return pd.Series([], dtype=object)
    w, m, sd = [np.stack(x.to_numpy()) for x in (weights, means, deviations)]
    found = []
    for name, p in QUANTILE_PROBS.items():
        parts = m + NORMAL_QUANTILES[name] * sd
        low, high = parts.min(axis=1) - 1e-6, parts.max(axis=1) + 1e-6
        for _ in range(40):
            middle = (low + high) / 2
            below = (w * normal_cdf_array((middle[:, None] - m) / sd)).sum(axis=1) < p
            low, high = np.where(below, middle, low), np.where(below, high, middle)
        found.append((low + high) / 2)
    return pd.Series(list(np.stack(found, axis=1)))


def pollster_cycle_quantiles(cells: DataFrame, points: int = SIGMA_GRID_POINTS) -> DataFrame:
    """Five quantiles each of a pollster-cycle's bias (points) and spread (log-odds).

    The bias is a mixture over the spread grid of normals, so its tails are
    heavier than those of one normal when few units were polled.
    """
    post = sigma_posterior(cells, points).withColumn("_cum", _cumulative_weight())
    spread = [F.min(F.when(F.col("_cum") >= p, F.col("s"))).alias(f"spread_{q}") for q, p in QUANTILE_PROBS.items()]
    part = F.struct("w", (F.col("B") / F.col("A")).alias("m"), F.sqrt(F.lit(1.0) / F.col("A")).alias("sd"))
    mixed = post.groupBy("pollster", "year").agg(
        F.max("n_states").cast("bigint").alias("n_states"), F.collect_list(part).alias("_p"), *spread)
    bias = mixed.withColumn("_b", _mixture_quantiles("_p.w", "_p.m", "_p.sd"))
    return bias.select("pollster", "year", "n_states",
                       *[to_points(F.col("_b")[k]).alias(f"bias_{q}") for k, q in enumerate(QUANTILE_PROBS)],
                       *[f"spread_{q}" for q in QUANTILE_PROBS])


def cell_total_errors(cells: DataFrame, points: int = SIGMA_GRID_POINTS) -> DataFrame:
    """Partially pooled total error of each multi-state pollster-cycle cell.

    Per grid point: ``k = s^2*u``, ``m_g = k*z + (1-k)*B/A``, ``var_g =
    k*v + (1-k)^2/A``; the cell's mean and variance mix them with the
    spread weights.  The pollster-cycle grid is gathered into one
    ``points``-long array per pollster-cycle and joined to its cells, so
    cells are not expanded over the grid a second time.
    """
    post = sigma_posterior(cells, points)
    vec = post.groupBy("pollster", "year").agg(
        F.sort_array(F.collect_list(F.struct(
            "g", "w", (F.col("s") * F.col("s")).alias("s2"),
            (F.col("B") / F.col("A")).alias("ba"), (F.lit(1.0) / F.col("A")).alias("ia")))).alias("_grid"))
    multi = multi_state_cells(cells)
    joined = multi.join(vec, ["pollster", "year"])
    z, v = F.col("z"), F.col("v")
    zero = F.struct(F.lit(0.0).alias("m1"), F.lit(0.0).alias("m2"))

    def mix(acc, e):
        k = e["s2"] / (v + e["s2"])
        m = k * z + (F.lit(1.0) - k) * e["ba"]
        var = k * v + (F.lit(1.0) - k) * (F.lit(1.0) - k) * e["ia"]
        return F.struct((acc["m1"] + e["w"] * m).alias("m1"), (acc["m2"] + e["w"] * (var + m * m)).alias("m2"))

    moments = F.aggregate("_grid", zero, mix)
    out = joined.select("pollster", "year", "state", moments.alias("_mo"))
    return out.select("pollster", "year", "state", F.col("_mo.m1").alias("mean"),
                      (F.col("_mo.m2") - F.col("_mo.m1") * F.col("_mo.m1")).alias("variance"))


# ------------------------------------------------ penalised regression

def pollster_bias_glm(counts: DataFrame, newton_steps: int = 60, max_step: float = 1.0) -> DataFrame:
    """One bias coefficient per pollster-cycle by penalised binomial regression.

    ``y ~ Binomial(n, inv_logit(logit(outcome) + b))`` with a standard
    normal prior on ``b``.  Polls sharing an outcome are summed first (one
    row per pollster-cycle and outcome), then each pollster-cycle's
    outcome list is solved with damped Newton steps written as nested SQL
    ``aggregate`` expressions: no Python, no per-iteration Spark job.
    """
    rows = counts.where(F.col("n") > 0)
    sizes = rows.groupBy("pollster", "year").agg(F.count(F.lit(1)).alias("n_polls"))
    by_outcome = rows.groupBy("pollster", "year", "outcome").agg(
        F.sum("y").cast("double").alias("y"), F.sum("n").cast("double").alias("n"))
    obs = by_outcome.groupBy("pollster", "year").agg(F.collect_list(F.struct(
        logit("outcome").alias("l"), "y", "n")).alias("_obs"))

    def newton(b, _i):
        zero = F.struct(F.lit(0.0).alias("g"), F.lit(0.0).alias("h"))

        def add(acc, o):
            p = F.lit(1.0) / (F.lit(1.0) + F.exp(-(o["l"] + b)))
            return F.struct((acc["g"] + o["y"] - o["n"] * p).alias("g"),
                            (acc["h"] + o["n"] * p * (F.lit(1.0) - p)).alias("h"))

        def update(acc):
            step = (acc["g"] - b) / (acc["h"] + F.lit(1.0))
            return b + F.greatest(F.least(step, F.lit(max_step)), F.lit(-max_step))

        return F.aggregate("_obs", zero, add, update)

    coef = F.aggregate(F.sequence(F.lit(1), F.lit(newton_steps)), F.lit(0.0), newton)
    fitted = obs.select("pollster", "year", coef.alias("coef"))
    return fitted.join(sizes, ["pollster", "year"]).select(
        "pollster", "year", "n_polls", "coef", to_points("coef").alias("coef_pts"))


# ------------------------------------------------------ reference SQL
# DuckDB SQL stating the same results over views of the input tables;
# ``{cells}`` and ``{counts}`` stand for the cell and count queries.

STATE_CYCLE_ERRORS_SQL = """
WITH g AS (SELECT state, CAST(year AS INTEGER) AS year FROM state_map
           CROSS JOIN (SELECT unnest(range(2000, 2021, 4)) AS year)),
a AS (SELECT state, year, count(*) AS n_cells, sum(1 / (v + 0.0025)) AS su,
             sum(z / (v + 0.0025)) AS suz FROM ({cells}) GROUP BY state, year)
SELECT g.state, g.year, coalesce(a.n_cells, 0) AS n_cells,
       coalesce(a.suz, 0) / (coalesce(a.su, 0) + 100.0) AS mean,
       1 / (coalesce(a.su, 0) + 100.0) AS variance
FROM g LEFT JOIN a ON g.state = a.state AND g.year = a.year
"""

HOUSE_EFFECTS_SQL = """
WITH se AS ({state_errors})
SELECT c.pollster, c.year, c.state,
       0.0025 / (c.v + 0.0025) * (c.z - se.mean) AS mean,
       0.0025 / (c.v + 0.0025) * c.v + (0.0025 / (c.v + 0.0025)) * (0.0025 / (c.v + 0.0025)) * se.variance AS variance
FROM ({cells}) c JOIN se ON c.state = se.state AND c.year = se.year
"""

ESTIMATE_INTERVALS_SQL = """
SELECT pollster, year, state,
       100 * (1 / (1 + exp(-(mean - 1.2815516 * sqrt(variance)))) - 0.5) AS q10,
       100 * (1 / (1 + exp(-(mean - 0.6744898 * sqrt(variance)))) - 0.5) AS q25,
       100 * (1 / (1 + exp(-mean)) - 0.5) AS q50,
       100 * (1 / (1 + exp(-(mean + 0.6744898 * sqrt(variance)))) - 0.5) AS q75,
       100 * (1 / (1 + exp(-(mean + 1.2815516 * sqrt(variance)))) - 0.5) AS q90
FROM ({effects})
"""

HOUSE_EFFECT_HISTORY_SQL = """
WITH e AS ({effects}), q AS ({intervals})
SELECT q.* FROM q WHERE (pollster, state) IN
  (SELECT (pollster, state) FROM e GROUP BY pollster, state HAVING count(DISTINCT year) >= 5)
"""

HOUSE_EFFECT_BY_STATE_SQL = """
WITH e AS ({effects}), q AS ({intervals}), o AS ({vote_order})
SELECT q.pollster, q.year, q.state, q.pollster || '-' || CAST(q.year AS VARCHAR) AS label,
       o.position, q.q10, q.q25, q.q50, q.q75, q.q90
FROM q LEFT JOIN o ON q.state = o.state
WHERE (q.pollster, q.year) IN
  (SELECT (pollster, year) FROM e GROUP BY pollster, year HAVING count(DISTINCT state) >= 40)
"""

STATE_ERROR_INTERVALS_SQL = """
WITH se AS ({state_errors}), o AS ({vote_order})
SELECT se.state, se.year, o.position,
       100 * (1 / (1 + exp(-(mean - 1.2815516 * sqrt(variance)))) - 0.5) AS q10,
       100 * (1 / (1 + exp(-(mean - 0.6744898 * sqrt(variance)))) - 0.5) AS q25,
       100 * (1 / (1 + exp(-mean)) - 0.5) AS q50,
       100 * (1 / (1 + exp(-(mean + 0.6744898 * sqrt(variance)))) - 0.5) AS q75,
       100 * (1 / (1 + exp(-(mean + 1.2815516 * sqrt(variance)))) - 0.5) AS q90
FROM se LEFT JOIN o ON se.state = o.state
"""

SCORE_POLLS_SQL = """
WITH c AS ({counts}), se AS ({state_errors}), he AS ({effects}),
e AS (SELECT c.poll_id, c.y, c.n,
             ln(c.outcome / (1 - c.outcome)) + coalesce(se.mean, 0) + coalesce(he.mean, 0) AS eta
      FROM c LEFT JOIN se ON c.state = se.state AND c.year = se.year
      LEFT JOIN he ON c.pollster = he.pollster AND c.year = he.year AND c.state = he.state)
SELECT poll_id, eta, 1 / (1 + exp(-eta)) AS fitted,
       y * eta - n * (CASE WHEN eta > 0 THEN eta + ln(1 + exp(-eta)) ELSE ln(1 + exp(eta)) END) AS loglik
FROM e
"""

AR1_PATHS_SQL = """
WITH RECURSIVE se AS ({state_errors}),
r AS (
  SELECT state, year, mean AS shock, mean AS path FROM se WHERE year = 2000
  UNION ALL
  SELECT se.state, se.year, se.mean, 0.5 * r.path + se.mean
  FROM r JOIN se ON se.state = r.state AND se.year = r.year + 4
)
SELECT state, year, shock, path FROM r
"""

POLLSTER_CYCLE_EFFECTS_SQL = """
WITH c AS ({cells}),
m AS (SELECT * FROM c WHERE (pollster, year) IN
      (SELECT (pollster, year) FROM c GROUP BY pollster, year HAVING count(*) >= 2)),
gr AS (SELECT g, 4 * ((g - 0.5) / 200) ^ 2 AS s, 8 * (g - 0.5) / 40000 AS spacing
       FROM (SELECT unnest(range(1, 201)) AS g)),
x AS (SELECT m.pollster, m.year, gr.g, gr.s, gr.spacing, 1 / (m.v + gr.s * gr.s) AS u, m.z
      FROM m CROSS JOIN gr),
a AS (SELECT pollster, year, g, any_value(s) AS s, any_value(spacing) AS spacing, count(*) AS n_states,
             1 + sum(u) AS A, sum(u * z) AS B, sum(u * z * z) AS C, sum(ln(u)) AS slu
      FROM x GROUP BY pollster, year, g),
l AS (SELECT *, -s * s / 2 + slu / 2 - ln(A) / 2 - (C - B * B / A) / 2 + ln(spacing) AS lw FROM a),
w AS (SELECT *, exp(lw - max(lw) OVER (PARTITION BY pollster, year)) AS e FROM l),
n AS (SELECT *, e / sum(e) OVER (PARTITION BY pollster, year) AS wt FROM w),
q AS (SELECT *, sum(wt) OVER (PARTITION BY pollster, year ORDER BY g
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM n)
SELECT pollster, year, max(n_states) AS n_states, sum(wt * B / A) AS mu_mean,
       sum(wt * (1 / A + (B / A) * (B / A))) - sum(wt * B / A) * sum(wt * B / A) AS mu_var,
       100 * (1 / (1 + exp(-sum(wt * B / A))) - 0.5) AS mu_pts50,
       sum(wt * s) AS sigma_mean, min(CASE WHEN cum >= 0.5 THEN s END) AS sigma_q50
FROM q GROUP BY pollster, year
"""
