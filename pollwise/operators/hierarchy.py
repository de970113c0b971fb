"""The hierarchical AR(1) error model: decomposition, forecast, EM, backtest.

Poll error in a unit and cycle is the sum of national, regional,
divisional and unit components, each an AR(1) path over cycles with its
level's persistence ``rho`` and scale ``sigma``; a cell adds a house effect
of spread ``sigma_zeta``.  Given the parameters the posterior is Gaussian
and exact in one upward and one downward pass over the tree (Chou,
Willsky and Benveniste, 1994):

* up:   a child's information (J, h) about its cumulative path becomes a
        message about its parent's path, ``(I + J K)^-1 J`` and
        ``(I + J K)^-1 h``; a parent sums its children's messages;
* down: ``V = (K^-1 + J)^-1``, ``G = V K^-1``; the node's cumulative path
        has mean ``G m_parent + V h`` and covariance ``V + G C_parent G'``;
        its own component is the difference from its parent's path.

The parameters are estimated in ``tree_model`` by expectation-maximisation
(Dempster, Laird and Rubin, 1977) until they settle.

Every table carries a ``fold`` key: fold ``f`` trains on cycles before
``f`` and appends ``f`` as an empty cycle, whose posterior is the
forecast.  The all-data fit is the fold one step after the last cycle,
and the rolling backtest is the folds at each cutoff, all in one plan.

Scale: cells are reduced once to (fold, unit, cycle) sums, a table of
units x cycles per fold.  The tree passes work on node tables of that
size: Spark aggregates children into parents and joins parents back to
children; the T x T algebra of each node runs in Arrow-batched pandas
UDFs.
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

from pollwise.functions.columns import NORMAL_QUANTILES, normal_cdf, to_points
from pollwise.operators.tree_model import LEVELS, fit_parameters, spread_curves
from pollwise.session import ensure_checkpoint_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARENT_LEVEL = {"state": "division", "division": "region", "region": "nation"}

DEFAULT_START = {"rho": 0.5, "sigma": 0.05, "sigma_zeta": 0.05}

ARR = T.ArrayType(T.DoubleType())


# --------------------------------------------------------------- kernels

def ar1_covariance(n: int, rho: float, sigma: float) -> np.ndarray:
    """Covariance of an AR(1) path started at N(0, sigma^2): sigma^2 L L'."""
    idx = np.arange(n)
    diff = idx[:, None] - idx[None, :]
    lower = np.where(diff >= 0, np.power(float(rho), np.clip(diff, 0, None)), 0.0)
    return sigma * sigma * lower @ lower.T


def _sym(a: np.ndarray) -> np.ndarray:
    return 0.5 * (a + a.T)


@pandas_udf(T.StructType([T.StructField("jm", ARR), T.StructField("hm", ARR)]))
def _up_message(j: pd.Series, h: pd.Series, rho: pd.Series, sigma: pd.Series) -> pd.DataFrame:
    jm, hm = [], []
    for jj, hh, r, s in zip(j, h, rho, sigma):
        hv = np.asarray(hh, dtype=float)
        n = len(hv)
        J = np.asarray(jj, dtype=float).reshape(n, n)
        K = ar1_covariance(n, r, s)
        M = np.linalg.solve(np.eye(n) + J @ K, np.column_stack([J, hv]))
        jm.append(_sym(M[:, :n]).ravel())
        hm.append(M[:, n])
    return pd.DataFrame({"jm": jm, "hm": hm})


_DOWN = T.StructType([
    T.StructField("mean", ARR), T.StructField("cov", ARR),
    T.StructField("comp_mean", ARR), T.StructField("comp_cov", ARR), T.StructField("gain", ARR)])


@pandas_udf(_DOWN)
def _down_pass(j: pd.Series, h: pd.Series, rho: pd.Series, sigma: pd.Series,
               pm: pd.Series, pc: pd.Series) -> pd.DataFrame:
    out = {k: [] for k in ("mean", "cov", "comp_mean", "comp_cov", "gain")}
    for jj, hh, r, s, mp, cp in zip(j, h, rho, sigma, pm, pc):
        hv = np.asarray(hh, dtype=float)
        n = len(hv)
        J = np.asarray(jj, dtype=float).reshape(n, n)
        m_parent = np.zeros(n) if mp is None else np.asarray(mp, dtype=float)
        c_parent = np.zeros((n, n)) if cp is None else np.asarray(cp, dtype=float).reshape(n, n)
        K_inv = np.linalg.inv(ar1_covariance(n, r, s))
        V = _sym(np.linalg.inv(K_inv + J))
        G = V @ K_inv
        mean = G @ m_parent + V @ hv
        D = G - np.eye(n)
        out["mean"].append(mean)
        out["cov"].append(_sym(V + G @ c_parent @ G.T).ravel())
        out["comp_mean"].append(mean - m_parent)
        out["comp_cov"].append(_sym(V + D @ c_parent @ D.T).ravel())
        out["gain"].append(G.ravel())
    return pd.DataFrame(out)


# ------------------------------------------------------------ tree tables

def _sum_messages(msg: DataFrame) -> DataFrame:
    """Sum children's (J, h) messages into their parent, element-wise.

    One aggregation per parent folds its children's arrays with
    ``zip_with``.  A parent's children are units, divisions or regions of
    the unit map, a dimension whose size is checked upstream, so gathering
    them is bounded whatever the volume of polls.
    """
    agg = msg.groupBy("fold", "node").agg(F.collect_list(F.struct("j", "h")).alias("_ms"))
    first = F.element_at("_ms", 1)

    def add(acc, e):
        return F.struct(F.zip_with(acc["j"], e["j"], lambda a, b: a + b).alias("j"),
                        F.zip_with(acc["h"], e["h"], lambda a, b: a + b).alias("h"))

    zero = F.struct(F.transform(first["j"], lambda _: F.lit(0.0)).alias("j"),
                    F.transform(first["h"], lambda _: F.lit(0.0)).alias("h"))
    total = F.aggregate("_ms", zero, add)
    return agg.select("fold", "node", total["j"].alias("j"), total["h"].alias("h"))


def tree_edges(state_map: DataFrame) -> DataFrame:
    """(level, node, parent) for every node below the nation."""
    s = state_map.select(F.lit("state").alias("level"), F.col("state").alias("node"),
                         F.col("division").alias("parent"))
    d = state_map.select(F.lit("division").alias("level"), F.col("division").alias("node"),
                         F.col("region").alias("parent")).distinct()
    r = state_map.select(F.lit("region").alias("level"), F.col("region").alias("node"),
                         F.lit("all").alias("parent")).distinct()
    return s.unionByName(d).unionByName(r)


def fold_cells(cells: DataFrame, folds: list[int]) -> DataFrame:
    """Cells copied to every fold they may train: ``year < fold``."""
    arr = F.filter(F.array(*[F.lit(int(f)) for f in folds]), lambda f: f > F.col("year"))
    return cells.select(F.explode(arr).alias("fold"), "pollster", "year", "state", "z", "v")


def fold_units(state_map: DataFrame, folds: list[int]) -> DataFrame:
    """Every unit in every fold, with its parent division."""
    return state_map.select(F.explode(F.array(*[F.lit(int(f)) for f in folds])).alias("fold"),
                            F.col("state").alias("node"), F.col("division").alias("parent"))


def unit_information(fcells: DataFrame, units: DataFrame, zeta: DataFrame, first_year: int,
                     step: int) -> DataFrame:
    """Per fold and unit: information J (flattened T x T, diagonal) and h.

    ``u = 1/(v + sigma_zeta^2)`` per cell; J's diagonal holds the summed
    ``u`` and h the summed ``u*z`` of each cycle, zero where unpolled and in
    the fold's own cycle.  Cells are summed per (fold, unit, cycle) first;
    a unit's cycles (at most T) are then laid out as dense arrays.
    """
    u = F.lit(1.0) / (F.col("v") + F.col("sigma_zeta") * F.col("sigma_zeta"))
    per = (fcells.join(F.broadcast(zeta), "fold")
           .groupBy("fold", "state", "year").agg(F.sum(u).alias("su"), F.sum(u * F.col("z")).alias("suz")))
    packed = per.groupBy("fold", F.col("state").alias("node")).agg(
        F.collect_list(F.struct(((F.col("year") - first_year) / step).cast("int").alias("t"), "su", "suz"))
        .alias("_c"))
    full = units.join(packed, ["fold", "node"], "left")
    n = ((F.col("fold") - first_year) / step).cast("int") + 1
    empty = F.array().cast("array<struct<t:int,su:double,suz:double>>")

    def at(t, field):
        return F.aggregate(F.coalesce("_c", empty), F.lit(0.0),
                           lambda acc, e: acc + F.when(e["t"] == t, e[field]).otherwise(F.lit(0.0)))

    h = F.transform(F.sequence(F.lit(0), n - 1), lambda t: at(t, "suz"))
    j = F.transform(F.sequence(F.lit(0), n * n - 1),
                    lambda i: F.when(i % (n + 1) == 0, at((i / (n + 1)).cast("int"), "su")).otherwise(F.lit(0.0)))
    return full.select("fold", "node", "parent", j.alias("j"), h.alias("h"))


# ------------------------------------------------------------ one pass

def smooth(unit_info: DataFrame, edges: DataFrame, params: DataFrame) -> DataFrame:
    """Exact posterior of every node's cumulative and own path, per fold.

    ``params`` has (fold, level, rho, sigma).  Returns (fold, level, node,
    parent, mean, cov, comp_mean, comp_cov, gain); ``gain`` is the matrix that
    leads from the parent's path to the node's.
    Each level's table feeds the next level and the downward pass, so it
    is persisted while the pass runs (the computation is deterministic: a
    lost block is recomputed) and the result is checkpointed, after which
    the level tables are released.  ``params`` holds a few rows per fold and
    is broadcast.
    """
    p = F.broadcast(params)
    held = []

    def hold(df: DataFrame) -> DataFrame:
        df = df.persist()
        held.append(df)
        return df

    info = {"state": unit_info}
    for level in ["state", "division", "region"]:
        base = info[level]
        if "parent" not in base.columns:
            base = base.join(edges.where(F.col("level") == level).drop("level"), "node")
        nodes = hold(base.join(p.where(F.col("level") == level).drop("level"), "fold"))
        msg = nodes.select("fold", "parent", _up_message("j", "h", "rho", "sigma").alias("_m"))
        msg = msg.select("fold", F.col("parent").alias("node"), F.col("_m.jm").alias("j"), F.col("_m.hm").alias("h"))
        info[PARENT_LEVEL[level]] = _sum_messages(msg)
        info[level] = nodes
    root = (info["nation"].join(p.where(F.col("level") == "nation").drop("level"), "fold"))
    parent_post = root.select(
        "fold", F.lit("nation").alias("level"), "node", F.lit(None).cast("string").alias("parent"),
        _down_pass("j", "h", "rho", "sigma", F.lit(None).cast(ARR), F.lit(None).cast(ARR)).alias("_d")).select("fold", "level", "node", "parent", "_d.*")
    parent_post = hold(parent_post)
    posts = [parent_post]
    for level in ["region", "division", "state"]:
        pp = parent_post.select("fold", F.col("node").alias("parent"), F.col("mean").alias("_pm"),
                                F.col("cov").alias("_pc"))
        joined = info[level].join(pp, ["fold", "parent"])
        parent_post = joined.select(
            "fold", F.lit(level).alias("level"), "node", "parent",
            _down_pass("j", "h", "rho", "sigma", "_pm", "_pc").alias("_d")).select(
            "fold", "level", "node", "parent", "_d.*")
        parent_post = hold(parent_post)
        posts.append(parent_post)
    out = posts[0]
    for q in posts[1:]:
        out = out.unionByName(q)
    out = out.checkpoint(eager=True)
    for df in held:
        df.unpersist()
    return out


# ------------------------------------------------------------- fitting

def fit_folds(cells: DataFrame, state_map: DataFrame, folds: list[int], first_year: int = 2000,
              step: int = 4, tol: float = 1e-6, estimate: bool = True, start: dict | None = None) -> dict:
    """Fit the model on every fold in one plan; return its tables.

    ``estimate=False`` keeps the starting parameters.  Returns a dict with
    ``posterior`` (per fold, level, node), ``params`` (fold, level, rho, sigma,
    sigma_zeta), ``curves`` (what the cells say about the parameters), ``rounds``
    and ``converged``.  Only the parameters, a few numbers per fold and level,
    reach the driver.
    """
    spark = cells.sparkSession
    ensure_checkpoint_dir(spark)
    start = {**DEFAULT_START, **(start or {})}
    fc = fold_cells(cells, folds).checkpoint(eager=True)
    levels = {(int(f), lvl): (float(start["rho"]), float(start["sigma"])) for f in folds for lvl in LEVELS}
    spreads = {int(f): float(start["sigma_zeta"]) for f in folds}
    curves, rounds, converged = None, 0, True
    if estimate:
        # The last fold's cells are those of all folds.
        latest = fc.where(F.col("fold") == max(folds))
        curves = spread_curves(latest, first_year, step).checkpoint(eager=True)
        for r in fit_parameters(curves, state_map, folds, first_year, step, start, tol).collect():
            levels.update({(r.fold, lvl): (r.rho[i], r.sigma[i]) for i, lvl in enumerate(LEVELS)})
            spreads[r.fold], rounds, converged = r.sigma_zeta, max(rounds, r.rounds), converged and r.settled
    params = spark.createDataFrame([(f, lvl, r, s) for (f, lvl), (r, s) in sorted(levels.items())],
                                   "fold int, level string, rho double, sigma double")
    zeta = spark.createDataFrame(sorted(spreads.items()), "fold int, sigma_zeta double")
    post = smooth(unit_information(fc, fold_units(state_map, folds), zeta, first_year, step), tree_edges(state_map),
                  params)
    return {"posterior": post, "params": params.join(zeta, "fold"), "curves": curves,
            "rounds": rounds, "converged": converged}


# ------------------------------------------------------------- outputs

def _diagonal(mean_col: str, cov_col: str):
    """Array of (m, v): each cycle's mean and the diagonal of its covariance."""
    n = F.size(mean_col)
    return F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        F.element_at(mean_col, i + 1).alias("m"), F.element_at(cov_col, i * n + i + 1).alias("v")))


def _per_cycle(post: DataFrame, first_year: int, step: int, mean_col: str, cov_col: str) -> DataFrame:
    ex = post.select("fold", "level", "node", "parent",
                     F.posexplode(_diagonal(mean_col, cov_col)).alias("_t", "_mv"))
    return ex.select("fold", "level", "node", "parent",
                     (F.lit(first_year) + F.col("_t") * F.lit(step)).cast("int").alias("year"),
                     F.col("_mv.m").alias("mean"), F.col("_mv.v").alias("variance"))


def decomposition(fit: dict, fold: int, first_year: int = 2000, step: int = 4) -> DataFrame:
    """Per level, node and training cycle: the node's own component and its
    cumulative error (log-odds means and variances, and points)."""
    post = fit["posterior"].where(F.col("fold") == fold)
    comp = _per_cycle(post, first_year, step, "comp_mean", "comp_cov")
    cum = _per_cycle(post, first_year, step, "mean", "cov").select(
        "fold", "level", "node", "year", F.col("mean").alias("cumulative_mean"),
        F.col("variance").alias("cumulative_variance"))
    out = comp.join(cum, ["fold", "level", "node", "year"]).where(F.col("year") < F.col("fold"))
    return out.select("level", "node", "parent", "year", "mean", "variance", "cumulative_mean",
                      "cumulative_variance", to_points("mean").alias("mean_pts"))


def forecasts(fit: dict, first_year: int = 2000, step: int = 4) -> DataFrame:
    """Per fold, level and node: the forecast of the fold's own cycle.

    ``mean``/``variance`` are the node's own component, ``cumulative_*``
    the whole error of the node (for units: the forecast error excluding
    house effects, covariances between levels included).
    """
    post = fit["posterior"]
    comp = _per_cycle(post, first_year, step, "comp_mean", "comp_cov")
    cum = _per_cycle(post, first_year, step, "mean", "cov").select(
        "fold", "level", "node", "year", F.col("mean").alias("cumulative_mean"),
        F.col("variance").alias("cumulative_variance"))
    out = comp.join(cum, ["fold", "level", "node", "year"]).where(F.col("year") == F.col("fold"))
    return out.select("fold", "level", "node", "parent", "mean", "variance", "cumulative_mean",
                      "cumulative_variance")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda x, y: x + y)


def _times(row: Column, matrix: Column) -> Column:
    """A row vector times a square matrix that is stored row by row."""
    n = F.size(row)
    column = lambda i: F.transform(F.sequence(F.lit(0), n - 1), lambda k: F.element_at(matrix, k * n + i + 1))
    return F.transform(F.sequence(F.lit(0), n - 1), lambda i: _dot(row, column(i)))


def joint_forecasts(fit: dict) -> DataFrame:
    """Covariance and correlation of every two units' forecast errors, per fold.

    Given the path of their closest common ancestor in the tree, two units'
    errors are independent, and each follows that path by the product of the
    gains between them.  So their covariance is the ancestor's, seen through
    both products.  One row per fold and pair, ``state_a`` before ``state_b`` or
    equal to it in byte order.
    """
    post = fit["posterior"]
    n = F.sqrt(F.size("gain")).cast("int")
    units = post.where("level = 'state'").select(
        "fold", F.col("node").alias("state"), F.col("parent").alias("division"), F.element_at("cov", -1).alias("variance"),
        F.slice("gain", -n, n).alias("_row"))
    for level, above in (("division", "region"), ("region", "nation"), ("nation", None)):
        nodes = post.where(F.col("level") == level).select(
            "fold", F.col("node").alias(level), F.col("parent").alias(above or "_none"), F.col("cov").alias("_cov"), F.col("gain").alias("_gain"))
        units = (units.join(nodes, ["fold", level]).withColumn(f"_{level}", F.col("_row"))
                 .withColumn(f"_{level}_cov", _times(F.col("_row"), F.col("_cov")))
                 .withColumn("_row", _times(F.col("_row"), F.col("_gain"))).drop("_cov", "_gain", "_none"))
    a, b = units.alias("a"), units.alias("b")
    through = lambda level: _dot(F.col(f"a._{level}_cov"), F.col(f"b._{level}"))
    covariance = (F.when(F.col("a.state") == F.col("b.state"), F.col("a.variance"))
                  .when(F.col("a.division") == F.col("b.division"), through("division"))
                  .when(F.col("a.region") == F.col("b.region"), through("region")).otherwise(through("nation")))
    scale = F.sqrt(F.col("a.variance") * F.col("b.variance"))
    same = F.col("a.state") == F.col("b.state")
    return a.join(b, (F.col("a.fold") == F.col("b.fold")) & (F.col("a.state") <= F.col("b.state"))).select(
        F.col("a.fold").alias("fold"), F.col("a.state").alias("state_a"), F.col("b.state").alias("state_b"),
        covariance.alias("covariance"), F.when(same, F.lit(1.0)).otherwise(covariance / scale).alias("correlation"))


def compare_estimates(full: DataFrame, forecast: DataFrame) -> DataFrame:
    """Exceedance probability and residual moments from two estimate tables.

    ``full`` has (state, year, mean, variance) from the all-data fit,
    ``forecast`` (state, year, mean, variance) from the backtest.  Treating
    them as independent normals, ``p_bigger = Phi((m1 - m2)/sqrt(v1 + v2))``
    (the same on the points scale, which is monotone); the residual in
    points uses the points scale's slope at zero, 25.
    """
    f = full.select("state", "year", F.col("mean").alias("_m1"), F.col("variance").alias("_v1"))
    g = forecast.select("state", "year", F.col("mean").alias("_m2"), F.col("variance").alias("_v2"))
    j = f.join(g, ["state", "year"])
    sd = F.sqrt(F.col("_v1") + F.col("_v2"))
    return j.select("state", "year", F.col("_m1").alias("full_mean"), F.col("_m2").alias("forecast_mean"),
                    normal_cdf((F.col("_m1") - F.col("_m2")) / sd).alias("p_bigger"),
                    (F.lit(25.0) * (F.col("_m1") - F.col("_m2"))).alias("residual_pts"),
                    (F.lit(25.0) * sd).alias("residual_sd_pts"))


def forecast_coverage(full: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per forecast cycle, how often the all-data estimate falls inside the
    forecast's central 50% and 80% intervals.

    ``full`` and ``forecast`` have (state, year, mean, variance).  A unit
    counts when both tables hold its means and the forecast its variance;
    it is inside the central ``c`` interval when
    ``|m_full - m_forecast| <= z * sd_forecast``, ``z`` being the normal
    quantile of ``(1 + c) / 2``.  A calibrated forecast covers
    about half and four fifths of the units.  One aggregation per cycle.
    """
    f = full.select("state", "year", F.col("mean").alias("_m1"))
    g = forecast.select("state", "year", F.col("mean").alias("_m2"), F.col("variance").alias("_v2"))
    gap = F.abs(F.col("_m1") - F.col("_m2"))
    sd = F.sqrt(F.col("_v2"))
    inside50 = (gap <= F.lit(NORMAL_QUANTILES["q75"]) * sd).cast("int")
    inside80 = (gap <= F.lit(NORMAL_QUANTILES["q90"]) * sd).cast("int")
    both = f.join(g, ["state", "year"]).where(
        F.col("_m1").isNotNull() & F.col("_m2").isNotNull() & F.col("_v2").isNotNull())
    agg = both.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_units"), F.sum(inside50).alias("inside_50"),
        F.sum(inside80).alias("inside_80"))
    return agg.select(F.col("year").cast("int").alias("year"), F.col("n_units").cast("bigint").alias("n_units"),
                      F.col("inside_50").cast("bigint").alias("inside_50"),
                      F.col("inside_80").cast("bigint").alias("inside_80"),
                      (F.col("inside_50") / F.col("n_units")).alias("share_50"),
                      (F.col("inside_80") / F.col("n_units")).alias("share_80"))


def residual_bin_masses(compared: DataFrame, bins: int = 100) -> DataFrame:
    """Expected residual counts per cycle on equal bins shared by all cycles.

    Each state-cycle residual is a normal in points; its mass in bin
    ``(lo + (b-1)w, lo + bw]`` is a difference of normal CDFs.  The range
    covers every residual's mean +/- 4 sd (one two-number aggregate); each
    residual is spread over the bins with ``explode`` and summed per cycle.
    """
    rng = compared.agg(F.min(F.col("residual_pts") - 4 * F.col("residual_sd_pts")).alias("lo"),
                       F.max(F.col("residual_pts") + 4 * F.col("residual_sd_pts")).alias("hi")).first()
    if rng is None or rng["lo"] is None:
        return compared.select("year", F.lit(1).alias("bin"), F.lit(0.0).alias("lower"),
                               F.lit(0.0).alias("upper"), F.lit(0.0).alias("mass")).limit(0)
    lo, hi = float(rng["lo"]), float(rng["hi"])
    w = (hi - lo) / bins if hi > lo else 1.0
    ex = compared.select("year", "residual_pts", "residual_sd_pts",
                         F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lower = F.lit(lo) + (F.col("bin") - 1) * F.lit(w)
    upper = F.lit(lo) + F.col("bin") * F.lit(w)
    sd = F.col("residual_sd_pts")
    mass = normal_cdf((upper - F.col("residual_pts")) / sd) - normal_cdf((lower - F.col("residual_pts")) / sd)
    return ex.groupBy("year", "bin").agg(F.sum(mass).alias("mass")).select(
        "year", F.col("bin").cast("int").alias("bin"), (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"), "mass")
