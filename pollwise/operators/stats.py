"""Regression, smoothing and correlation summaries as tables.

Least-squares fits are reduced to their sufficient moments in one
aggregation (``regr_*`` functions, partial aggregation map-side); only the
resulting handful of coefficients is applied as literals, as a fitted
model's parameters are.  The local quadratic smoother first reduces the
observations to one row per distinct x (a cycle), so its work is bounded
by the number of cycles, not by the number of observations.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions.distributions import t_quantile, t_two_sided_p_col

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ols_moments(df: DataFrame, y: str, x: str) -> DataFrame:
    """One-row sufficient statistics of a pooled line of ``y`` on ``x``."""
    return df.agg(
        F.regr_count(y, x).alias("n"), F.regr_avgx(y, x).alias("mx"), F.regr_avgy(y, x).alias("my"),
        F.regr_sxx(y, x).alias("sxx"), F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy"))


def ols_summary(df: DataFrame, y: str, x: str) -> DataFrame:
    """Pooled least squares of ``y`` on ``x`` with intercept, rows with nulls dropped.

    One row: n, slope, intercept, standard errors, t values, two-sided
    p-values on n-2 degrees of freedom, r2, adjusted r2, residual standard
    error and F statistic.  Undefined statistics are null.
    """
    m = ols_moments(df, y, x)
    n, sxx, syy, sxy = F.col("n"), F.col("sxx"), F.col("syy"), F.col("sxy")
    dof = n - 2
    slope = F.when(sxx > 0, sxy / sxx)
    intercept = F.col("my") - slope * F.col("mx")
    rss = F.when(sxx > 0, F.greatest(syy - sxy * sxy / sxx, F.lit(0.0)))
    s2 = F.when(dof > 0, rss / dof)
    resid_se = F.sqrt(s2)
    slope_se = F.when(sxx > 0, F.sqrt(s2 / sxx))
    intercept_se = F.when(sxx > 0, F.sqrt(s2 * (F.lit(1.0) / n + F.col("mx") * F.col("mx") / sxx)))
    r2 = F.when(syy > 0, F.lit(1.0) - rss / syy)
    base = m.select(
        "n", slope.alias("slope"), intercept.alias("intercept"),
        slope_se.alias("slope_se"), intercept_se.alias("intercept_se"),
        r2.alias("r2"), resid_se.alias("residual_se"), dof.alias("_dof"), rss.alias("_rss"),
        syy.alias("_syy"))
    t_slope = F.try_divide(F.col("slope"), F.when(F.col("slope_se") > 0, F.col("slope_se")))
    t_int = F.try_divide(F.col("intercept"), F.when(F.col("intercept_se") > 0, F.col("intercept_se")))
    adj = F.when(F.col("_dof") > 0, F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (F.col("n") - 1) / F.col("_dof"))
    fstat = F.when((F.col("_dof") > 0) & (F.col("_rss") > 0),
                   (F.col("_syy") - F.col("_rss")) / (F.col("_rss") / F.col("_dof")))
    withs = base.select("*", t_slope.alias("slope_t"), t_int.alias("intercept_t"))
    return withs.select(
        F.col("n").cast("bigint").alias("n"), "slope", "intercept", "slope_se", "intercept_se",
        "slope_t", "intercept_t",
        F.when(F.col("_dof") > 0, t_two_sided_p_col(F.col("slope_t"), F.col("_dof"))).alias("slope_p"),
        F.when(F.col("_dof") > 0, t_two_sided_p_col(F.col("intercept_t"), F.col("_dof"))).alias("intercept_p"),
        "r2", adj.alias("adj_r2"), "residual_se", fstat.alias("f_stat"))


def linear_trend(df: DataFrame, x: str, y: str, level: float = 0.95) -> DataFrame:
    """Pooled line of ``y`` on ``x`` with a confidence band, at each distinct x.

    ``se = s*sqrt(1/n + (x - mean x)^2/Sxx)``; the band uses the Student t
    quantile on n-2 degrees of freedom.  se and the band are null when
    n < 3 or Sxx = 0.
    """
    mo = ols_moments(df, y, x).first()
    n = int(mo["n"] or 0)
    xs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(x).alias("_x")).distinct()
    if n == 0:
        return xs.select(F.col("_x").cast("int").alias(x), *[F.lit(None).cast("double").alias(c)
                                                             for c in ("fit", "se", "lower", "upper")])
    sxx, syy, sxy, mx, my = (float(mo[k]) for k in ("sxx", "syy", "sxy", "mx", "my"))
    slope = sxy / sxx if sxx > 0 else None
    intercept = my - slope * mx if slope is not None else None
    band = n >= 3 and sxx > 0
    s = math.sqrt(max(syy - sxy * sxy / sxx, 0.0) / (n - 2)) if band else None
    tq = t_quantile(0.5 + level / 2.0, n - 2) if band else None
    fit = (F.lit(intercept) + F.lit(slope) * F.col("_x")) if slope is not None else F.lit(None).cast("double")
    if band:
        se = F.lit(s) * F.sqrt(F.lit(1.0 / n) + F.pow(F.col("_x") - F.lit(mx), 2) / F.lit(sxx))
    else:
        se = F.lit(None).cast("double")
    out = xs.select(F.col("_x").cast("int").alias(x), fit.alias("fit"), se.alias("se"))
    return out.select(x, "fit", "se", (F.col("fit") - F.lit(tq) * F.col("se")).alias("lower"),
                      (F.col("fit") + F.lit(tq) * F.col("se")).alias("upper"))


def local_quadratic(df: DataFrame, x: str, y: str, span: float = 0.75) -> DataFrame:
    """Local quadratic regression with tricube weights, at each distinct x.

    For target ``x0``: ``q = floor(span*n)``, ``D`` the q-th smallest
    ``|x_i - x0|``, weights ``(1 - (d/D)^3)^3`` for ``d < D``; the fit is
    the constant term of the weighted quadratic in ``x - x0``.  Null when
    fewer than three distinct x carry weight or q < 3.

    Observations are first reduced to (x, count, sum y) per distinct x (one
    row per cycle).  Target-by-x pairs of that bounded table are generated
    with ``explode``; windows and sums then run over at most cycles^2 rows.
    """
    obs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    per_x = obs.groupBy(F.col(x).cast("double").alias("_x")).agg(
        F.count(F.lit(1)).cast("double").alias("_c"), F.sum(F.col(y).cast("double")).alias("_sy"))
    packed = per_x.agg(F.collect_list(F.struct("_x", "_c", "_sy")).alias("_pts"))
    pairs = (packed.select(F.explode("_pts").alias("_t"), "_pts")
             .select(F.col("_t._x").alias("x0"), F.explode("_pts").alias("_p"))
             .select("x0", F.col("_p._x").alias("_x"), F.col("_p._c").alias("_c"), F.col("_p._sy").alias("_sy")))
    by_target = Window.partitionBy("x0")
    near = Window.partitionBy("x0").orderBy("_d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pairs = (pairs.withColumn("_d", F.abs(F.col("_x") - F.col("x0")))
             .withColumn("_q", F.floor(F.sum("_c").over(by_target) * F.lit(span)))
             .withColumn("_cum", F.sum("_c").over(near)))
    pairs = pairs.withColumn("_span_d", F.min(F.when(F.col("_cum") >= F.col("_q"), F.col("_d"))).over(by_target))
    d, big_d = F.col("_d"), F.col("_span_d")
    w = (F.when(big_d == 0, F.when(d == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
         .when(d < big_d, F.pow(F.lit(1.0) - F.pow(d / big_d, 3), 3))
         .otherwise(F.lit(0.0)))
    dx = F.col("_x") - F.col("x0")
    weighted = pairs.select("x0", "_q", w.alias("_w"), dx.alias("_dx"), "_c", "_sy")
    wc, wy, dxc = F.col("_w") * F.col("_c"), F.col("_w") * F.col("_sy"), F.col("_dx")
    sums = weighted.groupBy("x0").agg(
        *[F.sum(wc * F.pow(dxc, k)).alias(f"s{k}") for k in range(5)],
        *[F.sum(wy * F.pow(dxc, k)).alias(f"t{k}") for k in range(3)],
        F.sum(F.when(F.col("_w") > 0, 1).otherwise(0)).alias("_npos"), F.max("_q").alias("_q"))

    def det3(a, b, c, d_, e, f, g, h, i):
        return a * (e * i - f * h) - b * (d_ * i - f * g) + c * (d_ * h - e * g)

    s0, s1, s2, s3, s4 = (F.col(f"s{k}") for k in range(5))
    t0, t1, t2 = (F.col(f"t{k}") for k in range(3))
    solved = sums.select("x0", "_npos", "_q",
                         det3(s0, s1, s2, s1, s2, s3, s2, s3, s4).alias("_det"),
                         det3(t0, s1, s2, t1, s2, s3, t2, s3, s4).alias("_num"))
    ok = (F.col("_npos") >= 3) & (F.col("_q") >= 3) & (F.col("_det") != 0)
    return solved.select(F.col("x0").cast("int").alias(x),
                         F.when(ok, F.col("_num") / F.col("_det")).alias("fit"))


def local_quadratic_band(df: DataFrame, x: str, y: str, span: float = 0.75, level: float = 0.95) -> DataFrame:
    """:func:`local_quadratic` with its standard error and confidence band.

    The fit is a weighted sum of the observations (Cleveland and Devlin, 1988);
    the sums of its squared coefficients give the effective degrees of freedom
    ``df``, not rounded.  All but ``fit`` are null if a fit is, or if no variation is
    left.  Observations of one x have equal coefficients, so three sums for each
    distinct x are all that a task needs.
    """
    value = F.col(y).cast("double")
    per_x = df.where(F.col(x).isNotNull() & value.isNotNull()).groupBy(F.col(x).cast("int").alias("x")).agg(
        F.count("*").alias("n"), F.sum(value).alias("sum"), F.sum(value * value).alias("squares"))

    def band(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("x", ignore_index=True)
        at, n = rows["x"].to_numpy(float), rows["n"].to_numpy(float)
        share = np.full((len(at), len(at)), np.nan)  # one observation's part in the fit at each x
        q = int(np.floor(span * n.sum()))
        for i, target in enumerate(at):
            d = np.abs(at - target)
            order = np.argsort(d, kind="stable")
            reach = d[order][np.searchsorted(np.cumsum(n[order]), q)] if q else 0.0
            w = np.where(d < reach, (1 - (d / reach) ** 3) ** 3, 0.0) if reach else (d == 0).astype(float)
            if q >= 3 and (w > 0).sum() >= 3:
                powers = (at - target)[:, None] ** np.arange(3)
                share[i] = w * (powers @ np.linalg.solve(powers.T @ (powers * (w * n)[:, None]), [1.0, 0.0, 0.0]))
        out = pd.DataFrame({x: rows["x"], "fit": share @ rows["sum"]})
        both = share + share.T - (share * n) @ share.T
        pairs = np.outer(n, n)
        d1 = n.sum() - 2 * (n * np.diag(share)).sum() + (pairs * share ** 2).sum()
        d2 = n.sum() - 2 * (n * np.diag(both)).sum() + (pairs * both ** 2).sum()
        if np.isfinite(d1) and d1 > 1e-9 * n.sum():
            left = (rows["squares"] - 2 * out["fit"] * rows["sum"] + n * out["fit"] ** 2).sum()
            out["se"] = np.sqrt(max(left, 0.0) / d1 * (share ** 2 * n).sum(axis=1))
            out["df"] = d1 ** 2 / d2
            reach = t_quantile(0.5 + level / 2, d1 ** 2 / d2) * out["se"]
            out["lower"], out["upper"] = out["fit"] - reach, out["fit"] + reach
        return out.reindex(columns=[x, "fit", "se", "df", "lower", "upper"])

    found = per_x.withColumn("all", F.lit(1)).groupBy("all").applyInPandas(
        lambda rows: band(rows), f"{x} int, fit double, se double, df double, lower double, upper double")
    return found.select(x, *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("fit", "se", "df", "lower", "upper")])


def cycle_pair_correlation(values: DataFrame, group: str, unit: str, time: str, value: str) -> DataFrame:
    """Per group, the Pearson correlation of unit values between each two cycles.

    Each (group, unit) series has at most one value per cycle, a
    parameter-sized vector; it is gathered into an array and its cycle
    pairs generated with ``explode``, then the pairs are aggregated per
    (group, cycle pair) with partial aggregation.  Every two cycles of a group
    have a row, with ``n_pairs`` 0 if no unit has both.  Correlation is null
    when fewer than two units pair up or a side has zero variance.
    """
    cycles = values.groupBy(group).agg(F.sort_array(F.collect_set(time)).alias("_t"))
    every = cycles.select(group, F.explode(F.flatten(F.transform("_t", lambda a: F.transform(
        F.filter("_t", lambda b: b > a), lambda b: F.struct(a.alias("ta"), b.alias("tb")))))).alias("_c")).select(
        group, "_c.ta", "_c.tb")
    series = values.groupBy(group, unit).agg(
        F.sort_array(F.collect_list(F.struct(F.col(time).alias("t"), F.col(value).alias("v")))).alias("_s"))
    pairs = F.flatten(F.transform("_s", lambda a: F.transform(
        F.filter("_s", lambda b: b["t"] > a["t"]),
        lambda b: F.struct(a["t"].alias("ta"), b["t"].alias("tb"), a["v"].alias("va"), b["v"].alias("vb")))))
    exploded = series.select(group, F.explode(pairs).alias("_p")).select(
        group, "_p.ta", "_p.tb", "_p.va", "_p.vb")
    agg = exploded.groupBy(group, "ta", "tb").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.covar_pop("va", "vb").alias("_cab"),
        F.var_pop("va").alias("_sa"), F.var_pop("vb").alias("_sb"))
    agg = every.join(agg, [group, "ta", "tb"], "left").fillna(0, ["n_pairs"])
    ok = (F.col("n_pairs") >= 2) & (F.col("_sa") > 0) & (F.col("_sb") > 0)
    r = F.col("_cab") / F.sqrt(F.col("_sa") * F.col("_sb"))
    return agg.select(group, F.col("ta").cast("int").alias(f"{time}_a"), F.col("tb").cast("int").alias(f"{time}_b"),
                      F.col("n_pairs").cast("bigint").alias("n_pairs"),
                      F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("correlation"))


def previous_cycle(df: DataFrame, keys: list[str], time: str, value: str, step: int = 4,
                   name: str = "prev") -> DataFrame:
    """Attach the value of the same key exactly one cycle earlier (else null).

    An equi-join on (keys, time - step) instead of a window: a key with
    many rows is not forced into one task.
    """
    prev = df.select(*keys, (F.col(time) + F.lit(step)).alias(time), F.col(value).alias(name))
    return df.join(prev, [*keys, time], "left")


def pivot_cycles(df: DataFrame, rows: list[str], time: str, value: str, years: list[int],
                 prefix: str = "y") -> DataFrame:
    """Rows x cycles table with one column per listed cycle, null where absent."""
    piv = df.groupBy(*rows).pivot(time, years).agg(F.first(value))
    return piv.select(*rows, *[F.col(f"`{y}`").cast("double").alias(f"{prefix}{y}") for y in years])

