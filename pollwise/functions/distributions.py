"""Normal and Student t probabilities as NumPy functions.

Spark SQL has no t distribution, so the t probabilities run as Arrow-batched pandas
UDFs over the (few) rows of a regression summary.  The regularized
incomplete beta function is evaluated by its continued fraction
(modified Lentz method), in NumPy, without SciPy.
"""

from __future__ import annotations

import sys

import math

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from pollwise.functions.columns import NORMAL_TAIL

# Ship this module's Python helpers with the UDFs by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_cdf_array(x: np.ndarray) -> np.ndarray:
    """Standard normal CDF of every element (error < 7.5e-8)."""
    t, poly = 1.0 / (1.0 + 0.2316419 * np.abs(x)), 0.0
    for b in reversed(NORMAL_TAIL):
        poly = t * (b + poly)
    upper = np.exp(-x * x / 2.0) / 2.5066282746310002 * poly
    return np.where(x >= 0, 1.0 - upper, upper)


def _betacf(a: float, b: float, x: float, max_iter: int = 300, eps: float = 1e-15) -> float:
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, max_iter + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_front) * _betacf(a, b, x) / a
    return 1.0 - math.exp(log_front) * _betacf(b, a, 1.0 - x) / b


def t_two_sided_p(t: float, dof: float) -> float:
    """P(|T| >= |t|) for Student t with ``dof`` degrees of freedom."""
    if t is None or dof is None or not np.isfinite(t) or dof <= 0:
        return float("nan")
    return betainc(dof / 2.0, 0.5, dof / (dof + t * t))


def t_cdf(t: float, dof: float) -> float:
    p = 0.5 * t_two_sided_p(t, dof)
    return 1.0 - p if t >= 0 else p


def t_quantile(prob: float, dof: float) -> float:
    """Quantile of Student t, by bisection on the CDF."""
    if dof is None or dof <= 0 or not (0.0 < prob < 1.0):
        return float("nan")
    if prob == 0.5:
        return 0.0
    lo, hi = -1.0, 1.0
    while t_cdf(lo, dof) > prob:
        lo *= 2.0
    while t_cdf(hi, dof) < prob:
        hi *= 2.0
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_cdf(mid, dof) < prob:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-13 * max(1.0, abs(mid)):
            break
    return 0.5 * (lo + hi)


@pandas_udf(T.DoubleType())
def _t_p_udf(t: pd.Series, dof: pd.Series) -> pd.Series:
    out = [t_two_sided_p(float(a), float(b)) if pd.notna(a) and pd.notna(b) else np.nan
           for a, b in zip(t, dof)]
    return pd.Series(out, dtype="float64")


def _nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def t_two_sided_p_col(t: Column, dof: Column) -> Column:
    """Two-sided Student t p-value as a column; null where undefined."""
    return _nan_to_null(_t_p_udf(t.cast("double"), dof.cast("double")))


def gamma_p(a: float, x: float) -> float:
    """Regularized lower incomplete gamma function P(a, x)."""
    if x <= 0.0:
        return 0.0
    front = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1.0:
        term = total = 1.0 / a
        k = a
        while term > total * 1e-15:
            k += 1.0
            term *= x / k
            total += term
        return min(1.0, front * total)
    # Continued fraction of the upper function (modified Lentz method).
    b = x + 1.0 - a
    c, d = 1e300, 1.0 / b
    h, i = d, 0
    while True:
        i += 1
        b += 2.0
        step = i * (a - i)
        d = 1.0 / (step * d + b)
        c = b + step / c
        h *= c * d
        if abs(c * d - 1.0) < 1e-14:
            return 1.0 - front * h


@pandas_udf(T.DoubleType())
def _chi_square_udf(x: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([gamma_p(k / 2.0, v / 2.0) if pd.notna(v) and k > 0 else np.nan for v, k in zip(x, dof)], dtype="float64")


def chi_square_cdf_col(x: Column, dof: Column) -> Column:
    """P(X <= x) for a chi-square variable as a column; null where undefined."""
    return _nan_to_null(_chi_square_udf(x.cast("double"), dof.cast("double")))
