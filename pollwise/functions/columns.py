"""Column expressions used across the library.

All of these are native Spark expressions, so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard normal quantiles of the five reported probabilities
# (0.1, 0.25, 0.5, 0.75, 0.9).
NORMAL_QUANTILES = {
    "q10": -1.2815516,
    "q25": -0.6744898,
    "q50": 0.0,
    "q75": 0.6744898,
    "q90": 1.2815516,
}

# Polynomial coefficients b1..b5 of the normal tail approximation 26.2.17 in
# Abramowitz and Stegun.
NORMAL_TAIL = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)

QUANTILE_PROBS = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9}


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def logit(p: Column | str) -> Column:
    """Log-odds ``ln(p/(1-p))`` of a share given as a fraction."""
    p = col(p)
    return F.log(p / (F.lit(1.0) - p))


def inv_logit(x: Column | str) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(x)))


def to_points(x: Column | str) -> Column:
    """A log-odds error in percentage points, measured at a 50% share."""
    return F.lit(100.0) * (inv_logit(x) - F.lit(0.5))


def log1p_exp(x: Column | str) -> Column:
    """``ln(1 + exp(x))`` without overflow for large ``x``."""
    x = col(x)
    return F.when(x > 0, x + F.log1p(F.exp(-x))).otherwise(F.log1p(F.exp(x)))


def normal_pdf(x: Column | str) -> Column:
    x = col(x)
    return F.exp(-x * x / 2.0) / F.lit(2.5066282746310002)


def normal_cdf(x: Column | str) -> Column:
    """Standard normal CDF (Abramowitz and Stegun 26.2.17, error < 7.5e-8)."""
    x = col(x)
    ax = F.abs(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.2316419) * ax)
    poly = F.lit(0.0)
    for b in reversed(NORMAL_TAIL):
        poly = t * (F.lit(b) + poly)
    upper = normal_pdf(ax) * poly
    return F.when(x >= 0, F.lit(1.0) - upper).otherwise(upper)


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """``a / b``, null where ``b`` is zero or either side is null."""
    return F.try_divide(col(a), col(b))


def cycle_number(year: Column | str, first_year: int = 2000, step: int = 4) -> Column:
    """1-based cycle number of an election year."""
    return ((col(year) - F.lit(first_year)) / F.lit(step)).cast("int") + F.lit(1)


def trimmed(c: Column | str) -> Column:
    """Text with leading and trailing white space removed; inner text kept."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def utc_day(c: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(c)) / 86400).cast("int"))
