"""Pollster-cycle-state cells: the unit every estimator works on.

All polls of one pollster in one state and cycle share one linear
predictor, so summing their counts loses nothing.  Reducing polls to
cells first is the main scale lever: every estimator afterwards costs by
cells, not polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEYS = ["pollster", "year", "state"]


def cell_errors(counts: DataFrame) -> DataFrame:
    """Observed log-odds error ``z`` and sampling variance ``v`` per cell.

    ``z = ln((y+.5)/(n-y+.5)) - logit(outcome)``, ``v = 1/(y+.5) + 1/(n-y+.5)``
    from the summed counts.  A cell whose polls disagree on the true
    outcome is left out.  Positive ``z`` means the polls overstate the
    Democratic share.
    """
    g = counts.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.sum("y").alias("y"), F.sum("n").alias("n"),
        F.min("outcome").alias("outcome"), F.max("outcome").alias("_outcome_hi"))
    g = g.where(F.col("outcome") == F.col("_outcome_hi"))
    y, n, o = F.col("y"), F.col("n"), F.col("outcome")
    z = F.log((y + 0.5) / (n - y + 0.5)) - F.log(o / (F.lit(1.0) - o))
    v = F.lit(1.0) / (y + 0.5) + F.lit(1.0) / (n - y + 0.5)
    return g.select(*CELL_KEYS, "n_polls", F.col("y").cast("bigint").alias("y"),
                    F.col("n").cast("bigint").alias("n"), "outcome", z.alias("z"), v.alias("v"))


def backtest_training_cells(cells: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Cells stacked once per backtest cutoff they may train: ``year < cutoff``.

    Each cell is copied to the cutoffs after its year with ``explode`` of
    a filtered literal array, so no join or cartesian product is planned,
    and a row at or after a cutoff can never reach that fold.
    """
    folds = F.filter(F.array(*[F.lit(int(c)) for c in cutoffs]), lambda c: c > F.col("year"))
    return cells.select(F.explode(folds).alias("cutoff"), *cells.columns).select(
        F.col("cutoff").cast("int").alias("cutoff"), "pollster", "year", "state", "y", "n", "z", "v")


CELL_ERRORS_SQL = """
SELECT pollster, year, state, count(*) AS n_polls, CAST(sum(y) AS BIGINT) AS y,
       CAST(sum(n) AS BIGINT) AS n, min(outcome) AS outcome,
       ln((sum(y) + 0.5) / (sum(n) - sum(y) + 0.5)) - ln(min(outcome) / (1 - min(outcome))) AS z,
       1 / (sum(y) + 0.5) + 1 / (sum(n) - sum(y) + 0.5) AS v
FROM ({counts}) GROUP BY pollster, year, state HAVING min(outcome) = max(outcome)
"""

BACKTEST_TRAINING_CELLS_SQL = """
SELECT CAST(c.cutoff AS INTEGER) AS cutoff, pollster, year, state, y, n, z, v
FROM ({cells}) e JOIN (VALUES (2008), (2012), (2016), (2020)) AS c(cutoff) ON e.year < c.cutoff
"""
