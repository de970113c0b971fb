"""The derived tables of one input folder, built lazily and shared.

``Inputs(spark, root)`` reads the five input tables of a folder with their
declared schemas and derives the clean polls, counts, cells and estimates
on first use.  Each attribute is a lazy DataFrame; nothing runs until a
result is written or collected, so Catalyst sees each whole plan and
prunes and pushes down through it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pollwise.operators import cells as cells_ops
from pollwise.operators import cleaning, correlation, counts, draws, effects, keys
from pollwise.sources import tables

# Election cycles covered by the panel.
FIRST_YEAR = 2000
LAST_YEAR = 2020
STEP = 4
N_CYCLES = (LAST_YEAR - FIRST_YEAR) // STEP + 1
BACKTEST_CUTOFFS = [2008, 2012, 2016, 2020]
VOTE_ORDER_YEAR = 2020


class Inputs:
    """Lazily derived tables of one folder of input tables."""

    def __init__(self, spark: SparkSession, root: str, s: float = effects.S_PRIOR,
                 sigma_zeta: float = effects.SIGMA_ZETA):
        self.spark = spark
        self.root = root
        self.s = s
        self.sigma_zeta = sigma_zeta

    # raw inputs ---------------------------------------------------------
    @cached_property
    def polls(self) -> DataFrame:
        return tables.read_polls(self.spark, self.root)

    @cached_property
    def state_map(self) -> DataFrame:
        return tables.read_state_map(self.spark, self.root)

    @cached_property
    def vote_returns(self) -> DataFrame:
        return tables.read_vote_returns(self.spark, self.root)

    @cached_property
    def fit_draws(self) -> DataFrame:
        return tables.read_state_fit_draws(self.spark, self.root)

    @cached_property
    def forecast_draws(self) -> DataFrame:
        return tables.read_forecast_draws(self.spark, self.root)

    # dimensions ---------------------------------------------------------
    @cached_property
    def n_units(self) -> int:
        """Number of units in the unit map (one scalar on the driver)."""
        return self.state_map.count()

    @cached_property
    def grid(self) -> DataFrame:
        return keys.panel_grid(self.state_map, self.n_units, FIRST_YEAR, LAST_YEAR, STEP)

    @cached_property
    def vote_order(self) -> DataFrame:
        return counts.state_vote_order(self.vote_returns, VOTE_ORDER_YEAR)

    # polls --------------------------------------------------------------
    @cached_property
    def classified(self) -> DataFrame:
        return cleaning.classify_polls(self.polls, self.state_map)

    @cached_property
    def clean(self) -> DataFrame:
        return cleaning.clean_from_classified(self.classified)

    @cached_property
    def quarantine(self) -> DataFrame:
        return cleaning.quarantine_from_classified(self.classified)

    @cached_property
    def counts(self) -> DataFrame:
        return counts.poll_counts(self.clean)

    @cached_property
    def cells(self) -> DataFrame:
        return cells_ops.cell_errors(self.counts)

    # estimates ----------------------------------------------------------
    @cached_property
    def state_errors(self) -> DataFrame:
        return effects.state_cycle_errors(self.cells, self.grid, self.s, self.sigma_zeta)

    @cached_property
    def house_effects(self) -> DataFrame:
        return effects.house_effects(self.cells, self.state_errors, self.sigma_zeta)

    @cached_property
    def intervals(self) -> DataFrame:
        return effects.normal_intervals(self.house_effects, ["pollster", "year", "state"])

    @cached_property
    def pollster_cycle_effects(self) -> DataFrame:
        return effects.pollster_cycle_effects(self.cells)

    @cached_property
    def cell_total_errors(self) -> DataFrame:
        return effects.cell_total_errors(self.cells)

    @cached_property
    def loadings(self) -> DataFrame:
        scales = effects.state_error_scale(self.cells, self.grid, self.sigma_zeta)
        return correlation.error_loadings(self.state_errors, scales)

    # draws --------------------------------------------------------------
    @cached_property
    def labelled_draws(self) -> DataFrame:
        return draws.labelled_state_draws(self.fit_draws, self.state_map, FIRST_YEAR, STEP)

    @cached_property
    def state_draws(self) -> DataFrame:
        return draws.state_draws_long(self.fit_draws, self.state_map, FIRST_YEAR, STEP)

    @cached_property
    def forecast_draws_long(self) -> DataFrame:
        return draws.forecast_draws_long(self.forecast_draws, self.state_map)

    @cached_property
    def comparison(self) -> DataFrame:
        return draws.forecast_comparison(self.state_draws, self.forecast_draws_long)
