"""One runnable function per named table, each taking ``(spark, root)``.

``root`` is a folder holding the input tables as ``<name>.parquet``.  Each
function returns a lazy DataFrame with the table's documented columns;
tables whose job includes writing results write them under the session's
shared work folder (``spark.checkpoint.dir``) first and return the rows
read back.  Every parameter defaults to the setting the reports use.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.operators import cells as cells_ops
from pollwise.functions.columns import to_points
from pollwise.operators import cleaning, correlation, counts, draws, effects, hierarchy, keys, races, stats, tree_model
from pollwise.plans.inputs import BACKTEST_CUTOFFS, FIRST_YEAR, LAST_YEAR, N_CYCLES, STEP, Inputs
from pollwise.session import read_marker, work_path, write_marker
from pollwise.sources import schemas, store, tables
from pollwise.streaming import feeds

MIN_CYCLES_HISTORY = 5
MIN_STATES_REPORT = 40
MIN_CYCLES_CONSISTENCY = 4


def new_dir(spark: SparkSession, *parts: str) -> str:
    """An output folder of this run alone, so results of others stay readable."""
    return work_path(spark, "runs", *parts, unique=True)


def output_dir(spark: SparkSession, root: str, *parts: str) -> str:
    """Stable output folder for results derived from input folder ``root``."""
    digest = hashlib.sha1(root.encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "out", digest, *parts)


def input_state(spark: SparkSession, root: str) -> str:
    """Tells whether a folder's polls, units or results have changed: a digest
    of their files' names, sizes and times."""
    found = []
    for name in ("polls", "state_map", "vote_returns"):
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .load(tables.table_path(root, name)).select("path", "length", "modificationTime"))
        found.append(files.agg(F.sum(F.shiftright(F.xxhash64("path", "length", "modificationTime"), 20)),
                               F.count("*")).first())
    return hashlib.sha1(repr([tuple(f) for f in found]).encode()).hexdigest()


# ----------------------------------------------------------------- polls

def load_polls(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Typed poll rows as stored, written partitioned by year and read back."""
    typed = tables.load_polls(spark, tables.table_path(root, "polls") if fmt == "parquet" else root, fmt)
    path = new_dir(spark, "polls_by_year")
    tables.write_table(typed, path, partition_by=["year"])
    return spark.read.schema(schemas.POLLS).parquet(path).select(*schemas.POLL_COLUMNS)


def clean_polls(spark: SparkSession, root: str) -> DataFrame:
    """Current valid version of every poll; rejects go to the quarantine partition."""
    path = new_dir(spark, "validated")
    tables.write_validated(Inputs(spark, root).classified, path)
    return tables.read_validated(spark, path, "clean")


def poll_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Polls whose current version fails validation, written beside the clean polls."""
    path = new_dir(spark, "validated")
    tables.write_validated(Inputs(spark, root).classified, path)
    return tables.read_validated(spark, path, "quarantine")


def duplicate_poll_report(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.duplicate_poll_report(Inputs(spark, root).polls)


def final_window_polls(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.final_window_polls(Inputs(spark, root).clean)


def herding_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether the last polls of each race agree more than chance allows."""
    return races.herding_check(counts.poll_counts(cleaning.final_window_polls(Inputs(spark, root).clean)))


def poll_counts(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).counts


def two_party_share(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return counts.two_party_share(inp.vote_returns, inp.state_map)


def state_vote_order(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).vote_order


def panel_grid(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).grid


def unit_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return keys.unit_hierarchy(inp.state_map, inp.clean)


def state_poll_coverage(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return counts.state_poll_coverage(inp.clean, inp.grid)


def approx_pollster_counts(spark: SparkSession, root: str) -> DataFrame:
    return counts.approx_pollster_counts(Inputs(spark, root).clean)


def pollster_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return counts.pollster_accuracy(Inputs(spark, root).clean)


def regular_pollster_states(spark: SparkSession, root: str, k: int = MIN_CYCLES_HISTORY) -> DataFrame:
    return counts.regular_pollster_states(Inputs(spark, root).clean, k)


def poll_group_sizes(spark: SparkSession, root: str) -> DataFrame:
    return counts.poll_group_sizes(Inputs(spark, root).clean)


def multi_state_pollsters(spark: SparkSession, root: str) -> DataFrame:
    """Polls of pollster-cycles with several states; the counts are written once for all steps."""
    polls = tables.write_and_reload(spark, Inputs(spark, root).counts, new_dir(spark, "poll_counts"))
    return counts.multi_state_pollsters(polls)


def prepare_polls(spark: SparkSession, root: str) -> DataFrame:
    """The model-ready poll table, written for the model jobs and read back."""
    inp = Inputs(spark, root)
    prepared = counts.prepare_polls(inp.clean, inp.state_map, inp.n_units)
    return tables.write_and_reload(spark, prepared, new_dir(spark, "prepared_polls"))


def dimension_sizes(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return counts.dimension_sizes(counts.prepare_polls(inp.clean, inp.state_map, inp.n_units))


# ----------------------------------------------------------------- cells

def cell_errors(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).cells


def backtest_training_cells(spark: SparkSession, root: str, cutoffs: list[int] | None = None) -> DataFrame:
    return cells_ops.backtest_training_cells(Inputs(spark, root).cells, cutoffs or BACKTEST_CUTOFFS)


# ------------------------------------------------------------- estimates

def state_cycle_errors(spark: SparkSession, root: str) -> DataFrame:
    """Unit-cycle errors, saved to the estimates store under ``mu_matrix``."""
    inp = Inputs(spark, root)
    found = tables.write_and_reload(spark, inp.state_errors, new_dir(spark, "state_cycle_errors"))
    store.save_family(spark, found.withColumn("pollster", F.lit(None)), new_dir(spark, "estimates"), "mu_matrix",
                      {"s": inp.s, "sigma_zeta": inp.sigma_zeta})
    return found


def house_effects(spark: SparkSession, root: str) -> DataFrame:
    """House effects, saved to the estimates store under ``zeta``."""
    inp = Inputs(spark, root)
    path = new_dir(spark, "estimates")
    store.save_family(spark, inp.house_effects, path, "zeta", {"s": inp.s, "sigma_zeta": inp.sigma_zeta})
    return store.load_estimates(spark, path, "zeta").drop("parameter")


def estimates_store(spark: SparkSession, root: str) -> DataFrame:
    """Save both estimate families to the store and read them back."""
    inp = Inputs(spark, root)
    path = new_dir(spark, "estimates_store")
    store.save_estimates(spark, {
        "mu_matrix": inp.state_errors.select(F.lit(None).cast("string").alias("pollster"),
                                             "year", "state", "mean", "variance"),
        "zeta": inp.house_effects}, path, {"s": inp.s, "sigma_zeta": inp.sigma_zeta})
    return store.load_estimates(spark, path)


def estimate_intervals(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).intervals


def house_effect_history(spark: SparkSession, root: str, min_cycles: int = MIN_CYCLES_HISTORY) -> DataFrame:
    inp = Inputs(spark, root)
    report = effects.house_effect_history(inp.intervals, inp.house_effects, min_cycles)
    return tables.write_and_reload(spark, report, new_dir(spark, "house_effect_history"))


def house_effect_by_state(spark: SparkSession, root: str, min_states: int = MIN_STATES_REPORT) -> DataFrame:
    inp = Inputs(spark, root)
    report = effects.house_effect_by_state(inp.intervals, inp.house_effects, inp.vote_order, min_states)
    return tables.write_and_reload(spark, report, new_dir(spark, "house_effect_by_state"))


def state_error_intervals(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return effects.state_error_intervals(inp.state_errors, inp.vote_order)


def score_polls(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return effects.score_polls(inp.counts, inp.state_errors, inp.house_effects)


def ar1_paths(spark: SparkSession, root: str, rho: float = 0.5) -> DataFrame:
    se = Inputs(spark, root).state_errors.select("state", "year", F.col("mean").alias("shock"))
    return effects.ar1_paths(se, rho)


def state_error_scale(spark: SparkSession, root: str) -> DataFrame:
    inp = Inputs(spark, root)
    return effects.state_error_scale(inp.cells, inp.grid, inp.sigma_zeta)


def pollster_cycle_effects(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).pollster_cycle_effects


def pollster_cycle_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Five quantiles of each multi-state pollster-cycle's bias and spread."""
    return effects.pollster_cycle_quantiles(Inputs(spark, root).cells)


def cell_total_errors(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).cell_total_errors


def pollster_bias_glm(spark: SparkSession, root: str) -> DataFrame:
    return effects.pollster_bias_glm(Inputs(spark, root).counts)


# ---------------------------------------------------- pollster consistency

def _consistency_values(inp: Inputs, min_cycles: int) -> DataFrame:
    cte = inp.cell_total_errors
    pairs = (cte.groupBy("pollster", "state").agg(F.count_distinct("year").alias("_y"))
             .where(F.col("_y") >= min_cycles).select("pollster", "state"))
    return cte.join(pairs, ["pollster", "state"], "left_semi")


def pollster_consistency(spark: SparkSession, root: str, min_cycles: int = MIN_CYCLES_CONSISTENCY) -> DataFrame:
    vals = _consistency_values(Inputs(spark, root), min_cycles)
    return stats.cycle_pair_correlation(vals, "pollster", "state", "year", "mean")


def cycle_pivot(spark: SparkSession, root: str, min_cycles: int = MIN_CYCLES_CONSISTENCY) -> DataFrame:
    vals = _consistency_values(Inputs(spark, root), min_cycles)
    years = list(range(FIRST_YEAR, LAST_YEAR + 1, STEP))
    return stats.pivot_cycles(vals, ["pollster", "state"], "year", "mean", years)


def single_pollster_correlation(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """The cycle-by-cycle correlations of the ``n``-th pollster in name order.

    The first ``n`` distinct names are an exact top-n (each partition keeps
    its own ``n`` smallest, one task merges them); the last of them is the
    chosen pollster, and none is chosen when fewer than ``n`` exist.
    """
    cons = pollster_consistency(spark, root)
    first_n = cons.select("pollster").distinct().orderBy("pollster").limit(n)
    chosen = (first_n.agg(F.max("pollster").alias("pollster"), F.count(F.lit(1)).alias("_names"))
              .where(F.col("_names") == n).select("pollster"))
    return cons.join(chosen, "pollster", "left_semi")


def consecutive_bias(spark: SparkSession, root: str) -> DataFrame:
    pce = Inputs(spark, root).pollster_cycle_effects.select("pollster", "year", F.col("mu_pts50").alias("bias"))
    return stats.previous_cycle(pce, ["pollster"], "year", "bias", STEP, "prev_bias").select(
        "pollster", "year", "bias", "prev_bias")


def bias_persistence(spark: SparkSession, root: str) -> DataFrame:
    cb = consecutive_bias(spark, root).where(F.col("bias").isNotNull() & F.col("prev_bias").isNotNull())
    return stats.ols_summary(cb, "bias", "prev_bias")


def saved_pollster_cycles(spark: SparkSession, root: str) -> DataFrame:
    """Pollster-cycle effects, written once for reports that read them repeatedly."""
    return tables.write_and_reload(spark, pollster_cycle_effects(spark, root), new_dir(spark, "pollster_cycle_effects"))


def bias_trend(spark: SparkSession, root: str) -> DataFrame:
    pce = saved_pollster_cycles(spark, root)
    return stats.linear_trend(pce, "year", "mu_pts50")


def spread_trend(spark: SparkSession, root: str, span: float = 0.75) -> DataFrame:
    pce = Inputs(spark, root).pollster_cycle_effects
    return stats.local_quadratic(pce, "year", "sigma_q50", span)


def spread_trend_band(spark: SparkSession, root: str, span: float = 0.75) -> DataFrame:
    """The smoothed between-state spread with its 95% confidence band."""
    return stats.local_quadratic_band(Inputs(spark, root).pollster_cycle_effects, "year", "sigma_q50", span)


def pollster_profile(spark: SparkSession, root: str) -> DataFrame:
    pce = saved_pollster_cycles(spark, root)
    bt = stats.linear_trend(pce, "year", "mu_pts50").select("year", F.col("fit").alias("bias_fit"))
    st = stats.local_quadratic(pce, "year", "sigma_q50").select("year", F.col("fit").alias("spread_fit"))
    out = pce.join(bt, "year", "left").join(st, "year", "left")
    return out.select("pollster", "year",
                      F.concat_ws("-", "pollster", F.col("year").cast("string")).alias("label"),
                      "n_states", F.col("mu_pts50").alias("bias"), F.col("sigma_q50").alias("spread"),
                      "bias_fit", "spread_fit")


# ----------------------------------------------------------------- draws

def unpivot_draws(spark: SparkSession, root: str) -> DataFrame:
    out = draws.unpivot_draws(Inputs(spark, root).fit_draws, schemas.STATE_FIT_ID_COLUMNS)
    return out.select("chain", "iteration", F.col("draw").cast("bigint").alias("draw"),
                      "variable", "idx1", "idx2", "value")


def state_draws_long(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).state_draws


def forecast_draws_long(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).forecast_draws_long


def draw_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return draws.draw_quantiles(Inputs(spark, root).labelled_draws)


def approx_draw_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return draws.approx_draw_quantiles(Inputs(spark, root).labelled_draws)


def draw_scalar_summary(spark: SparkSession, root: str) -> DataFrame:
    return draws.draw_scalar_summary(Inputs(spark, root).fit_draws, schemas.STATE_FIT_ID_COLUMNS)


def first_draws(spark: SparkSession, root: str, k: int = 1000) -> DataFrame:
    return draws.first_draws(Inputs(spark, root).state_draws, k)


def forecast_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Paired draws in points, written as the comparison table and read back."""
    comp = Inputs(spark, root).comparison
    return tables.write_and_reload(spark, comp, new_dir(spark, "forecast_comparison"))


def exceedance_by_cycle(spark: SparkSession, root: str, skip_nulls: bool = False) -> DataFrame:
    return draws.exceedance_by_cycle(Inputs(spark, root).comparison, skip_nulls)


def exceedance_by_state(spark: SparkSession, root: str, skip_nulls: bool = False) -> DataFrame:
    inp = Inputs(spark, root)
    return draws.exceedance_by_state(inp.comparison, inp.vote_order, skip_nulls)


def residual_histogram(spark: SparkSession, root: str, bins: int = 100) -> DataFrame:
    return draws.residual_histogram(forecast_comparison(spark, root), bins)


def draw_convergence(spark: SparkSession, root: str) -> DataFrame:
    """Whether the chains of the all-data fit agree, per parameter."""
    return draws.draw_convergence(tables.read_state_fit_draws(spark, root))


def exceedance_density(spark: SparkSession, root: str) -> DataFrame:
    shares = tables.write_and_reload(spark, exceedance_by_cycle(spark, root), new_dir(spark, "exceedance_by_cycle"))
    return draws.exceedance_density(shares)


def sample_states(spark: SparkSession, root: str, m: int = 30, seed: int = 2024) -> DataFrame:
    return draws.sample_states(forecast_comparison(spark, root), m, seed)


# ------------------------------------------------- hierarchical AR(1) model

ALL_DATA_FOLD = LAST_YEAR + STEP
_FITS: dict = {}


def model_fit(spark: SparkSession, root: str, clean: DataFrame | None = None) -> dict:
    """The hierarchical model fitted on every backtest fold and on all data.

    Fold ``f`` trains on cycles before ``f`` and forecasts ``f``; the
    all-data fold forecasts the cycle after the last.  The fit is kept
    (checkpointed) for the session, so the tables below share it as long as
    the input files stay the same.  Its ``cells`` are written for them, too.
    ``clean`` are the folder's validated polls, if a job has them already.
    """
    key = (spark.sparkContext.applicationId, root, input_state(spark, root))
    if key not in _FITS:
        inp = Inputs(spark, root)
        found = inp.cells if clean is None else cells_ops.cell_errors(counts.poll_counts(clean))
        cells = tables.write_and_reload(spark, found, new_dir(spark, "cells"))
        fit = hierarchy.fit_folds(cells, inp.state_map, BACKTEST_CUTOFFS + [ALL_DATA_FOLD], FIRST_YEAR, STEP)
        _FITS[key] = {**fit, "cells": cells}
    return _FITS[key]


def _all_data_errors(spark: SparkSession, root: str) -> DataFrame:
    """Unit-cycle errors from the cells that the model was fitted to."""
    return effects.state_cycle_errors(model_fit(spark, root)["cells"], Inputs(spark, root).grid)


def decompose_error(spark: SparkSession, root: str) -> DataFrame:
    """National, regional, divisional and unit components per cycle (all data)."""
    return hierarchy.decomposition(model_fit(spark, root), ALL_DATA_FOLD, FIRST_YEAR, STEP)


def forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Next-cycle forecast per level and unit, excluding house effects."""
    fc = hierarchy.forecasts(model_fit(spark, root), FIRST_YEAR, STEP)
    return fc.where(F.col("fold") == ALL_DATA_FOLD).select(
        "level", "node", "parent", F.col("fold").alias("year"), "mean", "variance",
        "cumulative_mean", "cumulative_variance")


def variance_components(spark: SparkSession, root: str) -> DataFrame:
    """Persistence and scale per level and the house-effect spread, per fold."""
    fit = model_fit(spark, root)
    return fit["params"].select(
        "fold", "level", "rho", "sigma", "sigma_zeta",
        F.lit(int(fit["rounds"])).alias("em_rounds"), F.lit(bool(fit["converged"])).alias("converged"),
        (F.col("fold") == ALL_DATA_FOLD).alias("all_data"))


def rolling_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Per cutoff and unit, the forecast of the cutoff cycle from earlier cycles."""
    fc = hierarchy.forecasts(model_fit(spark, root), FIRST_YEAR, STEP)
    return fc.where((F.col("level") == "state") & F.col("fold").isin(BACKTEST_CUTOFFS)).select(
        F.col("fold").alias("cutoff"), F.col("node").alias("state"),
        F.col("cumulative_mean").alias("mean"), F.col("cumulative_variance").alias("variance"),
        to_points("cumulative_mean").alias("mean_pts"))


def joint_state_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Covariance of every two units' forecast errors, per cutoff and for the next cycle."""
    return hierarchy.joint_forecasts(model_fit(spark, root)).select(F.col("fold").alias("cutoff"), "state_a", "state_b",
                                                                    "covariance", "correlation")


def forecast_error_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error per cutoff and unit in points, as quantiles that include the
    uncertainty of the model's parameters."""
    inp = Inputs(spark, root)
    curves = tree_model.spread_curves(inp.cells, FIRST_YEAR, STEP)
    quantiles = {f"q{p}": p / 100 for p in (10, 25, 50, 75, 90)}
    found = tree_model.forecast_intervals(curves, inp.state_map, BACKTEST_CUTOFFS + [ALL_DATA_FOLD], quantiles,
                                          FIRST_YEAR, STEP, hierarchy.DEFAULT_START)
    return found.select(F.col("fold").alias("cutoff"), "state", *[to_points(q).alias(q) for q in quantiles])


def compare_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Exceedance probability and residual in points, all-data vs backtest, no draws."""
    full = _all_data_errors(spark, root)
    bt = rolling_backtest(spark, root).select("state", F.col("cutoff").alias("year"), "mean", "variance")
    return hierarchy.compare_estimates(full, bt)


def forecast_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per backtest cycle, units whose all-data error lies in the forecast's 50% / 80% intervals."""
    full = _all_data_errors(spark, root)
    bt = rolling_backtest(spark, root).select("state", F.col("cutoff").alias("year"), "mean", "variance")
    return hierarchy.forecast_coverage(full, bt)


def residual_bin_masses(spark: SparkSession, root: str, bins: int = 100) -> DataFrame:
    """Expected count of forecast residuals per cycle and shared bin, from the
    all-data and backtest normals instead of draws."""
    return hierarchy.residual_bin_masses(compare_estimates(spark, root), bins)


def state_error_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per-unit error scale and loadings, whose products are the units' correlations."""
    return Inputs(spark, root).loadings


def error_correlation_pairs(spark: SparkSession, root: str, states: list[str] | None = None) -> DataFrame:
    """The correlation of poll errors for every pair of units, or of ``states``."""
    inp = Inputs(spark, root)
    return correlation.pair_correlations(inp.loadings, inp.state_map, states)


def joint_scales_and_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Error scales of every two units and their correlation, estimated together."""
    inp = Inputs(spark, root)
    return correlation.joint_pairs(correlation.joint_scales(inp.cells, inp.grid, inp.sigma_zeta))


def correlated_state_errors(spark: SparkSession, root: str) -> DataFrame:
    """Unit-cycle errors where units with correlated errors inform each other."""
    inp = Inputs(spark, root)
    return correlation.correlated_state_errors(inp.cells, inp.grid, inp.loadings, inp.sigma_zeta, N_CYCLES)


# ------------------------------------------------------------- the feed

def _feed_dir(spark: SparkSession, root: str, name: str) -> str:
    """Where a stream over the polls in ``root`` keeps its state.

    A stream goes on from there as long as files are only added.  When one that
    it has read was changed or is gone, it starts afresh in a new folder.
    """
    base = output_dir(spark, root, "streams", name)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(tables.table_path(root, "polls"))
             .select("path", F.concat_ws(" ", "length", F.unix_micros("modificationTime"))))
    found, saved = dict(tuple(r) for r in files.collect()), read_marker(spark, f"{base}/files.json")
    state = json.loads(saved) if saved else {"start": 0, "files": {}}
    if any(found.get(path) != version for path, version in state["files"].items()):
        state["start"] += 1
    write_marker(spark, f"{base}/files.json", json.dumps({"start": state["start"], "files": found}))
    return f"{base}/{state['start']}"


def stream_clean_polls(spark: SparkSession, root: str) -> DataFrame:
    """Clean polls kept current by a stream over the poll feed."""
    inp = Inputs(spark, root)
    out = feeds.run_clean_polls(spark, tables.table_path(root, "polls"), inp.state_map,
                                _feed_dir(spark, root, "clean_polls"))
    return out.select(*schemas.POLL_COLUMNS)


def stream_cell_errors(spark: SparkSession, root: str) -> DataFrame:
    """Cell errors kept current by a stream over the poll feed."""
    inp = Inputs(spark, root)
    out = feeds.run_cell_errors(spark, tables.table_path(root, "polls"), inp.state_map,
                                _feed_dir(spark, root, "cell_errors"))
    return out.select("pollster", "year", "state", "n_polls", "y", "n", "outcome", "z", "v")


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Poll rows loaded after election day, per cycle, from the feed."""
    return feeds.run_late_arrivals(spark, tables.table_path(root, "polls"),
                                   _feed_dir(spark, root, "late_arrivals"))


def stream_daily_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Arriving poll rows per calendar day, from the feed."""
    return feeds.run_daily_arrivals(spark, tables.table_path(root, "polls"),
                                    _feed_dir(spark, root, "daily_arrivals"))
