"""Whole jobs: from the input folder to written report tables.

Each job reads its inputs with declared schemas, writes every
intermediate it promises under an output folder (by default a stable
folder for the input under the session's shared ``spark.checkpoint.dir``),
and returns its main table read back from disk.  Written tables cut the
lineage between stages, so a lost executor re-reads them instead of
recomputing the whole job.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.functions.columns import inv_logit
from pollwise.operators import cells as cells_ops
from pollwise.operators import cleaning, counts, draws, effects, hierarchy, keys, races, scores, stats
from pollwise.plans import runs
from pollwise.plans.inputs import BACKTEST_CUTOFFS, FIRST_YEAR, LAST_YEAR, STEP, VOTE_ORDER_YEAR
from pollwise.session import path_exists, read_marker, write_marker
from pollwise.sources import store, tables


def _job_dir(spark: SparkSession, root: str, name: str, out: str | None) -> str:
    return out.rstrip("/") if out else runs.output_dir(spark, root, "jobs", name)


def house_effects_job(spark: SparkSession, root: str, out: str | None = None,
                      s: float = effects.S_PRIOR, sigma_zeta: float = effects.SIGMA_ZETA,
                      min_cycles: int = runs.MIN_CYCLES_HISTORY,
                      min_states: int = runs.MIN_STATES_REPORT) -> DataFrame:
    """Raw polls to house-effect reports.

    Steps: read polls, units and results with declared schemas; write the
    clean polls and the quarantine in one pass (the ``status=clean`` and
    ``status=quarantine`` partitions of ``validated_polls``); write the cells; save unit-cycle errors
    and house effects to the estimates store; write the history report
    (pollster-states seen in at least ``min_cycles`` cycles) and the
    by-state report (pollster-cycles covering ``min_states`` units).  When
    the store already holds estimates made with the same parameters from
    the same input, a rerun reuses them instead of recomputing.
    """
    base = _job_dir(spark, root, "house_effects", out)
    polls = tables.load_polls(spark, tables.table_path(root, "polls"))
    state_map = tables.read_state_map(spark, root)
    vote_returns = tables.read_vote_returns(spark, root)

    tables.write_validated(cleaning.classify_polls(polls, state_map), base + "/validated_polls")
    clean = tables.read_validated(spark, base + "/validated_polls", "clean")

    cells = tables.write_and_reload(spark, cells_ops.cell_errors(counts.poll_counts(clean)), base + "/cell_errors")

    store_path = base + "/estimates"
    params = {"s": s, "sigma_zeta": sigma_zeta, "input": root, "state": runs.input_state(spark, root)}
    done_marker = base + "/_estimates_done.json"
    saved = read_marker(spark, done_marker)
    if not (saved and json.loads(saved) == params and path_exists(spark, store_path)):
        n_units = state_map.count()
        grid = keys.panel_grid(state_map, n_units, FIRST_YEAR, LAST_YEAR, STEP)
        state_errors = effects.state_cycle_errors(cells, grid, s, sigma_zeta)
        house = effects.house_effects(cells, state_errors, sigma_zeta)
        store.save_estimates(spark, {
            "mu_matrix": state_errors.select(F.lit(None).cast("string").alias("pollster"),
                                             "year", "state", "mean", "variance"),
            "zeta": house}, store_path, {"s": s, "sigma_zeta": sigma_zeta})
        write_marker(spark, done_marker, json.dumps(params))
    house = store.load_estimates(spark, store_path, "zeta").drop("parameter")
    intervals = effects.normal_intervals(house, ["pollster", "year", "state"])
    order = counts.state_vote_order(vote_returns, VOTE_ORDER_YEAR)
    tables.write_table(effects.house_effect_by_state(intervals, house, order, min_states),
                       base + "/house_effect_by_state")
    history = effects.house_effect_history(intervals, house, min_cycles)
    tables.write_table(history, base + "/house_effect_history")
    return tables.read_table(spark, base + "/house_effect_history").select(
        "pollster", "year", "state", "q10", "q25", "q50", "q75", "q90")


def forecast_backtest_job(spark: SparkSession, root: str, out: str | None = None,
                          cutoffs: list[int] | None = None,
                          bins: int = 100) -> DataFrame:
    """Backtest forecasts per cutoff, compared with the all-data estimates.

    Writes the forecasts, the estimated parameters per fold, the
    comparison (exceedance probability and residual per unit and cycle),
    the residual bin masses and interval coverage per cycle and the
    calibration by unit in vote order.  Returns the per unit-cycle calibration table.
    """
    base = _job_dir(spark, root, "forecast_backtest", out)
    folds = list(cutoffs or BACKTEST_CUTOFFS)
    polls = tables.load_polls(spark, tables.table_path(root, "polls"))
    state_map = tables.read_state_map(spark, root)
    vote_returns = tables.read_vote_returns(spark, root)
    clean = cleaning.clean_polls(polls, state_map)
    cells = tables.write_and_reload(spark, cells_ops.cell_errors(counts.poll_counts(clean)), base + "/cell_errors")

    fit = hierarchy.fit_folds(cells, state_map, folds, FIRST_YEAR, STEP)
    tables.write_table(fit["params"], base + "/variance_components")
    fc = hierarchy.forecasts(fit, FIRST_YEAR, STEP).where(F.col("level") == "state").select(
        F.col("fold").alias("cutoff"), F.col("node").alias("state"),
        F.col("cumulative_mean").alias("mean"), F.col("cumulative_variance").alias("variance"))
    forecasts = tables.write_and_reload(spark, fc, base + "/forecasts")

    n_units = state_map.count()
    grid = keys.panel_grid(state_map, n_units, FIRST_YEAR, LAST_YEAR, STEP)
    full = effects.state_cycle_errors(cells, grid)
    compared = tables.write_and_reload(
        spark, hierarchy.compare_estimates(full, forecasts.select("state", F.col("cutoff").alias("year"),
                                                                  "mean", "variance")),
        base + "/comparison")
    tables.write_table(hierarchy.residual_bin_masses(compared, bins), base + "/residual_bin_masses")
    tables.write_table(hierarchy.forecast_coverage(full, forecasts.select(
        "state", F.col("cutoff").alias("year"), "mean", "variance")), base + "/forecast_coverage")
    order = counts.state_vote_order(vote_returns, VOTE_ORDER_YEAR)
    by_state = compared.groupBy("state").agg(F.avg("p_bigger").alias("p_bigger"),
                                             F.count(F.lit(1)).alias("n_cycles"))
    positions = order.select("state", "position")
    tables.write_table(by_state.join(positions, "state", "left"), base + "/calibration_by_state")
    calib = compared.join(positions, "state", "left").select(
        "state", "year", "position", "p_bigger", "residual_pts", "residual_sd_pts")
    tables.write_table(calib, base + "/calibration_by_cycle")
    return tables.read_table(spark, base + "/calibration_by_cycle")


def pollster_bias_by_election_job(spark: SparkSession, root: str, out: str | None = None,
                                  min_cycles: int = runs.MIN_CYCLES_CONSISTENCY) -> DataFrame:
    """Multi-state pollster-cycle bias and spread, consistency, trends, persistence.

    Writes the clean and the quarantined polls, the pollster-cycle effects, the cells' total
    errors, the cross-cycle consistency and the persistence regression;
    returns the profile of every pollster-cycle beside the fitted trends.
    """
    base = _job_dir(spark, root, "pollster_bias_by_election", out)
    polls = tables.load_polls(spark, tables.table_path(root, "polls"))
    state_map = tables.read_state_map(spark, root)
    tables.write_validated(cleaning.classify_polls(polls, state_map), base + "/validated_polls")
    clean = tables.read_validated(spark, base + "/validated_polls", "clean")
    cells = cells_ops.cell_errors(counts.poll_counts(clean))
    pce = tables.write_and_reload(spark, effects.pollster_cycle_effects(cells), base + "/pollster_cycle_effects")
    cte = tables.write_and_reload(spark, effects.cell_total_errors(cells), base + "/cell_total_errors")

    pairs = (cte.groupBy("pollster", "state").agg(F.count_distinct("year").alias("_y"))
             .where(F.col("_y") >= min_cycles).select("pollster", "state"))
    kept = cte.join(pairs, ["pollster", "state"], "left_semi")
    tables.write_table(stats.cycle_pair_correlation(kept, "pollster", "state", "year", "mean"),
                       base + "/pollster_consistency")

    bias = pce.select("pollster", "year", F.col("mu_pts50").alias("bias"))
    consecutive = stats.previous_cycle(bias, ["pollster"], "year", "bias", STEP, "prev_bias")
    both = consecutive.where(F.col("bias").isNotNull() & F.col("prev_bias").isNotNull())
    tables.write_table(stats.ols_summary(both, "bias", "prev_bias"), base + "/bias_persistence")

    bt = stats.linear_trend(pce, "year", "mu_pts50").select("year", F.col("fit").alias("bias_fit"))
    st = stats.local_quadratic(pce, "year", "sigma_q50").select("year", F.col("fit").alias("spread_fit"))
    profile = pce.join(bt, "year", "left").join(st, "year", "left").select(
        "pollster", "year", F.concat_ws("-", "pollster", F.col("year").cast("string")).alias("label"),
        "n_states", F.col("mu_pts50").alias("bias"), F.col("sigma_q50").alias("spread"),
        "bias_fit", "spread_fit")
    tables.write_table(profile, base + "/pollster_profile")
    return tables.read_table(spark, base + "/pollster_profile").select(
        "pollster", "year", "label", "n_states", "bias", "spread", "bias_fit", "spread_fit")


def corrected_poll_averages_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Poll averages corrected by the error forecast from earlier elections.

    Writes the validated polls, the forecasts and the report: per backtest
    cutoff and polled unit, the pooled two-party share before and after the
    correction beside the result, in percentage points.
    """
    base = out.rstrip("/") if out else runs.new_dir(spark, "corrected_poll_averages")
    state_map = tables.read_state_map(spark, root)
    polls = tables.load_polls(spark, tables.table_path(root, "polls"))
    tables.write_validated(cleaning.classify_polls(polls, state_map), base + "/validated_polls")
    clean = tables.read_validated(spark, base + "/validated_polls", "clean")
    runs.model_fit(spark, root, clean)  # kept for the forecasts, which needn't validate the polls again
    forecasts = tables.write_and_reload(spark, runs.rolling_backtest(spark, root), base + "/forecasts")

    by = ["cutoff", "state"]
    pooled = (counts.poll_counts(clean).where(F.col("year").isin(BACKTEST_CUTOFFS))
              .groupBy(F.col("year").alias("cutoff"), "state")
              .agg(F.count("*").alias("n_polls"), F.sum("y").alias("_y"), F.sum("n").alias("_n")).where("_n > 0"))
    results = counts.two_party_share(tables.read_vote_returns(spark, root), state_map).select(
        F.col("year").alias("cutoff"), "state", F.col("dem_pct_2p").alias("result_pct"))
    observed = F.log((F.col("_y") + 0.5) / (F.col("_n") - F.col("_y") + 0.5))
    raw, corrected = 100 * inv_logit(observed), 100 * inv_logit(observed - F.col("forecast"))
    report = (pooled.join(forecasts.select(*by, F.col("mean").alias("forecast")), by)
              .join(results, by, "left")
              .select(*by, "n_polls", "forecast", raw.alias("raw_pct"), corrected.alias("corrected_pct"), "result_pct")
              .select("*", (F.col("raw_pct") - F.col("result_pct")).alias("raw_error"),
                      (F.col("corrected_pct") - F.col("result_pct")).alias("corrected_error")))
    return tables.write_and_reload(spark, report, base + "/corrected_averages")


def pollster_draw_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Labelled quantiles of bias and spread from the pollster model's draws, written
    as a report table."""
    base = out.rstrip("/") if out else runs.new_dir(spark, "pollster_draw_report")
    sampled, index = [spark.read.parquet(tables.table_path(root, name))
                     for name in ("pollster_fit_draws", "pollster_fit_index")]
    return tables.write_and_reload(spark, draws.pollster_draw_quantiles(sampled, index), base)


def fit_comparison_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Do states' errors or pollsters' biases explain the polls better?

    Scores both saved fits on the same cells.  Writes the cells, each cell's two
    scores and the report table, which has a row per cycle.
    """
    base = out.rstrip("/") if out else runs.new_dir(spark, "fit_comparison")
    cells = tables.write_and_reload(spark, runs.cell_errors(spark, root), base + "/cells")
    sampled, index = [spark.read.parquet(tables.table_path(root, name))
                      for name in ("pollster_fit_draws", "pollster_fit_index")]
    by_state = scores.state_fit_means(tables.read_state_fit_draws(spark, root), tables.read_state_map(spark, root),
                                      FIRST_YEAR, STEP)
    both = scores.unit_cell_scores(cells, by_state, "state_score").join(
        scores.cell_scores(cells, scores.pollster_fit_means(sampled, index), ["pollster", "year"], "pollster_score"),
        cells_ops.CELL_KEYS)
    scored = tables.write_and_reload(spark, both, base + "/cell_scores")
    return tables.write_and_reload(spark, scores.compare_scores(scored), base + "/report")


def daily_poll_averages_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every race's poll average as it stood on each day of the campaign, written as
    a report table."""
    base = out.rstrip("/") if out else runs.new_dir(spark, "daily_poll_averages")
    polls = tables.load_polls(spark, tables.table_path(root, "polls"))
    return tables.write_and_reload(spark, races.daily_averages(polls, tables.read_state_map(spark, root)), base)


def pollster_ratings_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Pollsters rated over all elections against their rivals in the same races.

    Writes the validated polls and the report table.
    """
    base = out.rstrip("/") if out else runs.new_dir(spark, "pollster_ratings")
    polls, state_map = tables.load_polls(spark, tables.table_path(root, "polls")), tables.read_state_map(spark, root)
    tables.write_validated(cleaning.classify_polls(polls, state_map), base + "/validated_polls")
    clean = tables.read_validated(spark, base + "/validated_polls", "clean")
    return tables.write_and_reload(spark, races.pollster_ratings(clean), base + "/ratings")


def states_won_outlook_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How likely each number of states won was, from polls and the joint forecast
    of their errors, beside the number that was won.

    Writes the validated polls, the joint forecasts, each state's probability and
    the report table.
    """
    base = out.rstrip("/") if out else runs.new_dir(spark, "states_won_outlook")
    polls, state_map = tables.load_polls(spark, tables.table_path(root, "polls")), tables.read_state_map(spark, root)
    tables.write_validated(cleaning.classify_polls(polls, state_map), base + "/validated_polls")
    clean = tables.read_validated(spark, base + "/validated_polls", "clean")
    runs.model_fit(spark, root, clean)  # kept for the forecasts, which needn't validate the polls again
    joint = tables.write_and_reload(spark, runs.joint_state_forecasts(spark, root), base + "/joint_forecasts")
    spreads = runs.variance_components(spark, root).where(F.col("fold").isin(BACKTEST_CUTOFFS)).select(
        F.col("fold").alias("cutoff"), "sigma_zeta").distinct()
    outlook = tables.write_and_reload(spark, races.race_outlook(
        counts.poll_counts(clean), spreads, runs.rolling_backtest(spark, root).drop("mean_pts")), base + "/states")

    results = counts.two_party_share(tables.read_vote_returns(spark, root), state_map).select(
        F.col("year").alias("cutoff"), "state", (F.col("dem_share") > 0.5).cast("int").alias("won"))
    # A sum over fewer results than races would pass for a real number.
    actual = outlook.join(results, ["cutoff", "state"], "left").groupBy("cutoff").agg(
        F.when(F.count("won") == F.count("*"), F.sum("won")).cast("int").alias("actual_wins"))
    wins = races.wins_distribution(outlook, joint.where(F.col("cutoff").isin(BACKTEST_CUTOFFS)))
    return tables.write_and_reload(spark, wins.join(actual, "cutoff"), base + "/report")
