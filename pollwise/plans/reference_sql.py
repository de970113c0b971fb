"""Reference SQL for the named tables, composed from the operator modules.

Each entry states, in DuckDB SQL over views named after the input tables
(``polls``, ``state_map``, ``vote_returns``, ``state_fit_draws``,
``forecast_draws``), what the run function of the same name returns.  The
tests compare every run function with its entry.  Tables whose result is
approximate, random or defined by an iterative estimate have no entry and
are tested against brute-force or round-trip checks instead.
"""

from __future__ import annotations

from pollwise.operators import cells, cleaning, counts, draws, effects, scores
from pollwise.streaming import feeds

CLEAN = cleaning.CLEAN_POLLS_SQL
COUNTS = counts.POLL_COUNTS_SQL.format(clean=CLEAN)
CELLS = cells.CELL_ERRORS_SQL.format(counts=COUNTS)
STATE_ERRORS = effects.STATE_CYCLE_ERRORS_SQL.format(cells=CELLS)
HOUSE_EFFECTS = effects.HOUSE_EFFECTS_SQL.format(cells=CELLS, state_errors=STATE_ERRORS)
INTERVALS = effects.ESTIMATE_INTERVALS_SQL.format(effects=HOUSE_EFFECTS)
VOTE_ORDER = counts.STATE_VOTE_ORDER_SQL
PREPARED = counts.PREPARE_POLLS_SQL.format(clean=CLEAN)
STATE_DRAWS = draws.STATE_DRAWS_LONG_SQL
FORECAST_DRAWS = draws.FORECAST_DRAWS_LONG_SQL
COMPARISON = draws.FORECAST_COMPARISON_SQL.format(long=STATE_DRAWS, forecast_long=FORECAST_DRAWS)

REFERENCE_SQL: dict[str, str] = {
    "load_polls": cleaning.LOADED_POLLS_SQL,
    "clean_polls": CLEAN,
    "poll_quarantine": cleaning.POLL_QUARANTINE_SQL,
    "duplicate_poll_report": cleaning.DUPLICATE_POLL_REPORT_SQL,
    "final_window_polls": cleaning.FINAL_WINDOW_POLLS_SQL,
    "poll_counts": COUNTS,
    "two_party_share": counts.TWO_PARTY_SHARE_SQL,
    "state_vote_order": VOTE_ORDER,
    "panel_grid": counts.PANEL_GRID_SQL,
    "unit_hierarchy": counts.UNIT_HIERARCHY_SQL.format(clean=CLEAN),
    "state_poll_coverage": counts.STATE_POLL_COVERAGE_SQL.format(clean=CLEAN),
    "pollster_accuracy": counts.POLLSTER_ACCURACY_SQL.format(clean=CLEAN),
    "regular_pollster_states": counts.REGULAR_POLLSTER_STATES_SQL.format(clean=CLEAN),
    "poll_group_sizes": counts.POLL_GROUP_SIZES_SQL.format(clean=CLEAN),
    "multi_state_pollsters": counts.MULTI_STATE_POLLSTERS_SQL.format(counts=COUNTS),
    "prepare_polls": PREPARED,
    "dimension_sizes": counts.DIMENSION_SIZES_SQL.format(prepared=PREPARED),
    "cell_errors": CELLS,
    "backtest_training_cells": cells.BACKTEST_TRAINING_CELLS_SQL.format(cells=CELLS),
    "state_cycle_errors": STATE_ERRORS,
    "house_effects": HOUSE_EFFECTS,
    "estimate_intervals": INTERVALS,
    "house_effect_history": effects.HOUSE_EFFECT_HISTORY_SQL.format(effects=HOUSE_EFFECTS,
                                                                    intervals=INTERVALS),
    "house_effect_by_state": effects.HOUSE_EFFECT_BY_STATE_SQL.format(
        effects=HOUSE_EFFECTS, intervals=INTERVALS, vote_order=VOTE_ORDER),
    "state_error_intervals": effects.STATE_ERROR_INTERVALS_SQL.format(
        state_errors=STATE_ERRORS, vote_order=VOTE_ORDER),
    "score_polls": effects.SCORE_POLLS_SQL.format(counts=COUNTS, state_errors=STATE_ERRORS,
                                                  effects=HOUSE_EFFECTS),
    "ar1_paths": effects.AR1_PATHS_SQL.format(state_errors=STATE_ERRORS),
    "pollster_cycle_effects": effects.POLLSTER_CYCLE_EFFECTS_SQL.format(cells=CELLS),
    "unpivot_draws": draws.UNPIVOT_DRAWS_SQL,
    "state_draws_long": STATE_DRAWS,
    "forecast_draws_long": FORECAST_DRAWS,
    "draw_quantiles": draws.DRAW_QUANTILES_SQL.format(long=STATE_DRAWS),
    "draw_scalar_summary": draws.DRAW_SCALAR_SUMMARY_SQL,
    "first_draws": draws.FIRST_DRAWS_SQL.format(long=STATE_DRAWS),
    "forecast_comparison": COMPARISON,
    "exceedance_by_cycle": draws.EXCEEDANCE_BY_CYCLE_SQL.format(comparison=COMPARISON),
    "exceedance_by_state": draws.EXCEEDANCE_BY_STATE_SQL.format(comparison=COMPARISON,
                                                                vote_order=VOTE_ORDER),
    "residual_histogram": draws.RESIDUAL_HISTOGRAM_SQL.format(comparison=COMPARISON),
    "fit_comparison_job": scores.FIT_COMPARISON_SQL.format(cells=CELLS),
    "stream_clean_polls": CLEAN,
    "stream_cell_errors": CELLS,
    "stream_late_arrivals": feeds.LATE_ARRIVALS_SQL,
    "stream_daily_arrivals": feeds.DAILY_ARRIVALS_SQL,
}
