"""Summaries of sampled draws from fitted error models.

Draw tables arrive wide: one column per parameter, with the parameter's
indices inside its name (``mu_matrix_12_3`` is unit 12 in cycle 3).  The
column names are schema metadata, so they are parsed on the driver into
constant labels, and the wide rows are unpivoted with one ``posexplode`` of
an array of their values.

Exact quantiles neither sort all values nor hold a group in one task: a sketch
brackets every order statistic, and only the few values inside the brackets are
told apart.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions.columns import QUANTILE_PROBS, normal_pdf, to_points
from pollwise.operators.keys import unit_positions

_DIGITS = re.compile(r"^[0-9]+$")

# A quantile sketch is off by one rank in SKETCH_ACCURACY at most; brackets leave
# three times as much room.
SKETCH_ACCURACY = 1000
BRACKET = 3 / SKETCH_ACCURACY


def name_indices(name: str) -> tuple[int | None, int | None]:
    """First and second all-digit parts of an underscore-separated name."""
    parts = [int(p) for p in name.split("_") if _DIGITS.match(p)]
    return (parts[0] if parts else None, parts[1] if len(parts) > 1 else None)


def unpivot_draws(wide: DataFrame, id_columns: list[str], keep=None) -> DataFrame:
    """Long rows (ids, variable, idx1, idx2, value) from a wide draw table.

    ``keep`` optionally selects parameter columns by name before the
    unpivot, so unused columns are pruned from the scan.
    """
    params = [c for c in wide.columns if c not in id_columns]
    if keep is not None:
        params = [c for c in params if keep(c)]
    if not params:
        schema = "variable string, idx1 int, idx2 int, value double"
        return wide.select(*id_columns).limit(0).selectExpr(
            *id_columns, *[f"CAST(NULL AS {t.split()[1]}) AS {t.split()[0]}"
                           for t in schema.split(", ")])
    # One array of values and one constant array of labels keep the plan small.
    names = ", ".join(f"`{c}`" for c in params)
    labels = F.from_json(F.lit(json.dumps([[c, *name_indices(c)] for c in params])), "array<array<string>>")
    long = wide.select(*id_columns, F.posexplode(F.expr(f"array({names})").cast("array<double>")).alias("_i", "value"))
    label = labels[F.col("_i")]
    return long.select(*id_columns, label[0].alias("variable"), label[1].cast("int").alias("idx1"),
                       label[2].cast("int").alias("idx2"), "value")


def family_draws(wide: DataFrame, id_columns: list[str], prefix: str, n_indices: int) -> DataFrame:
    """Long non-null draws of one parameter family, with its parsed indices.

    Only the family's columns are read.  ``prefix`` is the family name
    followed by an underscore, e.g. ``mu_matrix_`` or ``pred_``; exactly
    ``n_indices`` numbers follow it.
    """
    fam = re.compile("^" + re.escape(prefix) + "_".join(["[0-9]+"] * n_indices) + "$")
    long = unpivot_draws(wide, id_columns, keep=lambda c: bool(fam.match(c)))
    return long.where(F.col("value").isNotNull())


def labelled_state_draws(fit_draws: DataFrame, state_map: DataFrame, first_year: int = 2000,
                         step: int = 4) -> DataFrame:
    """The unit-cycle error family as long draws with unit, cycle and points."""
    fam = family_draws(fit_draws, ["chain", "iteration", "draw"], "mu_matrix_", 2)
    units = unit_positions(state_map)
    return fam.join(units, fam["idx1"] == units["s"]).select(
        "state", (F.lit(first_year) + (F.col("idx2") - 1) * F.lit(step)).cast("int").alias("year"),
        F.col("draw").cast("bigint").alias("draw"), "chain", "value", to_points("value").alias("pts"))


def number_draws(long: DataFrame) -> DataFrame:
    """``long`` with ``k``, which numbers the draws of each unit-cycle in draw order.

    A wide row gives every unit-cycle one draw, so no group is larger than the
    others, and a sorted window streams through each.
    """
    return long.withColumn("k", F.row_number().over(Window.partitionBy("state", "year").orderBy("draw")))


def state_draws_long(fit_draws: DataFrame, state_map: DataFrame, first_year: int = 2000,
                     step: int = 4) -> DataFrame:
    """:func:`labelled_state_draws` with ``k``, which numbers the draws of each
    unit-cycle in draw order."""
    labelled = labelled_state_draws(fit_draws, state_map, first_year, step)
    return number_draws(labelled).select("state", "year", "draw", "chain", "k", "value", "pts")


def forecast_draws_long(forecast_draws: DataFrame, state_map: DataFrame) -> DataFrame:
    """Backtest forecast draws of all cutoffs as long rows; year is the cutoff."""
    fam = family_draws(forecast_draws, ["cutoff", "chain", "iteration", "draw"], "pred_", 1)
    units = unit_positions(state_map)
    labelled = fam.join(units, fam["idx1"] == units["s"]).select(
        "state", F.col("cutoff").cast("int").alias("year"), F.col("draw").cast("bigint").alias("draw"),
        "value")
    return number_draws(labelled).select("state", "year", "draw", "k", "value", to_points("value").alias("pts"))


def flat_draws_long(flat: DataFrame, state_map: DataFrame, first_year: int = 2000, step: int = 4) -> DataFrame:
    """Labelled rows from draws whose errors lie in one vector, ``mu_1``, ``mu_2``, ...

    The vector runs over all units of the first cycle, then those of the next.
    ``draw_no`` counts draws across chains, as if all were as long as the
    longest; null errors make no rows, and other columns are ignored.
    """
    units = unit_positions(state_map)
    n_units, longest = state_map.count(), flat.agg(F.max("iteration")).first()[0] or 0
    place = F.col("idx1") - 1
    rows = family_draws(flat, ["chain", "iteration"], "mu_", 1).withColumn("s", place % n_units + 1)
    return rows.join(units, "s").select(
        "chain", "iteration", ((F.col("chain").cast("bigint") - 1) * longest + F.col("iteration")).alias("draw_no"),
        "state", (first_year + F.floor(place / n_units) * step).cast("int").alias("year"), "value")


def exact_quantiles(df: DataFrame, groups: list[str], value: str,
                    probs: dict[str, float] = QUANTILE_PROBS,
                    count_name: str = "n_draws", few_groups: bool = False) -> DataFrame:
    """Type-7 sample quantiles per group, exactly, without sorting the values.

    ``q = x[lo] + (h - lo)*(x[hi] - x[lo])`` with ``h = 1 + p*(m-1)``.  A first
    pass sketches every group, which gives a narrow bracket of values around
    each ``x[lo]`` and ``x[hi]``.  A second counts the values between brackets
    and tells those inside apart, some 1% of a large group per quantile.  Both
    are summed before the shuffle, so a hot group costs no task more than its
    share.  ``few_groups`` says that the groups are parameters, cycles or
    unit-cycles, whose brackets every task can hold.
    """
    vals = df.where(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias("_x"))
    edges = [edge for p in probs.values() for edge in (max(p - BRACKET, 0.0), min(p + BRACKET, 1.0))]
    sketch = vals.groupBy(*groups).agg(
        F.count("*").alias("_m"), F.percentile_approx("_x", edges, SKETCH_ACCURACY).alias("_e"))
    x, m = F.col("_x"), F.col("_m")
    # In a small group the next rank can lie beyond the bracket: all values count.
    inside, gap = m <= SKETCH_ACCURACY, F.lit(0)
    for i in range(len(probs)):
        low, high = F.col("_e")[2 * i], F.col("_e")[2 * i + 1]
        inside, gap = inside | x.between(low, high), gap + (x > high).cast("int")
    placed = vals.join(F.broadcast(sketch) if few_groups else sketch, groups)
    counted = placed.groupBy(*groups, "_m", F.when(~inside, gap).alias("_gap"), F.when(inside, x).alias("_v")).agg(
        F.count("*").alias("_c"), F.max("_x").alias("_x"))
    last = F.sum("_c").over(Window.partitionBy(*groups).orderBy("_x").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counted.withColumn("_last", last)

    def at(rank: Column) -> Column:
        found = F.coalesce("_v", F.raise_error(F.lit("a quantile lies outside its bracket")).cast("double"))
        return F.max(F.when((F.col("_last") - F.col("_c") < rank) & (rank <= F.col("_last")), found))

    place = {name: F.lit(1.0) + F.lit(p) * (m - 1) for name, p in probs.items()}
    out = ranked.groupBy(*groups, "_m").agg(
        *[at(F.floor(h)).alias(f"_lo_{name}") for name, h in place.items()],
        *[at(F.ceil(h)).alias(f"_hi_{name}") for name, h in place.items()])
    return out.select(*groups, m.alias(count_name), *[
        (F.col(f"_lo_{name}") + (h - F.floor(h)) * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))).alias(name)
        for name, h in place.items()])


def draw_quantiles(long: DataFrame) -> DataFrame:
    """Five exact quantiles in points per unit-cycle."""
    return exact_quantiles(long, ["state", "year"], "pts", few_groups=True)


def approx_draw_quantiles(long: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Five approximate quantiles in points per unit-cycle.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation bounds every task's memory whatever the group size.  Each
    returned value is one of the group's values, within ``1/accuracy`` of
    the requested rank.
    """
    probs = list(QUANTILE_PROBS.values())
    agg = long.groupBy("state", "year").agg(
        F.count("pts").alias("n_draws"),
        F.percentile_approx("pts", probs, accuracy).alias("_q"))
    return agg.select("state", "year", "n_draws",
                      *[F.col("_q")[i].alias(name) for i, name in enumerate(QUANTILE_PROBS)])


def draw_scalar_summary(fit_draws: DataFrame, id_columns: list[str]) -> DataFrame:
    """Mean, sd and five quantiles of the scalar (unindexed) parameters."""
    long = unpivot_draws(fit_draws, id_columns, keep=lambda c: name_indices(c)[0] is None)
    moments = long.groupBy("variable").agg(
        F.mean("value").alias("mean"), F.stddev_samp("value").alias("sd"))
    q = exact_quantiles(long, ["variable"], "value", few_groups=True)
    out = moments.join(q, "variable", "left")
    return out.select("variable", F.coalesce("n_draws", F.lit(0)).cast("bigint").alias("n_draws"),
                      "mean", "sd", "q10", "q25", "q50", "q75", "q90")


def pollster_draw_quantiles(pollster_draws: DataFrame, index: DataFrame) -> DataFrame:
    """Five quantiles each of bias (points) and spread (log-odds) per pollster-cycle.

    Draws carry an index number ``p`` that ``index`` maps to a pollster and year.
    Numbers with one label are pooled, unlisted ones left out.  Null values are
    skipped; a label with nothing else gets null quantiles.
    """
    keys = ["pollster", "year"]
    labelled = pollster_draws.join(index.select("p", *keys), "p").select(
        *keys, to_points("mu_zeta").alias("bias"), F.col("sigma_zeta").alias("spread"))
    report = labelled.groupBy(*keys).agg(F.count("*").alias("n_draws"))
    for value in ("bias", "spread"):
        found = exact_quantiles(labelled, keys, value).select(
            *keys, *[F.col(q).alias(f"{value}_{q}") for q in QUANTILE_PROBS])
        report = report.join(found, keys, "left")
    return report


def first_draws(long: DataFrame, k: int = 1000) -> DataFrame:
    """The first ``k`` draws of each unit-cycle (all of a smaller group)."""
    return long.where(F.col("k") <= k).select("state", "year", "draw", "k", "value")


def forecast_comparison(full: DataFrame, forecast: DataFrame, after_year: int = 2004) -> DataFrame:
    """All-data draws beside forecast draws of the same unit, cycle and k, in points.

    A left join on (state, year, k): a missing forecast is null.  A
    positive ``diff`` means the forecast underestimated the error.
    """
    f = full.where(F.col("year") > after_year).select("state", "year", "k", F.col("pts").alias("full_pts"))
    g = forecast.select("state", "year", "k", F.col("pts").alias("forecast_pts"))
    out = f.join(g, ["state", "year", "k"], "left")
    return out.select("state", "year", "k", "full_pts", "forecast_pts",
                      (F.col("full_pts") - F.col("forecast_pts")).alias("diff"))


def _exceedance(comparison: DataFrame, keys: list[str], skip_nulls: bool) -> DataFrame:
    both = F.col("full_pts").isNotNull() & F.col("forecast_pts").isNotNull()
    bigger = F.when(both, (F.col("full_pts") > F.col("forecast_pts")).cast("double"))
    agg = comparison.groupBy(*keys).agg(
        F.count(F.when(both, F.lit(1))).alias("n_pairs"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum(bigger).alias("_gt"))
    share = F.col("_gt") / F.col("n_pairs")
    if skip_nulls:
        p = F.when(F.col("n_pairs") > 0, share)
    else:
        p = F.when((F.col("n_pairs") == F.col("_rows")) & (F.col("n_pairs") > 0), share)
    return agg.select(*keys, F.col("n_pairs").cast("bigint").alias("n_pairs"), p.alias("p_bigger"))


def exceedance_by_cycle(comparison: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Share of paired draws where the all-data error exceeds the forecast.

    A tie counts as not exceeding.  By default a group with any missing
    forecast gets null; ``skip_nulls`` ignores such rows instead.
    """
    return _exceedance(comparison, ["state", "year"], skip_nulls)


def exceedance_by_state(comparison: DataFrame, vote_order: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """The exceedance share pooled over cycles, with the vote-order position."""
    ex = _exceedance(comparison, ["state"], skip_nulls)
    order = vote_order.select("state", "position")
    return ex.join(order, "state", "left").select(
        "state", "n_pairs", "p_bigger", F.col("position").cast("int").alias("position"))


def residual_histogram(comparison: DataFrame, bins: int = 100) -> DataFrame:
    """Counts of forecast residuals per cycle on equal bins shared by all cycles.

    Bin ``b`` covers ``(lo + (b-1)w, lo + bw]``; the first also holds
    ``lo``.  The global range is one two-number aggregate; every year gets
    all bins (empty ones with count 0) from an ``explode`` of the bin
    numbers, then a left join of the counts.
    """
    res = comparison.where(F.col("diff").isNotNull()).select("year", "diff")
    rng = res.agg(F.min("diff").alias("lo"), F.max("diff").alias("hi")).first()
    if rng is None or rng["lo"] is None:
        return res.select(F.col("year"), F.lit(1).alias("bin"), F.lit(0.0).alias("lower"),
                          F.lit(0.0).alias("upper"), F.lit(0).cast("bigint").alias("count")).limit(0)
    lo, hi = float(rng["lo"]), float(rng["hi"])
    w = (hi - lo) / bins
    if w > 0:
        raw = F.ceil((F.col("diff") - F.lit(lo)) / F.lit(w))
        b = F.least(F.lit(bins), F.greatest(F.lit(1), raw)).cast("int")
    else:
        b = F.lit(1)
    counts = res.groupBy("year", b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    years = res.select("year").distinct().select("year", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = years.join(counts, ["year", "bin"], "left")
    return out.select("year", F.col("bin").cast("int").alias("bin"),
                      (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
                      (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def exceedance_density(per_cycle: DataFrame, points: int = 512) -> DataFrame:
    """Gaussian kernel density of unit exceedance shares within each cycle.

    Bandwidth ``0.9*min(sd, IQR/1.34)*m^-0.2`` (falling back to sd, then
    ``|first value|``, then 1).  Each value is spread over the ``points``
    grid map-side and summed with partial aggregation.
    """
    vals = per_cycle.where(F.col("p_bigger").isNotNull()).select("year", "state", F.col("p_bigger").alias("x"))
    q = exact_quantiles(vals, ["year"], "x", probs={"q25": 0.25, "q75": 0.75}, count_name="m", few_groups=True)
    mom = vals.groupBy("year").agg(F.stddev_samp("x").alias("_sd"), F.min("x").alias("_lo"),
                                   F.max("x").alias("_hi"), F.min_by("x", "state").alias("_first"))
    stats = q.join(mom, "year").where(F.col("m") >= 2)
    iqr = (F.col("q75") - F.col("q25")) / F.lit(1.34)
    lo_ = F.least(F.col("_sd"), iqr)
    base = (F.when(lo_ > 0, lo_).when(F.col("_sd") > 0, F.col("_sd"))
            .when(F.abs("_first") > 0, F.abs("_first")).otherwise(F.lit(1.0)))
    bw = F.lit(0.9) * base * F.pow(F.col("m").cast("double"), F.lit(-0.2))
    stats = stats.select("year", "m", bw.alias("bw"), "_lo", "_hi")
    gridded = vals.join(stats, "year").select(
        "year", "x", "m", "bw", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("g"))
    start = F.col("_lo") - 3 * F.col("bw")
    stop = F.col("_hi") + 3 * F.col("bw")
    at = start + (F.col("g") - 1) * (stop - start) / F.lit(points - 1)
    dens = gridded.select("year", "g", at.alias("at"), "m", "bw",
                          normal_pdf((at - F.col("x")) / F.col("bw")).alias("_k"))
    out = dens.groupBy("year", "g").agg(F.max("at").alias("x"), F.sum("_k").alias("_s"),
                                        F.max("m").alias("m"), F.max("bw").alias("bw"))
    return out.select("year", F.col("g").cast("int").alias("g"), "x",
                      (F.col("_s") / (F.col("m") * F.col("bw"))).alias("density"))


def sample_states(comparison: DataFrame, m: int = 30, seed: int = 2024) -> DataFrame:
    """All comparison rows of ``m`` units drawn without replacement.

    Each unit gets a seeded hash key; the ``m`` smallest keys win.  The
    key depends only on the unit code and the seed, so the choice is the
    same whatever the partitioning, and every subset is equally likely.
    The chosen list has at most ``m`` rows and is broadcast.
    """
    units = comparison.select("state").distinct()
    keyed = units.select("state", F.xxhash64(F.col("state"), F.lit(int(seed))).alias("_key"))
    chosen = keyed.orderBy("_key", "state").limit(m).select("state")
    return comparison.join(F.broadcast(chosen), "state", "left_semi").select(
        "state", "year", "k", "full_pts", "forecast_pts", "diff")


# ------------------------------------------------------ reference SQL
# DuckDB, over views of the input tables.  The wide draw tables are
# unpivoted with UNPIVOT; names are parsed with regular expressions.

STATE_DRAWS_LONG_SQL = """
WITH u AS (
  UNPIVOT (SELECT chain, iteration, draw, COLUMNS('^mu_matrix_[0-9]+_[0-9]+$') FROM state_fit_draws)
  ON COLUMNS('^mu_matrix_[0-9]+_[0-9]+$') INTO NAME variable VALUE value
), s AS (SELECT state, row_number() OVER (ORDER BY state) AS s FROM state_map),
l AS (
  SELECT s.state, CAST(2000 + 4 * (CAST(split_part(variable, '_', 4) AS INTEGER) - 1) AS INTEGER) AS year,
         CAST(draw AS BIGINT) AS draw, chain, value
  FROM u JOIN s ON CAST(split_part(variable, '_', 3) AS INTEGER) = s.s
  WHERE value IS NOT NULL
)
SELECT state, year, draw, chain,
       CAST(row_number() OVER (PARTITION BY state, year ORDER BY draw) AS INTEGER) AS k,
       value, 100 * (1 / (1 + exp(-value)) - 0.5) AS pts
FROM l
"""

FORECAST_DRAWS_LONG_SQL = """
WITH u AS (
  UNPIVOT (SELECT cutoff, draw, COLUMNS('^pred_[0-9]+$') FROM forecast_draws)
  ON COLUMNS('^pred_[0-9]+$') INTO NAME variable VALUE value
), s AS (SELECT state, row_number() OVER (ORDER BY state) AS s FROM state_map),
l AS (
  SELECT s.state, CAST(cutoff AS INTEGER) AS year, CAST(draw AS BIGINT) AS draw, value
  FROM u JOIN s ON CAST(split_part(variable, '_', 2) AS INTEGER) = s.s
  WHERE value IS NOT NULL
)
SELECT state, year, draw,
       CAST(row_number() OVER (PARTITION BY year, state ORDER BY draw) AS INTEGER) AS k,
       value, 100 * (1 / (1 + exp(-value)) - 0.5) AS pts
FROM l
"""

DRAW_QUANTILES_SQL = """
SELECT state, year, count(*) AS n_draws,
       quantile_cont(pts, 0.1) AS q10, quantile_cont(pts, 0.25) AS q25, quantile_cont(pts, 0.5) AS q50,
       quantile_cont(pts, 0.75) AS q75, quantile_cont(pts, 0.9) AS q90
FROM ({long}) GROUP BY state, year
"""

FIRST_DRAWS_SQL = "SELECT state, year, draw, k, value FROM ({long}) WHERE k <= 1000"

FORECAST_COMPARISON_SQL = """
WITH f AS ({long}), g AS ({forecast_long})
SELECT f.state, f.year, f.k, f.pts AS full_pts, g.pts AS forecast_pts, f.pts - g.pts AS diff
FROM f LEFT JOIN g ON f.state = g.state AND f.year = g.year AND f.k = g.k
WHERE f.year > 2004
"""

EXCEEDANCE_BY_CYCLE_SQL = """
SELECT state, year, count(forecast_pts) AS n_pairs,
       CASE WHEN count(forecast_pts) = count(*) AND count(*) > 0
            THEN avg(CASE WHEN full_pts > forecast_pts THEN 1.0 ELSE 0.0 END) END AS p_bigger
FROM ({comparison}) GROUP BY state, year
"""

EXCEEDANCE_BY_STATE_SQL = """
WITH o AS ({vote_order})
SELECT c.state, count(forecast_pts) AS n_pairs,
       CASE WHEN count(forecast_pts) = count(*) AND count(*) > 0
            THEN avg(CASE WHEN full_pts > forecast_pts THEN 1.0 ELSE 0.0 END) END AS p_bigger,
       any_value(o.position) AS position
FROM ({comparison}) c LEFT JOIN o ON c.state = o.state GROUP BY c.state
"""

RESIDUAL_HISTOGRAM_SQL = """
WITH r AS (SELECT year, diff FROM ({comparison}) WHERE diff IS NOT NULL),
b AS (SELECT min(diff) AS lo, max(diff) AS hi, (max(diff) - min(diff)) / 100 AS w FROM r),
c AS (SELECT year, CAST(least(100, greatest(1, ceil((diff - lo) / w))) AS INTEGER) AS bin, count(*) AS n
      FROM r, b GROUP BY ALL),
y AS (SELECT DISTINCT year FROM r),
g AS (SELECT year, CAST(unnest(range(1, 101)) AS INTEGER) AS bin FROM y)
SELECT g.year, g.bin, b.lo + (g.bin - 1) * b.w AS lower, b.lo + g.bin * b.w AS upper,
       coalesce(c.n, 0) AS count
FROM g CROSS JOIN b LEFT JOIN c ON g.year = c.year AND g.bin = c.bin
"""

DRAW_SCALAR_SUMMARY_SQL = """
WITH u AS (
  UNPIVOT (SELECT draw, log_density, sigma_zeta FROM state_fit_draws)
  ON log_density, sigma_zeta INTO NAME variable VALUE value
)
SELECT variable, count(value) AS n_draws, avg(value) AS mean,
       CASE WHEN count(value) > 1 THEN stddev_samp(value) END AS sd,
       quantile_cont(value, 0.1) AS q10, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       quantile_cont(value, 0.9) AS q90
FROM u GROUP BY variable
"""

UNPIVOT_DRAWS_SQL = """
WITH u AS (
  SELECT * FROM state_fit_draws
  UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (chain, iteration, draw))))
)
SELECT chain, iteration, CAST(draw AS BIGINT) AS draw, variable,
       CAST(CASE WHEN regexp_matches(variable, '_[0-9]+(_|$)')
                 THEN regexp_extract(variable, '_([0-9]+)(_|$)', 1) END AS INTEGER) AS idx1,
       CAST(CASE WHEN regexp_matches(variable, '_[0-9]+_[0-9]+$')
                 THEN regexp_extract(variable, '_([0-9]+)$', 1) END AS INTEGER) AS idx2,
       value
FROM u
"""


def draw_convergence(fit_draws: DataFrame) -> DataFrame:
    """Split potential scale reduction of every parameter: do its chains agree?

    Each chain's non-null draws are cut in iteration order into two halves of
    equal length, without the middle draw of an odd number.  ``rhat`` compares
    the halves' means with their variances and is near 1 when all agree; null
    when a half has fewer than two draws or nothing varies.
    """
    long = unpivot_draws(fit_draws, ["chain", "iteration", "draw"]).where(F.col("value").isNotNull())
    sizes = long.groupBy("variable", "chain").agg(F.count("*").alias("_n"))
    order = Window.partitionBy("variable", "chain").orderBy("iteration", "draw")
    placed = long.withColumn("_i", F.row_number().over(order)).join(sizes, ["variable", "chain"])
    half = F.floor(F.col("_n") / 2)
    side = F.when(F.col("_i") <= half, 0).when(F.col("_i") > F.col("_n") - half, 1)
    halves = placed.withColumn("_side", side).where("_side IS NOT NULL").groupBy("variable", "chain", "_side").agg(
        F.count("*").alias("_l"), F.avg("value").alias("_m"), F.var_samp("value").alias("_v"))
    spread = halves.groupBy("variable").agg(
        F.avg("_v").alias("_w"), F.var_samp("_m").alias("_b"), F.avg("_l").alias("_len"))
    chains = sizes.groupBy("variable").agg(F.sum("_n").alias("n_draws"), F.count("*").alias("n_chains"),
                                           F.min("_n").alias("_shortest"))
    ok = (F.col("_shortest") >= 4) & (F.col("_w") > 0)
    rhat = F.sqrt((F.col("_len") - 1) / F.col("_len") + F.try_divide("_b", "_w"))
    return chains.join(spread, "variable", "left").select("variable", "n_draws", "n_chains", F.when(ok, rhat).alias("rhat"))
