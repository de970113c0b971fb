"""Poll counts, true shares, orderings and the model-ready poll table.

Aggregates over polls are plain ``groupBy`` aggregations: Spark combines
partial results on the map side, so a pollster holding a large share of
all polls costs no single task more than its partition.  Per-poll sizes of
a poll's group are computed as a small aggregate joined back, never as a
window partitioned by a skewed key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions.columns import cycle_number, safe_divide
from pollwise.operators.keys import dense_ids, number_rows, unit_positions


def poll_counts(clean: DataFrame, *others: str) -> DataFrame:
    """Binomial counts of each clean poll, and its columns named in ``others``.

    ``n = floor((rep + dem) / 100 * respondents)`` and
    ``y = floor(dem / 100 * respondents)`` in double arithmetic in exactly
    this order (so 29% of 100 gives 28), then stored as integers.
    """
    resp = F.col("respondents")
    n = F.floor((F.col("rep_pct") + F.col("dem_pct")) / F.lit(100.0) * resp)
    y = F.floor(F.col("dem_pct") / F.lit(100.0) * resp)
    return clean.select(
        "poll_id", "pollster", "state", "year",
        (F.col("final_dem_pct") / F.lit(100.0)).alias("outcome"),
        n.cast("bigint").alias("n"), y.cast("bigint").alias("y"), *others)


def two_party_share(vote_returns: DataFrame, state_map: DataFrame) -> DataFrame:
    """True two-party shares per unit and cycle, with the unit name."""
    dem, rep = F.col("dem_votes"), F.col("rep_votes")
    total = dem + rep
    valid = total.isNotNull() & (total != 0)
    share = F.when(valid, safe_divide(dem.cast("double"), total.cast("double")))
    rep_share = F.when(valid, safe_divide(rep.cast("double"), total.cast("double")))
    names = state_map.select("state", "state_name")
    return (vote_returns.join(names, "state", "left")
            .select("year", "state", "state_name", share.alias("dem_share"),
                    (F.lit(100.0) * share).alias("dem_pct_2p"),
                    (F.lit(100.0) * rep_share).alias("rep_pct_2p")))


def state_vote_order(vote_returns: DataFrame, year: int = 2020) -> DataFrame:
    """Units ordered by their Democratic two-party share in ``year``.

    ``position`` runs 1..N without gaps; ties go to the code in byte
    order.  Units missing from the unit map are included.
    """
    total = F.col("dem_votes") + F.col("rep_votes")
    rows = (vote_returns.where((F.col("year") == year) & total.isNotNull() & (total > 0))
            .select("state", (F.col("dem_votes").cast("double") / total.cast("double")).alias("dem_share")))
    place = F.row_number().over(Window.orderBy("dem_share", "state"))  # one row per unit
    return rows.select("state", "dem_share", place.cast("int").alias("position"))


def pollster_accuracy(clean: DataFrame) -> DataFrame:
    """Raw two-party error of each pollster-cycle, in percentage points."""
    dem, rep = F.col("dem_pct"), F.col("rep_pct")
    err = F.lit(100.0) * dem / (dem + rep) - F.col("final_dem_pct")
    return (clean.where(dem + rep > 0)
            .withColumn("_err", err)
            .groupBy("pollster", "year")
            .agg(F.count(F.lit(1)).alias("n_polls"),
                 F.count_distinct("state").alias("n_states"),
                 F.avg("_err").alias("mean_error"),
                 F.avg(F.abs("_err")).alias("mean_abs_error")))


def approx_pollster_counts(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Polls and approximate distinct pollsters per unit and cycle.

    HyperLogLog++ sketches merge across partitions, so the distinct count
    needs no shuffle of pollster names by group.
    """
    return clean.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.approx_count_distinct("pollster", rsd).alias("n_pollsters"))


def state_poll_coverage(clean: DataFrame, grid: DataFrame) -> DataFrame:
    """Polling density of every unit and cycle, unpolled ones as zeros."""
    per_cell = clean.groupBy("state", "year").agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.count_distinct("pollster").alias("n_pollsters"),
        F.sum("respondents").alias("respondents"))
    out = grid.select("state", "year").join(per_cell, ["state", "year"], "left")
    return out.select("state", "year",
                      F.coalesce("n_polls", F.lit(0)).cast("bigint").alias("n_polls"),
                      F.coalesce("n_pollsters", F.lit(0)).cast("bigint").alias("n_pollsters"),
                      F.coalesce("respondents", F.lit(0)).cast("bigint").alias("respondents"))


def regular_pollster_states(clean: DataFrame, k: int = 5) -> DataFrame:
    """Pollster-state pairs polled in at least ``k`` distinct cycles."""
    return (clean.groupBy("pollster", "state")
            .agg(F.count_distinct("year").alias("n_cycles"), F.count(F.lit(1)).alias("n_polls"))
            .where(F.col("n_cycles") >= k))


def poll_group_sizes(clean: DataFrame) -> DataFrame:
    """Each clean poll with the sizes of its cell and its pollster-cycle."""
    cells = clean.groupBy("pollster", "year", "state").agg(F.count(F.lit(1)).alias("cell_polls"))
    cycles = cells.groupBy("pollster", "year").agg(
        F.sum("cell_polls").alias("pollster_cycle_polls"),
        F.count(F.lit(1)).alias("pollster_cycle_states"))
    return (clean.select("poll_id", "pollster", "year", "state")
            .join(cells, ["pollster", "year", "state"])
            .join(cycles, ["pollster", "year"])
            .select("poll_id", "pollster", "year", "state", "cell_polls",
                    F.col("pollster_cycle_polls").cast("bigint").alias("pollster_cycle_polls"),
                    "pollster_cycle_states"))


def multi_state_pollsters(counts: DataFrame) -> DataFrame:
    """Polls of pollster-cycles with two or more states, renumbered.

    ``p`` numbers the kept pollster-cycles and ``pt`` their state cells,
    1-based in byte order, over the kept rows only.
    """
    cell = ["pollster", "year", "state"]
    cells = counts.select(*cell).distinct()
    cycles = cells.groupBy("pollster", "year").agg(F.count("state").alias("_states")).where("_states >= 2")
    # Only cells are numbered, so polls are read once for them and once for the result.
    pt = number_rows(cells.join(cycles, ["pollster", "year"], "left_semi"), cell, name="pt")
    ids = pt.join(dense_ids(pt, ["pollster", "year"], "p"), ["pollster", "year"])
    return counts.join(ids, cell).select("poll_id", *cell, "outcome", "n", "y", "p", "pt")


def geography_ids(state_map: DataFrame) -> DataFrame:
    """Every unit with name, region, division and the indices s, r, d."""
    s = unit_positions(state_map)
    r = dense_ids(state_map, ["region"], "r", few_keys=True)
    d = dense_ids(state_map, ["division"], "d", few_keys=True)
    return (state_map.join(s, "state").join(r, "region")
            .join(d, "division")
            .select("state", "state_name", "region", "division", "s", "r", "d"))


def prepare_polls(clean: DataFrame, state_map: DataFrame, n_units: int, n_cycles: int = 6,
                  first_year: int = 2000, step: int = 4) -> DataFrame:
    """The model-ready poll table: counts, geography and every index.

    Ids come from the whole clean table and from ``state_map``, so they do
    not change when rows are filtered later.  ``rt`` and ``dt`` keep the
    region-major numbering ``(r-1)*n_cycles + t``; models join on natural
    keys instead.
    """
    counts = poll_counts(clean, "election_date")
    geo = geography_ids(state_map)
    i = dense_ids(clean, ["state", "election_date"], "i", few_keys=True)
    p = dense_ids(clean, ["pollster", "year", "state"], "p")
    t = cycle_number("year", first_year, step)
    joined = (counts.join(geo, "state")
              .join(i, ["state", "election_date"])
              .join(p, ["pollster", "year", "state"]))
    return joined.select(
        "poll_id", "pollster", "state", "year", "election_date", "state_name", "region",
        "division", "outcome", "n", "y", "i", "s", t.alias("t"), "r", "d",
        ((F.col("r") - 1) * n_cycles + t).cast("int").alias("rt"),
        ((F.col("d") - 1) * n_cycles + t).cast("int").alias("dt"),
        ((t - 1) * n_units + F.col("s")).cast("int").alias("x"), "p")


def dimension_sizes(prepared: DataFrame) -> DataFrame:
    """Sizes of the model problem: polls and the largest index of each level."""
    return prepared.agg(
        F.count(F.lit(1)).alias("n_polls"),
        F.max("s").cast("int").alias("n_states"),
        F.max("t").cast("int").alias("n_cycles"),
        F.max("r").cast("int").alias("n_regions"),
        F.max("d").cast("int").alias("n_divisions"),
        F.max("p").cast("int").alias("n_cells"),
        F.count_distinct("pollster", "year").alias("n_pollster_cycles"))


# Reference SQL (DuckDB).  ``{clean}`` is replaced by the clean-poll query.
POLL_COUNTS_SQL = """
SELECT poll_id, pollster, state, year, final_dem_pct / 100 AS outcome,
       CAST(floor((rep_pct + dem_pct) / 100 * respondents) AS BIGINT) AS n,
       CAST(floor(dem_pct / 100 * respondents) AS BIGINT) AS y
FROM ({clean})
"""

TWO_PARTY_SHARE_SQL = """
SELECT v.year, v.state, m.state_name,
       CASE WHEN dem_votes + rep_votes <> 0 THEN dem_votes / (dem_votes + rep_votes) END AS dem_share,
       CASE WHEN dem_votes + rep_votes <> 0 THEN 100 * dem_votes / (dem_votes + rep_votes) END AS dem_pct_2p,
       CASE WHEN dem_votes + rep_votes <> 0 THEN 100 * rep_votes / (dem_votes + rep_votes) END AS rep_pct_2p
FROM vote_returns v LEFT JOIN state_map m ON v.state = m.state
"""

STATE_VOTE_ORDER_SQL = """
SELECT state, dem_share, CAST(row_number() OVER (ORDER BY dem_share, state) AS INTEGER) AS position
FROM (SELECT state, dem_votes / (dem_votes + rep_votes) AS dem_share FROM vote_returns
      WHERE year = 2020 AND dem_votes + rep_votes > 0)
"""

POLLSTER_ACCURACY_SQL = """
SELECT pollster, year, count(*) AS n_polls, count(DISTINCT state) AS n_states,
       avg(100 * dem_pct / (dem_pct + rep_pct) - final_dem_pct) AS mean_error,
       avg(abs(100 * dem_pct / (dem_pct + rep_pct) - final_dem_pct)) AS mean_abs_error
FROM ({clean}) WHERE dem_pct + rep_pct > 0 GROUP BY pollster, year
"""

PANEL_GRID_SQL = """
SELECT state, CAST(year AS INTEGER) AS year, CAST(s AS INTEGER) AS s,
       CAST((year - 2000) / 4 + 1 AS INTEGER) AS t,
       CAST(((year - 2000) / 4) * (SELECT count(*) FROM state_map) + s AS INTEGER) AS x
FROM (SELECT state, row_number() OVER (ORDER BY state) AS s FROM state_map)
CROSS JOIN (SELECT unnest(range(2000, 2021, 4)) AS year)
"""

STATE_POLL_COVERAGE_SQL = """
SELECT g.state, g.year, coalesce(n_polls, 0) AS n_polls, coalesce(n_pollsters, 0) AS n_pollsters,
       CAST(coalesce(respondents, 0) AS BIGINT) AS respondents
FROM (SELECT state, CAST(year AS INTEGER) AS year FROM state_map
      CROSS JOIN (SELECT unnest(range(2000, 2021, 4)) AS year)) g
LEFT JOIN (SELECT state, year, count(*) AS n_polls, count(DISTINCT pollster) AS n_pollsters,
                  sum(respondents) AS respondents FROM ({clean}) GROUP BY state, year) c
ON g.state = c.state AND g.year = c.year
"""

REGULAR_POLLSTER_STATES_SQL = """
SELECT pollster, state, count(DISTINCT year) AS n_cycles, count(*) AS n_polls
FROM ({clean}) GROUP BY pollster, state HAVING count(DISTINCT year) >= 5
"""

POLL_GROUP_SIZES_SQL = """
SELECT poll_id, pollster, year, state,
       count(*) OVER (PARTITION BY pollster, year, state) AS cell_polls,
       count(*) OVER (PARTITION BY pollster, year) AS pollster_cycle_polls,
       (SELECT count(DISTINCT c2.state) FROM ({clean}) c2
        WHERE c2.pollster = c.pollster AND c2.year = c.year) AS pollster_cycle_states
FROM ({clean}) c
"""

MULTI_STATE_POLLSTERS_SQL = """
WITH c AS ({counts}),
k AS (SELECT * FROM c WHERE (pollster, year) IN
      (SELECT (pollster, year) FROM c GROUP BY pollster, year HAVING count(DISTINCT state) >= 2))
SELECT poll_id, pollster, year, state, outcome, n, y,
       CAST(dense_rank() OVER (ORDER BY pollster, year) AS INTEGER) AS p,
       CAST(dense_rank() OVER (ORDER BY pollster, year, state) AS INTEGER) AS pt
FROM k
"""

PREPARE_POLLS_SQL = """
WITH c AS ({clean}),
s AS (SELECT state, row_number() OVER (ORDER BY state) AS s FROM state_map),
r AS (SELECT region, row_number() OVER (ORDER BY region) AS r FROM (SELECT DISTINCT region FROM state_map)),
d AS (SELECT division, row_number() OVER (ORDER BY division) AS d FROM (SELECT DISTINCT division FROM state_map)),
n AS (SELECT count(*) AS n_units FROM state_map)
SELECT c.poll_id, c.pollster, c.state, c.year, c.election_date, m.state_name, m.region, m.division,
       c.final_dem_pct / 100 AS outcome,
       CAST(floor((c.rep_pct + c.dem_pct) / 100 * c.respondents) AS BIGINT) AS n,
       CAST(floor(c.dem_pct / 100 * c.respondents) AS BIGINT) AS y,
       CAST(dense_rank() OVER (ORDER BY c.state, c.election_date) AS INTEGER) AS i,
       CAST(s.s AS INTEGER) AS s, CAST((c.year - 2000) / 4 + 1 AS INTEGER) AS t,
       CAST(r.r AS INTEGER) AS r, CAST(d.d AS INTEGER) AS d,
       CAST((r.r - 1) * 6 + (c.year - 2000) / 4 + 1 AS INTEGER) AS rt,
       CAST((d.d - 1) * 6 + (c.year - 2000) / 4 + 1 AS INTEGER) AS dt,
       CAST(((c.year - 2000) / 4) * n.n_units + s.s AS INTEGER) AS x,
       CAST(dense_rank() OVER (ORDER BY c.pollster, c.year, c.state) AS INTEGER) AS p
FROM c JOIN state_map m ON c.state = m.state JOIN s ON c.state = s.state
JOIN r ON m.region = r.region JOIN d ON m.division = d.division CROSS JOIN n
"""

DIMENSION_SIZES_SQL = """
SELECT count(*) AS n_polls, max(s) AS n_states, max(t) AS n_cycles, max(r) AS n_regions,
       max(d) AS n_divisions, max(p) AS n_cells,
       count(DISTINCT (pollster, year)) AS n_pollster_cycles
FROM ({prepared})
"""

UNIT_HIERARCHY_SQL = """
WITH c AS ({clean}),
s AS (SELECT state, row_number() OVER (ORDER BY state) AS s FROM state_map),
r AS (SELECT region, row_number() OVER (ORDER BY region) AS r FROM (SELECT DISTINCT region FROM state_map)),
d AS (SELECT division, row_number() OVER (ORDER BY division) AS d FROM (SELECT DISTINCT division FROM state_map)),
f AS (SELECT state, min(year) AS first_year FROM c GROUP BY state)
SELECT m.state, m.state_name, m.division, m.region, CAST(s.s AS INTEGER) AS s,
       CAST(d.d AS INTEGER) AS d, CAST(r.r AS INTEGER) AS r,
       f.first_year IS NOT NULL AS polled, CAST(f.first_year AS INTEGER) AS first_year
FROM state_map m JOIN s ON m.state = s.state JOIN r ON m.region = r.region
JOIN d ON m.division = d.division LEFT JOIN f ON m.state = f.state
"""

APPROX_POLLSTER_COUNTS_SQL = """
SELECT state, year, count(*) AS n_polls, count(DISTINCT pollster) AS n_pollsters
FROM ({clean}) GROUP BY state, year
"""
