"""Deduplicating and validating the poll feed.

The feed repeats rows, re-sends corrected versions of a poll under the same
``poll_id`` and carries invalid rows.  The current version of a poll is its
row with the greatest ``loaded_at``; a poll is clean when that version
passes every rule, and quarantined with the first rule it breaks otherwise.

``latest_versions`` keeps the first row per ``poll_id`` in descending
``loaded_at`` order.  Spark plans this ``row_number() == 1`` filter with a
group limit on the map side (only one candidate per poll and partition is
shuffled), and the rows themselves are never packed into an aggregation
buffer, so a poll with many versions costs no more than one with a single
row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions.columns import trimmed
from pollwise.sources.schemas import POLL_COLUMNS

# Quarantine reasons, in the order the rules are checked.
REASONS = ["no_pollster", "unknown_state", "missing_value", "bad_share",
           "bad_respondents", "bad_outcome"]


def latest_versions(polls: DataFrame) -> DataFrame:
    """One row per ``poll_id``: the version with the greatest ``loaded_at``.

    Exact repeats collapse into one row; every column is kept unchanged.
    """
    w = Window.partitionBy("poll_id").orderBy(F.col("loaded_at").desc())
    ranked = polls.withColumn("_version", F.row_number().over(w))
    return ranked.where(F.col("_version") == 1).drop("_version")


def rejection_reason(pollster_trimmed: Column, state_known: Column) -> Column:
    """The first validation rule a poll row breaks, or null if it passes."""
    dem, rep = F.col("dem_pct"), F.col("rep_pct")
    resp, final = F.col("respondents"), F.col("final_dem_pct")
    return (F.when(pollster_trimmed.isNull() | (pollster_trimmed == ""), F.lit("no_pollster"))
            .when(~state_known, F.lit("unknown_state"))
            .when(dem.isNull() | rep.isNull() | resp.isNull() | final.isNull(), F.lit("missing_value"))
            .when((dem < 0) | (rep < 0) | (dem + rep > 100), F.lit("bad_share"))
            .when(resp <= 0, F.lit("bad_respondents"))
            .when(~((final > 0) & (final < 100)), F.lit("bad_outcome")))


def classify_polls(polls: DataFrame, state_map: DataFrame) -> DataFrame:
    """Current version of every poll with its trimmed pollster and ``reason``.

    ``reason`` is null for clean polls.  State codes must match a
    ``state_map`` code exactly (case matters).
    """
    latest = latest_versions(polls)
    codes = state_map.select(F.col("state").alias("_code")).distinct()
    joined = latest.join(codes, latest["state"] == codes["_code"], "left")
    pollster = trimmed("pollster")
    return joined.select(
        *[pollster.alias("pollster") if c == "pollster" else F.col(c) for c in POLL_COLUMNS],
        rejection_reason(pollster, F.col("_code").isNotNull()).alias("reason"))


def clean_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*POLL_COLUMNS)


def quarantine_from_classified(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("poll_id", "loaded_at", "reason")


def clean_polls(polls: DataFrame, state_map: DataFrame) -> DataFrame:
    """One current, valid row per poll, pollster trimmed."""
    return clean_from_classified(classify_polls(polls, state_map))


def poll_quarantine(polls: DataFrame, state_map: DataFrame) -> DataFrame:
    """Polls whose current version fails validation, with the first reason."""
    return quarantine_from_classified(classify_polls(polls, state_map))


def duplicate_poll_report(polls: DataFrame) -> DataFrame:
    """Poll ids seen in more than one row, telling repeats from corrections.

    ``changed`` is true when two rows of the id differ in a column other
    than ``loaded_at`` (null equal to null).  That is decided in the same
    single aggregation: a column differs when its min and max differ or
    when it is null in some rows but not all.
    """
    others = [c for c in polls.columns if c not in ("poll_id", "loaded_at")]
    aggs = [F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("loaded_at").alias("n_versions"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded")]
    for c in others:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"),
                 F.count(c).alias(f"_cnt_{c}")]
    grouped = polls.groupBy("poll_id").agg(*aggs).where(F.col("n_rows") > 1)
    changed = F.lit(False)
    for c in others:
        differs = ((F.col(f"_min_{c}") != F.col(f"_max_{c}"))
                   | ((F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("n_rows"))))
        changed = changed | F.coalesce(differs, F.lit(False))
    return grouped.select("poll_id", "n_rows", "n_versions", "first_loaded", "last_loaded",
                          changed.alias("changed"))


def final_window_polls(clean: DataFrame, days: int = 21) -> DataFrame:
    """Clean polls whose field period ended within ``days`` before election day.

    Both bounds are inclusive calendar dates; the filter is a plain
    predicate on the clean table, so it runs in the scan's stage.
    """
    end, elect = F.col("end_date"), F.col("election_date")
    return clean.where((end >= F.date_sub(elect, days)) & (end <= elect))


# Reference SQL (DuckDB) for the tables above, over views named after the
# input tables.  The current version of a poll is its latest row.
LATEST_POLLS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY poll_id ORDER BY loaded_at DESC) AS rn FROM polls
) WHERE rn = 1
"""

CLASSIFIED_POLLS_SQL = f"""
WITH latest AS ({LATEST_POLLS_SQL}),
t AS (
  SELECT l.*, regexp_replace(l.pollster, '^\\s+|\\s+$', '', 'g') AS pollster_t,
         m.state IS NOT NULL AS known
  FROM latest l LEFT JOIN (SELECT DISTINCT state FROM state_map) m ON l.state = m.state
)
SELECT poll_id, pollster_t AS pollster, state, year, election_date, start_date, end_date,
       dem_pct, rep_pct, respondents, final_dem_pct, loaded_at,
       CASE WHEN pollster_t IS NULL OR pollster_t = '' THEN 'no_pollster'
            WHEN NOT known THEN 'unknown_state'
            WHEN dem_pct IS NULL OR rep_pct IS NULL OR respondents IS NULL
                 OR final_dem_pct IS NULL THEN 'missing_value'
            WHEN dem_pct < 0 OR rep_pct < 0 OR dem_pct + rep_pct > 100 THEN 'bad_share'
            WHEN respondents <= 0 THEN 'bad_respondents'
            WHEN NOT (final_dem_pct > 0 AND final_dem_pct < 100) THEN 'bad_outcome'
       END AS reason
FROM t
"""

CLEAN_POLLS_SQL = f"""
SELECT * EXCLUDE (reason) FROM ({CLASSIFIED_POLLS_SQL}) WHERE reason IS NULL
"""

POLL_QUARANTINE_SQL = f"""
SELECT poll_id, loaded_at, reason FROM ({CLASSIFIED_POLLS_SQL}) WHERE reason IS NOT NULL
"""

DUPLICATE_POLL_REPORT_SQL = """
SELECT poll_id, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_versions,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       count(DISTINCT (pollster, state, year, election_date, start_date, end_date, dem_pct,
                       rep_pct, respondents, final_dem_pct)) > 1 AS changed
FROM polls GROUP BY poll_id HAVING count(*) > 1
"""

FINAL_WINDOW_POLLS_SQL = f"""
SELECT * FROM ({CLEAN_POLLS_SQL})
WHERE end_date >= election_date - INTERVAL 21 DAY AND end_date <= election_date
"""

LOADED_POLLS_SQL = "SELECT * FROM polls"

UPSERTED_POLLS_SQL = LATEST_POLLS_SQL
