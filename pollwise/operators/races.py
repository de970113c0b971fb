"""Polls seen race by race: a race is one unit in one cycle.

How polls of a race agree with each other, how a pollster does against its
rivals, what the average was on every day of the campaign, and how many races a
party is likely to win.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions.columns import normal_cdf, trimmed, utc_day
from pollwise.functions.distributions import chi_square_cdf_col
from pollwise.operators.cleaning import rejection_reason
from pollwise.operators.counts import poll_counts

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RACE = ["state", "year"]


def herding_check(counts: DataFrame) -> DataFrame:
    """Whether the polls of a race agree more than sampling error allows.

    ``chi2`` compares each poll's count with the race's pooled ``share``; ``ratio`` is
    near 1 when polls differ as much as chance makes them, and ``p_closer`` is the
    probability that chance brings them this close together or closer.  Races
    with one poll are left out, and the three are null where all answers agree.
    """
    y, n = F.col("y"), F.col("n")
    sums = counts.where(n > 0).groupBy(*RACE).agg(
        F.count("*").alias("n_polls"), F.sum("y").alias("_y"), F.sum("n").alias("_n"), F.sum(y * y / n).alias("_yy"))
    share = F.col("_y") / F.col("_n")
    chi2 = F.when((share > 0) & (share < 1), F.greatest(F.lit(0.0), (F.col("_yy") - share * F.col("_y")) / (share * (1 - share))))
    others = F.col("n_polls") - 1
    return (sums.where("n_polls > 1").select(*RACE, "n_polls", share.alias("share"), chi2.alias("chi2"))
            .select("*", (F.col("chi2") / others).alias("ratio"), chi_square_cdf_col(F.col("chi2"), others).alias("p_closer")))


def pollster_ratings(clean: DataFrame) -> DataFrame:
    """Each pollster's error against that of its rivals in the same races.

    A poll's excess is its two-party error in points beyond the average error that
    chance alone gives a poll of its size.  ``rating`` averages, over races, the
    pollster's mean excess minus that of all other pollsters there; races with a
    single pollster are left out.
    """
    polls = poll_counts(clean, "dem_pct", "rep_pct", "final_dem_pct").where("n > 0")
    chance = 100 * F.sqrt(2 * F.col("outcome") * (1 - F.col("outcome")) / (F.pi() * F.col("n")))
    error = F.abs(100 * F.col("dem_pct") / (F.col("dem_pct") + F.col("rep_pct")) - F.col("final_dem_pct"))
    own = polls.groupBy("pollster", *RACE).agg(F.sum(error - chance).alias("_own"), F.count("*").alias("_n"))
    race = own.groupBy(*RACE).agg(F.sum("_own").alias("_all"), F.sum("_n").alias("_polls"))
    rivals = F.col("_polls") - F.col("_n")
    margin = F.col("_own") / F.col("_n") - (F.col("_all") - F.col("_own")) / rivals
    return own.join(race, RACE).where(rivals > 0).withColumn("_margin", margin).groupBy("pollster").agg(
        F.count("*").alias("n_races"), F.sum("_n").alias("n_polls"), F.avg("_margin").alias("rating"),
        F.when(F.count("*") > 1, F.stddev_samp("_margin") / F.sqrt(F.count("*"))).alias("rating_se"))


def daily_averages(polls: DataFrame, state_map: DataFrame, days: int = 21) -> DataFrame:
    """The pooled two-party share of each race on each day, from what had arrived.

    On a day a poll counts by the version received last, if that one is valid and
    its field period ended within ``days``.  So a version counts from the day it
    arrives to the day before the next one does.
    """
    versions = polls.dropDuplicates(["poll_id", "loaded_at"])
    arrived = utc_day("loaded_at")
    following = F.lead(arrived).over(Window.partitionBy("poll_id").orderBy("loaded_at"))
    codes = state_map.select(F.col("state").alias("_code")).distinct()
    # Results come after the campaign, so no rule on them can apply.
    valid = (versions.withColumn("_from", F.greatest(arrived, "end_date"))
             .withColumn("_to", F.least(F.date_sub(following, 1), F.date_add("end_date", days), "election_date"))
             .where("_from <= _to").withColumn("final_dem_pct", F.lit(50.0)).withColumn("pollster", trimmed("pollster"))
             .join(codes, F.col("state") == F.col("_code"), "left")
             .where(rejection_reason(F.col("pollster"), F.col("_code").isNotNull()).isNull()))
    daily = poll_counts(valid, "_from", "_to").withColumn("day", F.explode(F.sequence("_from", "_to")))
    share = 100 * F.sum("y") / F.sum("n")
    return daily.groupBy(*RACE, "day").agg(
        F.count("*").alias("n_polls"), F.count_distinct("pollster").alias("n_pollsters"),
        F.when(F.sum("n") > 0, share).alias("dem_pct_2p"))


def race_outlook(counts: DataFrame, spreads: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each race's true log-odds, from its polls and the forecast of their error.

    ``spreads`` has the spread of house effects per ``cutoff`` and ``forecasts`` the
    error's ``mean`` and ``variance`` per ``cutoff`` and ``state``.  Returns those keys
    with ``mean``, ``sampling`` (variance without the shared error) and ``p_win``.
    """
    cells = counts.groupBy("pollster", F.col("year").alias("cutoff"), "state").agg(F.sum("y").alias("y"), F.sum("n").alias("n"))
    odds = F.log((F.col("y") + 0.5) / (F.col("n") - F.col("y") + 0.5))
    weight = 1 / (1 / (F.col("y") + 0.5) + 1 / (F.col("n") - F.col("y") + 0.5) + F.col("sigma_zeta") ** 2)
    pooled = cells.join(spreads, "cutoff").groupBy("cutoff", "state").agg(
        (F.sum(weight * odds) / F.sum(weight)).alias("_odds"), (1 / F.sum(weight)).alias("sampling"))
    mean = F.col("_odds") - F.col("mean")
    return pooled.join(forecasts, ["cutoff", "state"]).select(
        "cutoff", "state", mean.alias("mean"), "sampling",
        normal_cdf(mean / F.sqrt(F.col("sampling") + F.col("variance"))).alias("p_win"))


def wins_distribution(outlook: DataFrame, joint: DataFrame, draws: int = 40_000, seed: int = 1) -> DataFrame:
    """``cutoff``, ``wins``, ``n_states``, ``probability`` and ``at_least``.

    ``joint`` has the covariances of the errors of every two states, which make
    races go together.  The joint outcomes of a cutoff's races are drawn at once;
    the drawn shares are right to about 0.005.
    """
    columns = ["cutoff", "wins", "n_states", "probability", "at_least"]

    def count(races: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        if races.empty:
            return pd.DataFrame(columns=columns)
        races = races.sort_values("state", ignore_index=True)
        place = {state: i for i, state in enumerate(races["state"])}
        known = pairs[pairs["state_a"].isin(place) & pairs["state_b"].isin(place)]
        a, b = (known[c].map(place).to_numpy(int) for c in ("state_a", "state_b"))
        cov = np.diag(races["sampling"].to_numpy())
        cov[a, b] += known["covariance"]
        cov[b[a != b], a[a != b]] += known["covariance"].to_numpy()[a != b]
        normal = np.random.default_rng(seed).standard_normal((draws // 2, len(races))) @ np.linalg.cholesky(cov).T
        mean = races["mean"].to_numpy()
        wins = np.concatenate([(mean + normal > 0).sum(axis=1), (mean - normal > 0).sum(axis=1)])
        share = np.bincount(wins, minlength=len(races) + 1) / len(wins)
        return pd.DataFrame(dict(zip(columns, [races["cutoff"][0], np.arange(len(share)), len(races), share,
                                               share[::-1].cumsum()[::-1]])))

    return outlook.groupBy("cutoff").cogroup(joint.groupBy("cutoff")).applyInPandas(
        count, "cutoff int, wins int, n_states int, probability double, at_least double")
