"""The poll feed as streams: incremental arrival, replays and restarts."""

import glob
import os
import shutil

from pyspark.sql import functions as F

from compare import data_root
from pollwise.functions.columns import utc_day
from pollwise.operators import cells, cleaning, counts
from pollwise.plans import runs
from pollwise.sources import tables
from pollwise.streaming import feeds


def _deliver(df, folder, name, work):
    """Write ``df`` as one Parquet file named ``name`` into ``folder``."""
    staging = os.path.join(work, "staging-" + name)
    df.coalesce(1).write.parquet(staging)
    part = glob.glob(os.path.join(staging, "part-*.parquet"))[0]
    shutil.copy(part, os.path.join(folder, name + ".parquet"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_stream_matches_batch_after_each_arrival(spark, tmp_path):
    root = data_root("odd")
    polls = tables.read_polls(spark, root)
    state_map = tables.read_state_map(spark, root)
    source = tmp_path / "feed"
    source.mkdir()
    base = str(tmp_path / "out")
    # Split rows by a hash of the whole row: versions of one poll and exact
    # repeats land in different files, and the latest version may come first.
    part = F.pmod(F.xxhash64(*[F.col(c) for c in polls.columns]), F.lit(3))
    keyed = polls.withColumn("_part", part)
    files = [keyed.where(F.col("_part") == i).drop("_part") for i in range(3)]
    _deliver(files[2], str(source), "b2", str(tmp_path))
    _deliver(files[0], str(source), "b0", str(tmp_path))
    first = feeds.run_clean_polls(spark, str(source), state_map, base)
    seen = files[2].unionByName(files[0])
    assert _same(first, cleaning.clean_polls(seen, state_map))
    _deliver(files[1], str(source), "b1", str(tmp_path))
    second = feeds.run_clean_polls(spark, str(source), state_map, base)
    assert _same(second, cleaning.clean_polls(polls, state_map))


def test_cell_stream_matches_batch_after_each_arrival(spark, tmp_path):
    """Made-up polls: one moves to another state and back out, one is withdrawn by a bad version."""
    state_map = spark.createDataFrame([("A", "a", "r", "d"), ("B", "b", "r", "d")],
                                      "state string, state_name string, region string, division string")
    day = "date'2020-11-03'"

    def rows(*given):
        return spark.createDataFrame(given, "poll_id long, state string, dem_pct double, hour int").selectExpr(
            "poll_id", "'P' pollster", "state", "2020 year", f"{day} election_date", f"{day} start_date", f"{day} end_date",
            "dem_pct", "45D rep_pct", "800L respondents", "50D final_dem_pct",
            "timestamp'2020-10-01 00:00:00' + make_interval(0, 0, 0, 0, hour) loaded_at")

    arrivals = [rows((1, "A", 50.0, 1), (2, "A", 48.0, 1), (3, "B", 47.0, 5)),
                rows((1, "B", 50.0, 2), (3, "B", 30.0, 4)),
                rows((2, "A", 99.0, 3), (1, "B", 51.0, 3))]
    source, base, seen = tmp_path / "feed", str(tmp_path / "out"), None
    source.mkdir()
    for number, polls in enumerate(arrivals):
        _deliver(polls, str(source), f"b{number}", str(tmp_path))
        seen = polls if seen is None else seen.unionByName(polls)
        got = feeds.run_cell_errors(spark, str(source), state_map, base)
        expected = cells.cell_errors(counts.poll_counts(cleaning.clean_polls(seen, state_map)))
        assert _same(got, expected) and got.count() == (2, 2, 1)[number]


def test_daily_arrivals_restart_does_not_double_count(spark, tmp_path):
    root = data_root("sf0.001")
    polls = tables.read_polls(spark, root)
    source = tmp_path / "feed"
    source.mkdir()
    _deliver(polls, str(source), "all", str(tmp_path))
    base = str(tmp_path / "out")
    once = feeds.run_daily_arrivals(spark, str(source), base).collect()
    again = feeds.run_daily_arrivals(spark, str(source), base).collect()
    assert sorted(once) == sorted(again)
    assert sum(r.n_rows for r in once) == polls.count()
    by_day = polls.groupBy(F.to_date("loaded_at").alias("day")).count()
    assert {r.day: r.n_rows for r in once} == {r.day: r["count"] for r in by_day.collect()}


def test_streams_follow_a_replaced_table(spark, tmp_path):
    polls = tables.read_polls(spark, data_root("odd"))
    root = tmp_path / "root"
    root.mkdir()
    shutil.copy(os.path.join(data_root("odd"), "state_map.parquet"), root)
    queries = [runs.stream_clean_polls, runs.stream_cell_errors, runs.stream_late_arrivals, runs.stream_daily_arrivals]
    some = polls.where("year = 2012")
    for table in (polls, some):
        _deliver(table, str(root), "polls", str(tmp_path / f"{table is some}"))
        clean = cleaning.clean_polls(table, tables.read_state_map(spark, str(root)))
        found = [query(spark, str(root)) for query in queries]
        assert _same(found[0], clean) and _same(found[1], cells.cell_errors(counts.poll_counts(clean)))
        late = table.where(F.to_date("loaded_at") > F.col("election_date")).count()
        assert found[2].agg(F.sum("n_rows")).first()[0] == late
        assert found[3].agg(F.sum("n_rows")).first()[0] == table.count()


def test_days_are_utc_in_any_time_zone(spark):
    times = spark.sql("select timestamp_seconds(86400 * 20000 - 1) as at union all select timestamp_seconds(86400 * 20000)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        days = [r[0] for r in times.select(F.unix_date(utc_day("at"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(days) == [19999, 20000]
