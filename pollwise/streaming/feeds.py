"""The poll feed as Structured Streaming queries.

Polls are read as a stream of files in arrival order.  Each query uses
``foreachBatch`` with writes that are idempotent per batch id, so the
at-least-once replay of the last batch after a restart (from the query's
checkpoint) never double counts.  No watermark is set, so no row is dropped for lateness;
state that spans batches is kept in written tables and merged by key
(exact distinct counts need every key, which a sketch would not give).

The ``run_*`` functions drive a query to completion over everything that
has arrived (``availableNow``) and return the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollwise.functions.columns import trimmed, utc_day
from pollwise.operators import cells as cells_ops
from pollwise.operators import cleaning, counts
from pollwise.session import is_folder
from pollwise.sources import versions
from pollwise.sources.schemas import POLLS


def poll_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Poll rows as a stream, with the declared schema.

    ``path`` is a folder that receives poll files (or one file), optionally followed by a
    file-name pattern (``folder/polls*.parquet``); files are picked up in
    arrival order.
    """
    folder, _, pattern = path.rstrip("/").rpartition("/")
    if "*" in pattern or (pattern.endswith(".parquet") and not is_folder(spark, path)):
        reader = spark.readStream.schema(POLLS).option("pathGlobFilter", pattern)
    else:
        folder, reader = path, spark.readStream.schema(POLLS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder)


def _drain(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={int(batch_id)}")


# ------------------------------------------------------- clean and cells

CHECKED = T.StructType([*POLLS.fields, T.StructField("reason", T.StringType())])
CELLS = T.StructType().add("pollster", "string").add("year", "integer").add("state", "string").add(
    "n_polls", "long").add("y", "long").add("n", "long").add("outcome", "double").add("z", "double").add(
    "v", "double").add("batch", "long")


def checked_polls(spark: SparkSession, base: str) -> versions.KeyedTable:
    """The latest version of every poll with the rule it breaks, if any."""
    return versions.KeyedTable(spark, f"{base}/polls", CHECKED, ["poll_id"], "loaded_at")


def run_clean_polls(spark: SparkSession, source: str, state_map: DataFrame, base: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Current clean polls, kept as versions arrive.

    Each batch is validated as it arrives and merged by ``poll_id``.  A later
    version replaces an earlier one whether either is clean or not, so the
    clean polls and the quarantine are the two parts of one table.
    """
    polls = checked_polls(spark, base)
    _drain(poll_stream(spark, source, files_per_trigger),
           lambda df, bid: polls.merge(cleaning.classify_polls(df, state_map), bid), f"{base}/_checkpoint")
    return cleaning.clean_from_classified(polls.current())


def run_cell_errors(spark: SparkSession, source: str, state_map: DataFrame, base: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Cell counts and errors from the current clean versions.

    A batch touches the cells of its polls and those that the polls were in
    before; only these are computed again.  The list of touched cells is
    written before the polls are merged, so a restart in between misses none.
    """
    keys = cells_ops.CELL_KEYS
    polls = checked_polls(spark, base)
    table = versions.KeyedTable(spark, f"{base}/cells", CELLS, keys, "batch")

    def handle(df: DataFrame, bid: int) -> None:
        listed = f"{base}/touched/{int(bid)}"
        if not polls.has(bid):
            arrived = cleaning.classify_polls(df, state_map)
            before = polls.current_among(arrived.select("poll_id"), ["poll_id"])
            arrived.select(*keys).union(before.select(*keys)).dropna().distinct().write.mode("overwrite").parquet(listed)
            polls.merge(arrived, bid)
        touched = spark.read.parquet(listed)
        clean = cleaning.clean_from_classified(polls.current_among(touched, keys))
        cells = cells_ops.cell_errors(counts.poll_counts(clean))
        # A touched cell that has no polls any more stays as a row without counts.
        table.merge(touched.join(cells, keys, "left").withColumn("batch", F.lit(int(bid)).cast("long")), bid)

    _drain(poll_stream(spark, source, files_per_trigger), handle, f"{base}/_checkpoint")
    return table.current().where("n_polls IS NOT NULL").drop("batch")


# ------------------------------------------------------------ monitoring

def run_late_arrivals(spark: SparkSession, source: str, base: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Rows loaded after their election day, per cycle.

    Each batch writes its late rows summarised per (year, poll_id); the
    final table sums rows, counts distinct polls and takes the longest
    delay over all batches.
    """
    parts = f"{base}/late_parts"

    def handle(df: DataFrame, bid: int) -> None:
        delay = F.datediff(F.to_date("loaded_at"), F.col("election_date"))
        late = df.where(delay > 0).groupBy("year", "poll_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.max(delay).alias("max_delay"))
        _write_batch(late, parts, bid)

    _drain(poll_stream(spark, source, files_per_trigger), handle, f"{base}/_checkpoint_late")
    logged = spark.read.schema("year int, poll_id long, n_rows long, max_delay int, batch long").parquet(parts)
    return logged.groupBy("year").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count_distinct("poll_id").alias("n_polls"),
        F.max("max_delay").cast("int").alias("max_delay_days"))


def run_daily_arrivals(spark: SparkSession, source: str, base: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Arriving rows per UTC calendar day of ``loaded_at``.

    Each batch writes per (day, poll_id, pollster) row counts; the final
    table sums rows and counts distinct polls and trimmed pollster names.
    """
    parts = f"{base}/daily_parts"

    def handle(df: DataFrame, bid: int) -> None:
        daily = df.groupBy(utc_day("loaded_at").alias("day"), "poll_id", trimmed("pollster").alias("pollster")).agg(
            F.count(F.lit(1)).alias("n_rows"))
        _write_batch(daily, parts, bid)

    _drain(poll_stream(spark, source, files_per_trigger), handle, f"{base}/_checkpoint_daily")
    logged = spark.read.schema("day date, poll_id long, pollster string, n_rows long, batch long").parquet(parts)
    return logged.groupBy("day").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count_distinct("poll_id").alias("n_polls"),
        F.count_distinct("pollster").alias("n_pollsters"))


LATE_ARRIVALS_SQL = """
SELECT year, count(*) AS n_rows, count(DISTINCT poll_id) AS n_polls,
       CAST(max(CAST(loaded_at AS DATE) - election_date) AS INTEGER) AS max_delay_days
FROM polls WHERE CAST(loaded_at AS DATE) > election_date GROUP BY year
"""

DAILY_ARRIVALS_SQL = """
SELECT CAST(loaded_at AS DATE) AS day, count(*) AS n_rows, count(DISTINCT poll_id) AS n_polls,
       count(DISTINCT regexp_replace(pollster, '^\\s+|\\s+$', '', 'g')) AS n_pollsters
FROM polls GROUP BY CAST(loaded_at AS DATE)
"""
