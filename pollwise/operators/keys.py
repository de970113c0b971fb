"""Keys, dense ids, positions and the unit-by-cycle panel.

Numbering rows is the one place where a naive Spark plan funnels all data
through one task (a window with no partition key) or one hot group (a
window partitioned by a skewed key).  :func:`number_rows` numbers rows
exactly without either: it range-partitions on the ordering, so a hot
group is split over many tasks, numbers rows inside each partition with
``monotonically_increasing_id`` (consecutive after a sort within the
partition), and adds per-(partition, group) offsets from a table with one
row per group segment.

The range-partitioned, tagged rows are written once with a reliable
``checkpoint()`` to the shared checkpoint folder before the offsets are
computed.  Both uses then read the same rows: recomputing the exchange
could sample different range bounds and give inconsistent partition ids,
and a lost executor re-reads the checkpoint instead of recomputing.

Tables with a checked size bound (dimensions such as the unit map) take a
plain window instead, which is cheaper at that size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pollwise.functions.columns import cycle_number
from pollwise.session import ensure_checkpoint_dir

LOCAL_BITS = 33
LOCAL_MASK = (1 << LOCAL_BITS) - 1


def _null_safe_on(left: str, right: str, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        part = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = part if cond is None else cond & part
    return cond


def number_rows(df: DataFrame, order_by: list[str], partition_by: list[str] | None = None,
                name: str = "k", num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number within ``partition_by`` in ``order_by`` order.

    Exact and skew-safe (see the module docstring).  Ties in the ordering
    are numbered in an arbitrary order, as ``row_number`` would.
    """
    groups = list(partition_by or [])
    keys = groups + list(order_by)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = (ranged
              .withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright("_mid", LOCAL_BITS))
              .withColumn("_loc", F.col("_mid").bitwiseAND(F.lit(LOCAL_MASK)))
              .drop("_mid")
              .checkpoint(eager=True))
    segments = tagged.groupBy("_pid", *groups).agg(
        F.min("_loc").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*groups).orderBy("_pid") if groups else Window.orderBy("_pid")
    offsets = segments.withColumn(
        "_before",
        F.coalesce(F.sum("_cnt").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0))).drop("_cnt")
    if not groups:  # one row per partition
        offsets = F.broadcast(offsets)
    joined = tagged.alias("l").join(
        offsets.alias("r"),
        (F.col("l._pid") == F.col("r._pid")) & (
            _null_safe_on("l", "r", groups) if groups else F.lit(True)),
        "inner")
    out_cols = [F.col("l." + c) for c in df.columns]
    number = (F.col("r._before") + F.col("l._loc") - F.col("r._first") + F.lit(1)).cast("int")
    return joined.select(*out_cols, number.alias(name))


def dense_ids(df: DataFrame, keys: list[str], name: str, few_keys: bool = False) -> DataFrame:
    """Distinct ``keys`` with a 1-based id in sorted key order (dense rank).

    Text sorts by bytes, as Spark compares strings.  Join the result back
    on ``keys`` to attach the id to facts; ids are then independent of
    which rows are later filtered out.  ``few_keys`` says that the keys are
    units, their groups or unit-cycles, which one window can number.
    """
    distinct = df.select(*keys).distinct()
    if few_keys:
        return distinct.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("int"))
    return number_rows(distinct, order_by=keys, name=name)


def unit_positions(state_map: DataFrame) -> DataFrame:
    """``state`` -> ``s``, its 1-based position among codes in byte order."""
    return dense_ids(state_map, ["state"], "s", few_keys=True)


def cycles_column(first_year: int = 2000, last_year: int = 2020, step: int = 4) -> Column:
    """An array column of the election years, for ``explode``."""
    return F.sequence(F.lit(first_year), F.lit(last_year), F.lit(step))


def panel_grid(state_map: DataFrame, n_units: int, first_year: int = 2000,
               last_year: int = 2020, step: int = 4) -> DataFrame:
    """Every unit crossed with every cycle, polled or not.

    ``x = (t-1)*n_units + s`` is the time-major cell index.  The cycles are
    generated with ``explode`` on each unit row, so no cartesian product
    is planned.
    """
    units = unit_positions(state_map)
    grid = units.select("state", "s", F.explode(cycles_column(first_year, last_year, step)).alias("year"))
    t = cycle_number("year", first_year, step)
    return grid.select(
        "state", F.col("year").cast("int").alias("year"), F.col("s").cast("int").alias("s"),
        t.alias("t"), ((t - 1) * F.lit(n_units) + F.col("s")).cast("int").alias("x"))


def unit_hierarchy(state_map: DataFrame, clean: DataFrame) -> DataFrame:
    """Every unit with its division and region and their indices.

    The hierarchy comes from ``state_map`` only.  ``polled`` and
    ``first_year`` summarise the unit's clean polls (one aggregate row per
    polled unit, joined back).
    """
    s = unit_positions(state_map)
    r = dense_ids(state_map, ["region"], "r", few_keys=True)
    d = dense_ids(state_map, ["division"], "d", few_keys=True)
    seen = clean.groupBy("state").agg(F.min("year").alias("first_year"))
    out = (state_map.join(s, "state").join(r, "region")
           .join(d, "division").join(seen, "state", "left"))
    return out.select(
        "state", "state_name", "division", "region", "s", "d", "r",
        F.col("first_year").isNotNull().alias("polled"),
        F.col("first_year").cast("int").alias("first_year"))
