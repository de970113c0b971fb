"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.session import work_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``links`` (``a``, ``b``).

    ``component`` is the smallest node reachable.  Alternating star
    contractions point all of a component at it within a number of steps that
    grows with the logarithm of the component's size; each step is written to
    the shared work folder.  Links to oneself and repeated ones do no harm,
    links with a null end are left out; no links give no rows.
    """
    spark, folder = links.sparkSession, work_path(links.sparkSession, "components", unique=True)
    a, b = F.col("a").cast("long"), F.col("b").cast("long")
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        a.isNotNull() & b.isNotNull() & (a != b)).distinct()
    step, seen = 0, None
    while True:
        path = f"{folder}/{step}"
        pairs.write.parquet(path)
        pairs = spark.read.parquet(path)
        now = tuple(pairs.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("a", "b"), 20))).first())
        if now == seen:
            return (pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(pairs.select("b", "b").distinct()))
        seen, step = now, step + 1
        # Every node's larger neighbours, then its smaller ones, move to the
        # smallest node next to it.
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        pairs = (small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", "m")).distinct())
