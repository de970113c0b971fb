"""Mixing sources to target weights by balanced sampling.

Each source has a target number of words.  Documents get the inclusion
probabilities that meet it on average, and the cube method turns these into
whole copies while it keeps the totals of words and of documents: it moves
three undecided probabilities at a time along the direction that changes
neither total, until one of them is 0 or 1.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwise.session import work_path
from pollwise.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that one task balances; at most two of them stay undecided.
BLOCK = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` for rows of ``source`` and ``size``.

    Sources in code-point order, null last, take ``weights`` in turn.  They
    divide ``share`` times all sizes by weight; a target stops at ``most`` times
    its source's size and the others divide the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1)
    # These windows see one row per source.  Sources reach their limits in
    # the order of limit by weight.
    everything = Window.partitionBy()
    before = Window.orderBy("ratio", "place").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * share
    filled = (sources.withColumn("place", place).withColumn("weight", weight)
              .withColumn("limit", most * F.col("source_size")).withColumn("ratio", F.col("limit") / F.col("weight"))
              .withColumn("level", (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                          / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))))
    level = F.max(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(everything)
    return filled.withColumn("target", F.least("limit", F.coalesce(F.col("weight") * level, "limit"))).select(
        "source", "source_size", "n_docs", "target")


def flight(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move ``chances`` to 0 or 1, all but two at most, keeping their sum and
    the sum of ``sizes * chances``; the first are decided first."""
    chances, waiting, held = chances.copy(), 0, []
    while True:
        while len(held) < 3 and waiting < len(chances):
            if 0 < chances[waiting] < 1:
                held.append(waiting)
            waiting += 1
        if len(held) < 3:
            return chances
        a, b, c = sizes[held]
        way = np.array([b - c, c - a, a - b], float)
        way = way / np.abs(way).max() if way.any() else np.array([1.0, -1.0, 0.0])
        now, moves = chances[held], way != 0
        up = np.min(np.where(way > 0, 1 - now, now)[moves] / np.abs(way[moves]))
        down = np.min(np.where(way > 0, now, 1 - now)[moves] / np.abs(way[moves]))
        now = now + (up if random.random() * (up + down) < down else -down) * way
        now[now < 1e-9], now[now > 1 - 1e-9] = 0, 1
        chances[held] = now
        held = [h for h in held if 0 < chances[h] < 1]


def landing(sizes: np.ndarray, before: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Decide what :func:`flight` left open, then change single decisions as
    long as that brings the total of sizes nearer to ``before``."""
    taken, free = np.round(chances), (before > 0) & (before < 1)
    gap = (taken - before) @ sizes
    while free.any():
        moved = np.where(free, np.abs(gap + (1 - 2 * taken) * sizes), np.inf)
        best = int(moved.argmin())
        if moved[best] >= abs(gap):
            break
        gap += (1 - 2 * taken[best]) * sizes[best]
        taken[best] = 1 - taken[best]
    return taken


def balancer(seed: int, step: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Balances the ``chance`` of a block's rows, large documents first so that
    small ones stay; the ``last`` step leaves none undecided."""
    def balance(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True])
        random = np.random.default_rng([seed, step, int(rows["doc_id"].fillna(0).iloc[0]) & (1 << 62) - 1])
        sizes = rows["size"].to_numpy(float)
        before = rows["chance"].to_numpy(float)
        chances = flight(sizes, before, random)
        return rows.assign(chance=landing(sizes, before, chances) if last else chances)

    return balance


def choose_copies(sizes: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """Copies of each document in the mix: ``doc_id``, ``source``, ``source_size``,
    ``target`` and ``copies``, for ``doc_id``, ``source`` and ``size``.

    Rows of one ``doc_id`` and ``source`` are taken together.  The result
    depends on the rows and ``seed`` alone.  Documents without words get the
    whole part of their source's rate.
    """
    spark, folder = sizes.sparkSession, work_path(sizes.sparkSession, "mix", unique=True)
    units = sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    units.write.parquet(f"{folder}/units")
    units = spark.read.parquet(f"{folder}/units")
    source_targets(units, **targets).coalesce(1).write.parquet(f"{folder}/targets")
    goals = spark.read.parquet(f"{folder}/targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    open_units = (units.alias("u").join(goals.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source")))
                  .select("u.*", "source_size", "target", "n_docs", F.floor(rate).alias("whole"),
                          F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(F.lit(0.0)).alias("chance")))
    largest, step, decided = goals.agg(F.max("n_docs")).first()[0] or 0, 0, None

    while True:
        last = largest <= BLOCK
        # Blocks of a source shrink to two undecided documents each, which
        # the next step balances among themselves.
        n_blocks = F.ceil(F.col("n_docs") / BLOCK)
        block = F.pmod(F.xxhash64("doc_id", F.lit(step)), F.greatest(n_blocks, F.lit(1)))
        path = f"{folder}/step{step}"
        (open_units.withColumn("block", block).groupBy("source", "block")
         .applyInPandas(balancer(seed, step, last), open_units.withColumn("block", block).schema).drop("block").write.parquet(path))
        moved = spark.read.parquet(path)
        done = moved.where("chance = 0 or chance = 1")
        decided = done if decided is None else decided.union(done)
        if last:
            return decided.select("doc_id", "source", "source_size", "target",
                                  (F.col("whole") + F.col("chance")).cast("long").alias("copies"))
        open_units = moved.where("chance > 0 and chance < 1").withColumn("n_docs", 2 * n_blocks)
        largest, step = 2 * -(-largest // BLOCK), step + 1


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the words of the whole text (null: 0)."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), size.alias("size"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, columns unchanged."""
    chosen = choose_copies(document_sizes(docs), **options).where("copies > 0").alias("c")
    d = docs.alias("d")
    same = (F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))) & (F.col("d.source").eqNullSafe(F.col("c.source")))
    return (d.join(chosen, same).select("d.*", F.explode(F.sequence(F.lit(1), F.col("c.copies").cast("int"))).alias("_copy"))
            .drop("_copy"))


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each row of the ``documents`` table in ``folder``:
    ``taken`` words, repeats counted, beside its source's size and target."""
    sizes = document_sizes(spark.read.parquet(table_path(folder, "documents")))
    s, c = sizes.alias("s"), choose_copies(sizes).alias("c")
    same = (F.col("s.doc_id").eqNullSafe(F.col("c.doc_id"))) & (F.col("s.source").eqNullSafe(F.col("c.source")))
    return s.join(c, same).select("s.doc_id", "s.size", "source_size", "target",
                                  (F.col("copies") * F.col("s.size")).alias("taken"))
