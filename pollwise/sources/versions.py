"""Keyed tables that are merged batch by batch.

A table is a folder of parts and a small state file that lists the parts in
use and the batches they hold.  A batch is written as a part of its own and
counts from the moment the state file is replaced, so a job that dies before
leaves the table as it was, and a batch that arrives again is skipped.  The
current row of a key is the newest one over all parts: batch boundaries and
batch order do not change the result.

When many parts have gathered, they are folded into one that holds the
current rows only.  Folders of folded parts stay, since frames that read them
may still be in use; whatever the state file does not list can be deleted.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pollwise.session import read_marker, write_marker
from pollwise.sources.schemas import POLLS

#: Parts that readers merge before the next batch folds them into one.
MOST_PARTS = 16


class KeyedTable:
    """The table in folder ``path``: per ``keys`` the row with the greatest ``newest``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], newest: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.keys, self.newest = keys, newest

    def _state(self) -> dict:
        """``parts`` in use; batches 0 to ``through`` and those in ``others`` are merged."""
        saved = read_marker(self.spark, f"{self.path}/state.json")
        return json.loads(saved) if saved else {"parts": [], "through": -1, "others": []}

    def has(self, batch_id: int) -> bool:
        """Whether a batch was merged, so that a restarted job can go on after it."""
        state = self._state()
        return 0 <= batch_id <= state["through"] or batch_id in state["others"]

    def merge(self, rows: DataFrame, batch_id: int) -> bool:
        """Merge a batch of rows; False if it was merged before."""
        if self.has(batch_id):
            return False
        state = self._state()
        parts = [*state["parts"], self._write(self._newest(rows.select(*self.schema.names)))]
        if len(parts) > MOST_PARTS:
            parts = [self._write(self._newest(self._read(parts)))]
        through, others = state["through"], {*state["others"], batch_id}
        while through + 1 in others:
            through += 1
            others.remove(through)
        write_marker(self.spark, f"{self.path}/state.json",
                     json.dumps({"parts": parts, "through": through, "others": sorted(others)}))
        return True

    def versions(self) -> DataFrame:
        """Every row in use: the current ones and some that newer ones replace."""
        return self._read(self._state()["parts"])

    def current(self) -> DataFrame:
        """One row per key."""
        return self._newest(self.versions())

    def current_among(self, wanted: DataFrame, columns: list[str]) -> DataFrame:
        """The current rows whose ``columns`` are in ``wanted``.

        Only keys with a row there, current or not, are merged, so a few of
        them do not shuffle the whole table.
        """
        rows = self.versions()
        keys = rows.join(wanted, columns, "left_semi").select(*self.keys).distinct()
        return self._newest(rows.join(keys, self.keys, "left_semi")).join(
            wanted, columns, "left_semi").select(*self.schema.names)

    def _newest(self, rows: DataFrame) -> DataFrame:
        order = Window.partitionBy(*self.keys).orderBy(F.col(self.newest).desc())
        return rows.withColumn("_place", F.row_number().over(order)).where("_place = 1").drop("_place")

    def _write(self, rows: DataFrame) -> str:
        part = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/parts/{part}")
        return part

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/parts/{p}" for p in parts])


def poll_table(spark: SparkSession, path: str) -> KeyedTable:
    """The latest version of every poll, as it arrived."""
    return KeyedTable(spark, path, POLLS, ["poll_id"], "loaded_at")
