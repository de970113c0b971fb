"""Keyed tables: batch order, replays, folded parts and jobs that die half-way."""

import pytest
from pyspark.sql import functions as F

from compare import data_root
from pollwise.operators.cleaning import latest_versions
from pollwise.sources import tables, versions


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("most_parts", [1, 16])
def test_batch_order_and_replays_do_not_matter(spark, tmp_path, monkeypatch, most_parts):
    monkeypatch.setattr(versions, "MOST_PARTS", most_parts)
    polls = tables.read_polls(spark, data_root("odd"))
    # Versions of one poll land in different batches.
    keyed = polls.withColumn("_b", F.pmod(F.xxhash64(*polls.columns), F.lit(3))).cache()
    table = versions.poll_table(spark, str(tmp_path / "polls"))
    merged = [table.merge(keyed.where(F.col("_b") == b), b) for b in (2, 2, 1, 0, 1)]
    assert merged == [True, False, True, True, False]
    assert _same(table.current(), latest_versions(polls))


def test_uncommitted_batch_does_not_count(spark, tmp_path, monkeypatch):
    polls = tables.read_polls(spark, data_root("odd"))
    table = versions.poll_table(spark, str(tmp_path / "polls"))
    assert table.current().count() == 0
    table.merge(polls.where("poll_id % 2 = 0"), 0)
    before = table.current().count()

    def dies(*_):
        raise OSError("made-up failure before the commit")

    with monkeypatch.context() as patch:
        patch.setattr(versions, "write_marker", dies)
        with pytest.raises(OSError):
            table.merge(polls.where("poll_id % 2 = 1"), 1)
    assert table.has(0) and not table.has(1) and table.current().count() == before
    assert table.merge(polls.where("poll_id % 2 = 1"), 1)
    assert table.current().count() == polls.where("poll_id is not null").select("poll_id").distinct().count()
