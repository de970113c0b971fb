"""Packing of whole documents into as few sequences as possible.

A grouping genetic algorithm (Falkenauer, 1996): a child takes well-filled
sequences of one parent whole, gives up those of the other that hold the same
documents, and puts the documents that lost their place where they fit best.
Documents are dealt into groups of bounded size.  Several islands evolve
packings of a group, and the best packing of each moves to the next island.  What
stands in the emptiest sequences of all groups is dealt and packed again, so the
loss doesn't grow with the number of groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwise.llm.tokens import ID_BYTES, encoded_slices, tokenizer_file
from pollwise.session import work_path
from pollwise.sources.tables import table_path

GROUP = 8192  # documents that are packed together
ISLANDS, EPOCHS, GENERATIONS, PACKINGS = 2, 2, 16, 8
#: Part of a group's sequences that is packed again with those of other groups.
REPACKED = 0.02

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids", pa.binary())])
_PIECES_DDL = "doc_id long, piece int, start long, length long, ids binary"
_ISLANDS = pa.schema([("group", pa.int64()), ("island", pa.int32()), ("rows", pa.binary()), ("sizes", pa.binary()),
                      ("packings", pa.list_(pa.binary())), ("sequences", pa.int64()), ("evenness", pa.int64())])
_ISLANDS_DDL = ("group long, island int, rows binary, sizes binary, packings array<binary>, sequences long, evenness long")
_PLACES_DDL = "row long, length long, sequence_id long, offset long, settled boolean"


def encode_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = 4096, end_id: int = 1) -> DataFrame:
    """The ids of ``docs`` (``doc_id``, ``text``) with ``end_id`` after each text.

    Only documents of more than ``length`` ids are cut, into pieces of ``length``
    and a shorter last one.  A null text is empty and gives ``end_id`` alone.
    ``ids`` are unsigned 32-bit little-endian integers; other columns are ignored.
    """
    path, end = tokenizer or tokenizer_file(name="word_bpe_49k.json"), np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, encoded in encoded_slices(batch.column(1), path):
                rows = []
                for name, ids in zip(names[first:], encoded):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), length * ID_BYTES)):
                        part = ids[at:at + length * ID_BYTES]
                        rows.append((name, piece, at // ID_BYTES, len(part) // ID_BYTES, part))
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _PIECES_DDL)


def best_fit(sizes: np.ndarray, packing: np.ndarray, length: int) -> np.ndarray:
    """``packing`` with the documents that have no sequence (-1) put where the
    least room stays, the longest first; sequences are numbered anew."""
    placed = packing >= 0
    _, numbers = np.unique(packing[placed], return_inverse=True)
    packing = packing.copy()
    packing[placed] = numbers
    rooms = (length - np.bincount(numbers, sizes[placed]).astype(np.int64)).tolist() if len(numbers) else []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    open_rooms = 0
    for number, room in enumerate(rooms):
        by_room[room].append(number)
        open_rooms |= 1 << room
    left = np.flatnonzero(~placed)
    left = left[np.argsort(-sizes[left], kind="stable")]
    for document, size in zip(left.tolist(), sizes[left].tolist()):
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                open_rooms ^= 1 << room
        else:
            room, number = length, len(rooms)
            rooms.append(length)
        by_room[room - size].append(number)
        open_rooms |= 1 << room - size
        packing[document] = number
    return packing


def quality(sizes: np.ndarray, packing: np.ndarray) -> tuple[int, int]:
    """Number of sequences, then minus the sum of their squared fills: less is better."""
    fills = np.bincount(packing, sizes).astype(np.int64)
    return len(fills), -int((fills * fills).sum())


def cross(sizes: np.ndarray, one: np.ndarray, other: np.ndarray, length: int, rng: np.random.Generator) -> np.ndarray:
    """A child of two packings: some of the fullest sequences of ``other``, and
    those of ``one`` that share no document with them, but its emptiest."""
    fills = np.bincount(other, sizes)
    fullest = np.argsort(-fills, kind="stable")[:max(1, len(fills) // 2)]
    n_taken = 1 + int(rng.integers(0, max(1, 3 * len(fullest) // 10)))
    taken = np.isin(other, rng.choice(fullest, n_taken, replace=False))
    given_up = np.zeros(one.max() + 1, bool)
    given_up[one[taken]] = True
    given_up[np.argsort(np.bincount(one, sizes), kind="stable")[:2]] = True
    child = np.where(given_up[one], -1, one)
    child[taken] = other[taken] + len(given_up)
    return best_fit(sizes, child, length)


def evolve(sizes: np.ndarray, packings: list[np.ndarray], length: int, rng: np.random.Generator) -> list[np.ndarray]:
    """The best packings after some generations, the best one first."""
    while len(packings) < PACKINGS:
        # Documents that begin sequences of their own differ from founder to founder.
        founder = np.full(len(sizes), -1)
        first = rng.permutation(len(sizes))[:len(sizes) // 50 * len(packings)]
        founder[first] = np.arange(len(first))
        packings = [*packings, best_fit(sizes, founder, length)]
    packings = sorted(packings, key=lambda p: quality(sizes, p))
    least = -(-int(sizes.sum()) // length)
    for _ in range(GENERATIONS):
        if quality(sizes, packings[0])[0] <= least:
            break
        a, b = rng.choice(len(packings), 2, replace=False)
        children = [cross(sizes, packings[a], packings[b], length, rng), cross(sizes, packings[b], packings[a], length, rng)]
        packings = sorted([*packings, *children], key=lambda p: quality(sizes, p))[:PACKINGS]
    return packings


def _pack_groups(loose: DataFrame, n_groups: int, length: int, level: int, path: str) -> DataFrame:
    """A place for each of ``loose`` (``row``, ``length``), and whether it is ``settled``."""
    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        rows, sizes = table["row"].to_numpy(), table["length"].to_numpy().astype(np.int32)
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*[
            (table["group"][0].as_py(), island, rows.tobytes(), sizes.tobytes(), [], 0, 0) for island in range(ISLANDS)]), _ISLANDS)],
            schema=_ISLANDS)

    def live(batches: Iterator[pa.RecordBatch], epoch: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.frombuffer(row["sizes"], np.int32).astype(np.int64)
                rng = np.random.default_rng([level, epoch, row["group"], row["island"]])
                found = evolve(sizes, [np.frombuffer(p, np.int32).astype(np.int64) for p in row["packings"]], length, rng)
                row["packings"] = [p.astype(np.int32).tobytes() for p in found]
                row["sequences"], row["evenness"] = quality(sizes, found[0])
                yield pa.RecordBatch.from_pylist([row], schema=_ISLANDS)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sizes, packing in zip(*(c.to_pylist() for c in batch.columns)):
                rows, sizes, packing = np.frombuffer(rows, np.int64), np.frombuffer(sizes, np.int32), np.frombuffer(packing, np.int32)
                order = np.argsort(packing, kind="stable")
                rows, sizes, packing = rows[order], sizes[order].astype(np.int64), packing[order]
                first = np.searchsorted(packing, np.arange(packing[-1] + 1))
                before, fills = np.cumsum(sizes) - sizes, np.add.reduceat(sizes, first)
                settled = np.ones(len(fills), bool)
                if n_groups > 1:
                    settled[np.argsort(fills, kind="stable")[:max(1, int(REPACKED * len(fills)))]] = False
                # Rows ascend within a sequence, so its first one can name it.
                yield pa.record_batch([pa.array(rows), pa.array(sizes), pa.array(rows[first][packing]),
                                       pa.array(before - before[first][packing]), pa.array(settled[packing])],
                                      names=["row", "length", "sequence_id", "offset", "settled"])

    grouped = loose.withColumn("group", F.pmod(F.xxhash64("row", F.lit(level)), F.lit(n_groups)))
    islands = grouped.groupBy("group").applyInArrow(gather, _ISLANDS_DDL)
    ring = Window.partitionBy("group").orderBy("island")
    everywhere = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    for epoch in range(EPOCHS):
        if epoch:
            best = F.slice("packings", 1, 1)
            guest = F.coalesce(F.lag(best).over(ring), F.last(best).over(everywhere))
            islands = islands.withColumn("packings", F.concat("packings", guest))
        islands.mapInArrow(lambda batches, epoch=epoch: live(batches, epoch), _ISLANDS_DDL).write.parquet(f"{path}/{epoch}")
        islands = loose.sparkSession.read.parquet(f"{path}/{epoch}")
    order = F.struct("sequences", "evenness", "island")
    best = islands.groupBy("group").agg(F.min_by(F.struct("rows", "sizes", F.element_at("packings", 1).alias("packing")), order)
                                        .alias("best"))
    return best.select("best.*").mapInArrow(places, _PLACES_DDL)


def assign_sequences(pieces: DataFrame, length: int = 4096, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, its place there.

    ``pieces`` has a ``length`` from 1 to ``length`` in each row and any other
    columns but ``row``, ``sequence_id`` and ``offset``, which are replaced.  No
    piece is cut.  Repeated rows count each for themselves, and an empty table
    gives no rows.
    """
    spark, path = pieces.sparkSession, work_path(pieces.sparkSession, "genetic_packing", unique=True)
    pieces = pieces.drop("sequence_id", "offset")
    pieces.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{path}/pieces")
    pieces = spark.read.parquet(f"{path}/pieces")
    loose, packed, level = pieces.where(F.col("length") < length).select("row", "length"), [], 0
    while n := loose.count():
        n_groups = -(-n // group)
        _pack_groups(loose, n_groups, length, level, f"{path}/islands/{level}").write.parquet(f"{path}/places/{level}")
        places = spark.read.parquet(f"{path}/places/{level}")
        packed.append(places.where("settled").select("row", "sequence_id", "offset"))
        loose, level = places.where("not settled").select("row", "length"), level + 1
    whole = pieces.where(F.col("length") >= length).select("*", F.col("row").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    for places in packed:
        whole = whole.unionByName(pieces.join(places, "row"))
    return whole.drop("row")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in ``folder`` in few sequences of 4,096 ids: one row per
    piece, with a checksum in place of its ids."""
    pieces = encode_pieces(spark.read.parquet(table_path(folder, "documents")))
    return assign_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
