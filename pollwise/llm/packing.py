"""Packing of documents into training sequences of one length.

Sum-of-squares packing: every document's remainder goes to the fill level
that keeps the sum of squared counts of partly filled windows smallest, so
no level gathers windows that nothing fits.  Each task packs the documents
of its own partition; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.tokens import ID_BYTES, encoded_slices, tokenizer_file
from pollwise.sources.tables import table_path

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
PIECES_DDL = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")


class Packer:
    """Packs documents one by one into windows of ``length`` ids.

    ``levels[h]`` counts the open windows that hold ``h`` ids, and
    ``windows[h]`` holds them.  A window is a list of pieces
    ``(doc_id, start, ids, doc_tokens)``.  Full windows gather in ``done``.
    """

    def __init__(self, length: int):
        self.length = length
        self.levels = np.zeros(length + 1, np.int64)
        self.windows: list[list[list]] = [[] for _ in range(length + 1)]
        self.n_open = 0
        self.done: list[list] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // ID_BYTES
        whole = total - total % self.length
        for start in range(0, whole, self.length):
            self.done.append([(doc_id, start, ids[start * ID_BYTES:(start + self.length) * ID_BYTES], total)])
        if whole < total:
            self.place((doc_id, whole, ids[whole * ID_BYTES:], total))
            if self.n_open > 2 * self.length:
                self.merge()

    def place(self, piece: tuple) -> None:
        """Put a piece where the sum of squared level counts grows least."""
        size = len(piece[2]) // ID_BYTES
        # Moving a window from level h to h + size changes the sum by
        # 2 * (levels[h + size] - levels[h] + 1); a full one leaves the count.
        before = self.levels[:self.length - size + 1]
        change = 2 * (self.levels[size:] - before) + 2
        change[-1] = 1 - 2 * before[-1]
        change[before == 0] = np.iinfo(np.int64).max
        change[0] = 2 * self.levels[size] + 1
        level = int(change.argmin())
        window = self.take(level) if level else []
        window.append(piece)
        self.put(window, level + size)

    def take(self, level: int) -> list:
        self.levels[level] -= 1
        self.n_open -= 1
        return self.windows[level].pop()

    def put(self, window: list, level: int) -> None:
        if level == self.length:
            self.done.append(window)
        elif level:
            self.levels[level] += 1
            self.n_open += 1
            self.windows[level].append(window)

    def merge(self) -> None:
        """Fill the fullest open windows from the emptiest, cutting pieces;
        one open window is left at most."""
        while self.n_open > 1:
            filled = np.flatnonzero(self.levels)
            high = int(filled[-1])
            target = self.take(high)
            low = int(np.flatnonzero(self.levels)[0])
            source = self.take(low)
            while high < self.length and source:
                doc_id, start, ids, total = source.pop()
                size = min(len(ids) // ID_BYTES, self.length - high)
                target.append((doc_id, start, ids[:size * ID_BYTES], total))
                if len(ids) > size * ID_BYTES:
                    source.append((doc_id, start + size, ids[size * ID_BYTES:], total))
                high, low = high + size, low - size
            self.put(target, high)
            self.put(source, low)

    def finish(self) -> None:
        self.merge()
        for level in np.flatnonzero(self.levels):
            self.done.append(self.take(int(level)))


def _rows(windows: list[list], first: int) -> pa.RecordBatch:
    rows = []
    for number, window in enumerate(windows, first):
        offset = 0
        for doc_id, start, ids, total in window:
            size = len(ids) // ID_BYTES
            rows.append((doc_id, start, size, ids, total, number, offset))
            offset += size
    return pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*rows), PIECES)], schema=PIECES)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = 1024, end_id: int = 0,
                   most_waiting: int = 4096) -> DataFrame:
    """Pieces of all ``docs`` (``doc_id``, ``text``), packed into sequences.

    A document is its text's ids and then ``end_id``; a null or empty text is
    ``end_id`` alone, so every row appears, repeated rows each for
    themselves.  Each id lies in one piece.  ``ids`` holds unsigned 32-bit
    little-endian integers, ``start`` counts the document's ids before the
    piece, ``offset`` those before it in its sequence.  Only the last
    sequence of a partition can be shorter than ``length``.  Other columns
    are ignored; an empty table gives no rows.
    """
    path, end = tokenizer or tokenizer_file(), np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, number = Packer(length), TaskContext.get().partitionId() << 33
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, encoded in encoded_slices(batch.column(1), path):
                for row, text_ids in enumerate(encoded, first):
                    packer.add(ids[row], text_ids + end)
                    if len(packer.done) >= most_waiting:
                        yield _rows(packer.done, number)
                        number, packer.done = number + len(packer.done), []
        packer.finish()
        if packer.done:
            yield _rows(packer.done, number)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES_DDL)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table in ``folder`` packed into sequences of 1,024 ids:
    one row per piece, with a checksum in place of its ids."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents"))).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
