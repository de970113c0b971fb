"""Token ids on storage: small frames that share one compression dictionary.

A folder holds two Parquet tables.  ``dictionary`` has one row: the
zstandard dictionary, its hash and the width of a stored id.  ``blocks`` has rows of about
a megabyte in ascending document order: the frames of consecutive documents
one after the other (``payload``), each compressed by itself, with the
documents' ids, byte offsets and token counts.  One document is read by its
block's ``first_doc`` and ``last_doc`` and its offset, without its neighbours.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwise.llm.tokens import ID_BYTES, encoded_slices, load_tokenizer, tokenizer_file
from pollwise.session import work_path
from pollwise.sources.tables import table_path

BLOCKS = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("dictionary_hash", pa.string()),
                    ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("start", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())),
                    ("n_tokens", pa.list_(pa.int64())), ("payload", pa.binary())])
BLOCKS_DDL = ("part long, block long, dictionary_hash string, first_doc long, last_doc long, start long, "
              "doc_ids array<long>, offsets array<long>, n_tokens array<long>, payload binary")
DOCS = pa.schema([("doc_id", pa.int64()), ("part", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                  ("ids", pa.binary())])


def _narrow(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def train_dictionary(docs: DataFrame, path: str, width: int, sample_docs: int = 500, sample_ids: int = 4096,
                     size: int = 64 << 10) -> bytes:
    """A zstandard dictionary from the first ``sample_ids`` ids of
    ``sample_docs`` documents, taken by the hash of their ids.

    The sample bounds what reaches the driver; it only affects compression.
    Too little text to train on gives an empty dictionary, which is none.
    """
    keys = [r[0] for r in docs.select("doc_id").where("doc_id is not null")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs).collect()]

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, encoded in encoded_slices(batch.column(0), path):
                yield pa.record_batch({"ids": pa.array([_narrow(x[:sample_ids * ID_BYTES], width) for x in encoded],
                                                       pa.binary())})

    samples = [bytes(r[0]) for r in docs.where(F.col("doc_id").isin(keys)).select("text")
               .mapInArrow(serialize, "ids binary").limit(sample_docs).collect()]
    try:
        return zstandard.train_dictionary(size, sorted(samples)).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 2,
                      block_bytes: int = 1 << 20) -> None:
    """Encode all ``docs`` (``doc_id``, ``text``) and write them to ``folder``.

    Each document is its text's ids and ``end_id``; a null or empty text is
    ``end_id`` alone.  Rows with equal or null ids are kept, nulls first.
    Other columns are ignored.
    """
    spark, path = docs.sparkSession, tokenizer or tokenizer_file()
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    width = 2 if max(load_tokenizer(path).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    dictionary, end = train_dictionary(docs, path, width), np.array([end_id], "<u4").tobytes()
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, width, bytearray(dictionary))], "dictionary_hash string, id_bytes int, "
                          "content binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block, start = TaskContext.get().partitionId(), 0, 0
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdCompressor(level=3, dict_data=trained)
        ids, offsets, counts, payload = [], [], [], bytearray()

        def row() -> pa.RecordBatch:
            values = (part, block, name, ids[0], ids[-1], start, ids, offsets, counts, bytes(payload))
            return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, BLOCKS)], schema=BLOCKS)

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, encoded in encoded_slices(batch.column(1), path):
                for key, text_ids in zip(keys[first:], encoded):
                    ids.append(key)
                    offsets.append(len(payload))
                    counts.append(len(text_ids) // ID_BYTES + 1)
                    payload += press.compress(_narrow(text_ids + end, width))
                    if len(payload) >= block_bytes:
                        yield row()
                        block, start = block + 1, start + sum(counts)
                        ids, offsets, counts, payload = [], [], [], bytearray()
        if ids:
            yield row()

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCKS_DDL)
     .write.parquet(f"{folder}/blocks"))


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents in ``folder``: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian).

    ``doc_ids`` reads those documents only, from their blocks only.
    """
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    name, width, dictionary = stored["dictionary_hash"], stored["id_bytes"], bytes(stored["content"])
    table = spark.read.parquet(f"{folder}/blocks")
    # One row per written file, so as many as the writing job had tasks.
    parts = (table.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        near = F.lit(False)
        for key in sorted(wanted):
            near = near | ((F.col("first_doc") <= key) & (F.col("last_doc") >= key))
        table = table.where(near)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdDecompressor(dict_data=trained)
        for batch in batches:
            for row in range(batch.num_rows):
                block = {k: batch.column(i)[row].as_py() for i, k in enumerate(batch.schema.names)}
                if block["dictionary_hash"] != name:
                    raise ValueError(f"block {block['block']} was written with another dictionary")
                start, ends, rows = block["start"], [*block["offsets"][1:], len(block["payload"])], []
                for key, at, end, n in zip(block["doc_ids"], block["offsets"], ends, block["n_tokens"]):
                    if wanted is None or key in wanted:
                        ids = np.frombuffer(press.decompress(block["payload"][at:end]), f"<u{width}")
                        rows.append((key, block["part"], start, len(ids), ids.astype("<u4").tobytes()))
                    start += n
                if rows:
                    yield pa.record_batch([pa.array(v, f.type) for v, f in zip(zip(*rows), DOCS)], schema=DOCS)

    found = table.mapInArrow(unpack, "doc_id long, part long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ``documents`` table in ``folder`` as token files and read them
    back: one row per document, with a checksum in place of its ids."""
    path = work_path(spark, "token_files", unique=True)
    write_token_files(spark.read.parquet(table_path(folder, "documents")), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
