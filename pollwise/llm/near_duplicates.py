"""Near-duplicate documents: banded MinHash, odd sketches, exact confirmation.

MinHash bands bring together documents that may be alike.  Within such a
group, odd sketches (parity bitmaps of the MinHash samples) estimate every
similarity from the population count of an XOR, and only pairs that may reach
the threshold have their whole shingle sets compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.components import connected_components
from pollwise.llm.words import byte_slices, find_words, mix, whole_windows, window_hashes
from pollwise.session import work_path
from pollwise.sources.tables import table_path

SHINGLE = 5
#: MinHash samples of a document, divided into bands.
SAMPLES = 384
#: The largest part of the pairs at the threshold that may share no band.
MISSED = 1e-6
SKETCH_BITS = 1024
#: Documents of a group that one task compares with as many others.
BLOCK = 512
#: Sets that more than one in so many documents share are joined by broadcast.
HOT_SETS = 1000

_SAMPLE = np.random.default_rng(85).integers(0, 1 << 63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: each text's distinct shingles, in ascending order.

    Case is folded for A-Z.  A text of fewer than five words has its whole
    sequence of words as its one shingle; one without words has none.
    """
    words = find_words(data, offsets, lower=True)
    places, text = whole_windows(words.bounds, SHINGLE)
    hashes, counts = [window_hashes(words.hashes, SHINGLE)[places]], np.diff(words.bounds)
    texts = [text]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        if len(short):
            hashes.append(mix(window_hashes(words.hashes, size)[words.bounds[short]] + np.uint64(size)))
            texts.append(short)
    hashes, text = np.concatenate(hashes), np.concatenate(texts)
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[first], np.searchsorted(text[first], np.arange(len(offsets)))


def band_rows(threshold: float) -> int:
    """Samples per band: the most with which pairs at ``threshold`` are found.

    At 0.85 these are 8, which miss one pair in four million, and at 0.8 they
    are 6, which miss four in a billion.
    """
    return max((rows for rows in range(1, SAMPLES + 1)
                if SAMPLES % rows == 0 and (1 - threshold ** rows) ** (SAMPLES // rows) <= MISSED), default=1)


def band_keys(samples: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of ``rows`` samples, for each row of MinHash samples."""
    keys = np.tile(np.arange(SAMPLES // rows, dtype=np.uint64), (len(samples), 1))
    for row in range(rows):
        keys = mix(keys * np.uint64(31) + samples[:, row::rows])
    return keys


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps whose bits tell if an odd number of a row's samples fell there."""
    bits = (mix(samples + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)).astype(np.int64)
    bits += np.arange(len(samples))[:, None] * SKETCH_BITS
    counts = np.bincount(bits.ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((counts & 1).astype(bool).reshape(-1, SKETCH_BITS), axis=1)


def most_flips(threshold: float) -> int:
    """The largest XOR population count that may still mean ``threshold``."""
    # Five standard deviations of the sketch's estimate: 0.1 at 0.85.
    similarity = threshold - 0.28 * np.sqrt(threshold * (1 - threshold))
    return int(SKETCH_BITS / 2 * (1 - np.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def signatures(docs: DataFrame, threshold: float) -> DataFrame:
    """Per document: ``n_shingles``, ``set_key`` (equal for equal sets), ``bands``
    for pairs at ``threshold``, and ``sketch``."""
    band = band_rows(threshold)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_slices(batch.column(1)):
                hashes, bounds = text_shingles(data, offsets)
                counts = np.diff(bounds)
                full = np.flatnonzero(counts)
                samples = np.full((len(counts), SAMPLES), np.iinfo(np.uint64).max, np.uint64)
                keys = np.zeros((len(counts), 2), np.uint64)
                if len(full):
                    at = bounds[full]
                    for k in range(SAMPLES):
                        samples[full, k] = np.minimum.reduceat(hashes * _SAMPLE[k], at)
                    keys[full, 0] = np.add.reduceat(mix(hashes), at)
                    keys[full, 1] = np.add.reduceat(mix(~hashes), at)
                bands = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * (SAMPLES // band), pa.int32()),
                                                 pa.array(band_keys(samples, band).view(np.int64).ravel()))
                yield pa.record_batch(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts, pa.int64()),
                     pa.array([k.tobytes() for k in keys], pa.binary()), bands,
                     pa.array([s.tobytes() for s in odd_sketches(samples)], pa.binary())],
                    names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``shingles``, the sorted 64-bit hashes, in place of ``text``."""
    names = [c for c in docs.columns if c != "text"]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_slices(batch.column(len(names))):
                hashes, bounds = text_shingles(data, offsets)
                found = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                kept = batch.slice(first, len(found))
                yield pa.record_batch([*kept.columns[:-1], pa.array(found, pa.binary())], names=[*names, "shingles"])

    schema = docs.select(*names).schema.add("shingles", "binary")
    return docs.select(*names, "text").mapInArrow(sets, schema)


def block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links that join the documents of one comparison of blocks.

    Rows of the block ``i`` are compared with those of ``j``, whole sets for
    every pair that isn't joined already and whose sketches allow a link.
    """
    ids = table["doc_id"].to_numpy()
    blocks, sketches = table["block"].to_numpy(), np.stack([np.frombuffer(x.as_py(), np.uint64) for x in table["sketch"]])
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["shingles"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    values, terms = np.unique(np.concatenate(sets), return_inverse=True)
    marked, limit = np.zeros(len(values), bool), most_flips(percent / 100)
    label, found = np.arange(len(ids)), []
    one, other = table["i"][0].as_py(), table["j"][0].as_py()
    right = np.flatnonzero(blocks == other)
    for a in np.flatnonzero(blocks == one):
        near = right[right > a] if one == other else right
        near = near[label[near] != label[a]]
        near = near[100 * np.minimum(sizes[near], sizes[a]) >= percent * np.maximum(sizes[near], sizes[a])]
        near = near[np.bitwise_count(sketches[near] ^ sketches[a]).sum(axis=1) <= limit]
        if not len(near):
            continue
        marked[terms[starts[a]:starts[a] + sizes[a]]] = True
        common = np.array([np.count_nonzero(marked[terms[starts[b]:starts[b] + sizes[b]]]) for b in near])
        marked[terms[starts[a]:starts[a] + sizes[a]]] = False
        for b in near[100 * common >= percent * (sizes[near] + sizes[a] - common)]:
            if label[a] != label[b]:
                found.append((ids[a], ids[b]))
                label[label == label[b]] = label[a]
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The group of each document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their shingle sets have ``percent`` of their
    union in common.  ``component_id`` is the smallest ``doc_id`` reachable over
    links, and ``kept`` marks that document.  Texts without words are linked
    with nothing.  ``doc_id`` must be unique; rows where it is null stay by
    themselves.  Other columns of ``docs`` are ignored.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "near_duplicates", unique=True)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signatures(docs, percent / 100).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    # Equal sets count once from here on, by their smallest document.
    rows = signed.select("doc_id", "n_shingles", "set_key")
    filled = rows.where("n_shingles > 0")
    filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    # Fewer than HOT_SETS sets can have more than that part of all documents
    # each, so they are sent to the documents instead of gathering them.
    hot = F.broadcast(first.where(F.col("n") > rows.count() / HOT_SETS).select("set_key", "first_id"))
    others = filled.join(hot.select("set_key"), "set_key", "left_anti").join(first.drop("n"), "set_key")
    (filled.join(hot, "set_key").unionByName(others)
     .unionByName(rows.where("n_shingles = 0").withColumn("first_id", F.lit(None).cast("long")))
     .select("doc_id", "n_shingles", "first_id").write.parquet(f"{folder}/copies"))
    copies = spark.read.parquet(f"{folder}/copies")

    unique = signed.join(copies.where("doc_id = first_id").select("doc_id"), "doc_id", "left_semi")
    keyed = unique.select("doc_id", F.explode("bands").alias("band"))
    hubs = keyed.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    groups = connected_components(keyed.join(hubs, "band").select("a", F.col("doc_id").alias("b")))

    # Each group is cut into blocks, and every two blocks meet in one task.
    # Members grow with the documents, so they are merged at any size.
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
    members = groups.join(blocks, "component").select(
        F.col("node").alias("doc_id"), "component", "n_blocks",
        F.pmod(F.xxhash64("node"), F.col("n_blocks")).alias("block"))
    sets = shingle_sets(docs.join(members.hint("merge"), "doc_id")).join(signed.select("doc_id", "sketch"), "doc_id")
    meetings = sets.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))).select(
        "component", F.least("block", "with").alias("i"), F.greatest("block", "with").alias("j"),
        "doc_id", "block", "sketch", "shingles")
    links = meetings.groupBy("component", "i", "j").applyInArrow(
        lambda table: block_links(table, percent), "a long, b long")

    found = connected_components(links).select(F.col("node").alias("first_id"), "component")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id", "doc_id"))
    return copies.join(found, "first_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table in ``folder``."""
    return near_duplicate_groups(spark.read.parquet(table_path(folder, "documents")))
