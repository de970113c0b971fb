"""Removal of long passages that an earlier document already holds.

Suffix arrays find every repeated string of ``LENGTH`` bytes.  They are sparse:
suffixes are grouped by an anchor, the ``GRAM``-byte string of smallest hash in
each window of ``LENGTH`` bytes.  Equal windows have equal anchors, so no match
is lost, and only the surroundings of anchors that occur twice are compared.
Windows around a very common anchor are dealt anew, by all of their bytes.

Documents are dealt into chunks of bounded size, anchors into buckets.  In a
bucket the windows arrive in document order, batch by batch: each batch gets
a suffix array, is looked up in the arrays of earlier ones, and arrays of like
size merge, so there are only logarithmically many.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.words import byte_slices, byte_sums, mix, span_hashes
from pollwise.sources.tables import table_path

LENGTH, GRAM = 50, 25
CHUNK_BYTES, SLICE = 4 << 20, 1 << 18
BATCH = 1 << 16
#: Different surroundings, in all or in one chunk, that make an anchor common.
COMMON, COMMON_IN_CHUNK = 2048, 16
NEVER = np.iinfo(np.int64).max


@dataclass
class Runs:
    """Runs of successive windows with one anchor, over a chunk's texts.

    ``row`` is the text, ``start`` the first window's place in ``data``, ``count``
    the number of windows (at most 26), ``key`` hashes the anchor, ``context`` all
    the run's bytes, and ``first`` is the chunk's earliest run of equal bytes.
    """

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    key: np.ndarray
    context: np.ndarray
    first: np.ndarray


def slice_runs(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Start, count, key and hash of the runs in consecutive texts."""
    n = len(data)
    if n < LENGTH:
        return [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)]
    sums, places = byte_sums(data), np.arange(n - GRAM + 1)
    grams = span_hashes(sums, places, places + GRAM)
    # The place fills the low bits, so the minimum also tells where it is.
    bits = np.uint64(n.bit_length())
    least = (grams >> bits << bits) | places.astype(np.uint64)
    for step in (1, 2, 4, 8, LENGTH - GRAM - 15):
        least = np.minimum(least[:-step], least[step:])
    anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    # Windows that reach into the next text don't count.
    across, inner = np.zeros(len(anchors) + 1, np.int64), offsets[1:-1]
    np.add.at(across, np.clip(inner - LENGTH + 1, 0, len(anchors)), 1)
    np.add.at(across, np.clip(inner, 0, len(anchors)), -1)
    windows = np.flatnonzero(np.cumsum(across[:-1]) == 0)
    if not len(windows):
        return slice_runs(data[:0], offsets[:1])
    new = np.ones(len(windows), bool)
    new[1:] = (anchors[windows[1:]] != anchors[windows[:-1]]) | (windows[1:] != windows[:-1] + 1)
    at = np.flatnonzero(new)
    start, count = windows[at], np.diff(np.append(at, len(windows)))
    return [start, count, mix(grams[anchors[start]] + np.uint64(1)), span_hashes(sums, start, start + count + LENGTH - 1)]


def chunk_runs(table: pa.Table) -> tuple[pa.Table, np.ndarray, Runs]:
    """A chunk's rows in document order, their ids and the runs of their texts."""
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    parts, found, base, offsets = [], [], 0, [np.zeros(1, np.int64)]
    for _, data, bounds in byte_slices(table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string()), SLICE):
        start, count, key, context = slice_runs(data, bounds)
        found.append((start + base, count, key, context))
        parts.append(data)
        offsets.append(bounds[1:] + base)
        base += len(data)
    start, count, key, context = [np.concatenate(x) for x in zip(*found)]
    _, first, same = np.unique(context, return_index=True, return_inverse=True)
    offsets = np.concatenate(offsets)
    ids = table["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    row = np.searchsorted(offsets, start, "right") - 1
    return table, ids, Runs(np.concatenate(parts), offsets, row, start, count, key, context, first[same])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class SuffixLevels:
    """Sorted arrays of ``LENGTH``-byte suffixes with their earliest documents."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """The earliest document so far that holds each suffix.

        ``docs`` ascend, within a batch and from batch to batch.
        """
        known, first, same = np.unique(suffixes, return_index=True, return_inverse=True)
        earliest = docs[first]
        for suffixes_before, docs_before in self.levels:
            at = np.minimum(np.searchsorted(suffixes_before, known), len(suffixes_before) - 1)
            earliest = np.where(suffixes_before[at] == known, np.minimum(earliest, docs_before[at]), earliest)
        self.levels.append((known, earliest))
        while len(self.levels) > 1 and len(self.levels[-2][0]) < 2 * len(self.levels[-1][0]):
            (b, b_docs), (a, a_docs) = self.levels.pop(), self.levels.pop()
            merged, first = np.unique(np.concatenate([a, b]), return_index=True)
            self.levels.append((merged, np.concatenate([a_docs, b_docs])[first]))
        return earliest[same]


def repeated_windows(context: np.ndarray, docs: np.ndarray, count: np.ndarray,
                     has_text: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each run a bitmap of its windows that an earlier document holds.

    Runs of equal bytes repeat the first of them.  ``text`` has, one after the
    other, the bytes of the runs that ``has_text`` marks: those whose anchor
    also has other surroundings, with which they may share single windows.
    """
    size = np.where(has_text, count + LENGTH - 1, 0)
    start, order = np.cumsum(size) - size, np.argsort(docs, kind="stable")
    _, first, same = np.unique(context[order], return_index=True, return_inverse=True)
    leader = order[first][same]
    everything = (np.uint64(1) << count.astype(np.uint64)) - np.uint64(1)
    masks, index = np.zeros(len(context), np.uint64), SuffixLevels()
    leaders = order[np.sort(first)]
    unsure = leaders[has_text[leaders]]
    for at in range(0, len(unsure), BATCH // 16):
        part = unsure[at:at + BATCH // 16]
        run = np.repeat(np.arange(len(part)), count[part])
        views = np.lib.stride_tricks.sliding_window_view(text, LENGTH)
        suffixes = np.ascontiguousarray(views[spans(start[part], count[part])]).view(f"S{LENGTH}").ravel()
        earlier = index.add(suffixes, docs[part][run]) < docs[part][run]
        place = spans(np.zeros(len(part), np.int64), count[part]).astype(np.uint64)
        np.bitwise_or.at(masks, part[run], earlier.astype(np.uint64) << place)
    masks[order] = np.where(docs[leader] < docs[order], everything[order], masks[leader])
    return masks


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which ``values`` are in ``known``, which is sorted and may be far larger."""
    at = np.searchsorted(known, values)
    return known[np.minimum(at, len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def _parts(bucket: np.ndarray, columns: list[np.ndarray]) -> list[tuple]:
    """Each bucket with its part of the columns as bytes."""
    order = np.argsort(bucket, kind="stable")
    names, at = np.unique(bucket[order], return_index=True)
    return [(int(b), *[c[order[i:j]].tobytes() for c in columns]) for b, i, j in zip(names, at, [*at[1:], len(order)])]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema) if rows else schema.empty_table()


def _join(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in column), kind)


ANCHORS = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary())])
TWICE = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("mixed", pa.binary()),
                   ("common", pa.binary())])
CONTEXTS = pa.schema([("bucket", pa.int64()), ("chunk", pa.int64()), ("runs", pa.binary()),
                      ("contexts", pa.binary()), ("docs", pa.binary()), ("counts", pa.binary()), ("shifts", pa.binary()),
                      ("texts", pa.binary())])
MASKS = pa.schema([("chunk", pa.int64()), ("runs", pa.binary()), ("masks", pa.binary())])


def whole_characters(removed: np.ndarray, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``removed`` with all bytes of each UTF-8 character that has one there.

    ``starts`` are the places where texts start.
    """
    removed, inside = removed.copy(), data & 0xC0 == 0x80
    inside[starts] = False
    # A character has three bytes at most after its first.
    for _ in range(3):
        removed[:-1] |= removed[1:] & inside[1:]
    for _ in range(3):
        removed[1:] |= removed[:-1] & inside[1:]
    return removed


def remove_repeats(docs: DataFrame, characters: bool = False, common: int = COMMON) -> DataFrame:
    """``docs`` with ``kept``, its text's bytes without the repeated ones, and
    ``n_bytes``, ``n_removed`` and ``n_spans`` (runs of removed bytes).

    A byte goes if it lies in a string of 50 bytes that also starts in a
    document of smaller ``doc_id``; strings are judged on the input texts.  A
    null text is empty, a null ``doc_id`` is the smallest, and rows of one
    ``doc_id`` don't repeat each other.  With ``characters``, a character of
    which a byte goes is removed whole.  ``common`` is the number of different
    surroundings from which on an anchor's windows are dealt anew.  Columns of ``docs`` (``doc_id`` long, ``text``)
    that have the name of an added one, or ``chunk``, are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept", "chunk")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = 1 + size // CHUNK_BYTES
    docs_columns = docs.columns
    columns = [*docs_columns, "n_bytes", "n_removed", "n_spans", "kept"]
    dealt = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id"), F.lit(n_chunks)))
    bucket_of = lambda key: ((key >> np.uint64(32)) % np.uint64(n_chunks)).astype(np.int64)

    low = np.uint64(0xFFFFFFFF)

    def anchors(table: pa.Table) -> pa.Table:
        _, _, runs = chunk_runs(table)
        own = np.unique(runs.first)
        own = own[np.argsort(runs.key[own], kind="stable")]
        # A few surroundings are enough to tell that an anchor is common.
        same = np.concatenate([np.zeros(min(COMMON_IN_CHUNK, len(own)), bool),
                               runs.key[own[COMMON_IN_CHUNK:]] == runs.key[own[:-COMMON_IN_CHUNK]]])
        own = own[~same]
        # Half a hash tells an anchor within its bucket, half one its surroundings.
        both = (runs.key[own] << np.uint64(32)) | (runs.context[own] & low)
        chunk = table["chunk"][0].as_py()
        return _table([(b, chunk, k) for b, k in _parts(bucket_of(runs.key[own]), [both])], ANCHORS)

    def repeated(table: pa.Table) -> pa.Table:
        each = [np.frombuffer(x.as_py(), np.uint64) for x in table["keys"]]
        both, counts = np.unique(np.concatenate(each), return_counts=True)
        keys, first, kinds = np.unique(both >> np.uint64(32), return_index=True, return_counts=True)
        twice = keys[np.add.reduceat(counts, first) > 1] if len(keys) else keys
        mixed, bucket = keys[kinds > 1], table["bucket"][0].as_py()
        known = [np.unique(k >> np.uint64(32), return_counts=True) for k in each]
        often = np.unique(np.concatenate([keys[kinds >= common], *[k[n >= min(common, COMMON_IN_CHUNK)] for k, n in known]]))
        rows = []
        for chunk, (k, _) in zip(table["chunk"], known):
            rows.append((bucket, chunk.as_py(), *[k[_among(k, x)].astype(np.uint32).tobytes() for x in (twice, mixed, often)]))
        return _table(rows, TWICE)

    def contexts(table: pa.Table, found: pa.Table) -> pa.Table:
        _, ids, runs = chunk_runs(table)
        chosen = np.unique(runs.first)
        bucket, chunk, rows = bucket_of(runs.key[chosen]), table["chunk"][0].as_py(), []
        short = (runs.key[chosen] & low).astype(np.uint32)
        order = np.argsort(bucket, kind="stable")
        spread = []
        for b, twice, mixed, often in zip(*(found[c].to_pylist() for c in ("bucket", "keys", "mixed", "common"))):
            here = order[slice(*np.searchsorted(bucket[order], [b, b + 1]))]
            here = here[np.isin(short[here], np.frombuffer(twice, np.uint32))]
            dealt_anew = np.isin(short[here], np.frombuffer(often, np.uint32))
            spread.append(chosen[here[dealt_anew]])
            here = here[~dealt_anew]
            part, with_text = chosen[here], np.isin(short[here], np.frombuffer(mixed, np.uint32))
            text = runs.data[spans(runs.start[part[with_text]], runs.count[part[with_text]] + LENGTH - 1)]
            columns = [part.astype(np.uint32), runs.context[part], ids[runs.row[part]],
                       (runs.count[part] + 128 * with_text).astype(np.uint8), np.zeros(len(part), np.uint8), text]
            if len(part):
                rows.append((b, chunk, *[c.tobytes() for c in columns]))
        part = np.concatenate(spread) if spread else chosen[:0]
        if len(part):
            # Each window is a run of its own, which equal bytes alone repeat.
            shift, run = spans(np.zeros(len(part), np.int64), runs.count[part]), np.repeat(part, runs.count[part])
            start = runs.start[run] + shift
            whole = span_hashes(byte_sums(runs.data), start, start + LENGTH)
            rows += [(b, chunk, *columns, b"") for b, *columns in _parts(bucket_of(whole), [
                run.astype(np.uint32), whole, ids[runs.row[run]], np.ones(len(run), np.uint8), shift.astype(np.uint8)])]
        return _table(rows, CONTEXTS)

    def compare(table: pa.Table) -> pa.Table:
        counts = _join(table["counts"], "u1").astype(np.int64)
        masks = repeated_windows(_join(table["contexts"], "u8"), _join(table["docs"], "i8"), counts % 128,
                                 counts >= 128, _join(table["texts"], "u1"))
        masks <<= _join(table["shifts"], "u1").astype(np.uint64)
        rows, at = [], 0
        for chunk, run in zip(table["chunk"], table["runs"]):
            run = np.frombuffer(run.as_py(), np.uint32)
            mask = masks[at:at + len(run)]
            rows.append((chunk.as_py(), run[mask > 0].tobytes(), mask[mask > 0].astype(np.uint32).tobytes()))
            at += len(run)
        return _table(rows, MASKS)

    def cut(table: pa.Table, found: pa.Table) -> pa.Table:
        table, ids, runs = chunk_runs(table)
        masks = np.zeros(len(runs.start), np.uint64)
        np.bitwise_or.at(masks, _join(found["runs"], "u4"), _join(found["masks"], "u4").astype(np.uint64))
        # Runs equal to an earlier document's in the chunk repeat it whole.
        masks = np.where(ids[runs.row[runs.first]] < ids[runs.row], np.uint64(0xFFFFFFFF), masks[runs.first])
        hit = np.flatnonzero(masks)
        place = spans(np.zeros(len(hit), np.int64), runs.count[hit]).astype(np.uint64)
        gone = spans(runs.start[hit], runs.count[hit])[
            (np.repeat(masks[hit], runs.count[hit]) >> place) & np.uint64(1) == 1]
        edge = np.zeros(len(runs.data) + 1, np.int32)
        edge[gone] += 1
        edge[gone + LENGTH] -= 1
        removed = np.cumsum(edge[:-1]) > 0
        inner = runs.offsets[1:-1][runs.offsets[1:-1] < len(removed)]
        if characters:
            removed = whole_characters(removed, runs.data, inner)
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        opens[inner] = removed[inner]
        per_text = lambda flags: np.diff(np.searchsorted(np.flatnonzero(flags), runs.offsets))
        kept = [runs.data[a:b][~removed[a:b]].tobytes() for a, b in zip(runs.offsets[:-1], runs.offsets[1:])]
        added = [pa.array(x, pa.int64()) for x in (np.diff(runs.offsets), per_text(removed), per_text(opens))]
        return pa.table([*[table[c] for c in docs_columns], *added, pa.array(kept, pa.binary())], names=columns)

    schema = docs.schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    ddl = {"anchors": "bucket long, chunk long, keys binary",
           "twice": "bucket long, chunk long, keys binary, mixed binary, common binary", "masks": "chunk long, runs binary, masks binary",
           "contexts": "bucket long, chunk long, runs binary, contexts binary, docs binary, counts binary, "
                       "shifts binary, texts binary"}
    grouped = lambda: dealt.groupBy("chunk")
    twice = grouped().applyInArrow(anchors, ddl["anchors"]).groupBy("bucket").applyInArrow(repeated, ddl["twice"])
    around = grouped().cogroup(twice.groupBy("chunk")).applyInArrow(contexts, ddl["contexts"])
    masks = around.groupBy("bucket").applyInArrow(compare, ddl["masks"])
    return grouped().cogroup(masks.groupBy("chunk")).applyInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text of the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents")).select(F.col("doc_id").cast("long"), "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
