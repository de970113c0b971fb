"""Collocations: phrases whose words stand together more often than chance has it.

Counting every phrase of up to five words would multiply the text.  Instead each
place in a text gives one run of words, the longest frequent phrase that begins
there.  Tasks count their runs and send them on in lists by hash, where the counts
of one run meet and are added up.  A range of the sorted runs then makes one
weighted acyclic automaton, whose states are the phrases that begin its runs and
whose weights are their counts.  Looking the parts of a phrase up in the automata
of other ranges is a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pollwise.llm.words import byte_slices, byte_sums, mix, span_hashes
from pollwise.session import work_path
from pollwise.sources.tables import table_path

MOST_WORDS = 5
#: Phrases are first counted by slot to leave out rare ones.  This bounds the two
#: bitmaps that every task gets (16 MB each); slots that several phrases share can
#: only keep too much, which later counts put right.
SLOT_BITS, BUCKET_BITS = 27, 16
#: Slots or runs that a task gathers before it sends them on.
HELD = 1 << 22
#: Runs are dealt by hash into so many parts to add up their counts.
PART_BITS = 10

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAP = _BREAK.copy()
_GAP[[0x20, 0x09]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[0x41:0x5B] += 0x20
_PLAIN[_GAP] = 0x20

_SLOTS_DDL, _BITS_DDL = "bucket int, places binary, counts binary", "bucket int, bits binary"
_RUNS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
_RUNS_DDL = "lang string, phrase string, n long"
_LISTS_DDL = "part int, lang string, phrases string, counts array<long>"


class Text:
    """The words of consecutive texts, in lower case with one space between.

    ``data[starts[i]:ends[i + k]]`` are the ``k + 1`` words from ``i`` on, if
    ``joined[i:i + k]`` tells that they are of one piece.  ``text`` has the index
    of each word's text.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        gap, n = _GAP[data], len(data)
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= gap[:-1]
        after[:-1] |= gap[1:]
        starts, last = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap)
        self.text = np.searchsorted(offsets, starts, "right") - 1
        piece = np.cumsum(_BREAK[data])[starts]
        self.joined = np.zeros(len(starts), bool)
        self.joined[:-1] = (self.text[1:] == self.text[:-1]) & (piece[1:] == piece[:-1])
        kept = ~gap
        kept[last[last + 1 < n] + 1] = True
        place = np.cumsum(kept) - 1
        self.data, self.starts, self.ends = _PLAIN[data[kept]], place[starts], place[last] + 1
        self.sums = byte_sums(self.data)

    def hashes(self, salt: np.ndarray, more: int | np.ndarray = 0, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        """A hash of each ``chosen`` word and ``more`` after it, and of its text's ``salt``."""
        last = (np.arange(len(self.starts)) + more if isinstance(chosen, slice) else np.flatnonzero(chosen) + more)
        ends = self.ends[np.minimum(last, len(self.ends) - 1)]
        return mix(span_hashes(self.sums, self.starts[chosen], ends) ^ salt[self.text[chosen]])


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[Text, np.ndarray, np.ndarray, list[str]]]:
    """Slices of a batch (``lang``, ``text``): words, a salt for each text's
    language, its index, and the languages."""
    known = batch.column(0).fill_null("und").dictionary_encode()
    names, index = known.dictionary.to_pylist(), known.indices.to_numpy()
    salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in names], np.uint64)
    for first, data, offsets in byte_slices(batch.column(1)):
        lang = index[first:first + len(offsets) - 1]
        text = Text(data, offsets)
        if len(text.starts):
            yield text, salts[lang], lang, names


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.uint32)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slots = _slots(hashes)
    return bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1 == 1


def reach(text: Text, salt: np.ndarray, short: np.ndarray, long: np.ndarray | None = None) -> np.ndarray:
    """How many words may follow each word in one frequent phrase.

    ``short`` marks the slots of frequent words and pairs and ``long`` those of
    longer phrases; without it every pair of a phrase has to be frequent.
    """
    goes_on, more = text.joined.copy(), np.zeros(len(text.joined), np.int64)
    goes_on[text.joined] = _marked(short, text.hashes(salt, 1, text.joined))
    still = goes_on
    for k in range(1, MOST_WORDS):
        more += still
        still = still & np.append(goes_on[k:], np.zeros(min(k, len(goes_on)), bool))
        if long is not None and k + 1 < MOST_WORDS:
            still[still] = _marked(long, text.hashes(salt, k + 1, still))
    return more


def frequent_slots(docs: DataFrame, least: int, short: Broadcast | None = None) -> np.ndarray:
    """A bitmap of the slots whose phrases occur ``least`` times or more: words and
    pairs, or, given their bitmap, the longer phrases."""
    def rows(slots: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(slots), return_counts=True)
        names, at = np.unique(found >> BUCKET_BITS, return_index=True)
        # More than ``least`` in one task need not be told apart.
        places, counts = found.astype(np.uint16), np.minimum(counts, least).astype(np.uint32)
        parts = list(zip(at, [*at[1:], len(found)]))
        return pa.record_batch([pa.array(names, pa.int32()), pa.array([places[a:b].tobytes() for a, b in parts], pa.binary()),
                                pa.array([counts[a:b].tobytes() for a, b in parts], pa.binary())],
                               names=["bucket", "places", "counts"])

    def phrases(text: Text, salt: np.ndarray) -> list[np.ndarray]:
        if short is None:
            return [text.hashes(salt), text.hashes(salt, 1, text.joined)]
        more = reach(text, salt, short.value)
        return [text.hashes(salt, k, more >= k) for k in range(2, MOST_WORDS)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text, salt, _, _ in _texts(batch):
                held += [_slots(x) for x in phrases(text, salt)]
                size += len(text.starts)
                if size >= HELD // 2:
                    yield rows(held)
                    held, size = [], 0
        if held:
            yield rows(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, np.zeros(1 << BUCKET_BITS, np.int64)
        bits = lambda: pa.record_batch([pa.array([last], pa.int32()), pa.array(
            [np.packbits(total >= least, bitorder="little").tobytes()], pa.binary())], names=["bucket", "bits"])
        for batch in batches:
            for bucket, places, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != last:
                    if last is not None:
                        yield bits()
                    last, total[:] = bucket, 0
                total[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, np.uint32)
        if last is not None:
            yield bits()

    summed = (docs.mapInArrow(count, _SLOTS_DDL).repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(add, _BITS_DDL))
    bitmap = np.zeros((1 << SLOT_BITS - BUCKET_BITS, 1 << BUCKET_BITS - 3), np.uint8)
    for bucket, bits in summed.collect():  # 2,048 rows of 8 kB at most
        bitmap[bucket] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _added_up(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """The counts ``n`` of equal rows added up, over as many rows as a task may hold."""
    def merged(tables: list[pa.Table]) -> pa.Table:
        table = pa.concat_tables(tables)
        keys = [name for name in table.column_names if name != "n"]
        return table.group_by(keys).aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).select(table.column_names)

    held, size, kept = [], 0, 0
    for table in tables:
        held.append(table)
        size += len(table)
        if size >= 2 * kept + HELD // 8:
            held = [merged(held)]
            size = kept = len(held[0])
            if kept >= HELD // 2:
                yield held[0]
                held, size, kept = [], 0, 0
    if held:
        yield merged(held)


def counted_runs(docs: DataFrame, short: Broadcast, long: Broadcast) -> DataFrame:
    """``lang``, ``phrase`` and ``n``: how often each run of words was met.

    Rows with an empty phrase count all words of a language.  A common run is met by
    every task, so tasks send lists of counts, which are added up before any other step.
    Only runs too many for one task to hold may come in several rows.
    """
    met = pa.schema([("part", pa.int32()), *_RUNS])

    def runs(text: Text, salt: np.ndarray, lang: np.ndarray, names: list[str]) -> pa.Table:
        more = reach(text, salt, short.value, long.value)
        begins = np.flatnonzero(_marked(short.value, text.hashes(salt)))
        hashes, first, counts = np.unique(text.hashes(salt, more)[begins], return_index=True, return_counts=True)
        chosen = begins[first]
        start, size = text.starts[chosen], text.ends[chosen + more[chosen]] - text.starts[chosen]
        offsets = np.concatenate([[0], np.cumsum(size)])
        found = text.data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
        phrases = pa.Array.from_buffers(pa.large_string(), len(chosen), [None, pa.py_buffer(offsets), pa.py_buffer(found)])
        parts = (hashes >> np.uint64(64 - PART_BITS)).astype(np.int32)
        words = np.bincount(lang[text.text], minlength=len(names))
        langs = pa.array(names, pa.string())
        return pa.concat_tables([
            pa.table([parts, langs.take(pa.array(lang[text.text[chosen]])), phrases.cast(pa.string()), counts], schema=met),
            pa.table([np.zeros(len(names), np.int32), langs, pa.array([""] * len(names)), words], schema=met)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _added_up(runs(*part) for batch in batches for part in _texts(batch)):
            lists = table.group_by(["part", "lang"], use_threads=False).aggregate([("phrase", "list"), ("n", "list")])
            # No word has a line end in it.
            phrases = pc.binary_join(lists["phrase_list"], "\n")
            yield from pa.table([lists["part"], lists["lang"], phrases, lists["n_list"]],
                                names=["part", "lang", "phrases", "counts"]).to_batches()

    def unpacked(batch: pa.RecordBatch) -> pa.Table:
        phrases = pc.split_pattern(batch["phrases"], "\n")
        langs = batch["lang"].take(pc.list_parent_indices(phrases))
        return pa.table([langs, pc.list_flatten(phrases), pc.list_flatten(batch["counts"])], schema=_RUNS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _added_up(unpacked(batch) for batch in batches):
            yield from table.to_batches()

    return docs.mapInArrow(count, _LISTS_DDL).repartition("part").mapInArrow(add, _RUNS_DDL)


def prefix_weights(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """States of the automaton that accepts a range of sorted runs.

    Rows (``lang``, ``words``, ``n``) come in order, so only the states on the last
    run's path are open.  A state that no further run can reach is closed: its
    weight is final, goes to the state before it, and is told if it is ``least``
    or more.  States that the range before or after this one may hold as well
    are always told.
    """
    lang, path, weights, border, out = None, [], [], 0, []

    def close(depth: int, always: bool = False) -> None:
        while len(path) > depth:
            weight = weights.pop()
            if always or weight >= least or len(path) <= border:
                out.append((lang, " ".join(path), weight))
            path.pop()
            if weights:
                weights[-1] += weight

    def told() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), _RUNS)], schema=_RUNS)

    begun = False
    for batch in batches:
        for name, words, n in zip(*(c.to_pylist() for c in batch.columns)):
            same = 0
            if name == lang:
                while same < len(path) and same < len(words) and path[same] == words[same]:
                    same += 1
            close(same)
            border = min(border, same) if begun else len(words)
            begun, lang = True, name
            path += words[same:]
            weights += [0] * (len(words) - same)
            weights[-1] += n
        if out:
            yield told()
            out.clear()
    close(0, always=True)
    if out:
        yield told()


def phrase_counts(runs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f``, its occurrences, where they are ``least`` or more."""
    words = runs.where("phrase != ''").select("lang", F.split("phrase", " ").alias("words"), "n")
    return (words.repartitionByRange("lang", "words").sortWithinPartitions("lang", "words")
            .mapInArrow(lambda batches: prefix_weights(batches, least), _RUNS_DDL)
            .groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= least))


def _inner_phrases(words: Column) -> Column:
    """All phrases of two or more words within a longer one."""
    within = lambda size: F.transform(F.sequence(F.lit(1), F.size(words) - size + 1),
                                      lambda i: F.array_join(F.slice(words, i, size), " "))
    return F.flatten(F.transform(F.sequence(F.lit(2), F.size(words) - 1), within))


def find_collocations(docs: DataFrame, least: int = 100, covered: int = 100, top: int | None = 2000) -> DataFrame:
    """The ``top`` collocations of each language of ``docs`` (``lang``, ``text``).

    A phrase is two to five words of one piece of text, between marks ``.,;:!?``
    or line ends, that occurs ``least`` times.  Cut in two parts that occur ``l``
    and ``r`` times among ``n`` words, its score is ``1000 a n / (l r)``, rounded
    down; the cut of lowest score counts.  A phrase is left out if a longer one
    around it has at least ``covered`` percent of its occurrences.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.  A-Z
    count as a-z, a null language is ``und``, null and empty texts have no
    words, repeated rows count each for themselves and other columns are
    ignored.  ``top=None`` returns every phrase.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "collocations", unique=True)
    docs = docs.select(F.col("lang").cast("string"), "text")
    short = spark.sparkContext.broadcast(frequent_slots(docs, least))
    long = spark.sparkContext.broadcast(frequent_slots(docs, least, short))
    counted_runs(docs, short, long).write.parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")
    phrase_counts(runs, least).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")

    words = F.split("phrase", " ")
    phrases = counts.where(F.size(words) > 1).select("lang", "phrase", F.col("f").alias("a"), words.alias("words"))
    around = (phrases.where(F.size("words") > 2).select("lang", F.explode(_inner_phrases(F.col("words"))).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    own = (phrases.join(around, ["lang", "phrase"], "left")
           .where(F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a"))))

    cuts = range(1, MOST_WORDS)
    parts = F.flatten(F.transform(F.sequence(F.lit(1), F.size("words") - 1), lambda k: F.array(
        F.struct(k.alias("cut"), F.lit(True).alias("left"), F.array_join(F.slice("words", 1, k), " ").alias("part")),
        F.struct(k.alias("cut"), F.lit(False).alias("left"), F.array_join(F.slice("words", k + 1, MOST_WORDS), " ").alias("part")))))
    looked_up = (own.select("lang", "phrase", "a", F.inline(parts))
                 .join(counts.withColumnRenamed("phrase", "part"), ["lang", "part"]).groupBy("lang", "phrase", "a")
                 .agg(*[F.max(F.when((F.col("cut") == k) & (F.col("left") == left), F.col("f"))).alias(f"{'l' if left else 'r'}{k}")
                        for k in cuts for left in (True, False)]))
    n_words = runs.where("phrase = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    # Products of two counts and 1,000 have up to 38 digits.
    score = "cast(1000 * (cast(a as decimal(17)) * cast(n as decimal(17))) div (cast(l{0} as decimal(19)) * cast(r{0} as decimal(18))) as long)"
    scored = F.array(*[F.when(F.col(f"l{k}").isNotNull(), F.struct(
        F.expr(score.format(k)).alias("score"), F.lit(k).alias("cut"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        for k in cuts])
    found = looked_up.join(n_words, "lang").select("lang", "phrase", "a", "n", F.array_min(scored).alias("best"))
    found = found.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("long"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of ``documents``."""
    return find_collocations(spark.read.parquet(table_path(folder, "documents")))
