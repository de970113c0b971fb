"""Quality rules whose thresholds follow each language and source.

Signals are computed from whole texts.  Quantile sketches of the signals per
language and source merge into sketches per language and for the corpus, and
give the fences beyond which a document is an outlier among its own kind.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollwise.llm.words import byte_slices, find_words, mix, span_hashes, whole_windows, window_hashes
from pollwise.session import work_path
from pollwise.sources.tables import table_path

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echo_words"]
REPEAT_WINDOW = 8

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _per_text(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of the ascending ``positions`` lie in each text."""
    return np.diff(np.searchsorted(positions, offsets))


def _within_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def count_signals(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The ``COUNTS`` of the texts in ``data``."""
    words = find_words(data, offsets)
    # Code points: bytes that don't continue one, less the gaps between words.
    first = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=first[1:])
    chars = np.zeros(len(words.starts) + 1, np.int64)
    np.cumsum(first[words.ends] - first[words.starts], out=chars[1:])

    starts = np.union1d(offsets[:-1], np.flatnonzero(data == 0x0A) + 1)
    starts = starts[starts < len(data)]
    ends = np.append(starts[1:], len(data))
    ends = ends - ((ends > starts) & (data[ends - 1] == 0x0A)) if len(starts) else ends[:0]
    has_word = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    text = np.searchsorted(offsets, starts, "right") - 1
    _, once = np.unique(_within_text(span_hashes(words.sums, starts, ends), text), return_index=True)
    n_texts = len(offsets) - 1
    repeated_lines = np.bincount(text, minlength=n_texts) - np.bincount(text[once], minlength=n_texts)

    places, text = whole_windows(words.bounds, REPEAT_WINDOW)
    keys = _within_text(window_hashes(words.hashes, REPEAT_WINDOW)[places], text)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = places[order[np.append(same, False) | np.insert(same, 0, False)]] if len(keys) else places
    cover = np.zeros(len(words.starts) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + REPEAT_WINDOW, -1)
    covered = np.flatnonzero(np.cumsum(cover) > 0)

    echoes = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    echoes = np.setdiff1d(echoes, words.bounds, assume_unique=False)
    return [np.diff(words.bounds), np.diff(chars[words.bounds]), _per_text(np.flatnonzero(_SYMBOL[data]), offsets),
            repeated_lines, _per_text(covered, words.bounds), _per_text(echoes, words.bounds)]


def text_signals(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and counts over every whole text.

    ``word_chars`` are the code points in words, ``n_symbols`` the characters
    of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an
    earlier line, ``n_repeat_words`` the words in 8-word windows that the text
    holds at least twice, ``n_echo_words`` those equal to the word before.  A null or empty text has zeros.
    """
    def signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in byte_slices(batch.column(3)):
                kept = batch.slice(first, len(offsets) - 1)
                counts = [pa.array(c, pa.int64()) for c in count_signals(data, offsets)]
                yield pa.record_batch([*kept.columns[:3], *counts], names=["doc_id", "lang", "source", *COUNTS])

    columns = [F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("source").cast("string"), "text"]
    ddl = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS)
    return docs.select(*columns).mapInArrow(signals, ddl)


#: What is compared within a group: name, expression, and the least distance
#: between the upper quartile and the fence.
RATES = {
    "word_length": ("try_divide(word_chars, n_words)", 3.0),
    "symbol_rate": ("try_divide(n_symbols, n_words)", 0.1),
    "dup_line_rate": ("try_divide(n_dup_lines, n_words)", 0.05),
    "echo_rate": ("try_divide(n_echo_words, n_words)", 0.1),
}


def rate_fences(signals: DataFrame, least_docs: int = 200, reach: float = 6.0) -> DataFrame:
    """Per ``lang`` and ``source``: ``low_*`` and ``high_*`` for each of ``RATES``.

    A fence lies ``reach`` interquartile ranges outside the quartiles.
    Groups of fewer than ``least_docs`` documents take those of their
    language, and small languages those of the corpus, from merged sketches.
    """
    rates = signals.where("n_words > 0").select("lang", "source", *[F.expr(e).alias(n) for n, (e, _) in RATES.items()])
    groups = rates.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(n).alias(n) for n in RATES])
    by_lang = groups.groupBy("lang").agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(n).alias(n) for n in RATES])
    whole = by_lang.agg(*[F.kll_merge_agg_double(n).alias(n) for n in RATES])

    g, a, w = groups.alias("g"), by_lang.alias("a"), whole.alias("w")
    chosen = (g.join(a, F.col("g.lang").eqNullSafe(F.col("a.lang"))).join(F.broadcast(w), F.lit(True))
              .select("g.lang", "g.source", *[
                  F.when(F.col("g.n") >= least_docs, F.col(f"g.{n}")).when(F.col("a.n") >= least_docs, F.col(f"a.{n}"))
                  .otherwise(F.col(f"w.{n}")).alias(n) for n in RATES]))
    fences = []
    for name, (_, least) in RATES.items():
        low, high = [F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75)]
        width = F.greatest(reach * (high - low), F.lit(least))
        fences += [(low - width).alias(f"low_{name}"), (high + width).alias(f"high_{name}")]
    return chosen.select("lang", "source", *fences)


def judge_documents(docs: DataFrame) -> DataFrame:
    """``text_signals`` of all ``docs`` with ``base_failed`` and ``kept``.

    Too few words, or too many of them in repeated passages, fail a document
    anywhere.  The others are kept unless a rate lies beyond the fences of
    their language and source.  Null languages and sources form groups too.
    """
    spark, path = docs.sparkSession, work_path(docs.sparkSession, "text_signals", unique=True)
    text_signals(docs).write.parquet(path)
    signals = spark.read.parquet(path)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    usual = F.lit(True)
    for name, (rate, _) in RATES.items():
        usual = usual & F.expr(rate).between(F.col(f"f.low_{name}"), F.col(f"f.high_{name}"))
    s, f = signals.withColumn("base_failed", failed).alias("s"), rate_fences(signals).alias("f")
    same = F.col("s.lang").eqNullSafe(F.col("f.lang")) & F.col("s.source").eqNullSafe(F.col("f.source"))
    return s.join(f, same, "left").select("s.*", (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' verdict on every row of the ``documents`` table in ``folder``."""
    return judge_documents(spark.read.parquet(table_path(folder, "documents"))).select(
        "doc_id", *COUNTS, "base_failed", "kept")
