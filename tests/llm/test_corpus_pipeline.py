"""The stages of the corpus pipeline on small, partly odd rows."""

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(n, seed=1, words=120):
    rng = random.Random(seed)
    return [" ".join(f"{rng.choice(['stone', 'river', 'cloud', 'field'])}{rng.randrange(10 ** 6)}" for _ in range(words))
            for _ in range(n)]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA).repartition(3)


def test_near_copies_from_four_fifths_are_dropped(spark):
    rows = []
    for n, text in enumerate(_texts(30, words=204)):
        words = text.split()
        # Each changed word changes five of the 200 shingles: 180 / 220 = 0.82.
        edited = [f"new{w}" if k in (40, 80, 120, 160) else w for k, w in enumerate(words)]
        rows += [(2 * n, text), (2 * n + 1, " ".join(edited))]
    kept = corpus_pipeline.keep_one_of_each(spark, _docs(spark, rows), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [2 * n for n in range(30)]


def _ids_and_texts(found):
    return Counter((r["doc_id"], r["text"]) for r in found.collect())


def test_quality_judges_rows_without_own_ids(spark):
    good = _texts(4)
    rows = [(None, good[0]), (None, good[1]), (None, "too short"), (5, good[2]), (5, "short too"), (6, good[3]), (6, good[3])]
    found = corpus_pipeline.keep_good(spark, _docs(spark, rows), "")
    assert _ids_and_texts(found) == Counter((i, t) for i, t in rows if t in good)


def test_one_of_repeated_rows_stays(spark):
    a, b, c, d = _texts(4)
    rows = [(None, a), (None, a), (None, b), (3, b), (5, c), (5, c), (5, d), (7, d)]
    found = corpus_pipeline.keep_one_of_each(spark, _docs(spark, rows), "")
    assert _ids_and_texts(found) == Counter([(None, a), (None, b), (5, c), (5, d)])


def test_passages_are_cut_from_rows_without_own_ids(spark):
    a, b, c, d = _texts(4)
    rows = [(None, a), (None, a), (4, b), (4, b), (5, b + c), (9, d)]
    found = corpus_pipeline.cut_repeats(spark, _docs(spark, rows), "")
    assert _ids_and_texts(found) == Counter([(None, a), (4, b), (5, c), (9, d)])


def test_cuts_leave_whole_characters_only(spark):
    # Made-up texts with replacement characters of their own.  The first bytes
    # of "é" and "è" are equal, and so are the last ones of "é" and "\u0129".
    a, b = _texts(2)
    rows = [(1, "\u0129" + a + "é"), (2, "x\ufffdy é" + a + "è z\ufffd"), (3, b + "\ufffd")]
    found = corpus_pipeline.cut_repeats(spark, _docs(spark, rows), "").collect()
    assert {r["doc_id"]: r["text"] for r in found} == {1: rows[0][1], 2: "x\ufffdy  z\ufffd", 3: rows[2][1]}
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_mix_and_packing_take_every_row(spark):
    rows = [(None, t) for t in _texts(10)] + [(3, t) for t in _texts(10, seed=2)] + [(4, "one two")] * 2
    docs = _docs(spark, rows)
    mixed = _ids_and_texts(corpus_pipeline.mix_sources(spark, docs, ""))
    # One source takes 1.5 times its words: each row once or twice.
    assert set(mixed) == set(rows) and {mixed[r] for r in rows[:10]} == {1, 2}
    starts = corpus_pipeline.pack(spark, docs, "").where("start = 0").collect()
    assert Counter(r["doc_id"] for r in starts) == Counter(i for i, _ in rows)
