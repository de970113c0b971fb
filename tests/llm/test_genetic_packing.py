"""Packing of whole documents: every id once, no piece cut, few sequences."""

import numpy as np
import pytest

from pollwise.llm import genetic_packing, tokens

SCHEMA = "doc_id long, text string, row string, offset string"


def test_pieces_hold_the_ids_of_texts(spark):
    texts = ["one two", None, "", "It's  a\tΣ test\n" * 9, "word " * 30, "word " * 30]
    docs = spark.createDataFrame([(i // 2 if i < 4 else None, t, "r", "o") for i, t in enumerate(texts)], SCHEMA)
    pieces = genetic_packing.assign_sequences(genetic_packing.encode_pieces(docs, length=16), 16).toPandas()
    encoder = tokens.load_tokenizer(tokens.tokenizer_file(name="word_bpe_49k.json"))
    want = []
    for text in texts:
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(k, at, ids[at:at + 16].tobytes()) for k, at in enumerate(range(0, len(ids), 16))]
    assert sorted(zip(pieces["piece"], pieces["start"], pieces["ids"].map(bytes))) == sorted(want)
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert (part["offset"] == part["length"].cumsum() - part["length"]).all() and part["length"].sum() <= 16


@pytest.mark.parametrize("group", [50, 5000])
def test_perfect_packings_are_nearly_found(spark, group):
    # Sequences that are full by construction, cut in three to five documents.
    rng = np.random.default_rng(4)
    cuts = [np.diff([0, *np.sort(rng.choice(np.arange(1, 500), rng.integers(2, 5), replace=False)), 500]) for _ in range(200)]
    sizes = np.concatenate(cuts).tolist()
    packed = genetic_packing.assign_sequences(spark.createDataFrame([(int(s),) for s in sizes], "length long"), 500, group).toPandas()
    assert sorted(packed["length"]) == sorted(sizes)
    assert packed.groupby("sequence_id")["length"].sum().max() <= 500
    assert packed["sequence_id"].nunique() <= 203


def test_children_beat_best_fit():
    # Triples that fill a sequence exactly: the longest-first rule alone wastes room.
    rng = np.random.default_rng(1)
    sizes = np.concatenate([[a, b, 1000 - a - b] for a, b in zip(rng.integers(260, 400, 60), rng.integers(260, 330, 60))])
    alone = genetic_packing.best_fit(sizes, np.full(len(sizes), -1), 1000).max() + 1
    packings = []
    for _ in range(30):
        packings = genetic_packing.evolve(sizes, packings, 1000, rng)
    assert (np.bincount(packings[0], sizes) <= 1000).all() and packings[0].max() + 1 < alone


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert genetic_packing.assign_sequences(genetic_packing.encode_pieces(docs)).count() == 0
