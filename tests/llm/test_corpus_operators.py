"""Each operator against a plain version on small, partly odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pollwise.llm import chat, fingerprints, license_scan, mixing, near_duplicates, packing, quality, repeated_text, \
    token_files, token_rollup, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, chunk string, size string"
WORDS = "alpha Beta gamma delta épsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def _text(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts: unlike ones, copies, near copies, shared passages, odd ones."""
    rng = random.Random(5)
    texts = [_text(rng, rng.randrange(5, 300)) for _ in range(40)]
    passage = _text(rng, 70)
    texts += [texts[3], texts[3], texts[4], texts[7].replace(" ", "  ", 1), texts[8] + " more", passage + "\n" + texts[0]]
    texts += [texts[1][:200] + passage, None, "", " \n ", "one", "one", "a b c d", "a\x00b " * 30, "é" * 60, _text(rng, 9000)]
    texts += ["Intro.\nReleased under the MIT License.\nEnd", "line one\nline one\nline two is here\nline one"]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(7 * i - 20, t, ["en", None, "de"][i % 3], ["web", "news", None, "books"][i % 4], 1, "x", "y")
            for i, t in zip(order, texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _ids(text, end):
    encoded = tokens.load_tokenizer(tokens.tokenizer_file()).encode(text or "", add_special_tokens=False).ids
    return np.array([*encoded, end], "<u4")


def test_units_encode_like_whole_texts():
    texts = ["a  b", "\n\n x \n y", "it's  'sa,'s", "x \t\ty", "a\x1cb é　　b", "", "12 34ab,,  ..", "<|endoftext|> a²"]
    tokenizer = tokens.load_tokenizer(tokens.tokenizer_file())
    for text, ids in zip(texts, tokens.Encoder(tokens.tokenizer_file()).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_id_once(docs, rows, empty):
    pieces = packing.pack_documents(docs).toPandas()
    texts = {r[0]: r[1] for r in rows}
    for doc, part in pieces.sort_values("start").groupby("doc_id"):
        assert b"".join(part["ids"]) == _ids(texts[doc], 0).tobytes()
    filled = pieces.sort_values("offset").groupby("sequence_id")
    assert all((p["offset"] == p["length"].cumsum() - p["length"]).all() for _, p in filled)
    lengths = filled["length"].sum()
    assert set(pieces["doc_id"]) == set(texts) and lengths.max() <= 1024 and (lengths < 1024).sum() <= 3
    assert packing.pack_documents(empty).count() == 0


def test_token_files_round_trip(spark, docs, rows, empty, tmp_path):
    token_files.write_token_files(docs, f"{tmp_path}/files")
    read = token_files.read_token_files(spark, f"{tmp_path}/files").toPandas().set_index("doc_id")
    start = 0
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        want = _ids(text, 2)
        assert (read.loc[doc, "start"], read.loc[doc, "n_tokens"]) == (start, len(want))
        assert bytes(read.loc[doc, "ids"]) == want.tobytes()
        start += len(want)
    one = token_files.read_token_files(spark, f"{tmp_path}/files", [rows[5][0]]).collect()
    assert [bytes(r["ids"]) for r in one] == [_ids(rows[5][1], 2).tobytes()]
    token_files.write_token_files(empty, f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_token_totals_follow_changes_once(spark, tmp_path):
    def changes(*values):
        return spark.createDataFrame(values, "source string, lang string, tokenizer_version string, change string, "
                                             "n_tokens long, old_tokens long")
    first = changes(("a", "en", "v1", "insert", 10, None), (None, None, "v1", "insert", 5, None), ("a", "en", "v1", "insert", 1, None))
    second = changes(("a", "en", "v1", "revise", 12, 10), (None, None, "v1", "delete", 5, None))
    path = f"{tmp_path}/totals"
    assert [token_rollup.apply_batch(c, path, n) for c, n in [(first, 1), (first, 1), (second, 2), (second, 2)]] == [
        True, False, True, False]
    assert [tuple(r) for r in token_rollup.totals(spark, path).collect()] == [("a", "en", "v1", 2, 13)]


def test_quality_counts_match_plain_ones(docs, rows, empty):
    found = quality.judge_documents(docs).toPandas().set_index("doc_id")
    for doc, text, *_ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)} if len(words) < 999 else set()
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        got = found.loc[doc]
        assert got["n_words"] == len(words) and got["word_chars"] == sum(map(len, words))
        assert got["n_dup_lines"] == len(lines) - len(set(lines)) and got["n_repeat_words"] == len(repeated)
        assert not (got["base_failed"] and got["kept"])
    assert quality.judge_documents(empty).count() == 0


def _shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicate_groups_match_all_pairs(docs, rows, empty):
    sets = {r[0]: _shingles(r[1]) for r in rows}
    group = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[d]] == group[d] for d in group):
            break
    found = near_duplicates.near_duplicate_groups(docs).toPandas()
    assert dict(zip(found["doc_id"], found["component_id"])) == group
    assert dict(zip(found["doc_id"], found["n_shingles"])) == {d: len(s) for d, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_repeated_text_matches_all_strings(docs, rows, empty, monkeypatch):
    monkeypatch.setattr(repeated_text, "CHUNK_BYTES", 20_000)
    _compare_repeats(repeated_text.remove_repeats(docs), rows)
    _compare_repeats(repeated_text.remove_repeats(docs, common=2), rows)
    assert repeated_text.remove_repeats(empty).count() == 0


def test_a_phrase_in_every_document(spark, monkeypatch):
    # Made-up texts that share 30 bytes, and in part more around them.
    monkeypatch.setattr(repeated_text, "CHUNK_BYTES", 5_000)
    rng, phrase = random.Random(2), "the phrase that all texts hold"
    texts = [_text(rng, 3) + rng.choice(["", " a few more words", " and other ones"]) + phrase + rng.choice([" then this one ends", "!"]) +
             _text(rng, 4) for _ in range(300)]
    rows = [(i, t) for i, t in enumerate(texts)]
    _compare_repeats(repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")), rows)


def _compare_repeats(table, rows):
    found, first = table.toPandas().set_index("doc_id"), {}
    for doc, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = {k for i in range(len(data) - 49) if first.setdefault(data[i:i + 50], doc) < doc for k in range(i, i + 50)}
        assert bytes(found.loc[doc, "kept"]) == bytes(b for i, b in enumerate(data) if i not in gone)
        assert found.loc[doc, "n_spans"] == sum(i - 1 not in gone for i in gone)
    assert found["n_removed"].sum() > 0


def test_mix_meets_targets(docs, rows, empty):
    sizes = {r[0]: len(re.findall("[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    chosen = mixing.choose_copies(mixing.document_sizes(docs)).toPandas()
    assert chosen["copies"].between(0, 2).all() and set(chosen["doc_id"]) == set(sizes)
    taken = (chosen["copies"] * chosen["doc_id"].map(sizes)).groupby(chosen["source"].fillna("-")).sum()
    target = chosen.groupby(chosen["source"].fillna("-"))["target"].first()
    assert target.sum() == pytest.approx(1.5 * sum(sizes.values()))
    assert ((taken - target).abs() <= 0.1 * target + 5).all()
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == chosen["copies"].sum()
    assert mixing.mix_documents(empty).count() == 0


def test_chat_reads_back(spark):
    # Made-up turns that contain the template's own marks and escapes.
    turns = [(1, 2, "assistant", r"<|end|> <\|turn|> <\\|"), (1, 1, "user", "hé <|turn|>user"), (1, 3, None, None),
             (2, None, "assistant", ""), (2, None, "assistant", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    found = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_turns(rows)).collect()}
    said = "user\nhé <|turn|>user\n" + "assistant\n" + turns[0][3] + "\n" + "\n\n"
    assert found[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(turns[0][3].encode()).hexdigest()
    assert (found[2]["n_turns"], found[2]["loss_chars"]) == (2, 0)


def test_fingerprints_follow_terms(docs, rows):
    lexicon = fingerprints.choose_lexicon(docs, lowest=0.05, highest=0.6)
    found = fingerprints.add_fingerprints(docs, lexicon, {"text": "mark"}).select("text", "mark").toPandas()
    terms = {t: {w for w in re.split("[\x20\x09-\x0D]+", t.lower()) if w} for t in found["text"].fillna("")}
    counts = Counter(w for r in rows for w in terms[r[1] or ""])
    known = {w for w, n in counts.items() if 0.05 * len(rows) <= n <= 0.6 * len(rows)}
    marks = {}
    for text, mark in zip(found["text"].fillna(""), found["mark"]):
        marks.setdefault(frozenset(terms[text] & known or terms[text]), set()).add(tuple(mark))
    assert all(len(m) == 1 for m in marks.values()) and not any(*marks[frozenset()])
    assert len(set.union(*marks.values())) == len(marks)


def test_lexicon_is_the_frequency_band_of_long_texts(spark):
    # Made-up texts of 2,000 distinct words, most of them rare.
    rng = random.Random(3)
    texts = [" ".join({f"r{rng.randrange(10 ** 7)}" for _ in range(1900)} | {f"c{rng.randrange(400)}" for _ in range(100)}) for _ in range(400)]
    counts = Counter(w for t in texts for w in set(t.split()))
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    terms = spark.createDataFrame([(w,) for w, n in counts.items() if 8 <= n <= 160], "w string").selectExpr("xxhash64(w) AS term")
    found = {r["term"] for r in fingerprints.lexicon_terms(docs, 0.02, 0.4).collect()}
    assert found == {r["term"] for r in terms.collect()} and len(found) > 300
    bits = sum(x.bit_count() for x in fingerprints.choose_lexicon(docs, 0.02, 0.4))
    assert len(found) * 0.99 <= bits <= len(found)


def test_license_notices_are_found(docs, rows, spark, empty):
    found = license_scan.find_notices(docs).collect()
    assert [(r["doc_id"], r["license"], r["containment"]) for r in found] == [
        (r[0], "MIT", 1.0) for r in rows if "MIT" in (r[1] or "")]
    assert license_scan.find_notices(empty).count() == 0


def test_edited_notice_is_found_at_every_place(spark):
    grant = license_scan.NOTICES["MIT-text"].replace("documentation files,", 'documentation files (the "Software"),')
    texts = [(n, " ".join([f"w{i}" for i in range(n)] + [grant] + [f"v{i}" for i in range(40)])) for n in range(30)]
    found = license_scan.find_notices(spark.createDataFrame(texts, "doc_id long, text string"),
                                      {"MIT-text": license_scan.NOTICES["MIT-text"]}).collect()
    assert {r["doc_id"]: r["containment"] for r in found} == {n: 19 / 23 for n, _ in texts}


def test_published_notices_name_their_license(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} as published "
           "by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.\n"
           "# This program is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n\n2. Redistributions in binary ")
    distribution = "form must reproduce this notice in the documentation\nand/or other materials provided with the distribution."
    commons = "This work is licensed under a Creative Commons Attribution{} 4.0 International License. To view a copy, visit"
    texts = {
        "GPL-2.0": gnu.format("program", ";", "General Public License", ";", "2"),
        "GPL-3.0-text": gnu.format("program", ":", "General Public License", ",", "3"),
        "LGPL-2.0": gnu.format("library", ";", "Library General Public\n# License", ";", "2"),
        "LGPL-2.1": gnu.format("library", ";", "Lesser General Public\n# License", ";", "2.1"),
        "LGPL-3.0": gnu.format("program", ":", "Lesser General Public License", ",", "3"),
        "AGPL-3.0": gnu.format("program", ":", "Affero General Public License", ",", "3"),
        "ISC": "Copyright (c) A B\n\n" + license_scan.NOTICES["ISC"] + "\n\nTHE SOFTWARE IS PROVIDED \"AS IS\"",
        "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify",
        "BSD BSD-2-Clause": bsd + distribution + "\n\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\"",
        "BSD BSD-3-Clause": bsd + distribution + "\n\n3. Neither the name of the copyright holder nor the names of its\ncontributors may be "
                            "used to endorse or promote products derived from\nthis software without specific prior written permission.\n\n"
                            "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS",
        "CC-BY-4.0": commons.format(""), "CC-BY-SA-4.0-text": commons.format("-ShareAlike"),
        "CC-BY-NC-4.0-text": commons.format("-NonCommercial"), "CC-BY-ND-4.0-text": commons.format("-NoDerivatives"),
        "CC-BY-NC-SA-4.0-text": commons.format("-NonCommercial-ShareAlike"),
        "CC-BY-NC-ND-4.0-text": commons.format("-NonCommercial-NoDerivatives"),
        "MIT-grant MIT-text": "MIT License\n\n" + license_scan.NOTICES["MIT-grant"] + "\n\nThe above copyright notice",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    found = {(r["doc_id"], r["license"]) for r in license_scan.find_notices(docs).collect()}
    assert found == {(n, name) for n, names in enumerate(texts) for name in names.split()}


def test_checksum_column_is_unsigned(spark):
    value = spark.sql("select crc32(binary('abc')) as c").first()["c"]
    assert value == zlib.crc32(b"abc")
