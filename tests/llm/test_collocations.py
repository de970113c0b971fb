"""Collocations against plain counts of every phrase."""

import random
import re
from collections import Counter, defaultdict

from pollwise.llm import collocations

SCHEMA = "doc_id long, lang string, text string, phrase string, n long"


def _plain(rows, least, covered, top):
    counts, n, out = defaultdict(Counter), Counter(), []
    for _, lang, text, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in phrases.items():
            for inner in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                around[inner] = max(around[inner], a)
        found = []
        for p, a in phrases.items():
            if 100 * around[p] < covered * a:
                score, k = min((1000 * a * n[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, n[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def _rows():
    # Made-up texts with control characters in words, marks and mixed gaps.
    rng = random.Random(8)
    words = ["a", "A", "a\x01", "b", "b\x00c", "é", "日本", "of", "the", "x-y", "\x1f"]
    gaps = [" "] * 12 + ["  ", "\t", " \t ", ", ", ".", "\n", "\r\n", "!"]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(80))) for _ in range(60)]
    texts += [None, "", " , ", "the", texts[0], texts[0], "the of the of " * 3000]
    return [(i, [None, "en", "de", "en"][i % 4], t, "x", 1) for i, t in enumerate(texts)]


def test_collocations_match_plain_counts(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for least, covered, top in [(5, 100, 40), (2, 60, None)]:
        found = collocations.find_collocations(docs, least, covered, top).collect()
        assert sorted(tuple(r) for r in found) == _plain(rows, least, covered, top)


def test_rare_words_and_empty_tables(spark):
    assert collocations.find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    rare = spark.createDataFrame([(1, "en", "nothing here is frequent", "", 1)], SCHEMA)
    assert collocations.find_collocations(rare).count() == 0


def test_runs_do_not_multiply_with_tasks(spark):
    docs = spark.createDataFrame([(i, ["en", None][i % 2], "one of the many, one of the few", "", 1) for i in range(64)], SCHEMA)
    for tasks in (2, 16):
        dealt = docs.select("lang", "text").repartition(tasks)
        short = spark.sparkContext.broadcast(collocations.frequent_slots(dealt, 5))
        long = spark.sparkContext.broadcast(collocations.frequent_slots(dealt, 5, short))
        runs = collocations.counted_runs(dealt, short, long).collect()
        per_lang = {"": 256, "one of the many": 32, "of the many": 32, "the many": 32, "many": 32,
                    "one of the few": 32, "of the few": 32, "the few": 32, "few": 32}
        assert sorted(map(tuple, runs)) == sorted((lang, phrase, n) for lang in ("en", "und") for phrase, n in per_lang.items())
