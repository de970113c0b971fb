"""The conversation trie against one that is built turn by turn."""

import hashlib
import random

import pytest

from pollwise.llm import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, key string, shard string"


def _plain_trie(conversations):
    """Each sequence of first turns with its conversations, from ``{id: [(role, text)]}``."""
    members, nodes = {}, {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in members)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(path))
        nodes[ids[0], len(path)] = (members[path[:-1]][0] if path else None, len(ids),
                                    sum(bool(p) and p[:-1] == path for p in members), len(leaves), saved,
                                    hashlib.sha256(ends.encode()).hexdigest())
    return nodes


@pytest.mark.parametrize("shard", [3, 4096])
def test_trie_matches_plain_one(spark, shard):
    # Made-up turns: few different ones, so that many conversations begin alike.
    rng, rows, said = random.Random(3), [], {}
    for conv in range(-5, 60):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["", "yes", "no \n never", "é x y"])) for _ in range(rng.randrange(1, 6))]
        said[conv] = turns
        rows += [(conv, 2 * i if i else None, role, text or None, "k", "s") for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "k", "s"))
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    said[100], said[101] = [], []
    ids = spark.createDataFrame([(c,) for c in said], "conv_id long")
    found = {tuple(r[:2]): tuple(r[2:]) for r in conversation_trie.trie_report(turns, ids, shard).collect()}
    assert found == _plain_trie(said)


def test_lists_and_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie.trie_report(none).count() == 0
    trie = conversation_trie.build_trie(spark.createDataFrame([(4, 1, "user", "a", "", ""), (2, 1, "user", "a", "", "")], SCHEMA))
    assert [r["ids"] for r in trie.ends.collect()] == [[2, 4]]
