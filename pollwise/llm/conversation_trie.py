"""Prefix trie of conversations: which ones begin alike, and for how long.

Conversations are dealt into shards in the order of their ids.  A shard's
vertical bitmaps tell, for every position and turn, which of its conversations
have that turn there.  A depth-first walk intersects a node's bitmap with those
of the next position, which gives its children, their numbers of conversations
and the ones that end there.  Nodes of all shards that stand for the same turns
then count as one, so a shard adds one row to a node, however common it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pollwise.session import work_path

#: Conversations, or else turns, after which a shard is closed.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 1 << 18

_ROOT = bytes(16)
_NODES = pa.schema([("shard", pa.int64()), ("place", pa.int64()), ("parent", pa.int64()), ("size", pa.int64()),
                    ("key", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("n", pa.int64()),
                    ("words", pa.int64()), ("ends", pa.list_(pa.int64()))])
_NODES_DDL = ("shard long, place long, parent long, size long, key binary, depth long, conv_id long, n long, "
              "words long, ends array<long>")
_SUBTREES_DDL = ("key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
                 "n_leaves long, saved_tokens long")


class Trie(NamedTuple):
    """``nodes``, and ``ends`` with the conversations that end at each node.

    Both have ``key``, which stands for the node's turns.  A node can have
    several rows in ``ends``, each with up to 4,096 ``ids`` in ascending order.
    """

    nodes: DataFrame
    ends: DataFrame


def members(bits: int) -> np.ndarray:
    """The places of the bits that are set, in ascending order."""
    data = np.frombuffer(bits.to_bytes(bits.bit_length() // 8 + 1, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(data, bitorder="little"))


def walk(ids: list[int], turns: list[list[bytes]], words: dict[bytes, int], shard: int) -> pa.RecordBatch:
    """The trie of one shard's conversations, whose ``ids`` ascend.

    ``turns`` has a hash for each turn of each conversation.  Nodes come in the
    order of the walk, so the ``size`` nodes from a ``place`` on are its subtree.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for place, said in enumerate(turns):
        bit = 1 << place
        ending[len(said)] = ending.get(len(said), 0) | bit
        for at in enumerate(said):
            postings[at] = postings.get(at, 0) | bit
    nodes, todo = [], [((1 << len(ids)) - 1, 0, -1, _ROOT, 0)]
    while todo:
        own, depth, parent, key, n_words = todo.pop()
        place, ended = len(nodes), own & ending.get(depth, 0)
        first = ids[(own & -own).bit_length() - 1]
        nodes.append([shard, place, parent, 1, key, depth, first, own.bit_count(), n_words,
                      [ids[i] for i in members(ended)] if ended else None])
        own ^= ended
        while own:
            turn = turns[(own & -own).bit_length() - 1][depth]
            child = own & postings[depth, turn]
            own ^= child
            todo.append((child, depth + 1, place, hashlib.blake2b(key + turn, digest_size=16).digest(), words[turn]))
    for node in reversed(nodes[1:]):
        nodes[node[2]][3] += node[3]
    return pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*nodes), _NODES)], schema=_NODES)


def shard_nodes(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Tries of successive shards of up to ``most`` conversations, from turns in
    the order of conversations."""
    shard, ids, turns, words, n_turns = TaskContext.get().partitionId() << 33, [], [], {}, 0
    for batch in batches:
        for conv, turn, n_words in zip(*(c.to_pylist() for c in batch.columns)):
            if not ids or ids[-1] != conv:
                if len(ids) >= most or n_turns >= SHARD_TURNS:
                    yield walk(ids, turns, words, shard)
                    shard, ids, turns, words, n_turns = shard + 1, [], [], {}, 0
                ids.append(conv)
                turns.append([])
            if turn is not None:
                turns[-1].append(turn)
                words[turn] = n_words
                n_turns += 1
    if ids:
        yield walk(ids, turns, words, shard)


def subtree_sums(table: pa.Table) -> pa.Table:
    """What the nodes of one shard add to the sums over their subtrees.

    A node counts in the shard that holds its smallest conversation, so over
    all shards it counts once.
    """
    table = table.sort_by("place")
    column = lambda name: table[name].to_numpy()
    place, end, parent, first = column("place"), column("place") + column("size"), column("parent"), column("first_id")
    own = column("conv_id") == first
    sums = lambda values: np.concatenate([[0], np.cumsum(np.where(own, values, 0))])
    leaves, saved = sums(column("most") == 1), sums((column("n_convs") - 1) * column("words"))
    only = lambda values, rows=own: pa.array(values, pa.int64(), mask=~rows)
    return pa.table({
        "key": table["key"], "conv_id": only(first), "depth": only(column("depth")),
        "parent_conv_id": only(first[parent], own & (parent >= 0)), "n_convs": only(column("n_convs")),
        "n_children": pa.array(np.bincount(parent[own & (parent >= 0)], minlength=len(place)), pa.int64()),
        "n_leaves": pa.array(leaves[end] - leaves[place], pa.int64()),
        "saved_tokens": pa.array(saved[end] - saved[place], pa.int64())})


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD_CONVERSATIONS) -> Trie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node stands for a sequence of first turns, the root for none.  It has the
    columns ``conv_id``, the smallest conversation that begins so, and
    ``depth``, which together are unique and lead to the turns; and
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included) and ``saved_tokens``: the words
    of its subtree's turns that need not be read again by conversations after
    the first.

    Turns are taken in the order of ``turn``, null first; those of equal ``turn``
    have a fixed order.  A null role or text is empty.  ``conversations`` (``conv_id``) adds ones
    without turns.  Rows with a null ``conv_id`` belong to no conversation and
    are left out, other columns are ignored, and an empty table gives no node.
    A task holds 16 bytes for each turn of the ``shard`` conversations that it
    indexes at once.
    """
    spark, path = turns.sparkSession, work_path(turns.sparkSession, "conversation_trie", unique=True)
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", said.substr(1, 16).alias("said"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    (rows.where("conv_id is not null").repartitionByRange("conv_id")
     .sortWithinPartitions("conv_id", "turn", "said")
     .select("conv_id", "said", "words").mapInArrow(lambda batches: shard_nodes(batches, shard), _NODES_DDL).write.parquet(f"{path}/shards"))
    shards = spark.read.parquet(f"{path}/shards")
    merged = shards.groupBy("key").agg(F.min("conv_id").alias("first_id"), F.sum("n").alias("n_convs"),
                                       F.max("size").alias("most"))
    sums = ["n_children", "n_leaves", "saved_tokens"]
    nodes = (shards.drop("ends", "n").join(merged, "key").groupBy("shard").applyInArrow(subtree_sums, _SUBTREES_DDL)
             .groupBy("key").agg(*[F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")],
                                 *[F.sum(c).alias(c) for c in sums]))
    return Trie(nodes, shards.where("ends is not null").select("key", F.col("ends").alias("ids")))


def list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each key's ``ids`` in ascending order, joined by commas.

    The lists of a key follow each other and are hashed one after the other,
    so none is ever held whole.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            keys, digests = [], []
            for key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    if state:
                        keys.append(last)
                        digests.append(state.hexdigest())
                    last, state = key, hashlib.sha256()
                else:
                    state.update(b",")
                state.update(",".join(map(str, ids)).encode())
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], names=["key", "sha256"])
        if state:
            yield pa.record_batch([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], names=["key", "sha256"])

    rows = ends.withColumn("first", F.element_at("ids", 1)).repartition("key").sortWithinPartitions("key", "first")
    return rows.select("key", "ids").mapInArrow(digest, "key binary, sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD_CONVERSATIONS) -> DataFrame:
    """The nodes of :func:`build_trie`, each with a digest of the ids that end there."""
    trie = build_trie(turns, conversations, shard)
    nothing = F.lit(hashlib.sha256().hexdigest())
    return trie.nodes.join(list_digests(trie.ends), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", nothing).alias("ends_sha256"))
