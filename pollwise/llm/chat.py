"""Conversations as token ids with a loss mask.

A turn is assembled from ids: a reserved id, the role's ids, a second
reserved id, the text's ids and a closing one.  Reserved ids lie above the
vocabulary, so no text encodes to them.  As text they read ``<|turn|>``,
``<|text|>`` and ``<|end|>``; a ``<|`` in a role or text is escaped.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pollwise.llm.tokens import encoder, load_tokenizer, tokenizer_file

CONTROLS = ("<|turn|>", "<|text|>", "<|end|>")


def escape(text: str) -> str:
    """``text`` without ``<|``: one backslash more between the two signs."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(turns: DataFrame, tokenizer: str | None = None, learned: str = "assistant") -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) as rows of ids.

    Returns ``conv_id``, ``position`` (from 1), ``start`` (the conversation's ids
    before the turn), ``ids`` (unsigned 32-bit, little-endian) and
    ``loss_mask``, one byte per id, 1 on the ids of ``learned`` texts.  Turns are
    ordered by ``turn``, nulls first, and equal ones by role and text; repeated
    rows are turns of their own.  A null role or text is empty.
    """
    path = tokenizer or tokenizer_file()

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = load_tokenizer(path).get_vocab_size()
        opening, middle, closing = [np.array([first + k], "<u4").tobytes() for k in range(3)]
        for batch in batches:
            roles, texts = [[x or "" for x in batch.column(k).to_pylist()] for k in (2, 3)]
            encoded = encoder(path).encode([escape(x) for x in roles + texts])
            heads = [opening + x + middle for x in encoded[:len(roles)]]
            bodies = encoded[len(roles):]
            # The mask of the whole batch, cut at the running sums of lengths.
            parts = np.array([[len(h) // 4, len(b) // 4, 1] for h, b in zip(heads, bodies)]).reshape(-1, 3)
            flags = np.zeros(parts.shape, np.uint8)
            flags[:, 1] = [role == learned for role in roles]
            mask, ends = np.repeat(flags.ravel(), parts.ravel()), np.cumsum(parts.sum(axis=1))
            yield pa.record_batch(
                [*batch.columns, pa.array([h + b + closing for h, b in zip(heads, bodies)], pa.binary()),
                 pa.array([mask[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)], pa.binary())],
                names=["conv_id", "turn", "role", "text", "ids", "loss_mask"])

    columns = [F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"),
               F.col("text").cast("string")]
    rows = turns.select(*columns).mapInArrow(
        assemble, "conv_id long, turn long, role string, text string, ids binary, loss_mask binary")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    size = F.octet_length("loss_mask")
    return rows.select("conv_id", F.row_number().over(order).alias("position"),
                       (F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0)) - size).alias("start"),
                       "ids", "loss_mask")


def read_turn(ids: np.ndarray, mask: np.ndarray, tokenizer) -> tuple[str, str, str, int]:
    """Role, text, text under the mask and formatted length of a turn's ids."""
    first = tokenizer.get_vocab_size()
    marks = np.flatnonzero(ids >= first)
    if list(ids[marks] - first) != [0, 1, 2]:
        raise ValueError("the ids are not one turn")
    role, text, masked = [tokenizer.decode(part.tolist(), skip_special_tokens=False)
                          for part in (ids[1:marks[1]], ids[marks[1] + 1:-1], ids[mask == 1])]
    return unescape(role), unescape(text), unescape(masked), len(role) + len(text) + sum(map(len, CONTROLS))


def conversation_digests(formatted: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Read the output of :func:`format_turns` back: one row per conversation.

    ``turns_sha256`` covers role, newline, text and newline of every turn,
    ``loss_sha256`` and ``loss_chars`` all text under the loss mask, and
    ``formatted_chars`` counts the formatted text.  Turns are streamed, so a
    conversation may be of any length.
    """
    path = tokenizer or tokenizer_file()
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, state, done = load_tokenizer(path), None, []

        def close() -> list:
            return [state[0], state[1], state[2].hexdigest(), state[3], state[4].hexdigest(), state[5]]

        for batch in batches:
            for conv, ids, mask in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if state is None or state[0] != conv:
                    if state:
                        done.append(close())
                    state = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, masked, chars = read_turn(np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.uint8), read)
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(masked)
                state[4].update(masked.encode())
                state[5] += chars
            if done:
                yield pa.record_batch([pa.array(v, f.type) for v, f in zip(zip(*done), schema)], schema=schema)
                done = []
        if state:
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(close(), schema)], schema=schema)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .select("conv_id", "ids", "loss_mask")
            .mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                "loss_sha256 string, formatted_chars long"))
