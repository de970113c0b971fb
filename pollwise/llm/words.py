"""Vectorised word and shingle hashes for Arrow batches of texts.

A word is a run of bytes other than the space and ``\\x09-\\x0D``.  Texts are
taken whole; batches are worked through in slices of whole texts so that the
arrays stay small whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_GAP = np.zeros(256, bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_HASH = np.random.default_rng(20).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_powers = {_STEP: np.ones(1, np.uint64), _STEP_INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; the last ones are kept."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of consecutive rows; null is empty.

    ``offsets`` has one entry more than the slice has rows and starts at 0.
    A slice holds ``most`` bytes, or one longer text.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + n + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@dataclass
class Words:
    """The words of consecutive texts: byte range, hash, ``bounds`` with the
    index of each text's first word (one entry more than there are texts), and
    the ``sums`` that :func:`span_hashes` takes."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any span of ``data`` follows."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_HASH[data] * powers(_STEP, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans; they depend on the spans' bytes alone."""
    return mix((sums[ends] - sums[starts]) * powers(_STEP_INVERSE, len(sums))[starts])


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """All words of the texts in ``data``; ``lower`` folds A-Z to a-z first."""
    n = len(data)
    if lower:
        data = _LOWER[data]
    solid = np.zeros(n + 2, bool)
    solid[1:-1] = ~_GAP[data]
    # A text's first byte begins a word whatever ends the text before it.
    opens = solid[1:-1] & ~solid[:-2]
    closes = solid[1:-1] & ~solid[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < n)]
    opens[edges] = solid[1:-1][edges]
    closes[edges - 1] = solid[1:-1][edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = byte_sums(data)
    return Words(starts, ends, span_hashes(sums, starts, ends), np.searchsorted(starts, offsets), sums)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive words, at the first one's place.

    The last ``size - 1`` places have no full window and are left out.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + n]
    return mix(total)


def whole_windows(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the windows that lie within one text, and the text of each."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    return np.arange(len(text)) - before[text] + bounds[:-1][text], text
