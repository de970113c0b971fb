"""Token ids of whole texts, as little-endian unsigned 32-bit integers.

Byte-level vocabularies never merge bytes across the cuts of their
pre-tokenizer, so a text's ids are those of its units one after the other.
Vocabularies that mark where words end drop white space, so there its runs cut.
Each worker remembers the ids of units it has met, and only new units reach
the tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

ID_BYTES = 4
#: Units remembered by a worker; beyond it the worker starts afresh.
MOST_UNITS = 1_500_000
#: New units encoded as one string.
JOINED_UNITS = 2000
BATCH_CHARS = 1 << 20

_WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LETTER = "A-Za-z\\u00c0-\\u00d6\\u00d8-\\u00f6\\u00f8-\\u017f"
_UNIT = re.compile(f" ?[{_LETTER}]+(?=[{_WHITE}.,;:!?]|$)| ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_APART = re.compile(r"[^ \t\n\r]+")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in ``folder``, by default the byte-level one in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer in ``path``; strings of its special tokens are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class Encoder:
    """Encodes lists of texts with the tokenizer in ``path``."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.word_ends = bool(getattr(self.tokenizer.model, "end_of_word_suffix", None))
        self.by_unit = self.word_ends or type(self.tokenizer.pre_tokenizer).__name__ == "ByteLevel"
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, units: set[str]) -> None:
        """Remember the ids of ``units``.  Words of letters after a space stay
        words of their own in one long string, which is faster to encode."""
        space = " " if self.word_ends else ""
        words = [u for u in units if (space + u)[0] == " " and (space + u)[1:].isalpha()]
        others = list(units.difference(words))
        for first in range(0, len(words), JOINED_UNITS):
            part = words[first:first + JOINED_UNITS]
            encoded = self.tokenizer.encode(space.join(part), add_special_tokens=False)
            starts = np.flatnonzero(np.diff(encoded.word_ids, prepend=-1)) * ID_BYTES
            ids = array("I", encoded.ids).tobytes()
            if len(starts) == len(part):
                self.known.update(zip(part, [ids[a:b] for a, b in zip(starts, [*starts[1:], len(ids)])]))
            else:
                others += part
        self.known.update(zip(others, self._encode(others)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as bytes; empty for an empty text."""
        if not self.by_unit:
            return self._encode(texts)
        units = [(_APART if self.word_ends else _UNIT).findall(text) for text in texts]
        if len(self.known) > MOST_UNITS:
            self.known.clear()
        self._learn(set().union(*units).difference(self.known))
        return [b"".join(map(self.known.__getitem__, parts)) for parts in units]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for ``path``, kept between tasks."""
    return Encoder(path)


def encoded_slices(column: pa.Array, path: str, most: int = BATCH_CHARS) -> Iterator[tuple[int, list[bytes]]]:
    """``(first row, ids of consecutive rows)``; a null text has no ids.

    A slice holds about ``most`` characters, or one longer text.
    """
    encode, texts, size, first = encoder(path).encode, [], 0, 0
    for row, value in enumerate(column):
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= most:
            yield first, encode(texts)
            texts, size, first = [], 0, row + 1
    if texts:
        yield first, encode(texts)
