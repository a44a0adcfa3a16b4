"""Words of Arrow text columns as flat NumPy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. A batch of texts is cut into pieces of bounded size;
each piece is handled with array operations over all of its words at once, so
memory follows the piece and not the table. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_M1 = np.uint64(0xFF51AFD7ED558CCD)
_M2 = np.uint64(0xC4CEB9FE1A85EC53)
_STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = x ^ (x >> np.uint64(33))
    x = x * _M1
    x ^= x >> np.uint64(33)
    x *= _M2
    x ^= x >> np.uint64(33)
    return x


def seeds(n: int, salt: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    at = np.arange(1 + salt, n + 1 + salt, dtype=np.uint64)
    return mix(at * np.uint64(_STEP)) | np.uint64(1)


@dataclass
class Words:
    """``start``/``end``: byte ranges in ``data``; the words of text ``i`` are
    ``first[i]:first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text begins and ends in them."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64, count=texts.offset + len(texts) + 1)[texts.offset :]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def split_words(texts: pa.Array) -> Words:
    return split_bytes(*text_bytes(texts))


def split_bytes(data: np.ndarray, at: np.ndarray) -> Words:
    word = ~_IS_SPACE[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = word
    before[at] = False  # a text's first byte follows no word
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = word
    after[at] = False  # nor does its last byte precede one
    start = np.flatnonzero(word & ~before[:-1])
    end = np.flatnonzero(word & ~after[1:]) + 1
    return Words(data, start, end, np.searchsorted(start, at))


def packed_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words as bytes with one space between those of a text, and where each
    word begins in them; a last number is their length."""
    last = np.zeros(len(words) + 1, dtype=bool)
    last[words.first[1:][words.counts > 0] - 1] = True
    space = words.end[~last[:-1]]
    edge = np.zeros(len(words.data) + 1, dtype=np.int32)
    edge[words.start] += 1
    edge[words.end] -= 1
    kept = np.cumsum(edge[:-1]) > 0
    kept[space] = True
    data = words.data.copy()
    data[space] = 32
    return data[kept], np.append(0, np.cumsum(words.end - words.start + ~last[:-1]))


def joined_words(words: Words) -> pa.Array:
    """Each text's words with one space between them; texts are valid UTF-8."""
    data, begin = packed_words(words)
    offsets = begin[words.first].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, eight bytes at a time."""
    length = words.end - words.start
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    lanes = np.ndarray((len(words.data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    out = mix(length.astype(np.uint64) + np.uint64(_STEP))
    rest, done = np.arange(len(length)), 0
    while len(rest):
        left = np.minimum(length[rest] - done, 8).astype(np.uint64)
        lane = lanes[words.start[rest] + done] & (~np.uint64(0) >> (np.uint64(64) - left * np.uint64(8)))
        out[rest] = mix(out[rest] ^ lane) + np.uint64(_STEP)
        done += 8
        rest = rest[length[rest] > done]
    return out


def shingle_hashes(hashes: np.ndarray, size: int, salt: int = 0) -> np.ndarray:
    """A hash of every ``size`` consecutive words, also across texts."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k, by in enumerate(seeds(size, salt)):
        out += hashes[k : k + n] * by
    return mix(out)


def window_starts(words: Words, size: int) -> np.ndarray:
    """Indexes of the words at which ``size`` words of one text begin."""
    inside = np.zeros(len(words) + 1, dtype=np.int32)
    has = words.counts >= size
    np.add.at(inside, words.first[:-1][has], 1)
    np.add.at(inside, words.first[1:][has] - size + 1, -1)
    return np.flatnonzero(np.cumsum(inside[:-1]))


def pieces(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``limit`` bytes of text at
    most; a longer text is a piece of its own, whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = text_bytes(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            stop = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, side="right")) - 1)
            yield batch.slice(begin, stop - begin)
            begin = stop
