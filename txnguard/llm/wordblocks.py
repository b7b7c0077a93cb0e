"""Words of whole Arrow text columns as NumPy arrays: positions, 64-bit hashes, windows.

All texts of a column share one byte buffer, so splitting and hashing cost a few vector
passes over the bytes instead of a Python object per word.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 256  # bytes; longer words are hashed one by one

#: Bytes that belong to words when words are separated by ASCII white space only.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Maps A-Z to a-z and leaves every other byte alone.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32


@dataclass
class Words:
    """The words of a column: ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers, every bit depending on all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def split_words(column: pa.Array, word_bytes: np.ndarray = NOT_SPACE, fold: np.ndarray | None = None) -> Words:
    """Split every text into maximal runs of ``word_bytes``, after folding bytes if asked."""
    raw, offsets = column_bytes(column)
    size = len(raw)
    data = np.zeros(size + 8, np.uint8)
    data[:size] = raw if fold is None else fold[raw]
    inside = word_bytes[data[:size]]
    edge = np.unique(offsets[(offsets > 0) & (offsets < size)])
    before = np.empty(size, bool)
    before[:1] = False
    before[1:] = inside[:-1]
    before[edge] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty(size, bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edge - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), _hashes(data, start, end))


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    eight = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    length = end - start

    def piece(which: np.ndarray | slice, at: int) -> np.ndarray:
        left = np.minimum(length[which] - at, 8).astype(np.uint64)
        return eight[start[which] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - left * np.uint64(8)))

    found = mix(piece(slice(None), 0) + length.astype(np.uint64) * _GOLDEN)
    rest, at = np.flatnonzero((length > 8) & (length <= _LONG_WORD)), 8
    while len(rest):
        found[rest] = mix(found[rest] ^ piece(rest, at))
        at += 8
        rest = rest[length[rest] > at]
    for i in np.flatnonzero(length > _LONG_WORD):
        digest = hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest()
        found[i] = int.from_bytes(digest, "little")
    return found


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words that start at each position; the last ones are cut off."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    power, part, width, done = int(_GOLDEN), words, 1, 0
    while size >> done:  # widths 1, 2, 4, ... of which the set bits of size are joined
        if size & width:
            offset = size & (width - 1)
            total = total * np.uint64(power) + part[offset:offset + len(total)]
        if size >= 2 * width:
            part = part[:len(part) - width] * np.uint64(power) + part[width:]
            power = (3 * power * power + 2) % (1 << 64) | 1
        width, done = 2 * width, done + 1
    return mix(total + np.uint64(size))
