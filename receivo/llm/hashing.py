"""Words and byte strings of whole Arrow text columns, found and hashed with numpy.

A text column is one buffer of UTF-8 bytes plus offsets.  One running sum over that buffer
gives the hash of any substring in constant time, so words, word n-grams and long byte
windows are hashed without a Python call per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = np.uint64(0xD6E8FEB86659FD93)
CHUNK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the finaliser of MurmurHash3)."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def seeds(count: int, seed: int) -> np.ndarray:
    """Fixed pseudorandom 64-bit numbers, the same on every machine."""
    return mix((np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32)) * np.uint64(_BASE))


_BYTE = seeds(256, 1)
_powers = {}


def _power(base: int, count: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64; kept between calls and grown when a text is longer."""
    kept = _powers.get(base)
    if kept is None or len(kept) < count:
        kept = np.full(max(count, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        kept[0] = 1
        _powers[base] = kept = np.cumprod(kept)
    return kept[:count]


class ByteHashes:
    """64-bit hashes of substrings of one byte buffer."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=self.sums[1:])
        self.back = _power(pow(_BASE, -1, 2**64), len(data) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def byte_set(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


SPACES = byte_set(b" \t\n\x0b\x0c\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches again, cut between rows so that each holds about a megabyte of text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        at = 0
        while at < len(ends):
            limit = (ends[at - 1] if at else 0) + CHUNK_BYTES
            end = max(at + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(at, end - at)
            at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and the offsets of its rows in them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a text column in order: the row each one is in, and its hash.

    `bounds[i]:bounds[i + 1]` are the words of row i.
    """

    row: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of `size` words within a row, and their rows."""
        count = max(len(self.hash) - size + 1, 0)
        total = np.zeros(count, dtype=np.uint64)
        for i in range(size):
            total = total * _WORD_BASE + self.hash[i:i + count]
        inside = self.row[:count] == self.row[size - 1:size - 1 + count]
        return mix(total[inside]), self.row[:count][inside]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each maximal run of bytes outside `separators`."""
    inner = ~separators[data]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    joined = inner.copy()
    joined[1:] &= inner[:-1]
    joined[rows] = False
    joined[:1] = False
    start = np.flatnonzero(inner & ~joined)
    last = inner.copy()
    last[:-1] &= ~joined[1:]
    end = np.flatnonzero(last) + 1
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def words(column: pa.Array, separators: np.ndarray = SPACES) -> Words:
    """Maximal runs of bytes outside `separators`, with A-Z taken as a-z."""
    data, offsets = text_bytes(column)
    start, end, row = word_spans(data, offsets, separators)
    hashes = ByteHashes(LOWER[data]).of(start, end)
    return Words(row, hashes, np.searchsorted(row, np.arange(len(offsets))))
