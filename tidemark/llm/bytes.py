"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Text is read straight from Arrow's buffers in slices of bounded size, so a worker's memory
depends on the slice (or on one document, if that is longer), not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
# Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and return.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, row offsets)`` of a string column; null counts as empty."""
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes every word of a slice at once, with A-Z lower-cased."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if len(self._up) < n:
            self._up, self._down = (np.multiply.accumulate(np.concatenate(
                [[np.uint64(1)], np.full(2 * n, np.uint64(f))])) for f in (_FACTOR, _INVERSE))

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes of a slice and, per row, where its words begin and end."""
        n = len(data)
        if not n:
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        self._powers(n)
        gap = _SPACE[data]
        first = ~gap
        first[1:] &= gap[:-1]
        starts_of_rows = offsets[:-1][offsets[:-1] < n]
        first[starts_of_rows] = ~gap[starts_of_rows]
        starts = np.flatnonzero(first)
        if not len(starts):
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        weighted = (LOWER[data].astype(np.uint64) + np.uint64(1)) * self._up[:n]
        weighted[gap] = 0
        hashes = mix(np.add.reduceat(weighted, starts) * self._down[starts])
        return hashes, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int, hasher: WordHasher) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row, distinct shingle hashes in ascending order)`` for each text.

    A shingle is ``words`` consecutive words. A text with fewer words has one shingle, its
    whole word sequence; a text without words has none.
    """
    for row, data, offsets in slices(column):
        hashes, bounds = hasher.words(data, offsets)
        joined = hashes.copy()
        for k in range(1, words):
            joined[:len(joined) - k] = mix(joined[:len(joined) - k] + np.uint64(k) + (hashes[k:] << np.uint64(1)))
        for i in range(len(offsets) - 1):
            a, b = bounds[i], bounds[i + 1]
            if b - a >= words:
                yield row + i, np.unique(joined[a:b - words + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = mix(np.asarray([whole]) * np.uint64(_FACTOR) + h)[0]
                yield row + i, np.asarray([whole], np.uint64)
            else:
                yield row + i, np.zeros(0, np.uint64)
