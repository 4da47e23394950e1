"""Numpy hashes of words, word runs and byte windows, shared by the text operators.

Texts of one Arrow batch are joined into one byte array and hashed together.
A polynomial hash modulo 2^64 with an odd base has an inverse base, so the
hash of any slice follows from two prefix sums in constant time, and every
window of a text is hashed in a few vectorised passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

# Bytes of text that are hashed together; a longer text forms its own piece.
PIECE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> U64(32))
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    x *= U64(0xD6E8FEB86659FD93)
    x ^= x >> U64(32)
    return x


@lru_cache(maxsize=2)
def _powers(log2_size: int) -> tuple[np.ndarray, np.ndarray]:
    def table(base: int) -> np.ndarray:
        out = np.ones(1, U64)
        for k in range(log2_size):
            out = np.concatenate([out, out * U64(pow(base, 1 << k, 1 << 64))])
        return out

    return table(BASE), table(BASE_INVERSE)


class SliceHash:
    """Hashes of any slices ``[start, end)`` of a sequence of numbers."""

    def __init__(self, values: np.ndarray):
        power, self._inverse = _powers(max(16, int(len(values)).bit_length()))
        self._sums = np.zeros(len(values) + 1, U64)
        np.cumsum((values.astype(U64) + U64(1)) * power[: len(values)], out=self._sums[1:])

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of the window that starts at each position and fits."""
        n = max(0, len(self._sums) - width)
        return mix((self._sums[width : width + n] - self._sums[:n]) * self._inverse[:n])


def batch_texts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string or binary column and its row offsets; null rows are empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = int(offsets[0]) if len(offsets) else 0
    last = int(offsets[-1]) if len(offsets) else 0
    return whole[first:last], offsets.astype(np.int64) - first


def pieces(column: pa.Array, size: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole rows of about ``size`` bytes: (first row, last row, bytes, offsets)."""
    data, offsets = batch_texts(column)
    row, n = 0, len(column)
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def word_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the byte ranges (both ends included)."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


# ASCII capitals to small letters, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word and, per row, the index of its first word.

    A word is a longest run of bytes of ``is_word`` within one row.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    starts[bounds] |= inside[bounds + 1]
    ends[bounds - 1] |= inside[bounds]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)
