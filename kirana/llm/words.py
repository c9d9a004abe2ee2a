"""Words of whole text columns as numpy arrays, for use inside tasks.

An Arrow text column is one buffer of UTF-8 bytes plus offsets. Words are found
and hashed on that buffer as a whole, so the cost is a few array operations per
block of rows instead of Python work per word. Blocks are cut between rows at
``BLOCK_BYTES``; a longer text is a block of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 512 << 10
_ODD = np.uint64(0x9E3779B97F4A7C15)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is true for the bytes inside the inclusive ranges."""
    mask = np.zeros(256, bool)
    for low, high in ranges:
        mask[low:high + 1] = True
    return mask


#: Everything except blanks and the control characters tab to carriage return.
NOT_BLANK = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: Digits, ASCII letters and every character beyond ASCII.
LETTERS_AND_DIGITS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    base = 0x5851F42D4C957F2D
    forward = backward = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.forward) < n:
            cls.forward, cls.backward = _powers(n, cls.base), _powers(n, pow(cls.base, -1, 1 << 64))
        return cls.forward, cls.backward


@dataclass
class Words:
    """The words of consecutive rows: byte spans, hashes, and each row's range of words."""

    data: np.ndarray  # bytes of the block
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # uint64 of each word's bytes
    first: np.ndarray  # rows + 1 entries: row i has the words first[i] to first[i + 1]
    sums: np.ndarray  # running polynomial sums of the bytes, from which any span is hashed

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words that lie within one row, and the first word of each."""
        total = len(self.hash) - n + 1
        if total <= 0:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        value = np.zeros(total, np.uint64)
        for i in range(n):
            value = value * _ODD + self.hash[i:i + total]
        row = np.repeat(np.arange(len(self.first) - 1), self.counts)
        at = np.flatnonzero(row[:total] == row[n - 1:])
        return mix(value[at] + np.uint64(n)), at

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; a whole word's span gives the word's hash."""
        return span_hashes(self.sums, start, end)

    def rows_of(self, at: np.ndarray) -> np.ndarray:
        """The row that each word number belongs to."""
        return np.searchsorted(self.first, at, side="right") - 1


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums of bytes, from which ``span_hashes`` hashes any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _Powers.upto(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    value = (sums[end] - sums[start]) * _Powers.upto(len(sums))[1][start]
    return mix(value + (end - start).astype(np.uint64) * _ODD)


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, lower: bool) -> Words:
    """Split rows ``data[offsets[i]:offsets[i + 1]]`` into maximal runs of ``word_bytes``."""
    if lower:
        data = _LOWER[data]
    n = len(data)
    inside = word_bytes[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[(offsets > 0) & (offsets < n)]  # a row's edge parts words too
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = byte_sums(data)
    return Words(data, start, end, span_hashes(sums, start, end), np.searchsorted(start, offsets), sums)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a text column; null counts as empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data, offsets


def row_blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into ranges of at most ``limit`` bytes, one row at least."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, min(stop, rows)
        row = stop


def word_blocks(column: pa.Array, word_bytes: np.ndarray = NOT_BLANK, lower: bool = False,
                limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Yield ``(first row, row after the last, Words)`` for all rows of a text column."""
    data, offsets = text_buffers(column)
    for low, high in row_blocks(offsets, limit):
        part = offsets[low:high + 1]
        yield low, high, find_words(data[part[0]:part[-1]], part - part[0], word_bytes, lower)
