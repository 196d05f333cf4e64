"""Texts of an Arrow batch as flat numpy arrays: bytes, words and word hashes.

Everything here works on a few megabytes of text at a time, so the memory of
a task depends on the longest text, not on the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 512 << 10

# Odd 64-bit constants: the base of the word hash, its inverse modulo 2**64, and multipliers that mix.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)


@dataclass
class TextSlice:
    """Consecutive texts of a batch: rows ``first`` to ``first + len(bounds) - 1``, text i at ``data[bounds[i]:bounds[i+1]]``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES, slice_rows: int = 1 << 20) -> Iterator[TextSlice]:
    """The texts of a string column in slices of about ``slice_bytes`` and at most ``slice_rows``; null is empty.

    A text longer than ``slice_bytes`` gets a slice of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64, count=column.offset + n + 1)[column.offset :]
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(bounds, bounds[start] + slice_bytes, side="right")) - 1
        stop = min(n, start + slice_rows, max(stop, start + 1))
        low, high = bounds[start], bounds[stop]
        yield TextSlice(start, everything[low:high], bounds[start : stop + 1] - low)
        start = stop


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose output bits all depend on all input bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(MIX[0])
    x ^= x >> np.uint64(33)
    x *= np.uint64(MIX[1])
    x ^= x >> np.uint64(33)
    return x


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least ``n`` of them; kept for the next slice unless a very long text needed them."""
    known = _powers.get(base)
    if known is not None and len(known) >= n:
        return known
    size = max(n, SLICE_BYTES + 1)
    table = np.full(size, base & ((1 << 64) - 1), dtype=np.uint64)
    table[0] = 1
    np.multiply.accumulate(table, out=table)
    if size <= 4 * SLICE_BYTES:
        _powers[base] = table
    return table


def word_spans(texts: TextSlice, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each text the index of its first word (one more entry at the end).

    ``word_byte`` says for each of the 256 byte values whether it belongs to a word.
    """
    inside = np.zeros(len(texts.data) + 1, dtype=bool)
    np.take(word_byte, texts.data, out=inside[:-1])
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    closes = inside[:-1] & ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(texts.data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, texts.bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.multiply(data.astype(np.uint64) + np.uint64(1), _powers_of(BASE, len(data))[: len(data)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix((sums[ends] - sums[starts]) * _powers_of(BASE_INVERSE, len(data) + 1)[starts])
