"""Numpy helpers for whole texts: slices of a batch, words and rolling hashes.

All functions work on the UTF-8 bytes of many documents at once. A hash of any
short run of units (bytes or words) comes from two prefix sums, so its cost does
not depend on the length of the run. Single words can be of any length; they are
hashed with a factor of its own for each place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; bounds the memory of the arrays below.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 5
_MASK = (1 << 64) - 1

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans that is true outside the given byte ranges."""
    table = np.ones(256, bool)
    for low, high in ranges:
        table[low:high + 1] = False
    return table


# Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and return.
NOT_SPACE = byte_class((0x20, 0x20), (0x09, 0x0D))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _factors(place: np.ndarray) -> np.ndarray:
    return mix(place.astype(np.uint64) + np.uint64(1000)) | np.uint64(1)


# Factors of the places that most words have, and how many bytes are hashed at once.
_FACTORS, _BLOCK = _factors(np.arange(1 << 12)), 1 << 18


def _grow(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        n = max(n, 2 * len(_powers), SLICE_BYTES + 1)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base & _MASK, np.uint64)
            steps[0] = 1
            globals()[name] = np.multiply.accumulate(steps)


def unit_hashes(data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Hash of each unit ``data[start:stop]``; units have bytes and may be of any length.

    Every byte's value is multiplied by a factor that is mixed from its place, so
    no pattern of swapped parts gives equal sums. Bytes are read in blocks.
    """
    size = stop - start
    ends = np.cumsum(size)
    begins, sums = ends - size, np.zeros(len(size), np.uint64)
    for low in range(0, int(ends[-1]) if len(ends) else 0, _BLOCK):
        high = min(low + _BLOCK, int(ends[-1]))
        part = slice(np.searchsorted(ends, low, "right"), np.searchsorted(ends, high, "left") + 1)
        first = np.maximum(begins[part], low)
        count = np.minimum(ends[part], high) - first
        place = np.arange(low, high) - np.repeat(begins[part], count)
        values = BYTE_VALUES[data[place + np.repeat(start[part], count)]]
        values *= _FACTORS[place] if place.max() < len(_FACTORS) else _factors(place)
        sums[part] += np.add.reduceat(values, first - low)
    return mix(sums + size.astype(np.uint64))


class Rolling:
    """Hashes of runs of units, from prefix sums of a polynomial modulo 2**64.

    For runs of less than 1,000 units: longer ones have pairs whose sums are always equal.
    """

    def __init__(self, values: np.ndarray):
        _grow(len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers[:len(values)], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self.sums[stop] - self.sums[start]) * _inverses[start])

    def every(self, length: int) -> np.ndarray:
        """Hash of the run of ``length`` units at every position that has one."""
        n = len(self.sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * _inverses[:n])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset of each row; nulls are empty."""
    column = column.cast(pa.large_binary()) if not pa.types.is_large_binary(column.type) else column
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split a batch so that each part holds about ``limit`` bytes of text, or one row."""
    if not batch.num_rows:
        return
    _, offsets = text_buffers(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


class Words:
    """Words of many documents: one hash each, and where each document's words begin."""

    def __init__(self, column: pa.Array, is_word: np.ndarray = NOT_SPACE, lower: bool = False):
        data, offsets = text_buffers(column)
        # One separator after each document keeps words from running into the next.
        data = np.insert(data, offsets[1:], 0x20) if len(data) else np.full(len(column), 0x20, np.uint8)
        offsets = offsets + np.arange(len(offsets))
        if lower:
            data = np.where((data >= 0x41) & (data <= 0x5A), data + np.uint8(32), data)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[1:] = is_word[data]
        edge = np.diff(inside)
        self.start, self.stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        self.hash = unit_hashes(data, self.start, self.stop)
        self.offsets = np.searchsorted(self.start, offsets)


def runs(*columns: np.ndarray) -> np.ndarray:
    """True where a row differs from the row before it in any column."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = False
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
    return new
