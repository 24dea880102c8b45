"""Vectorised hashing of byte strings and word windows held in Arrow buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SLICE_BYTES = 1 << 20

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        steps = np.full(size, _BASE, dtype=np.uint64)
        back = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
        steps[0] = back[0] = 1
        _powers, _inverses = np.multiply.accumulate(steps), np.multiply.accumulate(back)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of ``values[start:end]`` for every pair, by prefix sums mod 2**64."""
    powers, inverses = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    return (sums[ends] - sums[starts]) * inverses[starts]


def rolling_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The same hash of every run of ``width`` values, without looking up starts and ends."""
    powers, inverses = _tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers[: len(values)], out=sums[1:])
    found = sums[width:] - sums[:-width]
    found *= inverses[: len(found)]
    return found


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def buffers(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null rows are empty."""
    chunks = [c.cast(pa.large_string()) for c in column.chunks]
    array = pa.concat_arrays(chunks) if chunks else pa.array([], pa.large_string())
    if array.null_count:
        array = array.fill_null("")
    _, offsets, data = array.buffers()
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = _SLICE_BYTES) -> list[tuple[int, int]]:
    """Cut rows into runs of about ``size`` bytes, so that working arrays stay small."""
    cuts, row = [], 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        cuts.append((row, stop))
        row = stop
    return cuts


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each row's first word.

    ``letters`` tells for every byte value whether it belongs to words.
    """
    inside = letters[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the index of each row's first word."""
    found, bounds, total = [], [0], 0
    for a, b in slices(offsets):
        part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        starts, ends, first = words(part, own, letters)
        found.append(mix(rolling(byte_values(part), starts, ends)))
        bounds.extend((first[1:] + total).tolist())
        total += len(starts)
    return np.concatenate(found or [np.zeros(0, np.uint64)]), np.array(bounds)
