"""Whole texts as NumPy arrays: bytes, words and their 64-bit hashes.

Texts arrive in Arrow batches. The functions here look at the UTF-8 bytes of many
texts at once, in slices of bounded size, so the cost of a text is a few vector
operations and no Python object is made for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

#: Space, tab, line feed, vertical tab, form feed and carriage return end a word.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_STEP = 0x9E3779B97F4A7C15 | 1  # odd, so it has an inverse modulo 2**64
_BACK = pow(_STEP, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each text starts (one more entry ends the last). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def slices(starts: np.ndarray, size: int = SLICE_BYTES, most: int = 1 << 16) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``most`` texts with at most ``size`` bytes together, or one longer text alone."""
    first, n = 0, len(starts) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + size, "right")) - 1)
        last = min(last, first + most)
        yield first, last
        first = last


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any stretch of bytes follows (see ``stretch_hash``)."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_STEP, len(data)), out=sums[1:])
    return sums


def stretch_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes ``start .. end - 1``, equal for equal bytes wherever they stand."""
    return mix((sums[end] - sums[start]) * _power(_BACK, len(sums))[start])


def words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and text number of every word, in order."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    ink = ~WHITE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[starts] = True
    begins = ink & cut[:-1]
    begins[1:] |= ink[1:] & ~ink[:-1]
    ends = ink & cut[1:]
    ends[:-1] |= ink[:-1] & ~ink[1:]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(starts, first, "right") - 1


def word_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    return stretch_hash(byte_sums(data), first, end)


def window_hashes(hashes: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` words, and whether the run lies in one text."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total *= np.uint64(_STEP)
        total += hashes[k : k + n]
    return mix(total), owner[:n] == owner[length - 1 :]


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in each run of ``width`` values (the leftmost of equals).

    Minima are taken from both ends of blocks of ``width`` values, so the cost does not
    depend on the width.
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    # the position goes into the low bits: it breaks ties and comes back with the minimum
    bits = np.uint64(max(1, int(len(values)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    keyed = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max)
    padded[: len(values)] = keyed
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).reshape(-1)
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & low).astype(np.int64)
