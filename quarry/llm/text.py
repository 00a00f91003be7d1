"""Hashing the words of Arrow text columns with numpy, a block at a time.

A word is a run of bytes other than the ASCII white space (space and 0x09 to
0x0D).  A-Z count as a-z.  Hashes are 64-bit and depend only on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document makes a block of its own.
BLOCK_BYTES = 1 << 21
#: Bytes hashed at once, so that the working arrays stay in the CPU's cache.
HASH_BYTES = 1 << 16

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed)) | np.uint64(1)


_LETTERS = np.arange(256)
_LETTERS[65:91] += 32
_BYTE_VALUES = multipliers(256, 7)[_LETTERS]


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base modulo 2**64, and their inverses."""
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and its n + 1 offsets; null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span ``data[start:end]``; spans are in order and disjoint."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + HASH_BYTES, "right")))
        size = int(ends[last - 1] - low)
        up, down = powers(HASH_BYTES if size <= HASH_BYTES else 1 << size.bit_length())
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[low : low + size]] * up[:size], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mix((sums[b] - sums[a]) * down[a])
        first = last
    return out


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (n + 1)."""
    low, high = int(offsets[0]), int(offsets[-1])
    letter = ~_SPACE[data[low:high]]
    edge = np.zeros(high - low + 1, bool)
    edge[offsets - low] = True
    if high == low:
        starts = ends = np.zeros(0, np.int64)
    else:
        before = np.concatenate(([False], letter[:-1]))
        after = np.concatenate((letter[1:], [False]))
        starts = np.flatnonzero(letter & (~before | edge[:-1])) + low
        ends = np.flatnonzero(letter & (~after | edge[1:])) + low + 1
    return starts, ends, np.searchsorted(starts, offsets)


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts take at most ``limit`` bytes, or one row."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield low, min(high, n)
        low = high


def word_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block of rows: its range, the hashes of its words, and each
    row's first word (one more than there are rows)."""
    data, offsets = utf8(column)
    for low, high in blocks(offsets):
        starts, ends, first = word_spans(data, offsets[low : high + 1])
        yield low, high, hash_spans(data, starts, ends), first


def shingles(words: np.ndarray, first: np.ndarray, width: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within each text, in order, and
    each text's first one.  A text of fewer words gives one hash of all its
    words if ``short`` is set, else none; a text without words gives none."""
    counts = np.diff(first)
    kept = np.where(counts >= width, counts - width + 1, (counts > 0) & short)
    factors = multipliers(width, width)
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    sums = np.zeros(len(words), np.uint64)
    for j in range(width):
        sums += padded[j : j + len(words)] * factors[j]
    few = np.flatnonzero((counts > 0) & (counts < width))
    if len(few) and short:
        sums[first[few]] = sum(
            np.where(j < counts[few], padded[first[few] + j] * factors[j], np.uint64(0)) for j in range(width)
        )
    inside = np.arange(len(words)) < np.repeat(first[:-1] + kept, counts)
    return mix(sums[inside]), np.concatenate(([0], np.cumsum(kept)))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def int64_lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A list column from its flat 64-bit values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.ascontiguousarray(values).view(np.int64)))
