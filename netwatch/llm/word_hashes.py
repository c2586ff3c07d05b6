"""64-bit hashes of the words of many texts at once.

A word is a maximal run of bytes other than ASCII white space.  All bytes of a
batch are hashed together with array operations, without an object per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

STEP = 1 << 17  # bytes hashed at a time, so that the working arrays stay in the processor cache

_RANDOM = np.random.default_rng(20_240_601)
BYTE_VALUES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a string column.

    Returns the hashes, where each text's words begin in them (one entry more than texts), each word's first byte and
    the byte after its last one, and the bytes of all texts. ``lower`` treats A-Z as a-z. Null texts have no words.
    """
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~IS_SPACE[data]
    border = np.zeros(len(data) + 1, dtype=bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | border))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | border))
    hashes = np.empty(len(starts), dtype=np.uint64)
    values, first = LOWER_VALUES if lower else BYTE_VALUES, 0
    up = down = np.empty(0, dtype=np.uint64)
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + STEP, side="right")))
        low, high = starts[first], ends[last - 1]
        if high - low > len(up):
            up, down = _powers(BASE, max(high - low, min(STEP, len(data)))), _powers(INVERSE, max(high - low, min(STEP, len(data))))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * up[:high - low], out=sums[1:])
        part = slice(first, last)
        hashes[part] = (sums[ends[part] - low] - sums[starts[part] - low]) * down[starts[part] - low]
        first = last
    return mix(hashes), np.searchsorted(starts, offsets), starts, ends, data


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by its first word."""
    count = max(0, len(words) - size + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        runs = runs * np.uint64(BASE) + words[k:k + count]
    return mix(runs)
