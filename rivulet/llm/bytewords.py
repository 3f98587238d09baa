"""Words and shingles of many texts at once, hashed with numpy straight from Arrow's UTF-8 buffer.

A word's hash is a polynomial over per-byte random values, read off one running sum for the whole buffer, so
no Python string is made for any word. The values are fixed by a seed: every task gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_MODULUS = 1 << 64
SPACES = b" \t\n\v\f\r"
#: Bytes to hash at once. Each takes some 80 bytes of memory, a part of which the worker keeps for the next run.
HASHED_RUN = 1 << 19


def text_slices(column: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, offsets)`` for runs of rows holding up to ``max_bytes`` together.

    Null texts are empty. A single longer text forms a run of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@lru_cache(maxsize=4)
def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


@lru_cache(maxsize=4)
def byte_values(fold_case: bool) -> np.ndarray:
    """A fixed random 64-bit value for each byte; with ``fold_case``, A-Z have the values of a-z."""
    values = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word, split at ASCII white space; returns the hashes and each text's first word's index."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    is_space = np.zeros(256, bool)
    is_space[np.frombuffer(SPACES, np.uint8)] = True
    solid = ~is_space[data]
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | border[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | border[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    room = 1 << int(len(data)).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(byte_values(fold_case)[data] * _powers(_BASE, room)[: len(data)], out=sums[1:])
    inverse = _powers(pow(_BASE, -1, _MODULUS), room)
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles of ``size`` words.

    A text with fewer words has its whole word sequence as one shingle; a text without words has none.
    """
    words, first = word_hashes(data, offsets)
    count = max(0, len(words) - size + 1)
    rolled = np.zeros(count, np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(0xD6E8FEB86659FD93) + words[k : k + count]
    rolled = mixed(rolled)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        if end - begin >= size:
            yield np.unique(rolled[begin : end - size + 1])
        elif end > begin:
            whole = np.uint64(end - begin)
            for word in words[begin:end]:
                whole = mixed(np.array([whole], np.uint64) * np.uint64(0xD6E8FEB86659FD93) + word)[0]
            yield np.array([whole], np.uint64)
        else:
            yield np.zeros(0, np.uint64)
