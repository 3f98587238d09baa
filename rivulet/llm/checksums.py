"""CRC-32C of many byte strings at once, and the masked form that record files store.

A CRC is linear, so every string is cut into equal lanes (zeros in front change nothing), all lanes advance
together four bytes a step, and each string's lanes are then folded into one value.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_POLYNOMIAL = 0x82F63B78
_LANE = 512
_LOW = np.uint32(0xFFFF)
_HALF = np.uint32(16)


def _after_zeros(state: int, count: int) -> int:
    for _ in range(8 * count):
        state = (state >> 1) ^ (_POLYNOMIAL if state & 1 else 0)
    return state


@lru_cache(maxsize=None)
def _advance_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """What ``count`` zero bytes make of a state's lower and upper half."""
    halves = []
    for first in (0, 16):
        table = np.zeros(1, np.uint32)
        for bit in range(first, first + 16):
            table = np.concatenate([table, table ^ np.uint32(_after_zeros(1 << bit, count))])
        halves.append(table)
    return halves[0], halves[1]


def _advance(state: np.ndarray, count: int) -> np.ndarray:
    low, high = _advance_tables(count)
    return low[state & _LOW] ^ high[state >> _HALF]


def crc32c(strings: list[bytes]) -> np.ndarray:
    """CRC-32C of each byte string."""
    sizes = np.array([len(s) for s in strings], np.int64)
    widest = int(sizes.max(initial=0))
    lane = min(_LANE, max(4, -(-widest // 4) * 4))
    lanes = np.maximum(1, -(-sizes // lane))
    first = np.concatenate([[0], np.cumsum(lanes)])
    padded = np.zeros(first[-1] * lane, np.uint8)
    for end, s in zip((first[1:] * lane).tolist(), strings):
        padded[end - len(s) : end] = np.frombuffer(s, np.uint8)
    long_enough = sizes >= 4
    heads = (first[1:] * lane - sizes)[long_enough]
    for k in range(4):
        padded[heads + k] ^= 0xFF
    columns = np.ascontiguousarray(padded.view("<u4").reshape(-1, lane // 4).T)
    state = np.zeros(columns.shape[1], np.uint32)
    for column in columns:
        state = _advance(state ^ column, 4)
    total = np.zeros(len(strings), np.uint32)
    going = np.arange(len(strings))
    for k in range(int(lanes.max(initial=0))):
        going = going[lanes[going] > k]
        total[going] = _advance(total[going], lane) ^ state[first[going] + k]
    for i in np.flatnonzero(~long_enough):
        value = 0xFFFFFFFF
        for byte in strings[i]:
            value = _after_zeros(value ^ byte, 1)
        total[i] = value
    return ~total


def masked_crc32c(strings: list[bytes]) -> np.ndarray:
    """The checksum rotated and offset, so that data holding its own checksum stays checkable."""
    value = crc32c(strings)
    return ((value >> np.uint32(15)) | (value << np.uint32(17))) + np.uint32(0xA282EAD8)
