"""Elias-Fano encoding of non-decreasing integers, with vectorized lookups.

Each value is split in two. The low bits are bit-packed, and the high bits are unary-coded: value
`i` sets bit `high + i` of a bit vector. This takes about 2 + log2(range / count) bits per value
and supports random access and successor queries without decoding (Vigna, 2013).
"""

from __future__ import annotations

import numpy as np

# Positions of the set bits in each byte value, least significant first.
_SELECT_IN_BYTE_TABLE = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    axis=1,
    kind="stable",
).astype(np.uint8)

_HEADER_BYTES = 16


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of integers from 0 to 2**56."""
    values = values.astype(np.uint64)
    max_value = int(values[-1]) if len(values) else 0
    width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
    indices = np.arange(len(values), dtype=np.uint64)

    lows = np.zeros(_count_low_words(len(values), width), "<u8")
    low_bits = values & np.uint64((1 << width) - 1)
    word_idx = (indices * width >> 6).astype(np.intp)
    shift = indices * width & 63
    np.add.at(lows, word_idx, low_bits << shift)
    np.add.at(lows, word_idx + 1, low_bits >> 1 >> 63 - shift)

    highs = np.zeros((max_value >> width) + len(values) + 2, bool)
    highs[((values >> width) + indices).astype(np.intp)] = True
    header = np.array([len(values), width], "<i8")
    return b"".join(map(bytes, (header, lows, np.packbits(highs, bitorder="little"))))


class EliasFano:
    """A view over the output of `encode`, indexed only by cumulative per-byte popcounts."""

    def __init__(self, data: bytes | memoryview) -> None:
        self._length, self._width = np.frombuffer(data, "<i8", 2).tolist()
        n_low_bytes = 8 * _count_low_words(self._length, self._width)
        self._lows = np.ndarray(
            n_low_bytes - 7, "<i8", data, _HEADER_BYTES, strides=(1,)
        )
        highs = np.frombuffer(data, np.uint8, offset=_HEADER_BYTES + n_low_bytes)
        self._ones = _SelectIndex(highs)
        self._zeros = _SelectIndex(~highs)

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.select(indices) - indices) << self._width | self._low(
            indices
        )

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        # Values with high part h lie between the zero bits of rank h - 1 and rank h.
        high = np.minimum(targets >> self._width, self._zeros.count - 1)
        start = np.where(
            high > 0, self._zeros.select(np.maximum(high - 1, 0)) - high + 1, 0
        )
        end = self._zeros.select(high) - high
        target_lows = targets & (1 << self._width) - 1

        active = np.flatnonzero(start < end)
        left = start[active]
        right = end[active]
        active_lows = target_lows[active]
        while len(active):
            mid = left + right >> 1
            too_low = self._low(mid) < active_lows
            left = np.where(too_low, mid + 1, left)
            right = np.where(too_low, right, mid)
            start[active] = left
            remaining = np.flatnonzero(left < right)
            active = active[remaining]
            left = left[remaining]
            right = right[remaining]
            active_lows = active_lows[remaining]
        return start, (start < end) & (self._low(start) == target_lows)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            self._lows[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << self._width) - 1
        )


class _SelectIndex:
    """Bit vector index for select queries, which find the position of a set bit by its rank."""

    def __init__(self, data: np.ndarray) -> None:
        self._data = data
        self._before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(data), dtype=np.int64)]
        )
        self.count = int(self._before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self._before, ranks, side="right") - 1
        return (
            8 * byte
            + _SELECT_IN_BYTE_TABLE[self._data[byte], ranks - self._before[byte]]
        )


def _count_low_words(length: int, width: int) -> int:
    """Return the number of 64-bit words needed to store the low bits.

    Includes padding so an 8-byte read is safe at any index, including one past the end.
    """
    return length * width // 64 + 2
