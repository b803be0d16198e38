"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each, with random access."""

from __future__ import annotations

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_HEADER_FORMAT = "<IIB"
_BLOCK_WORDS = 8
_ONE = np.uint64(1)


@dataclass(frozen=True)
class EliasFano:
    """A read-only sequence of non-decreasing unsigned 64-bit integers.

    The lowest `low_width` bits of each value are bit-packed in `low`. The upper bits of value i, plus i, give the
    position of the i-th set bit in `high`. `ones_before` is a rank index holding the 32-bit count of set bits before
    each 512-bit block, so a lookup only scans one block.
    """

    count: int
    low_width: int
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode `values`."""
        values = values.astype(np.uint64)
        if np.any(values[1:] < values[:-1]):
            raise ValueError("values must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_width = max((max_value // max(count, 1)).bit_length() - 1, 0)

        low_bits = np.zeros(_low_word_count(count, low_width) * 64, np.uint8)
        for bit in range(low_width):
            low_bits[bit : count * low_width : low_width] = (
                values >> np.uint64(bit)
            ) & _ONE
        n_blocks = ((max_value >> low_width) + count) // (64 * _BLOCK_WORDS) + 1
        high_bits = np.zeros(n_blocks * 64 * _BLOCK_WORDS, np.uint8)
        high_bits[
            (values >> np.uint64(low_width)) + np.arange(count, dtype=np.uint64)
        ] = 1
        popcounts = high_bits.reshape(n_blocks, -1).sum(axis=1)
        low, high = (
            np.packbits(bits, bitorder="little").view("<u8")
            for bits in (low_bits, high_bits)
        )
        return cls(
            count,
            low_width,
            low,
            high,
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> EliasFano:
        """Deserialize the output of `to_bytes` without decoding any values."""
        count, n_blocks, low_width = struct.unpack(
            _HEADER_FORMAT, stream.read(struct.calcsize(_HEADER_FORMAT))
        )

        def read_array(length: int, itemsize: int) -> np.ndarray:
            return np.frombuffer(
                stream.read(length * itemsize), f"<u{itemsize}", length
            )

        low = read_array(_low_word_count(count, low_width), 8)
        high = read_array(n_blocks * _BLOCK_WORDS, 8)
        return cls(count, low_width, low, high, read_array(n_blocks, 4))

    def to_bytes(self) -> bytes:
        """Serialize as a header (count, block count, low width) followed by the three arrays, all little-endian."""
        header = struct.pack(
            _HEADER_FORMAT, self.count, len(self.ones_before), self.low_width
        )
        return (
            header
            + self.low.tobytes()
            + self.high.tobytes()
            + self.ones_before.tobytes()
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(np.array([index]))[0])

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at `indices`."""
        if np.any((indices < 0) | (indices >= self.count)):
            raise IndexError("no such number in the sequence")
        upper = (self._positions_of_ones(indices) - indices).astype(np.uint64)
        word_index, shift = np.divmod(
            indices.astype(np.uint64) * np.uint64(self.low_width), np.uint64(64)
        )
        lower = (self.low[word_index] >> shift) | (
            self.low[word_index + _ONE] << _ONE << (np.uint64(63) - shift)
        )
        return upper << np.uint64(self.low_width) | lower & np.uint64(
            2**self.low_width - 1
        )

    def _positions_of_ones(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position in `high` of the set bit with each rank.

        Finds the block using the rank index, the word by popcount, and the bit by binary search.
        """
        block = (
            np.searchsorted(self.ones_before, ranks.astype(np.uint32), side="right") - 1
        )
        words = self.high.reshape(-1, _BLOCK_WORDS)[block]
        popcounts = np.bitwise_count(words).astype(np.int64)
        remaining_rank = ranks - self.ones_before[block]
        skip_word = np.cumsum(popcounts, axis=1) <= remaining_rank[:, None]
        remaining_rank -= (popcounts * skip_word).sum(axis=1)
        word_index = skip_word.sum(axis=1)
        word = words[np.arange(len(ranks)), word_index]
        bit = np.zeros(len(ranks), np.int64)
        for half_width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(
                (word >> bit.astype(np.uint64)) & np.uint64(2**half_width - 1)
            )
            in_upper_half = lower_popcount <= remaining_rank
            remaining_rank -= lower_popcount * in_upper_half
            bit += half_width * in_upper_half
        return (block * _BLOCK_WORDS + word_index) * 64 + bit


def _low_word_count(count: int, low_width: int) -> int:
    """Return the number of 64-bit words in `low`, padded so every value can be read from two adjacent words."""
    return count * low_width // 64 + 2
