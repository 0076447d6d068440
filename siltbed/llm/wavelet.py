"""Wavelet matrix: an integer sequence stored as bit planes that support rank and select queries.

Plane 0 holds each value's most significant bit. Each later plane holds the next bit, after a stable
partition by the previous bit, zeros first. See Claude, Navarro and Ordóñez, "The wavelet
matrix" (2015). All queries are vectorized.
"""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

import numpy as np

from siltbed.llm.arrays import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BITS = np.array([(1 << n) - 1 for n in range(65)], np.uint64)


class BitPlane:
    """A bit vector stored in 512-bit blocks, with the cumulative popcount before each block."""

    def __init__(self, content: bytes, n_bits: int) -> None:
        self.content, self._n_bits = content, n_bits
        self._blocks = np.frombuffer(content, "<u8").reshape(-1, _BLOCK_WORDS)

    @classmethod
    def of(cls, bits: np.ndarray) -> Self:
        n_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(n_bytes, b"\0"),
            len(bits),
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        return lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        )

    @property
    def n_zeros(self) -> int:
        return self._n_bits - int(self._ones_before[-1])

    def unpacked(self) -> np.ndarray:
        packed = np.frombuffer(self.content, np.uint8)
        return np.unpackbits(packed, count=self._n_bits, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.content, np.uint8)[positions >> 3] >> (positions & 7) & 1
            == 1
        )

    def rank(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each bit before its corresponding position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BITS[
            np.clip(bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        ones = np.bitwise_count(self._blocks[block] & masks).sum(axis=1, dtype=np.int64)
        ones += self._ones_before[block]
        return np.where(bits, ones, positions - ones)

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * _BLOCK_BITS - block_ranks
        block = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._blocks[block] if bit else ~self._blocks[block]
        counts = np.bitwise_count(words).astype(np.int64)
        skipped = counts.cumsum(axis=1) <= (ranks - block_ranks[block])[:, None]
        word = skipped.sum(axis=1)
        remaining = ranks - block_ranks[block] - (counts * skipped).sum(axis=1)
        words = words[np.arange(len(ranks)), word]
        bit_offset = np.zeros_like(ranks)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offset += step * (
                np.bitwise_count(words & _LOW_BITS[bit_offset + step]) <= remaining
            )
        return block * _BLOCK_BITS + word * 64 + bit_offset

    def descend(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` with the given ``bits`` to their positions in the next plane."""
        return self.rank(bits, positions) + bits * self.n_zeros


class WaveletMatrix:
    def __init__(self, planes: Sequence[BitPlane], length: int) -> None:
        self.planes, self.length = planes, length

    @classmethod
    def of(cls, values: np.ndarray) -> Self:
        """Build a matrix from unsigned ``values``, with one plane per bit of the maximum value."""
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for shift in reversed(range(max_value.bit_length())):
            bits = values & 1 << shift != 0
            planes.append(BitPlane.of(bits))
            if shift:
                values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(planes, len(values))

    def to_array(self) -> np.ndarray:
        """Decode all values by inverting the stable partitions, starting from the last plane."""
        values = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            bits, partitioned = plane.unpacked(), values
            zero_indices = np.flatnonzero(~bits)
            values = np.empty_like(partitioned)
            values[zero_indices] = partitioned[: len(zero_indices)]
            values[np.flatnonzero(bits)] = partitioned[len(zero_indices) :] | 1 << shift
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = 2 * values + bits
            positions = plane.descend(bits, positions)
        return values

    def rank(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each value before its corresponding position."""
        counts = self._bottom(values, positions) - self._bottom(
            values, np.zeros_like(positions)
        )
        return np.where(values >> len(self.planes) == 0, counts, 0)

    def count(self, values: np.ndarray) -> np.ndarray:
        return self.rank(values, np.full(len(values), self.length))

    def select(self, value: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``value`` for each zero-based k in ``ranks``."""
        positions = self._bottom(np.array([value]), np.array([0])) + ranks
        for shift, plane in enumerate(reversed(self.planes)):
            bit = bool(value >> shift & 1)
            positions = plane.select(bit, positions - bit * plane.n_zeros)
        return positions

    def _bottom(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            positions = plane.descend(values >> shift & 1 == 1, positions)
        return positions
