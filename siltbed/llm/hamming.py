"""Learned binary hash codes and a multi-index over their substrings.

Rotations are learned with iterative quantization (Gong and Lazebnik, 2011). The index follows
Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from siltbed.llm import arrays

SUBSTRING_BITS = 12

_VALUES = np.arange(1 << SUBSTRING_BITS)
_FLIP_MASKS = [
    _VALUES[np.bitwise_count(_VALUES) == n] for n in range(SUBSTRING_BITS + 1)
]
_LEARNING_ROUNDS = 12


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes a vector as the signs of its rotated components, split into 12-bit substrings."""

    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_substrings: int, seed: int = 0) -> Self:
        """Fit a rotation to the normalized sample by alternating minimization of quantization error.

        Several rotations are concatenated if the code has more bits than the input has dimensions.
        """
        unit_vectors = sample / l2_norms(sample)[:, None]
        n_bits = n_substrings * SUBSTRING_BITS
        n_dims = sample.shape[1]
        rng, rotations = np.random.default_rng(seed), []
        for bit_offset in range(0, n_bits, n_dims):
            rotation = _orthonormalize(
                rng.normal(size=(n_dims, min(n_dims, n_bits - bit_offset)))
            )
            for _ in range(_LEARNING_ROUNDS):
                # Add the previous rotation to constrain directions a small sample leaves undetermined.
                rotation = _orthonormalize(
                    unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
                )
            rotations.append(rotation)
        return cls(np.hstack(rotations))

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of substrings per vector, each stored as a uint16."""
        signs = (vectors @ self.rotation > 0).reshape(len(vectors), -1, SUBSTRING_BITS)
        return np.packbits(signs, axis=2, bitorder="little").view("<u2")[:, :, 0]


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms of non-zero vectors, rescaling to avoid overflow and underflow."""
    scales = np.abs(vectors).max(axis=1)
    return scales * np.linalg.norm(vectors / scales[:, None], axis=1)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


class MultiIndex:
    """One hash table per substring position, mapping substring values to row indices.

    If two codes with ``m`` substrings differ in at most ``r = m * f + t`` bits, then one of their
    first ``t + 1`` substrings differs in at most ``f`` bits, or another differs in fewer. Increasing
    the radius by one therefore only requires probing the buckets at distance ``f`` in one more table.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self.n_rows, self.n_tables = codes.shape
        self.n_bits = self.n_tables * SUBSTRING_BITS
        self._words = np.ascontiguousarray(_pack_uint64(codes).T)
        self._tables = np.arange(self.n_tables) << SUBSTRING_BITS
        keys = (codes + self._tables).ravel()
        self._rows = np.argsort(keys, kind="stable") // self.n_tables
        self._sizes = np.bincount(keys, minlength=self.n_tables << SUBSTRING_BITS)
        self._starts = arrays.lengths_to_offsets(self._sizes)

    def probe(self, code: np.ndarray, n_flips: int, tables: slice) -> np.ndarray:
        """Return rows whose substring is exactly ``n_flips`` bits from the code's in any of ``tables``."""
        keys = ((code + self._tables)[tables, None] ^ _FLIP_MASKS[n_flips]).ravel()
        return self._rows[arrays.ranges(self._starts[keys], self._sizes[keys])]

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        diff_bits = self._words.take(rows, axis=1) ^ _pack_uint64(code[None]).T
        return np.bitwise_count(diff_bits).sum(axis=0, dtype=np.int32)


class HammingBall:
    """Incremental search for indexed codes within a growing Hamming radius of a query code."""

    def __init__(self, index: MultiIndex, code: np.ndarray) -> None:
        self.radius = -1
        self._index, self._code = index, code
        self._distances = np.full(index.n_rows, -1, np.int32)

    def grow(self, radius: int) -> np.ndarray:
        """Expand the search to ``radius`` and return only the newly included rows."""
        prev_radius = self.radius
        n_tables = self._index.n_tables
        is_candidate = np.zeros(self._index.n_rows, bool)
        for n_flips in range((prev_radius + 1) // n_tables, radius // n_tables + 1):
            base_radius = n_flips * n_tables
            tables = slice(
                max(prev_radius + 1 - base_radius, 0), radius + 1 - base_radius
            )
            is_candidate[self._index.probe(self._code, n_flips, tables)] = True
        new_rows = np.flatnonzero(is_candidate & (self._distances < 0))
        self._distances[new_rows] = self._index.distances(self._code, new_rows)
        self.radius = radius
        return np.flatnonzero(
            (self._distances > prev_radius) & (self._distances <= radius)
        )


def _pack_uint64(codes: np.ndarray) -> np.ndarray:
    padded = np.zeros((len(codes), -(-codes.shape[1] // 4) * 4), np.uint16)
    padded[:, : codes.shape[1]] = codes
    return padded.view(np.uint64)
