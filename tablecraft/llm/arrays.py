"""Ragged arrays backed by flat NumPy arrays, for vectorized batch processing within a task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        """Split values into consecutive rows of the given sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def stacked(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate the rows of one or more ragged arrays."""
        values = np.concatenate([array.values for array in arrays])
        return cls.of_sizes(values, np.concatenate([array.sizes() for array in arrays]))

    def sizes(self) -> np.ndarray:
        """Return the length of each row."""
        return self.bounds[1:] - self.bounds[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def row(self, index: int) -> np.ndarray:
        """Return the row at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at the given indices."""
        sizes = self.sizes()[indices]
        return self.of_sizes(self.values[ranges(self.bounds[indices], sizes)], sizes)

    def heads(self, lengths: np.ndarray) -> RaggedArray:
        """Truncate each row to the corresponding maximum length in ``lengths``."""
        lengths = np.minimum(lengths, self.sizes())
        return self.of_sizes(self.values[ranges(self.bounds[:-1], lengths)], lengths)

    def sums(self) -> np.ndarray:
        """Sum each row of unsigned integers, modulo 2**64."""
        cumsum = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.values, dtype=np.uint64)]
        )
        return cumsum[self.bounds[1:]] - cumsum[self.bounds[:-1]]

    def sorted(self) -> RaggedArray:
        """Sort each row."""
        values = self.values.copy()
        for start, end in pairwise(self.bounds.tolist()):
            values[start:end].sort()
        return self._replace(values=values)

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values in each row."""
        values = self.sorted().values
        is_duplicate = np.zeros(len(values) + 1, bool)
        is_duplicate[1:-1] = values[1:] == values[:-1]
        is_duplicate[self.bounds] = False
        duplicates_before = np.searchsorted(np.flatnonzero(is_duplicate), self.bounds)
        return RaggedArray(values[~is_duplicate[:-1]], self.bounds - duplicates_before)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def find(keys: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted, non-empty keys. Return in-bounds positions and a match mask."""
    positions = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return positions, keys[positions] == targets


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
