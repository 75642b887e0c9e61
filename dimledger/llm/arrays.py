"""Ragged arrays: variable-length lists stored as a flat NumPy array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.ListArray | pa.ChunkedArray) -> RaggedArray:
        """Convert an Arrow list array, treating null lists as empty."""
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().fill_null(0)),
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return parent_indices(self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the lists at ``indices``, in that order."""
        lengths = self.lengths[indices]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def heads(self, lengths: np.ndarray) -> RaggedArray:
        """Return the first ``lengths[i]`` values of each list ``i``."""
        return RaggedArray(
            self.values[concat_ranges(self.offsets[:-1], lengths)],
            lengths_to_offsets(lengths),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each list. Values must be integers or booleans."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def sorted(self) -> RaggedArray:
        """Return a copy with each list sorted in ascending order."""
        result = RaggedArray(self.values.copy(), self.offsets)
        for values in result:
            values.sort()
        return result

    def distinct(self) -> RaggedArray:
        """Return a copy with each list deduplicated and sorted in ascending order."""
        values = self.sorted().values
        is_boundary = np.ones(len(values) + 1, bool)
        is_boundary[1:-1] = values[1:] != values[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return RaggedArray(
            values[boundaries[:-1]], np.searchsorted(boundaries, self.offsets)
        )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths), dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Repeat each index ``i`` a total of ``lengths[i]`` times."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(starts, append=total)


class HashIndex:
    """Binary search index over sorted 64-bit hashes. A small bitmap filters out most misses."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self._mask = (1 << max(16, (8 * len(hashes)).bit_length())) - 1
        self._taken = np.zeros(self._mask + 1, bool)
        self._taken[hashes & self._mask] = True

    def find(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching ``probes`` and each one's first position in ``hashes``."""
        candidates = np.flatnonzero(self._taken[probes & self._mask])
        positions = np.minimum(
            np.searchsorted(self.hashes, probes[candidates]), len(self.hashes) - 1
        )
        is_match = self.hashes[positions] == probes[candidates]
        return candidates[is_match], positions[is_match]
