"""An R-tree over the count vectors of sets, which finds the sets that may be similar to a probe.

A set's tokens are hashed into groups, and the numbers of tokens in the groups are the coordinates
of a point. Two sets share at most the smaller count in each group, so the sum of the coordinate
minima bounds their overlap. The upper corner of a node's bounding box gives the same bound for
every set below the node.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

# With one or two tokens per group, the bound tells a similarity of 0.7 from one of 0.8.
_FEWEST_GROUPS, _MOST_GROUPS = 64, 4096
_LEAF_POINTS, _FAN_OUT = 16, 4


def count_vector(hashes: np.ndarray) -> bytes:
    """The group counts of a set of hashes: the bytes per count, and then the counts."""
    groups = min(
        max(1 << (len(hashes) // 2).bit_length(), _FEWEST_GROUPS), _MOST_GROUPS
    )
    counts = np.bincount(hashes & (groups - 1), minlength=groups)
    counts = counts.astype(np.min_scalar_type(counts.max()))
    return bytes([counts.itemsize]) + counts.tobytes()


def find_candidate_pairs(
    vectors: Sequence[bytes],
    probes: np.ndarray,
    indexed: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, ...]:
    """``CountTree.search`` for the ``vectors`` that are marked as ``probes`` and as ``indexed``.

    Larger sets have finer vectors. There is a tree for each number of groups, which also takes in
    the slightly larger sets, folded to that number. No set is paired with itself.
    """
    counts = [np.frombuffer(vector, f"u{vector[0]}", offset=1) for vector in vectors]
    groups, sizes = np.array([(len(own), own.sum()) for own in counts], np.int64).T
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for coarsest in np.unique(groups):
        own = groups == coarsest
        fits = sizes * threshold.numerator <= sizes[own].max() * threshold.denominator
        near = np.flatnonzero((groups >= coarsest) & fits)
        if len(near) < 2 or not probes[near].any() or not indexed[near].any():
            continue
        points = np.array(
            [counts[n].reshape(-1, coarsest).sum(axis=0) for n in near], np.int32
        )
        tree = CountTree(points[indexed[near]])
        probe, point, bound = tree.search(points[probes[near]], threshold)
        probe = near[probes[near]][probe]
        point = near[indexed[near]][point]
        here = (own[probe] | own[point]) & (probe != point)
        found.append((probe[here], point[here], bound[here]))
    return tuple(map(np.concatenate, zip(*found)))


@dataclass(frozen=True)
class _Node:
    members: np.ndarray
    upper: np.ndarray
    least_size: int
    children: Sequence[_Node]


class CountTree:
    """An R-tree that is bulk-loaded from the top, each node cut along its widest coordinate."""

    def __init__(self, points: np.ndarray) -> None:
        self.points = points
        self.sizes = points.sum(axis=1)
        self._root = self._build(np.arange(len(points)))

    def search(self, probes: np.ndarray, threshold: Fraction) -> tuple[np.ndarray, ...]:
        """The probe, the point and the bound on their Jaccard similarity, where that suffices."""
        sizes = probes.sum(axis=1)
        found = self._visit(
            self._root, probes, sizes, np.arange(len(probes)), threshold
        )
        probe, point, overlap = np.concatenate(
            [np.empty((3, 0), np.int64), *found], axis=1
        )
        return probe, point, overlap / (sizes[probe] + self.sizes[point] - overlap)

    def _build(self, members: np.ndarray) -> _Node:
        points = self.points[members]
        upper, children = points.max(axis=0), []
        if len(members) > _LEAF_POINTS:
            order = np.argsort(
                points[:, np.argmax(upper - points.min(axis=0))], kind="stable"
            )
            children = [
                self._build(part) for part in np.array_split(members[order], _FAN_OUT)
            ]
        return _Node(members, upper, self.sizes[members].min(), children)

    def _visit(
        self,
        node: _Node,
        probes: np.ndarray,
        sizes: np.ndarray,
        live: np.ndarray,
        share: Fraction,
    ) -> Iterator[np.ndarray]:
        overlap = np.minimum(probes[live], node.upper).sum(axis=1)
        live = live[
            meets_jaccard_threshold(
                overlap, sizes[live] + np.maximum(overlap, node.least_size), share
            )
        ]
        if not len(live):
            return
        for child in node.children:
            yield from self._visit(child, probes, sizes, live, share)
        if not node.children:
            overlap = np.minimum(probes[live, None], self.points[node.members]).sum(
                axis=2
            )
            together = sizes[live, None] + self.sizes[node.members]
            probe, point = np.nonzero(meets_jaccard_threshold(overlap, together, share))
            yield np.array([live[probe], node.members[point], overlap[probe, point]])


def meets_jaccard_threshold(overlap, sum_of_sizes, threshold: Fraction):
    """Whether two sets with this overlap reach the Jaccard ``threshold``; for arrays or columns."""
    part, whole = threshold.as_integer_ratio()
    return overlap * (part + whole) >= sum_of_sizes * part
