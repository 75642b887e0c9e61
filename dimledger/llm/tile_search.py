"""Per-task logic for the Jaccard join: search each tile's tree and select candidate pairs."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from dimledger.llm.arrays import concat_ranges, run_lengths, run_starts
from dimledger.llm.count_tree import find_candidate_pairs
from dimledger.llm.tasks import Columns

MAX_CANDIDATES_PER_DOC = 4

PAIR_SCHEMA = "low bigint, high bigint, bound double, complete boolean"

# Takes the endpoint labels and similarity bounds of a tile's pairs. Returns two masks: whether each
# pair is selected, and whether all pairs in its group are selected too.
PairSelector = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def search_tiles(
    batch: pa.RecordBatch, threshold: Fraction, choice: PairSelector
) -> Columns:
    """Return the candidate pairs for a batch of tiles as ``PAIR_SCHEMA`` columns.

    A pair must have different labels, pass tree pruning and be selected by ``choice``.
    """
    tile, ids, labels, is_probe, is_indexed = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("tile", "doc_id", "label", "probes", "indexed")
    )
    vectors = batch["vector"].to_pylist()
    results = [(np.empty((2, 0), np.int64), np.empty(0), np.empty(0, bool))]
    for start, end in pairwise([*run_starts(tile).tolist(), len(tile)]):
        rows = slice(start, end)
        probe, point, bound = find_candidate_pairs(
            vectors[rows], is_probe[rows], is_indexed[rows], threshold
        )
        probe, point = start + probe, start + point
        # A pair is found in both directions when both documents are probes and indexed points.
        is_mirrored = is_indexed[probe] & (ids[probe] < ids[point])
        is_candidate = (labels[probe] != labels[point]) & ~is_mirrored
        if is_candidate.any():
            pairs = np.array([probe[is_candidate], point[is_candidate]])
            bound = bound[is_candidate]
            selected, complete = choice(labels[pairs], bound)
            results.append(
                (
                    np.sort(ids[pairs[:, selected]], axis=0),
                    bound[selected],
                    complete[selected],
                )
            )
    (low, high), bound, complete = (
        np.concatenate(parts, axis=-1) for parts in zip(*results)
    )
    return {"low": low, "high": high, "bound": bound, "complete": complete}


def every_pair(labels: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.ones(len(bound), bool), np.ones(len(bound), bool)


def best_partners(
    labels: np.ndarray, bound: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select each document's top-k candidates among lower IDs and its top-k among higher IDs."""
    if len(bound) <= MAX_CANDIDATES_PER_DOC:
        return every_pair(labels, bound)
    (rank, group_size), (reverse_rank, _) = _rank_within_group(
        bound, labels[0]
    ), _rank_within_group(bound, labels[1])
    return (rank < MAX_CANDIDATES_PER_DOC) | (
        reverse_rank < MAX_CANDIDATES_PER_DOC
    ), group_size <= MAX_CANDIDATES_PER_DOC


def best_bridges(
    labels: np.ndarray, bound: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Select the top ``count`` candidates by ``bound`` for each pair of labels."""
    rank, group_size = _rank_within_group(bound, *labels)
    return rank < count, group_size <= count


def _rank_within_group(bound: np.ndarray, *group_keys: np.ndarray) -> np.ndarray:
    """Return each pair's rank within its group by descending ``bound``, and the group size."""
    order = np.lexsort((-bound, *group_keys))
    sizes = run_lengths(
        run_starts(*(column[order] for column in group_keys)), len(order)
    )
    result = np.empty((2, len(order)), np.int64)
    result[:, order] = concat_ranges(0, sizes), np.repeat(sizes, sizes)
    return result
