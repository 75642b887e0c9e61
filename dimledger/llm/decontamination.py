"""Find benchmark items inside documents by size-partitioned MinHash containment search.

Containment is the fraction of an item's shingles that appear in a document. Unlike Jaccard
similarity, it does not decrease as the document grows, so a twenty-word test question can be
detected in a book.

1. Items are partitioned by the size of their shingle sets, in powers of two.
2. Each partition indexes a bottom-k MinHash sketch of each item, where k is the number of misses
   allowed for the partition's largest item plus a few required hits.
3. A document probes every partition with its shingle hashes. The fraction of a sketch that it hits
   estimates the containment, and an item is a candidate unless more hashes are missed than the
   threshold allows. This choice of k guarantees no false negatives.
4. Candidates are verified against the item's full shingle set.

The search never shuffles the documents. The benchmark is broadcast in blocks sized by shingle
count, with one pass over the documents per block.

Rows are deduplicated by ``doc_id``, and rows with a null id are dropped (see
``deduplicate_by_id``). Texts are not truncated, extra columns never cause name collisions, and an
empty input produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size, xxhash64

from dimledger.llm.arrays import HashIndex, RaggedArray, run_starts
from dimledger.llm.corpus import (
    drop_documents,
    text_or_empty,
    select_texts,
    deduplicate_by_id,
)
from dimledger.llm.tasks import Columns, filter_texts, map_texts
from dimledger.llm.words import Words
from dimledger.session import materialize, materialize_and_measure

# Sketch hits expected from even the weakest true match. Coincidental overlaps rarely reach this.
_MIN_EXPECTED_HITS = 3

_BLOCK_SHINGLES = 2_000_000

_MATCH_SCHEMA = (
    "doc_id bigint, item_id bigint, item_shingles bigint, shared_shingles bigint"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Return all (document, benchmark item) pairs with containment of at least ``threshold``.

    Texts are split on whitespace, with ASCII letters lowercased. Shingles are ``width`` consecutive
    words and are compared by 64-bit hash. A text with fewer words is a single shingle, so such an
    item only matches a document with exactly those words. Null or blank texts match nothing. Like
    documents, items are deduplicated by id and dropped if the id is null.

    Args:
        benchmark: Benchmark items, with columns ``item_id`` and ``text``.
        block_shingles: Approximate number of benchmark shingles per broadcast block.

    Returns:
        A DataFrame with columns ``doc_id``, ``item_id``, ``item_shingles``, ``shared_shingles``
        and ``containment``.
    """
    texts = select_texts(docs)
    indexes = _broadcast_indexes(benchmark, threshold, width, block_shingles)
    matches = reduce(DataFrame.union, [_search(texts, index) for index in indexes])
    return matches.withColumn(
        "containment", col("shared_shingles") / col("item_shingles")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    block_shingles: int = _BLOCK_SHINGLES,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, preserving all columns.

    The first benchmark block, usually the only one, is applied as a map-side filter. Only matches
    from the remaining blocks have to be joined to the corpus.
    """
    first_index, *other_indexes = _broadcast_indexes(
        benchmark, threshold, width, block_shingles
    )
    if other_indexes:
        texts = select_texts(docs)
        matches = reduce(
            DataFrame.union, [_search(texts, index) for index in other_indexes]
        )
        docs = drop_documents(docs, matches.select("doc_id").distinct())
    else:
        docs = deduplicate_by_id(docs)
    return filter_texts(
        docs, text_or_empty(), lambda batch: first_index.value.is_clean(batch)
    )


class _BenchmarkIndex:
    """A search index over one block of benchmark items, partitioned by shingle set size."""

    def __init__(self, items: pa.Table, threshold: Fraction, width: int) -> None:
        item_ids = items["item_id"].to_numpy()
        sets = RaggedArray.from_arrow(items["shingles"])
        size_class = np.log2(sets.lengths).astype(int)
        members = [
            np.flatnonzero(size_class == power) for power in np.unique(size_class)
        ]
        self.partitions = [
            _SizePartition(item_ids[rows], sets.take(rows), threshold)
            for rows in members
        ]
        self.width = width

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return verified matches as four arrays: text index, item id, item size and overlap."""
        doc_shingles = Words.split(texts, lower=True).shingle_sets(self.width)
        matches = [
            match
            for partition in self.partitions
            for match in partition.search(doc_shingles)
        ]
        return np.array(matches, np.int64).reshape(-1, 4).T

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        return np.bincount(self.search(texts)[0], minlength=len(texts)) == 0


class _SizePartition:
    """An inverted index of MinHash sketches for items whose sizes are within a factor of two."""

    def __init__(
        self, item_ids: np.ndarray, sets: RaggedArray, threshold: Fraction
    ) -> None:
        self.item_ids = item_ids
        self.sets = sets
        self.sizes = sets.lengths
        self.may_lack = (
            self.sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        sketches = sets.heads(
            np.minimum(self.sizes, self.may_lack.max() + _MIN_EXPECTED_HITS)
        )
        self.hits_needed = sketches.lengths - self.may_lack
        order = np.argsort(sketches.values)
        starts = run_starts(sketches.values[order])
        self.index = HashIndex(sketches.values[order][starts])
        self.items_by_hash = RaggedArray(
            sketches.owners()[order], np.append(starts, len(order))
        )

    def search(self, doc_shingles: RaggedArray) -> Iterator[tuple[int, int, int, int]]:
        """Yield (document index, item id, item size, overlap) for each verified match."""
        probe_indices, hash_indices = self.index.find(doc_shingles.values)
        doc_indices = np.searchsorted(doc_shingles.offsets, probe_indices, "right") - 1
        min_hits = self.hits_needed.min()
        for start, end in pairwise(
            [*run_starts(doc_indices).tolist(), len(doc_indices)]
        ):
            if end - start < min_hits:
                continue
            hit_items = self.items_by_hash.take(hash_indices[start:end]).values
            items, hits = np.unique(hit_items, return_counts=True)
            items = items[hits >= self.hits_needed[items]]
            for item, overlap in zip(
                items, self._overlaps(items, doc_shingles[doc_indices[start]])
            ):
                if self.sizes[item] - overlap <= self.may_lack[item]:
                    yield doc_indices[start], self.item_ids[item], self.sizes[
                        item
                    ], overlap

    def _overlaps(self, items: np.ndarray, doc_hashes: np.ndarray) -> np.ndarray:
        sets = self.sets.take(items)
        nearest = doc_hashes.take(np.searchsorted(doc_hashes, sets.values), mode="clip")
        return RaggedArray(nearest == sets.values, sets.offsets).sums()


def _iter_benchmark_blocks(
    benchmark: DataFrame, width: int, block_shingles: int
) -> Iterator[pa.Table]:
    def compute_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = Words.split(batch["text"], lower=True).shingle_sets(width)
        return {"item_id": batch["doc_id"], "shingles": shingle_sets.to_arrow()}

    items = select_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))
    shingle_sets, metrics = materialize_and_measure(
        map_texts(items, compute_shingles, "item_id bigint, shingles array<bigint>"),
        keep=size("shingles") > 0,
        shingles=F.sum(size("shingles")),
    )
    num_blocks = max(1, math.ceil(metrics["shingles"] / block_shingles))
    for block in range(num_blocks):
        yield shingle_sets.where(
            pmod(xxhash64("item_id"), lit(num_blocks)) == block
        ).toArrow()


def _broadcast_indexes(
    benchmark: DataFrame, threshold: float, width: int, block_shingles: int
) -> list[Broadcast[_BenchmarkIndex]]:
    """Build and broadcast an index per block, one at a time. Spark may spill them to disk."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    blocks = _iter_benchmark_blocks(benchmark, width, block_shingles)
    return [
        benchmark.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(b, threshold_ratio, width)
        )
        for b in blocks
    ]


def _search(texts: DataFrame, index: Broadcast[_BenchmarkIndex]) -> DataFrame:
    def search_batch(batch: pa.RecordBatch) -> Columns:
        rows, item_ids, item_sizes, overlaps = index.value.search(batch["text"])
        return {
            "doc_id": batch["doc_id"].take(rows),
            "item_id": item_ids,
            "item_shingles": item_sizes,
            "shared_shingles": overlaps,
        }

    matches = materialize(map_texts(texts, search_batch, _MATCH_SCHEMA))
    index.unpersist()
    return matches
