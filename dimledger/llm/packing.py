"""Bin-pack tokenised documents into fixed-capacity sequences, splitting only oversized documents.

A sequence fits at most two chunks longer than a third of its capacity, so those are paired first:
the largest remaining chunk is matched with the largest one that still fits. The smaller chunks are
then placed using best-fit decreasing.

Chunks of equal length are interchangeable, so the plan is computed from the length histogram, which
has at most ``capacity`` rows for any corpus, and handles equivalent sequences in batches. Spark
then numbers the chunks of each length and joins them to their placements. The result is as compact
as packing every chunk on a single machine, and does not depend on how the input is partitioned.

Rows are deduplicated by ``doc_id`` and null ids are dropped (see ``deduplicate_by_id``). Texts are
never truncated, extra columns cause no name collisions, and empty input yields an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from dimledger.functions.columns import struct_of, exclude_names
from dimledger.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from dimledger.llm.corpus import select_texts
from dimledger.llm.encoder import ID_BYTES, Encoder
from dimledger.llm.tasks import Columns, map_texts
from dimledger.llm.vocabulary import broadcast_tokenizer
from dimledger.llm.words import split_buffer
from dimledger.operators.keys import add_global_row_number
from dimledger.session import materialize


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Return packed training sequences: ``sequence_id``, ``doc_ids``, ``n_tokens`` and ``ids``."""
    assigned_chunks = assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer_path, capacity, end_id), capacity
    )
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            "n_tokens",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise each document, append ``end_id``, and split it into chunks of ``capacity`` tokens.

    The last chunk may be shorter. A null or empty text yields one chunk containing only ``end_id``.

    Returns:
        ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
        ``length``, and ``ids`` as little-endian unsigned 32-bit integers.
    """
    if capacity < 1:
        raise ValueError("The capacity must be at least one token.")
    encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_path, Encoder)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        ids, offsets = encoder.value.built.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_indices = parent_indices(chunk_counts)
        chunk_indices = concat_ranges(0, chunk_counts)
        chunk_lengths = np.minimum(
            doc_lengths[doc_indices] - chunk_indices * capacity, capacity
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": chunk_lengths,
            "ids": split_buffer(
                ids.astype("<u4").tobytes(),
                ID_BYTES * lengths_to_offsets(chunk_lengths),
            ),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(select_texts(docs), chunk_batch, schema)


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in it, both zero-based and without gaps.

    ``chunks`` must have a ``length`` from 1 to ``capacity`` and be unique on (``doc_id``,
    ``piece``), which breaks ties between equal lengths. Other columns are passed through.
    """
    payload = struct_of(exclude_names(chunks.columns, ["sequence_id", "offset"])).alias(
        "carried"
    )
    staged_chunks = materialize(chunks.select("length", "doc_id", "piece", payload))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged_chunks.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")

    # The number of placements depends on the capacity, not on the number of chunks.
    columns = np.array(plan_placements(histogram, capacity), np.int64).reshape(-1, 6).T
    placements = chunks.sparkSession.createDataFrame(
        pa.table(list(columns), Placement._fields)
    )
    relative_index = col("number") - col("first_piece")
    return (
        add_global_row_number(staged_chunks, ["length", "doc_id", "piece"], "number")
        .join(broadcast(placements), "length")
        .where((relative_index >= 0) & (relative_index < col("pieces")))
        .select(
            "carried.*",
            expr("first_sequence + (number - first_piece) div per_sequence").alias(
                "sequence_id"
            ),
            (
                col("offset") + relative_index % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


class Placement(NamedTuple):
    """Assignment of consecutive equal-length chunks to consecutive sequences, ``per_sequence`` each.

    Chunks are numbered from 1 in ascending order of length.
    """

    length: int
    first_piece: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_placements(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute chunk placements from a histogram of chunk lengths."""
    packer = _Packer(histogram, capacity)
    packer.match([length for length in sorted(histogram) if 3 * length > capacity])
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length)
    return packer.placements


class _SequenceRange(NamedTuple):
    """Consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    count: int


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.capacity = capacity
        self.left = dict(histogram)
        self.opened = 0
        lengths = sorted(histogram)
        offsets = lengths_to_offsets([histogram[length] for length in lengths])
        self.next_piece = dict(zip(lengths, (offsets + 1).tolist()))
        self.by_gap: list[_SequenceRange] = []
        self.placements: list[Placement] = []

    def match(self, large_lengths: list[int]) -> None:
        """Open a sequence for each large chunk or pair; ``large_lengths`` must be ascending."""
        while large_lengths:
            length = large_lengths[-1]
            n_candidates = bisect_right(large_lengths, self.capacity - length)
            if n_candidates == len(large_lengths) and self.left[length] == 1:
                n_candidates -= 1
            group = (
                [length, large_lengths[n_candidates - 1]] if n_candidates else [length]
            )
            sequences = self._open(min(self.left[n] // group.count(n) for n in group))
            for chunk_length in group:
                sequences = self._put(chunk_length, sequences, 1)
            insort(self.by_gap, sequences)
            large_lengths = [n for n in large_lengths if self.left[n]]

    def best_fit(self, length: int) -> None:
        """Place all chunks of ``length``. A sequence remains the best fit until no more fit in it."""
        while remaining := self.left[length]:
            best_index = bisect_left(self.by_gap, (length,))
            if best_index < len(self.by_gap):
                gap, first, count = self.by_gap.pop(best_index)
            else:
                gap, first, count = self._open(
                    -(-remaining // (self.capacity // length))
                )
            per_sequence = min(gap // length, remaining)
            n_used = min(count, remaining // per_sequence)
            insort(
                self.by_gap,
                self._put(length, _SequenceRange(gap, first, n_used), per_sequence),
            )
            if n_used < count:
                insort(self.by_gap, _SequenceRange(gap, first + n_used, count - n_used))

    def _open(self, count: int) -> _SequenceRange:
        self.opened += count
        return _SequenceRange(self.capacity, self.opened - count, count)

    def _put(
        self, length: int, sequences: _SequenceRange, per_sequence: int
    ) -> _SequenceRange:
        n_chunks = per_sequence * sequences.count
        offset = self.capacity - sequences.gap
        self.placements.append(
            Placement(
                length,
                self.next_piece[length],
                n_chunks,
                sequences.first,
                per_sequence,
                offset,
            )
        )
        self.next_piece[length] += n_chunks
        self.left[length] -= n_chunks
        return sequences._replace(gap=sequences.gap - per_sequence * length)
