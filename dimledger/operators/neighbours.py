"""Temporal lag/lead: find the previous or next row when each row has its own validity period.

A window function would need a copy of every row for every period. Instead, the rows are scanned
once, in order, while a small interval index tracks the latest row for each period. Each row adds at
most two index entries and removes those it covers, so the output has at most three rows per input
row, regardless of the number of periods. Built-in functions cannot maintain this state across rows,
so this step runs on Arrow batches.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit, row_number

from dimledger.functions.columns import quoted_col, quoted_cols
from dimledger.operators.timeline import SLICE, Timeline
from dimledger.session import materialize, distribute_library

_FIRST = "__first"
_OWN = "__own"
_AT_EDGE = "__at_edge"
_ALWAYS, _FOREVER = -(2**63), 2**63 - 1
_NO_NEIGHBOUR = -1


def with_neighbour(
    timeline: Timeline,
    period: tuple[str, str],
    name: str,
    value: Column,
    following: bool = False,
) -> Timeline:
    """Split each row's period where its neighbour changes, and add the neighbour's ``value``.

    Args:
        period: The start and end columns of the validity period; a null end is open-ended. Rows
            that tie in the timeline's sort order must not have overlapping periods.
        name: The output column. Null indicates no neighbour, so ``value`` must never be null.
        following: If True, use the next row (lead) instead of the previous row (lag).
    """
    distribute_library(timeline.whole.sparkSession)
    sort_cols = [
        column.desc() if following else column for column in quoted_cols(timeline.order)
    ]

    def find_neighbours(
        df: DataFrame, partition_cols: Sequence[str], edges: bool = False
    ) -> DataFrame:
        window = Window.partitionBy(quoted_cols(partition_cols)).orderBy(
            *sort_cols, _AT_EDGE
        )
        helper_cols = {_OWN: value, name: value, _FIRST: row_number().over(window) == 1}
        df = df.withColumns(helper_cols).sortWithinPartitions(
            *quoted_cols(partition_cols), *sort_cols, _AT_EDGE
        )
        sweep_partition = partial(_sweep, period=period, name=name, edges=edges)
        return df.mapInArrow(sweep_partition, df.schema.toNullable()).drop(_FIRST, _OWN)

    def init_edge_flag(df: DataFrame) -> DataFrame:
        return df.withColumn(_AT_EDGE, lit(False))

    unsliced_df = find_neighbours(init_edge_flag(timeline.whole), timeline.group).drop(
        _AT_EDGE
    )
    if timeline.sliced is None:
        return replace(timeline, whole=unsliced_df)
    # A second pass matches rows with no neighbour in their slice to the edge rows of other slices.
    # There is at most one unmatched row and one edge row per slice and period.
    first_pass_df = materialize(
        find_neighbours(init_edge_flag(timeline.sliced), [SLICE], edges=True)
    )
    needs_second_pass = quoted_col(_AT_EDGE) | quoted_col(name).isNull()
    sliced_df = first_pass_df.where(~needs_second_pass).unionByName(
        find_neighbours(first_pass_df.where(needs_second_pass), timeline.group)
    )
    return replace(timeline, whole=unsliced_df, sliced=sliced_df.drop(_AT_EDGE))


def _sweep(
    batches: Iterable[pa.RecordBatch], period: tuple[str, str], name: str, edges: bool
) -> Iterator[pa.RecordBatch]:
    """Find each row's neighbours in a single pass over sorted Arrow batches.

    Rows flagged ``_AT_EDGE`` only serve as neighbours. They also carry group state across batches.
    """
    carryover = None
    for batch in batches:
        rows = batch if carryover is None else pa.concat_batches([carryover, batch])
        starts, ends = (
            rows[col_name].cast(pa.int64()).fill_null(_FOREVER).to_pylist()
            for col_name in period
        )
        flags = rows[_FIRST].to_pylist(), rows[_AT_EDGE].to_pylist()
        interval_index = _LatestRowIndex()
        output_segments = []
        edge_segments = []
        for row_idx, (start, end, is_first, at_edge) in enumerate(
            zip(starts, ends, *flags)
        ):
            if is_first:
                edge_segments += interval_index.pieces() if edges else []
                interval_index = _LatestRowIndex()
            row_segments = interval_index.cover(row_idx, start, end)
            output_segments += [] if at_edge else row_segments
        carryover = _to_record_batch(
            rows, interval_index.pieces(), period, name, at_edge=True
        )
        yield _to_record_batch(rows, output_segments, period, name, at_edge=False)
        if edge_segments:
            yield _to_record_batch(rows, edge_segments, period, name, at_edge=True)
    if edges and carryover is not None:
        yield carryover


class _LatestRowIndex:
    """Interval index where ``rows[i]`` is the latest row valid in ``[bounds[i], bounds[i + 1])``.

    A segment describes part of a row's period as ``(row index, start, end, neighbour index)``.
    """

    def __init__(self) -> None:
        self.bounds = [_ALWAYS, _FOREVER]
        self.rows = [_NO_NEIGHBOUR]

    def cover(
        self, row_idx: int, start: int, end: int
    ) -> list[tuple[int, int, int, int]]:
        """Insert a row into the index and return its segments."""
        bounds, rows = self.bounds, self.rows
        lo, hi = bisect_right(bounds, start) - 1, bisect_left(bounds, end)
        if end < bounds[hi]:
            bounds.insert(hi, end)
            rows.insert(hi, rows[hi - 1])
        if bounds[lo] < start:
            lo, hi = lo + 1, hi + 1
            bounds.insert(lo, start)
            rows.insert(lo, rows[lo - 1])
        segments = [(row_idx, bounds[i], bounds[i + 1], rows[i]) for i in range(lo, hi)]
        bounds[lo:hi], rows[lo:hi] = [start], [row_idx]
        return segments

    def pieces(self) -> list[tuple[int, int, int, int]]:
        """Return the segments that are still candidate neighbours for subsequent rows."""
        intervals = zip(self.rows, self.bounds, self.bounds[1:])
        return [
            (row_idx, start, end, _NO_NEIGHBOUR)
            for row_idx, start, end in intervals
            if row_idx != _NO_NEIGHBOUR
        ]


def _to_record_batch(
    rows: pa.RecordBatch,
    segments: list[tuple],
    period: tuple[str, str],
    name: str,
    at_edge: bool,
) -> pa.RecordBatch:
    row_indices, starts, ends, neighbour_indices = (
        np.array(segments, np.int64).reshape(-1, 4).T
    )
    selected_rows = rows.take(row_indices)
    columns = dict(zip(selected_rows.schema.names, selected_rows.columns)) | {
        period[0]: pa.array(starts).cast(rows[period[0]].type),
        period[1]: pa.array(ends, mask=ends == _FOREVER).cast(rows[period[1]].type),
        name: rows[_OWN].take(
            pa.array(neighbour_indices, mask=neighbour_indices == _NO_NEIGHBOUR)
        ),
        _FIRST: pa.repeat(False, len(row_indices)),
        _AT_EDGE: pa.repeat(at_edge, len(row_indices)),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), schema=rows.schema)
