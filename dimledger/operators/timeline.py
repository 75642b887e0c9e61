"""Skew-aware window functions over each key's ordered rows, spreading hot keys across tasks.

Non-skewed keys are shuffled once and use a regular window. Hot keys are range-partitioned into
consecutive slices, each with its own window. State needed across slices (the preceding row, a
running count) is aggregated to one row per slice and joined back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from dimledger import settings
from dimledger.functions.columns import quoted_col, quoted_cols, struct_of
from dimledger.operators.skew import HotKeys, Lookup
from dimledger.session import materialize

SLICE = "__slice"
_CARRY = "__carry"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """A window function that can be computed slice by slice.

    Attributes:
        within: Evaluates the function over an ordered window of rows.
        total: Aggregates one slice, given each row's sort key.
        carry: Computes the other slices' contribution from the totals and an ordered slice window.
        combine: Merges the value within the slice with the carry to give the final result.
    """

    within: Callable[[WindowSpec], Column]
    total: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def previous(value: Column) -> RunningAggregate:
    """Return ``value`` from the previous row (lag). Wrap nullable values in a struct."""
    return RunningAggregate(
        within=lambda rows: lag(value).over(rows),
        total=lambda sort_key: max_by(value, sort_key),
        carry=lambda total, slice_window: lag(total).over(slice_window),
    )


def following(value: Column) -> RunningAggregate:
    """Return ``value`` from the next row (lead). Wrap it in a struct if it may be null there."""
    return RunningAggregate(
        within=lambda rows: lead(value).over(rows),
        total=lambda sort_key: min_by(value, sort_key),
        carry=lambda total, slice_window: lead(total).over(slice_window),
    )


def latest(value: Column) -> RunningAggregate:
    """Return the last non-null ``value`` up to and including the current row (forward fill)."""
    return RunningAggregate(
        within=lambda rows: last(value, ignorenulls=True).over(
            _cumulative_window(rows, 0)
        ),
        total=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda total, slice_window: last(total, ignorenulls=True).over(
            _cumulative_window(slice_window, -1)
        ),
    )


def max_preceding(value: Column) -> RunningAggregate:
    """Return the maximum ``value`` over all preceding rows."""
    return RunningAggregate(
        within=lambda rows: F.max(value).over(_cumulative_window(rows, -1)),
        total=lambda _: F.max(value),
        carry=lambda total, slice_window: F.max(total).over(
            _cumulative_window(slice_window, -1)
        ),
        combine=greatest,
    )


def row_number() -> RunningAggregate:
    """Return the 1-based row number within each key, as a ``bigint``."""
    return RunningAggregate(
        within=lambda rows: F.row_number().over(rows).cast("bigint"),
        total=lambda _: count("*"),
        carry=lambda total, slice_window: F.sum(total).over(
            _cumulative_window(slice_window, -1)
        ),
        combine=lambda row_num, offset: row_num + coalesce(offset, lit(0)),
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _repartition_for_sort(
    rows: DataFrame, keys: Sequence[str], rows_to_sort: float
) -> DataFrame:
    """Repartition ``rows`` so that each task sorts at most roughly ``SORT_ROWS`` rows.

    Spark sizes tasks by their compressed input, regardless of how often they sort it, and caps the
    task count at the number of shuffle partitions. Large tables would otherwise spill in every sort.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(rows_to_sort / settings.SORT_ROWS.get(spark))
    if num_partitions <= 1:
        return rows.repartition(*quoted_cols(keys))
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *quoted_cols(keys)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``group`` and sorted by ``order``, ascending with nulls first."""

    group: Sequence[str]
    order: Sequence[str]
    whole: DataFrame
    sliced: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        preprocess: Transform = _identity,
        within: Sequence[str] = (),
        lookup: Lookup | None = None,
        sorts: int = 0,
    ) -> Timeline:
        """Build a timeline from ``rows``, which is scanned repeatedly and should be cheap to read.

        Args:
            keys: The columns used to detect hot keys and to group the rows.
            order: The sort columns within a group. The order of tied rows is nondeterministic.
            preprocess: A per-key transform, such as deduplication. Passing it here saves a shuffle
                for non-skewed keys; for hot keys it is applied before slicing.
            within: Columns of the preprocessed rows that split a key into several groups.
            lookup: At most one row per key, left-joined to the rows before ``preprocess``.
                Regardless of its size, the join does not shuffle the rows a second time.
            sorts: How many times downstream steps sort each row. If set, it determines the
                partition count for non-skewed keys, regardless of the session's shuffle partitions.
        """
        group = [*keys, *within]
        hot_keys, row_count = HotKeys.find_and_count(rows, keys)
        non_skewed_rows = _repartition_for_sort(
            rows if hot_keys is None else hot_keys.others(rows), keys, row_count * sorts
        )
        unsliced = preprocess(
            non_skewed_rows
            if lookup is None
            else lookup.join_even(non_skewed_rows, "left")
        )
        if hot_keys is None:
            return cls(group, order, unsliced)
        skewed_rows = hot_keys.only(rows)
        if lookup is not None:
            skewed_rows = skewed_rows.join(
                broadcast(hot_keys.only(lookup.rows)), list(keys), "left"
            )
        # The input partition ID is the last range column, so even large runs of ties are split.
        # Range bounds are resampled for each query, so the slices are materialized once.
        partition_id = spark_partition_id()
        sliced = (
            preprocess(skewed_rows)
            .withColumn(SLICE, partition_id)
            .repartitionByRange(hot_keys.pieces, *quoted_cols([*group, *order, SLICE]))
            .withColumn(
                SLICE,
                struct(partition_id.alias("number"), struct_of(group).alias("group")),
            )
        )
        return cls(group, order, unsliced, materialize(sliced))

    def add(self, columns: dict[str, RunningAggregate]) -> Timeline:
        """Add window function results as columns."""
        sliced = None if self.sliced is None else self._add_by_slice(columns)
        return replace(
            self, whole=self._add_within(self.whole, self.group, columns), sliced=sliced
        )

    def where(self, condition: Column) -> Timeline:
        """Filter the rows. Subsequent windows see only the matching rows and need no new shuffle."""
        sliced = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, whole=self.whole.where(condition), sliced=sliced)

    def rows(self, postprocess: Transform = _identity) -> DataFrame:
        """Return all rows after a final per-key transform; see ``preprocess`` in ``of``."""
        if self.sliced is None:
            return postprocess(self.whole)
        return postprocess(self.whole).unionByName(postprocess(self.sliced.drop(SLICE)))

    def _add_within(
        self,
        rows: DataFrame,
        group: Sequence[str],
        columns: dict[str, RunningAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(quoted_cols(group)).orderBy(quoted_cols(self.order))
        return rows.withColumns(
            {name: agg.within(window) for name, agg in columns.items()}
        )

    def _add_by_slice(self, columns: dict[str, RunningAggregate]) -> DataFrame:
        sort_key = struct_of(self.order)
        slice_window = Window.partitionBy(quoted_col(SLICE, "group")).orderBy(
            quoted_col(SLICE, "number")
        )
        total_exprs = [agg.total(sort_key).alias(name) for name, agg in columns.items()]
        carry_exprs = [
            agg.carry(quoted_col(name), slice_window).alias(name)
            for name, agg in columns.items()
        ]
        carry_df = (
            self.sliced.groupBy(SLICE)
            .agg(*total_exprs)
            .select(SLICE, struct(*carry_exprs).alias(_CARRY))
        )
        combined_exprs = {
            name: agg.combine(quoted_col(name), quoted_col(_CARRY, name))
            for name, agg in columns.items()
        }
        windowed_df = self._add_within(self.sliced, [SLICE], columns)
        return (
            windowed_df.join(carry_df, SLICE).withColumns(combined_exprs).drop(_CARRY)
        )
