"""Temporal joins on a key and a time or validity interval.

An equi-join on the key with a time filter compares every row of a key with every version of it.
That works for the usual handful of versions, but does not scale for a key that is skewed on both
sides. Keys are therefore split by version count, and long histories use a strategy whose cost
grows with rows plus versions instead of rows times versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    collect_list,
    count,
    greatest,
    least,
    lit,
    max_by,
    struct,
    when,
)

from dimledger import settings
from dimledger.functions.columns import (
    quoted_col,
    quoted_cols,
    all_not_null,
    struct_of,
    get_column_type,
    exclude_names,
)
from dimledger.functions.compare import to_comparable
from dimledger.functions.sizes import estimate_row_bytes
from dimledger.operators import spans
from dimledger.operators.skew import SkewJoin, Lookup
from dimledger.operators.spans import BLOCK, END, END_TICK, START, START_TICK
from dimledger.operators.timeline import Timeline, following, latest, previous
from dimledger.session import materialize, materialize_and_measure
from dimledger.spec import Dimension

# Columns added by ``VersionIndex.attach``.
VERSION = "_version"
KEY_KNOWN = "_key_known"


class VersionIndex:
    """An index over a Type 2 history for point-in-time lookups.

    The index is materialized for reuse, unless ``single_use`` indicates a single lookup.
    """

    def __init__(
        self, history: DataFrame, dimension: Dimension, single_use: bool = False
    ) -> None:
        self._keys = _join_key_aliases(dimension.keys)
        intervals = _prepare_intervals(
            history, dimension, dimension.keys, dimension.version(), VERSION
        )
        self._long, short_history_bytes = _find_long_histories(self._keys, intervals)
        short_histories = intervals
        if self._long is not None:
            long_histories, short_histories = self._long.split(intervals)
            self._steps = materialize(_steps(long_histories, self._keys))
        # The remaining keys have at most LONG_HISTORY_VERSIONS rows, which bounds the array size.
        versions = collect_list(struct_of([START, END, VERSION])).alias("__versions")
        versions_by_key = short_histories.groupBy(self._keys).agg(versions)
        self._short = Lookup(
            versions_by_key, self._keys, short_history_bytes if single_use else None
        )

    def narrowed_to(self, facts: DataFrame, keys: Sequence[str]) -> VersionIndex:
        """Prune the index to the keys in ``facts``, so a small batch does not shuffle all of it.

        The index is returned unchanged if it can be broadcast or there are too many distinct keys.
        """
        if self._short.is_small and self._long is None:
            return self
        fact_keys = Lookup(
            facts.select(quoted_cols(keys)).toDF(*self._keys).distinct(), self._keys
        )
        if not fact_keys.is_small:
            return self

        def prune_lookup(lookup: Lookup) -> Lookup:
            return (
                lookup
                if lookup.is_small
                else Lookup(fact_keys.join(lookup.rows, "left_semi"), lookup.keys)
            )

        pruned = copy(self)
        pruned._short = prune_lookup(self._short)
        if self._long is not None:
            pruned._long, pruned._steps = prune_lookup(self._long), fact_keys.join(
                self._steps, "left_semi"
            )
        return pruned

    def attach(self, facts: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
        """Return each fact exactly once, with the ``VERSION`` of its key valid at ``time_col``.

        ``VERSION`` is a struct of the start and the tracked columns. It is the greatest matching
        version, or null if none matches. ``KEY_KNOWN`` indicates whether the key is in the history.
        """
        fact_time = quoted_col(time_col)
        facts = facts.withColumns(dict(zip(self._keys, quoted_cols(keys))))
        fact_columns = exclude_names(facts.columns, self._keys)

        def covers_fact_time(interval: Column) -> Column:
            in_range = _is_true_or_null(
                interval[START] <= fact_time
            ) & _is_true_or_null(fact_time < interval[END])
            return fact_time.isNotNull() & in_range

        long_history_facts, short_history_facts = (
            (None, facts) if self._long is None else self._long.split(facts)
        )
        short_joined = self._short.join(short_history_facts, "left").select(
            *quoted_cols(fact_columns),
            array_max(F.filter("__versions", covers_fact_time)[VERSION]).alias(VERSION),
            quoted_col("__versions").isNotNull().alias(KEY_KNOWN),
        )
        if long_history_facts is None:
            return short_joined
        long_joined = as_of_join(
            long_history_facts, self._steps, self._keys, time_col, START, "__step"
        )
        return short_joined.union(
            long_joined.select(
                *quoted_cols(fact_columns), quoted_col("__step", VERSION), lit(True)
            )
        )


def as_of_join(
    facts: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    fact_time_col: str,
    event_time_col: str,
    name: str,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Join each fact to its key's latest event at or before the fact time, as the struct ``name``.

    Ties on event time are resolved by the greatest ``tiebreak``. Events with a null time sort
    first; facts with a null key or time get null. Facts and events are sorted together and the
    events are forward-filled, which avoids generating fact-event pairs.
    """
    tagged_events = events.where(all_not_null(keys)).select(
        *quoted_cols(keys),
        quoted_col(event_time_col).alias("__time"),
        lit(False).alias("__is_fact"),
        struct_of([event_time_col, *tiebreak]).alias("__rank"),
        struct_of(exclude_names(events.columns, keys)).alias(name),
    )
    tagged_facts = facts.withColumns(
        {"__time": quoted_col(fact_time_col), "__is_fact": lit(True)}
    )
    combined = tagged_facts.unionByName(tagged_events, allowMissingColumns=True)
    return (
        Timeline.of(combined, keys, ["__time", "__is_fact", "__rank"])
        .add({"__latest": latest(quoted_col(name))})
        .where(quoted_col("__is_fact"))
        .rows()
        .withColumn(
            name, when(quoted_col("__time").isNotNull(), quoted_col("__latest"))
        )
        .select(quoted_cols([*facts.columns, name]))
    )


def overlap_join(
    history: DataFrame,
    dimension: Dimension,
    parent: DataFrame,
    parent_dimension: Dimension,
    on: Sequence[str],
) -> DataFrame:
    """Join each row of ``history`` to every row of its ``parent`` with an overlapping interval.

    ``on`` names the foreign key columns in ``history``. The result has the keys and tracked columns
    of ``history``, the tracked columns of ``parent``, and the intersection of the two intervals
    under the start and end column names of ``history``.
    """
    keys = _join_key_aliases(on)
    child_columns = [*dimension.keys, *dimension.tracked]
    left = _prepare_intervals(
        history.where(~dimension.covers_nothing()),
        dimension,
        on,
        struct_of(child_columns),
        "__own",
    )
    right = _prepare_intervals(
        parent.where(~parent_dimension.covers_nothing()),
        parent_dimension,
        parent_dimension.keys,
        parent_dimension.values(),
        "__parent",
    )
    long_history_keys, joined_dfs = (
        _find_long_histories(keys, right.select(keys))[0],
        [],
    )
    if long_history_keys is not None:
        (long_left, left), (long_right, right) = long_history_keys.split(
            left
        ), long_history_keys.split(right)
        joined_dfs = _join_overlaps_by_block(long_left, long_right, keys)
    joined_dfs.append(_join_overlaps_by_key(left, right, keys))
    output_columns = [
        *[quoted_col("__own", name) for name in child_columns],
        *[quoted_col("__parent", name) for name in parent_dimension.tracked],
        greatest(quoted_col("l", START), quoted_col("r", START)).alias(dimension.start),
        least(quoted_col("l", END), quoted_col("r", END)).alias(dimension.end),
    ]
    return reduce(DataFrame.union, (df.select(output_columns) for df in joined_dfs))


def flatten(
    history: DataFrame, dimension: Dimension, candidate: Column, same: str
) -> DataFrame:
    """Resolve each key's overlapping intervals by taking the greatest ``candidate`` at each instant.

    ``candidate`` is a struct. Adjacent intervals are merged when their selected candidates are
    equal in the field ``same``. The result has the keys, the start and end of each merged interval,
    and its first selected candidate as ``VERSION``.
    """
    keys = _join_key_aliases(dimension.keys)
    intervals = _prepare_intervals(
        history, dimension, dimension.keys, candidate, VERSION
    )
    dtype = get_column_type(intervals.schema, VERSION)[same].dataType
    comparison_value = struct(
        to_comparable(quoted_col(VERSION, same), dtype).alias(same)
    )
    min_time, max_time = spans.get_time_sentinels(intervals)
    return (
        Timeline.of(materialize(_steps(intervals, keys)), keys, [START])
        .add({"__before": previous(comparison_value)})
        .where(~comparison_value.eqNullSafe(quoted_col("__before")))
        .add({END: following(quoted_col(START))})
        .rows()
        .where(quoted_col(VERSION).isNotNull())
        .select(
            *[quoted_col(key).alias(name) for key, name in zip(keys, dimension.keys)],
            when(quoted_col(START) != min_time, quoted_col(START)).alias(
                dimension.start
            ),
            when(quoted_col(END) != max_time, quoted_col(END)).alias(dimension.end),
            VERSION,
        )
    )


def _join_overlaps_by_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join overlapping intervals when ``right`` has few rows per key."""
    pairs = SkewJoin.salted(left, keys)(left.alias("l"), right.alias("r"), "inner")
    return pairs.where(
        _is_true_or_null(quoted_col("l", START) < quoted_col("r", END))
        & _is_true_or_null(quoted_col("r", START) < quoted_col("l", END))
    )


def _join_overlaps_by_block(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Join overlapping intervals in two parts: left starts within right, and the reverse."""
    ticks = spans.rank_bounds(keys, left, right)
    left, right = (materialize(spans.with_ticks(df, ticks)) for df in (left, right))
    start = quoted_col(START_TICK)
    end = quoted_col(END_TICK)
    join_keys = [BLOCK, *keys]

    def join_start_in_range(
        point_df: DataFrame, range_df: DataFrame, range_start: Column
    ) -> DataFrame:
        # The largest block holds half of a key's starts, so this join is inherently skewed.
        blocks = Lookup(
            spans.explode_tiling_blocks(range_df, range_start, end), join_keys
        )
        return blocks.join(spans.explode_enclosing_blocks(point_df, start), "inner")

    # Pairs with equal starts are matched by the first join only.
    return [
        join_start_in_range(left.alias("l"), right.alias("r"), start),
        join_start_in_range(right.alias("r"), left.alias("l"), start + 1),
    ]


def _steps(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the greatest version in effect from each of a key's interval bounds to the next."""
    sort_key = to_comparable(
        quoted_col(VERSION), get_column_type(intervals.schema, VERSION)
    )
    max_version = max_by(VERSION, sort_key).alias(VERSION)
    intervals = materialize(
        intervals.where(_is_true_or_null(quoted_col(START) < quoted_col(END)))
        .groupBy(START, END, *keys)
        .agg(max_version)
    )
    ticks = spans.rank_bounds(keys, intervals)
    max_per_block = (
        spans.explode_tiling_blocks(
            spans.with_ticks(intervals, ticks),
            quoted_col(START_TICK),
            quoted_col(END_TICK),
        )
        .groupBy(BLOCK, *keys)
        .agg(max_version)
    )
    return (
        Lookup(max_per_block, [BLOCK, *keys])
        .join(
            spans.explode_enclosing_blocks(ticks.rows, quoted_col(spans.TICK)), "left"
        )
        .groupBy(quoted_col(spans.BOUND).alias(START), *keys)
        .agg(max_version)
    )


def _prepare_intervals(
    history: DataFrame,
    dimension: Dimension,
    keys: Sequence[str],
    payload: Column,
    name: str,
) -> DataFrame:
    """Select the intervals with non-null keys, aliased to avoid column name collisions in a join."""
    return history.where(all_not_null(keys)).select(
        *[
            quoted_col(key).alias(alias)
            for key, alias in zip(keys, _join_key_aliases(keys))
        ],
        quoted_col(dimension.start).alias(START),
        quoted_col(dimension.end).alias(END),
        payload.alias(name),
    )


def _find_long_histories(
    keys: Sequence[str], intervals: DataFrame
) -> tuple[Lookup | None, int]:
    """Return the long-history keys by exact count (or None) and the other rows' estimated bytes."""
    is_long = quoted_col("__rows") > settings.LONG_HISTORY_VERSIONS.get(
        intervals.sparkSession
    )
    key_sizes = intervals.groupBy(keys).agg(
        count("*").alias("__rows"),
        F.sum(estimate_row_bytes(intervals.schema)).alias("__bytes"),
    )
    long_history_keys, byte_totals = materialize_and_measure(
        key_sizes,
        keep=is_long,
        long=F.sum(when(is_long, estimate_row_bytes(key_sizes.select(keys).schema))),
        short=F.sum(when(~is_long, quoted_col("__bytes"))),
    )
    return (
        Lookup(long_history_keys.select(keys), keys, byte_totals["long"])
        if byte_totals["long"]
        else None
    ), byte_totals["short"]


def _join_key_aliases(keys: Sequence[str]) -> list[str]:
    return [f"__key_{position}" for position in range(len(keys))]


def _is_true_or_null(comparison: Column) -> Column:
    """Treat a null comparison as true, since a null bound means the interval is unbounded."""
    return coalesce(comparison, lit(True))
