"""Rewrite a point-in-interval range join as an equi-join, for keys with very many intervals.

The distinct bounds of a key's intervals are ranked in order; these ranks are called ticks. A block
is an aligned range of 1, 2, 4, ... ticks. An interval of n ticks is tiled by about 2 log2(n) blocks,
and a tick belongs to one block of each size. An interval therefore contains a tick if and only if
they share a block, and they never share more than one. This is a segment tree (Bentley, 1977)
represented as rows; joining on its blocks yields exactly the matching pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    explode,
    length,
    lit,
    sequence,
    when,
)

from dimledger.functions.columns import quoted_col, quoted_cols
from dimledger.operators.skew import Lookup
from dimledger.operators.timeline import Timeline, row_number

# Input intervals must have these two columns. A null start or end means unbounded on that side.
START, END = "__start", "__end"

BOUND, TICK = "__bound", "__tick"
START_TICK = "__start_tick"
END_TICK = "__end_tick"
BLOCK = "__block"

# The first and last full years that a Spark timestamp can represent.
_TIME_SENTINELS = ("-290307-01-01", "+294246-12-31")

_LEVEL = "__level"
# Exceeds the highest level of a bigint, so a level and a position can be packed into one block ID.
_NUM_LEVELS = 64


def get_time_sentinels(intervals_df: DataFrame) -> list[Column]:
    """Return the sentinel timestamps that replace a null start and a null end."""
    return [
        lit(sentinel).cast(intervals_df.schema[START].dataType)
        for sentinel in _TIME_SENTINELS
    ]


def bounds(intervals_df: DataFrame) -> tuple[Column, Column]:
    """Return the start and end with nulls replaced by sentinels, for use as join keys."""
    min_time, max_time = get_time_sentinels(intervals_df)
    return coalesce(quoted_col(START), min_time), coalesce(quoted_col(END), max_time)


def rank_bounds(keys: Sequence[str], *interval_dfs: DataFrame) -> Lookup:
    """Build a lookup from each distinct ``BOUND`` to its ``TICK``, a 1-based rank within its key."""
    bound_dfs = (
        df.select(*quoted_cols(keys), explode(array(*bounds(df))).alias(BOUND))
        for df in interval_dfs
    )
    timeline = Timeline.of(
        reduce(DataFrame.union, bound_dfs), keys, [BOUND], DataFrame.distinct
    )
    return Lookup(timeline.add({TICK: row_number()}).rows(), [BOUND, *keys])


def with_ticks(intervals_df: DataFrame, tick_lookup: Lookup) -> DataFrame:
    """Add the ``START_TICK`` and ``END_TICK`` columns."""
    for tick_col, bound in zip((START_TICK, END_TICK), bounds(intervals_df)):
        ranked_df = tick_lookup.join(intervals_df.withColumn(BOUND, bound), "inner")
        intervals_df = ranked_df.withColumnRenamed(TICK, tick_col).drop(BOUND)
    return intervals_df


def explode_tiling_blocks(
    df: DataFrame, start_tick: Column, end_tick: Column
) -> DataFrame:
    """Explode each row into one row per ``BLOCK`` in the tiling of [``start_tick``, ``end_tick``)."""
    start_pos = _position(start_tick - 1) + 1
    end_pos = _position(end_tick)
    # At each level, emit only the boundary blocks whose sibling does not fit in the interval. All
    # other blocks that fit are covered by a larger block.
    boundary_blocks = array(
        when(start_pos % 2 == 1, _block_id(start_pos)),
        when(end_pos % 2 == 1, _block_id(end_pos - 1)),
    )
    return (
        df.withColumn(_LEVEL, _explode_levels(end_tick - start_tick))
        .where(start_pos < end_pos)
        .withColumn(BLOCK, explode(boundary_blocks))
        .where(quoted_col(BLOCK).isNotNull())
        .drop(_LEVEL)
    )


def explode_enclosing_blocks(df: DataFrame, tick: Column) -> DataFrame:
    """Explode each row into one row per ``BLOCK`` that contains ``tick`` and could tile an interval."""
    levels_df = df.withColumn(_LEVEL, _explode_levels(tick))
    return levels_df.withColumn(BLOCK, _block_id(_position(tick))).drop(_LEVEL)


def _explode_levels(max_block_size: Column) -> Column:
    """Generate one row with the exponent of each power of two up to ``max_block_size``."""
    return explode(sequence(lit(0), length(F.bin(max_block_size)) - 1))


def _position(tick: Column) -> Column:
    return call_function("shiftright", tick, quoted_col(_LEVEL))


def _block_id(position: Column) -> Column:
    return position * _NUM_LEVELS + quoted_col(_LEVEL)
