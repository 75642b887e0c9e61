"""Deduplicate records by key and reject invalid records."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_distinct, lit, max_by, when

from dimledger.functions.columns import (
    quoted_col,
    quoted_cols,
    struct_of,
    exclude_names,
)
from dimledger.spec import Dimension, Feed

# The reject reason column and its most common values.
REJECT_REASON = "_reject_reason"
NULL_KEY = "null_key"
NULL_TIME = "null_time"
NULL_SEQUENCE = "null_sequence"
DUPLICATE_KEY = "duplicate_key"
STALE = "stale"

_LATEST_RECORD = "__winner"


class RejectedRowsError(ValueError):
    """Raised when a strict merge rejects rows. No changes are applied."""


class ResultWithRejects(NamedTuple):
    """Output rows and rejected input rows. Each rejected row has a ``REJECT_REASON``."""

    rows: DataFrame
    rejected: DataFrame


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column, *aggregates: Column
) -> DataFrame:
    """Return the full row with the greatest ``order`` for each key, plus any ``aggregates``.

    Uses an aggregate instead of a ranking window, so partial aggregation reduces a hot key to one
    row per task before the shuffle. Rows with a null ``order`` are never selected; wrapping it in
    a struct makes it non-null.
    """
    non_key_cols = exclude_names(rows.columns, keys)
    aggregated_df = rows.groupBy(quoted_cols(keys)).agg(
        max_by(struct_of(non_key_cols), order).alias(_LATEST_RECORD), *aggregates
    )
    output_cols = [
        quoted_col(_LATEST_RECORD, name) if name in non_key_cols else quoted_col(name)
        for name in rows.columns
    ]
    return aggregated_df.select(
        *output_cols, *quoted_cols(aggregated_df.columns[len(keys) + 1 :])
    )


def filter_unique_key_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once."""
    counts_df = greatest_per_key(rows, keys, lit(0), count("*").alias("__copies"))
    return counts_df.where(quoted_col("__copies") == 1).drop("__copies")


def reject(rows: DataFrame, reason: str | Column) -> DataFrame:
    return rows.withColumn(REJECT_REASON, lit(reason))


def get_null_key_rejects(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the rows with a null in any key column, marked as rejected."""
    return reject(rows.where(~dimension.has_key()), NULL_KEY)


def get_reject_reason(dimension: Dimension, feed: Feed) -> Column:
    """Return the reject reason for a change record with a null key or time, or null if valid."""
    return when(~dimension.has_key(), NULL_KEY).when(
        quoted_col(feed.time).isNull(), NULL_TIME
    )


def has_key_and_time(dimension: Dimension, feed: Feed) -> Column:
    """Check whether a change record's key and time are both non-null."""
    return dimension.has_key() & quoted_col(feed.time).isNotNull()


def get_invalid_records(
    records_df: DataFrame, dimension: Dimension, feed: Feed
) -> DataFrame:
    """Return the change records with a null key or time, marked as rejected."""
    return reject(
        records_df.where(~has_key_and_time(dimension, feed)),
        get_reject_reason(dimension, feed),
    )


def get_latest_per_load(
    records_df: DataFrame, dimension: Dimension, feed: Feed
) -> DataFrame:
    """Return the latest record per key and load.

    Each key is left with at most one row per load, so a downstream window partitioned by key is
    safe from skew.
    """
    keyed_df = records_df.where(dimension.has_key())
    return greatest_per_key(
        keyed_df, [*dimension.keys, feed.load], quoted_col(feed.sequence)
    )


def prepare_merge_batches(
    records_df: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> ResultWithRejects:
    """Deduplicate with ``get_latest_per_load`` and add ``raw_rows`` and ``superseded`` counts."""
    group_cols = [*dimension.keys, feed.load]
    # A distinct count shuffles twice, so compute it separately from the wide rows.
    counts_df = records_df.groupBy(quoted_cols(group_cols)).agg(
        count("*").alias("raw_rows"),
        (count_distinct(quoted_col(feed.sequence)) - 1).alias("superseded"),
    )
    batches_df = get_latest_per_load(records_df, dimension, feed).join(
        counts_df, group_cols
    )
    return ResultWithRejects(batches_df, get_null_key_rejects(records_df, dimension))
