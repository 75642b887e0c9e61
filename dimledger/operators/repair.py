"""Detect and repair integrity violations in an SCD Type 2 history.

Repairs do not update audit timestamps, so an incremental export does not pick them up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    count,
    count_if,
    explode,
    lit,
    min_by,
    when,
)

from dimledger.functions.columns import (
    filter_names,
    quoted_col,
    quoted_cols,
    struct_of,
    get_column_type,
    exclude_names,
)
from dimledger.functions.compare import is_orderable, min_any_type
from dimledger.functions.times import lower_bound, upper_bound
from dimledger.operators.bookkeeping import (
    INFERRED,
    SOURCE_ROWS,
    UPDATED_AT,
    conform_to_schema,
)
from dimledger.operators.records import (
    NULL_KEY,
    ResultWithRejects,
    greatest_per_key,
    get_null_key_rejects,
    reject,
)
from dimledger.operators.skew import Lookup
from dimledger.operators.timeline import Timeline, following, max_preceding, latest
from dimledger.session import materialize
from dimledger.spec import Dimension

EMPTY_INTERVAL = "empty_interval"
SAME_START = "same_start"


def find_integrity_violations(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per key and type of violation found in its versions.

    ``problem`` is one of "null_key", "no_current", "many_current", "bad_flag" (null or inconsistent
    with the end time), "empty_interval", "overlap" or "gap". Exactly adjacent intervals are valid.
    """
    keys = quoted_cols(dimension.keys)
    has_key = dimension.has_key()
    current_count = count_if(dimension.is_current())
    is_flag_valid = quoted_col(dimension.flag).eqNullSafe(
        quoted_col(dimension.end).isNull()
    )
    row_violations_df = history.groupBy(keys).agg(
        array(
            when(~has_key, NULL_KEY),
            when(has_key & (current_count == 0), "no_current"),
            when(has_key & (current_count > 1), "many_current"),
            when(has_key & ~bool_and(is_flag_valid), "bad_flag"),
            when(has_key & bool_or(dimension.covers_nothing()), EMPTY_INTERVAL),
        ).alias("__problems")
    )
    start = lower_bound(quoted_col(dimension.start))
    max_prior_end = quoted_col("__reach")
    interval_checks = array(
        when(bool_or((quoted_col("__rows") > 1) | (start < max_prior_end)), "overlap"),
        when(bool_or(start > max_prior_end), "gap"),
    )
    timeline = _build_start_timeline(history, dimension)
    interval_violations_df = timeline.rows(
        lambda starts_df: starts_df.groupBy(keys).agg(
            interval_checks.alias("__problems")
        )
    )
    violations_df = row_violations_df.union(interval_violations_df).select(
        *keys, explode("__problems").alias("problem")
    )
    return violations_df.where(quoted_col("problem").isNotNull())


def compact_versions(history: DataFrame, dimension: Dimension) -> ResultWithRejects:
    """Merge adjacent or overlapping versions of a key that have the same tracked values.

    ``source_rows`` counts the input rows in each merged version. Untracked columns come from the
    earliest row, and ``updated_at`` from the most recently written one. Versions are never merged
    across a gap. Rows with a null key or an empty interval are rejected.
    """
    group_cols = [*dimension.keys, *dimension.tracked]
    output_cols = exclude_names(history.columns, [SOURCE_ROWS])
    start = lower_bound(quoted_col(dimension.start))
    max_prior_end = quoted_col("__reach")
    end = _max_end(quoted_col(dimension.end))
    untracked_cols = exclude_names(output_cols, dimension.history_columns)
    audit_aggs = [
        F.max(quoted_col(name)).alias(name)
        for name in filter_names(untracked_cols, [UPDATED_AT])
    ]
    versions_df = history.withColumn(
        "__first", struct_of(exclude_names(untracked_cols, [UPDATED_AT]))
    )
    untracked_agg = min_any_type(
        quoted_col("__first"), get_column_type(versions_df.schema, "__first")
    ).alias("__first")

    def merge_intervals(starts_df: DataFrame) -> DataFrame:
        return starts_df.groupBy(
            *quoted_cols(group_cols),
            quoted_col("__stretch", "time").alias(dimension.start),
        ).agg(
            end.alias(dimension.end),
            end.isNull().alias(dimension.flag),
            F.sum("__rows").alias(SOURCE_ROWS),
            min_by("__first", start).alias("__first"),
            *audit_aggs,
        )

    compacted_df = (
        _build_start_timeline(
            versions_df, dimension, untracked_agg, *audit_aggs, within=dimension.tracked
        )
        .add(
            {
                "__stretch": latest(
                    when(max_prior_end.isNull() | (start > max_prior_end), start)
                )
            }
        )
        .rows(merge_intervals)
        .select("*", "__first.*")
        .select(quoted_cols([*output_cols, SOURCE_ROWS]))
    )
    invalid_df = history.where(~dimension.has_key() | dimension.covers_nothing())
    reason = when(dimension.has_key(), EMPTY_INTERVAL).otherwise(NULL_KEY)
    return ResultWithRejects(compacted_df, reject(invalid_df, reason))


def repair_intervals(history: DataFrame, dimension: Dimension) -> ResultWithRejects:
    """Set each version's end to the next version's start and recompute the current flags.

    Rows with the same start are deduplicated by latest end, then by greatest tracked values, and
    the duplicates are rejected. A key's last version keeps its end unless that would leave its
    interval empty.
    """
    keys = dimension.keys
    end = quoted_col(dimension.end)
    sort_cols = [dimension.start, "__end", *dimension.tracked]
    remaining_cols = exclude_names(history.columns, [*keys, *sort_cols, dimension.end])
    sort_cols += [
        name
        for name in remaining_cols
        if is_orderable(get_column_type(history.schema, name))
    ]
    keyed_df = history.where(dimension.has_key()).withColumn("__end", upper_bound(end))
    start = struct_of([dimension.start])
    ordered_df = materialize(
        Timeline.of(keyed_df, keys, sort_cols).add({"__next": following(start)}).rows()
    )
    is_duplicate = quoted_col("__next").eqNullSafe(start)

    new_end = coalesce(
        quoted_col("__next", dimension.start), when(~dimension.covers_nothing(), end)
    )
    repaired_df = ordered_df.where(~is_duplicate).withColumns(
        {dimension.end: new_end, dimension.flag: new_end.isNull()}
    )
    output_cols = quoted_cols(history.columns)
    duplicates_df = reject(
        ordered_df.where(is_duplicate).select(output_cols), SAME_START
    )
    return ResultWithRejects(
        repaired_df.select(output_cols),
        duplicates_df.union(get_null_key_rejects(history, dimension)),
    )


def reopen_frozen_keys(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the history with the rows from ``reopened_versions`` appended."""
    return history.union(reopened_versions(history, dimension))


def reopened_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a new current version for each key whose versions are all closed.

    Use this to recover a table in which classic Type 2 expired rows without inserting successors.
    The new version copies the last version's data and starts at its end time.
    """
    end = quoted_col(dimension.end)
    has_open_version = bool_or(dimension.is_current() | end.isNull()).alias("__alive")
    sort_key = struct_of([dimension.end, dimension.start, *dimension.tracked])
    latest_df = greatest_per_key(
        history.where(dimension.has_key()), dimension.keys, sort_key, has_open_version
    )
    metadata = {
        dimension.start: end,
        dimension.end: lit(None),
        dimension.flag: lit(True),
    }
    return conform_to_schema(
        latest_df.where(~quoted_col("__alive")), history.schema, metadata
    )


def infer_members(
    history: DataFrame, dimension: Dimension, facts: DataFrame, fact_keys: Sequence[str]
) -> DataFrame:
    """Populate ``is_inferred`` on every row and append ``placeholders`` for unmatched fact keys."""
    return mark_inferred(history).union(
        placeholders(history, dimension, facts, fact_keys)
    )


def mark_inferred(history: DataFrame) -> DataFrame:
    """Default ``is_inferred`` to false if null or missing. Only placeholders store a value."""
    has_inferred_col = get_column_type(history.schema, INFERRED) is not None
    return history.withColumn(
        INFERRED,
        quoted_col(INFERRED).eqNullSafe(True) if has_inferred_col else lit(False),
    )


def placeholders(
    history: DataFrame, dimension: Dimension, facts: DataFrame, fact_keys: Sequence[str]
) -> DataFrame:
    """Build an ``is_inferred`` row with unbounded validity for each fact key not in the history."""
    fact_key_lookup = (
        facts.select(quoted_cols(fact_keys))
        .toDF(*dimension.keys)
        .where(dimension.has_key())
    )
    fact_key_lookup = Lookup(fact_key_lookup.distinct(), dimension.keys)
    existing_keys_df = history.select(quoted_cols(dimension.keys))
    # Prefilter when there are few fact keys, to avoid shuffling all the keys of a large history.
    existing_keys_df = (
        fact_key_lookup.join(existing_keys_df, "left_semi")
        if fact_key_lookup.is_small
        else existing_keys_df
    )
    unmatched_keys_df = fact_key_lookup.rows.join(
        existing_keys_df.distinct(), list(dimension.keys), "left_anti"
    )
    metadata = {dimension.flag: lit(True), INFERRED: lit(True)}
    return conform_to_schema(unmatched_keys_df, mark_inferred(history).schema, metadata)


def _build_start_timeline(
    history: DataFrame,
    dimension: Dimension,
    *extra_aggs: Column,
    within: Sequence[str] = (),
) -> Timeline:
    """Build a timeline of each key's distinct start times, skipping null keys and empty intervals.

    Each start time has a row count (``__rows``), the maximum end time, and any ``extra_aggs``.
    ``__reach`` is the maximum end time of all rows that start earlier and have the same values in
    the ``within`` columns.
    """
    keys = dimension.keys
    end = quoted_col(dimension.end)

    def aggregate_by_start(df: DataFrame) -> DataFrame:
        return df.groupBy(quoted_cols([*keys, *within, dimension.start])).agg(
            count("*").alias("__rows"), _max_end(end).alias(dimension.end), *extra_aggs
        )

    valid_df = history.where(dimension.has_key() & ~dimension.covers_nothing())
    timeline = Timeline.of(
        valid_df, keys, [dimension.start], aggregate_by_start, within
    )
    return timeline.add({"__reach": max_preceding(upper_bound(end))})


def _max_end(end: Column) -> Column:
    """Return the maximum end time, treating null (open-ended) as the greatest value."""
    return when(count(end) == count("*"), F.max(end))
