"""Build Type 2 histories ordered by event time rather than load time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, lag, lead, lit, struct, when

from dimledger.functions.columns import (
    filter_names,
    quoted_col,
    quoted_cols,
    struct_of,
    exclude_names,
)
from dimledger.functions.compare import comparable_struct
from dimledger.operators.neighbours import with_neighbour
from dimledger.operators.records import (
    ResultWithRejects,
    greatest_per_key,
    has_key_and_time,
    get_invalid_records,
)
from dimledger.operators.skew import STORED, SkewJoin, Lookup
from dimledger.operators.timeline import Timeline, following, previous, row_number
from dimledger.session import materialize
from dimledger.spec import Dimension, Feed

KNOWN_FROM, KNOWN_TO = "known_from", "known_to"
# DELETES flags a record that deletes its key. ENDED_BY says if an "update" or "delete" ended a version.
DELETES, ENDED_BY = "_deletes", "ended_by"
# SINCE is the time from which a key is rebuilt. OBSOLETE flags a stored version the rebuild invalidates.
SINCE, OBSOLETE = "__since", "__obsolete"


def build_event_time_history(
    records: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> ResultWithRejects:
    """Build one version per change in a key's tracked values, ordered by ``feed.time``.

    Records with the same key and event time are deduplicated, keeping the highest sequence number.
    Each version has its ``version_no`` within the key and the sequence number of its opening record.
    """
    keys, start = dimension.keys, dimension.start
    deduplicate = partial(
        greatest_per_key, keys=[*keys, start], order=quoted_col(feed.sequence)
    )
    timeline = Timeline.of(
        _to_change_events(records, dimension, feed), keys, [start], deduplicate
    )
    versions = (
        _filter_tracked_changes(timeline, dimension)
        .add({dimension.end: following(quoted_col(start)), "version_no": row_number()})
        .rows()
        .withColumn(dimension.flag, quoted_col(dimension.end).isNull())
        .select(
            quoted_cols(
                [
                    *keys,
                    "version_no",
                    feed.sequence,
                    *dimension.tracked,
                    *dimension.validity,
                ]
            )
        )
    )
    return ResultWithRejects(versions, get_invalid_records(records, dimension, feed))


def build_history_with_deletes(
    records: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> DataFrame:
    """Build an event-time history from change records that include deletes, flagged in ``DELETES``.

    A delete closes the open version, if any, and the next non-delete record opens a new one
    regardless of its values. A delete takes precedence over other records with the same event time.
    ``ended_by`` records how each version was closed.
    """
    keys, start = dimension.keys, dimension.start
    deduplicate = partial(
        greatest_per_key, keys=[*keys, start], order=struct_of([DELETES, feed.sequence])
    )
    events = _to_change_events(records, dimension, feed, DELETES)
    timeline = Timeline.of(events, keys, [start], deduplicate, sorts=2)
    return (
        _find_version_starts(timeline, dimension)
        .rows()
        .withColumn(dimension.flag, quoted_col(dimension.end).isNull())
        .select(quoted_cols([*dimension.history_columns, ENDED_BY]))
    )


def revise_history(
    versions: DataFrame,
    records: DataFrame,
    affected_keys: Lookup,
    dimension: Dimension,
    feed: Feed = Feed(),
) -> DataFrame:
    """Incrementally update ``versions`` produced by ``build_history_with_deletes``.

    Each key in ``affected_keys`` is rebuilt from its ``SINCE`` time onward, and ``records`` must
    contain all its records from that time. Non-skewed keys are shuffled only once.

    The result contains every input version, flagged ``OBSOLETE`` if the rebuild invalidates it, plus
    the versions to insert, which have nulls in any extra columns of ``versions``.
    """
    keys = dimension.keys
    start = dimension.start
    since = quoted_col(SINCE)
    is_stored = quoted_col(STORED)
    expiry_cols = filter_names(
        versions.columns, [dimension.end, dimension.flag, ENDED_BY]
    )
    extra_cols = exclude_names(versions.columns, [*dimension.history_columns, ENDED_BY])

    def deduplicate(df: DataFrame) -> DataFrame:
        # The version valid just before ``SINCE`` also acts as an event replacing its key's older records.
        is_baseline = (
            is_stored & quoted_col("__revisable") & (quoted_col(start) < since)
        )
        stored_flags = when(is_baseline, lit([False, True])).otherwise(array(is_stored))
        candidates = (
            df.where(is_stored | (quoted_col(start) >= since))
            .withColumns(
                {
                    "__revisable": is_revisable(dimension),
                    "__ending": struct_of(expiry_cols),
                }
            )
            .withColumn(STORED, explode(stored_flags))
            .drop(SINCE, dimension.flag, ENDED_BY)
        )
        dedup_keys = [*keys, STORED, start, dimension.end]
        return greatest_per_key(
            candidates, dedup_keys, struct_of([DELETES, feed.sequence])
        )

    def diff_versions(df: DataFrame) -> DataFrame:
        expiry_values = {
            n: when(is_stored, quoted_col("__ending", n)).otherwise(quoted_col(n))
            for n in expiry_cols
        }
        content = comparable_struct(versions.schema, [*dimension.tracked, *expiry_cols])
        duplicate_window = Window.partitionBy(*quoted_cols([*keys, start]), content)
        return (
            df.withColumn(dimension.flag, quoted_col(dimension.end).isNull())
            .withColumns(
                expiry_values
                | {name: when(is_stored, quoted_col(name)) for name in extra_cols}
            )
            .withColumn("__single", count("*").over(duplicate_window) == 1)
            .where(is_stored | quoted_col("__single"))
            .withColumn(
                OBSOLETE, is_stored & quoted_col("__revisable") & quoted_col("__single")
            )
            .select(quoted_cols([*versions.columns, OBSOLETE]))
        )

    # Partition stored versions with their key's records, as a separate group, so that they can be
    # compared with the rebuilt versions in the same task.
    stored_df = versions.withColumns({DELETES: lit(False), STORED: lit(True)})
    events = _to_change_events(records, dimension, feed, DELETES).withColumn(
        STORED, lit(False)
    )
    combined_df = events.unionByName(stored_df, allowMissingColumns=True)
    # The join, the deduplication, the windows and the diff each require a sort.
    timeline = Timeline.of(
        combined_df,
        keys,
        [start],
        deduplicate,
        within=[STORED],
        lookup=affected_keys,
        sorts=4,
    )
    return _find_version_starts(timeline, dimension, keep=is_stored).rows(diff_versions)


def is_revisable(dimension: Dimension) -> Column:
    """Return whether records from ``SINCE`` onward can change a version; false if ``SINCE`` is null."""
    start = quoted_col(dimension.start)
    end = quoted_col(dimension.end)
    since = quoted_col(SINCE)
    return since.isNotNull() & start.isNotNull() & (end.isNull() | (end >= since))


def apply_late_arriving_changes(
    history: DataFrame, records: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> ResultWithRejects:
    """Insert change records into ``history`` at their event times, however late they arrive.

    Only keys with a change record are rebuilt, using their stored start times and the records' event
    times. On a tie, a record takes precedence over a stored version. Each version takes its
    untracked columns from its opening row; they are null if that row is a record without them.
    """
    keys = dimension.keys
    start = dimension.start
    columns = quoted_cols(history.columns)
    untracked_cols = exclude_names(
        history.columns, [*dimension.history_columns, feed.sequence]
    )
    new_events = _to_change_events(
        records, dimension, feed, *filter_names(untracked_cols, records.columns)
    )
    affected_keys = Lookup(
        new_events.select(*quoted_cols(keys), lit(True).alias("__touched")).distinct(),
        keys,
    )
    join = SkewJoin.choose(history, keys, affected_keys.bytes)
    stored_df = join(history, affected_keys.rows, "left")
    if not join.broadcast:
        # The join result is read several times below, so materialize it to avoid repeating the shuffle.
        stored_df = materialize(stored_df)

    events = new_events.withColumn("__fresh", lit(True)).unionByName(
        stored_df.where("__touched").drop("__touched", dimension.end, dimension.flag),
        allowMissingColumns=True,
    )
    priority = struct_of(["__fresh", feed.sequence, *dimension.tracked])
    deduplicate = partial(greatest_per_key, keys=[*keys, start], order=priority)
    rebuilt_df = (
        _filter_tracked_changes(
            Timeline.of(events, keys, [start], deduplicate), dimension
        )
        .add({dimension.end: following(quoted_col(start))})
        .rows()
        .withColumn(dimension.flag, quoted_col(dimension.end).isNull())
    )
    result_df = rebuilt_df.select(columns).union(
        stored_df.where(quoted_col("__touched").isNull()).select(columns)
    )
    return ResultWithRejects(result_df, get_invalid_records(records, dimension, feed))


def build_bitemporal_history(
    records: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> ResultWithRejects:
    """Return every version the event-time history has ever contained, with its system-time period.

    The period runs from load ``known_from`` (inclusive) to load ``known_to`` (exclusive), which is
    null until the version is superseded.

    The history is not rebuilt per load. Each record is the effective one for its event time during
    one system-time period. That period is split only when the preceding record changes, which
    determines whether it opens a version, or when the next version start changes, which determines
    that version's end. The cost therefore scales with the number of records, not of loads.
    """
    keys = dimension.keys
    start = dimension.start
    load = quoted_col(feed.load)
    period_cols = (KNOWN_FROM, KNOWN_TO)
    values = comparable_struct(records.schema, dimension.tracked)

    def assign_system_time(df: DataFrame) -> DataFrame:
        # Each window partition (key and event time) has at most one row per load.
        later_records_window = (
            Window.partitionBy(quoted_cols([*keys, start]))
            .orderBy(quoted_col(feed.sequence).desc())
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            greatest_per_key(df, [*keys, start, feed.load], quoted_col(feed.sequence))
            .withColumns(
                {KNOWN_FROM: load, KNOWN_TO: F.min(load).over(later_records_window)}
            )
            .where(
                quoted_col(KNOWN_TO).isNull()
                | (quoted_col(KNOWN_FROM) < quoted_col(KNOWN_TO))
            )
            .select(quoted_cols([*keys, start, *dimension.tracked, *period_cols]))
        )

    timeline = Timeline.of(
        _to_change_events(records, dimension, feed, feed.load),
        keys,
        [start],
        assign_system_time,
    )
    with_previous = with_neighbour(timeline, period_cols, "__before", values)
    version_starts = with_previous.where(~values.eqNullSafe(quoted_col("__before")))
    versions = with_neighbour(
        version_starts, period_cols, dimension.end, quoted_col(start), following=True
    )
    history = versions.rows(partial(_merge_system_time_periods, dimension=dimension))
    return ResultWithRejects(history, get_invalid_records(records, dimension, feed))


def _to_change_events(
    records: DataFrame, dimension: Dimension, feed: Feed, *extra_cols: str
) -> DataFrame:
    """Select the valid records, renaming the event time column to ``dimension.start``."""
    return records.where(has_key_and_time(dimension, feed)).select(
        *quoted_cols([*dimension.keys, feed.sequence, *dimension.tracked, *extra_cols]),
        quoted_col(feed.time).alias(dimension.start),
    )


def _filter_tracked_changes(timeline: Timeline, dimension: Dimension) -> Timeline:
    """Keep each group's first event and every event that changes the tracked values."""
    return _filter_value_changes(
        timeline, comparable_struct(timeline.whole.schema, dimension.tracked)
    )


def _filter_value_changes(
    timeline: Timeline, values: Column, keep: Column | bool = False
) -> Timeline:
    has_changed = ~values.eqNullSafe(quoted_col("__before"))
    return timeline.add({"__before": previous(values)}).where(has_changed | keep)


def _find_version_starts(
    timeline: Timeline, dimension: Dimension, keep: Column | bool = False
) -> Timeline:
    """Return the events that open a version or match ``keep``, with their end time and ``ENDED_BY``."""
    is_delete = quoted_col(DELETES)
    values = comparable_struct(timeline.whole.schema, dimension.tracked)
    change_type = when(is_delete, "delete").otherwise("update")
    return (
        _filter_value_changes(
            timeline, struct(when(~is_delete, values).alias("values")), keep
        )
        .add(
            {
                dimension.end: following(quoted_col(dimension.start)),
                ENDED_BY: following(change_type),
            }
        )
        .where(~is_delete)
    )


def _merge_system_time_periods(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Merge a version's adjacent system-time periods that have the same tracked values and end time."""
    load_window = Window.partitionBy(
        quoted_cols([*dimension.keys, dimension.start])
    ).orderBy(KNOWN_FROM)
    content = comparable_struct(versions.schema, [*dimension.tracked, dimension.end])
    # Two periods merge if their content is equal and one starts at the load where the other ends.
    start_boundary = struct(content, quoted_col(KNOWN_FROM).alias("at"))
    end_boundary = struct(content, quoted_col(KNOWN_TO).alias("at"))
    known_to = when(quoted_col("__ends"), quoted_col(KNOWN_TO)).otherwise(
        lead(KNOWN_TO).over(load_window)
    )
    return (
        versions.withColumns(
            {
                "__begins": ~start_boundary.eqNullSafe(
                    lag(end_boundary).over(load_window)
                ),
                "__ends": ~end_boundary.eqNullSafe(
                    lead(start_boundary).over(load_window)
                ),
            }
        )
        .where(quoted_col("__begins") | quoted_col("__ends"))
        .withColumn(KNOWN_TO, known_to)
        .where("__begins")
        .select(
            *quoted_cols(
                [*dimension.keys, *dimension.tracked, dimension.start, dimension.end]
            ),
            KNOWN_FROM,
            KNOWN_TO,
        )
    )
