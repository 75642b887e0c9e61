"""Apply the loads of a feed in order, each exactly once.

A load's rows, its log entry and the list of applied loads are committed atomically. A run can
therefore fail at any point, and the next run resumes from the first load missing from that list.
"""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from dimledger.functions.columns import (
    any_of,
    quoted_col,
    get_column_type,
    exclude_names,
)
from dimledger.functions.times import normalize_collected_timestamp, timestamp_literal
from dimledger.operators.backfill import backfill_history, backfill_overwrites
from dimledger.operators.batch import StagedBatch
from dimledger.operators.retention import is_affected_by_rollback, roll_back
from dimledger.plans.load import (
    create_or_merge,
    read_rows_to_rewrite,
    stage_batch,
    write_rows,
)
from dimledger.sources.table import (
    ARCHIVE,
    CLOSED,
    ROWS,
    ConcurrentWriteError,
    VersionedTable,
)
from dimledger.spec import Dimension, Feed, MergeSpec

logger = logging.getLogger(__name__)

_APPLIED, _HELD = "applied_loads", "held_loads"


def apply_loads(
    table: VersionedTable, records: DataFrame, spec: MergeSpec, feed: Feed = Feed()
) -> None:
    """Merge each pending load in ``records`` into the table, with one commit per load."""
    for load_at, batch in _get_pending_batches(table, records, spec, feed):
        _apply_load(table, batch, spec, load_at)
    if not table.exists():
        now = normalize_collected_timestamp(
            datetime.now(), get_column_type(records.schema, feed.load)
        )
        create_or_merge(table, _drop_feed_columns(records, spec, feed), spec, now)


def backfill_loads(
    table: VersionedTable,
    records: DataFrame,
    spec: MergeSpec,
    feed: Feed = Feed(),
    held: DataFrame | None = None,
) -> None:
    """Produce the same rows as ``apply_loads`` in a single table pass and a single commit.

    ``held`` contains the records of entire loads that the caller has already rejected. They are
    quarantined with the other rejected rows, and only by the first run that holds each load.
    """
    draft = table.begin()
    pending = get_pending_loads(table, records, feed)
    applied = applied_loads(table)
    previously_held = held_loads(table)
    held_load_times = [] if held is None else get_load_times(held, feed)
    newly_held = sorted(set(held_load_times) - {*applied, *previously_held})
    rejected_dfs = []
    if pending or not table.exists():
        records = (
            records.where(quoted_col(feed.load) >= timestamp_literal(pending[0]))
            if pending
            else records
        )
        backfill_fn = backfill_history if spec.scd_type == 2 else backfill_overwrites
        merged_df, rejected_df = backfill_fn(
            read_rows_to_rewrite(draft, spec), records, spec, feed
        )
        write_rows(draft, merged_df, spec)
        rejected_dfs.append(rejected_df)
    if newly_held:
        rejected_dfs.append(
            held.where(
                any_of(
                    quoted_col(feed.load) == timestamp_literal(ts) for ts in newly_held
                )
            )
        )
    if rejected_dfs:
        draft.set_aside(reduce(DataFrame.unionByName, rejected_dfs))
        draft.state.marks |= _as_marks([*applied, *pending])
        draft.state.marks |= _as_marks([*previously_held, *newly_held], _HELD)
        draft.commit(
            operation="backfill", loads=len(pending), held_loads=len(newly_held)
        )


def undo_loads(
    table: VersionedTable, dimension: Dimension, after: datetime
) -> DataFrame:
    """Roll back a Type 2 table and return it. Loads later than ``after`` become pending again.

    The archive is rolled back in the same commit, and reopened versions are moved out of it.
    Folders of closed and archived versions that the rollback does not affect are not rewritten.
    """
    draft = table.begin()
    is_affected = is_affected_by_rollback(dimension, after)
    df = draft.read(ROWS)
    for name in filter(draft.has, (CLOSED, ARCHIVE)):
        rewrite_df = draft.take_out(
            name, lambda stored_df: stored_df.where(is_affected)
        )
        if name == ARCHIVE:
            draft.write(ARCHIVE, rewrite_df.where(~is_affected), append=True)
            rewrite_df = rewrite_df.where(is_affected)
        df = df.unionByName(rewrite_df, allowMissingColumns=True)
    df = roll_back(df, dimension, after)
    draft.write_split(df, dimension.is_current(), ROWS, CLOSED, append=[CLOSED])
    draft.state.marks |= _as_marks([ts for ts in applied_loads(table) if ts <= after])
    state = draft.commit(
        operation="rollback",
        as_of=after.isoformat(" "),
        archived_rows=draft.row_count(ARCHIVE),
    )
    return table.read(state.version)


def simulate_crash_before_commit(
    table: VersionedTable,
    records: DataFrame,
    spec: MergeSpec,
    feed: Feed = Feed(),
    completed: int | None = None,
) -> None:
    """Simulate a run that crashes between a write and its commit, to test recovery.

    Applies ``completed`` loads (half by default), then writes the next one without committing it.
    """
    batches = _get_pending_batches(table, records, spec, feed)
    completed = len(batches) // 2 if completed is None else completed
    for load_at, batch in batches[:completed]:
        _apply_load(table, batch, spec, load_at)
    if completed < len(batches):
        load_at, batch = batches[completed]
        stage_batch(table, batch, spec, load_at)
        logger.warning(
            "%s: stopped with the load of %s unfinished", table.path, load_at
        )


def applied_loads(table: VersionedTable) -> list[datetime]:
    """Return the timestamps of the loads applied to the table, oldest first."""
    return [
        datetime.fromisoformat(text) for text in table.state().marks.get(_APPLIED, [])
    ]


def held_loads(table: VersionedTable) -> list[datetime]:
    """Return the timestamps of the loads that a backfill has quarantined in full."""
    return [datetime.fromisoformat(text) for text in table.state().marks.get(_HELD, [])]


def get_pending_loads(
    table: VersionedTable, records: DataFrame, feed: Feed = Feed()
) -> list[datetime]:
    """Return the timestamps of the loads in ``records`` not yet applied, oldest first."""
    applied = set(applied_loads(table))
    pending = [
        load_at for load_at in get_load_times(records, feed) if load_at not in applied
    ]
    logger.info(
        "%s: %d load(s) applied before, %d pending",
        table.path,
        len(applied),
        len(pending),
    )
    if pending and applied and pending[0] < max(applied):
        raise ValueError(
            f"The load of {pending[0]} is older than that of {max(applied)}, which is applied."
        )
    return pending


def get_load_times(records: DataFrame, feed: Feed = Feed()) -> list[datetime]:
    """Return the sorted, distinct load timestamps. Only one value per load is collected."""
    load_times = [
        row[0] for row in records.select(quoted_col(feed.load)).distinct().collect()
    ]
    if None in load_times:
        raise ValueError(f"Some records have no {feed.load}.")
    return sorted(
        normalize_collected_timestamp(ts, get_column_type(records.schema, feed.load))
        for ts in load_times
    )


def _get_pending_batches(
    table: VersionedTable, records: DataFrame, spec: MergeSpec, feed: Feed
) -> list[tuple[datetime, DataFrame | StagedBatch]]:
    """Return a (timestamp, batch) pair for each pending load."""
    pending = get_pending_loads(table, records, feed)
    load_col = quoted_col(feed.load)
    if len(pending) < 2:
        return [
            (
                ts,
                _drop_feed_columns(
                    records.where(load_col == timestamp_literal(ts)), spec, feed
                ),
            )
            for ts in pending
        ]
    backlog_df = records.where(load_col >= timestamp_literal(pending[0]))
    batches = StagedBatch.of_each_load(
        backlog_df, spec, feed.load, _drop_feed_columns(records, spec, feed).columns
    )
    return [(ts, batches[ts]) for ts in pending]


def _apply_load(
    table: VersionedTable,
    batch: DataFrame | StagedBatch,
    spec: MergeSpec,
    load_at: datetime,
) -> None:
    applied = applied_loads(table)
    if load_at in applied:
        raise ConcurrentWriteError(
            f"Another run has applied the load of {load_at} to {table.path}."
        )
    create_or_merge(table, batch, spec, load_at, marks=_as_marks([*applied, load_at]))


def _as_marks(load_times: list[datetime], name: str = _APPLIED) -> dict[str, list[str]]:
    return {name: [ts.isoformat(" ") for ts in load_times]}


def _drop_feed_columns(records: DataFrame, spec: MergeSpec, feed: Feed) -> DataFrame:
    return records.drop(*exclude_names(feed.columns, [*spec.sequence, *spec.tracked]))
