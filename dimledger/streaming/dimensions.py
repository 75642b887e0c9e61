"""Sinks that maintain an SCD Type 1, 2 or 3 dimension from a stream of change records.

They store each record's key and tracked columns, and drop the rest.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, when

from dimledger.functions.columns import quoted_col, quoted_cols
from dimledger.functions.sizes import estimate_row_bytes
from dimledger.functions.times import month_key_sql
from dimledger.operators.backfill import backfill_overwrites
from dimledger.operators.history import (
    DELETES,
    ENDED_BY,
    OBSOLETE,
    SINCE,
    build_history_with_deletes,
    is_revisable,
    revise_history,
)
from dimledger.operators.records import has_key_and_time, get_invalid_records
from dimledger.operators.skew import Lookup
from dimledger.plans.load import stage_batch
from dimledger.plans.series import get_load_times
from dimledger.session import materialize, materialize_and_measure
from dimledger.sources.table import (
    CLOSED,
    HISTORY_DATASETS,
    FOLDER,
    ROWS,
    Draft,
    VersionedTable,
)
from dimledger.spec import Dimension, Feed, MergeSpec
from dimledger.streaming.runner import Sink

# Dataset that stores every valid record received by a Type 2 stream.
RECORDS = "records"

_LAST_LOAD = "last_load"
_MONTH = "dimledger_month"


def latest_values_sink(dimension: Dimension, feed: Feed = Feed()) -> Sink:
    """Return a Type 1 sink that keeps the record with the latest change time for each key.

    Records may arrive out of order. The table stores the latest record's change time and sequence
    number, so an older record that arrives late cannot overwrite it.
    """
    order_cols = [feed.time, feed.sequence]
    spec = MergeSpec(
        dimension.keys,
        [*dimension.tracked, *order_cols],
        scd_type=1,
        audit=False,
        sequence=order_cols,
    )

    def sink(table: VersionedTable, batch_df: DataFrame) -> Draft | None:
        return stage_batch(
            table, batch_df.select(quoted_cols([*spec.keys, *spec.tracked])), spec
        )

    return sink


def event_time_history_sink(
    dimension: Dimension, feed: Feed = Feed(), deletes_when: Column | str | None = None
) -> Sink:
    """Return a Type 2 sink that builds history by change time, regardless of arrival order.

    Each micro-batch rebuilds an affected key only from its earliest new record onward. Closed
    versions are appended, partitioned by end month, and a partition folder is rewritten only if a
    late record actually changes one of its versions.

    The change records are stored alongside the history, also partitioned by month. A record that
    was a no-op on arrival, such as a delete for an unseen key, takes effect once a late record is
    inserted just before it.

    Args:
        deletes_when: Condition that identifies delete records. If set, the table includes an
            ``ended_by`` column.
    """
    columns = [
        *dimension.history_columns,
        *([] if deletes_when is None else [ENDED_BY]),
    ]

    def sink(table: VersionedTable, batch_df: DataFrame) -> Draft:
        draft = table.begin()
        if draft.has(ROWS) and not draft.has(RECORDS):
            raise ValueError(
                f"The history at {table.path} has no records to be rebuilt from."
            )
        is_delete = (
            expr(deletes_when) if isinstance(deletes_when, str) else lit(deletes_when)
        )
        changes_df = batch_df.select(
            *quoted_cols(
                [feed.sequence, feed.time, *dimension.keys, *dimension.tracked]
            ),
            is_delete.eqNullSafe(True).alias(DELETES),
        )
        draft.set_aside(get_invalid_records(changes_df, dimension, feed))
        valid_df = changes_df.where(has_key_and_time(dimension, feed))
        month_expr = _month_partition_expr(changes_df, feed.time)
        new_records_df = draft.write(
            RECORDS, valid_df, append=True, partition_by=month_expr, rereadable=True
        )
        if draft.has(ROWS):
            appends = _rebuild_affected_partitions(
                draft, new_records_df, dimension, feed, columns
            )
        else:
            history_df = build_history_with_deletes(
                new_records_df, dimension, feed
            ).select(quoted_cols(columns))
            appends = _by_dataset(materialize(history_df), dimension)
        for dataset, df in appends.items():
            month_expr = (
                _month_partition_expr(df, dimension.end) if dataset == CLOSED else None
            )
            draft.write(
                dataset, df, append=True, partition_by=month_expr, rereadable=True
            )
        return draft

    return sink


def ordered_loads_sink(
    spec: MergeSpec, feed: Feed = Feed(), moved_at: str | None = None
) -> Sink:
    """Return a Type 1 or Type 3 sink for complete loads that arrive in order.

    A micro-batch may contain several loads. The stream fails if a load is not newer than the last
    one applied, because it would corrupt the previous values.
    """
    stored_cols = [*spec.keys, *spec.compared]

    def sink(table: VersionedTable, batch_df: DataFrame) -> Draft:
        draft = table.begin()
        _advance_last_load(draft, get_load_times(batch_df, feed))
        target_df = draft.read(ROWS) if draft.has(ROWS) else None
        records_df = batch_df.select(
            quoted_cols([feed.sequence, feed.load, *stored_cols])
        )
        result = backfill_overwrites(target_df, records_df, spec, feed, moved_at)
        draft.write(ROWS, result.rows)
        draft.set_aside(result.rejected)
        return draft

    return sink


def _rebuild_affected_partitions(
    draft: Draft,
    new_records_df: DataFrame,
    dimension: Dimension,
    feed: Feed,
    columns: list[str],
) -> dict[str, DataFrame]:
    """Remove folders invalidated by the new records and return the rows to append per dataset."""
    keys = dimension.keys
    folder_col = quoted_col(FOLDER)
    is_obsolete = quoted_col(OBSOLETE)
    earliest_df = new_records_df.groupBy(quoted_cols(keys)).agg(
        F.min(quoted_col(feed.time)).alias(SINCE)
    )
    earliest_df, key_metrics = materialize_and_measure(
        earliest_df,
        bytes=F.sum(estimate_row_bytes(earliest_df.schema)),
        month=F.min(expr(month_key_sql(earliest_df.schema, "__since"))),
    )
    affected_keys = Lookup(earliest_df, keys, key_metrics["bytes"])
    partition_filter = _month_partition_filter(key_metrics["month"])

    def join_and_filter(df: DataFrame, condition: Column) -> DataFrame:
        return affected_keys.join_even(df, "left").where(condition).drop(SINCE)

    history_df = draft.read_with_folder(*HISTORY_DATASETS, **partition_filter).select(
        quoted_cols([*columns, FOLDER])
    )
    records_df = draft.read(RECORDS, **partition_filter)
    # Filtering out rows that cannot change is only worthwhile if it needs no extra shuffle.
    if affected_keys.is_small:
        history_df = join_and_filter(history_df, is_revisable(dimension))
        records_df = join_and_filter(
            records_df, quoted_col(feed.time) >= quoted_col(SINCE)
        )
    valid_df, revision_metrics = materialize_and_measure(
        revise_history(history_df, records_df, affected_keys, dimension, feed),
        keep=~is_obsolete,
        folders=collect_set(when(is_obsolete, folder_col)),
    )

    appends = _by_dataset(
        valid_df.where(folder_col.isNull()).select(quoted_cols(columns)), dimension
    )
    for dataset in filter(draft.has, HISTORY_DATASETS):
        stale_folders = sorted(
            set(revision_metrics["folders"]).intersection(
                draft.state.datasets[dataset].folders
            )
        )
        if not stale_folders:
            continue
        removed_df = draft.take_folders(dataset, stale_folders)
        retained_df = valid_df.where(folder_col.isin(stale_folders)).select(
            quoted_cols(columns)
        )
        if affected_keys.is_small:
            unaffected_df = join_and_filter(removed_df, ~is_revisable(dimension))
            retained_df = retained_df.union(unaffected_df.select(quoted_cols(columns)))
        appends[dataset] = (
            retained_df.union(appends[dataset]) if dataset in appends else retained_df
        )
    return appends


def _by_dataset(versions: DataFrame, dimension: Dimension) -> dict[str, DataFrame]:
    is_current = dimension.is_current()
    return {ROWS: versions.where(is_current), CLOSED: versions.where(~is_current)}


def _month_partition_expr(df: DataFrame, time_col: str) -> str:
    return f"{month_key_sql(df.schema, time_col)} AS {_MONTH}"


def _month_partition_filter(start_month: int) -> dict[str, Callable[[int], bool]]:
    return {_MONTH: lambda month: month >= start_month}


def _advance_last_load(draft: Draft, loads: list[datetime]) -> None:
    """Check that ``loads`` are newer than the last applied load and advance the high-water mark."""
    if not loads:
        return
    last_load = draft.state.marks.get(_LAST_LOAD)
    if last_load and loads[0] <= datetime.fromisoformat(last_load):
        raise ValueError(
            f"The load of {loads[0]} has arrived after that of {last_load}."
        )
    draft.state.marks[_LAST_LOAD] = loads[-1].isoformat(" ")
