"""Create a dimension table from a batch, or merge the batch into it."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from dimledger.functions.columns import quoted_col
from dimledger.functions.sizes import estimate_row_bytes
from dimledger.functions.times import infer_timestamp_type
from dimledger.operators.batch import StagedBatch
from dimledger.operators.bookkeeping import ensure_columns
from dimledger.operators.merge import ROWS_UPDATED, Merge
from dimledger.operators.records import RejectedRowsError
from dimledger.sources.table import (
    ACCEPTED,
    ARCHIVE,
    CHANGE_ROWS,
    CLOSED,
    REJECTED,
    ROWS,
    Draft,
    VersionedTable,
)
from dimledger.spec import MergeSpec, Mode

logger = logging.getLogger(__name__)

_LOG_FIELDS = (
    "operation string, scd_type int, mode string, actor string, as_of string, "
    "batch_rows bigint, rejected_rows bigint, stale bigint, inserted bigint, updated bigint, "
    "unchanged bigint, closed bigint, rows_updated bigint, table_rows bigint"
)


def apply_scd(
    spark: SparkSession,
    source_df: DataFrame,
    path: str,
    primary_keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
    scd_type: int = 2,
    effective_date_col: str = "effective_date",
    end_date_col: str = "end_date",
    is_current_col: str = "is_current",
    prev_value_columns: Sequence[str] | None = None,
    audit_columns: bool = True,
    custom_update_condition: str | Column | None = None,
    *,
    as_of: datetime | None = None,
    actor: str | None = None,
    mode: Mode | str = Mode.STANDARD,
    sequence_columns: Sequence[str] | None = None,
    overwrite_columns: Sequence[str] | None = None,
    close_missing: bool = False,
    change_rows: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Create the dimension at ``path`` from ``source_df``, or merge ``source_df`` into it.

    The new state is committed atomically. Batch rows that cannot be merged are quarantined with
    their reject reason in the ``rejected`` dataset. An empty batch leaves an existing table
    unchanged and writes nothing.

    Args:
        spark: The Spark session.
        source_df: New and changed rows. Keys missing from it are not deleted.
        path: The table directory.
        primary_keys: The business key columns.
        update_columns: The columns that are compared and updated. Others are written on insert.
        scd_type: 1 overwrites, 2 keeps versions, 3 keeps previous values.
        effective_date_col: The start column of a Type 2 version.
        end_date_col: The end column of a Type 2 version.
        is_current_col: The current flag column. Type 3 respects it if the table has it.
        prev_value_columns: The Type 3 columns whose previous value is kept in ``prev_<column>``.
        audit_columns: Whether to maintain ``created_at`` and ``updated_at``.
        custom_update_condition: The change detection predicate, over ``target.*`` and ``source.*``.
        as_of: The effective time of the changes; defaults to now. Time columns not yet in the table
            are created as ``timestamp_ntz`` if this is naive, and ``timestamp`` otherwise.
        actor: The name to record in ``created_by`` and ``updated_by``.
        mode: The merge semantics; see ``Mode``.
        sequence_columns: Deduplicate the batch, keeping each key's greatest record by these columns.
        overwrite_columns: Type 2 columns to overwrite in all versions instead of creating a new one.
        close_missing: Treat the Type 2 batch as a full extract and close the keys missing from it.
        change_rows: Also store before and after images in the ``change_rows`` dataset.
        strict: Raise instead of quarantining rejected rows.

    Returns:
        The full table, read back. It has the same columns whether or not the batch was empty.

    Raises:
        ValueError: The arguments conflict or the batch is incompatible with the table.
        RejectedRowsError: ``strict`` is set and some rows cannot be merged.
        ConcurrentWriteError: Another run modified the table concurrently.
    """
    spec = MergeSpec(
        primary_keys,
        update_columns,
        start=effective_date_col,
        end=end_date_col,
        flag=is_current_col,
        scd_type=scd_type,
        previous=prev_value_columns,
        audit=audit_columns,
        actor=actor,
        condition=custom_update_condition,
        mode=mode,
        sequence=sequence_columns,
        overwritten=overwrite_columns,
        close_missing=close_missing,
    )
    table = VersionedTable(spark, path)
    as_of = as_of or datetime.now(timezone.utc)
    create_or_merge(
        table, source_df, spec, as_of, change_rows=change_rows, strict=strict
    )
    return ensure_columns(table.read(), spec, infer_timestamp_type(as_of))


def create_or_merge(
    table: VersionedTable,
    source: DataFrame | StagedBatch,
    spec: MergeSpec,
    as_of: datetime | None = None,
    *,
    change_rows: bool = False,
    strict: bool = False,
    marks: Mapping[str, Any] | None = None,
) -> None:
    """Load a batch like ``apply_scd``, reusing a table and a ``MergeSpec`` across batches.

    ``marks`` checkpoint the caller's progress in the same commit as the rows.
    """
    try:
        draft = stage_batch(
            table, source, spec, as_of, change_rows=change_rows, strict=strict
        )
    except Exception as error:
        logger.error(
            "%s: failed with %s; the table is unchanged",
            table.path,
            type(error).__name__,
        )
        raise
    if draft is not None:
        draft.state.marks |= marks or {}
        draft.commit()


def stage_batch(
    table: VersionedTable,
    source: DataFrame | StagedBatch,
    spec: MergeSpec,
    as_of: datetime | None = None,
    *,
    change_rows: bool = False,
    strict: bool = False,
) -> Draft | None:
    """Write the table's next state without committing. Return None if an empty batch is skipped."""
    as_of = as_of or datetime.now(timezone.utc)
    draft = table.begin()
    archive_df = (
        draft.read(ARCHIVE) if spec.overwritten and draft.has(ARCHIVE) else None
    )
    merge = Merge(read_rows_to_rewrite(draft, spec), source, spec, as_of, archive_df)
    operation = "create" if merge.target is None else "merge"
    logger.info(
        "%s: schemas fit; starting the %s as of %s", table.path, operation, as_of
    )
    draft.state.log |= {
        "operation": operation,
        "scd_type": spec.scd_type,
        "mode": spec.mode.value,
        "actor": spec.actor,
        "as_of": as_of.isoformat(" "),
    }

    if merge.target is None and not spec.is_standard and not spec.sequence:
        # An initial load in classic mode skips key validation, so there is nothing to classify.
        accepted_df, accepted_bytes = merge.source, 0
        write_rows(draft, merge.first_rows(accepted_df), spec)
        draft.state.log |= dict.fromkeys(
            ["batch_rows", "inserted"], draft.row_count(ROWS)
        )
    elif merge.batch.rows == 0 and merge.target is not None:
        logger.warning("%s: the batch is empty; skipping the merge", table.path)
        return None
    else:
        accepted_bytes = _write_classified(draft, merge)
        rejected_count = draft.row_count(REJECTED)
        logger.info(
            "%s: %d rows classified, %d rejected",
            table.path,
            merge.batch.rows,
            rejected_count,
        )
        if strict and rejected_count:
            (folder,) = draft.state.datasets[REJECTED].folders
            raise RejectedRowsError(
                f"{rejected_count} row(s) were rejected; see {table.path}/{folder}."
            )
        accepted_df = draft.read(ACCEPTED)
        if _can_append(draft):
            draft.write(ROWS, merge.inserts(accepted_df), append=True)
        else:
            write_rows(draft, merge.apply(accepted_df, accepted_bytes), spec)
            if archive_df is not None:
                _update_archive(draft, merge, accepted_df, accepted_bytes)

    if change_rows:
        draft.write(CHANGE_ROWS, merge.change_rows(accepted_df, accepted_bytes))
    return draft


def load_log(table: VersionedTable) -> DataFrame:
    """Return one row per batch loaded into the table.

    ``inserted``, ``updated`` and ``unchanged`` count batch rows, ``closed`` the keys missing from a
    full extract, and ``rows_updated`` the stored rows that were updated, corrected or closed.
    ``stale`` counts the ``rejected_rows`` that arrived too late for their key's current version.
    """
    return (
        table.log(_LOG_FIELDS).where(col("operation").isin("create", "merge")).fillna(0)
    )


def read_rows_to_rewrite(draft: Draft, spec: MergeSpec) -> DataFrame | None:
    """Read the stored rows that a merge may change, or return None if there is no table yet."""
    if not draft.has(ROWS):
        return None
    return (
        draft.read(ROWS)
        if _preserves_closed_versions(spec)
        else draft.read(ROWS, CLOSED)
    )


def write_rows(draft: Draft, df: DataFrame, spec: MergeSpec) -> None:
    """Write ``df``, replacing the rows returned by ``read_rows_to_rewrite``."""
    if not _preserves_closed_versions(spec):
        draft.drop(CLOSED)
    if spec.keeps_history:
        draft.write_split(df, spec.is_current(), ROWS, CLOSED, append=[CLOSED])
    else:
        draft.write(ROWS, df)


def _preserves_closed_versions(spec: MergeSpec) -> bool:
    return spec.keeps_history and not spec.overwritten


def _write_classified(draft: Draft, merge: Merge) -> int:
    """Write rejected and accepted rows in one pass, log their counts, return the accepted bytes."""
    classified_df = merge.classify()
    observation = Observation()
    is_accepted = merge.takes_effect()
    is_rejected = merge.is_rejected()
    accepted_bytes = F.sum(when(is_accepted, estimate_row_bytes(classified_df.schema)))
    observed_df = classified_df.observe(
        observation, *merge.counts(), accepted_bytes.alias("accepted_bytes")
    )
    draft.write_split(
        observed_df.where(is_rejected | is_accepted), is_rejected, REJECTED, ACCEPTED
    )
    draft.state.log["batch_rows"] = merge.batch.rows
    draft.state.log |= {name: count or 0 for name, count in observation.get.items()}
    return draft.state.log["accepted_bytes"]


def _update_archive(
    draft: Draft, merge: Merge, accepted_df: DataFrame, accepted_bytes: int
) -> None:
    changed_df = accepted_df.where(quoted_col(ROWS_UPDATED) > 0)
    affected_partitions_df = draft.take_out(
        ARCHIVE, lambda df: merge.join(accepted_bytes)(df, changed_df, "left_semi")
    )
    draft.write(
        ARCHIVE,
        merge.update(affected_partitions_df, accepted_df, accepted_bytes),
        append=True,
    )


def _can_append(draft: Draft) -> bool:
    """Return whether the load can append: no stored row changes and the table owns its files."""
    has_no_updates = draft.state.log["rows_updated"] == 0
    return (
        has_no_updates and draft.has(ROWS) and not draft.state.datasets[ROWS].is_adopted
    )
