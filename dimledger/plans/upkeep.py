"""Table maintenance operations that run between loads.

Each operation starts from the table's latest state, preserves all columns, accounts for the
archive, and commits once, so it cannot overwrite a concurrent load. It writes only the folders
that have to change, and stores closed versions separately from current ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from dimledger.functions.columns import quoted_col, quoted_cols, quoted, get_column_type
from dimledger.operators import history, keys, repair
from dimledger.operators.bookkeeping import assign
from dimledger.operators.records import ResultWithRejects, has_key_and_time, reject
from dimledger.operators.retention import is_closed_by
from dimledger.operators.skew import Lookup
from dimledger.sources.table import (
    ARCHIVE,
    CLOSED,
    HISTORY_DATASETS,
    ROWS,
    Draft,
    VersionedTable,
)
from dimledger.spec import Dimension, Feed

ARCHIVE_YEAR = "archive_year"
STORAGE_TIER = "kept_in"
MERGED_KEYS = "folded"


class ErasureResult(NamedTuple):
    """Row and key counts reported by ``erase_keys``, including archived rows."""

    rows_before: int
    rows_erased: int
    keys_erased: int
    rows_after: int
    keys_after: int


def archive_versions(
    table: VersionedTable, dimension: Dimension, cutoff: datetime
) -> None:
    """Move the versions closed by ``cutoff`` to the archive, which is partitioned by year."""
    draft = table.begin()
    is_archivable = is_closed_by(dimension, cutoff)
    df = draft.read(ROWS, CLOSED)
    year_expr = f"year({quoted(dimension.end)}) AS {ARCHIVE_YEAR}"
    draft.write(ARCHIVE, df.where(is_archivable), append=True, partition_by=year_expr)
    draft.write_split(df.where(~is_archivable), dimension.is_current(), ROWS, CLOSED)
    draft.commit(operation="archive", archived_rows=draft.row_count(ARCHIVE))


def read_with_archive(table: VersionedTable) -> DataFrame:
    """Return all versions, with a ``kept_in`` column set to "live" or "archive"."""
    state = table.state()
    live_df = table.scan(state, ROWS, CLOSED).withColumn(STORAGE_TIER, lit("live"))
    if ARCHIVE not in state.datasets:
        return live_df
    archived_df = table.scan(state, ARCHIVE).withColumn(STORAGE_TIER, lit("archive"))
    return live_df.unionByName(archived_df, allowMissingColumns=True)


def rewrite_history(
    table: VersionedTable,
    dimension: Dimension,
    transform: Callable[[DataFrame, Dimension], ResultWithRejects],
) -> DataFrame:
    """Apply a repair ``transform`` to the live versions and return the committed rows."""
    draft = table.begin()
    return _commit_result(
        draft, dimension, transform(draft.read(ROWS, CLOSED), dimension), "rewrite"
    )


def reopen_frozen_keys(table: VersionedTable, dimension: Dimension) -> DataFrame:
    """Append a current version for each key with only closed versions, and return the table."""
    return _append_and_commit(
        table, partial(repair.reopened_versions, dimension=dimension), "reopen"
    )


def add_placeholders(
    table: VersionedTable,
    dimension: Dimension,
    facts: DataFrame,
    fact_keys: Sequence[str],
) -> DataFrame:
    """Append an inferred member for each key found only in ``facts``, and return the table."""
    build_placeholders = partial(
        repair.placeholders, dimension=dimension, facts=facts, fact_keys=fact_keys
    )
    return repair.mark_inferred(_append_and_commit(table, build_placeholders, "infer"))


def insert_late_changes(
    table: VersionedTable, records: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> DataFrame:
    """Insert late-arriving change records at their event times, and return the table.

    Each affected key's full history is rebuilt, so its archived versions become live again.
    """
    draft = table.begin()
    history_df = draft.read(ROWS, CLOSED)
    if draft.has(ARCHIVE):
        valid_df = records.where(has_key_and_time(dimension, feed))
        affected_keys = Lookup(
            valid_df.select(quoted_cols(dimension.keys)).distinct(), dimension.keys
        )
        history_df = history_df.unionByName(
            _unarchive(draft, affected_keys), allowMissingColumns=True
        )
    result = history.apply_late_arriving_changes(history_df, records, dimension, feed)
    return _commit_result(draft, dimension, result, "splice")


def merge_retired_keys(
    table: VersionedTable,
    dimension: Dimension,
    mapping_df: DataFrame,
    old_key_col: str,
    new_key_col: str,
) -> DataFrame:
    """Merge the histories of retired keys into their surviving keys, and return the table.

    ``mapping_df`` maps each retired key (``old_key_col``) to its replacement (``new_key_col``).
    Keys that lead to a cycle are left unchanged. The replaced versions are quarantined; see
    ``keys.merge_histories``.
    """
    draft, (key_col,) = table.begin(), dimension.keys
    durable_keys = keys.resolve_durable_keys(mapping_df, old_key_col, new_key_col)
    key_groups = Lookup(
        keys.find_durable_key_groups(
            draft.read(*HISTORY_DATASETS), key_col, durable_keys, old_key_col
        ),
        [key_col],
    )
    replaced_df, unaffected_df = key_groups.split(draft.read(ROWS, CLOSED))
    if draft.has(ARCHIVE):
        replaced_df = replaced_df.unionByName(
            _unarchive(draft, key_groups), allowMissingColumns=True
        )
    replaced_df = replaced_df.select(quoted_cols(draft.read(ROWS).columns))
    merged_df = keys.merge_histories(replaced_df, dimension, key_groups)
    result_df = merged_df.unionByName(unaffected_df, allowMissingColumns=True)
    return _commit_result(
        draft,
        dimension,
        ResultWithRejects(result_df, reject(replaced_df, MERGED_KEYS)),
        "fold",
    )


def erase_keys(
    table: VersionedTable,
    key_col: str,
    keys_to_erase: Lookup,
    clear: Sequence[str] = (),
) -> ErasureResult:
    """Delete the rows with the given keys from the table and all its auxiliary datasets.

    The new state is read back and committed only if none of the keys remain. Earlier states and
    adopted files still contain the rows; ``table.expired_folders(keep=1)`` lists the folders to
    delete.

    Args:
        key_col: Name of the table's key column.
        keys_to_erase: Single-column lookup of the distinct keys to erase.
        clear: Columns to set to null, including the key, instead of deleting the rows. Intended
            for fact tables, whose totals must not change.
    """
    draft = table.begin()
    is_erased = quoted_col("__erased")
    flagged_keys_df = keys_to_erase.rows.toDF("__key").withColumn("__erased", lit(True))
    erasure_lookup = Lookup(flagged_keys_df, ["__key"], keys_to_erase.bytes)

    def add_join_key(df: DataFrame) -> DataFrame:
        # Rejected rows may store their key as an unparsed string.
        return df.withColumn(
            "__key", quoted_col(key_col).try_cast(flagged_keys_df.schema[0].dataType)
        )

    def count_rows_and_keys(*dataset_names: str) -> tuple[int, int, int, int]:
        key_counts_df = (
            draft.read(*dataset_names)
            .groupBy(quoted_col(key_col))
            .agg(F.count("*").alias("__rows"))
        )
        totals_df = erasure_lookup.join_even(add_join_key(key_counts_df), "left").agg(
            F.sum("__rows"),
            F.sum(when(is_erased, quoted_col("__rows"))),
            F.count(is_erased),
            F.count(quoted_col(key_col)),
        )
        return tuple(count or 0 for count in totals_df.first())

    counts_before = count_rows_and_keys(*HISTORY_DATASETS)
    dataset_names = [
        name
        for name in draft.state.datasets
        if get_column_type(draft.read(name).schema, key_col)
    ]
    for name in dataset_names:
        rewrite_df = draft.take_out(
            name,
            lambda stored_df: erasure_lookup.join(add_join_key(stored_df), "left_semi"),
        )
        retained_df = erasure_lookup.join(
            add_join_key(rewrite_df), "left" if clear else "left_anti"
        )
        retained_df = (
            assign(retained_df, is_erased, dict.fromkeys(clear, lit(None)))
            if clear
            else retained_df
        )
        draft.write(
            name, retained_df.select(quoted_cols(rewrite_df.columns)), append=True
        )

    rows_after, unerased_count, _, keys_after = count_rows_and_keys(*HISTORY_DATASETS)
    if unerased_count or any(
        count_rows_and_keys(name)[1]
        for name in dataset_names
        if name not in HISTORY_DATASETS
    ):
        raise RuntimeError(f"Rows of erased keys remain in {table.path}.")
    result = ErasureResult(*counts_before[:3], rows_after, keys_after)
    draft.commit(operation="erase", **result._asdict())
    return result


def _append_and_commit(
    table: VersionedTable,
    build_new_rows: Callable[[DataFrame], DataFrame],
    operation: str,
) -> DataFrame:
    draft = table.begin()
    inserted_df = draft.write(
        ROWS, build_new_rows(draft.read(*HISTORY_DATASETS)), append=True
    )
    return table.read(
        draft.commit(operation=operation, inserted=inserted_df.count()).version
    )


def _unarchive(draft: Draft, keys_to_restore: Lookup) -> DataFrame:
    """Remove the versions of the given keys from the archive and return them."""
    rewrite_df = draft.take_out(ARCHIVE, partial(keys_to_restore.join, how="left_semi"))
    restored_df, retained_df = keys_to_restore.split(rewrite_df)
    draft.write(
        ARCHIVE, retained_df.select(quoted_cols(rewrite_df.columns)), append=True
    )
    return restored_df


def _commit_result(
    draft: Draft, dimension: Dimension, result: ResultWithRejects, operation: str
) -> DataFrame:
    draft.write_split(result.rows, dimension.is_current(), ROWS, CLOSED)
    draft.set_aside(result.rejected)
    return draft.table.read(draft.commit(operation=operation).version)
