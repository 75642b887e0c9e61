"""Views of a dimension: current state, point-in-time snapshots, period diffs and change logs.

Stored histories may contain duplicates, overlaps and multiple current rows per key. Conflicts are
resolved by the latest start and then the greatest tracked values, so results are deterministic.
Rows with a null key identify no entity and are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from dimledger.functions.columns import quoted_col, quoted_cols, struct_of
from dimledger.functions.times import timestamp_literal
from dimledger.operators.bookkeeping import CREATED_AT, UPDATED_AT
from dimledger.operators.records import greatest_per_key
from dimledger.operators.skew import Lookup
from dimledger.operators.timeline import Timeline, previous
from dimledger.spec import PREVIOUS_PREFIX, Dimension


def get_current_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per key that has a current version, with a ``current_rows`` count."""
    current_versions = _select_keyed_versions(
        history.where(dimension.is_current()), dimension
    )
    row_count = count("*").alias("current_rows")
    return greatest_per_key(
        current_versions, dimension.keys, dimension.version(), row_count
    )


def as_of(history: DataFrame, dimension: Dimension, timestamp: datetime) -> DataFrame:
    """Return one row per key that has a version in effect at ``timestamp``."""
    effective_versions = _select_keyed_versions(
        history.where(dimension.covers(timestamp_literal(timestamp))), dimension
    )
    return greatest_per_key(effective_versions, dimension.keys, dimension.version())


def with_current_values(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Add each key's current tracked values to every stored row, as ``current_<column>``.

    This is the Type 6 view of a history. Computing it on read means a load does not have to rewrite
    all old versions of the keys it changes.
    """
    current_values = get_current_versions(history, dimension).select(
        *quoted_cols(dimension.keys),
        *[quoted_col(name).alias(f"current_{name}") for name in dimension.tracked],
    )
    return Lookup(current_values, dimension.keys).join(history, "left")


def diff_period(
    history: DataFrame, dimension: Dimension, since: datetime, until: datetime
) -> DataFrame:
    """Return the keys whose state differs between ``since`` and ``until``, with both states."""
    valid_at_start = dimension.covers(timestamp_literal(since))
    valid_at_end = dimension.covers(timestamp_literal(until))

    def get_state(is_valid: Column) -> Column:
        return max_by(dimension.values(), when(is_valid, dimension.version()))

    states = (
        history.where(dimension.has_key() & (valid_at_start | valid_at_end))
        .groupBy(quoted_cols(dimension.keys))
        .agg(
            get_state(valid_at_start).alias("__old"),
            get_state(valid_at_end).alias("__new"),
        )
    )
    return classify_net_changes(
        states, dimension.keys, dimension, quoted_col("__old"), quoted_col("__new")
    )


def classify_net_changes(
    states: DataFrame,
    passthrough_columns: Sequence[str],
    dimension: Dimension,
    old: Column,
    new: Column,
) -> DataFrame:
    """Return rows whose ``old`` and ``new`` tracked values differ, as added, removed or changed.

    A null struct means the key did not exist in that state.
    """
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return states.where(~old.eqNullSafe(new)).select(
        *quoted_cols(passthrough_columns),
        change_type.alias("change_type"),
        *[old[name].alias(f"old_{name}") for name in dimension.tracked],
        *[new[name].alias(f"new_{name}") for name in dimension.tracked],
    )


def build_change_log(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and changed column, with the old and new values as strings."""
    keys = dimension.keys
    deduplicate_by_start = partial(
        greatest_per_key, keys=[*keys, dimension.start], order=dimension.values()
    )
    column_diffs = [
        struct(
            lit(name).alias("column_name"),
            quoted_col("__before", name).cast("string").alias("old_value"),
            quoted_col(name).cast("string").alias("new_value"),
            quoted_col("__before", name).eqNullSafe(quoted_col(name)).alias("__same"),
        )
        for name in dimension.tracked
    ]
    return (
        Timeline.of(
            _select_keyed_versions(history, dimension),
            keys,
            [dimension.start],
            deduplicate_by_start,
        )
        .add({"__before": previous(dimension.values())})
        .where(quoted_col("__before").isNotNull())
        .rows()
        .select(*quoted_cols([*keys, dimension.start]), inline(array(*column_diffs)))
        .where(~quoted_col("__same"))
        .drop("__same")
    )


def to_type3(
    history: DataFrame, dimension: Dimension, prev_value_columns: Sequence[str]
) -> DataFrame:
    """Return each key's latest values and the last different value of its ``prev_value_columns``.

    That value is in ``prev_<column>``, and the time it was replaced in ``<column>_changed_at``.
    """
    keys = dimension.keys
    order = [dimension.start, *dimension.tracked]

    def get_last_change(name: str) -> Column:
        old_value = quoted_col("__before", name)
        has_changed = quoted_col("__before").isNotNull() & ~old_value.eqNullSafe(
            quoted_col(name)
        )
        change = struct(old_value.alias("old"), quoted_col(dimension.start).alias("at"))
        return max_by(change, when(has_changed, dimension.version()))

    def aggregate_by_key(versions: DataFrame) -> DataFrame:
        return versions.groupBy(quoted_cols(keys)).agg(
            *[
                F.max(dimension.version())[name].alias(name)
                for name in dimension.tracked
            ],
            *[
                get_last_change(name)["old"].alias(PREVIOUS_PREFIX + name)
                for name in prev_value_columns
            ],
            *[
                get_last_change(name)["at"].alias(f"{name}_changed_at")
                for name in prev_value_columns
            ],
        )

    return (
        Timeline.of(_select_keyed_versions(history, dimension), keys, order)
        .add({"__before": previous(struct_of(prev_value_columns))})
        .rows(aggregate_by_key)
    )


def get_rows_written_since(df: DataFrame, watermark: datetime) -> DataFrame:
    """Return rows created or updated after ``watermark``, with ``touched_at`` and ``change_type``."""
    created_at = quoted_col(CREATED_AT)
    updated_at = quoted_col(UPDATED_AT)
    cutoff = timestamp_literal(watermark)
    # Two simple predicates are pushed down to the Parquet scan; one on their maximum would not be.
    return df.where((created_at > cutoff) | (updated_at > cutoff)).withColumns(
        {
            "touched_at": greatest(created_at, updated_at),
            "change_type": when(created_at > cutoff, "inserted").otherwise("updated"),
        }
    )


def _select_keyed_versions(history: DataFrame, dimension: Dimension) -> DataFrame:
    columns = [*dimension.keys, *dimension.tracked, dimension.start]
    return history.where(dimension.has_key()).select(quoted_cols(columns))
