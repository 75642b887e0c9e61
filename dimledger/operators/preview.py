"""Preview the changes a batch would make to a table without merging it."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from dimledger.functions.columns import (
    any_of,
    quoted_col,
    quoted_cols,
    require_columns,
    get_column_type,
)
from dimledger.functions.compare import (
    comparable_struct,
    differs,
    differs_ignoring_nulls,
)
from dimledger.operators.merge import Merge
from dimledger.operators.records import filter_unique_key_rows
from dimledger.operators.rules import SOURCE, TARGET
from dimledger.operators.skew import SkewJoin
from dimledger.spec import Dimension, MergeSpec

_ACTIONS = ("inserted", "updated", "unchanged", "not_in_batch", "rejected")


def dry_run(
    target: DataFrame, source: DataFrame, spec: MergeSpec, as_of: datetime
) -> DataFrame:
    """Return the metrics that the merge would log, as a single row; see ``load_log``.

    Uses the same validation and classification as a real merge, for any SCD type, mode and
    condition, but does not write the table.
    """
    merge = Merge(target, source, spec, as_of)
    batch_rows = lit(merge.batch.rows).cast("bigint").alias("batch_rows")
    return merge.classify().agg(batch_rows, *merge.counts())


def detect_changes(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row per changed target row, with a ``<column>_changed`` flag per tracked column.

    ``null_blind_miss`` flags the rows that classic modes miss because all their changes are to or
    from null.
    """
    existing_df = _select_comparison_columns(target, dimension, "table")
    batch_df = _select_comparison_columns(source, dimension, "batch")
    existing_df = existing_df.where(dimension.has_key())

    def compare_tracked_columns(comparator: Callable[..., Column]) -> list[Column]:
        return [
            comparator(
                quoted_col(TARGET, name),
                quoted_col(SOURCE, name),
                get_column_type(target.schema, name),
            )
            for name in dimension.tracked
        ]

    change_flags = compare_tracked_columns(differs)
    detected_by_classic = any_of(compare_tracked_columns(differs_ignoring_nulls))
    unique_df = filter_unique_key_rows(
        batch_df.where(dimension.has_key()), dimension.keys
    )
    join = SkewJoin.salted(existing_df, dimension.keys)
    return (
        join(existing_df.alias(TARGET), unique_df.alias(SOURCE), "inner")
        .where(any_of(change_flags))
        .select(
            *quoted_cols(dimension.keys),
            *[
                flag.alias(f"{name}_changed")
                for name, flag in zip(dimension.tracked, change_flags)
            ],
            (~detected_by_classic.eqNullSafe(True)).alias("null_blind_miss"),
        )
    )


def summarize_merge(
    target: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return ``key_count`` and ``batch_rows`` for each of the five possible actions.

    Batch rows with a null key count as rejected but are excluded from ``key_count``. For a Type 2
    table, pass only its current rows. Both sides are aggregated together to avoid a join: a matched
    key with one batch row is unchanged if and only if the min and max of its rows are equal.
    """
    existing_df = _select_comparison_columns(target, dimension, "table").where(
        dimension.has_key()
    )
    combined_df = existing_df.withColumn("__incoming", lit(False)).union(
        _select_comparison_columns(source, dimension, "batch").withColumn(
            "__incoming", lit(True)
        )
    )
    tracked_values = comparable_struct(combined_df.schema, dimension.tracked)
    incoming_count = count_if("__incoming")
    action = (
        when(~dimension.has_key() | (incoming_count > 1), "rejected")
        .when(incoming_count == 0, "not_in_batch")
        .when(count("*") == 1, "inserted")
        .when(F.min(tracked_values) != F.max(tracked_values), "updated")
        .otherwise("unchanged")
    )

    def build_action_totals(action_name: str) -> Column:
        matches_action = quoted_col("action") == action_name
        return struct(
            lit(action_name).alias("action"),
            count_if(matches_action & dimension.has_key()).alias("key_count"),
            coalesce(
                F.sum(when(matches_action, quoted_col("__incoming"))), lit(0)
            ).alias("batch_rows"),
        )

    return (
        combined_df.groupBy(quoted_cols(dimension.keys))
        .agg(action.alias("action"), incoming_count.alias("__incoming"))
        .agg(array(*map(build_action_totals, _ACTIONS)).alias("__totals"))
        .select(inline("__totals"))
    )


def _select_comparison_columns(
    df: DataFrame, dimension: Dimension, side: str
) -> DataFrame:
    column_names = [*dimension.keys, *dimension.tracked]
    require_columns(df.schema, column_names, side)
    return df.select(quoted_cols(column_names))
