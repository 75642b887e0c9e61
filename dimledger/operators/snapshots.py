"""Derive changes from a source that only provides full snapshots.

Each snapshot is first deduplicated to one row per key. The rows per key are then bounded by the
number of snapshots, so a plain window partitioned by key is safe from skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    get,
    inline,
    lag,
    lead,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from dimledger.functions.columns import quoted_col, quoted_cols
from dimledger.operators.records import greatest_per_key
from dimledger.operators.skew import Lookup
from dimledger.operators.views import classify_net_changes
from dimledger.spec import Dimension


def build_history_from_snapshots(
    snapshots_df: DataFrame, dimension: Dimension, time_col: str
) -> DataFrame:
    """Build one version per run of consecutive snapshots in which a key has the same values.

    A version ends at the first snapshot where the key changes or is missing, so absences leave gaps.
    """
    window = _snapshot_window(dimension, time_col)
    is_new_version = ~quoted_col("__old").eqNullSafe(dimension.values())
    end = max_by("__next_extract", quoted_col(time_col))
    return (
        _with_previous_snapshot_values(snapshots_df, dimension, time_col)
        .withColumn(
            dimension.start,
            F.max(when(is_new_version, quoted_col(time_col))).over(window),
        )
        .groupBy(quoted_cols([*dimension.keys, *dimension.tracked, dimension.start]))
        .agg(end.alias(dimension.end), end.isNull().alias(dimension.flag))
    )


def diff_snapshots(
    snapshots_df: DataFrame, dimension: Dimension, time_col: str
) -> DataFrame:
    """Return keys added, changed or removed between consecutive snapshots, with old and new values."""
    values = dimension.values()
    next_snapshot_time = quoted_col("__next_extract")
    in_next_snapshot = (
        lead(quoted_col(time_col))
        .over(_snapshot_window(dimension, time_col))
        .eqNullSafe(next_snapshot_time)
    )

    def build_transition(timestamp: Column, old: Column, new: Column) -> Column:
        return struct(timestamp.alias(time_col), old.alias("__old"), new.alias("__new"))

    # Each row emits a transition for its own snapshot, plus a removal if the next one lacks the key.
    transitions = array(
        build_transition(
            when(~quoted_col("__is_first"), quoted_col(time_col)),
            quoted_col("__old"),
            values,
        ),
        build_transition(
            when(~quoted_col("__seen_next"), next_snapshot_time), values, lit(None)
        ),
    )
    transitions_df = (
        _with_previous_snapshot_values(snapshots_df, dimension, time_col)
        .withColumn("__seen_next", in_next_snapshot)
        .select(*quoted_cols(dimension.keys), inline(transitions))
        .where(quoted_col(time_col).isNotNull())
    )
    return classify_net_changes(
        transitions_df,
        [time_col, *dimension.keys],
        dimension,
        quoted_col("__old"),
        quoted_col("__new"),
    )


def find_key_removals(
    snapshots_df: DataFrame, dimension: Dimension, time_col: str
) -> DataFrame:
    """Return one row per removal, with the key and the time of the first snapshot missing it."""
    snapshot_keys_df = (
        snapshots_df.where(dimension.has_key())
        .select(quoted_cols([*dimension.keys, time_col]))
        .distinct()
    )
    next_seen_time = lead(quoted_col(time_col)).over(
        _snapshot_window(dimension, time_col)
    )
    return (
        Lookup(_build_snapshot_calendar(snapshots_df, time_col), [time_col])
        .join(snapshot_keys_df, "inner")
        .withColumn("__stays", next_seen_time.eqNullSafe(quoted_col("__next_extract")))
        .where(~quoted_col("__stays"))
        .select(
            *quoted_cols(dimension.keys), quoted_col("__next_extract").alias(time_col)
        )
    )


def find_removed_keys(
    snapshots_df: DataFrame, dimension: Dimension, time_col: str
) -> DataFrame:
    """Return the keys that appear in an earlier snapshot but not in the latest one."""
    latest_snapshot_time = snapshots_df.select(F.max(quoted_col(time_col))).scalar()
    keyed_df = snapshots_df.where(dimension.has_key())
    last_seen_df = keyed_df.groupBy(quoted_cols(dimension.keys)).agg(
        F.max(quoted_col(time_col)).alias("__last_seen")
    )
    return last_seen_df.where(quoted_col("__last_seen") < latest_snapshot_time).drop(
        "__last_seen"
    )


def _with_previous_snapshot_values(
    snapshots_df: DataFrame, dimension: Dimension, time_col: str
) -> DataFrame:
    """Deduplicate by key and snapshot, and add the previous snapshot's values, if any, as ``__old``.

    Among duplicates, the row with the greatest tracked values is kept.
    """
    keyed_df = snapshots_df.where(dimension.has_key())
    keyed_df = keyed_df.select(
        quoted_cols([*dimension.keys, time_col, *dimension.tracked])
    )
    deduplicated_df = greatest_per_key(
        keyed_df, [*dimension.keys, time_col], dimension.values()
    )
    window = _snapshot_window(dimension, time_col)
    is_consecutive = lag("__next_extract").over(window) == quoted_col(time_col)
    return (
        Lookup(_build_snapshot_calendar(snapshots_df, time_col), [time_col])
        .join(deduplicated_df, "inner")
        .withColumn("__old", when(is_consecutive, lag(dimension.values()).over(window)))
    )


def _build_snapshot_calendar(snapshots_df: DataFrame, time_col: str) -> DataFrame:
    """Return one row per snapshot time, with the next time (``__next_extract``) and ``__is_first``."""
    return (
        snapshots_df.agg(sort_array(collect_set(quoted_col(time_col))).alias("times"))
        .select("times", posexplode("times").alias("position", "time"))
        .select(
            quoted_col("time").alias(time_col),
            get("times", quoted_col("position") + 1).alias("__next_extract"),
            (quoted_col("position") == 0).alias("__is_first"),
        )
    )


def _snapshot_window(dimension: Dimension, time_col: str) -> WindowSpec:
    return Window.partitionBy(quoted_cols(dimension.keys)).orderBy(quoted_col(time_col))
