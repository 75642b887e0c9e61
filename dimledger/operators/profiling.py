"""Profile changes to tracked columns across loads and detect anomalous loads."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_if,
    inline,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from dimledger.functions.columns import (
    any_of,
    quoted_col,
    quoted_cols,
    struct_of,
    get_column_type,
)
from dimledger.functions.compare import differs_ignoring_nulls
from dimledger.functions.times import normalize_collected_timestamp, timestamp_literal
from dimledger.operators.records import greatest_per_key, reject
from dimledger.session import materialize
from dimledger.spec import Dimension, Feed

logger = logging.getLogger(__name__)

SUSPICIOUS_LOAD = "suspicious_load"


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for flagging a load's rate as anomalous. All three must be exceeded.

    Attributes:
        z_score: Standard errors above the baseline rate. Prevents false positives on small loads.
        odds_ratio: Multiple of the baseline odds. Prevents alerts on slight drift in large loads.
            Unlike a multiple of the rate, it can be reached however high the baseline rate is.
        margin: Minimum rate increase, as a fraction of all keys, required to quarantine a load.
    """

    z_score: float = 4.0
    odds_ratio: float = 3.0
    margin: float = 0.02


class ScreeningResult(NamedTuple):
    """An anomaly report per load and column, with the released and quarantined records."""

    report: DataFrame
    released: DataFrame
    held: DataFrame


def profile_column_changes(
    records_df: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> DataFrame:
    """Return key counts for each load and tracked column.

    ``keys`` counts the keys in the load, and ``nulls`` those with a null value. ``compared`` counts
    the keys also seen in an earlier load. Of these, ``filled`` changed from null, ``cleared``
    changed to null, ``replaced`` changed between non-null values, and ``both_set`` were non-null
    in both loads.
    """
    return _aggregate_profile(
        _get_records_to_profile(records_df, dimension, feed), dimension, feed
    )


def screen_loads(
    records_df: DataFrame,
    dimension: Dimension,
    feed: Feed = Feed(),
    thresholds: AnomalyThresholds = AnomalyThresholds(),
    approved: Collection[datetime] = (),
) -> ScreeningResult:
    """Quarantine loads in which a column's null rate or change rate is far above its baseline.

    Baseline rates come from earlier released loads. A quarantined load is excluded from baselines
    and comparisons, so a later load that restores the correct values is not flagged as well. Each
    quarantined load costs one extra pass over the deduplicated feed. Loads in ``approved`` are
    released regardless of their rates, and so contribute to the baseline.
    """
    load_col = quoted_col(feed.load)
    latest_df = materialize(_get_records_to_profile(records_df, dimension, feed))
    should_quarantine = quoted_col("abnormal") & ~load_col.isin(
        [timestamp_literal(load_time) for load_time in approved]
    )
    report_dfs, quarantine_filters = [], []
    while True:
        scores_df = materialize(
            _score_loads(
                _aggregate_profile(latest_df, dimension, feed), feed, thresholds
            )
        )
        (first_anomalous_load,) = (
            scores_df.where(should_quarantine).agg(F.min(load_col)).first()
        )
        if first_anomalous_load is None:
            break
        logger.warning("Holding back the load of %s", first_anomalous_load)
        quarantine_filters.append(
            load_col
            == timestamp_literal(
                normalize_collected_timestamp(
                    first_anomalous_load, get_column_type(records_df.schema, feed.load)
                )
            )
        )
        report_dfs.append(
            scores_df.where(quarantine_filters[-1]).withColumn("held", lit(True))
        )
        latest_df = latest_df.where(~quarantine_filters[-1])
    return ScreeningResult(
        reduce(DataFrame.union, report_dfs, scores_df.withColumn("held", lit(False))),
        records_df.where(~any_of(quarantine_filters)),
        reject(records_df.where(any_of(quarantine_filters)), SUSPICIOUS_LOAD),
    )


def _get_records_to_profile(
    records_df: DataFrame, dimension: Dimension, feed: Feed
) -> DataFrame:
    """Return the latest record per key and load, keeping null keys so that no load is dropped."""
    group_cols = [*dimension.keys, feed.load]
    projected_df = records_df.select(
        quoted_cols([feed.sequence, *group_cols, *dimension.tracked])
    )
    return greatest_per_key(projected_df, group_cols, struct_of([feed.sequence])).drop(
        feed.sequence
    )


def _aggregate_profile(
    latest_df: DataFrame, dimension: Dimension, feed: Feed
) -> DataFrame:
    key_window = Window.partitionBy(quoted_cols(dimension.keys)).orderBy(
        quoted_col(feed.load)
    )
    has_key = dimension.has_key()
    has_previous = quoted_col("__before").isNotNull()

    def build_column_counts(name: str) -> Column:
        old_value = quoted_col("__before", name)
        new_value = quoted_col(name)
        is_replaced = differs_ignoring_nulls(
            old_value, new_value, get_column_type(latest_df.schema, name)
        )
        return struct(
            lit(name).alias("column_name"),
            count_if(has_key).alias("keys"),
            count_if(has_key & new_value.isNull()).alias("nulls"),
            count_if(has_previous).alias("compared"),
            count_if(has_previous & old_value.isNull() & new_value.isNotNull()).alias(
                "filled"
            ),
            count_if(old_value.isNotNull() & new_value.isNull()).alias("cleared"),
            count_if(is_replaced).alias("replaced"),
            count(is_replaced).alias("both_set"),
        )

    return (
        latest_df.withColumn(
            "__before", when(has_key, lag(dimension.values()).over(key_window))
        )
        .groupBy(quoted_col(feed.load))
        .agg(array(*map(build_column_counts, dimension.tracked)).alias("__columns"))
        .select(quoted_col(feed.load), inline("__columns"))
    )


def _score_loads(
    profile_df: DataFrame, feed: Feed, thresholds: AnomalyThresholds
) -> DataFrame:
    """Compare each load's rates with those of all earlier loads using a two-proportion z-test."""
    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy(quoted_col(feed.load))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    metric_cols, anomaly_flags = [], []
    for metric, count_col, total_col in (
        ("null", "nulls", "keys"),
        ("change", "replaced", "both_set"),
    ):
        baseline_count = F.sum(count_col).over(baseline_window)
        baseline_total = F.sum(total_col).over(baseline_window)
        rate = try_divide(count_col, total_col)
        baseline_rate = try_divide(baseline_count, baseline_total)
        pooled_rate = try_divide(
            quoted_col(count_col) + baseline_count,
            quoted_col(total_col) + baseline_total,
        )
        sample_size_factor = try_divide(lit(1), total_col) + try_divide(
            lit(1), baseline_total
        )
        z_score = try_divide(
            rate - baseline_rate,
            sqrt(pooled_rate * (1 - pooled_rate) * sample_size_factor),
        )
        metric_cols += [
            rate.alias(f"{metric}_rate"),
            baseline_rate.alias(f"usual_{metric}_rate"),
            z_score.alias(f"{metric}_z_score"),
        ]
        anomaly_flags.append(
            (z_score > thresholds.z_score)
            & (
                rate * (1 - baseline_rate)
                > thresholds.odds_ratio * baseline_rate * (1 - rate)
            )
            & (rate > baseline_rate + thresholds.margin)
        )
    is_anomalous = any_of(anomaly_flags).eqNullSafe(True).alias("abnormal")
    return profile_df.select(
        quoted_col(feed.load), "column_name", "keys", *metric_cols, is_anomalous
    )
