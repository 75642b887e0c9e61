"""Single-pass approximate statistics. Only fixed-size sketches are shuffled, never rows or keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
    year,
)

from dimledger.functions.columns import quoted_col, quoted, get_column_type
from dimledger.functions.compare import to_comparable
from dimledger.spec import Dimension, Feed

# 2 ** 14 registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Frequent-item sketches are merged in this many tasks before one task merges the results.
_MERGE_TASKS = 64


def profile_loads(
    df: DataFrame, dimension: Dimension, feed: Feed = Feed()
) -> DataFrame:
    """Compute each load's exact ``row_count`` and HyperLogLog estimates over rows with non-null keys.

    ``approx_ids`` counts distinct keys, ``approx_variants`` counts distinct combinations of key and
    tracked values, and ``approx_ids_so_far`` counts distinct keys in this and all earlier loads.
    """

    def build_hll_sketch(columns: Sequence[str]) -> Column:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        values = [
            to_comparable(quoted_col(name), get_column_type(df.schema, name))
            for name in columns
        ]
        row_hash = xxhash64(*values, *[value.isNull() for value in values])
        return hll_sketch_agg(when(dimension.has_key(), row_hash), _HLL_BITS)

    # This unpartitioned window only processes one sketch per load.
    cumulative_window = Window.orderBy(quoted_col(feed.load))
    return (
        df.groupBy(quoted_col(feed.load))
        .agg(
            count("*").alias("row_count"),
            build_hll_sketch(dimension.keys).alias("__ids"),
            build_hll_sketch([*dimension.keys, *dimension.tracked]).alias("__variants"),
        )
        .select(
            quoted_col(feed.load),
            "row_count",
            hll_sketch_estimate("__ids").alias("approx_ids"),
            hll_sketch_estimate("__variants").alias("approx_variants"),
            hll_sketch_estimate(hll_union_agg("__ids").over(cumulative_window)).alias(
                "approx_ids_so_far"
            ),
        )
    )


def compute_lifetime_percentiles(
    history_df: DataFrame,
    dimension: Dimension,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Count closed ``versions`` and estimate lifetime percentiles (``p<n>_seconds``) per ``end_year``."""
    start = quoted_col(dimension.start)
    end = quoted_col(dimension.end)
    lifetime_seconds = (end - start).cast("bigint")
    quantiles = percentile_approx(
        lifetime_seconds, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        history_df.where(end > start)
        .groupBy(year(end).alias("end_year"))
        .agg(
            count("*").alias("versions"),
            *[quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
        )
    )


def find_frequent_keys(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Find every ``key`` value in at least ``min_share`` of the non-null rows, with ``approx_rows``.

    Values below half that threshold are never reported. The frequent-items sketch guarantees this:
    it is sized so that the count error is at most a quarter of ``min_share``.
    """
    # The sketch's count error is at most 3.5 * row count / max_items_tracked.
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        df.where(quoted_col(key).isNotNull())
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            expr(f"approx_top_k_accumulate({quoted(key)}, {max_items_tracked})").alias(
                "__sketch"
            ),
            count("*").alias("__rows"),
        )
        # Unlike a global aggregate, grouping by a constant yields no row if there are no sketches.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(__sketch, {max_items_tracked})").alias(
                "__sketch"
            ),
            F.sum("__rows").alias("__rows"),
        )
        .select("__rows", expr(f"inline(approx_top_k_estimate(__sketch, {top_k}))"))
        .where(quoted_col("count") >= quoted_col("__rows") * (0.75 * min_share))
        .select(quoted_col("item").alias(key), quoted_col("count").alias("approx_rows"))
    )
