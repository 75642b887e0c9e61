"""Surrogate keys for versions, and durable keys that stay stable when a business key changes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from dimledger.functions.columns import (
    quoted_col,
    quoted_cols,
    struct_of,
    get_column_type,
    exclude_names,
)
from dimledger.functions.sizes import estimate_row_bytes
from dimledger.operators.bookkeeping import FOLDED_PREFIX
from dimledger.operators.skew import Lookup, size_aware_join
from dimledger.operators.temporal import VERSION, flatten
from dimledger.operators.timeline import Timeline, previous, row_number
from dimledger.session import materialize, materialize_and_measure
from dimledger.spec import Dimension

logger = logging.getLogger(__name__)


def generate_surrogate_keys(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per key and start time, with ``version_key``, ``version_no`` and ``previous_key``.

    ``version_key`` is a gapless sequence from 1, ordered by start time and then key, so adding later
    versions never renumbers the existing ones.
    """
    keys = dimension.keys
    valid_df = history.where(dimension.has_key())
    versions = valid_df.select(quoted_cols([*keys, dimension.start])).distinct()
    numbered_df = add_global_row_number(
        versions, [dimension.start, *keys], "version_key"
    )
    return (
        Timeline.of(numbered_df, keys, [dimension.start])
        .add(
            {
                "version_no": row_number(),
                "previous_key": previous(quoted_col("version_key")),
            }
        )
        .rows()
    )


def add_global_row_number(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number all rows from 1 by ``order``, which must be unique, without a single-partition sort.

    Each range partition is numbered independently, then offset by the row count of the preceding
    partitions. The partitions are materialized first, because Spark resamples the range boundaries
    for each query.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*quoted_cols(order))
        .sortWithinPartitions(quoted_cols(order))
        .withColumns(
            {"__range": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    # This unpartitioned window has only one row per shuffle partition, regardless of data size.
    cumulative_count = F.sum("__size").over(Window.orderBy("__range"))
    offsets = (
        partitioned_df.groupBy("__range")
        .agg(count("*").alias("__size"), F.max(name).alias("__last"))
        .select("__range", (cumulative_count - quoted_col("__last")).alias("__shift"))
    )
    return (
        partitioned_df.join(broadcast(offsets), "__range")
        .withColumn(name, quoted_col(name) + quoted_col("__shift"))
        .drop("__range", "__shift")
    )


def resolve_durable_keys(links: DataFrame, old_key: str, new_key: str) -> DataFrame:
    """Resolve each retired key to its durable key by following the ``old_key`` to ``new_key`` links.

    ``old_key`` must be unique. The result has ``old_key``, ``final_id``, ``hops`` and ``in_loop``;
    ``final_id`` and ``hops`` are null for keys whose chain reaches a cycle.

    Uses pointer jumping: each iteration replaces a key's pointer with its target's pointer, so a
    chain of n links takes about log2(n) iterations. Chain lengths are contiguous, since a chain of
    n links contains one of n - 1. Once an iteration resolves no keys, all remaining keys must
    therefore be in a cycle or lead into one.
    """
    initial_df = links.select(
        quoted_col(old_key).alias("__key"),
        coalesce(quoted_col(new_key), quoted_col(old_key)).alias("final_id"),
        quoted_col(new_key).isNotNull().cast("bigint").alias("hops"),
        quoted_col(new_key).isNotNull().alias("__open"),
    )
    unresolved_agg = count_if("__open")
    pointers, metrics = materialize_and_measure(
        initial_df,
        open=unresolved_agg,
        bytes=F.sum(estimate_row_bytes(initial_df.schema)),
    )
    unresolved_count = metrics["open"]
    size_bytes = metrics["bytes"]
    resolved_dfs = []
    while unresolved_count:
        unresolved_df = pointers.where("__open")
        next_hop_df = reduce(DataFrame.union, resolved_dfs, pointers)
        next_hop_df = next_hop_df.toDF(
            "final_id", "__next", "__more_hops", "__still_open"
        )
        next_pointers = size_aware_join(
            unresolved_df, next_hop_df, ["final_id"], "left", size_bytes
        ).select(
            "__key",
            coalesce("__next", "final_id").alias("final_id"),
            (quoted_col("hops") + coalesce("__more_hops", lit(0))).alias("hops"),
            quoted_col("__still_open").eqNullSafe(True).alias("__open"),
        )
        resolved_dfs.append(pointers.where(~quoted_col("__open")))
        pointers, metrics = materialize_and_measure(next_pointers, open=unresolved_agg)
        logger.info(
            "%d of %d key(s) are still unsettled", metrics["open"], unresolved_count
        )
        if metrics["open"] == unresolved_count:
            break
        unresolved_count = metrics["open"]

    is_resolved = ~quoted_col("__open")
    return reduce(DataFrame.union, resolved_dfs, pointers).select(
        quoted_col("__key").alias(old_key),
        when(is_resolved, quoted_col("final_id")).alias("final_id"),
        when(is_resolved, quoted_col("hops")).alias("hops"),
        quoted_col("__open").alias("in_loop"),
    )


def with_durable_key(
    df: DataFrame, key: str, resolved_df: DataFrame, old_key: str
) -> DataFrame:
    """Add ``durable_id``, the durable key for ``key``. Active and cyclic keys map to themselves.

    ``resolved_df`` comes from ``resolve_durable_keys``, with the retired key in column ``old_key``.
    """
    key_map = (
        resolved_df.where(quoted_col("hops") > 0)
        .select(quoted_col(old_key), "final_id")
        .toDF(key, "durable_id")
    )
    joined_df = Lookup(key_map, [key]).join(df, "left")
    return joined_df.withColumn(
        "durable_id", coalesce(quoted_col("durable_id"), quoted_col(key))
    )


def find_durable_key_groups(
    history: DataFrame, key: str, resolved_df: DataFrame, old_key: str
) -> DataFrame:
    """Return the retired keys in ``history`` and their durable keys as ``key``, ``final_id``, ``hops``.

    ``resolved_df`` comes from ``resolve_durable_keys``, with the retired key in column ``old_key``.
    """
    retired_keys = resolved_df.where(quoted_col("hops") > 0).select(
        quoted_col(old_key).alias(key), "final_id", "hops"
    )
    # ``resolved_df`` is a union with one branch per iteration. Unless it is materialized first, Spark
    # may join every branch to all history keys and run those joins concurrently in one task.
    history_keys = history.select(quoted_col(key)).distinct()
    matched_df = materialize(
        Lookup(retired_keys, [key]).join_even(history_keys, "inner")
    )
    durable_keys = matched_df.select("final_id").distinct()
    return matched_df.union(
        durable_keys.select(quoted_col("final_id").alias("__key"), "final_id", lit(0))
    )


def merge_histories(
    versions: DataFrame, dimension: Dimension, key_groups: Lookup
) -> DataFrame:
    """Merge ``versions`` into one non-overlapping history per durable key.

    ``key_groups`` wraps the result of ``find_durable_key_groups``. At each point in time, the valid
    version with the fewest hops to the durable key is selected, with ties broken by the greatest
    start, key and tracked values. Adjacent intervals whose selected versions have the same key and
    tracked values are merged into one version. It takes its other columns from the first selected
    version and records the original key in ``folded_from_<key>``.
    """
    (key,) = dimension.keys
    lineage_col = FOLDED_PREFIX + key
    original_key = (
        coalesce(quoted_col(lineage_col), quoted_col(key))
        if get_column_type(versions.schema, lineage_col)
        else quoted_col(key)
    )
    untracked_cols = exclude_names(
        versions.columns, [*dimension.history_columns, lineage_col]
    )
    candidate = struct(
        -quoted_col("__hops"),
        struct_of([dimension.start, key, *dimension.tracked]),
        struct(original_key.alias(lineage_col), *quoted_cols(dimension.tracked)).alias(
            "values"
        ),
        struct_of(untracked_cols).alias("untracked"),
    )
    key_lookup = Lookup(
        key_groups.rows.toDF(key, "__survivor", "__hops"), [key], key_groups.bytes
    )
    candidates = key_lookup.join(versions, "inner").select(
        quoted_col("__survivor").cast(get_column_type(versions.schema, key)).alias(key),
        *quoted_cols([dimension.start, dimension.end]),
        candidate.alias("__candidate"),
    )
    return (
        flatten(candidates, dimension, quoted_col("__candidate"), same="values")
        .select("*", f"{VERSION}.values.*", f"{VERSION}.untracked.*")
        .withColumn(dimension.flag, quoted_col(dimension.end).isNull())
        .select(
            quoted_cols([*exclude_names(versions.columns, [lineage_col]), lineage_col])
        )
    )
