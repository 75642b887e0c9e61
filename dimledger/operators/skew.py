"""Skew-tolerant joins for data where one key, or the null key, has a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle and
no downstream operator relies on the partitioning. A merge's joins both consume and feed aggregates
on the same key, so it has to salt hot keys explicitly.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from dimledger import settings
from dimledger.functions.columns import all_of, quoted_col, quoted_cols, struct_of
from dimledger.functions.sizes import estimate_row_bytes
from dimledger.session import materialize, materialize_and_measure

_HOT_KEY = "__hot_key"
_SALT_BUCKETS = "__pieces"
_SALT = "__salt"
_REPLICA = "__replica"
STORED = "__stored"

# Expected sample count for a key at the hot-key threshold, giving an estimate within about 5%.
_SAMPLE_HITS = 400
# Several salt buckets per shuffle partition even out hash partitioning collisions.
_SALT_BUCKETS_PER_PARTITION = 4


def can_broadcast(spark: SparkSession, measured_bytes: int) -> bool:
    return measured_bytes <= settings.BROADCAST_BYTES.get(spark)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task. Null is treated as a key value.

    Attributes:
        table: One row per hot key, materialized so ``only`` and ``others`` are exact complements.
        pieces: Total number of salt buckets to spread the hot keys' rows across.
    """

    keys: Sequence[str]
    table: DataFrame
    pieces: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
        """Return the keys in ``df`` that need more than one salt bucket, or None if there are none.

        The bucket size is a quarter of an average shuffle partition, but at least ``HOT_KEY_ROWS``.
        This allows at most four hot keys per partition at any scale, so they can be broadcast.

        Counts are estimated from a sample of the key columns and only affect partitioning. A key
        that is over- or underestimated is still processed completely and correctly.
        """
        return cls.find_and_count(df, keys)[0]

    @classmethod
    def find_and_count(
        cls, df: DataFrame, keys: Sequence[str]
    ) -> tuple[HotKeys | None, float]:
        """Detect hot keys as in ``find`` and estimate the total row count from the same sample."""
        hot_key_threshold = settings.HOT_KEY_ROWS.get(df.sparkSession)
        max_buckets = _SALT_BUCKETS_PER_PARTITION * settings.SHUFFLE_PARTITIONS.get(
            df.sparkSession
        )
        fraction = min(1.0, _SAMPLE_HITS / hot_key_threshold)
        row_count = quoted_col("__rows")
        grouped_sample = (
            df.select(quoted_cols(keys))
            .sample(fraction, seed=0)
            .groupBy(quoted_cols(keys))
        )
        candidates_df, metrics = materialize_and_measure(
            grouped_sample.agg((count("*") / fraction).alias("__rows")),
            keep=row_count > hot_key_threshold,
            everything=F.sum(row_count),
            candidates=F.sum(when(row_count > hot_key_threshold, row_count)),
            largest=F.max(row_count),
        )
        bucket_size = max(hot_key_threshold, metrics["everything"] / max_buckets)
        if metrics["largest"] <= bucket_size:
            return None, metrics["everything"]
        hot_keys_df = candidates_df.where(row_count > bucket_size).select(
            struct_of(keys).alias(_HOT_KEY),
            ceil(row_count / bucket_size).alias(_SALT_BUCKETS),
        )
        hot_keys = cls(
            keys,
            F.broadcast(hot_keys_df),
            math.ceil(metrics["candidates"] / bucket_size),
        )
        return hot_keys, metrics["everything"]

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows with a hot key."""
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows without a hot key."""
        return self._join(df, "left_anti")

    def salt(self, df: DataFrame) -> DataFrame:
        """Distribute each hot key's rows across its salt buckets; all other rows get salt 0.

        The salt is derived from the input partition ID. Unlike a row hash, this can separate exact
        duplicates, and unlike a random number, it is stable across task retries.
        """
        salt_value = coalesce(
            pmod(spark_partition_id(), quoted_col(_SALT_BUCKETS)), lit(0)
        )
        return (
            self._join(df, "left")
            .withColumn(_SALT, salt_value)
            .drop(_HOT_KEY, _SALT_BUCKETS)
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows for every value that ``salt`` can assign."""
        salt_values = sequence(lit(0), coalesce(quoted_col(_SALT_BUCKETS), lit(1)) - 1)
        return (
            self._join(lookup, "left")
            .withColumns(
                {
                    _REPLICA: quoted_col(_SALT_BUCKETS).isNotNull(),
                    _SALT: explode(salt_values),
                }
            )
            .drop(_HOT_KEY, _SALT_BUCKETS)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        join_condition = all_of(
            quoted_col(key).eqNullSafe(quoted_col(_HOT_KEY, key)) for key in self.keys
        )
        return df.join(self.table, join_condition, how)


@dataclass(frozen=True)
class SkewJoin:
    """A strategy for joining arbitrarily skewed data to a lookup with bounded rows per key."""

    keys: Sequence[str]
    broadcast: bool = False
    hot: HotKeys | None = None

    @classmethod
    def salted(cls, df: DataFrame, keys: Sequence[str]) -> SkewJoin:
        """Create a shuffle join that salts the hot keys in ``df``."""
        return cls(keys, hot=HotKeys.find(df, keys))

    @classmethod
    def choose(cls, df: DataFrame, keys: Sequence[str], lookup_bytes: int) -> SkewJoin:
        """Choose a broadcast join if the lookup is small enough, otherwise a salted shuffle join."""
        if can_broadcast(df.sparkSession, lookup_bytes):
            return cls(keys, broadcast=True)
        return cls.salted(df, keys)

    def __call__(self, df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Apply an ``inner``, ``left``, ``left_semi`` or ``left_anti`` join. Null keys never match."""
        if self.hot is None:
            lookup = F.broadcast(lookup) if self.broadcast else lookup
            return df.join(lookup, list(self.keys), how)
        joined_df = self.hot.salt(df).join(
            self.hot.replicate(lookup), [*self.keys, _SALT], how
        )
        return joined_df.drop(_SALT, _REPLICA)


def size_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, lookup_bytes: int
) -> DataFrame:
    """Join ``df`` to a lookup of at most ``lookup_bytes``, choosing the strategy by that size."""
    return SkewJoin.choose(df, keys, lookup_bytes)(df, lookup, how)


class Lookup:
    """The right side of a join, materialized and measured once for reuse across joins.

    If ``measured_bytes`` is provided, the DataFrame is used as is.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], measured_bytes: int | None = None
    ) -> None:
        self.keys = keys
        self.rows = df
        self.bytes = measured_bytes
        if measured_bytes is None:
            self.rows, metrics = materialize_and_measure(
                df, bytes=F.sum(estimate_row_bytes(df.schema))
            )
            self.bytes = metrics["bytes"]

    @property
    def is_small(self) -> bool:
        return can_broadcast(self.rows.sparkSession, self.bytes)

    def join(self, df: DataFrame, how: str) -> DataFrame:
        """Join ``df``, as the left side, to this lookup."""
        return size_aware_join(df, self.rows, self.keys, how, self.bytes)

    def join_even(self, df: DataFrame, how: str) -> DataFrame:
        """Join a ``df`` that is known to have no skew, skipping hot-key detection."""
        return SkewJoin(self.keys, broadcast=self.is_small)(df, self.rows, how)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that match this lookup (materialized for reuse) and unmatched rows."""
        join = SkewJoin.choose(df, self.keys, self.bytes)
        return materialize(join(df, self.rows, "left_semi")), join(
            df, self.rows, "left_anti"
        )


def outer_join(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join ``df`` to a lookup with one row per key; ``STORED`` flags rows from ``df``."""
    hot_keys = HotKeys.find(df, keys)
    df = df.withColumn(STORED, lit(True))
    if hot_keys is None:
        joined_df = df.join(lookup, list(keys), "full")
    else:
        # Every hot key exists in ``df``, so an unmatched replica is not a new key and is dropped.
        joined_df = (
            hot_keys.salt(df)
            .join(hot_keys.replicate(lookup), [*keys, _SALT], "full")
            .where(quoted_col(STORED) | ~quoted_col(_REPLICA))
            .drop(_SALT, _REPLICA)
        )
    return joined_df.withColumn(STORED, quoted_col(STORED).isNotNull())
