"""Performance tuning settings, read from the Spark session. None of them affects results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# A join side is broadcast only if its measured size is at most this many bytes.
BROADCAST_BYTES = Setting("spark.dimledger.broadcastBytes", 64 * 1024 * 1024)

# Skew threshold: a key with at most this many rows is never worth splitting across tasks.
HOT_KEY_ROWS = Setting("spark.dimledger.hotKeyRows", 50_000)

# A key with more versions than this is searched by time instead of scanning every version.
LONG_HISTORY_VERSIONS = Setting("spark.dimledger.longHistoryVersions", 128)

# Target number of rows per task for a streamed history, summed over all of the task's sorts.
SORT_ROWS = Setting("spark.dimledger.sortRows", 1_000_000)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
