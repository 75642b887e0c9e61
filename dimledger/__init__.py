"""Slowly changing dimensions on Spark and plain Parquet."""

from dimledger.operators.records import RejectedRowsError
from dimledger.operators.scd import merge, scd1, scd2, scd3
from dimledger.plans.load import apply_scd, create_or_merge, load_log
from dimledger.plans.series import apply_loads, backfill_loads, undo_loads
from dimledger.session import build_session
from dimledger.sources.table import ConcurrentWriteError, VersionedTable
from dimledger.spec import Dimension, Feed, MergeSpec, Mode

__all__ = [
    "ConcurrentWriteError",
    "Dimension",
    "Feed",
    "MergeSpec",
    "Mode",
    "RejectedRowsError",
    "VersionedTable",
    "apply_loads",
    "apply_scd",
    "backfill_loads",
    "build_session",
    "create_or_merge",
    "load_log",
    "merge",
    "scd1",
    "scd2",
    "scd3",
    "undo_loads",
]
