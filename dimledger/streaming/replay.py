"""Replay a stored table as a stream, to bootstrap or test a streaming dimension."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, lit, rand

from dimledger.functions.columns import quoted_col
from dimledger.functions.times import timestamp_literal
from dimledger.plans.series import get_load_times
from dimledger.session import unsorted_writes
from dimledger.sources.files import Folder
from dimledger.sources.table import VersionedTable
from dimledger.spec import Feed
from dimledger.streaming import runner

_DELIVERY = "dimledger_delivery"
_OUTBOX, _LANDING = "outbox", "landing"


def assign_random_deliveries(num_deliveries: int) -> Column:
    """Assign rows to random deliveries, so duplicates are split up and events arrive out of order.

    Each row is assigned and written by the same task, so a task retry cannot lose or duplicate it.
    """
    return floor(rand(seed=0) * num_deliveries)


def assign_ordered_deliveries(
    records_df: DataFrame, num_deliveries: int, feed: Feed = Feed()
) -> Column:
    """Assign complete loads to deliveries in order, with about the same number of loads in each."""
    load_times = get_load_times(records_df, feed)
    boundaries = {
        load_times[len(load_times) * n // num_deliveries]
        for n in range(1, num_deliveries)
        if load_times
    }
    return sum(
        (
            (quoted_col(feed.load) >= timestamp_literal(ts)).cast("int")
            for ts in sorted(boundaries)
        ),
        lit(0),
    )


def replay(
    df: DataFrame, delivery_expr: Column, table: VersionedTable, sink: runner.Sink
) -> None:
    """Write ``df`` to files and stream them into the table in ``delivery_expr`` order.

    The stream stops after each delivery and resumes from its checkpoint for the next, as it does
    when run by a scheduler. An interrupted replay resumes with the remaining deliveries.
    """
    stream_dir = Folder(table.spark, table.stream_folder)
    reader = table.spark.readStream.schema(df.schema).option(
        "recursiveFileLookup", True
    )

    def process_available_files() -> None:
        runner.start(
            reader.parquet(f"{stream_dir.uri}/{_LANDING}"), table, sink
        ).awaitTermination()

    if not stream_dir.exists(_OUTBOX):
        if table.exists():
            raise ValueError(
                f"A replay starts from nothing, but there is a table at {table.path}."
            )
        staging_dir = f"{_OUTBOX}-{uuid.uuid4().hex}"
        assigned_df = df.withColumn(_DELIVERY, delivery_expr)
        with unsorted_writes(assigned_df.sparkSession):
            assigned_df.write.parquet(
                f"{stream_dir.uri}/{staging_dir}", partitionBy=_DELIVERY
            )
        stream_dir.move(staging_dir, _OUTBOX)
    elif stream_dir.names(_LANDING):
        process_available_files()

    prefix = f"{_DELIVERY}="
    pending_ids = [
        name.removeprefix(prefix)
        for name in stream_dir.names(_OUTBOX)
        if name.startswith(prefix)
    ]
    for delivery_id in sorted(pending_ids, key=int):
        stream_dir.move(f"{_OUTBOX}/{prefix}{delivery_id}", f"{_LANDING}/{delivery_id}")
        process_available_files()
    if not table.exists():
        # Empty input produces no files, but the table must still be created.
        runner.apply_micro_batch(table, sink, df, 0)
