"""Write a stream to a versioned table, applying each micro-batch exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dimledger.sources.table import Draft, VersionedTable

logger = logging.getLogger(__name__)

# Stages one micro-batch and returns the uncommitted draft, or None if there is nothing to do.
Sink = Callable[[VersionedTable, DataFrame], Draft | None]

_LAST_INCREMENT = "last_increment"


def start(
    stream_df: DataFrame,
    table: VersionedTable,
    sink: Sink,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start the streaming query, or resume it from its checkpoint.

    The query processes all available data and then stops, unless ``trigger_interval`` is set, for
    example to "5 minutes".
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{table.stream_folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: apply_micro_batch(table, sink, batch_df, batch_id)
    ).start()


def apply_micro_batch(
    table: VersionedTable, sink: Sink, batch_df: DataFrame, batch_id: int
) -> None:
    """Apply a micro-batch idempotently, skipping it if it is already committed.

    Spark replays the last micro-batch after a failure. The batch ID is committed together with the
    rows, which distinguishes an already applied batch from one that never took effect.
    """
    if batch_id <= table.state().marks.get(_LAST_INCREMENT, -1):
        logger.info("%s: increment %d is applied already", table.path, batch_id)
        return
    draft = sink(table, batch_df)
    if draft is not None:
        draft.state.marks[_LAST_INCREMENT] = batch_id
        draft.commit(increment=batch_id)
