"""Incrementally export new and updated dimension rows to a downstream consumer."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimledger.functions.columns import get_column_type
from dimledger.functions.times import normalize_collected_timestamp
from dimledger.operators.views import get_rows_written_since
from dimledger.sources.table import ROWS, VersionedTable

_LAST_PULL = "last_pull"


def export_since_last_pull(
    df: DataFrame, outbox: VersionedTable, initial_watermark: datetime
) -> DataFrame:
    """Export the rows written since the last pull as the outbox's next state, and return them.

    Their maximum audit timestamp is committed with them as the next pull's watermark, so a failed
    pull is safe to retry. ``initial_watermark`` is used until the outbox has a watermark.
    """
    draft = outbox.begin()
    stored_watermark = draft.state.marks.get(_LAST_PULL)
    watermark = (
        datetime.fromisoformat(stored_watermark)
        if stored_watermark
        else initial_watermark
    )
    exported_df = draft.write(
        ROWS, get_rows_written_since(df, watermark).hint("rebalance")
    )
    (max_touched_at,) = exported_df.agg(F.max("touched_at")).first()
    if max_touched_at is not None:
        watermark = normalize_collected_timestamp(
            max_touched_at, get_column_type(exported_df.schema, "touched_at")
        )
    draft.state.marks[_LAST_PULL] = watermark.isoformat(" ")
    draft.commit(operation="export")
    return exported_df
