"""SCD merges that take and return DataFrames, for callers that write the table themselves."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, when

from dimledger.functions.columns import quoted_cols
from dimledger.functions.sizes import estimate_row_bytes
from dimledger.operators.merge import Merge
from dimledger.operators.records import (
    REJECT_REASON,
    ResultWithRejects,
    RejectedRowsError,
)
from dimledger.session import materialize_and_measure
from dimledger.spec import MergeSpec


def merge(
    target: DataFrame | None,
    source: DataFrame,
    spec: MergeSpec,
    as_of: datetime | None = None,
    *,
    strict: bool = False,
) -> ResultWithRejects:
    """Merge ``source`` into ``target`` and return the merged table and the rejected source rows.

    Pass ``target=None`` for a new table. The batch is classified eagerly and materialized in the
    shared directory; the merged table is lazy. With ``strict``, any rejected row raises
    ``RejectedRowsError``.
    """
    plan = Merge(target, source, spec, as_of or datetime.now(timezone.utc))
    classified_df = plan.classify()
    is_accepted = plan.takes_effect()
    is_rejected = plan.is_rejected()
    classified_df, metrics = materialize_and_measure(
        classified_df,
        bytes=F.sum(when(is_accepted, estimate_row_bytes(classified_df.schema))),
        rejected=count_if(is_rejected),
        reason=F.min(REJECT_REASON),
    )
    if strict and metrics["rejected"]:
        raise RejectedRowsError(
            f"{metrics['rejected']} row(s) rejected, such as {metrics['reason']}."
        )
    return ResultWithRejects(
        plan.apply(classified_df.where(is_accepted), metrics["bytes"]),
        classified_df.where(is_rejected).select(
            *quoted_cols(source.columns), REJECT_REASON
        ),
    )


def scd1(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    as_of: datetime | None = None,
    **options: Any,
) -> DataFrame:
    """Return the result of a strict Type 1 merge. ``options`` are passed to ``MergeSpec``."""
    spec = MergeSpec(keys, tracked, scd_type=1, **options)
    return merge(target, source, spec, as_of, strict=True).rows


def scd2(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    as_of: datetime | None = None,
    **options: Any,
) -> DataFrame:
    """Return the result of a strict Type 2 merge. ``options`` are passed to ``MergeSpec``."""
    spec = MergeSpec(keys, tracked, scd_type=2, **options)
    return merge(target, source, spec, as_of, strict=True).rows


def scd3(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    previous: Sequence[str],
    as_of: datetime | None = None,
    **options: Any,
) -> DataFrame:
    """Return the result of a strict Type 3 merge. ``options`` are passed to ``MergeSpec``."""
    spec = MergeSpec(keys, tracked, scd_type=3, previous=previous, **options)
    return merge(target, source, spec, as_of, strict=True).rows
