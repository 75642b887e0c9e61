"""Remove versions from a Type 2 history. All operations are row-level and need no shuffle."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, lit

from dimledger.functions.columns import quoted_col, exclude_names
from dimledger.functions.times import timestamp_literal
from dimledger.operators.bookkeeping import (
    CREATED_AT,
    CREATED_BY,
    UPDATED_AT,
    UPDATED_BY,
    assign,
)
from dimledger.spec import Dimension


def is_affected_by_rollback(dimension: Dimension, cutoff: datetime) -> Column:
    """Return a predicate matching the rows that ``roll_back`` removes or reopens."""
    return (
        greatest(quoted_col(dimension.start), quoted_col(dimension.end))
        > timestamp_literal(cutoff)
    ).eqNullSafe(True)


def roll_back(
    history_df: DataFrame, dimension: Dimension, cutoff: datetime
) -> DataFrame:
    """Undo loads after ``cutoff``: remove the versions they opened and reopen those they closed.

    Audit columns on reopened rows, if present, are reset to their creation values.
    """
    start = quoted_col(dimension.start)
    cutoff_ts = timestamp_literal(cutoff)
    reopen_assignments = {dimension.end: lit(None), dimension.flag: lit(True)}
    for updated_col, created_col in (
        (UPDATED_AT, CREATED_AT),
        (UPDATED_BY, CREATED_BY),
    ):
        if not exclude_names([updated_col, created_col], history_df.columns):
            reopen_assignments[updated_col] = quoted_col(created_col)
    retained_df = history_df.where(start.isNull() | (start <= cutoff_ts))
    return assign(
        retained_df, quoted_col(dimension.end) > cutoff_ts, reopen_assignments
    )


def is_closed_by(dimension: Dimension, cutoff: datetime) -> Column:
    """Return a predicate matching non-current rows that ended at or before ``cutoff``.

    Rows with a null flag or end never match.
    """
    return (
        ~quoted_col(dimension.flag)
        & (quoted_col(dimension.end) <= timestamp_literal(cutoff))
    ).eqNullSafe(True)
