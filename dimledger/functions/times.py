"""Helpers for timestamps and interval bounds."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct, when
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

from dimledger.functions.columns import quoted, get_column_type

TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)


def infer_timestamp_type(value: datetime) -> DataType:
    """Return ``timestamp_ntz`` for a naive datetime and ``timestamp`` for a timezone-aware one."""
    return TimestampNTZType() if value.tzinfo is None else TimestampType()


def timestamp_literal(value: datetime) -> Column:
    """Build a timestamp literal that, unlike ``lit``, does not depend on the system time zone."""
    return expr(
        f"{infer_timestamp_type(value).simpleString()} '{value.isoformat(' ')}'"
    )


def normalize_collected_timestamp(value: datetime, dtype: DataType) -> datetime:
    """Normalize a collected ``dtype`` value so it round-trips through ``timestamp_literal``.

    Spark collects a ``timestamp`` as a naive datetime in the system time zone.
    """
    return value.astimezone(timezone.utc) if isinstance(dtype, TimestampType) else value


def month_key_sql(schema: StructType, name: str) -> str:
    """Return SQL for a column's month key (e.g. 202403), independent of the session time zone."""
    date_expr = _calendar_day_sql(schema, name)
    return f"(year({date_expr}) * 100L + month({date_expr}))"


def day_key_sql(schema: StructType, name: str) -> str:
    """Return SQL for a column's day key (e.g. 20240331), analogous to ``month_key_sql``."""
    return f"({month_key_sql(schema, name)} * 100 + day({_calendar_day_sql(schema, name)}))"


def lower_bound(start: Column) -> Column:
    """Return a non-null sort key comparable with ``upper_bound``. A null ``start`` sorts first."""
    return _bound(start, unbounded=-1)


def upper_bound(end: Column) -> Column:
    """Return a non-null sort key comparable with ``lower_bound``. A null ``end`` sorts last."""
    return _bound(end, unbounded=1)


def _bound(timestamp: Column, unbounded: int) -> Column:
    null_order = when(timestamp.isNull(), unbounded).otherwise(0)
    return struct(null_order.alias("side"), timestamp.alias("time"))


def _calendar_day_sql(schema: StructType, name: str) -> str:
    if isinstance(get_column_type(schema, name), TimestampType):
        return f"date_from_unix_date(int(floor(unix_seconds({quoted(name)}) / 86400)))"
    return f"date({quoted(name)})"
