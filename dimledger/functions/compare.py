"""Comparison expressions for change detection.

Values are compared directly, never through a hash or a concatenation, which would confuse
``(NULL, 'a')`` with ``('a', NULL)``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    map_entries,
    min_by,
    sort_array,
    struct,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from dimledger.functions.columns import quoted_col, get_column_type


def holds(dtype: DataType, target_type: type | tuple[type, ...]) -> bool:
    """Return whether ``dtype`` is an instance of ``target_type`` or contains one at any depth."""
    if isinstance(dtype, target_type):
        return True
    if isinstance(dtype, ArrayType):
        return holds(dtype.elementType, target_type)
    if isinstance(dtype, MapType):
        return holds(dtype.valueType, target_type)
    return isinstance(dtype, StructType) and any(
        holds(f.dataType, target_type) for f in dtype
    )


def is_orderable(dtype: DataType) -> bool:
    return not holds(dtype, (MapType, VariantType))


def to_comparable(column: Column, dtype: DataType) -> Column:
    """Make ``column`` comparable by converting each map to an array of entries sorted by key."""
    if is_orderable(dtype):
        return column
    if isinstance(dtype, MapType):
        if not is_orderable(dtype.valueType):
            column = transform_values(
                column, lambda _, item: to_comparable(item, dtype.valueType)
            )
        return sort_array(map_entries(column))
    if isinstance(dtype, ArrayType):
        return transform(column, lambda item: to_comparable(item, dtype.elementType))
    if isinstance(dtype, StructType):
        fields = [
            to_comparable(column[f.name], f.dataType).alias(f.name) for f in dtype
        ]
        return when(column.isNotNull(), struct(*fields))
    raise ValueError(
        f"Values of type {dtype.simpleString()} cannot be compared for changes."
    )


def comparable_struct(schema: StructType, names: Iterable[str]) -> Column:
    """Combine the named columns into a struct that compares equal if and only if none changed."""
    return struct(
        *[
            to_comparable(quoted_col(name), get_column_type(schema, name)).alias(name)
            for name in names
        ]
    )


def differs(old: Column, new: Column, dtype: DataType) -> Column:
    """Test for null-safe inequality. Null equals null, NaN equals NaN, and 0.0 equals -0.0."""
    return ~to_comparable(old, dtype).eqNullSafe(to_comparable(new, dtype))


def differs_ignoring_nulls(old: Column, new: Column, dtype: DataType) -> Column:
    """Compare with SQL ``!=``, returning null (treated as unchanged) if either side is null."""
    return to_comparable(old, dtype) != to_comparable(new, dtype)


def min_any_type(column: Column, dtype: DataType) -> Column:
    """Pick a non-null value deterministically, extending ``min`` to non-orderable types."""
    if is_orderable(dtype):
        return F.min(column)
    sort_key = (
        column.cast("string")
        if holds(dtype, VariantType)
        else to_comparable(column, dtype)
    )
    return min_by(column, sort_key)
