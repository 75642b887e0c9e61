"""Estimate the in-memory size of rows to decide whether they can be broadcast."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

from dimledger.functions.columns import quoted

# Fixed overhead per value: field slot, null bit and padding.
_VALUE_BYTES = 12
# Fixed overhead per row: its hash table entry.
_ROW_BYTES = 32


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in bytes from the actual lengths of its strings and collections."""
    size_exprs = [
        _value_bytes_sql(quoted(field.name), field.dataType) for field in schema
    ]
    return F.expr(" + ".join([f"{_ROW_BYTES}L", *size_exprs]))


def _value_bytes_sql(value_expr: str, dtype: DataType) -> str:
    if isinstance(dtype, (StringType, BinaryType)):
        size_exprs = [f"octet_length({value_expr})"]
    elif isinstance(dtype, VariantType):
        size_exprs = [f"octet_length(to_json({value_expr}))"]
    elif isinstance(dtype, StructType):
        size_exprs = [
            _value_bytes_sql(f"{value_expr}.{quoted(f.name)}", f.dataType)
            for f in dtype
        ]
    elif isinstance(dtype, ArrayType):
        size_exprs = [_array_bytes_sql(value_expr, dtype.elementType)]
    elif isinstance(dtype, MapType):
        size_exprs = [
            _array_bytes_sql(f"map_keys({value_expr})", dtype.keyType),
            _array_bytes_sql(f"map_values({value_expr})", dtype.valueType),
        ]
    else:
        size_exprs = []
    return " + ".join(
        [f"{_VALUE_BYTES}L", *[f"coalesce({expr}, 0L)" for expr in size_exprs]]
    )


def _array_bytes_sql(array_expr: str, dtype: DataType) -> str:
    return f"aggregate({array_expr}, 0L, (total, item) -> total + {_value_bytes_sql('item', dtype)})"
