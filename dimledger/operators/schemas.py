"""Schema compatibility checks between a source batch and a target table. No rows are read."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, struct
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampType,
)

from dimledger.functions.columns import require_columns, get_column_type, exclude_names
from dimledger.functions.times import TIMESTAMP_TYPES
from dimledger.operators.bookkeeping import generated_columns, updates_current_rows_only
from dimledger.spec import MergeSpec

OK = "ok"
WIDENABLE = "widenable"
INCOMPATIBLE = "incompatible"
MISSING_IN_SOURCE = "missing_in_source"
MISSING_IN_TARGET = "missing_in_target"

# Numeric type families, each ordered from narrowest to widest.
_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (FloatType(), DoubleType()),
)


class ColumnCompatibility(NamedTuple):
    column_name: str
    source_type: str | None
    target_type: str | None
    status: str


def get_type_compatibility(source: DataType | None, target: DataType | None) -> str:
    """Return a status indicating whether the ``source`` type converts losslessly to ``target``."""
    if source is None:
        return MISSING_IN_SOURCE
    if target is None:
        return MISSING_IN_TARGET
    # simpleString() omits nullability, including that of nested fields.
    if source.simpleString() == target.simpleString():
        return OK
    return WIDENABLE if _can_widen(source, target) else INCOMPATIBLE


def compare_schemas(
    target: StructType, source: StructType
) -> list[ColumnCompatibility]:
    """Return the compatibility of each top-level column in either schema, ignoring name case."""
    results = []
    for name in dict.fromkeys(name.lower() for name in [*target.names, *source.names]):
        types = get_column_type(source, name), get_column_type(target, name)
        type_names = [
            None if dtype is None else dtype.simpleString() for dtype in types
        ]
        results.append(
            ColumnCompatibility(name, *type_names, get_type_compatibility(*types))
        )
    return results


def build_schema_report(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the result of ``compare_schemas`` as a DataFrame."""
    rows = [
        struct(
            *[
                lit(value).cast("string").alias(name)
                for name, value in result._asdict().items()
            ]
        )
        for result in compare_schemas(target.schema, source.schema)
    ]
    return target.sparkSession.tvf.inline(array(*rows))


def validate_batch_schema(source: StructType, spec: MergeSpec) -> None:
    """Raise ``ValueError`` if the batch is missing a column that ``spec`` requires."""
    required_cols = [*spec.keys, *spec.compared, *spec.overwritten, *spec.sequence]
    require_columns(
        source,
        exclude_names(required_cols, _get_generated_column_names(source, spec)),
        "batch",
    )


def validate_merge_schemas(
    target: StructType, source: StructType, spec: MergeSpec
) -> None:
    """Raise ``ValueError`` unless a batch with schema ``source`` can be merged into ``target``."""
    if spec.scd_type != 1 and spec.condition is None and not spec.compared:
        raise ValueError(
            f"A Type {spec.scd_type} merge needs columns to compare, or a condition."
        )
    validate_batch_schema(source, spec)
    generated_cols = _get_generated_column_names(target, spec)
    required_cols = [*spec.keys, *spec.compared, *spec.previous, *spec.overwritten]
    require_columns(target, exclude_names(required_cols, generated_cols), "table")
    if spec.scd_type == 2:
        _require_type(target, spec.start, TIMESTAMP_TYPES, "a timestamp")
        _require_type(target, spec.end, TIMESTAMP_TYPES, "a timestamp")
    if updates_current_rows_only(target, spec):
        _require_type(target, spec.flag, (BooleanType,), "a boolean")

    # Metadata columns in the source are overwritten, so they need not be compatible. The target may
    # lack previous-value columns (which are then added) and sequence columns (which are not stored).
    metadata_cols = exclude_names(generated_cols, spec.previous_columns.values())
    optional_cols = exclude_names(
        [*spec.previous_columns.values(), *spec.sequence], target.names
    )
    exempt_cols = {name.lower() for name in [*metadata_cols, *optional_cols]}
    mismatches = [
        f"{result.column_name} is {result.status} (batch: {result.source_type}, table: {result.target_type})"
        for result in compare_schemas(target, source)
        if result.status in (INCOMPATIBLE, MISSING_IN_TARGET)
        and result.column_name not in exempt_cols
    ]
    if mismatches:
        raise ValueError(f"The batch does not fit the table: {'; '.join(mismatches)}.")


def _get_generated_column_names(schema: StructType, spec: MergeSpec) -> list[str]:
    return list(generated_columns(schema, spec, TimestampType()))


def _require_type(
    schema: StructType,
    name: str,
    allowed_types: tuple[type, ...],
    type_description: str,
) -> None:
    require_columns(schema, [name], "table")
    dtype = get_column_type(schema, name)
    if not isinstance(dtype, allowed_types):
        raise ValueError(
            f"Column {name} must be {type_description}, not {dtype.simpleString()}."
        )


def _can_widen(source: DataType, target: DataType) -> bool:
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        integer_digits_fit = (
            target.precision - target.scale >= source.precision - source.scale
        )
        return integer_digits_fit and target.scale >= source.scale
    return any(
        source in chain and target in chain[chain.index(source) :]
        for chain in _WIDENING_CHAINS
    )
