"""Metadata columns managed by the library: validity, previous-value and audit columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, when
from pyspark.sql.types import BooleanType, DataType, StringType, StructField, StructType

from dimledger.functions.columns import quoted_col, get_column_type, exclude_names
from dimledger.spec import MergeSpec, Mode

CREATED_BY = "created_by"
CREATED_AT = "created_at"
UPDATED_BY = "updated_by"
UPDATED_AT = "updated_at"
AUDIT_COLUMNS = (CREATED_BY, CREATED_AT, UPDATED_BY, UPDATED_AT)
# Flags an inferred member: a placeholder row for a key that has only appeared in facts so far.
INFERRED = "is_inferred"
# Lineage columns: the number of rows compacted into a version, and the column prefix for its original
# key before a key merge. Like INFERRED, they apply to one version and are not inherited by later ones.
SOURCE_ROWS = "source_rows"
FOLDED_PREFIX = "folded_from_"


def generated_columns(
    data_schema: StructType, spec: MergeSpec, time_type: DataType
) -> dict[str, DataType]:
    """Return the name and type of each metadata column that ``spec`` adds to ``data_schema``."""
    columns: dict[str, DataType] = {}
    if spec.scd_type == 2:
        columns |= {
            spec.start: time_type,
            spec.end: time_type,
            spec.flag: BooleanType(),
        }
    for name, previous_name in spec.previous_columns.items():
        columns[previous_name] = (
            get_column_type(data_schema, name) if spec.is_standard else StringType()
        )
    if spec.audit:
        for actor_col, time_col in ((CREATED_BY, CREATED_AT), (UPDATED_BY, UPDATED_AT)):
            if spec.actor is not None:
                columns[actor_col] = StringType()
            columns[time_col] = time_type
    return columns


def new_table_schema(
    source_schema: StructType, spec: MergeSpec, time_type: DataType
) -> StructType:
    """Build the schema for a new table: the source data columns, then the generated columns."""
    generated = generated_columns(source_schema, spec, time_type)
    excluded = [*generated, *exclude_names(spec.sequence, spec.tracked)]
    columns = {
        name: source_schema[name].dataType
        for name in exclude_names(source_schema.names, excluded)
    } | generated
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def ensure_columns(
    target_df: DataFrame, spec: MergeSpec, time_type: DataType
) -> DataFrame:
    """Add any missing previous-value and audit columns to an existing table, filled with nulls."""
    generated = generated_columns(target_df.schema, spec, time_type)
    missing_cols = exclude_names(generated, [*target_df.columns, *spec.validity])
    if not missing_cols:
        return target_df
    return target_df.withColumns(
        {name: lit(None).cast(generated[name]) for name in missing_cols}
    )


def inherited_columns(
    table_schema: StructType, supplied_cols: Iterable[str], spec: MergeSpec
) -> list[str]:
    """Return the unsupplied data columns that a new Type 2 version inherits from those it expires."""
    if not spec.keeps_history:
        return []
    lineage_cols = [INFERRED, SOURCE_ROWS, *[FOLDED_PREFIX + key for key in spec.keys]]
    return exclude_names(
        table_schema.names,
        [*supplied_cols, *spec.validity, *AUDIT_COLUMNS, *lineage_cols],
    )


def updates_current_rows_only(table_schema: StructType, spec: MergeSpec) -> bool:
    """Return whether only current rows are updated. Without a flag, all Type 3 rows are current."""
    if spec.scd_type == 3:
        return (
            spec.mode is not Mode.CLASSIC
            and get_column_type(table_schema, spec.flag) is not None
        )
    return spec.scd_type == 2


def new_row_metadata(spec: MergeSpec, now: Column) -> dict[str, Column]:
    """Return the metadata values for a new row. These override any values from the source."""
    metadata = _audit_values(spec, now, CREATED_BY, CREATED_AT) | _audit_values(
        spec, now, UPDATED_BY, UPDATED_AT
    )
    if spec.scd_type == 2:
        metadata |= {spec.start: now, spec.end: lit(None), spec.flag: lit(True)}
    return metadata


def insert_metadata(
    table_schema: StructType, spec: MergeSpec, now: Column
) -> dict[str, Column]:
    """Return ``new_row_metadata`` for an existing table, setting its current flag if it uses one."""
    current_flag = (
        {spec.flag: lit(True)} if updates_current_rows_only(table_schema, spec) else {}
    )
    return new_row_metadata(spec, now) | current_flag


def update_metadata(spec: MergeSpec, now: Column) -> dict[str, Column]:
    """Return the metadata values for an updated row."""
    return _audit_values(spec, now, UPDATED_BY, UPDATED_AT)


def expiry_metadata(spec: MergeSpec, now: Column) -> dict[str, Column]:
    """Return the metadata values that expire a Type 2 version."""
    return {spec.end: now, spec.flag: lit(False)} | update_metadata(spec, now)


def cast_to_table_types(
    table_schema: StructType, values: Mapping[str, Column]
) -> dict[str, Column]:
    """Cast ``values`` to the table's column types, keyed by name in the table's casing."""
    by_name = {name.lower(): value for name, value in values.items()}
    return {
        field.name: by_name[field.name.lower()].cast(field.dataType)
        for field in table_schema.toNullable()
        if field.name.lower() in by_name
    }


def assign(df: DataFrame, condition: Column, values: Mapping[str, Column]) -> DataFrame:
    """Set ``values`` on rows matching ``condition``, evaluating each against the original row."""
    updates = cast_to_table_types(df.schema, values)
    return df.withColumns(
        {
            name: when(condition, value).otherwise(quoted_col(name))
            for name, value in updates.items()
        }
    )


def conform_to_schema(
    df: DataFrame, table_schema: StructType, metadata: Mapping[str, Column]
) -> DataFrame:
    """Conform ``df`` to the table: set ``metadata``, widen types and null-fill missing columns."""
    return df.select(conformed_columns(df.schema, table_schema, metadata))


def conformed_columns(
    schema: StructType, table_schema: StructType, metadata: Mapping[str, Column]
) -> list[Column]:
    """Return the expressions that ``conform_to_schema`` selects for input with the given ``schema``."""
    null_cols = {
        name: lit(None)
        for name in exclude_names(table_schema.names, [*schema.names, *metadata])
    }
    cols_to_widen = {
        field.name: quoted_col(field.name)
        for field in schema
        if get_column_type(table_schema, field.name) not in (None, field.dataType)
    }
    values = cast_to_table_types(
        table_schema, null_cols | cols_to_widen | dict(metadata)
    )
    return [
        (values[name] if name in values else quoted_col(name)).alias(name)
        for name in table_schema.names
    ]


def _audit_values(
    spec: MergeSpec, now: Column, actor_col: str, time_col: str
) -> dict[str, Column]:
    if not spec.audit:
        return {}
    return (
        {time_col: now}
        if spec.actor is None
        else {actor_col: lit(spec.actor), time_col: now}
    )
