"""Helpers for referencing columns by name, regardless of special characters or case."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DataType, StructType


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quoted_col(*path: str) -> Column:
    """Return the column or nested field at ``path``, treating dots and spaces as part of a name."""
    return expr(".".join(map(quoted, path)))


def quoted_cols(names: Iterable[str]) -> list[Column]:
    return [quoted_col(name) for name in names]


def struct_of(names: Iterable[str]) -> Column:
    """Combine the named columns into a struct.

    Structs compare field by field; null fields sort first and are equal to each other.
    """
    return expr(f"struct({', '.join(map(quoted, names))})")


def all_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.and_, conditions) if conditions else lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    conditions = list(conditions)
    return reduce(operator.or_, conditions) if conditions else lit(False)


def all_not_null(names: Iterable[str]) -> Column:
    return all_of(quoted_col(name).isNotNull() for name in names)


def get_column_type(schema: StructType, name: str) -> DataType | None:
    """Return the type of column ``name``, or None if missing. Case-insensitive, as in Spark."""
    return next((f.dataType for f in schema if f.name.lower() == name.lower()), None)


def exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the ``names`` not in ``excluded`` (case-insensitive), preserving order."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def filter_names(names: Iterable[str], included: Iterable[str]) -> list[str]:
    """Return the ``names`` that are in ``included`` (case-insensitive), preserving order."""
    included_lower = {name.lower() for name in included}
    return [name for name in names if name.lower() in included_lower]


def require_columns(schema: StructType, names: Iterable[str], label: str) -> None:
    if missing := exclude_names(names, schema.names):
        raise ValueError(f"The {label} lacks the column(s) {', '.join(missing)}.")
