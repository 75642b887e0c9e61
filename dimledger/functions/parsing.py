"""Strict string parsers. They return null for invalid input, do not trim, and never raise."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

# Accepted formats. The digit limits prevent numbers from overflowing their target type.
_ID_PATTERN = "[0-9]{1,18}"
_INTEGER_PATTERN = "-?[0-9]{1,9}"
_BOOLEAN_PATTERN = "(?i:true|false)"
_TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def parse_identifier(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a ``bigint``."""
    return _parse(text, _ID_PATTERN, "bigint")


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign followed by 1 to 9 ASCII digits as an ``int``."""
    return _parse(text, _INTEGER_PATTERN, "int")


def parse_flag(text: Column) -> Column:
    """Parse ``true`` or ``false`` (ASCII case-insensitive) as a ``boolean``."""
    return _parse(text, _BOOLEAN_PATTERN, "boolean")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid Gregorian ``YYYY-MM-DD HH:MM:SS`` string as a ``timestamp_ntz``."""
    return _parse(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def _parse(text: Column, pattern: str, dtype: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(dtype))
