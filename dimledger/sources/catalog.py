"""Warehouse input tables, each stored as a ``<name>.parquet`` file or folder in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PERSON = "id bigint, name string, age int, city string, note string"
_VALIDITY = "effective_date timestamp_ntz, end_date timestamp_ntz, is_current boolean"
_AUDIT = "created_at timestamp_ntz, updated_at timestamp_ntz"
_ACCOUNT_DETAILS = (
    "score double, tags array<string>, address struct<street: string, city: string>, "
    "settings map<string, string>, badge binary"
)

SCHEMAS = {
    "person_type1": f"{_PERSON}, {_AUDIT}",
    "person_type2": f"{_PERSON}, {_VALIDITY}, {_AUDIT}",
    "person_type3": f"{_PERSON}, prev_city string, is_current boolean",
    "person_batch": f"{_PERSON}, effective_date timestamp_ntz, prev_city string",
    "person_feed": f"change_id bigint, load_at timestamp_ntz, changed_at timestamp_ntz, {_PERSON}",
    "person_snapshots": "id bigint, snapshot_at timestamp_ntz, name string, age int, city string",
    "legacy_export": (
        "line_id bigint, id string, name string, age string, city string, "
        "effective_date string, end_date string, is_current string"
    ),
    "account_dim": (
        "person_id bigint, product string, tier string, points bigint, "
        f"credit_limit decimal(14,2), {_ACCOUNT_DETAILS}, opened_on date, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_active boolean"
    ),
    "account_batch": (
        "person_id bigint, product string, tier string, points int, "
        f"credit_limit decimal(10,2), {_ACCOUNT_DETAILS}, channel string"
    ),
    "payments": "payment_id bigint, person_id bigint, paid_at timestamp_ntz, amount decimal(12,2)",
    "id_changes": "old_id bigint, new_id bigint, changed_at timestamp_ntz",
    "city_territories": f"city string, territory string, {_VALIDITY}",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_file_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its inferred schema, so missing columns can be detected."""
    return spark.read.parquet(table_path(data_dir, name))
