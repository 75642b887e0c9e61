"""Dimension definitions and table helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from dimledger.functions.columns import require_columns
from dimledger.operators.facts import FactSpec
from dimledger.session import new_shared_path
from dimledger.sources.catalog import SCHEMAS, read_table, table_path
from dimledger.sources.table import VersionedTable
from dimledger.spec import Dimension

PERSON = Dimension(["id"], ["name", "age", "city"])
ACCOUNT = Dimension(
    ["person_id", "product"],
    ["tier", "points", "credit_limit"],
    start="valid_from",
    end="valid_to",
    flag="is_active",
)
TERRITORY = Dimension(["city"], ["territory"])
PAYMENTS = FactSpec(["person_id"], "paid_at")

# Effective time of ``person_batch`` and ``account_batch``.
BATCH_AS_OF = datetime(2024, 2, 1)

# Update condition: only an age increase of more than five years counts as a change.
AGE_INCREASE_CONDITION = "cast(source.age AS bigint) - target.age > 5"


def person_batch(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Read the person columns and any ``extra_columns`` from the incoming batch."""
    return read_table(spark, data_dir, "person_batch").select(
        "id", *PERSON.tracked, "note", *extra_columns
    )


def read_person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the key, tracked and validity columns of the Type 2 person dimension."""
    return read_table(spark, data_dir, "person_type2").select(PERSON.history_columns)


def get_output_table(spark: SparkSession, out_dir: str | None) -> VersionedTable:
    """Return the table at ``out_dir``, defaulting to a new path in the shared directory."""
    return VersionedTable(spark, out_dir or new_shared_path(spark))


def get_or_seed_table(
    spark: SparkSession, data_dir: str, name: str, out_dir: str | None
) -> VersionedTable:
    """Return the output table, seeding it from input table ``name`` if it does not exist."""
    table = get_output_table(spark, out_dir)
    if not table.exists():
        table.adopt(table_path(data_dir, name), StructType.fromDDL(SCHEMAS[name]))
    return table


def union_with_label(
    label_col: str, dfs: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Union the required ``columns`` of ``dfs``, prepending each source's name as ``label_col``."""
    labeled_dfs = []
    for name, df in dfs.items():
        require_columns(df.schema, columns, f"table {name}")
        labeled_dfs.append(df.select(lit(name).alias(label_col), *columns))
    return reduce(DataFrame.union, labeled_dfs)
