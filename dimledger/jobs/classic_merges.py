"""Merge the person batch in classic mode, for tables whose consumers depend on its semantics.

Changes to or from null are not detected. Rows with a null or new id are inserted even if they are
duplicates; only duplicates of an existing id are rejected, because the match is ambiguous.
"""

from __future__ import annotations

from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dimledger.jobs.warehouse import (
    BATCH_AS_OF,
    PERSON,
    get_or_seed_table,
    person_batch,
)
from dimledger.plans.load import apply_scd, load_log
from dimledger.session import new_shared_path
from dimledger.sources.table import VersionedTable
from dimledger.spec import Mode


def scd1_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert without auditing: overwrite tracked columns of matched persons and insert new ones."""
    table = get_or_seed_table(spark, data_dir, "person_type1", out_dir)
    return _merge(table, person_batch(spark, data_dir), Mode.CLASSIC, scd_type=1)


def scd1_audited(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert with auditing: set audit timestamps on insert and preserve them on update."""
    table = get_or_seed_table(spark, data_dir, "person_type1", out_dir)
    return _merge(
        table, person_batch(spark, data_dir), Mode.CLASSIC_AUDITED, scd_type=1
    )


def scd2_expire_in_place(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite and expire changed current rows without adding a version, and insert new persons.

    An expired person is never updated again; use ``scd2_reopen_frozen_keys`` to fix this.
    """
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    return _merge(
        table, person_batch(spark, data_dir, "effective_date"), Mode.CLASSIC, scd_type=2
    )


def scd2_audited(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Expire changed rows in place and insert new persons, setting audit timestamps on both."""
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    batch_df = person_batch(spark, data_dir, "effective_date")
    return _merge(table, batch_df, Mode.CLASSIC_AUDITED, scd_type=2)


def scd3_row_shift(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """On any tracked change, overwrite the row and save its previous city, even if unchanged."""
    table = get_or_seed_table(spark, data_dir, "person_type3", out_dir)
    batch_df = person_batch(spark, data_dir, "prev_city")
    return _merge(
        table, batch_df, Mode.CLASSIC, scd_type=3, prev_value_columns=["city"]
    )


def scd3_listed_only(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare and update only the city of current rows, saving the old value; add audit columns."""
    table = get_or_seed_table(spark, data_dir, "person_type3", out_dir)
    batch_df = person_batch(spark, data_dir, "prev_city")
    return _merge(
        table, batch_df, Mode.CLASSIC_AUDITED, scd_type=3, prev_value_columns=["city"]
    )


def scd3_add_missing_prev(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Convert the Type 1 table to Type 3 while merging, adding previous age and city as strings."""
    table = get_or_seed_table(spark, data_dir, "person_type1", out_dir)
    batch_df = person_batch(spark, data_dir)
    return _merge(
        table, batch_df, Mode.CLASSIC, scd_type=3, prev_value_columns=["age", "city"]
    )


def scd_all_types_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the same batch into the Type 1, 2 and 3 tables, and report the row counts of each.

    A failed merge raises its error and leaves its table unchanged.
    """
    base_path = out_dir or new_shared_path(spark)
    batch_df = person_batch(spark, data_dir)
    reports = []
    for scd_type in (1, 2, 3):
        table_name = f"person_type{scd_type}"
        table = get_or_seed_table(
            spark, data_dir, table_name, f"{base_path}/{table_name}"
        )
        reports.append(_merge_and_count(table, batch_df, scd_type))
    return reduce(DataFrame.union, reports)


def _merge_and_count(
    table: VersionedTable, batch_df: DataFrame, scd_type: int
) -> DataFrame:
    version_before = table.newest_version()
    merged_df = _merge(
        table, batch_df, Mode.CLASSIC, scd_type=scd_type, prev_value_columns=["city"]
    )
    # An empty batch writes no log entry; the aggregation still yields one row, filled with zeros.
    log_df = load_log(table).where(col("version") > version_before)
    return log_df.agg(
        lit(scd_type).alias("scd_type"),
        lit(table.read(version_before).count()).cast("bigint").alias("rows_before"),
        F.sum("inserted").alias("rows_inserted"),
        F.sum("rejected_rows").alias("rows_rejected"),
        F.sum("rows_updated").alias("rows_updated"),
        lit(merged_df.count()).cast("bigint").alias("rows_after"),
    ).fillna(0)


def _merge(
    table: VersionedTable, batch_df: DataFrame, mode: Mode, **options: Any
) -> DataFrame:
    return apply_scd(
        table.spark,
        batch_df,
        table.path,
        PERSON.keys,
        PERSON.tracked,
        as_of=BATCH_AS_OF,
        mode=mode,
        **options,
    )
