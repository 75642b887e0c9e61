"""Merge one batch into a stored dimension using the standard SCD rules.

Batch rows with a null or duplicate key are rejected with a reason. Existing rows are never dropped,
even if they are invalid. Each job reads its table back and returns it.
"""

from __future__ import annotations

from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, lower, trim

from dimledger.functions.times import timestamp_literal
from dimledger.jobs.warehouse import (
    ACCOUNT,
    AGE_INCREASE_CONDITION,
    BATCH_AS_OF,
    PERSON,
    get_or_seed_table,
    get_output_table,
    person_batch,
)
from dimledger.operators.merge import CHANGE_TYPE
from dimledger.operators.records import REJECT_REASON
from dimledger.plans.load import apply_scd
from dimledger.sources.catalog import read_table
from dimledger.sources.table import CHANGE_ROWS, REJECTED, VersionedTable

# Run time of the feed loader, later than the feed's last load.
FEED_RUN_TIME = datetime(2024, 10, 1)


def scd1_change_gated(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Type 1 upsert: update and timestamp only the changed persons, and insert new ones."""
    table = get_or_seed_table(spark, data_dir, "person_type1", out_dir)
    return _merge_persons(table, person_batch(spark, data_dir), scd_type=1)


def scd1_insert_only(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Type 1 with no tracked columns: insert new persons and leave existing rows unchanged."""
    table = get_or_seed_table(spark, data_dir, "person_type1", out_dir)
    return _merge_persons(
        table, person_batch(spark, data_dir), scd_type=1, update_columns=[]
    )


def scd1_partial_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Type 1 from a city-only batch: other columns are preserved on update and null on insert."""
    table = get_or_seed_table(spark, data_dir, "person_type1", out_dir)
    city_updates = person_batch(spark, data_dir).select("id", "city")
    return _merge_persons(table, city_updates, scd_type=1, update_columns=["city"])


def merge_change_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a Type 1 merge and return its change data feed: inserts, pre-images and post-images."""
    table = get_or_seed_table(spark, data_dir, "person_type1", out_dir)
    batch = person_batch(spark, data_dir)
    return _merge_and_read_side_output(
        table, batch, CHANGE_ROWS, CHANGE_TYPE, scd_type=1, change_rows=True
    )


def audit_actor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run two loaders on one Type 1 table, recording which created and last updated each row.

    The first creates the table from the person batch. The second merges each person's latest feed
    record.
    """
    table = get_output_table(spark, out_dir)
    columns = [*PERSON.keys, *PERSON.tracked]
    batch = person_batch(spark, data_dir).select(columns)
    _merge_persons(table, batch, scd_type=1, actor="batch_loader")
    feed = read_table(spark, data_dir, "person_feed").select("change_id", *columns)
    return _merge_persons(
        table,
        feed,
        scd_type=1,
        actor="feed_loader",
        as_of=FEED_RUN_TIME,
        sequence_columns=["change_id"],
    )


def merge_composite_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Type 1 on active accounts by person and product, from a batch with narrower numeric types."""
    columns = [*ACCOUNT.keys, *ACCOUNT.tracked]
    table = _init_active_accounts_table(spark, data_dir, out_dir, *columns, "opened_on")
    batch = read_table(spark, data_dir, "account_batch").select(columns)
    return _merge_accounts(table, batch, scd_type=1, audit_columns=False)


def scd1_nested_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Type 1 on active accounts, tracking float, array, struct, map and binary columns.

    Reordering the ``tags`` array counts as a change; reordering the ``settings`` map does not.
    """
    table = _init_active_accounts_table(spark, data_dir, out_dir, "*")
    batch = read_table(spark, data_dir, "account_batch").drop("channel")
    tracked_columns = ["score", "tags", "address", "settings", "badge"]
    merged = _merge_accounts(table, batch, scd_type=1, update_columns=tracked_columns)
    return merged.select(*ACCOUNT.keys, "tags", "address", "created_at", "updated_at")


def scd2_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Type 2: close each changed person's current version, keeping its values, and open a new one.

    A change to a version that starts at or after the batch's effective time is rejected as stale.
    """
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    return _merge_persons(table, person_batch(spark, data_dir), scd_type=2)


def merge_rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run a Type 2 merge and return the rejected batch rows and reasons, to be fixed upstream."""
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    return _merge_and_read_side_output(
        table, person_batch(spark, data_dir), REJECTED, REJECT_REASON, scd_type=2
    )


def scd2_custom_condition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Type 2 in which only an age increase of more than five years opens a new version."""
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    batch = person_batch(spark, data_dir)
    return _merge_persons(
        table, batch, scd_type=2, custom_update_condition=AGE_INCREASE_CONDITION
    )


def scd2_custom_column_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Type 2 on the account dimension, which uses custom validity column names.

    The batch has no ``opened_on`` column, so a new version inherits it from the previous version.
    """
    merged = _merge_accounts(
        get_or_seed_table(spark, data_dir, "account_dim", out_dir),
        read_table(spark, data_dir, "account_batch").drop("channel"),
        scd_type=2,
        effective_date_col=ACCOUNT.start,
        end_date_col=ACCOUNT.end,
        is_current_col=ACCOUNT.flag,
        audit_columns=False,
    )
    return merged.select(
        *ACCOUNT.keys, *ACCOUNT.tracked, "opened_on", *ACCOUNT.validity
    )


def scd2_merge_newest_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the feed's latest load into the Type 2 history, as of its load time."""
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    feed = read_table(spark, data_dir, "person_feed").drop("changed_at")
    load_at, batch = _get_latest_rows(feed, "load_at")
    return _merge_persons(
        table, batch, scd_type=2, as_of=load_at, sequence_columns=["change_id"]
    )


def scd_hybrid_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Hybrid Type 1/2: overwrite the name in all versions; open a version for a new age or city."""
    merged = _merge_persons(
        get_or_seed_table(spark, data_dir, "person_type2", out_dir),
        person_batch(spark, data_dir).drop("note"),
        scd_type=2,
        update_columns=["age", "city"],
        overwrite_columns=["name"],
        audit_columns=False,
    )
    return merged.select(PERSON.history_columns)


def scd2_full_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Type 2 from the latest full snapshot, also closing versions of persons missing from it."""
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    snapshot_at, snapshot = _get_latest_rows(
        read_table(spark, data_dir, "person_snapshots"), "snapshot_at"
    )
    merged = _merge_persons(
        table, snapshot, scd_type=2, as_of=snapshot_at, close_missing=True
    )
    return merged.select(PERSON.history_columns)


def scd3_per_column(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Type 3 on city and age: each previous value is updated only when its own column changes."""
    table = get_or_seed_table(spark, data_dir, "person_type3", out_dir)
    batch = person_batch(spark, data_dir)
    merged = _merge_persons(
        table, batch, scd_type=3, prev_value_columns=["city", "age"]
    )
    return merged.select(
        *batch.columns,
        "prev_city",
        "prev_age",
        "is_current",
        "created_at",
        "updated_at",
    )


def scd3_custom_condition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Type 3 that ignores blank cities and case or padding changes, to preserve ``prev_city``."""

    def normalize(column: str) -> Column:
        return lower(trim(coalesce(col(column), lit(""))))

    city_changed = (normalize("source.city") != "") & (
        normalize("source.city") != normalize("target.city")
    )
    return _merge_persons(
        get_or_seed_table(spark, data_dir, "person_type3", out_dir),
        person_batch(spark, data_dir),
        scd_type=3,
        prev_value_columns=["city"],
        audit_columns=False,
        custom_update_condition=city_changed,
    )


def _merge_persons(
    table: VersionedTable, batch: DataFrame, **options: Any
) -> DataFrame:
    options = {"update_columns": PERSON.tracked, "as_of": BATCH_AS_OF} | options
    return apply_scd(table.spark, batch, table.path, PERSON.keys, **options)


def _merge_and_read_side_output(
    table: VersionedTable,
    batch: DataFrame,
    dataset: str,
    label_col: str,
    **options: Any,
) -> DataFrame:
    """Merge the batch and return ``label_col`` and the batch columns of side output ``dataset``."""
    previous_version = table.newest_version()
    _merge_persons(table, batch, **options)
    merge_skipped = table.newest_version() == previous_version
    side_output = (
        batch.withColumn(label_col, lit(""))
        if merge_skipped
        else table.dataset(dataset)
    )
    return side_output.select(
        col(label_col).alias(label_col.lstrip("_")), *batch.columns
    )


def _merge_accounts(
    table: VersionedTable, batch: DataFrame, **options: Any
) -> DataFrame:
    options = {"update_columns": ACCOUNT.tracked, "as_of": BATCH_AS_OF} | options
    return apply_scd(table.spark, batch, table.path, ACCOUNT.keys, **options)


def _init_active_accounts_table(
    spark: SparkSession, data_dir: str, out_dir: str | None, *columns: str
) -> VersionedTable:
    """Return the output table, seeding it with the active accounts if it does not exist."""
    table = get_output_table(spark, out_dir)
    if not table.exists():
        accounts = read_table(spark, data_dir, "account_dim")
        table.replace(accounts.where(ACCOUNT.is_current()).select(*columns))
    return table


def _get_latest_rows(df: DataFrame, time_col: str) -> tuple[datetime, DataFrame]:
    """Return the maximum of ``time_col`` and the matching rows, with that column dropped."""
    latest_time = df.agg(F.max(time_col)).first()[0] or BATCH_AS_OF
    return latest_time, df.where(col(time_col) == timestamp_literal(latest_time)).drop(
        time_col
    )
