"""Repair, compact, roll back and re-key the stored person history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when, year

from dimledger.jobs.warehouse import (
    PAYMENTS,
    PERSON,
    get_or_seed_table,
    get_output_table,
    read_person_history,
)
from dimledger.operators import keys, repair, views
from dimledger.plans import upkeep
from dimledger.plans.series import undo_loads
from dimledger.sources.catalog import read_table

ROLLBACK_TO = datetime(2023, 7, 1)
ARCHIVE_CUTOFF = datetime(2023, 1, 1)


def scd2_reopen_frozen_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore a current version for each person whose versions have all expired."""
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    return upkeep.reopen_frozen_keys(table, PERSON).select(PERSON.history_columns)


def scd2_repair_intervals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute end dates and current flags so each person's versions have no gaps or overlaps."""
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    repaired_df = upkeep.rewrite_history(table, PERSON, repair.repair_intervals)
    return repaired_df.select(PERSON.history_columns)


def scd2_compact_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the history by merging adjacent or overlapping versions with identical values."""
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    compacted_df = upkeep.rewrite_history(table, PERSON, repair.compact_versions)
    return compacted_df.select(*PERSON.history_columns, repair.SOURCE_ROWS)


def scd2_inferred_members(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add an inferred member (placeholder row) for each payer missing from the dimension."""
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    payments_df = read_table(spark, data_dir, "payments")
    history_df = upkeep.add_placeholders(table, PERSON, payments_df, PAYMENTS.keys)
    return history_df.select(*PERSON.history_columns, repair.INFERRED)


def scd2_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime = ROLLBACK_TO,
) -> DataFrame:
    """Roll back all loads after ``at`` so they can be rerun with corrected input."""
    return undo_loads(
        get_or_seed_table(spark, data_dir, "person_type2", out_dir), PERSON, at
    )


def scd2_archive_closed_versions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive versions closed by ``at``, partitioned by year, and return both storage tiers.

    Both tiers are updated in one atomic commit, so readers never see missing or duplicate rows.
    """
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    upkeep.archive_versions(table, PERSON, at)
    archive_year = when(col(upkeep.STORAGE_TIER) == "archive", year(PERSON.end))
    return upkeep.read_with_archive(table).withColumn(upkeep.ARCHIVE_YEAR, archive_year)


def scd2_surrogate_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each version a dense, deterministic surrogate key for fact tables to reference."""
    key_map_df = keys.generate_surrogate_keys(
        read_person_history(spark, data_dir), PERSON
    )
    return get_output_table(spark, out_dir).replace(key_map_df)


def durable_key_resolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each retired person id to its final replacement, and flag ids in cycles."""
    id_changes_df = read_table(spark, data_dir, "id_changes")
    key_map_df = keys.resolve_durable_keys(id_changes_df, "old_id", "new_id")
    return get_output_table(spark, out_dir).replace(key_map_df)


def scd2_merge_durable_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the histories of retired ids into the surviving id, whose versions take precedence.

    ``source_id`` is the id under which a version was first stored.
    """
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    id_changes_df = read_table(spark, data_dir, "id_changes")
    merged_df = upkeep.merge_retired_keys(
        table, PERSON, id_changes_df, "old_id", "new_id"
    )
    source_id = coalesce("folded_from_id", "id").alias("source_id")
    return merged_df.select("id", source_id, *PERSON.tracked, *PERSON.validity)


def scd2_to_scd3(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Derive a Type 3 table from the history, with the latest values and previous distinct city."""
    type3_df = views.to_type3(read_person_history(spark, data_dir), PERSON, ["city"])
    return get_output_table(spark, out_dir).replace(type3_df)
