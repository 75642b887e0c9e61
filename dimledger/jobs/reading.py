"""Query the stored person dimensions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from dimledger.jobs.warehouse import PERSON, get_output_table, read_person_history
from dimledger.operators import reports, views
from dimledger.plans.export import export_since_last_pull
from dimledger.sources.catalog import read_table

PERIOD_START = datetime(2023, 1, 1)
PERIOD_END = datetime(2024, 1, 1)
FIRST_MONTH = date(2021, 1, 1)
LAST_MONTH = date(2024, 2, 1)
LAST_EXPORT_TIME = datetime(2024, 1, 1)


def scd2_current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current view, with exactly one row for each person who has a current version."""
    return views.get_current_versions(read_person_history(spark, data_dir), PERSON)


def scd2_as_of(
    spark: SparkSession, data_dir: str, at: datetime = PERIOD_START
) -> DataFrame:
    """Return a snapshot of the dimension as of ``at``."""
    return views.as_of(read_person_history(spark, data_dir), PERSON, at)


def scd2_with_current_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add current values to every version, so reports can group by historical or current values."""
    return views.with_current_values(read_person_history(spark, data_dir), PERSON)


def scd2_period_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net additions, removals and value changes over the reporting period."""
    return views.diff_period(
        read_person_history(spark, data_dir), PERSON, PERIOD_START, PERIOD_END
    )


def scd2_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a column-level audit trail with the time, old value and new value of each change."""
    return views.build_change_log(read_person_history(spark, data_dir), PERSON)


def scd2_monthly_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the persons in each city at the start of every month."""
    history = read_person_history(spark, data_dir)
    counts = reports.count_monthly_members(
        history, PERSON, "city", FIRST_MONTH, LAST_MONTH
    )
    return counts.withColumnRenamed("members", "persons")


def scd3_move_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count moves between each pair of cities, also as a share of all moves from the origin."""
    transitions = reports.build_transition_matrix(
        read_table(spark, data_dir, "person_type3"), PERSON, "city"
    )
    return transitions.withColumnRenamed("members", "persons")


def audit_incremental_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime = LAST_EXPORT_TIME,
) -> DataFrame:
    """Export the versions written since the last export, using ``at`` as the initial watermark."""
    history = read_table(spark, data_dir, "person_type2").drop("note")
    exported = export_since_last_pull(history, get_output_table(spark, out_dir), at)
    return exported.select(*PERSON.history_columns, "touched_at", "change_type")
