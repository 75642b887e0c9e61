"""Build person histories from timestamped sources: change records and full snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimledger.jobs.warehouse import PERSON, get_or_seed_table, get_output_table
from dimledger.operators import history, snapshots
from dimledger.plans import upkeep
from dimledger.sources.catalog import read_table


def scd2_event_time_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a history from the feed by event time (``changed_at``), regardless of load order."""
    result = history.build_event_time_history(
        read_table(spark, data_dir, "person_feed"), PERSON
    )
    return get_output_table(spark, out_dir).replace(*result)


def scd2_late_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving changes into the history by event time, rebuilding only affected persons.

    A new version's audit timestamps are set to the load time of its source record.
    """
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    feed_df = read_table(spark, data_dir, "person_feed")
    audited_df = feed_df.withColumns(
        {"created_at": feed_df.load_at, "updated_at": feed_df.load_at}
    )
    return upkeep.insert_late_changes(table, audited_df, PERSON).select(
        PERSON.history_columns
    )


def scd2_bitemporal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a bitemporal history (valid time and system time) so past reports are reproducible."""
    result = history.build_bitemporal_history(
        read_table(spark, data_dir, "person_feed"), PERSON
    )
    return get_output_table(spark, out_dir).replace(*result)


def scd2_from_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a history from full snapshots, with a gap wherever a person was missing."""
    snapshots_df = read_table(spark, data_dir, "person_snapshots")
    history_df = snapshots.build_history_from_snapshots(
        snapshots_df, PERSON, "snapshot_at"
    )
    return get_output_table(spark, out_dir).replace(history_df)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the persons added, changed or removed between consecutive full snapshots."""
    snapshots_df = read_table(spark, data_dir, "person_snapshots")
    return snapshots.diff_snapshots(snapshots_df, PERSON, "snapshot_at")
