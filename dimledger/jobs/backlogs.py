"""Process the backlog of loads in the person change feed.

Each load is deduplicated to the record with the highest ``change_id`` per person. Changes take
effect at their load timestamp, and records with a null id are quarantined.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dimledger.jobs.warehouse import (
    AGE_INCREASE_CONDITION,
    PERSON,
    get_or_seed_table,
    get_output_table,
)
from dimledger.operators import backfill
from dimledger.operators.profiling import screen_loads
from dimledger.operators.records import prepare_merge_batches
from dimledger.plans.load import load_log
from dimledger.plans.series import (
    simulate_crash_before_commit,
    applied_loads,
    apply_loads,
    backfill_loads,
)
from dimledger.sources.catalog import read_table
from dimledger.sources.table import ROWS, VersionedTable
from dimledger.spec import MergeSpec

logger = logging.getLogger(__name__)

PERSON_HISTORY_SPEC = MergeSpec(
    PERSON.keys, PERSON.tracked, scd_type=2, sequence=["change_id"]
)


def feed_one_row_per_key(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the feed into merge batches with one row per person, partitioned by load."""
    feed_df = read_table(spark, data_dir, "person_feed").drop("changed_at")
    batches_df, rejected_df = prepare_merge_batches(feed_df, PERSON)
    table = get_output_table(spark, out_dir)
    txn = table.begin()
    txn.write(ROWS, batches_df, partition_by="load_at AS load")
    txn.set_aside(rejected_df)
    txn.commit(operation="replace")
    return table.read().select(
        "load_at", "id", "change_id", *PERSON.tracked, "note", "raw_rows", "superseded"
    )


def scd_apply_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create a Type 2 table from the first load and merge each later load in its own commit."""
    table = get_output_table(spark, out_dir)
    apply_loads(table, read_table(spark, data_dir, "person_feed"), PERSON_HISTORY_SPEC)
    return table.read()


def scd_restart_after_stop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a mid-write crash, resume the remaining loads, and return the load log.

    The second run recovers from the table path alone. The log must show each load exactly once.
    """
    feed_df = read_table(spark, data_dir, "person_feed")
    path = get_output_table(spark, out_dir).path
    simulate_crash_before_commit(
        VersionedTable(spark, path), feed_df, PERSON_HISTORY_SPEC
    )

    table = VersionedTable(spark, path)
    if table.exists():
        logger.info(
            "%s: %d rows are readable after the stop", path, table.read().count()
        )
    apply_loads(table, feed_df, PERSON_HISTORY_SPEC)
    count_cols = [
        "batch_rows",
        "rejected_rows",
        "inserted",
        "updated",
        "unchanged",
        "table_rows",
    ]
    log_df = load_log(table).where(col("batch_rows") > 0)
    return log_df.select(
        col("as_of").cast("timestamp_ntz").alias("load_at"), *count_cols
    )


def scd1_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the Type 1 table in one pass, with the same audit timestamps as per-load merges."""
    spec = replace(PERSON_HISTORY_SPEC, scd_type=1)
    return _run_backfill(spark, data_dir, "person_type1", out_dir, spec)


def scd2_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the Type 2 history in one pass, keeping every intermediate version."""
    return _run_backfill(spark, data_dir, "person_type2", out_dir, PERSON_HISTORY_SPEC)


def scd2_conditional_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    condition: str = AGE_INCREASE_CONDITION,
) -> DataFrame:
    """Backfill the Type 2 history in one pass, using ``condition`` to decide when to add a version.

    ``condition`` is a SQL predicate over ``source.*`` (the incoming record) and ``target.*`` (the
    version that is current at that record's load time).
    """
    spec = replace(PERSON_HISTORY_SPEC, condition=condition)
    return _run_backfill(spark, data_dir, "person_type2", out_dir, spec)


def scd2_screened_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    approved: Collection[datetime] = (),
) -> DataFrame:
    """Backfill the Type 2 history, quarantining loads that fail rate-based data quality checks.

    A bad load would create spurious versions for many persons, and the next load would add more.
    Quarantined records are stored only once across reruns. Loads in ``approved`` bypass the
    checks; if later loads have already been applied, roll those back first.
    """
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    feed_df = read_table(spark, data_dir, "person_feed")
    screening = screen_loads(
        feed_df, PERSON, approved=[*approved, *applied_loads(table)]
    )
    backfill_loads(table, screening.released, PERSON_HISTORY_SPEC, held=screening.held)
    return table.read()


def scd3_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the Type 3 table in one pass, keeping each person's most recent previous city."""
    spec = replace(PERSON_HISTORY_SPEC, scd_type=3, previous=["city"], audit=False)
    return _run_backfill(spark, data_dir, "person_type3", out_dir, spec)


def scd2_in_place_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the feed as classic Type 2, where updates stop after a person's first detected change.

    As in any classic merge, records with a null id are inserted rather than quarantined.
    """
    replayed_df = backfill.replay_in_place(
        read_table(spark, data_dir, "person_feed"), PERSON
    )
    return get_output_table(spark, out_dir).replace(replayed_df)


def scd2_conditional_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a history that adds a version when age exceeds the current one by more than five."""
    feed_df = read_table(spark, data_dir, "person_feed").drop("note", "changed_at")
    result = backfill.replay_conditionally(feed_df, PERSON, AGE_INCREASE_CONDITION)
    return get_output_table(spark, out_dir).replace(*result)


def _run_backfill(
    spark: SparkSession, data_dir: str, name: str, out_dir: str | None, spec: MergeSpec
) -> DataFrame:
    table = get_or_seed_table(spark, data_dir, name, out_dir)
    backfill_loads(table, read_table(spark, data_dir, "person_feed"), spec)
    return table.read()
