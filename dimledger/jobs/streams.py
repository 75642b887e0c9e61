"""Replay the stored feed and payments through the streaming sinks.

Each job splits its input into micro-batches; the stream stops after each and resumes from its
checkpoint. For a live source, pass the same sink to ``streaming.runner.start``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dimledger.jobs.warehouse import (
    PAYMENTS,
    PERSON,
    get_or_seed_table,
    get_output_table,
    read_person_history,
)
from dimledger.operators.snapshots import find_key_removals
from dimledger.operators.temporal import VersionIndex
from dimledger.plans import upkeep
from dimledger.session import new_shared_path
from dimledger.sources.catalog import read_table
from dimledger.sources.table import VersionedTable
from dimledger.spec import MergeSpec
from dimledger.streaming import dimensions, intake
from dimledger.streaming.replay import (
    assign_random_deliveries,
    assign_ordered_deliveries,
    replay,
)
from dimledger.streaming.runner import Sink

NUM_MICRO_BATCHES = 3
LATE_ARRIVAL_THRESHOLD = timedelta(days=31)


def stream_scd1_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each person's latest values from a stream of out-of-order records."""
    feed = read_table(spark, data_dir, "person_feed")
    return _stream_unordered(
        feed, dimensions.latest_values_sink(PERSON), out_dir
    ).read()


def stream_scd2_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a Type 2 history by event time (``changed_at``), revising it for late records."""
    feed = read_table(spark, data_dir, "person_feed")
    return _stream_unordered(
        feed, dimensions.event_time_history_sink(PERSON), out_dir
    ).read()


def stream_apply_deletes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain a Type 2 history from a stream with deletes; a later upsert can reinsert a person.

    The feed has no deletes, so one is generated whenever a person is missing from the next full
    snapshot.
    """
    removals = find_key_removals(
        read_table(spark, data_dir, "person_snapshots"), PERSON, "snapshot_at"
    )
    deletes = removals.toDF("id", "changed_at").withColumn("operation", lit("delete"))
    upserts = read_table(spark, data_dir, "person_feed").withColumn(
        "operation", lit("upsert")
    )
    feed = upserts.unionByName(deletes, allowMissingColumns=True)
    sink = dimensions.event_time_history_sink(
        PERSON, deletes_when="operation = 'delete'"
    )
    return _stream_unordered(feed, sink, out_dir).read()


def stream_scd3_previous_city(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each person's previous city and the load that changed it, applying loads in order."""
    feed = read_table(spark, data_dir, "person_feed")
    table = get_output_table(spark, out_dir)
    spec = MergeSpec(
        PERSON.keys, PERSON.tracked, scd_type=3, previous=["city"], audit=False
    )
    sink = dimensions.ordered_loads_sink(spec, moved_at="moved_at")
    replay(feed, assign_ordered_deliveries(feed, NUM_MICRO_BATCHES), table, sink)
    return table.read()


def stream_feed_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the change stream, and accept or quarantine each record."""
    feed = read_table(spark, data_dir, "person_feed")
    outcomes = _read_with_quarantine(
        _stream_unordered(feed, intake.validated_records_sink(PERSON), out_dir)
    )
    return outcomes.select("change_id", "id", "load_at", "changed_at", "outcome")


def stream_change_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily counts of change records, distinct persons and records over a month late."""
    feed = read_table(spark, data_dir, "person_feed")
    counts = _stream_unordered(
        feed, intake.daily_counts_sink(PERSON, LATE_ARRIVAL_THRESHOLD), out_dir
    ).read()
    return counts.withColumnRenamed("keys", "persons")


def stream_fact_lookup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich a payment stream with each payer's version, quarantining unmatched payments."""
    return _read_payment_outcomes(_stream_payments(spark, data_dir, out_dir))


def stream_release_held_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich the payment stream, add placeholders for unknown payers and reprocess their payments.

    Only quarantined payments are looked up again; matched payments are not rewritten. Both the
    payments and the extended history are stored under ``out_dir``.
    """
    root = out_dir or new_shared_path(spark)
    payment_table = _stream_payments(spark, data_dir, f"{root}/payments")
    person_table = get_or_seed_table(
        spark, data_dir, "person_type2", f"{root}/person_type2"
    )
    quarantined = payment_table.dataset(intake.QUARANTINE)
    upkeep.add_placeholders(person_table, PERSON, quarantined, PAYMENTS.keys)
    intake.reprocess_quarantined_facts(
        payment_table, PAYMENTS, upkeep.read_with_archive(person_table), PERSON
    )
    return _read_payment_outcomes(payment_table)


def _stream_payments(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> VersionedTable:
    sink = intake.fact_lookup_sink(
        PAYMENTS, VersionIndex(read_person_history(spark, data_dir), PERSON)
    )
    return _stream_unordered(read_table(spark, data_dir, "payments"), sink, out_dir)


def _read_payment_outcomes(table: VersionedTable) -> DataFrame:
    outcomes = _read_with_quarantine(table).replace(
        "unknown_key", "unknown_person", "outcome"
    )
    return outcomes.select(
        "payment_id", "person_id", "outcome", "effective_date", "city"
    )


def _stream_unordered(df: DataFrame, sink: Sink, out_dir: str | None) -> VersionedTable:
    table = get_output_table(df.sparkSession, out_dir)
    replay(df, assign_random_deliveries(NUM_MICRO_BATCHES), table, sink)
    return table


def _read_with_quarantine(table: VersionedTable) -> DataFrame:
    return table.read().unionByName(table.dataset(intake.QUARANTINE))
