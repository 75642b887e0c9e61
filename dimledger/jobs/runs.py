"""Multi-stage pipelines in which each stage reads the stored output of the previous one."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, trunc, when, zeroifnull

from dimledger.jobs.maintenance import ARCHIVE_CUTOFF
from dimledger.jobs.warehouse import (
    BATCH_AS_OF,
    PAYMENTS,
    PERSON,
    get_or_seed_table,
    person_batch,
)
from dimledger.operators.bookkeeping import INFERRED
from dimledger.operators.facts import point_in_time_join
from dimledger.operators.skew import Lookup
from dimledger.operators.snapshots import find_removed_keys
from dimledger.plans import upkeep
from dimledger.plans.load import apply_scd
from dimledger.plans.series import undo_loads
from dimledger.session import new_shared_path
from dimledger.sources.catalog import read_table
from dimledger.sources.table import ROWS, VersionedTable

RECOVERY_POINT = datetime(2022, 6, 1)

# Maps each table that references persons to its person id column.
_PERSON_COLUMNS = {
    "person_type1": "id",
    "person_type2": "id",
    "person_type3": "id",
    "account_dim": "person_id",
    "payments": "person_id",
}


def warehouse_nightly_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the person batch, add placeholders, enrich the payments and publish monthly totals.

    Writes ``person_type2``, ``booked_payments`` and ``monthly_totals`` under ``out_dir``. A
    payment's ``outcome`` is "matched", "placeholder" or "unmatched". The totals are published only
    if they reconcile with the source payments.
    """
    root = out_dir or new_shared_path(spark)
    payments = read_table(spark, data_dir, "payments")
    person_table = get_or_seed_table(
        spark, data_dir, "person_type2", f"{root}/person_type2"
    )
    _merge_batch(person_table, data_dir)
    upkeep.add_placeholders(person_table, PERSON, payments, PAYMENTS.keys)

    person_dim = replace(PERSON, tracked=[*PERSON.tracked, INFERRED])
    enriched = point_in_time_join(
        payments, PAYMENTS, upkeep.read_with_archive(person_table), person_dim
    )
    outcome = when(col(INFERRED), "placeholder").when(col("has_version"), "matched")
    enriched = VersionedTable(spark, f"{root}/booked_payments").replace(
        enriched.withColumn("outcome", outcome.otherwise("unmatched")).drop(
            INFERRED, "has_version"
        )
    )

    month_start = trunc(col("paid_at").cast("date"), "month").alias("month_start")
    aggregates = count("*").alias("payment_count"), zeroifnull(F.sum("amount")).alias(
        "total_amount"
    )
    transaction = VersionedTable(spark, f"{root}/monthly_totals").begin()
    totals = transaction.write(
        ROWS, enriched.groupBy(month_start, "city", "outcome").agg(*aggregates)
    )
    expected = payments.agg(*aggregates).first()
    actual = totals.agg(
        *[zeroifnull(F.sum(name)) for name in expected.asDict()]
    ).first()
    if actual != expected:
        raise RuntimeError(
            f"The totals come to {tuple(actual)}, not to {tuple(expected)}."
        )
    transaction.commit(
        operation="publish", payments=expected[0], amount=str(expected[1])
    )
    return totals


def scd2_recover_and_reload(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime = RECOVERY_POINT,
) -> DataFrame:
    """Archive old versions, roll back live and archived rows to ``at``, and reapply the batch."""
    table = get_or_seed_table(spark, data_dir, "person_type2", out_dir)
    upkeep.archive_versions(table, PERSON, ARCHIVE_CUTOFF)
    undo_loads(table, PERSON, at)
    _merge_batch(table, data_dir)
    return upkeep.read_with_archive(table)


def scd_erase_departed_persons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase persons removed from the latest snapshot and return erasure counts per table.

    Each table is seeded or reused under its own name in ``out_dir``. Payments are retained with the
    payer cleared, as are any booked payments from a nightly load in the same directory.
    """
    root = out_dir or new_shared_path(spark)
    snapshots = read_table(spark, data_dir, "person_snapshots")
    removed_keys = Lookup(
        find_removed_keys(snapshots, PERSON, "snapshot_at"), PERSON.keys
    )
    report = []
    for name, key_col in _PERSON_COLUMNS.items():
        table = get_or_seed_table(spark, data_dir, name, f"{root}/{name}")
        counts = upkeep.erase_keys(
            table, key_col, removed_keys, clear=[key_col] if name == "payments" else []
        )
        report.append({"table_name": name} | counts._asdict())
    if (booked_table := VersionedTable(spark, f"{root}/booked_payments")).exists():
        upkeep.erase_keys(
            booked_table, "person_id", removed_keys, clear=["person_id", "name", "age"]
        )
    column_renames = {"keys_erased": "persons_erased", "keys_after": "persons_after"}
    return spark.createDataFrame(pa.Table.from_pylist(report)).withColumnsRenamed(
        column_renames
    )


def _merge_batch(table: VersionedTable, data_dir: str) -> None:
    batch = person_batch(table.spark, data_dir)
    apply_scd(
        table.spark, batch, table.path, PERSON.keys, PERSON.tracked, as_of=BATCH_AS_OF
    )
