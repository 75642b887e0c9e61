"""Jobs that run sequentially on the same table must preserve each other's writes."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dimledger import (
    MergeSpec,
    VersionedTable,
    apply_loads,
    backfill_loads,
    create_or_merge,
)
from dimledger.jobs import (
    get_all_jobs,
    backlogs,
    get_expected_sql,
    maintenance,
    merges,
    runs,
)
from dimledger.jobs.warehouse import (
    AGE_INCREASE_CONDITION,
    BATCH_AS_OF,
    PERSON,
    get_or_seed_table,
    person_batch,
)
from dimledger.operators.preview import dry_run
from dimledger.operators.records import REJECT_REASON, reject
from dimledger.plans import upkeep
from dimledger.sources.catalog import SCHEMAS, read_table
from dimledger.sources.table import ARCHIVE, CLOSED
from tests.helpers import assert_same_rows, make_df, run_sql

JOBS = get_all_jobs()
STORED_COLUMNS = [column.split()[0] for column in SCHEMAS["person_type2"].split(", ")]
T1, T2, T3, T4 = (datetime(2024, month, 1) for month in (1, 2, 3, 4))


def copy_warehouse_with_history(
    history_df: DataFrame, source_dir: Path, target_dir: Path
) -> Path:
    """Copy the warehouse using symlinks, replacing the person history with `history_df`."""
    target_dir.mkdir()
    for name in SCHEMAS.keys() - {"person_type2"}:
        (target_dir / f"{name}.parquet").symlink_to(source_dir / f"{name}.parquet")
    pq.write_table(
        history_df.select(STORED_COLUMNS).toArrow(), target_dir / "person_type2.parquet"
    )
    return target_dir


def test_rollback_applies_to_archive_and_rewrites_only_later_years(
    spark, data_root, table
):
    sample_dir = str(data_root / "sf0.001")
    cutoff = datetime(2022, 6, 1)
    maintenance.scd2_archive_closed_versions(spark, sample_dir, table.path)
    unaffected_files = {
        path for path in table.dataset(ARCHIVE).inputFiles() if "year=2021" in path
    }
    maintenance.scd2_rollback(spark, sample_dir, table.path, cutoff)
    expected_df = maintenance.scd2_rollback(spark, sample_dir, at=cutoff)
    assert_same_rows(
        upkeep.read_with_archive(table).select(STORED_COLUMNS), expected_df
    )
    assert unaffected_files and unaffected_files < set(
        table.dataset(ARCHIVE).inputFiles()
    )


def test_correction_updates_archived_versions_and_is_logged(spark, table, either_route):
    spec = MergeSpec(["id"], ["city"], overwritten=["name"], audit=False)
    for as_of, city, name in [(T1, "a", "Jon"), (T2, "b", "Jon"), (T3, "b", "John")]:
        batch_df = make_df(
            spark,
            [(1, city, name), (2, "a", "Eve")],
            "id int, city string, name string",
        )
        create_or_merge(table, batch_df, spec, as_of)
        if as_of == T2:
            upkeep.archive_versions(table, spec, T2)
    assert_same_rows(
        upkeep.read_with_archive(table).select("city", "name", "kept_in"),
        [("a", "John", "archive"), ("b", "John", "live"), ("a", "Eve", "live")],
    )
    log = table.state().log
    assert (log["updated"], log["unchanged"], log["rows_updated"]) == (1, 1, 2)


@pytest.mark.parametrize("name", ["scd2_inferred_members", "scd2_reopen_frozen_keys"])
def test_append_only_job_writes_only_new_rows(spark, awkward_dir, table, name):
    before_df = merges.scd2_history(spark, awkward_dir, table.path)
    closed_dataset = table.state().datasets[CLOSED]
    JOBS[name](spark, awkward_dir, table.path)
    files_before = set(before_df.inputFiles())
    files_after = set(table.read().inputFiles())
    assert (
        files_before < files_after and table.state().datasets[CLOSED] == closed_dataset
    )
    assert (
        spark.read.parquet(*files_after - files_before).count()
        == table.read().count() - before_df.count()
    )


def test_quarantined_load_is_stored_only_by_first_run(spark, table):
    rows = [(n, load_at, 1, str(n)) for n, load_at in enumerate([T1, T2, T2, T3, T4])]
    records_df = make_df(
        spark, rows, "change_id int, load_at timestamp_ntz, id int, city string"
    )
    spec = MergeSpec(["id"], ["city"], sequence=["change_id"])
    is_suspicious = F.month("load_at") == 2
    for month in (1, 2, 2, 3, 4):
        received_df = records_df.where(F.month("load_at") <= month)
        quarantined_df = reject(received_df.where(is_suspicious), "suspicious_load")
        backfill_loads(
            table, received_df.where(~is_suspicious), spec, held=quarantined_df
        )
        if month > 1:
            rejected_df = table.all_rejected().select("change_id", "_rejected_in")
            assert_same_rows(rejected_df, [(1, 2), (2, 2)])
    assert table.newest_version() == 4
    assert_same_rows(table.read().select("city"), [("0",), ("3",), ("4",)])
    active_folders = {
        Path(path).parent.parts[-2:] for path in table.all_rejected().inputFiles()
    }
    assert not active_folders & {
        Path(folder).parts[-2:] for folder in table.expired_folders(keep=1)
    }


def test_quarantined_load_is_applied_after_approval(spark, table, tmp_path):
    rows = [(n, T1, T1, n, "Ann", 30, "Oslo", None) for n in range(200)]
    rows += [(200 + n, T2, T2, n, "Ann", 30, None, None) for n in range(200)]
    make_df(spark, rows, SCHEMAS["person_feed"]).write.parquet(
        f"{tmp_path}/person_feed.parquet"
    )
    make_df(spark, [], SCHEMAS["person_type2"]).write.parquet(
        f"{tmp_path}/person_type2.parquet"
    )
    assert backlogs.scd2_screened_backfill(spark, tmp_path, table.path).count() == 200
    assert (
        backlogs.scd2_screened_backfill(spark, tmp_path, table.path, [T2]).count()
        == 400
    )
    assert table.all_rejected().count() == 200


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"condition": AGE_INCREASE_CONDITION},
        {"mode": "classic"},
        {"close_missing": True},
    ],
)
def test_dry_run_metrics_match_merge_log(spark, awkward_dir, table, options):
    spec = MergeSpec(PERSON.keys, PERSON.tracked, **options)
    batch_df = person_batch(spark, awkward_dir)
    before_df = get_or_seed_table(spark, awkward_dir, "person_type2", table.path).read()
    predicted = dry_run(before_df, batch_df, spec, BATCH_AS_OF).first().asDict()
    assert table.newest_version() == 1
    create_or_merge(table, batch_df, spec, BATCH_AS_OF)
    assert predicted.items() <= table.state().log.items()
    assert predicted["rows_updated"] == before_df.exceptAll(table.read()).count()


def test_conditional_backfill_matches_sequential_merges(spark, awkward_dir, table):
    condition = "source.city <> target.city OR month(target.effective_date) = 3"
    spec = MergeSpec(
        PERSON.keys, PERSON.tracked, sequence=["change_id"], condition=condition
    )
    get_or_seed_table(spark, awkward_dir, "person_type2", table.path)
    apply_loads(table, read_table(spark, awkward_dir, "person_feed"), spec)
    backfill_table = VersionedTable(spark, f"{table.path}_at_once")
    backlogs.scd2_conditional_backfill(
        spark, awkward_dir, backfill_table.path, condition
    )
    assert backfill_table.newest_version() == 2
    assert_same_rows(backfill_table.read(), table.read())
    assert_same_rows(
        *[
            t.all_rejected().select("change_id", REJECT_REASON)
            for t in (backfill_table, table)
        ]
    )


def test_erasure_purges_archived_and_rejected_rows_and_preserves_payment_amounts(
    spark, awkward_dir, tmp_path
):
    person_table = VersionedTable(spark, f"{tmp_path}/person_type2")
    merges.scd2_history(spark, awkward_dir, person_table.path)
    upkeep.archive_versions(person_table, PERSON, BATCH_AS_OF)
    departed = run_sql(
        awkward_dir,
        """
        SELECT id FROM person_snapshots WHERE id IS NOT NULL GROUP BY id
        HAVING max(snapshot_at) < (SELECT max(snapshot_at) FROM person_snapshots)
        """,
    )
    is_departed = col("id").isin(departed["id"].to_pylist()).eqNullSafe(True)

    def read_datasets() -> list[DataFrame]:
        return [
            person_table.read(),
            person_table.dataset(ARCHIVE),
            person_table.all_rejected(),
        ]

    datasets_before = read_datasets()
    runs.scd_erase_departed_persons(spark, awkward_dir, str(tmp_path))
    for before_df, after_df in zip(datasets_before, read_datasets()):
        assert not before_df.where(is_departed).isEmpty()
        assert_same_rows(after_df, before_df.where(~is_departed))
    payments_df = VersionedTable(spark, f"{tmp_path}/payments").read()
    source_payments_df = read_table(spark, awkward_dir, "payments")
    assert_same_rows(
        payments_df.drop("person_id"), source_payments_df.drop("person_id")
    )
    rerun_df = runs.scd_erase_departed_persons(spark, awkward_dir, str(tmp_path))
    assert_same_rows(rerun_df.select("rows_erased"), [(0,)] * 5)
