"""Tests for loading batches into a versioned table: writes, validation and failure recovery."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from dimledger import (
    ConcurrentWriteError,
    MergeSpec,
    RejectedRowsError,
    VersionedTable,
    apply_loads,
    apply_scd,
    backfill_loads,
    load_log,
    undo_loads,
)
from dimledger.plans.load import stage_batch
from dimledger.plans.series import simulate_crash_before_commit
from dimledger.sources.table import ACCEPTED, CHANGE_ROWS, CLOSED, REJECTED
from tests.helpers import assert_same_rows, to_multiset, make_df

T0 = datetime(2024, 1, 1)
T1 = datetime(2024, 2, 1)
T2 = datetime(2024, 3, 1)
SPEC = MergeSpec(["id"], ["city"], audit=False, sequence=["change_id"])
FEED_ROWS = [
    (1, T0, 1, "a"),
    (2, T0, 2, "a"),
    (3, T1, 1, "x"),
    (4, T1, 1, "b"),
    (5, T2, 1, "c"),
]
EXPECTED_HISTORY = [
    (1, "a", T0, T1, False),
    (1, "b", T1, T2, False),
    (1, "c", T2, None, True),
    (2, "a", T0, None, True),
]


@pytest.fixture
def load(spark, table):
    def run(rows, as_of=T0, schema="id int, city string", tracked=("city",), **options):
        batch_df = make_df(spark, rows, schema)
        return apply_scd(
            spark, batch_df, table.path, ["id"], tracked, as_of=as_of, **options
        )

    return run


def make_feed(spark, rows=FEED_ROWS):
    return make_df(
        spark, rows, "change_id int, load_at timestamp_ntz, id int, city string"
    )


def list_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*"))


def test_defaults_to_audited_type2_load_at_current_time(load):
    created_df = load([(1, "Oslo")], as_of=None)
    (row,) = created_df.toArrow().to_pylist()
    now = row["effective_date"]
    assert abs(datetime.now(timezone.utc) - now) < timedelta(minutes=10)
    assert list(row.values()) == [1, "Oslo", now, None, True, now, now]


def test_loads_are_logged_and_previous_versions_stay_readable(load, table):
    first_df = load([(1, "a"), (2, "a"), (None, "a")])
    load([(1, "b"), (2, "a"), (3, "a"), (4, "a"), (4, "b")], T1)
    metrics = [
        "batch_rows",
        "rejected_rows",
        "inserted",
        "updated",
        "unchanged",
        "table_rows",
    ]
    assert_same_rows(
        load_log(table).select("operation", *metrics),
        [("create", 3, 1, 2, 0, 0, 2), ("merge", 5, 2, 1, 1, 1, 4)],
    )
    assert first_df.count() == table.read(version=1).count() == 2
    assert_same_rows(
        table.dataset(REJECTED, version=1).select("_reject_reason"), [("null_key",)]
    )
    assert_same_rows(table.dataset(REJECTED).select("id", "city"), [(4, "a"), (4, "b")])


def test_closed_versions_are_written_once(load, table):
    load([(1, "a")])
    load([(1, "b")], T1)
    closed_files_before = set(table.dataset(CLOSED).inputFiles())
    merged_df = load([(1, "c")], T2)
    assert closed_files_before < set(table.dataset(CLOSED).inputFiles())
    assert_same_rows(merged_df.select("city"), [("a",), ("b",), ("c",)])

    expired_dirs = table.expired_folders(keep=1)
    # The accepted-batch and current-row partitions of the first two loads have expired.
    assert sorted(Path(directory).name for directory in expired_dirs) == (
        ["dimledger_rejected=false"] * 2 + ["dimledger_rows=true"] * 2
    )
    active_dirs = {Path(path).parent.parts[-3:] for path in merged_df.inputFiles()}
    assert not active_dirs & {Path(directory).parts[-3:] for directory in expired_dirs}


@pytest.mark.parametrize("scd_type", [1, 2])
def test_batch_without_updates_does_not_rewrite_existing_files(load, scd_type):
    before_df = load([(1, "a")], scd_type=scd_type, audit_columns=False)
    after_df = load([(1, "a"), (2, "b")], T1, scd_type=scd_type)
    assert set(before_df.inputFiles()) < set(after_df.inputFiles())
    assert_same_rows(
        after_df.select("id", "city", "created_at"), [(1, "a", None), (2, "b", T1)]
    )


def test_finds_latest_version_for_any_log_length(table):
    for version in range(18):
        assert table.newest_version() == version
        table.begin().commit()


def test_new_options_apply_to_previously_closed_versions(load):
    options = {"schema": "id int, city string, name string", "audit_columns": False}
    load([(1, "a", "Jon"), (2, "a", "Eve")], **options)
    load([(1, "b", "Jon")], T1, close_missing=True, **options)
    load([(2, "z", "Eve")], T2, mode="classic", **options)
    merged_df = load(
        [(1, "b", "John")], T2, overwrite_columns=["name"], schema=options["schema"]
    )
    assert_same_rows(
        merged_df.select("id", "city", "name", "is_current", "updated_at"),
        [
            (1, "a", "John", False, T2),
            (1, "b", "John", True, T2),
            (2, "a", "Eve", False, None),
        ],
    )


@pytest.mark.parametrize("scd_type", [1, 2, 3])
def test_replaying_change_rows_reproduces_next_snapshot(load, table, scd_type):
    options = {
        "scd_type": scd_type,
        "prev_value_columns": ["city"],
        "change_rows": True,
    }
    before_df = load([(1, "a"), (2, "a")], **options)
    after_df = load([(1, "b"), (2, "a"), (3, None)], T1, **options)
    changes_df = table.dataset(CHANGE_ROWS)
    is_preimage = col("_change_type") == "update_before"
    removed = to_multiset(changes_df.where(is_preimage).drop("_change_type"))
    added = to_multiset(changes_df.where(~is_preimage).drop("_change_type"))
    assert removed.total() == 1
    assert to_multiset(before_df) - removed + added == to_multiset(after_df)


def test_empty_batch_creates_table_but_does_not_rewrite_it(load, tmp_path, caplog):
    assert load([]).isEmpty()
    target_df = load([(1, "a")], T1)
    files_before = list_files(tmp_path)
    with caplog.at_level(logging.WARNING):
        assert_same_rows(load([], T2, close_missing=True), target_df)
    assert list_files(tmp_path) == files_before
    assert "batch is empty" in caplog.text


@pytest.mark.parametrize(
    ("row", "options", "message"),
    [
        (
            (1, "b", 0),
            {"schema": "id int, city string, extra int"},
            "extra is missing_in_target",
        ),
        ((1, "b"), {"schema": "id bigint, city string"}, "id is incompatible"),
        ((1, 2), {"schema": "id int, city int"}, "city is incompatible"),
        ((1,), {"schema": "id int"}, "batch lacks .* city"),
        (("b",), {"schema": "city string"}, "batch lacks .* id"),
        ((1, "b"), {"effective_date_col": "since"}, "table lacks .* since"),
        ((1, "b"), {"end_date_col": "is_current"}, "must be a timestamp"),
        (
            (1, "b", 0),
            {"schema": "id int, city string, _reject_reason int"},
            "reserved",
        ),
        ((1, "b"), {"tracked": []}, "columns to compare"),
        ((1, "b"), {"scd_type": 0}, "1, 2 or 3"),
    ],
)
def test_invalid_schema_or_options_raise_before_write(
    load, tmp_path, row, options, message
):
    load([(1, "a")], mode="classic")
    files_before = list_files(tmp_path)
    with pytest.raises(ValueError, match=message):
        load([row], T1, **options)
    assert list_files(tmp_path) == files_before


def test_strict_load_raises_on_rejected_rows_and_leaves_table_unchanged(
    load, table, caplog
):
    target_df = load([(1, "a")])
    with pytest.raises(RejectedRowsError, match="1 row"):
        load([(1, "b"), (None, "b")], T1, strict=True)
    assert "failed with RejectedRowsError" in caplog.text
    assert table.all_rejected() is None
    assert_same_rows(table.read(), target_df)


def test_failed_write_preserves_previous_snapshot(load, table):
    target_df = load([(1, "a"), (2, "a")], scd_type=1)
    with pytest.raises(PySparkException, match="disk on fire"):
        table.replace(
            target_df.withColumn("city", raise_error("disk on fire").cast("string"))
        )
    assert_same_rows(table.read(), target_df)
    assert load([(3, "a")], T1, scd_type=1).count() == 3


def test_second_concurrent_commit_fails(spark, load, table):
    load([(1, "a")])
    batch_df = make_df(spark, [(2, "b")], "id int, city string")
    pending_txn = stage_batch(table, batch_df, MergeSpec(["id"], ["city"]), T1)
    assert table.expired_folders(keep=2) == []
    committed_df = load([(3, "c")], T1)
    with pytest.raises(ConcurrentWriteError):
        pending_txn.commit()
    assert_same_rows(table.read(), committed_df)
    (orphan_dir,) = table.expired_folders(keep=2)
    assert Path(orphan_dir).name in pending_txn.read(ACCEPTED).inputFiles()[0]


def test_rewrite_does_not_overwrite_concurrent_load(load, table):
    load([(1, "a")])

    def repair_with_concurrent_load(df):
        load([(2, "b")], T1)
        return df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(repair_with_concurrent_load)
    assert table.read().count() == 2


def test_supports_paths_with_spaces_and_percent_signs(spark, tmp_path):
    path = str(tmp_path / "my tables" / "100%20 é")
    for city, as_of in (("a", T0), ("b", T1)):
        batch_df = make_df(spark, [(1, city)], "id int, city string")
        history_df = apply_scd(spark, batch_df, path, ["id"], ["city"], as_of=as_of)
    assert history_df.count() == load_log(VersionedTable(spark, path)).count() == 2


def test_external_files_are_adopted_or_rejected_but_never_modified(
    spark, load, table, tmp_path
):
    external_dir = tmp_path / "plain"
    df = make_df(spark, [(1, "a")], "id int, city string")
    df.write.parquet(str(external_dir))
    files_before = list_files(external_dir)
    with pytest.raises(ValueError, match="not a versioned table"):
        apply_scd(spark, df, str(external_dir), ["id"], scd_type=1)

    table.adopt(str(external_dir))
    merged_df = load([(2, "b")], scd_type=1, audit_columns=False)
    assert_same_rows(merged_df, [(1, "a"), (2, "b")])
    assert list_files(external_dir) == files_before
    assert table.expired_folders(keep=1) == []
    assert not any("/plain/" in path for path in merged_df.inputFiles())


@pytest.mark.parametrize("completed", [0, 2])
def test_resume_after_crash_applies_each_load_exactly_once(spark, table, completed):
    simulate_crash_before_commit(table, make_feed(spark), SPEC, completed=completed)
    assert table.state().version == completed

    for _ in range(2):
        apply_loads(VersionedTable(spark, table.path), make_feed(spark), SPEC)
    assert_same_rows(table.read(), EXPECTED_HISTORY)
    assert_same_rows(
        load_log(table).select("version", "table_rows"), [(1, 2), (2, 3), (3, 4)]
    )


def test_out_of_order_load_is_rejected_until_later_loads_are_rolled_back(spark, table):
    apply_loads(
        table, make_feed(spark, [FEED_ROWS[0], FEED_ROWS[1], (5, T2, 1, "wrong")]), SPEC
    )
    with pytest.raises(ValueError, match="older than"):
        apply_loads(table, make_feed(spark), SPEC)
    undo_loads(table, SPEC, after=T0)
    apply_loads(table, make_feed(spark), SPEC)
    assert_same_rows(table.read(), EXPECTED_HISTORY)


@pytest.mark.parametrize(
    "steps", [(backfill_loads, apply_loads), (apply_loads, backfill_loads)]
)
def test_backfill_and_incremental_loads_share_load_log(spark, table, steps):
    first_loader, second_loader = steps
    first_loader(table, make_feed(spark, FEED_ROWS[:4]), SPEC)
    second_loader(table, make_feed(spark), SPEC)
    version = table.state().version
    first_loader(table, make_feed(spark), SPEC)
    assert table.state().version == version
    assert_same_rows(table.read(), EXPECTED_HISTORY)


def test_supports_timezone_aware_load_timestamps(spark, table):
    feed_df = make_feed(spark, FEED_ROWS[:3]).withColumn(
        "load_at", col("load_at").cast("timestamp")
    )
    for _ in range(2):
        apply_loads(table, feed_df, SPEC)
    assert_same_rows(table.read().select("effective_date"), feed_df.select("load_at"))
