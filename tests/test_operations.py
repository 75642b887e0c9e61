"""Tests for scheduled job execution: CLI invocation and reruns against the same table."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from dimledger import session
from dimledger.__main__ import main
from dimledger.jobs import get_all_jobs, maintenance, merges, reading
from dimledger.sources.catalog import read_table
from dimledger.sources.table import ARCHIVE
from tests.helpers import assert_same_rows


def test_cli_lists_all_jobs(capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(get_all_jobs())


def test_cli_writes_report_to_output_table(spark, awkward_dir, table):
    main(
        [
            "run",
            "scd2_as_of",
            str(awkward_dir),
            "--at",
            "2022-01-01",
            "--out",
            table.path,
        ]
    )
    assert_same_rows(
        table.read(), reading.scd2_as_of(spark, awkward_dir, datetime(2022, 1, 1))
    )


def test_merge_job_is_idempotent(spark, awkward_dir, table):
    first_run_df = merges.scd2_history(spark, awkward_dir, table.path)
    assert_same_rows(merges.scd2_history(spark, awkward_dir, table.path), first_run_df)


def test_incremental_export_resumes_from_last_watermark(spark, awkward_dir, table):
    assert not reading.audit_incremental_export(
        spark, awkward_dir, table.path
    ).isEmpty()
    assert reading.audit_incremental_export(spark, awkward_dir, table.path).isEmpty()


def test_repeated_archiving_preserves_all_rows(spark, awkward_dir, table):
    history_df = read_table(spark, awkward_dir, "person_type2")
    for year in (2022, 2024):
        as_of = datetime(year, 1, 1)
        combined_df = maintenance.scd2_archive_closed_versions(
            spark, awkward_dir, table.path, as_of
        )
        assert_same_rows(combined_df.select(history_df.columns), history_df)
    assert all("/archive_year=" in path for path in table.dataset(ARCHIVE).inputFiles())


def make_mock_session(master: str, conf: dict[str, str]) -> Mock:
    spark = Mock(conf=conf)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_path_uses_configured_checkpoint_dir():
    spark = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert session.new_shared_path(spark).startswith("hdfs:///shared/")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_dir_is_required_unless_master_is_local():
    assert Path(session.get_shared_folder(make_mock_session("local[2]", {}))).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.get_shared_folder(make_mock_session("yarn", {}))
