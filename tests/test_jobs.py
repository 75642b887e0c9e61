"""Every job expressible in SQL must match its reference query's column names, types and rows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from dimledger import VersionedTable
from dimledger.jobs import get_all_jobs, get_expected_sql
from tests import awkward
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
)

JOBS = get_all_jobs()

NULL_KEY_REJECTS_SQL = """
    SELECT change_id, id, city, 'null_key' AS _reject_reason FROM person_feed WHERE id IS NULL
"""
INVALID_RECORDS_SQL = f"""
    {NULL_KEY_REJECTS_SQL} UNION ALL
    SELECT change_id, id, city, 'null_time' FROM person_feed
    WHERE id IS NOT NULL AND changed_at IS NULL
"""

# Expected rejected rows for each job, across all its runs or increments.
REJECTS_SQL_BY_JOB = {
    "scd2_event_time_history": INVALID_RECORDS_SQL,
    "scd2_late_changes": INVALID_RECORDS_SQL,
    "scd2_bitemporal": INVALID_RECORDS_SQL,
    "stream_scd2_history": INVALID_RECORDS_SQL,
    "stream_apply_deletes": INVALID_RECORDS_SQL,
    "feed_one_row_per_key": NULL_KEY_REJECTS_SQL,
    "stream_scd3_previous_city": NULL_KEY_REJECTS_SQL,
    "scd_apply_end_to_end": NULL_KEY_REJECTS_SQL,
    "scd2_compact_versions": """
        SELECT *, if(id IS NULL, 'null_key', 'empty_interval') AS _reject_reason
        FROM person_type2 WHERE id IS NULL OR end_date <= effective_date
    """,
    "scd2_repair_intervals": """
        SELECT id, name, age, city, effective_date, end_date,
               if(id IS NULL, 'null_key', 'same_start') AS _reject_reason
        FROM person_type2
        QUALIFY id IS NULL OR row_number() OVER (
            PARTITION BY id, effective_date
            ORDER BY end_date DESC NULLS FIRST, name DESC, age DESC, city DESC
        ) > 1
    """,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since jobs on such small tables are mostly idle."""
    large_scale_session = spark.newSession()
    output_root = tmp_path_factory.mktemp("tables")
    for key, value in LARGE_SCALE_CONF.items():
        large_scale_session.conf.set(key, value)
    warehouses = {
        "sample": (spark, data_root / "sf0.001"),
        "awkward": (large_scale_session, awkward_dir),
        "empty": (
            spark,
            awkward.write_warehouse(tmp_path_factory.mktemp("empty"), seed=0, size=0),
        ),
    }

    def run_comparison(warehouse: str, name: str) -> None:
        session, data_dir = warehouses[warehouse]
        table = VersionedTable(session, str(output_root / warehouse / name))
        options = {"out_dir": table.path} if name in REJECTS_SQL_BY_JOB else {}
        result_df = JOBS[name](session, str(data_dir), **options)
        sql = get_expected_sql(name)
        if name in REJECTS_SQL_BY_JOB:
            expected = run_sql(data_dir, REJECTS_SQL_BY_JOB[name])
            rejected_df = table.all_rejected()
            actual = (
                [] if rejected_df is None else rejected_df.select(expected.column_names)
            )
            assert_same_rows(actual, expected.to_pylist())
        if sql is None:
            # Smoke test only: these jobs have dedicated tests elsewhere.
            result_df.collect()
        else:
            assert_matches_sql(result_df, data_dir, sql)

    items = [item for item in request.session.items if item.module is request.module]
    selected_cases = [item.callspec.params for item in items]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["warehouse"], case["name"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("warehouse", ["awkward", "sample", "empty"])
def test_job_matches_reference_sql(comparisons, warehouse, name):
    comparisons[warehouse, name].result()
