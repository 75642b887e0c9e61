"""Invariants that must hold for any load sequence, checked against a row-by-row reference model."""

from __future__ import annotations

from datetime import datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from dimledger import MergeSpec, apply_loads, merge
from dimledger.jobs.warehouse import PERSON
from dimledger.operators import backfill, repair, retention
from dimledger.operators.records import REJECT_REASON
from dimledger.session import materialize
from dimledger.sources.catalog import read_table, table_path
from tests.helpers import assert_same_rows, to_multiset, make_df

VALUES = st.tuples(st.sampled_from([None, "a", ""]), st.sampled_from([None, "a"]))
BATCHES = st.lists(
    st.dictionaries(st.integers(0, 11), VALUES, min_size=6), min_size=3, max_size=3
)


def build_reference_history(batches: list[dict]) -> list[tuple]:
    closed, current = [], {}
    for month, batch in enumerate(batches, 1):
        as_of = datetime(2024, month, 1)
        for key, new_values in batch.items():
            values, start = current.setdefault(key, (new_values, as_of))
            if values != new_values:
                closed.append((key, *values, start, as_of, False))
                current[key] = new_values, as_of
    return closed + [
        (key, *values, start, None, True) for key, (values, start) in current.items()
    ]


@given(batches=BATCHES)
@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
def test_merges_match_reference_model_and_are_idempotent(spark, batches):
    tables = {1: None, 2: None}
    for month, batch in enumerate([*batches, batches[-1]], 1):
        rows = [(key, *values) for key, values in batch.items()]
        batch_df = make_df(spark, rows, "id int, x string, y string")
        for scd_type, target_df in tables.items():
            spec = MergeSpec(["id"], ["x", "y"], scd_type=scd_type, audit=False)
            result = merge(target_df, batch_df, spec, datetime(2024, month, 1))
            tables[scd_type] = materialize(result.rows)
    assert_same_rows(tables[2], build_reference_history(batches))
    assert_same_rows(tables[2].where("is_current").select("id", "x", "y"), tables[1])


@pytest.mark.parametrize("scd_type", [1, 2, 3])
def test_single_pass_backfill_matches_incremental_loads(
    spark, awkward_dir, table, scd_type
):
    table_name = f"person_type{scd_type}"
    feed_df = read_table(spark, awkward_dir, "person_feed").drop("note")
    spec = MergeSpec(
        PERSON.keys,
        PERSON.tracked,
        scd_type=scd_type,
        previous=["city", "age"],
        actor="loader",
        sequence=["change_id"],
    )
    table.adopt(table_path(awkward_dir, table_name))
    apply_loads(table, feed_df, spec)

    backfill_fn = (
        backfill.backfill_history if scd_type == 2 else backfill.backfill_overwrites
    )
    result = backfill_fn(read_table(spark, awkward_dir, table_name), feed_df, spec)
    assert_same_rows(result.rows, table.read())
    expected_rejected_df = table.all_rejected().select("change_id", REJECT_REASON)
    assert_same_rows(
        result.rejected.select("change_id", REJECT_REASON), expected_rejected_df
    )


def test_repaired_history_passes_interval_integrity_checks(spark, awkward_dir):
    history_df = read_table(spark, awkward_dir, "person_type2")
    repaired_df, dropped_df = repair.repair_intervals(history_df, PERSON)
    assert repaired_df.count() + dropped_df.count() == history_df.count()
    violations_df = (
        repair.find_integrity_violations(repaired_df, PERSON)
        .select("problem")
        .distinct()
    )
    assert_same_rows(violations_df, [("no_current",)])


@pytest.mark.parametrize(
    "step",
    [
        lambda df: repair.repair_intervals(df, PERSON).rows,
        lambda df: repair.reopen_frozen_keys(df, PERSON),
        lambda df: repair.infer_members(df, PERSON, df.sparkSession.range(200), ["id"]),
        lambda df: retention.roll_back(df, PERSON, datetime(2023, 1, 1)),
    ],
    ids=["repair", "reopen", "infer", "roll back"],
)
def test_maintenance_is_idempotent(spark, awkward_dir, step):
    history_df = read_table(spark, awkward_dir, "person_type2")
    first_run_df = materialize(step(history_df))
    assert to_multiset(first_run_df) != to_multiset(history_df)
    assert_same_rows(step(first_run_df), first_run_df)
