"""Tests for the merge semantics of each SCD type and mode, using a small person dataset."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import lit

from dimledger import MergeSpec, RejectedRowsError, merge, scd1, scd2, scd3
from tests.helpers import assert_same_rows, make_df

T0 = datetime(2024, 1, 1)
T1 = datetime(2024, 2, 1)
T2 = datetime(2024, 3, 1)
KEY, TRACKED = ["id"], ["name", "age", "city"]
PERSON_SCHEMA = "id int, name string, age int, city string"
HISTORY_SCHEMA = f"{PERSON_SCHEMA}, effective_date timestamp_ntz, end_date timestamp_ntz, is_current boolean"

# The introductory example: three existing records, one update and one insert.
ALICE = (1, "Alice", 30, "New York")
BOB = (2, "Bob", 35, "Los Angeles")
CHARLIE = (3, "Charlie", 40, "Chicago")
ALICE_MOVED = (1, "Alice", 32, "Boston")
DAVID = (4, "David", 28, "San Francisco")
UNBOUNDED_VALIDITY = (None, None, True)


@pytest.fixture
def persons(spark):
    return lambda *rows: make_df(spark, rows, PERSON_SCHEMA)


@pytest.fixture
def history(spark):
    return make_df(
        spark,
        [row + UNBOUNDED_VALIDITY for row in (ALICE, BOB, CHARLIE)],
        HISTORY_SCHEMA,
    )


@pytest.mark.parametrize("mode", ["standard", "classic", "classic_audited"])
def test_type1_upserts_rows(persons, mode):
    target_df = persons(ALICE, BOB, CHARLIE)
    batch_df = persons(ALICE_MOVED, DAVID)
    merged_df = scd1(target_df, batch_df, KEY, TRACKED, mode=mode, audit=False)
    assert_same_rows(merged_df, [ALICE_MOVED, BOB, CHARLIE, DAVID])


def test_type2_preserves_history_and_inserts_new_version(persons, history):
    first_df = scd2(history, persons(ALICE_MOVED, DAVID), KEY, TRACKED, T1, audit=False)
    second_df = scd2(
        first_df, persons((1, "Alice", 33, "Denver")), KEY, TRACKED, T2, audit=False
    )
    assert_same_rows(
        second_df,
        [
            ALICE + (None, T1, False),
            ALICE_MOVED + (T1, T2, False),
            (1, "Alice", 33, "Denver", T2, None, True),
            BOB + UNBOUNDED_VALIDITY,
            CHARLIE + UNBOUNDED_VALIDITY,
            DAVID + (T1, None, True),
        ],
    )


def test_classic_type2_expires_in_place_and_ignores_later_updates(persons, history):
    expected = [
        ALICE_MOVED + (None, T1, False),
        BOB + UNBOUNDED_VALIDITY,
        CHARLIE + UNBOUNDED_VALIDITY,
        DAVID + (T1, None, True),
    ]
    first_df = scd2(
        history, persons(ALICE_MOVED, DAVID), KEY, TRACKED, T1, mode="classic"
    )
    assert_same_rows(first_df, expected)
    second_df = scd2(
        first_df, persons((1, "Alice", 33, "Denver")), KEY, TRACKED, T2, mode="classic"
    )
    assert_same_rows(second_df, expected)


@pytest.mark.parametrize("mode", ["standard", "classic"])
def test_type3_keeps_previous_value(persons, mode):
    target_df = persons(ALICE, BOB, CHARLIE)
    batch_df = persons(ALICE_MOVED, DAVID)
    merged_df = scd3(
        target_df, batch_df, KEY, TRACKED, ["city"], mode=mode, audit=False
    )
    rows_without_prev_city = [row + (None,) for row in (BOB, CHARLIE, DAVID)]
    assert_same_rows(merged_df, [ALICE_MOVED + ("New York",), *rows_without_prev_city])


@pytest.mark.parametrize(
    ("mode", "age", "prev_city"),
    [
        ("standard", 33, "New York"),
        ("classic", 33, "Boston"),
        ("classic_audited", 32, "New York"),
    ],
)
def test_type3_when_only_another_column_changes(spark, persons, mode, age, prev_city):
    target_df = make_df(
        spark, [ALICE_MOVED + ("New York",)], f"{PERSON_SCHEMA}, prev_city string"
    )
    age_update_df = persons((1, "Alice", 33, "Boston"))
    merged_df = scd3(
        target_df, age_update_df, KEY, TRACKED, ["city"], mode=mode, audit=False
    )
    assert_same_rows(merged_df, [(1, "Alice", age, "Boston", prev_city)])


@pytest.mark.parametrize(("mode", "prev_age"), [("standard", 30), ("classic", "30")])
def test_generated_previous_value_column_type_depends_on_mode(persons, mode, prev_age):
    target_df = persons(ALICE)
    batch_df = persons(ALICE_MOVED)
    merged_df = scd3(target_df, batch_df, KEY, TRACKED, ["age"], mode=mode, audit=False)
    assert_same_rows(merged_df, [ALICE_MOVED + (prev_age,)])


def test_existing_previous_value_column_keeps_its_type(spark, persons):
    target_df = make_df(
        spark,
        [ALICE + (None,), BOB + ("unknown",)],
        f"{PERSON_SCHEMA}, prev_age string",
    )
    batch_df = persons(ALICE_MOVED, (2, "Rob", 35, "Los Angeles"))
    merged_df = scd3(target_df, batch_df, KEY, TRACKED, ["age"], audit=False)
    assert_same_rows(merged_df.select("id", "prev_age"), [(1, "30"), (2, "unknown")])


def test_previous_value_from_batch_is_used_on_insert_only(spark, persons):
    batch_df = make_df(
        spark,
        [ALICE_MOVED + ("x",), DAVID + ("Reno",)],
        f"{PERSON_SCHEMA}, prev_city string",
    )
    merged_df = scd3(persons(ALICE), batch_df, KEY, TRACKED, ["city"], audit=False)
    assert_same_rows(merged_df, [ALICE_MOVED + ("New York",), DAVID + ("Reno",)])


@pytest.mark.parametrize(
    ("mode", "closed"), [("standard", [(1,), (2,)]), ("classic", [])]
)
def test_changes_to_and_from_null(spark, persons, mode, closed):
    cities = {1: (None, "Boston"), 2: ("Boston", None), 3: (None, None)}
    target_df = make_df(
        spark,
        [(key, "x", 1, old) + UNBOUNDED_VALIDITY for key, (old, _) in cities.items()],
        HISTORY_SCHEMA,
    )
    batch_df = persons(*[(key, "x", 1, new) for key, (_, new) in cities.items()])
    merged_df = scd2(target_df, batch_df, KEY, TRACKED, T1, mode=mode)
    assert_same_rows(merged_df.where("NOT is_current").select("id"), closed)


@pytest.mark.parametrize(
    ("mode", "tracked", "updated_at"),
    [
        ("standard", TRACKED, T1),
        ("classic_audited", TRACKED, T0),
        ("classic_audited", [*TRACKED, "updated_at"], T1),
    ],
)
def test_type1_audit_timestamps(persons, mode, tracked, updated_at):
    target_df = scd1(None, persons(ALICE), KEY, tracked, T0, mode=mode)
    merged_df = scd1(
        target_df, persons(ALICE_MOVED, DAVID), KEY, tracked, T1, mode=mode
    )
    assert_same_rows(merged_df, [ALICE_MOVED + (T0, updated_at), DAVID + (T1, T1)])


def test_type2_records_actor_in_audit_columns(persons):
    target_df = scd2(None, persons(ALICE), KEY, TRACKED, T0, actor="first")
    merged_df = scd2(target_df, persons(ALICE_MOVED), KEY, TRACKED, T1, actor="second")
    assert_same_rows(
        merged_df.select(
            "city", "created_by", "created_at", "updated_by", "updated_at"
        ),
        [
            ("New York", "first", T0, "second", T1),
            ("Boston", "second", T1, "second", T1),
        ],
    )


@pytest.mark.parametrize("mode", ["standard", "classic"])
def test_custom_condition_overrides_change_detection(
    persons, history, mode, either_route
):
    batch_df = persons(
        ALICE_MOVED, (2, "Bob", 41, "Los Angeles"), (3, "Charlie", None, "Reno")
    )
    condition = "source.age - target.age > 5 AND source.id = target.id"
    merged_df = scd2(
        history, batch_df, KEY, TRACKED, T1, mode=mode, condition=condition
    )
    assert_same_rows(merged_df.where("NOT is_current").select("id"), [(2,)])


@pytest.mark.parametrize(
    ("mode", "ids", "rejected"),
    [
        (
            "standard",
            [1],
            [(None, "null_key"), *[(1, "duplicate_key"), (4, "duplicate_key")] * 2],
        ),
        ("classic", [1, 4, 4, None], [(1, "duplicate_key")] * 2),
    ],
)
def test_null_and_duplicate_keys(persons, mode, ids, rejected):
    batch_df = persons(
        ALICE_MOVED, ALICE_MOVED, DAVID, DAVID, (None, "Eve", 22, "Austin")
    )
    result = merge(
        persons(ALICE), batch_df, MergeSpec(KEY, TRACKED, scd_type=1, mode=mode), T1
    )
    assert_same_rows(result.rows.select("id"), [(key,) for key in ids])
    assert_same_rows(result.rejected.select("id", "_reject_reason"), rejected)


def test_convenience_wrappers_raise_on_rejected_rows(persons):
    with pytest.raises(RejectedRowsError, match="2 row.* duplicate_key"):
        scd1(persons(ALICE), persons(DAVID, DAVID), KEY, TRACKED)


def test_untyped_null_column_is_cast_to_target_type(persons):
    batch_df = persons(ALICE).withColumn("age", lit(None))
    merged_df = scd1(persons(ALICE), batch_df, KEY, TRACKED, audit=False)
    assert_same_rows(merged_df, [(1, "Alice", None, "New York")])


def test_change_older_than_current_version_is_rejected_as_stale(spark, persons):
    target_df = make_df(
        spark, [ALICE + (T1, None, True), BOB + (T1, None, True)], HISTORY_SCHEMA
    )
    result = merge(
        target_df, persons(ALICE_MOVED, BOB), MergeSpec(KEY, TRACKED, audit=False), T0
    )
    assert_same_rows(result.rows, target_df)
    assert_same_rows(result.rejected, [ALICE_MOVED + ("stale",)])


def test_ignores_records_with_lower_sequence_than_target(spark):
    schema = "id int, city string, sent int"
    target_df = make_df(spark, [(1, "a", 5), (2, "a", 5)], schema)
    batch_df = make_df(
        spark, [(1, "old", 4), (2, "new", 6), (2, "newer", 7), (3, "x", None)], schema
    )
    spec = MergeSpec(KEY, ["city", "sent"], scd_type=1, sequence=["sent"], audit=False)
    result = merge(target_df, batch_df, spec)
    assert_same_rows(result.rows, [(1, "a", 5), (2, "newer", 7)])
    assert_same_rows(result.rejected, [(3, "x", None, "null_sequence")])


def test_column_names_with_special_characters_and_mixed_case(spark, either_route):
    data_schema = (
        "`the.id` int, `home city` string, `a``b` string, source string, target string"
    )
    validity_schema = (
        "`valid from` timestamp_ntz, `valid.to` timestamp_ntz, `is-live` boolean"
    )
    old = (1, "Oslo", "x", "s", "t")
    new = (1, "Rome", "x", "s2", "t2")
    target_df = make_df(
        spark, [old + UNBOUNDED_VALIDITY] * 7, f"{data_schema}, {validity_schema}"
    )
    batch_df = make_df(spark, [new], data_schema.upper())
    validity_cols = {"start": "VALID FROM", "end": "valid.to", "flag": "is-live"}
    tracked = ["Home City", "a`b", "source"]
    merged_df = scd2(
        target_df, batch_df, ["The.Id"], tracked, T1, audit=False, **validity_cols
    )
    assert merged_df.columns == target_df.columns
    assert_same_rows(
        merged_df, [old + (None, T1, False)] * 7 + [new + (T1, None, True)]
    )


def test_nested_maps_are_compared_by_value(spark):
    def make_nested_df(*map_exprs: str):
        nested_exprs = [
            f"array(named_struct('m', map('k', {expr})))" for expr in map_exprs
        ]
        values_sql = ", ".join(
            f"({row_id}, {expr})" for row_id, expr in enumerate(nested_exprs)
        )
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(id, nested)")

    target_df = make_nested_df("map('a', 1, 'b', 2)", "map('a', 1)", "null")
    batch_df = make_nested_df("map('b', 2, 'a', 1)", "map('a', null)", "map()")
    merged_df = scd1(target_df, batch_df, KEY, ["nested"], T1)
    assert_same_rows(
        merged_df.select("id", "updated_at"), [(0, None), (1, T1), (2, T1)]
    )


def test_new_version_inherits_map_and_variant_columns(persons, history):
    target_df = history.selectExpr(
        "*", "map('a', 1) AS prefs", "parse_json('[1]') AS raw"
    )
    merged_df = scd2(target_df, persons(ALICE_MOVED), KEY, TRACKED, T1)
    new_version_df = merged_df.where("city = 'Boston'").selectExpr(
        "prefs['a']", "to_json(raw)"
    )
    assert_same_rows(new_version_df, [(1, "[1]")])


def test_timestamp_type_comes_from_target_or_falls_back_to_as_of(persons, history):
    noon_utc = datetime(2024, 2, 1, 12, tzinfo=timezone.utc)
    created_df = scd2(None, persons(ALICE), KEY, TRACKED, noon_utc)
    assert_same_rows(created_df.select("effective_date"), [(noon_utc,)])
    merged_df = scd2(history, persons(DAVID), KEY, TRACKED, noon_utc)
    assert_same_rows(
        merged_df.where("id = 4").select("effective_date"), [(datetime(2024, 2, 1, 7),)]
    )


def test_merges_table_with_only_key_columns(spark):
    target_df = make_df(spark, [(1,)], "id int")
    batch_df = make_df(spark, [(1,), (2,)], "id int")
    assert_same_rows(scd1(target_df, batch_df, KEY, [], audit=False), [(1,), (2,)])


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({"scd_type": 4}, "1, 2 or 3"),
        ({"keys": []}, "key column"),
        ({"keys": "id"}, "list of column names"),
        ({"mode": "fast"}, "not a valid Mode"),
        ({"scd_type": 1, "condition": "true"}, "Types 2 and 3"),
        ({"mode": "classic", "close_missing": True}, "standard Type 2"),
        ({"overwritten": ["name"]}, "neither a key nor tracked"),
    ],
)
def test_invalid_merge_spec_raises(options, message):
    with pytest.raises(ValueError, match=message):
        MergeSpec(**{"keys": KEY, "tracked": TRACKED} | options)
