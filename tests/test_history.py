"""Tests for dimension histories processed by several operators in sequence, using synthetic rows."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import groupby, zip_longest

from dimledger import Dimension, scd2
from dimledger.operators import backfill, history, keys, repair
from tests.helpers import assert_same_rows, configured, make_df

CITY_DIMENSION = Dimension(["id"], ["city"])
FEED_SCHEMA = "change_id int, load_at timestamp_ntz, changed_at timestamp_ntz, id int"
VALIDITY_SCHEMA = (
    "effective_date timestamp_ntz, end_date timestamp_ntz, is_current boolean"
)
T1, T2, T3, T4 = (datetime(2024, month, 1) for month in (1, 2, 3, 4))


def test_late_arriving_change_preserves_untracked_columns(spark, either_route):
    versions = [
        (1, "a", "first", 5, T1, T3, False),
        (1, "c", "last", 6, T3, None, True),
    ]
    target_df = make_df(
        spark,
        versions,
        f"id int, city string, note string, rank int, {VALIDITY_SCHEMA}",
    )
    late_df = make_df(
        spark,
        [(9, T4, T2, 1, "b", "late")] * 9,
        f"{FEED_SCHEMA}, city string, note string",
    )
    assert_same_rows(
        history.apply_late_arriving_changes(target_df, late_df, CITY_DIMENSION).rows,
        [
            (1, "a", "first", 5, T1, T2, False),
            (1, "b", "late", None, T2, T3, False),
            versions[1],
        ],
    )


def test_restored_version_has_two_system_time_intervals(spark):
    rows = [
        (1, T1, T1, 1, "a"),
        (2, T2, T1, 1, "b"),
        (3, T3, T1, 1, "a"),
        (0, T4, T1, 1, "z"),
    ]
    assert_same_rows(
        history.build_bitemporal_history(
            make_df(spark, rows, f"{FEED_SCHEMA}, city string"), CITY_DIMENSION
        ).rows,
        [
            (1, "a", T1, None, T1, T2),
            (1, "b", T1, None, T2, T3),
            (1, "a", T1, None, T3, None),
        ],
    )


def test_bitemporal_history_handles_many_out_of_order_loads(spark, either_route):
    rng = random.Random(0)
    days = [T1 + timedelta(days=n) for n in range(60)]
    choices = days, days, [0] * 9 + [*range(9)], "aab"
    rows = [(n, *map(rng.choice, choices)) for n in range(400)]
    expected, known_since = [], {}
    for as_of in days:
        cities = {
            (key, changed_at): city
            for _, load_at, changed_at, key, city in rows
            if load_at <= as_of
        }
        versions = set()
        for key, changes in groupby(sorted(cities), key=lambda change: change[0]):
            version_starts = [
                (city, next(group)[1])
                for city, group in groupby(changes, key=cities.get)
            ]
            end_dates = [start for _, start in version_starts[1:]]
            versions |= {
                (key, *version, end)
                for version, end in zip_longest(version_starts, end_dates)
            }
        expected += [
            (*old, since, as_of)
            for old, since in known_since.items()
            if old not in versions
        ]
        known_since = {version: known_since.get(version, as_of) for version in versions}
    expected += [(*version, since, None) for version, since in known_since.items()]

    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        history_df = history.build_bitemporal_history(
            make_df(spark, rows, f"{FEED_SCHEMA}, city string"), CITY_DIMENSION
        ).rows
        assert_same_rows(history_df, expected)


def test_bitemporal_row_count_does_not_scale_with_number_of_loads(spark, monkeypatch):
    row_counts = []

    def record_row_count(*args, original=history.with_neighbour, **kwargs):
        timeline = original(*args, **kwargs)
        row_counts.append(timeline.rows().count())
        return timeline

    monkeypatch.setattr(history, "with_neighbour", record_row_count)
    days = [T1 + timedelta(days=n) for n in range(100)]
    rows = [(n, days[n // 20], days[n // 20], n % 20, str(n)) for n in range(2000)]
    history_df = history.build_bitemporal_history(
        make_df(spark, rows, f"{FEED_SCHEMA}, city string"), CITY_DIMENSION
    ).rows
    assert history_df.count() == max(row_counts) == 2 * len(rows) - 20


def test_conditional_replay_detects_cumulative_drift(spark):
    rows = [
        (1, T1, T1, 1, 30),
        (2, T2, T2, 1, 33),
        (3, T3, T3, 1, 36),
        (4, T4, T4, 1, 39),
    ]
    changes_df = make_df(spark, rows, f"{FEED_SCHEMA}, age int")
    age_dimension = Dimension(["id"], ["age"])
    replayed = backfill.replay_conditionally(
        changes_df, age_dimension, "source.age - target.age > 5"
    )
    assert_same_rows(replayed.rows, [(1, 30, T1, T3, False), (1, 36, T3, None, True)])


def test_version_replacing_inferred_member_is_not_flagged_inferred(spark):
    facts_df = make_df(spark, [(1,), (1,), (None,)], "payer int")
    empty_df = make_df(spark, [], f"id int, city string, {VALIDITY_SCHEMA}")
    target_df = repair.infer_members(empty_df, CITY_DIMENSION, facts_df, ["payer"])
    source_df = make_df(spark, [(1, "Oslo")], "id int, city string")
    merged_df = scd2(
        target_df,
        source_df,
        CITY_DIMENSION.keys,
        CITY_DIMENSION.tracked,
        T1,
        audit=False,
    )
    assert_same_rows(
        repair.infer_members(merged_df, CITY_DIMENSION, facts_df, ["payer"]),
        [(1, None, None, T1, False, True), (1, "Oslo", T1, None, True, False)],
    )


def test_resolve_durable_keys_handles_long_chains_and_cycles(spark):
    chain = [(old, old + 1) for old in range(300)]
    cycle = [(-1, -2), (-2, -3), (-3, -2)]
    key_changes_df = make_df(spark, chain + cycle, "old bigint, new bigint")
    expected = [(old, 300, 300 - old, False) for old, _ in chain]
    expected += [(old, None, None, True) for old, _ in cycle]
    assert_same_rows(keys.resolve_durable_keys(key_changes_df, "old", "new"), expected)
