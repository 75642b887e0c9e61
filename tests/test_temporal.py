"""Test temporal joins against brute-force pairwise comparisons."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from dimledger import Dimension
from dimledger.operators import spans
from dimledger.operators.facts import FactSpec, point_in_time_join
from dimledger.operators.reports import count_monthly_members
from dimledger.operators.temporal import as_of_join, overlap_join
from tests.helpers import assert_same_rows, make_df

SCHEMA_TEMPLATE = "region string, id int, {} int, effective_date timestamp_ntz, end_date timestamp_ntz"
KEYS = ["region", "id"]


def random_key(rng: random.Random) -> tuple:
    return rng.choice(
        [("n", 1), ("n", 1), ("s", 1), ("n", None), ("s", rng.randrange(40))]
    )


def random_time(rng: random.Random) -> datetime | None:
    return (
        None
        if rng.random() < 0.02
        else datetime(2015, 1, 1) + timedelta(rng.randrange(400) * 9)
    )


def random_versions(seed: int, count: int) -> list[tuple]:
    rng, versions = random.Random(seed), []
    for _ in range(count):
        start = random_time(rng)
        short_interval_end = start and start + timedelta(rng.randrange(5) * 9)
        end = rng.choice([short_interval_end] * 9 + [random_time(rng)])
        versions.append((*random_key(rng), rng.randrange(3), start, end))
    return versions


def covers(version: tuple, timestamp: datetime | None) -> bool:
    *_, start, end = version
    return timestamp is not None and (start or datetime.min) <= timestamp < (
        end or datetime.max
    )


def keys_match(left: tuple, right: tuple) -> bool:
    return left[:2] == right[:2] and None not in left[:2]


def test_block_join_matches_each_tick_once_per_containing_interval(spark):
    bounds = [(a, b) for a in range(1, 36) for b in range(a, 36)]
    intervals_df = make_df(spark, bounds, "a bigint, b bigint")
    intervals_df = spans.explode_tiling_blocks(intervals_df, col("a"), col("b"))
    ticks_df = spans.explode_enclosing_blocks(spark.range(1, 40), col("id"))
    joined_df = intervals_df.join(ticks_df, spans.BLOCK).select("a", "b", "id")
    assert_same_rows(
        joined_df, [(a, b, tick) for a, b in bounds for tick in range(a, b)]
    )


def test_point_in_time_join_picks_valid_version_with_latest_start(spark, either_route):
    rng = random.Random(1)
    versions = random_versions(seed=2, count=300)
    facts = [(*random_key(rng), random_time(rng)) for _ in range(900)]

    def find_expected_match(fact: tuple) -> tuple:
        candidates = [v for v in versions if keys_match(v, fact) and covers(v, fact[2])]
        latest = max(
            candidates, key=lambda v: (v[3] or datetime.min, v[2]), default=None
        )
        return (*latest[2:4], True) if latest else (None, None, False)

    joined_df = point_in_time_join(
        make_df(spark, facts, "area string, payer bigint, at timestamp_ntz"),
        FactSpec(["area", "payer"], "at"),
        make_df(spark, versions, SCHEMA_TEMPLATE.format("value")),
        Dimension(KEYS, ["value"]),
    )
    assert_same_rows(joined_df, [fact + find_expected_match(fact) for fact in facts])


def test_point_in_time_join_rejects_column_name_collisions(spark):
    history_df = make_df(spark, [], SCHEMA_TEMPLATE.format("value"))
    with pytest.raises(ValueError, match="named like"):
        point_in_time_join(
            history_df,
            FactSpec(KEYS, "end_date"),
            history_df,
            Dimension(KEYS, ["value"]),
        )


def test_overlap_join_finds_each_pair_once(spark, either_route):
    children = random_versions(seed=3, count=200)
    parents = random_versions(seed=4, count=200)
    expected = []
    for child in children:
        for parent in parents:
            start = max(filter(None, (child[3], parent[3])), default=None)
            end = min(filter(None, (child[4], parent[4])), default=None)
            if keys_match(child, parent) and (start or datetime.min) < (
                end or datetime.max
            ):
                expected.append((*child[:3], parent[2], start, end))
    joined_df = overlap_join(
        make_df(spark, children, SCHEMA_TEMPLATE.format("tier")),
        Dimension(KEYS, ["tier"]),
        make_df(spark, parents, SCHEMA_TEMPLATE.format("rank")),
        Dimension(KEYS, ["rank"]),
        on=KEYS,
    )
    assert_same_rows(joined_df, expected)


def test_as_of_join_includes_equal_timestamps_and_breaks_ties(spark, either_route):
    rows = [(1, 5, "a"), (1, 5, "b"), (1, 9, "c"), (None, 0, "d")]
    events_df = make_df(spark, rows, "k int, t int, v string")
    facts_df = make_df(
        spark, [(1, 4), (1, 5), (1, 8), (1, None), (2, 9), (None, 9)], "k int, at int"
    )
    joined_df = as_of_join(
        facts_df, events_df, ["k"], "at", "t", "event", tiebreak=["v"]
    )
    assert_same_rows(
        joined_df.select("k", "at", "event.v"),
        [
            (1, 4, None),
            (1, 5, "b"),
            (1, 8, "b"),
            (1, None, None),
            (2, 9, None),
            (None, 9, None),
        ],
    )


def test_monthly_member_counts_support_more_than_64_months(spark):
    versions = random_versions(seed=5, count=300)
    keyed_versions = [version for version in versions if None not in version[:2]]
    months = [
        datetime(year, month, 1) for year in range(2014, 2026) for month in range(1, 13)
    ]
    expected = [
        (month.date(), value, len(keys))
        for month in months
        for value in range(3)
        if (
            keys := {
                v[:2] for v in keyed_versions if v[2] == value and covers(v, month)
            }
        )
    ]
    history_df = make_df(spark, versions, SCHEMA_TEMPLATE.format("value"))
    first_month = months[0].date()
    last_month = months[-1].date()
    counts_df = count_monthly_members(
        history_df, Dimension(KEYS), "value", first_month, last_month
    )
    assert_same_rows(counts_df, expected)
