"""Skew handling must not change results, and small join inputs must be broadcast, not shuffled."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lag, last, lead, lit, repeat, row_number

from dimledger import MergeSpec, merge, settings
from dimledger.functions.sizes import estimate_row_bytes
from dimledger.jobs import payments, reading
from dimledger.jobs.warehouse import BATCH_AS_OF, PERSON, person_batch
from dimledger.operators import keys, timeline
from dimledger.operators.merge import Merge
from dimledger.operators.skew import STORED, HotKeys, SkewJoin, Lookup, outer_join
from dimledger.sources.catalog import read_table
from tests.helpers import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    configured,
    make_df,
    get_query_plan,
)

NUM_ROWS = 3_000


@pytest.fixture
def skewed(spark):
    """Yield skewed rows (one third key 0, one third null) with a lowered hot key threshold."""
    with configured(spark, LARGE_SCALE_CONF | {settings.HOT_KEY_ROWS.key: "200"}):
        yield spark.range(NUM_ROWS, numPartitions=10).selectExpr(
            "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 + id % 50 END AS key",
            f"id * 7919 % {NUM_ROWS} AS position",
            "if(id % 701 = 0 OR id % 50 = 7, hash(id), NULL) AS rare",
        )


def test_detects_hot_keys_from_sample(spark):
    df = spark.range(600_000).selectExpr("if(id % 3 = 0, -1, id) AS key")
    assert HotKeys.find(df, ["key"]).only(df).count() == 200_000
    assert HotKeys.find(df.where("key > 0"), ["key"]) is None


def test_uniformly_distributed_keys_are_not_hot(spark):
    with configured(spark, LARGE_SCALE_CONF):
        assert (
            HotKeys.find(spark.range(10_000).selectExpr("id % 100 AS key"), ["key"])
            is None
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti", "full"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = make_df(
        spark, [(0, "hot"), (2, "cold"), (99, "new")], "key bigint, label string"
    )
    if how == "full":
        joined_df = outer_join(skewed, lookup_df, ["key"]).drop(STORED)
    else:
        joined_df = SkewJoin.salted(skewed, ["key"])(skewed, lookup_df, how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))


def test_salting_and_slicing_distribute_duplicate_rows(skewed):
    duplicates_df = skewed.select("key", lit(1).alias("position"))
    salted_df = HotKeys.find(duplicates_df, ["key"]).salt(duplicates_df)
    sliced_df = timeline.Timeline.of(duplicates_df, ["key"], ["position"]).sliced
    for df in (salted_df, sliced_df):
        assert (
            df.groupBy(df.columns).count().agg(F.max("count")).first()[0]
            <= NUM_ROWS // 10
        )


def test_sliced_windows_match_native_windows(skewed):
    position, rare = col("position"), col("rare")
    sliced_timeline = (
        timeline.Timeline.of(skewed, ["key"], ["position"])
        .add({"latest": timeline.latest(rare), "highest": timeline.max_preceding(rare)})
        .where(~position.between(500, 2_500))
        .add(
            {
                "previous": timeline.previous(position),
                "following": timeline.following(position),
                "number": timeline.row_number(),
            }
        )
    )
    window = Window.partitionBy("key").orderBy("position")
    expected_df = (
        skewed.select(
            "*",
            last(rare, ignorenulls=True).over(window),
            F.max(rare).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .where(~position.between(500, 2_500))
        .select(
            "*",
            *[f.over(window) for f in (lag(position), lead(position), row_number())],
        )
    )
    assert sliced_timeline.sliced is not None
    assert_same_rows(sliced_timeline.rows(), expected_df)


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    narrow_df = spark.range(10).withColumn("text", array(lit("x")))
    wide_df = spark.range(10).withColumn("text", array(repeat(lit("x"), 2_000)))
    with configured(spark, LARGE_SCALE_CONF | {settings.BROADCAST_BYTES.key: "10000"}):
        assert "Broadcast" in get_query_plan(
            Lookup(narrow_df, ["id"]).join(spark.range(99), "left")
        )
        assert "Broadcast" not in get_query_plan(
            Lookup(wide_df, ["id"]).join(spark.range(99), "left")
        )


def test_row_size_estimate_includes_nested_strings(spark):
    nested_expr = (
        "array(named_struct('m', map('k', array(repeat('é', 5000), null)))) AS a"
    )
    df = spark.range(1).selectExpr(nested_expr)
    assert 10_000 < df.select(estimate_row_bytes(df.schema)).first()[0] < 10_500


@pytest.mark.parametrize("scd_type", [1, 2, 3])
def test_small_batch_does_not_shuffle_target_table(spark, awkward_dir, scd_type):
    target_df = read_table(spark, awkward_dir, f"person_type{scd_type}")
    spec = MergeSpec(PERSON.keys, PERSON.tracked, scd_type=scd_type, previous=["city"])
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            merge(target_df, person_batch(spark, awkward_dir), spec).rows
        )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_large_batch_is_classified_with_one_join_and_one_hot_key_scan(
    spark, monkeypatch
):
    target_df, batch_df = (
        spark.range(0, 99, n).selectExpr("id", f"id % {n} AS city") for n in (2, 3)
    )
    spec = MergeSpec(["id"], ["city"], scd_type=1)
    find_spy = Mock(wraps=HotKeys.find)
    monkeypatch.setattr(HotKeys, "find", find_spy)
    with configured(spark, LARGE_SCALE_CONF):
        assert merge(target_df, batch_df, spec).rows.count() == 66
        assert find_spy.call_count == 1
        plan = get_query_plan(Merge(target_df, batch_df, spec, BATCH_AS_OF).classify())
    assert plan.count("Arguments: hashpartitioning") == 2


@pytest.mark.parametrize(
    "job", [payments.fact_point_in_time_join, payments.scd2_temporal_join]
)
def test_temporal_joins_avoid_nested_loops_and_python_udfs(
    spark, awkward_dir, job, either_route
):
    plan = get_query_plan(job(spark, awkward_dir))
    assert not re.search("NestedLoop|Cartesian|Python|SinglePartition", plan)


def test_reads_use_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_query_plan(reading.scd2_as_of(spark, awkward_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(effective_date", plan)
    assert "note" not in re.search("ReadSchema: .*", plan)[0]


def test_stored_keys_are_joined_once_regardless_of_retired_key_chain_length(
    spark, either_route, monkeypatch
):
    links_df = spark.range(20).selectExpr("id AS old_id", "id + 1 AS new_id")
    resolved_df = keys.resolve_durable_keys(links_df, "old_id", "new_id")
    history_df = make_df(spark, [(0,), (0,), (17,), (99,), (None,)], "id bigint")
    plans = []

    def spy(df, materialize=keys.materialize):
        plans.append(get_query_plan(df))
        return materialize(df)

    monkeypatch.setattr(keys, "materialize", spy)
    members_df = keys.find_durable_key_groups(history_df, "id", resolved_df, "old_id")
    assert len(re.findall(r"\(\d+\) \w+Join", "".join(plans))) == 1
    assert_same_rows(members_df, [(0, 20, 20), (17, 20, 3), (20, 20, 0)])
