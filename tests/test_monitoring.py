"""Check approximate metrics against exact results, and model scores against holdout data."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from dimledger import Dimension
from dimledger.jobs import backlogs, get_expected_sql, monitoring
from dimledger.jobs.warehouse import PERSON, read_person_history
from dimledger.operators import profiling, risk, sketches
from dimledger.sources.table import REJECTED
from tests.helpers import assert_matches_sql, assert_same_rows, make_df, run_sql

CITY_DIMENSION = Dimension(["id"], ["city"])
LOAD_WITH_FEWEST_CITIES_SQL = (
    "SELECT load_at FROM person_feed GROUP BY 1 ORDER BY count(city) / count(*) LIMIT 1"
)


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.1")


def make_monthly_feed(spark, city_fn, keys=500, num_loads=6):
    """Build a synthetic feed with one row per key and month, with city ``city_fn(month, key)``."""
    rows = [
        (month * keys + key, datetime(2024, month, 1), key, city_fn(month, key))
        for month in range(1, num_loads + 1)
        for key in range(keys)
    ]
    return make_df(
        spark, rows, "change_id int, load_at timestamp_ntz, id int, city string"
    )


def get_held_months(screening: profiling.ScreeningResult) -> set[int]:
    return {row.load_at.month for row in screening.report.where("held").collect()}


def test_load_profile_is_within_five_percent(spark, sample):
    exact = run_sql(
        sample,
        """
        SELECT load_at, count(*) AS row_count, count(DISTINCT id) AS approx_ids,
               count(DISTINCT (id, name, age, city)) FILTER (id IS NOT NULL) AS approx_variants,
               (SELECT count(DISTINCT id) FROM person_feed WHERE load_at <= f.load_at)
                   AS approx_ids_so_far
        FROM person_feed f GROUP BY load_at ORDER BY load_at
        """,
    ).to_pylist()
    estimates = (
        monitoring.approx_load_profile(spark, sample).orderBy("load_at").collect()
    )
    for actual, expected in zip(estimates, exact, strict=True):
        assert (actual.load_at, actual.row_count) == (
            expected.pop("load_at"),
            expected.pop("row_count"),
        )
        assert {name: actual[name] for name in expected} == pytest.approx(
            expected, rel=0.05, abs=3
        )


def test_lifetime_quantiles_are_observed_values_within_rank_tolerance(spark, sample):
    exact = run_sql(
        sample,
        """
        SELECT year(end_date) AS end_year,
               list_sort(list((epoch_us(end_date) - epoch_us(effective_date)) // 1000000))
                   AS seconds
        FROM person_type2 WHERE end_date > effective_date GROUP BY 1 ORDER BY 1
        """,
    ).to_pylist()
    estimates = (
        monitoring.approx_version_lifetimes(spark, sample).orderBy("end_year").collect()
    )
    for actual, expected in zip(estimates, exact, strict=True):
        seconds = expected["seconds"]
        count = len(expected["seconds"])
        assert (actual.end_year, actual.versions) == (expected["end_year"], count)
        for percentile in (50, 90, 99):
            value = actual[f"p{percentile}_seconds"]
            tolerance = 0.001 * count + 1
            min_rank = bisect_left(seconds, value) + 1
            max_rank = bisect_right(seconds, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= percentile / 100 * count <= max_rank + tolerance
            )


def test_hot_key_estimates_are_within_error_bounds(spark, sample):
    counts = run_sql(
        sample, "SELECT id, count(*) FROM person_feed WHERE id IS NOT NULL GROUP BY 1"
    )
    exact = dict(zip(*counts.to_pydict().values()))
    total = sum(exact.values())
    estimates = dict(monitoring.approx_hot_keys(spark, sample).collect())
    assert (
        estimates.keys()
        >= {key for key, n in exact.items() if n >= 0.002 * total}
        != set()
    )
    for key, estimate in estimates.items():
        assert exact[key] >= 0.001 * total >= abs(estimate - exact[key])


def test_frequent_keys_at_threshold_boundaries(spark):
    key_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 202 = 1 THEN -2 ELSE id END AS key"
    )
    df = spark.range(200_000, numPartitions=7).selectExpr(key_expr)
    assert_same_rows(
        sketches.find_frequent_keys(df, "key", 0.01).select("key"), [(-1,)]
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_quarantines_only_load_with_high_city_null_rate(spark, data_root, table, scale):
    data_dir = str(data_root / scale)
    (bad_load_at,) = run_sql(data_dir, LOAD_WITH_FEWEST_CITIES_SQL)[
        "load_at"
    ].to_pylist()
    report_df = monitoring.suspicious_load_detection(spark, data_dir, table.path)
    assert_same_rows(
        report_df.where("abnormal").select("load_at", "column_name"),
        [(bad_load_at, "city")],
    )
    assert_same_rows(
        table.dataset(REJECTED).select("load_at").distinct(), [(bad_load_at,)]
    )


def test_screened_backfill_excludes_anomalous_load(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    released_feed_sql = (
        f"(FROM person_feed WHERE load_at <> ({LOAD_WITH_FEWEST_CITIES_SQL}))"
    )
    sql = get_expected_sql("scd2_backfill").replace("person_feed", released_feed_sql)
    assert_matches_sql(backlogs.scd2_screened_backfill(spark, data_dir), data_dir, sql)


def test_load_that_reverts_anomaly_is_not_quarantined(spark):
    bad_city_by_month = {3: "scrambled", 5: None}
    feed_df = make_monthly_feed(
        spark,
        lambda month, key: (
            bad_city_by_month.get(month, "home") if key < 150 else "home"
        ),
    )
    screening = profiling.screen_loads(feed_df, CITY_DIMENSION)
    assert get_held_months(screening) == {3, 5}
    assert_same_rows(
        screening.released.union(screening.held.drop("_reject_reason")), feed_df
    )


def test_detects_anomaly_in_column_with_high_change_rate(spark):
    def get_city(month: int, key: int) -> str:
        return f"stop {month}" if key < 300 or month == 4 else "home"

    assert get_held_months(
        profiling.screen_loads(make_monthly_feed(spark, get_city), CITY_DIMENSION)
    ) == {4}


def test_approved_load_becomes_new_baseline(spark):
    feed_df = make_monthly_feed(
        spark, lambda month, key: "old name" if month < 5 else "new name"
    )
    assert get_held_months(profiling.screen_loads(feed_df, CITY_DIMENSION)) == {5, 6}
    approved = [datetime(2024, 5, 1)]
    assert (
        get_held_months(
            profiling.screen_loads(feed_df, CITY_DIMENSION, approved=approved)
        )
        == set()
    )


def test_noise_in_small_loads_causes_no_false_positives(spark):
    rng = random.Random(0)
    feed_df = make_monthly_feed(
        spark, lambda *_: rng.choice([None, "away"] + ["home"] * 8), 15, 12
    )
    assert get_held_months(profiling.screen_loads(feed_df, CITY_DIMENSION)) == set()


def test_risk_model_outperforms_version_count_baseline_on_holdout_year(
    spark, sample, table
):
    scores_df = monitoring.change_risk_model(spark, sample, table.path)
    assert_matches_sql(
        scores_df.drop("risk"),
        sample,
        """
        SELECT id, count(DISTINCT since) FILTER (since < '2023-01-01') AS prior_versions,
               count(*) FILTER (year(effective_date) = 2023) > 0 AS changed
        FROM (SELECT *, coalesce(effective_date, '-infinity') AS since FROM person_type2)
        WHERE id IS NOT NULL GROUP BY id HAVING prior_versions > 0
        """,
    )
    scores_pdf = scores_df.toPandas()
    assert scores_pdf.risk.between(0, 1).all()
    positives = scores_pdf.changed.sum()
    negatives = (~scores_pdf.changed).sum()
    expected_auc = {
        name: (scores_pdf[name].rank()[scores_pdf.changed].mean() - (positives + 1) / 2)
        / negatives
        for name in ("risk", "prior_versions")
    }
    reported_auc = dict(
        table.dataset(monitoring.QUALITY).select("score", "auc").collect()
    )
    assert reported_auc == pytest.approx(expected_auc)
    assert reported_auc["risk"] > reported_auc["prior_versions"] + 0.02


def test_risk_model_does_not_leak_future_data(spark, data_root):
    history_df = read_person_history(spark, str(data_root / "sf0.01"))
    cutoff = monitoring.RISK_CUTOFF
    pre_cutoff_df = history_df.where(
        expr(f"(effective_date >= timestamp_ntz '{cutoff}') IS NOT TRUE")
    )
    full_scores_df, pre_cutoff_scores_df = (
        risk.predict_change_risk(df, PERSON, cutoff, monitoring.RISK_HORIZON).select(
            "id", "risk"
        )
        for df in (history_df, pre_cutoff_df.drop("end_date", "is_current"))
    )
    assert dict(full_scores_df.collect()) == dict(pre_cutoff_scores_df.collect())
