"""Monitor changes to the person dimension by load, by key and over time."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, when

from dimledger.jobs.warehouse import PERSON, get_output_table, read_person_history
from dimledger.operators import profiling, risk, sketches
from dimledger.sources.catalog import read_table
from dimledger.sources.table import ROWS

logger = logging.getLogger(__name__)

# Fraction of the feed's records at which a person id counts as a hot key.
HOT_KEY_SHARE = 0.002

RISK_CUTOFF = datetime(2023, 1, 1)
RISK_HORIZON = timedelta(days=365)

# Side output that holds the evaluation metrics for the risk scores.
QUALITY = "quality"


def column_change_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each tracked column was filled, cleared or replaced in each load."""
    profile = profiling.profile_column_changes(
        read_table(spark, data_dir, "person_feed"), PERSON
    )
    return profile.select(
        "load_at", "column_name", "compared", "filled", "cleared", "replaced"
    )


def suspicious_load_detection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine loads whose null or change rates are anomalous compared with earlier loads.

    The report has one row per load and column, with the observed and baseline rates and whether the
    load is ``held``. Records from quarantined loads are stored alongside it for manual review.
    """
    screening = profiling.screen_loads(
        read_table(spark, data_dir, "person_feed"), PERSON
    )
    return get_output_table(spark, out_dir).replace(screening.report, screening.held)


def approx_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each load before merging: row, person and record counts, and cumulative persons."""
    return sketches.profile_loads(read_table(spark, data_dir, "person_feed"), PERSON)


def approx_version_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate version lifetime percentiles by end year, to show how often persons change."""
    return sketches.compute_lifetime_percentiles(
        read_person_history(spark, data_dir), PERSON
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the feed that would bloat a history table."""
    return sketches.find_frequent_keys(
        read_table(spark, data_dir, "person_feed"), "id", HOT_KEY_SHARE
    )


def change_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    at: datetime = RISK_CUTOFF,
) -> DataFrame:
    """Predict the probability that each person known before ``at`` changes in the following year.

    The ROC AUC for that year is stored with the scores, along with a prior-version-count baseline.
    """
    is_plausible_age = col("age").between(0, 120).eqNullSafe(True)
    features = {
        "age_band": when(is_plausible_age, floor(col("age") / 5)),
        "age_unknown": ~is_plausible_age,
    }
    scores = risk.predict_change_risk(
        read_person_history(spark, data_dir), PERSON, at, RISK_HORIZON, features
    )
    transaction = get_output_table(spark, out_dir).begin()
    scores = transaction.write(ROWS, scores)
    metrics = risk.compute_roc_auc(scores, ["risk", "prior_versions"], "changed")
    auc_by_score = dict(
        transaction.write(QUALITY, metrics).select("score", "auc").collect()
    )
    logger.info("Area under the ROC curve in the held-out year: %s", auc_by_score)
    transaction.commit(operation="replace")
    return scores
