"""Predict which keys are likely to change next, based on a Type 2 history."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    count,
    count_distinct,
    count_if,
    datediff,
    exp,
    inline,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
)

from dimledger.functions.columns import quoted_col, quoted_cols
from dimledger.functions.times import timestamp_literal
from dimledger.session import materialize
from dimledger.spec import Dimension

_REGULARIZATION = 1e-3
_MAX_ITERATIONS = 25


@dataclass(frozen=True)
class RiskModel:
    """A fitted logistic regression over named feature columns."""

    intercept: float
    weights: dict[str, float]

    def risk(self) -> Column:
        terms = (quoted_col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def predict_change_risk(
    history_df: DataFrame,
    dimension: Dimension,
    cutoff: datetime,
    horizon: timedelta,
    extra_features: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Predict the ``risk`` of a new version within ``horizon`` for each key seen before ``cutoff``.

    To prevent data leakage, the model is trained one horizon earlier, so data at or after ``cutoff``
    never affects a score. End and flag columns are ignored because later loads rewrite them. The
    result also includes ``prior_versions`` and ``changed``, the observed outcome.

    Args:
        extra_features: Additional numeric features over the tracked columns of a key's latest
            version. They should have low cardinality; see ``fit``.
    """
    features = {
        "__activity": F.round(log("prior_versions"), 1),
        "__tenure": F.round(log1p(quoted_col("__days_known") / 365), 1),
        "__undated": quoted_col("__always"),
        **(extra_features or {}),
    }
    numeric_features = {
        name: coalesce(x.cast("double"), lit(0.0)) for name, x in features.items()
    }
    training_df = _build_labeled_features(
        history_df, dimension, cutoff - horizon, cutoff
    ).withColumns(numeric_features)
    model = fit(training_df, list(features), "changed")
    return (
        _build_labeled_features(history_df, dimension, cutoff, cutoff + horizon)
        .withColumns(numeric_features)
        .select(
            *quoted_cols(dimension.keys),
            "prior_versions",
            "changed",
            model.risk().alias("risk"),
        )
    )


def fit(training_df: DataFrame, feature_cols: list[str], label_col: str) -> RiskModel:
    """Fit a logistic regression on all of ``training_df`` to predict the boolean ``label_col``.

    Identical examples are first aggregated into one weighted row. The model is the same, but each
    iteration scans the distinct feature combinations instead of every key.
    """
    x = array(quoted_cols(feature_cols)).alias("x")
    y = quoted_col(label_col).cast("double").alias("y")
    grouped = training_df.groupBy(x, y)
    # A pseudo-count of 0.5 per class keeps the fit defined when one or both classes are absent.
    prior_df = training_df.sparkSession.range(2, numPartitions=1).select(
        lit([0.0] * len(feature_cols)), quoted_col("id").cast("double"), lit(0.5)
    )
    weighted_df = (
        grouped.agg(count("*").alias("weight"))
        .union(prior_df)
        .orderBy("x", "y", "weight")
    )
    model = LogisticRegression(
        featuresCol="x",
        labelCol="y",
        weightCol="weight",
        regParam=_REGULARIZATION,
        maxIter=_MAX_ITERATIONS,
    ).fit(materialize(weighted_df).withColumn("x", array_to_vector(quoted_col("x"))))
    return RiskModel(
        model.intercept, dict(zip(feature_cols, map(float, model.coefficients)))
    )


def compute_roc_auc(
    scored_df: DataFrame, score_cols: list[str], label_col: str
) -> DataFrame:
    """Compute the exact ROC AUC for each of ``score_cols``. Tied pairs count as 0.5."""
    score_structs = [
        struct(lit(name).alias("score"), quoted_col(name).cast("double").alias("value"))
        for name in score_cols
    ]
    # The window has one row per distinct score, not per key.
    score_window = Window.partitionBy("score").orderBy("value")
    negatives_below = (
        F.sum("negatives").over(score_window) - quoted_col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return (
        scored_df.select(quoted_col(label_col), inline(array(*score_structs)))
        .groupBy("score", "value")
        .agg(
            count_if(quoted_col(label_col)).alias("positives"),
            count_if(~quoted_col(label_col)).alias("negatives"),
        )
        .withColumn("wins", quoted_col("positives") * negatives_below)
        .groupBy("score")
        .agg(
            try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
                "auc"
            ),
            positives.alias("positives"),
            negatives.alias("negatives"),
        )
    )


def _build_labeled_features(
    history_df: DataFrame, dimension: Dimension, cutoff: datetime, horizon_end: datetime
) -> DataFrame:
    """Build per-key features from the versions before ``cutoff``.

    The ``changed`` label marks keys with a new version in [``cutoff``, ``horizon_end``).
    """
    start = quoted_col(dimension.start)
    is_prior = start.isNull() | (start < timestamp_literal(cutoff))
    prior_start = when(is_prior, start)
    has_null_start = bool_or(start.isNull())
    return (
        history_df.where(
            dimension.has_key()
            & (start.isNull() | (start < timestamp_literal(horizon_end)))
        )
        .groupBy(quoted_cols(dimension.keys))
        .agg(
            (count_distinct(prior_start) + has_null_start.cast("bigint")).alias(
                "prior_versions"
            ),
            bool_or(~is_prior).alias("changed"),
            has_null_start.alias("__always"),
            datediff(timestamp_literal(cutoff), F.min(prior_start)).alias(
                "__days_known"
            ),
            F.max(when(is_prior, dimension.version())).alias("__latest"),
        )
        .where(quoted_col("prior_versions") > 0)
        .withColumns({name: quoted_col("__latest", name) for name in dimension.tracked})
    )
