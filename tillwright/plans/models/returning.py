"""Logistic regression model that predicts which users will return."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwright.functions.times import (
    DAY,
    truncate_to_date,
    to_epoch_micros,
    timedelta_to_micros,
    timestamp_literal,
)
from tillwright.plans.engagement.users import read_user_activity
from tillwright.plans.models.report import report_quality
from tillwright.sources.scratch import materialize
from tillwright.sources.store import Table, TableStore
from tillwright.sources.tables import deduplicate_events

PREDICTION_HORIZON = timedelta(days=14)
FEATURES = (
    "n_past_events",
    "active_days",
    "active_days_14",
    "active_days_28",
    "days_silent",
    "days_known",
)

MODEL = Table("return_model", "term string, weight double")


def aggregate_user_days(activity: DataFrame) -> DataFrame:
    """Aggregate deduplicated events to one row per user and active ``day``, the grain the features need."""
    events = deduplicate_events(activity, "user_id", "ts")
    return events.groupBy("user_id", truncate_to_date("ts").alias("day")).agg(
        F.count("*").alias("n_events"), F.max("ts").alias("last_ts")
    )


def build_user_features(user_days: DataFrame, cutoff: date) -> DataFrame:
    """Compute ``FEATURES`` as of ``cutoff`` for each user seen before that date.

    The ``returned`` label marks users who are active within ``PREDICTION_HORIZON``, starting at ``cutoff``.
    """
    days_before_cutoff = F.datediff(F.lit(cutoff), "day")
    users = user_days.groupBy("user_id").agg(
        F.sum(F.when(days_before_cutoff > 0, F.col("n_events"))).alias("n_past_events"),
        F.max(F.when(days_before_cutoff > 0, F.col("last_ts"))).alias("last_seen"),
        F.count_if(days_before_cutoff > 0).alias("active_days"),
        F.count_if(days_before_cutoff.between(1, 14)).alias("active_days_14"),
        F.count_if(days_before_cutoff.between(1, 28)).alias("active_days_28"),
        F.max(days_before_cutoff).alias("days_known"),
        F.bool_or(days_before_cutoff.between(1 - PREDICTION_HORIZON.days, 0)).alias(
            "returned"
        ),
    )
    days_inactive = (
        to_epoch_micros(timestamp_literal(cutoff)) - to_epoch_micros("last_seen")
    ) / timedelta_to_micros(DAY)
    return users.filter(F.col("active_days") > 0).withColumn(
        "days_silent", days_inactive
    )


def fit_return_model(examples: DataFrame) -> dict[str, float]:
    """Fit a logistic regression on log-transformed features and return its weights by name."""
    n_users, n_returned = examples.agg(F.count("*"), F.count_if("returned")).first()
    if n_returned in (0, n_users):
        # With only one class there is nothing to fit, so return an intercept biased moderately towards it.
        return {"intercept": float((n_returned > 0) - (n_returned < n_users))}
    training = examples.select(
        array_to_vector(F.array(*map(F.log1p, FEATURES))).alias("features"),
        F.col("returned").cast("double").alias("label"),
    )
    # With so few features, iteratively reweighted least squares (IRLS) needs a fifth as many passes as L-BFGS.
    model = GeneralizedLinearRegression(family="binomial", regParam=0.01).fit(training)
    return {
        "intercept": model.intercept,
        **dict(zip(FEATURES, model.coefficients.tolist(), strict=True)),
    }


def return_probability(weights: Mapping[str, float]) -> Column:
    """Compute the predicted return probability for a row of :func:`build_user_features`."""
    terms = (F.log1p(name) * weights.get(name, 0.0) for name in FEATURES)
    return 1 / (1 + F.exp(-sum(terms, F.lit(weights["intercept"]))))


def read_return_model(store: TableStore) -> dict[str, float]:
    """Load the stored weights for scoring without retraining."""
    return dict(store.read(MODEL).collect())


def predict_returning_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2024, 3, 11),
) -> DataFrame:
    """Predict which users return within two weeks of ``cutoff``, and evaluate against actual outcomes.

    The model is trained with a cutoff two weeks earlier, so no data from ``cutoff`` on leaks into training.
    """
    user_days = materialize(aggregate_user_days(read_user_activity(spark, data_dir)))
    weights = fit_return_model(
        materialize(build_user_features(user_days, cutoff - PREDICTION_HORIZON))
    )
    predictions = build_user_features(user_days, cutoff).select(
        "user_id",
        "n_past_events",
        "last_seen",
        "returned",
        return_probability(weights).alias("probability"),
    )
    with TableStore(spark, output_dir).transaction() as tx:
        tx.replace_with_rows(MODEL, list(weights.items()))
        report_quality(tx, _evaluate_holdout(predictions))
    return predictions


def _evaluate_holdout(predictions: DataFrame) -> dict[str, float | None]:
    scores_and_labels = predictions.select(
        "probability", F.col("returned").cast("double").alias("label")
    )
    metrics = scores_and_labels.agg(
        F.count("*").alias("n_users"),
        F.avg("label").alias("return_rate"),
        F.avg((F.col("probability") - F.col("label")) ** 2).alias("brier_score"),
    ).first()
    has_both_classes = metrics.return_rate not in (None, 0, 1)
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            scores_and_labels
        )
        if has_both_classes
        else None
    )
    return {**metrics.asDict(), "area_under_roc": auc}
