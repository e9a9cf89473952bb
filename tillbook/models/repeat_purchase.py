"""Repeat purchase probability per customer, from a logistic regression on recency and frequency features.

The model is trained on a feature snapshot taken 60 days before the cutoff, labeled by whether a purchase followed.
It then scores the snapshot at the cutoff, so later data never leaks into a prediction.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics.customers import filter_with_customer_id
from tillbook.models.holdout import days_before, last_order_date
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import read_facts

log = logging.getLogger(__name__)

HORIZON_DAYS = 60
_FEATURES = ("recency", "tenure", "active_days", "recent_days", "half_year_days")


def estimate_repeat_probabilities(facts: DataFrame) -> DataFrame:
    """Return repeat purchase probabilities as of 60 days before the last order date, with the actual outcomes."""
    purchase_dates = materialize(facts.select("customer_id", "order_date").distinct())
    last_date = last_order_date(purchase_dates)
    training_snapshot = materialize(
        _build_feature_snapshot(
            purchase_dates, days_before(last_date, 2 * HORIZON_DAYS)
        )
    )
    scoring_snapshot = _build_feature_snapshot(
        purchase_dates, days_before(last_date, HORIZON_DAYS)
    )
    return scoring_snapshot.select(
        "customer_id",
        "last_date",
        "bought_again",
        _fit(training_snapshot).alias("probability"),
    )


def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's probability of buying again within 60 days, evaluated on the latest 60 days."""
    return estimate_repeat_probabilities(read_facts(spark, data_dir))


def _build_feature_snapshot(purchase_dates: DataFrame, as_of: Column) -> DataFrame:
    """Build point-in-time features for each customer known at ``as_of``, labeled by purchases within the horizon."""
    age_days = F.datediff(as_of, "order_date")
    is_historical = age_days >= 0
    return (
        filter_with_customer_id(purchase_dates)
        .where(age_days >= -HORIZON_DAYS)
        .groupBy("customer_id")
        .agg(
            F.max(F.when(is_historical, F.col("order_date"))).alias("last_date"),
            F.min(F.when(is_historical, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            F.count_if(is_historical).alias("active_days"),
            F.count_if(is_historical & (age_days < HORIZON_DAYS)).alias("recent_days"),
            F.count_if(is_historical & (age_days < 3 * HORIZON_DAYS)).alias(
                "half_year_days"
            ),
            F.bool_or(~is_historical).alias("bought_again"),
        )
        .where(F.col("active_days") > 0)
    )


def _fit(snapshot: DataFrame) -> Column:
    """Fit the model and return the predicted probability as an expression over the snapshot's feature columns."""
    if snapshot.select("bought_again").distinct().count() < 2:
        log.warning(
            "The history is too short to learn from; each customer is assumed to keep their own pace."
        )
        return 1 - F.exp(
            -HORIZON_DAYS * F.col("active_days") / (F.col("tenure") + HORIZON_DAYS)
        )
    features = [F.log1p(name) for name in _FEATURES]
    training = snapshot.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("bought_again").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-4, maxIter=50).fit(training)
    # Round away floating-point noise from task aggregation order, so the same input gives the same probabilities.
    intercept, *weights = (
        round(float(weight), 6) for weight in (model.intercept, *model.coefficients)
    )
    return 1 / (
        1
        + F.exp(
            -sum(
                (weight * feature for weight, feature in zip(weights, features)),
                F.lit(intercept),
            )
        )
    )
