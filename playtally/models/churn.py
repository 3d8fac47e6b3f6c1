"""Listener churn prediction."""

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.scratch import materialize

LOOKBACK_DAYS = 28


def churn_probabilities(
    plays: DataFrame, cutoff: dt.date, horizon_days: int = 14
) -> DataFrame:
    """Predict, for each listener seen before `cutoff`, the probability of no plays in the `horizon_days` from then.

    Trains a logistic regression on a snapshot from one horizon earlier, whose labels are known at the cutoff.
    Plays on or after the cutoff are used only for `churned`, the ground-truth label for evaluating the model.
    """
    cutoffs = F.array(F.lit(cutoff - dt.timedelta(days=horizon_days)), F.lit(cutoff))
    daily_plays = (
        plays.groupBy("user_id", "day").count().withColumn("cutoff", F.explode(cutoffs))
    )
    listeners = _with_features(
        materialize(_aggregate_activity(daily_plays, horizon_days))
    )
    training = listeners.filter(F.col("cutoff") < cutoff)
    scoring = listeners.filter(F.col("cutoff") == cutoff)

    num_examples, num_churned = training.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if 0 < num_churned < num_examples:
        estimator = LogisticRegression(regParam=1 / num_examples, tol=1e-4)
        scoring = estimator.fit(
            training.withColumn("label", F.col("churned").cast("double"))
        ).transform(scoring)
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((num_churned + 1) / (num_examples + 2))
    return scoring.select(
        "user_id",
        "days_since_last_play",
        "churned",
        probability.alias("churn_probability"),
    )


def _aggregate_activity(daily_plays: DataFrame, horizon_days: int) -> DataFrame:
    days_ago = F.datediff("cutoff", "day")
    is_recent = days_ago.between(1, LOOKBACK_DAYS)
    return (
        daily_plays.groupBy("cutoff", "user_id")
        .agg(
            F.min(F.when(days_ago > 0, days_ago)).alias("days_since_last_play"),
            F.count_if(days_ago.between(1, 7)).alias("days_last_week"),
            F.count_if(is_recent).alias("recent_days"),
            F.sum(F.when(is_recent, F.col("count")).otherwise(0)).alias("recent_plays"),
            (F.count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("churned"),
        )
        .filter(F.col("days_since_last_play").isNotNull())
    )


def _with_features(activity: DataFrame) -> DataFrame:
    """Add the `features` vector, using a fixed lookback window so that features are comparable across both cutoffs."""
    days_inactive = F.least("days_since_last_play", F.lit(LOOKBACK_DAYS)).cast("double")
    features = F.array(
        days_inactive,
        *map(F.log1p, (days_inactive, "days_last_week", "recent_days", "recent_plays"))
    )
    return activity.withColumn("features", array_to_vector(features))
