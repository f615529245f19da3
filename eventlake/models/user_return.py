"""Predict which users will be active in the next week."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    when,
)

from eventlake import events
from eventlake.functions import times
from eventlake.models.classifier import with_probability
from eventlake.scratch import materialize

HORIZON_DAYS = 7

# Half-life of the exponential decay applied to a user's full activity history.
HALF_LIFE_DAYS = 14

FEATURES = ("days_last_week", "days_last_fortnight", "days_ever", "volume", "absence")


def predict_return(events_df: DataFrame, cutoff: date) -> DataFrame:
    """Predict each user's ``probability`` of being active in the week starting at ``cutoff``.

    Only users seen before ``cutoff`` are scored. The model is trained on a snapshot from one week
    earlier. ``returned`` is the ground truth for evaluation and is not used in the prediction.
    """
    daily_activity = materialize(
        events.drop_nulls(events_df, "user_id", "created_at")
        .groupBy("user_id", times.utc_date("created_at").alias("day"))
        .agg(count("*").alias("events"))
    )
    training_df = _build_feature_snapshot(
        daily_activity, cutoff - timedelta(days=HORIZON_DAYS)
    )
    predictions = with_probability(
        _build_feature_snapshot(daily_activity, cutoff),
        training_df,
        FEATURES,
        "returned",
    )
    return predictions.select("user_id", "returned", "probability")


def _build_feature_snapshot(daily_activity: DataFrame, as_of_date: date) -> DataFrame:
    """Build per-user features from activity before ``as_of_date``, plus the ``returned`` label."""
    age_days = datediff(lit(as_of_date), "day")

    def log_active_days(lookback_days: int) -> Column:
        return log1p(count_if(age_days.between(1, lookback_days)))

    weight = when(age_days > 0, F.pow(0.5, age_days / HALF_LIFE_DAYS))
    return (
        daily_activity.filter(age_days > -HORIZON_DAYS)
        .groupBy("user_id")
        .agg(
            log_active_days(7).alias("days_last_week"),
            log_active_days(14).alias("days_last_fortnight"),
            log1p(F.sum(weight)).alias("days_ever"),
            log1p(F.sum(weight * col("events"))).alias("volume"),
            log(F.min(when(age_days > 0, age_days))).alias("absence"),
            bool_or(age_days <= 0).alias("returned"),
            bool_or(age_days > 0).alias("known"),
        )
        .filter("known")
    )
