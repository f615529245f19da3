"""ML plans that train on earlier history and return predictions alongside holdout outcomes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventlake.models import (
    fares,
    merges,
    recommendations,
    segments,
    user_return,
    volume,
)
from eventlake.sources.extracts import read_flat_history, read_table

# The history runs through 2023; these cutoffs hold out its last week and its last two weeks.
LAST_WEEK = date(2023, 12, 25)
LAST_FORTNIGHT = date(2023, 12, 18)


def recommend_repositories(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK
) -> DataFrame:
    """Recommend ten repositories that each stargazer is likely to star next."""
    return recommendations.recommend(read_flat_history(spark, data_dir), cutoff)


def predict_user_return(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK
) -> DataFrame:
    """Predict the probability that each user is active in the week starting at ``cutoff``."""
    return user_return.predict_return(read_flat_history(spark, data_dir), cutoff)


def predict_pull_request_merge(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_FORTNIGHT
) -> DataFrame:
    """Predict the merge probability of each pull request closed on or after ``cutoff``."""
    return merges.predict_merge(read_flat_history(spark, data_dir), cutoff)


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four segments by their event type distribution."""
    return segments.segment_users(read_flat_history(spark, data_dir))


def forecast_hourly_volume(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK
) -> DataFrame:
    """Forecast hourly event counts per curated type for the week starting at ``cutoff``."""
    return volume.forecast_volume(read_flat_history(spark, data_dir), cutoff)


def estimate_trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each trip's fare from its distance and return it alongside the actual fare."""
    estimates_df = fares.estimate_fares(read_table(spark, data_dir, "trips"))
    return estimates_df.select(
        "trip_id", "trip_distance", "fare_amount", "estimated_fare"
    )
