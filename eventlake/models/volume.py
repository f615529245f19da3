"""Forecast hourly event volume."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    percentile,
    pmod,
    sequence,
    timestamp_seconds,
    when,
)

from eventlake import events
from eventlake.functions import times
from eventlake.scratch import materialize

# Additive smoothing for each hour's median volume, so sparse data still yields an hourly profile.
SHAPE_FLOOR = 0.5

# Recency weights decay exponentially with this half-life, down to a minimum of one.
HALF_LIFE_DAYS = 28
MAX_RECENCY_WEIGHT = 1_000


def forecast_volume(
    events_df: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` counts per curated event type from ``cutoff`` on.

    Each type's daily total for the weekday is distributed over an hourly profile. Both are
    recency-weighted medians over all past days with events, which makes them robust to spam bursts
    and outages. Events are counted in one pass; later steps run on a grid of hours and types.
    """
    hour = col("hour")
    day = floor(col("hour") / 24)
    cutoff_day = floor(_first_hour(cutoff) / 24)
    hourly_counts = materialize(
        events.filter_curated_types(events_df)
        .groupBy(
            "event_type",
            times.time_bucket_index("created_at", times.HOUR).alias("hour"),
        )
        .agg(count("*").alias("actual"))
    )
    forecast_days = events_df.sparkSession.range(horizon_days).select(
        cutoff_day + col("id")
    )
    grid = (
        hourly_counts.select(day.alias("day"))
        .filter(col("day") < cutoff_day)
        .distinct()
        .union(forecast_days)
        .select(explode(sequence(col("day") * 24, col("day") * 24 + 23)).alias("hour"))
        .withColumn("event_type", explode(lit(list(events.CURATED_TYPES))))
        .join(hourly_counts, ["event_type", "hour"], "left")
        .fillna({"actual": 0})
    )
    age_days = greatest(cutoff_day - day, lit(0))
    weight = greatest(
        ceil(MAX_RECENCY_WEIGHT * F.pow(0.5, age_days / HALF_LIFE_DAYS)), lit(1)
    )
    is_past = hour < _first_hour(cutoff)
    type_day_window = Window.partitionBy("event_type", day)

    def weighted_median(column: str, *keys: Column | str) -> Column:
        median = percentile(when(is_past, col(column)), 0.5, weight)
        return coalesce(median.over(Window.partitionBy(*keys)), lit(0.0))

    return (
        grid.withColumns(
            {
                "of_day": F.sum("actual").over(type_day_window),
                "of_hour": F.sum("actual").over(Window.partitionBy(hour)),
            }
        )
        .withColumns(
            {
                "level": weighted_median("of_day", "event_type", pmod(day, lit(7))),
                "shape": weighted_median("of_hour", pmod(hour, lit(24))) + SHAPE_FLOOR,
            }
        )
        .filter(~is_past)
        .select(
            "event_type",
            timestamp_seconds(hour * times.HOUR).alias("event_hour"),
            "actual",
            (col("level") * col("shape") / F.sum("shape").over(type_day_window)).alias(
                "forecast"
            ),
        )
    )


def _first_hour(day: date) -> Column:
    return times.time_bucket_index(times.make_utc_timestamp(day), times.HOUR)
