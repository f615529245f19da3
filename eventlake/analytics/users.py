"""User reports: user dimension, sessionization, burst detection, retention and development sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    datediff,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from eventlake import events
from eventlake.functions import times
from eventlake.functions.totals import latest_non_null
from eventlake.operators import timelines
from eventlake.operators.joins import lookup

SESSION_GAP = 30 * times.MINUTE


def build_user_dimension(events_df: DataFrame) -> DataFrame:
    """Return each user's latest username by event time, username count, and first and last seen times."""
    return (
        _filter_user_events(events_df)
        .groupBy("user_id", "user_name")
        .agg(
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
        .groupBy("user_id")
        .agg(
            latest_non_null("user_name", "last_seen").alias("user_name"),
            count("user_name").alias("names"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def count_active_users(events_df: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute exact counts of daily active, rolling-window active and new users per date.

    Each active day is exploded into the dates it covers, stopping at the end of the window or before
    the user's next active day. The ranges never overlap, so no distinct count is needed.
    """
    day = col("day")
    user_window = Window.partitionBy("user_id").orderBy(day)
    covered_days = sequence(day, least(day + window_days, col("next_day")) - 1)
    is_active = col("offset") == 0
    return (
        _filter_user_events(events_df)
        .select(
            "user_id",
            times.time_bucket_index("created_at", times.DAY).cast("int").alias("day"),
        )
        .distinct()
        .withColumns(
            {
                "next_day": lead(day).over(user_window),
                "is_first": lag(day).over(user_window).isNull(),
            }
        )
        .select("is_first", posexplode(covered_days).alias("offset", "covered"))
        .groupBy(date_from_unix_date("covered").alias("event_date"))
        .agg(
            count_if(is_active).alias("daily_users"),
            count("*").alias("weekly_users"),
            count_if(is_active & col("is_first")).alias("new_users"),
        )
        .filter(col("daily_users") > 0)
    )


def compute_weekly_retention(events_df: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int")
    cohort_size = F.max("users").over(Window.partitionBy("cohort_week"))
    return (
        _filter_user_events(events_df)
        .select("user_id", times.week_start(times.utc_date("created_at")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", weeks_later.alias("weeks_later"))
        .agg(count("*").alias("users"))
        .withColumn("retention", col("users") / cohort_size)
    )


def sessionize_events(
    events_df: DataFrame, gap_seconds: int = SESSION_GAP
) -> DataFrame:
    """Group each user's events into sessions with inactivity gaps of at most ``gap_seconds``.

    Sessions are computed over time buckets, so even a bot contributes only a few dozen rows per day.
    Events are then joined to their bucket's session.
    """
    bucket_keys = ["user_id", "slot"]
    bucketed_events = _filter_user_events(events_df).withColumn(
        "slot", times.time_bucket_index("created_at", gap_seconds)
    )
    bucket_bounds = bucketed_events.groupBy(*bucket_keys).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last")
    )
    bucket_sessions = timelines.sessionize(
        bucket_bounds, ["user_id"], "first", "last", gap_seconds
    )
    return (
        lookup(
            bucketed_events,
            bucket_sessions.select(*bucket_keys, "session"),
            bucket_keys,
        )
        .groupBy("user_id", "session")
        .agg(
            F.min("created_at").alias("session_start"),
            F.max("created_at").alias("session_end"),
            count("*").alias("events"),
            count_distinct("repository_id").alias("repositories"),
        )
        .drop("session")
    )


def detect_burst_accounts(
    events_df: DataFrame, min_events: int = 20, window_seconds: int = times.MINUTE
) -> DataFrame:
    """Return peak counts for users with at least ``min_events`` distinct events within ``window_seconds``."""
    distinct_events = (
        _filter_user_events(events_df)
        .select("event_id", "user_id", "created_at")
        .distinct()
    )
    peaks = timelines.find_peak_windows(
        distinct_events, ["user_id"], "created_at", window_seconds, min_events
    )
    return peaks.withColumnRenamed("peak", "peak_events")


def sample_users(
    df: DataFrame, user_col: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Sample a ``fraction`` of users and return all of their rows.

    Sampling by a hash of the user id avoids a shuffle and is deterministic across runs and tables.
    For a given seed, a smaller sample is a subset of a larger one.
    """
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), user_col), 11) / 2**53
    return df.filter(isnotnull(user_col) & (normalized_hash < fraction))


def _filter_user_events(events_df: DataFrame) -> DataFrame:
    return events.drop_nulls(events_df, "user_id", "created_at")
