"""Activity metrics by hour, organization and language."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    grouping_id,
    lead,
    least,
    lit,
    median,
    pmod,
    sequence,
    timestamp_seconds,
    when,
)

from eventlake import events
from eventlake.functions import times
from eventlake.functions.totals import total
from eventlake.session import get_shuffle_partitions

HOURS_PER_BATCH = 10_000


def aggregate_hourly_activity(events_df: DataFrame) -> DataFrame:
    """Count events, distinct users and repositories, and commits per hour and curated event type."""
    return (
        events.drop_nulls(events.filter_curated_types(events_df), "created_at")
        .groupBy(times.hour_start("created_at").alias("event_hour"), "event_type")
        .agg(
            count("*").alias("events"),
            count_distinct("user_id").alias("users"),
            count_distinct("repository_id").alias("repositories"),
            total("number_of_commits").alias("commits"),
        )
    )


def detect_hourly_anomalies(events_df: DataFrame, tolerance: float = 5) -> DataFrame:
    """Flag anomalous hourly event counts using the median absolute deviation (MAD).

    An hour is anomalous if it differs from the median for that hour of day by more than
    ``tolerance`` MADs, with the MAD floored at 1. Hours with no events are included, since they can
    indicate a feed outage. An outlier timestamp can create a gap of thousands of years, so gaps are
    filled in parallel batches.
    """
    hour = col("hour")
    hourly_counts = (
        events_df.groupBy(
            times.time_bucket_index("created_at", times.HOUR).alias("hour")
        )
        .agg(count("*").alias("events"))
        .filter(hour.isNotNull())
    )
    gap_end = coalesce(lead(hour).over(Window.orderBy(hour)) - 1, hour)
    batch_start = col("first")
    batch_hours = sequence(
        batch_start, least("last", batch_start + HOURS_PER_BATCH - 1)
    )
    gap_filled_counts = (
        hourly_counts.withColumn("last", gap_end)
        .withColumn("first", explode(sequence(hour, "last", lit(HOURS_PER_BATCH))))
        .repartition(get_shuffle_partitions(events_df.sparkSession), "first")
        .select("events", hour.alias("counted"), explode(batch_hours).alias("hour"))
        .withColumn("events", when(hour == col("counted"), col("events")).otherwise(0))
    )
    hour_of_day_window = Window.partitionBy(pmod(hour, lit(24)))
    deviation = F.abs(col("events") - col("typical"))
    return (
        gap_filled_counts.withColumn(
            "typical", median("events").over(hour_of_day_window)
        )
        .withColumn("spread", median(deviation).over(hour_of_day_window))
        .select(
            timestamp_seconds(hour * times.HOUR).alias("event_hour"),
            "events",
            "typical",
            "spread",
            (deviation > tolerance * greatest("spread", lit(1))).alias("is_anomaly"),
        )
    )


def roll_up_organization_activity(events_df: DataFrame) -> DataFrame:
    """Roll up organizations' curated events to repository, organization and grand total levels."""
    per_user = (
        events.drop_nulls(events.filter_curated_types(events_df), "org_id")
        .groupBy("org_id", "repository_id", "user_id")
        .agg(count("*").alias("events"), total("number_of_commits").alias("commits"))
    )
    level = get(lit(["repository", "organization", None, "total"]), grouping_id())
    rollup_df = per_user.rollup("org_id", "repository_id").agg(
        level.alias("level"),
        F.sum("events").alias("events"),
        count_distinct("user_id").alias("users"),
        F.sum("commits").alias("commits"),
    )
    # A rollup of empty input returns no rows, so add a placeholder to guarantee a grand total row.
    measures = ["events", "users", "commits"]
    total_placeholder = events_df.sparkSession.range(1).select(
        lit("total").alias("level")
    )
    return (
        rollup_df.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("level", "org_id", "repository_id")
        .agg(*[total(name).alias(name) for name in measures])
    )


def compute_language_shares(events_df: DataFrame) -> DataFrame:
    """Compute the weekly count and share of active pull requests per language."""
    pull_requests = events_df.filter(events.has_event_type(events.PULL_REQUEST))
    weekly_counts = (
        events.drop_nulls(pull_requests, "repository_id", "number", "created_at")
        .groupBy(
            times.week_start(times.utc_date("created_at")).alias("week_start"),
            "language",
        )
        .agg(count_distinct("repository_id", "number").alias("pull_requests"))
    )
    weekly_total = F.sum("pull_requests").over(Window.partitionBy("week_start"))
    return weekly_counts.withColumn("share", col("pull_requests") / weekly_total)
