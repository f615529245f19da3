"""Star reports: daily rankings, trends, conversion funnel, and repository and user similarity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    unix_date,
    when,
)

from eventlake import events
from eventlake.analytics.repositories import OPENED
from eventlake.functions import times
from eventlake.operators import overlaps
from eventlake.operators.ranking import top_n_per_key

_USER_REPOSITORY_KEYS = ["user_id", "repository_id"]


def stars(events_df: DataFrame) -> DataFrame:
    """Return star events with non-null user and repository ids."""
    return events.drop_nulls(
        events_df.filter(events.has_event_type(events.STAR)), *_USER_REPOSITORY_KEYS
    )


def count_daily_stars(events_df: DataFrame) -> DataFrame:
    """Count distinct stargazers per repository and date, keeping the maximum repository name."""
    return (
        events.drop_nulls(stars(events_df), "created_at")
        .groupBy(times.utc_date("created_at").alias("event_date"), "repository_id")
        .agg(
            F.max("repository_name").alias("repository_name"),
            count_distinct("user_id").alias("stars"),
        )
    )


def get_top_starred(events_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most starred repositories per date, breaking ties by smallest id."""
    top = top_n_per_key(
        count_daily_stars(events_df),
        ["event_date"],
        [desc("stars"), "repository_id"],
        limit,
    )
    return top.select(
        "event_date", "place", "repository_id", "repository_name", "stars"
    )


def find_trending_repositories(
    events_df: DataFrame, min_stars: int = 5, factor: int = 3, lookback_days: int = 7
) -> DataFrame:
    """Find dates when a repository's stars exceeded ``factor`` times its trailing daily average."""
    repository_window = Window.partitionBy("repository_id").orderBy(
        unix_date("event_date")
    )
    lookback_window = repository_window.rangeBetween(-lookback_days, -1)
    daily_stars = col("stars")
    prior_stars = col("prior_stars")
    return (
        count_daily_stars(events_df)
        .drop("repository_name")
        .withColumn(
            "prior_stars", coalesce(F.sum(daily_stars).over(lookback_window), lit(0))
        )
        .filter(
            (daily_stars >= min_stars)
            & (lookback_days * daily_stars > factor * prior_stars)
        )
        .withColumn("lift", daily_stars / (1 + prior_stars / lookback_days))
    )


def compute_star_fork_pull_funnel(events_df: DataFrame) -> DataFrame:
    """Count users per repository at each funnel step: starred, forked, then opened a pull request."""
    is_star = events.has_event_type(events.STAR)
    is_fork = events.has_event_type(events.FORK)
    is_pr_opened = events.has_event_type(events.PULL_REQUEST) & (
        col("action") == OPENED
    )
    event_time = col("created_at")
    stargazers = (
        events.drop_nulls(
            events_df.filter(is_star | is_pr_opened),
            *_USER_REPOSITORY_KEYS,
            "created_at"
        )
        .groupBy(*_USER_REPOSITORY_KEYS)
        .agg(
            F.min(when(is_star, event_time)).alias("first_star"),
            F.max(when(is_pr_opened, event_time)).alias("last_opened"),
        )
        .filter(isnotnull("first_star"))
    )
    forks = events.drop_nulls(
        events_df.filter(is_fork), *_USER_REPOSITORY_KEYS, "created_at"
    ).select(*_USER_REPOSITORY_KEYS, event_time)
    # Deduplicate before the join, leaving at most one fork per user, repository and second.
    first_fork = F.min(when(event_time >= col("first_star"), event_time))
    return (
        stargazers.join(forks.distinct(), _USER_REPOSITORY_KEYS, "left")
        .groupBy(*_USER_REPOSITORY_KEYS, "last_opened")
        .agg(first_fork.alias("first_fork"))
        .groupBy("repository_id")
        .agg(
            count("*").alias("starred"),
            count("first_fork").alias("forked"),
            count_if(col("last_opened") >= col("first_fork")).alias("contributed"),
        )
    )


def find_co_starred_repositories(
    events_df: DataFrame, limit: int = 5, min_shared: int = 2
) -> DataFrame:
    """Find each repository's nearest neighbors by stargazer overlap."""
    stargazers = overlaps.to_set_memberships(
        stars(events_df), "repository_id", "user_id"
    )
    nearest = overlaps.find_nearest_sets(stargazers, limit, min_shared)
    return nearest.drop("size").withColumnRenamed("set_id", "repository_id")


def find_similar_stargazers(
    events_df: DataFrame, threshold: float = 0.5, min_stars: int = 5
) -> DataFrame:
    """Find all user pairs with similar sets of starred repositories, a sign of purchased stars."""
    starred = overlaps.to_set_memberships(stars(events_df), "user_id", "repository_id")
    similar_pairs = overlaps.find_similar_sets(starred, threshold, min_stars)
    return similar_pairs.withColumnRenamed("set_id", "user_id")
