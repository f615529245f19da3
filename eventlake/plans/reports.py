"""Report plans for event history and trip data. See ``eventlake.analytics`` for details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from eventlake.analytics import (
    activity,
    networks,
    repositories,
    sketches,
    stars,
    trips,
    users,
)
from eventlake.plans.workspace import Workspace
from eventlake.sources.extracts import (
    read_flat_history,
    read_nested_history,
    read_table,
)
from eventlake.storage.datasets import Dataset


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, users, repositories and commits by hour and curated event type."""
    return activity.aggregate_hourly_activity(read_flat_history(spark, data_dir))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour and flag outliers relative to the same hour of day."""
    return activity.detect_hourly_anomalies(read_flat_history(spark, data_dir))


def organization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by repository and organization, with a grand total."""
    return activity.roll_up_organization_activity(read_flat_history(spark, data_dir))


def language_share_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's weekly share of active pull requests."""
    return activity.compute_language_shares(read_flat_history(spark, data_dir))


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user dimension table, with each user's current name."""
    return Workspace(spark).stored(
        "users", users.build_user_dimension(read_flat_history(spark, data_dir))
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, trailing seven-day and first-time active users."""
    return users.count_active_users(read_flat_history(spark, data_dir))


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return users.compute_weekly_retention(read_flat_history(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on gaps of more than 30 minutes."""
    return users.sessionize_events(read_flat_history(spark, data_dir))


def burst_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with at least 20 events in any 60-second window."""
    return users.detect_burst_accounts(read_flat_history(spark, data_dir))


def sample_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all events for a deterministic 10% sample of users and return counts per user."""
    sampled_df = users.sample_users(read_nested_history(spark, data_dir), "actor.id")
    dataset = Dataset(spark, Workspace(spark).location("sample"), sampled_df.schema, [])
    dataset.append(sampled_df)
    user_id = col("actor.id").alias("user_id")
    return dataset.read().groupBy(user_id).agg(count("*").alias("events"))


def repository_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the repository name history table, with validity intervals."""
    history_df = repositories.build_name_history(read_flat_history(spark, data_dir))
    return Workspace(spark).stored("repository_names", history_df)


def pushes_with_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each push with its repository's language as of the push time."""
    return repositories.enrich_pushes_with_language(read_flat_history(spark, data_dir))


def pull_request_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pull request's state and time to merge."""
    return repositories.build_pull_request_lifecycle(read_flat_history(spark, data_dir))


def commit_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each repository's commits are among its top contributors."""
    return repositories.compute_commit_concentration(read_flat_history(spark, data_dir))


def top_starred_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most starred repositories per day."""
    return stars.get_top_starred(read_flat_history(spark, data_dir))


def trending_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a repository's star count spikes relative to the previous seven days."""
    return stars.find_trending_repositories(read_flat_history(spark, data_dir))


def star_fork_pull_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each repository's users at the star, fork and pull request funnel stages."""
    return stars.compute_star_fork_pull_funnel(read_flat_history(spark, data_dir))


def co_starred_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each repository, find the five most similar repositories by stargazer overlap."""
    return stars.find_co_starred_repositories(read_flat_history(spark, data_dir))


def approx_similar_stargazers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose starred repositories have a Jaccard similarity of at least 0.5."""
    return stars.find_similar_stargazers(read_flat_history(spark, data_dir))


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of repositories linked by the users who push to them."""
    return networks.find_collaboration_components(read_flat_history(spark, data_dir))


def repository_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's PageRank in the user-repository graph."""
    return networks.compute_repository_pagerank(read_flat_history(spark, data_dir))


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each fork's lineage to its root repository."""
    return networks.resolve_fork_lineage(read_flat_history(spark, data_dir))


def repository_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of repositories with overlapping users."""
    return networks.detect_repository_communities(read_flat_history(spark, data_dir))


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and estimate daily, weekly and overall distinct users from them."""
    sketches_df = sketches.daily_user_sketches(read_flat_history(spark, data_dir))
    return sketches.estimate_distinct_users(
        Workspace(spark).stored("daily_user_sketches", sketches_df)
    )


def approx_busiest_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters: repositories with a large share of all events."""
    return sketches.estimate_top_repositories(read_flat_history(spark, data_dir))


def approx_change_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of opened pull request sizes by language."""
    return sketches.estimate_change_size_quantiles(read_flat_history(spark, data_dir))


def trip_vendor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts, distances and fares by vendor."""
    return trips.compute_vendor_stats(read_table(spark, data_dir, "trips"))
