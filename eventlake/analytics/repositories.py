"""Repository reports: name history, languages, pull request lifecycle and commit concentration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from eventlake import events
from eventlake.functions import times
from eventlake.operators import timelines

OPENED = "opened"
CLOSED = "closed"
REOPENED = "reopened"


def build_name_history(events_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of repository names, with no gaps or overlaps between versions."""
    valid_events = events.drop_nulls(events_df, "repository_id", "created_at")
    renames = timelines.detect_value_changes(
        valid_events, ["repository_id"], "created_at", "repository_name"
    )
    return timelines.with_sequence_and_next_time(
        renames, ["repository_id"], "created_at"
    ).select(
        "repository_id",
        col("number").cast("int").alias("version"),
        "repository_name",
        col("created_at").alias("valid_from"),
        col("next").alias("valid_to"),
    )


def enrich_pushes_with_language(events_df: DataFrame) -> DataFrame:
    """Add the language from the repository's latest pull request event as of each push."""

    def filter_by_type(event_type: str) -> DataFrame:
        return events.drop_nulls(
            events_df.filter(events.has_event_type(event_type)),
            "repository_id",
            "created_at",
        )

    pushes = filter_by_type(events.PUSH).select(
        "event_id", "repository_id", "created_at"
    )
    return timelines.as_of_join(
        pushes,
        filter_by_type(events.PULL_REQUEST),
        ["repository_id"],
        "created_at",
        "language",
    )


def filter_state_changes(events_df: DataFrame) -> DataFrame:
    """Return pull request open, close and reopen events with non-null keys and timestamps."""
    changes = events_df.filter(
        events.has_event_type(events.PULL_REQUEST)
        & col("action").isin(OPENED, CLOSED, REOPENED)
    )
    return events.drop_nulls(changes, "repository_id", "number", "created_at")


def build_pull_request_lifecycle(events_df: DataFrame) -> DataFrame:
    """Return each pull request's state, open and merge timestamps, and seconds to merge."""
    event_time = col("created_at")
    is_close_event = col("action") == CLOSED
    lifecycle_times = (
        filter_state_changes(events_df)
        .groupBy("repository_id", "number")
        .agg(
            F.min(when(col("action") == OPENED, event_time)).alias("opened_at"),
            F.min(when(is_close_event & col("merged"), event_time)).alias("merged_at"),
            F.max(when(is_close_event, event_time)).alias("last_closed"),
            F.max(event_time).alias("last_change"),
        )
    )
    state = (
        when(isnotnull("merged_at"), "merged")
        .when(col("last_closed") == col("last_change"), CLOSED)
        .otherwise("open")
    )
    seconds_to_merge = times.seconds_between("opened_at", "merged_at")
    return lifecycle_times.select(
        "repository_id",
        "number",
        state.alias("state"),
        "opened_at",
        "merged_at",
        when(seconds_to_merge >= 0, seconds_to_merge).alias("seconds_to_merge"),
    )


def compute_commit_concentration(
    events_df: DataFrame, core_percent: int = 80
) -> DataFrame:
    """Compute the top committer's share and the number of core contributors per repository.

    ``core_contributors`` is the minimum number of users accounting for ``core_percent`` of commits.
    Users with equal commit counts are grouped into one row, so even a repository with millions of
    contributors has only a few thousand rows in its window partition.
    """
    pushes = events_df.filter(
        events.has_event_type(events.PUSH) & (col("number_of_commits") > 0)
    )
    user_commits = col("each")
    user_count = col("users")
    commit_histogram = (
        events.drop_nulls(pushes, "repository_id", "user_id")
        .groupBy("repository_id", "user_id")
        .agg(F.sum("number_of_commits").alias("each"))
        .groupBy("repository_id", user_commits)
        .agg(count("*").alias("users"))
    )
    window = Window.partitionBy("repository_id")
    total_commits = F.sum(user_commits * user_count).over(window)
    preceding_commits = (
        F.sum(user_commits * user_count).over(window.orderBy(desc(user_commits)))
        - user_commits * user_count
    )
    remaining_commits = ceil(
        col("commits").cast("decimal(20)") * core_percent / 100
    ) - col("by_larger")
    users_needed = least(
        user_count, greatest(ceil(remaining_commits / user_commits), lit(0))
    ).cast("bigint")
    return (
        commit_histogram.withColumns(
            {"commits": total_commits, "by_larger": preceding_commits}
        )
        .groupBy("repository_id", "commits")
        .agg(
            F.sum(user_count).alias("contributors"),
            (F.max(user_commits) / col("commits")).alias("top_share"),
            F.sum(users_needed).alias("core_contributors"),
        )
    )
