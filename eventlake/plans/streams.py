"""Plans that replay stored events through the streaming jobs across micro-batches and restarts."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.plans.workspace import Workspace
from eventlake.sources.extracts import (
    first_download,
    read_nested_history,
    second_download,
)
from eventlake.sources.raw_zone import RawZone
from eventlake.streaming.aggregates import (
    HourlyCounts,
    OpenPullRequests,
    RepositoryTotals,
)
from eventlake.streaming.curation import CurateEvents, DeduplicateEvents
from eventlake.streaming.history import PushSessions, StarSurges, StarToFork
from eventlake.streaming.landings import read_landed_stream
from eventlake.streaming.replay import replay_archives, replay_history


def stream_curate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the hourly files as they arrive and return the curated records."""
    job = CurateEvents(spark, Workspace(spark).location("curated"))
    replay_archives(job, [first_download(spark, data_dir)])
    return job.result()


def stream_landed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both downloads in order, curate each archive once on arrival, and return the records."""
    workspace = Workspace(spark)
    raw_zone = RawZone(spark, workspace.location("raw"))
    job = CurateEvents(spark, workspace.location("curated"))
    for read_download in (first_download, second_download):
        raw_zone.land(workspace.downloaded(read_download(spark, data_dir)))
        job.run(job.parse(read_landed_stream(raw_zone)), state_partitions=1)
    return job.result()


def stream_deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events across both downloads and return the keys of the stored events."""
    job = DeduplicateEvents(spark, Workspace(spark).location("curated"))
    replay_archives(
        job, [first_download(spark, data_dir), second_download(spark, data_dir)]
    )
    return job.result().select(*job.KEY)


def stream_star_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one-hour sliding windows in which at least five users starred a repository."""
    job = StarSurges(spark, Workspace(spark).location("surges"))
    replay_archives(job, [first_download(spark, data_dir)])
    return job.result()


def stream_push_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each repository's pushes, splitting on gaps of more than 15 minutes."""
    job = PushSessions(Workspace(spark).warehouse.table("push_sessions"))
    replay_archives(job, [first_download(spark, data_dir)])
    return job.result()


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time events and events over two hours late, by hour and event type."""
    job = HourlyCounts(Workspace(spark).warehouse.table("hourly_counts"))
    replay_history(job, read_nested_history(spark, data_dir))
    return job.result()


def stream_star_to_fork(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stars where the same user forked the repository within the next hour."""
    job = StarToFork(spark, Workspace(spark).location("star_to_fork"))
    replay_history(job, read_nested_history(spark, data_dir))
    return job.result()


def stream_repository_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's running totals and current name."""
    job = RepositoryTotals(Workspace(spark).warehouse.table("repository_totals"))
    replay_history(job, read_nested_history(spark, data_dir))
    return job.result()


def stream_open_pull_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pull requests that are open after all events have been processed."""
    job = OpenPullRequests(Workspace(spark).warehouse.table("open_pull_requests"))
    replay_history(job, read_nested_history(spark, data_dir))
    return job.result()
