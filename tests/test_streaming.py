"""Test streaming jobs with restarts, replayed batches and events that arrive days late."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr, spark_partition_id

from eventlake import events
from eventlake.session import settings
from eventlake.streaming import aggregates, history
from eventlake.streaming.base import StreamJob, read_line_stream
from eventlake.streaming.curation import CurateEvents, DeduplicateEvents
from tests.builders import (
    at,
    list_data_files,
    event,
    make_df,
    make_nested_events,
    write_archive,
)
from tests.comparing import in_order, collect_rows


@pytest.fixture
def feed(spark, tmp_path):
    """Deliver archives one at a time, recreating the job and replaying its last batch each time.

    Removing the last commit marker simulates a crash just before it was written.
    """

    def run(make_job, *archives: tuple[int, list[dict]]) -> StreamJob:
        for hour, raw_events in archives:
            name = f"2024-01-{1 + hour // 24:02d}-{hour % 24}.json.gz"
            inbox = write_archive(tmp_path / "inbox", name, raw_events)
            os.utime(Path(inbox, name), (0, 2e9 - hour * 1e6))
            job = make_job()
            for commits_folder in Path(job.folder.removeprefix("file:")).glob(
                "_checkpoints/*/commits"
            ):
                last_commit = max(commits_folder.glob("[0-9]*"))
                last_commit.unlink()
                last_commit.with_name(f".{last_commit.name}.crc").unlink()
            job.run(job.parse(read_line_stream(spark, inbox)))
        return job

    return run


def make_user_event(event_type: str, second: int, user: int = 1, **fields) -> dict:
    fields |= {"user_id": user, "repository_id": 1}
    return event(event_type=event_type, created_at=at(second), **fields)


def test_curation_writes_each_record_exactly_once(spark, tmp_path, feed):
    raw_events = [event(event_id="a"), event(event_id="b", created_at="soon")]
    job = feed(
        lambda: CurateEvents(spark, str(tmp_path / "out")),
        (0, raw_events),
        (99, raw_events[:1]),
    )
    assert collect_rows(job.result(), "event_id", "hour") == [
        ("a", 0),
        ("a", 0),
        ("b", None),
    ]


def test_stream_with_new_checkpoints_is_not_treated_as_replay(spark, tmp_path, feed):
    for _ in range(2):
        job = feed(
            lambda: CurateEvents(spark, str(tmp_path / "out")),
            (0, [event(event_id="a")]),
        )
        shutil.rmtree(tmp_path / "out" / "_checkpoints")
    assert collect_rows(job.result(), "event_id") == [("a",), ("a",)]


@pytest.mark.parametrize("extra_tasks", [0, 30])
def test_only_large_files_are_repartitioned_and_each_file_is_read_once(
    spark, tmp_path, extra_tasks
):
    write_archive(tmp_path / "inbox", "2024-01-01-0.json.gz", ["a", "a"])
    inbox = write_archive(
        tmp_path / "inbox", "2024-01-01-1.json.gz", ["the same line"] * 1_000
    )
    num_tasks = spark.sparkContext.defaultParallelism + extra_tasks
    with settings(
        spark, {"spark.sql.shuffle.partitions": str(num_tasks if extra_tasks else 1)}
    ):
        lines_df = read_line_stream(spark, inbox, large_file=50).withColumn(
            "task", spark_partition_id()
        )
    writer = lines_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    query = writer.trigger(availableNow=True).start(str(tmp_path / "out"))
    query.awaitTermination()
    by_hour = spark.read.parquet(str(tmp_path / "out")).groupBy("archive_hour")
    actual_df = by_hour.agg(F.count("*"), count_distinct("task"))
    assert collect_rows(actual_df) == in_order(
        [(at(), 2, 1), (at(hours=1), 1_000, num_tasks)]
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == 1_002


def test_deduplicates_events_regardless_of_lateness(spark, tmp_path, feed):
    first_batch = [
        event(event_id="a"),
        event(event_id="a", repository_name="x"),
        event(),
    ]
    late_batch = [event(event_id="a"), event(event_id="a", created_at=at(1))]
    job = feed(
        lambda: DeduplicateEvents(spark, str(tmp_path / "out")),
        (0, first_batch),
        (700, late_batch),
    )
    assert collect_rows(job.result(), "event_id", "created_at") == in_order(
        [("a", at()), ("a", at(1))]
    )
    assert len(list_data_files(tmp_path / "out")) == 2


def test_events_over_two_hours_late_are_routed_to_late_events(warehouse, feed):
    def make_job():
        return aggregates.HourlyCounts(warehouse.table("counts"))

    late_event = event(event_id="late", created_at=at(3599))
    job = feed(make_job, (2, [event(event_id="in time")]), (3, [late_event]))
    assert collect_rows(job.result()) == [(at(), events.PUSH, 1, 1)]
    assert collect_rows(job.late_events.read(), "event_id", "archive_hour") == [
        ("late", at(hours=3))
    ]


def test_late_event_updates_totals_without_reverting_repository_name(warehouse, feed):
    def make_job():
        return aggregates.RepositoryTotals(warehouse.table("totals"))

    first_batch = [
        make_user_event(events.PUSH, 50, repository_name="new"),
        make_user_event(events.STAR, 60),
    ]
    job = feed(
        make_job,
        (0, first_batch),
        (1, [make_user_event(events.PUSH, 10, repository_name="old")]),
    )
    assert collect_rows(job.result()) == [(1, "new", 2, 0, 0, 1, 0, at(60))]


def test_out_of_order_open_event_does_not_reopen_pull_request(warehouse, feed):
    def make_job():
        return aggregates.OpenPullRequests(warehouse.table("open"))

    def make_pr_event(number, action, second):
        return make_user_event(
            events.PULL_REQUEST, second, number=number, action=action
        )

    first_batch = [
        make_pr_event(1, "closed", 50),
        make_pr_event(2, "opened", 10),
        make_pr_event(3, "closed", 10),
    ]
    second_batch = [
        make_pr_event(1, "opened", 10),
        make_pr_event(2, "closed", 10),
        make_pr_event(3, "reopened", 11),
    ]
    assert collect_rows(
        feed(make_job, (0, first_batch), (1, second_batch)).result()
    ) == [(1, 3, at(11))]


def test_batch_writes_only_its_own_keys_until_compaction(spark, warehouse):
    job = aggregates.OpenPullRequests(warehouse.table("open"), batches_per_merge=2)
    schema = (
        "repository_id bigint, number bigint, open_since timestamp, is_closed boolean"
    )

    def make_pull_requests(count, is_closed):
        template_df = make_df(spark, schema, [(1, 0, at(), is_closed)])
        return template_df.withColumn(
            "number", expr(f"explode(sequence(1L, {count}L))")
        )

    job.take(make_pull_requests(200_000, False), 0)
    files_before = list_data_files(job.table.data_location)
    job.take(make_pull_requests(100, True), 1)
    assert files_before < list_data_files(job.table.data_location)
    assert (job.table.read().count(), job.result().count()) == (200_100, 199_900)
    for batch_id, reopened_count in [(2, 10), (3, 20), (3, 20)]:
        job.take(make_pull_requests(reopened_count, False), batch_id)
    assert sorted(job.table.partitions()) == [("2",), ("3",)]
    assert job.result().count() == 199_920


def test_late_star_brings_overlapping_windows_to_surge_threshold(spark, tmp_path, feed):
    def make_job():
        return history.StarSurges(spark, str(tmp_path / "out"), at_least=3)

    first_batch = [
        make_user_event(events.STAR, second, user)
        for second, user in [(-1, 1), (-1, 2), (0, 2)]
    ]
    job = feed(
        make_job, (0, first_batch), (50, [make_user_event(events.STAR, 1799, user=3)])
    )
    assert collect_rows(job.result()) == in_order([(at(-1800), 1, 3), (at(-900), 1, 3)])


def test_stars_and_forks_join_in_either_arrival_order_across_midnight(
    spark, tmp_path, feed
):
    def make_job():
        return history.StarToFork(spark, str(tmp_path / "out"))

    first_batch = [
        make_user_event(events.FORK, 3599),
        make_user_event(events.FORK, 3600),
        make_user_event(events.STAR, -5, user=2),
    ]
    second_batch = [
        make_user_event(events.STAR, -1),
        make_user_event(events.STAR, -1),
        make_user_event(events.FORK, 5, user=2),
    ]
    job = feed(make_job, (0, first_batch), (200, second_batch))
    assert collect_rows(job.result()) == [
        (1, 1, at(-1), at(3599)),
        (2, 1, at(-5), at(5)),
    ]


def test_late_push_merges_sessions_across_midnight(warehouse, feed):
    def make_job():
        return history.PushSessions(warehouse.table("sessions"))

    first_batch = [
        make_user_event(events.PUSH, second, number_of_commits=2)
        for second in (-900, 900, 1801)
    ]
    job = feed(
        make_job, (0, first_batch), (100, [make_user_event(events.PUSH, 0)]), (101, [])
    )
    expected = [(1, at(-900), at(900), 3, 4), (1, at(1801), at(1801), 1, 2)]
    assert collect_rows(job.result()) == in_order(expected)
    assert sorted(job.table.partitions()) == [("0",), ("1",)]


def test_push_batches_are_stored_incrementally_and_compacted_exactly_once(
    warehouse, monkeypatch
):
    job = history.PushSessions(warehouse.table("sessions"), batches_per_merge=1)

    def process_batch(batch_id: int, *minutes: int) -> None:
        pushes = [
            event(repository_id=1, created_at=at(60 * minute), number_of_commits=2)
            for minute in minutes
        ]
        job.take(job.aggregate(make_nested_events(warehouse.spark, pushes)), batch_id)

    process_batch(0, 0, 5, 100)
    files_before = list_data_files(job.table.data_location)
    process_batch(1, 30)
    process_batch(1, 30)
    assert files_before < list_data_files(job.table.data_location)
    assert collect_rows(job.table.read(), "batch", "pushes") == [(0, 1), (0, 2), (1, 1)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(type(job.table), "drop_partitions", lambda *_: 1 / 0)
        process_batch(2, 20)
    assert collect_rows(job.result(), "pushes") == [(1,), (1,), (2,)]
    process_batch(2, 20)
    assert collect_rows(job.result()) == [
        (1, at(), at(1800), 4, 8),
        (1, at(6000), at(6000), 1, 2),
    ]
    assert sorted(job.table.partitions()) == [("1",), ("2",)]
