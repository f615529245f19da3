"""Tests for streaming from a raw zone, using synthetic events and deliberately corrupted files."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from eventlake import cli, events
from eventlake.sources import raw_zone
from eventlake.sources.raw_zone import RawZone
from eventlake.streaming.aggregates import HourlyCounts
from eventlake.streaming.curation import CurateEvents
from eventlake.streaming.landings import read_landed_stream
from tests.builders import as_line, at, truncate_archive, event, write_archive
from tests.comparing import in_order, collect_rows

FIRST, SECOND, THIRD = NAMES = [f"2024-01-01-{hour}.json.gz" for hour in range(3)]


@pytest.fixture
def zone(spark, tmp_path) -> RawZone:
    return RawZone(spark, str(tmp_path / "raw zone+"))


def download(folder: Path, *corrupt_names: str) -> str:
    for event_id, name in zip("abc", NAMES):
        write_archive(
            folder,
            name,
            ["\ufeff" + as_line(event(event_id=event_id)), *["padding"] * 2_000],
        )
    for name in corrupt_names:
        truncate_archive(folder / name)
    return str(folder)


def test_corrupt_archive_is_reported_then_processed_after_repair(
    zone, tmp_path, capsys
):
    job = CurateEvents(zone.spark, str(tmp_path / "out"))

    def run_stream() -> str:
        cli_args = [
            "stream",
            "curate",
            "--landed",
            "--source",
            zone.root,
            "--destination",
            job.folder,
        ]
        cli.run(
            zone.spark,
            cli.build_parser().parse_args([*cli_args, "--state-partitions", "1"]),
        )
        return "".join(
            event_id for (event_id,) in collect_rows(job.result(), "event_id")
        )

    assert run_stream() == ""
    # The second archive's first health log entry is stale by the time the stream reads it.
    zone.land_verbatim(download(tmp_path / "in"))
    zone.land_verbatim(download(tmp_path / "cut", SECOND))
    assert run_stream() == "ac" and capsys.readouterr().out == f"{SECOND} is damaged\n"
    zone.land(str(tmp_path / "in"))
    assert run_stream() == "abc"
    # Delete the commit marker so the last micro-batch is replayed, as it would be after a crash.
    for marker in (tmp_path / "out").glob("_checkpoints/events/commits/*1*"):
        marker.unlink()
    assert run_stream() == "abc"


def test_verify_records_new_arrivals_only_for_repaired_archives(zone, tmp_path):
    zone.land_verbatim(download(tmp_path / "cut", SECOND))
    repaired_archive = Path(download(tmp_path / "in"), SECOND)
    shutil.copy(repaired_archive, zone.folder_for(SECOND).removeprefix("file:"))
    zone.verify()
    health_log_df = zone.spark.read.schema(zone.health.schema).parquet(
        zone.health.folder
    )
    assert collect_rows(zone.health.arrivals(health_log_df), "file_name") == [
        (name,) for name in NAMES
    ]
    assert zone.health.history().count() == 6


def test_aggregation_detects_late_events_by_archive_hour(zone, warehouse, tmp_path):
    write_archive(tmp_path / "in", THIRD, [event(event_id="in time")])
    zone.land(
        write_archive(tmp_path / "in", "2024-01-01-9.json.gz", [event(event_id="late")])
    )
    job = HourlyCounts(warehouse.table("counts"))
    job.run(job.parse(read_landed_stream(zone)))
    assert collect_rows(job.result()) == [(at(), events.PUSH, 1, 1)]
    assert collect_rows(job.late_events.read(), "event_id", "archive_hour") == [
        ("late", at(hours=9))
    ]


def test_stream_reads_all_files_per_hour_and_repartitions_large_files(
    zone, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_zone, "LINES_PER_FILE", 10)
    zone.land(write_archive(tmp_path / "busy", FIRST, map(str, range(35))))
    long_lines = (f"{index:04000d}" for index in range(10_000))
    zone.land_verbatim(write_archive(tmp_path / "large", SECOND, long_lines))
    writer = (
        read_landed_stream(zone).withColumn("task", spark_partition_id()).writeStream
    )
    writer = writer.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "state")
    )
    writer.start(str(tmp_path / "out")).awaitTermination()
    grouped_by_hour = zone.spark.read.parquet(str(tmp_path / "out")).groupBy(
        "archive_hour"
    )
    counts_df = grouped_by_hour.agg(count("*"), count_distinct("line"))
    assert collect_rows(counts_df) == in_order(
        [(at(), 35, 35), (at(hours=1), 10_000, 10_000)]
    )
    assert (
        dict(collect_rows(grouped_by_hour.agg(count_distinct("task"))))[at(hours=1)] > 1
    )
