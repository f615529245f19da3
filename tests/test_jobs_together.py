"""Test that jobs run in sequence on shared paths either write correct rows or reject the write."""

import gzip
from pathlib import Path

import pytest

from eventlake import cli, events
from eventlake.jobs import curation, landing, verbatim
from eventlake.jobs.backfill import Backfill
from eventlake.sources.raw_zone import RawZone
from eventlake.storage import files
from eventlake.streaming.base import read_line_stream
from tests.builders import (
    at,
    truncate_archive,
    list_data_files,
    event,
    make_df,
    write_archive,
)
from tests.comparing import in_order, collect_rows

FIRST, SECOND, THIRD = (f"2024-01-01-{hour}.json.gz" for hour in range(3))


@pytest.fixture
def run(spark):
    """Return a function that runs a CLI command in the test Spark session."""
    return lambda *args: cli.run(
        spark, cli.build_parser().parse_args([*map(str, args)])
    )


@pytest.fixture
def source(tmp_path) -> str:
    """Write two hourly archives with one event each and return the source path."""
    write_archive(tmp_path / "in", FIRST, [event(event_id="a")])
    return write_archive(
        tmp_path / "in", SECOND, [event(event_id="b", created_at=at(hours=1))]
    )


def test_reload_rejects_table_populated_by_curate_to_table(run, source, warehouse):
    cli_args = (
        "--source",
        source,
        "--warehouse",
        warehouse.root,
        "--namespace",
        warehouse.namespace,
    )
    run("curate-to-table", *cli_args)
    with pytest.raises(ValueError, match="would double"):
        run("reload-archives", *cli_args)
    stored_df = warehouse.table("events").read()
    assert (
        collect_rows(stored_df, "event_id") == [("a",), ("b",)]
        and "archive_hour" not in stored_df.columns
    )


def test_batch_jobs_reject_spark_file_sink_directory(spark, run, source, tmp_path):
    output_dir = tmp_path / "out"
    write_archive(tmp_path / "in", THIRD, [event(event_id="late")])
    writer = events.curate_lines(
        read_line_stream(spark, source, files_per_batch=1)
    ).writeStream
    writer = writer.partitionBy(*events.HOUR_KEYS).trigger(availableNow=True)
    writer.start(
        str(output_dir), checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    files_before = list_data_files(output_dir)
    for command in (
        ("compact", "--dataset", output_dir),
        ("curate-to-parquet", "--source", source, "--destination", output_dir),
        ("backfill", "--source", source, "--destination", output_dir),
    ):
        with pytest.raises(ValueError, match="A stream writes"):
            run(*command)
    assert list_data_files(output_dir) == files_before
    assert curation.get_event_dataset(spark, str(output_dir)).read().count() == 3


def test_batch_streaming_and_compaction_jobs_can_alternate_on_same_dataset(
    spark, run, source, tmp_path
):
    cli_args = "--source", source, "--destination", tmp_path / "out"
    run("curate-to-parquet", *cli_args)
    run("stream", "curate", *cli_args)
    run("curate-to-parquet", *cli_args)
    run("compact", "--dataset", tmp_path / "out")
    write_archive(tmp_path / "in", THIRD, [event(event_id="c", created_at=at(hours=2))])
    run("stream", "curate", *cli_args)
    stored_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_rows(stored_df, "event_id") == [
        (event_id,) for event_id in "aaabbbc"
    ]
    assert len(list_data_files(tmp_path / "out")) == 3


def test_repeated_landing_and_backfill_does_not_duplicate_events(
    spark, source, tmp_path
):
    job = Backfill(spark, str(tmp_path / "out"))
    job.run(landing.land(spark, source, str(tmp_path / "raw")).root)
    write_archive(tmp_path / "in", THIRD, [event(event_id="c")])
    job.run(landing.land(spark, source, str(tmp_path / "raw")).root)
    stored_rows = collect_rows(job.dataset.read(), "event_id", "source_file")
    assert stored_rows == [("a", FIRST), ("b", SECOND), ("c", THIRD)]


def test_corrupt_archive_is_reported_and_empty_archive_clears_its_partition(
    spark, source, tmp_path
):
    zone = RawZone(spark, str(tmp_path / "raw"))
    assert zone.land(source) == []
    write_archive(tmp_path / "again", FIRST, ["lost"] * 100)
    truncate_archive(tmp_path / "again" / FIRST)
    write_archive(tmp_path / "again", SECOND, [])
    assert zone.land(write_archive(tmp_path / "again", THIRD, ["new"])) == [FIRST]
    line_prefixes = [
        (hour, line[:10]) for hour, line in collect_rows(zone.scan(), "hour", "line")
    ]
    assert line_prefixes == [(0, '{"type": "'), (2, "new")]
    assert zone.land(write_archive(tmp_path / "nothing", THIRD, [])) == []
    assert collect_rows(zone.scan(), "hour") == [(0,)]


def test_verbatim_landing_preserves_file_names_and_bytes(spark, source, tmp_path):
    input_dir = tmp_path / "in"
    raw_dir = str(tmp_path / "raw")
    fourth = "2024-01-01-3.json.gz"
    landing.land(spark, source, raw_dir)
    content_with_bom = '\ufeff{"id":"m","type":"PushEvent"}\n\nunfinished'.encode()
    (input_dir / FIRST).write_bytes(gzip.compress(content_with_bom))
    (input_dir / SECOND).write_bytes(b"")
    write_archive(input_dir, THIRD, [event(event_id="lost")] * 100)
    truncate_archive(input_dir / THIRD)
    # Synthetic bytes that are not valid gzip data.
    (input_dir / fourth).write_bytes(bytes(range(256)))
    (input_dir / "notes.txt").write_text("not an archive")
    for _ in range(2):
        zone = verbatim.land_verbatim(spark, source, raw_dir)
        report_df = verbatim.load_intact_archives(zone, str(tmp_path / "out"))
    landed_files = [
        Path(file.removeprefix("file:"))
        for file in files.glob_paths(spark, raw_dir + "/*/*/*/*/*")
    ]
    assert [file.name for file in landed_files] == [FIRST, SECOND, THIRD, fourth]
    assert all(
        file.read_bytes() == (input_dir / file.name).read_bytes()
        for file in landed_files
    )
    day_partition = "year=2024/month=01/day=01"
    assert collect_rows(report_df) == [
        (FIRST, f"{day_partition}/hour=0", "ok", 3, len(content_with_bom), 1),
        (SECOND, f"{day_partition}/hour=1", "empty", None, None, 0),
        (THIRD, f"{day_partition}/hour=2", "damaged", None, None, 0),
        (fourth, f"{day_partition}/hour=3", "damaged", None, None, 0),
    ]


def test_partition_overwrite_leaves_other_partitions_unchanged(spark, warehouse):
    schema = "vendor_id bigint, trip_id bigint"
    table = warehouse.table("trips").declare(schema, ["vendor_id"])
    table.append(make_df(spark, schema, [(1, 10), (1, 11), (2, 20), (None, 30)]))
    unaffected_files = {
        file
        for file in list_data_files(table.data_location)
        if "vendor_id=1/" not in file
    }
    table.overwrite_partitions(make_df(spark, schema, [(1, 12), (3, 40)]))
    assert collect_rows(table.read()) == in_order(
        [(1, 12), (2, 20), (None, 30), (3, 40)]
    )
    assert len(unaffected_files) == 2 and unaffected_files < list_data_files(
        table.data_location
    )


def test_cluster_requires_explicit_warehouse(run, source, monkeypatch):
    monkeypatch.setattr(cli, "is_single_machine", lambda _: False)
    with pytest.raises(SystemExit, match="shared --warehouse"):
        run("curate-to-table", "--source", source)
