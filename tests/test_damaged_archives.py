"""Tests for loading damaged archives, using synthetic events and deliberately corrupted files."""

import shutil
from pathlib import Path
from unittest.mock import Mock

import pytest

from eventlake import cli
from eventlake.jobs import curation, maintenance, merging, repair, verbatim
from eventlake.jobs.backfill import Backfill
from eventlake.session import settings
from eventlake.sources import integrity
from eventlake.sources.intact import IntactArchives
from eventlake.sources.raw_zone import RawZone
from eventlake.storage.versions import VersionedTable
from tests.builders import at, truncate_archive, list_data_files, event, write_archive
from tests.comparing import collect_rows

FIRST, SECOND, THIRD = NAMES = [f"2024-01-01-{hour}.json.gz" for hour in range(3)]

# Each event ID is the archive's letter followed by the event's hour, or x for a null timestamp.
CONTENTS = {FIRST: ["a0", "ax"], SECOND: ["b1", "b0", "b7", "bx"], THIRD: ["c2", "c1"]}
WITHOUT_SECOND = ["a0", "ax", "c1", "c2"]


def download(folder: Path, *damaged_names: str) -> str:
    for name, event_ids in CONTENTS.items():
        timestamps = [
            None if event_id[1] == "x" else at(hours=int(event_id[1]))
            for event_id in event_ids
        ]
        raw_events = [
            event(event_id=event_id, created_at=ts)
            for event_id, ts in zip(event_ids, timestamps)
        ]
        write_archive(folder, name, [*raw_events, *["padding"] * 2_000])
    for name in damaged_names:
        truncate_archive(folder / name)
    return str(folder)


def read_event_ids(store) -> list[str]:
    return [event_id for (event_id,) in collect_rows(store.read(), "event_id")]


@pytest.fixture
def zone(spark, tmp_path) -> RawZone:
    return RawZone(spark, str(tmp_path / "raw zone+"))


def test_damaged_download_is_reported_and_skipped(spark, tmp_path, capsys):
    source = download(tmp_path / "in", SECOND)
    output_dir = str(tmp_path / "out")
    (tmp_path / "in" / "2024-01-01-3.json.gz").write_bytes(b"")
    args = ["curate-to-parquet", "--source", source, "--destination", output_dir]
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        cli.run(spark, cli.build_parser().parse_args(args))
    assert (
        capsys.readouterr().out
        == f"{SECOND} is damaged\n2024-01-01-3.json.gz is empty\n"
    )
    assert (
        read_event_ids(curation.get_event_dataset(spark, output_dir)) == WITHOUT_SECOND
    )


def test_known_damaged_archive_is_rechecked_and_skipped_without_retry(
    zone, tmp_path, monkeypatch
):
    zone.land_verbatim(download(tmp_path / "in", SECOND))
    health_spy = Mock(wraps=integrity.archive_health)
    count_spy = Mock(wraps=lambda lines: lines.count())
    monkeypatch.setattr(integrity, "archive_health", health_spy)
    source = IntactArchives(zone.spark, zone.root + "/*")
    assert source.feed(count_spy) == 4_004
    assert (count_spy.call_count, source.report()) == (1, [(SECOND, "damaged")])
    health_spy.assert_called_once_with(
        zone.spark, [f"{zone.folder_for(SECOND)}/{SECOND}"]
    )
    intact_archive = Path(download(tmp_path / "again"), SECOND)
    shutil.copy(intact_archive, zone.folder_for(SECOND).removeprefix("file:"))
    assert IntactArchives(zone.spark, zone.root).report() == []


def test_table_rows_are_removed_when_source_archive_becomes_damaged(
    zone, warehouse, tmp_path
):
    zone.land_verbatim(download(tmp_path / "in"))
    table = curation.curate_to_table(zone.root, warehouse)
    all_event_ids = read_event_ids(table)
    unaffected_files = {
        file for file in list_data_files(table.data_location) if "hour=2" in file
    }
    zone.land_verbatim(download(tmp_path / "cut", SECOND))
    curation.curate_to_table(zone.folder_for(SECOND), warehouse)
    assert read_event_ids(table) == WITHOUT_SECOND and len(table.partitions()) == 4
    assert unaffected_files < list_data_files(table.data_location)
    assert (
        curation.with_lineage_tracking(table).withdraw([zone.folder_for(SECOND)]) == []
    )
    zone.land_verbatim(str(tmp_path / "in"))
    assert (
        read_event_ids(curation.curate_to_table(zone.root, warehouse)) == all_event_ids
    )


def test_withdraw_does_not_restore_overwritten_rows_or_expired_partitions(
    warehouse, tmp_path
):
    source = download(tmp_path / "in")
    table = curation.curate_to_table(source, warehouse)
    curation.curate_to_table(f"{source}/*-[01].json.gz", warehouse)
    maintenance.expire(table, at(hours=1))
    (tmp_path / "in" / SECOND).write_bytes(b"")
    assert read_event_ids(
        curation.curate_to_table(f"{source}/{SECOND}", warehouse)
    ) == ["ax", "c2"]


def test_failed_redownload_preserves_existing_rows(warehouse, tmp_path):
    curation.curate_to_table(download(tmp_path / "in"), warehouse)
    redownload_dir = download(tmp_path / "again", SECOND)
    table = curation.curate_to_table(f"{redownload_dir}/*-[12].json.gz", warehouse)
    assert read_event_ids(table) == sorted(
        event_id for event_ids in CONTENTS.values() for event_id in event_ids
    )


def test_loads_sharing_parsed_batch_skip_damaged_archive(spark, warehouse, tmp_path):
    with curation.parsed_once(spark, download(tmp_path / "in", SECOND)) as batch:
        for _ in range(2):
            assert (
                read_event_ids(curation.curate_to_table(batch, warehouse))
                == WITHOUT_SECOND
            )
    assert batch.report() == [(SECOND, "damaged")]


def test_partitions_that_cannot_be_rebuilt_are_unchanged(warehouse, tmp_path, caplog):
    table = curation.curate_to_table(download(tmp_path / "in"), warehouse)
    (tmp_path / "in" / THIRD).unlink()
    table.append(table.read().filter("event_id = 'a0'").replace("a0", "added"))
    curation.with_lineage_tracking(table).withdraw([f"file:{tmp_path}/in/{SECOND}"])
    assert read_event_ids(table) == ["a0", "added", "ax", "b0", "b1", "c1", "c2"]
    assert f"Repair {table.name}" in caplog.text


def test_reload_removes_rows_for_raw_zone_damage_but_not_failed_download(
    zone, warehouse, tmp_path
):
    table = curation.get_or_create_event_table(warehouse)

    def reload_and_read_ids(source: str) -> list[str]:
        merging.reload_intact_archives(table, IntactArchives(zone.spark, source))
        return read_event_ids(table)

    zone.land_verbatim(download(tmp_path / "in"))
    all_event_ids = reload_and_read_ids(zone.root)
    damaged_source = download(tmp_path / "cut", SECOND)
    assert (
        len(all_event_ids) == 8 and reload_and_read_ids(damaged_source) == all_event_ids
    )
    zone.land_verbatim(damaged_source)
    assert (
        reload_and_read_ids(zone.folder_for(SECOND)) == WITHOUT_SECOND
        and len(table.partitions()) == 4
    )


def test_load_and_its_deletes_commit_as_one_version(zone, warehouse, tmp_path):
    zone.land_verbatim(download(tmp_path / "in"))
    versioned_table = VersionedTable(
        table := curation.get_or_create_event_table(warehouse)
    )
    assert curation.load_version(zone.root, table) == 1
    rows_before = collect_rows(table.read())
    zone.land_verbatim(download(tmp_path / "cut", SECOND))
    assert curation.load_version(f"{zone.root}/*/*/*/hour=[12]", table) == 2
    assert read_event_ids(table) == WITHOUT_SECOND
    expected_deletes = [(event_id, "deleted") for event_id in sorted(CONTENTS[SECOND])]
    assert (
        collect_rows(versioned_table.changes(1, 2), "event_id", "change")
        == expected_deletes
    )
    snapshot_partitions = versioned_table.begin()
    versioned_table.restore(1)
    assert (
        collect_rows(table.read()) == rows_before and versioned_table.read(0).isEmpty()
    )
    with pytest.raises(RuntimeError, match="gone on"):
        snapshot_partitions(table.partitions())


def test_load_and_repair_exclude_damaged_raw_zone_archives(zone, tmp_path):
    zone.land(download(tmp_path / "in"))
    appended_dataset = curation.curate_to_parquet(
        zone.spark, zone.root, str(tmp_path / "appended")
    )
    report = verbatim.load_intact_archives(zone, str(tmp_path / "out"))
    assert collect_rows(report, "file_name", "events") == list(zip(NAMES, (2, 4, 2)))
    zone.land_verbatim(download(tmp_path / "cut", SECOND))
    report = verbatim.load_intact_archives(zone, str(tmp_path / "out"))
    assert collect_rows(report, "file_name", "events") == list(zip(NAMES, (2, 0, 2)))
    repair.repair_dataset(zone.root, appended_dataset)
    loaded_dataset = curation.get_event_dataset(zone.spark, str(tmp_path / "out"))
    assert (
        read_event_ids(loaded_dataset)
        == read_event_ids(appended_dataset)
        == WITHOUT_SECOND
    )


def test_backfill_retries_damaged_archive_on_next_run(spark, tmp_path):
    job = Backfill(spark, str(tmp_path / "out"))
    assert (
        job.run(download(tmp_path / "in", SECOND)) == 1
        and read_event_ids(job.dataset) == WITHOUT_SECOND
    )
    assert (
        job.run(download(tmp_path / "again")) == 0
        and len(read_event_ids(job.dataset)) == 8
    )
