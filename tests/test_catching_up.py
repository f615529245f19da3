"""Tests for incremental jobs, using synthetic events and deliberately corrupted files."""

import os
import shutil
from pathlib import Path

import pytest

from eventlake import cli
from eventlake.jobs import catching_up, curation
from eventlake.sources import raw_zone
from eventlake.sources.raw_zone import RawZone
from eventlake.storage import files, ledger
from eventlake.storage.ledger import Ledger
from eventlake.storage.tables import Table
from tests.builders import (
    at,
    truncate_archive,
    list_data_files,
    event,
    make_df,
    write_archive,
)
from tests.comparing import collect_rows

FIRST, SECOND, THIRD = NAMES = [f"2024-01-01-{hour}.json.gz" for hour in (2, 9, 10)]


@pytest.fixture
def zone(spark, tmp_path) -> RawZone:
    return RawZone(spark, str(tmp_path / "raw zone+"))


@pytest.fixture
def table(warehouse) -> Table:
    return curation.get_or_create_event_table(warehouse)


@pytest.fixture
def source(tmp_path) -> Path:
    """Write three archives. The second includes a late-arriving event for the first one's hour."""
    folder = tmp_path / "down loads+"
    for name, event_hours in zip(NAMES, [{"a": 2}, {"b": 9, "l": 2}, {"c": 10}]):
        raw_events = [
            event(event_id=event_id, created_at=at(hours=hour))
            for event_id, hour in event_hours.items()
        ]
        write_archive(folder, name, raw_events)
    return folder


def sync_and_get_outcomes(zone: RawZone, source: Path, **options) -> list[str]:
    outcomes = dict(collect_rows(catching_up.sync(zone, str(source), **options)))
    return [outcomes[name] for name in NAMES]


def followed(zone: RawZone, table: Table, **options) -> tuple[dict[str, str], str]:
    statuses = dict(collect_rows(catching_up.follow(zone, table, **options)))
    return statuses, "".join(
        event_id for (event_id,) in collect_rows(table.read(), "event_id")
    )


def stored(zone: RawZone, file_name: str) -> Path:
    return Path(zone.folder_for(file_name).removeprefix("file:"), file_name)


def fail_on_second_ledger_write(patch: pytest.MonkeyPatch) -> None:
    original_note = Ledger.note

    def raise_interrupted(*_) -> None:
        raise InterruptedError

    def write_once(self: Ledger, entries) -> None:
        original_note(self, entries)
        patch.setattr(Ledger, "note", raise_interrupted)

    patch.setattr(Ledger, "note", write_once)


def test_ledger_upserts_by_key_and_reads_only_recent_steps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "STEPS_PER_SUMMARY", 3)
    schema, expected = "name string, state int", {}
    state_ledger = Ledger(spark, str(tmp_path / "_notes"), schema)
    for updates in [{"a": 1, "b": None}, {}, {"a": 2}, {"c": 1, "a": 1}, {"c": 2}]:
        state_ledger.note(make_df(spark, schema, updates.items()))
        expected |= updates
        assert collect_rows(state_ledger.current()) == sorted(expected.items())
    scanned_steps = {
        file.split("/")[-2] for file in files.list_input_files(state_ledger.current())
    }
    assert scanned_steps == {"step=3", "step=4"}
    candidates_df = make_df(
        spark, schema, [("a", 1), ("b", None), ("c", 1), ("d", None)]
    )
    assert collect_rows(state_ledger.lacking(candidates_df)) == [("c", 1), ("d", None)]


def test_sync_copies_only_new_and_changed_files(zone, source):
    truncate_archive(source / THIRD)
    assert sync_and_get_outcomes(zone, source) == ["landed", "landed", "damaged"]
    assert sync_and_get_outcomes(zone, source) == ["unchanged", "unchanged", "damaged"]
    os.utime(source / FIRST, (0, 0))
    (source / SECOND).write_bytes(b"")
    write_archive(source, THIRD, ["mended"])
    assert sync_and_get_outcomes(zone, source) == ["landed"] * 3
    assert sync_and_get_outcomes(zone, source) == ["unchanged"] * 3
    assert all(
        stored(zone, name).read_bytes() == (source / name).read_bytes()
        for name in NAMES
    )
    assert zone.health.history().count() == 5 and zone.scan().count() == 2


def test_sync_overwrites_newer_archive_only_if_damaged(zone, source, tmp_path):
    sync_and_get_outcomes(zone, source)
    zone.land(write_archive(tmp_path / "newer", FIRST, ["newer"]))
    truncate_archive(stored(zone, SECOND))
    zone.verify()
    assert sync_and_get_outcomes(zone, source) == ["unchanged", "landed", "unchanged"]
    assert ("newer",) in collect_rows(zone.scan(), "line") and not zone.health.unfit()


def test_interrupted_runs_reprocess_only_last_step(zone, table, source, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_on_second_ledger_write(patch)
        sync_and_get_outcomes(zone, source, archives_per_step=1)
    assert sync_and_get_outcomes(zone, source) == ["unchanged", "landed", "landed"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        fail_on_second_ledger_write(patch)
        followed(zone, table, archives_per_step=1)
    assert followed(zone, table) == ({SECOND: "ok", THIRD: "ok"}, "abcl")


def test_follow_applies_archive_content_and_health_changes(zone, table, source):
    assert followed(zone, table) == ({}, "")
    zone.land(str(source))
    assert followed(zone, table) == (dict.fromkeys(NAMES, "ok"), "abcl")
    files_before = list_data_files(table.data_location)
    zone.land(str(source))
    assert (
        followed(zone, table) == ({}, "abcl")
        and list_data_files(table.data_location) == files_before
    )
    truncate_archive(stored(zone, SECOND))
    zone.verify()
    assert followed(zone, table) == ({SECOND: "damaged"}, "ac")
    assert {file for file in files_before if "hour=10" in file} <= list_data_files(
        table.data_location
    )
    zone.land(write_archive(source, FIRST, []))
    assert followed(zone, table) == ({FIRST: "ok", SECOND: "ok"}, "bcl")


def test_archives_with_stale_health_records_remain_pending(zone, table, source):
    zone.land(str(source))
    truncate_archive(stored(zone, SECOND))
    assert followed(zone, table) == (
        {FIRST: "ok", SECOND: "damaged", THIRD: "ok"},
        "ac",
    )
    zone.land(write_archive(source, THIRD, ["changed"]))
    shutil.rmtree(stored(zone, THIRD).parent)
    assert followed(zone, table) == ({SECOND: "ok", THIRD: "missing"}, "abcl")


def test_verifying_split_archive_leaves_recorded_contents_unchanged(
    zone, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_zone, "LINES_PER_FILE", 10)
    zone.land(write_archive(tmp_path / "busy", FIRST, map(str, range(35))))
    contents_before = collect_rows(zone.health.contents())
    zone.verify()
    assert collect_rows(zone.health.contents()) == contents_before


def test_sync_and_follow_commands_print_processed_archives(
    zone, warehouse, source, capsys
):
    def run_cli(*args: str) -> list[str]:
        cli.run(
            zone.spark, cli.build_parser().parse_args([*args, "--raw-root", zone.root])
        )
        return capsys.readouterr().out.splitlines()

    warehouse_args = ["--warehouse", warehouse.root, "--namespace", warehouse.namespace]
    assert run_cli("sync-raw", "--source", str(source / FIRST)) == [
        f"{FIRST} is landed"
    ]
    assert run_cli("follow-raw", *warehouse_args) == [f"{FIRST} is ok"]
    assert len(run_cli("sync-raw", "--source", str(source))) == 2


def test_sync_handles_empty_source_and_rejects_zero_batch_size(zone, tmp_path):
    (tmp_path / "none").mkdir()
    assert catching_up.sync(zone, str(tmp_path / "none")).isEmpty()
    with pytest.raises(ValueError, match="at least one"):
        catching_up.sync(zone, str(tmp_path / "none"), archives_per_step=0)
