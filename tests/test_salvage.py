"""Test event recovery from truncated archives. All corruption is synthetic."""

import gzip
import zlib
from pathlib import Path

import pytest

from eventlake import cli
from eventlake.jobs import curation
from eventlake.jobs.salvage import RecoveredEventStore
from eventlake.sources import integrity
from eventlake.sources.raw_zone import RawZone
from eventlake.storage import files
from tests.builders import as_line, list_data_files, event
from tests.comparing import in_order, collect_rows

CUT, ALTERED, WHOLE = (f"2024-01-01-{hour}.json.gz" for hour in (1, 2, 3))
NUM_EVENTS = 3_000


def make_archive() -> bytes:
    lines = [
        as_line(event(event_id=str(number))) + "\n"
        for number in range(1, NUM_EVENTS + 1)
    ]
    return gzip.compress(("﻿" + "".join(lines)).encode())


def decompress_partial(compressed: bytes) -> bytes:
    return zlib.decompressobj(31).decompress(compressed)


def land(zone: RawZone, folder: Path, archives: dict[str, bytes]) -> None:
    folder.mkdir()
    for name, compressed in archives.items():
        (folder / name).write_bytes(compressed)
    zone.land_verbatim(str(folder))


@pytest.fixture
def zone(spark, tmp_path) -> RawZone:
    return RawZone(spark, str(tmp_path / "raw"))


def test_truncation_at_any_offset_yields_only_complete_lines():
    compressed = gzip.compress("one\r\n\ntwo é\rthree\nwithout an end".encode())
    for length in range(1, len(compressed)):
        chunks = [
            compressed[offset : min(offset + 5, length)]
            for offset in range(0, length, 5)
        ]
        decompressed_lines = decompress_partial(compressed[:length]).splitlines(
            keepends=True
        )
        complete_lines = [
            line.rstrip(b"\r\n")
            for line in decompressed_lines
            if line.endswith((b"\r", b"\n"))
        ]
        assert (
            sum(integrity.iter_line_batches(chunks, may_break_off=True), [])
            == complete_lines
        )
        with pytest.raises(integrity.TruncatedArchiveError):
            list(integrity.iter_line_batches(chunks))


def test_recovered_events_are_served_until_complete_archive_lands(
    spark, zone, tmp_path
):
    compressed = make_archive()
    store = RecoveredEventStore(zone, str(tmp_path / "salvage"))
    wrong_checksum = compressed[:-8] + bytes(8)
    land(
        zone,
        tmp_path / "first",
        {CUT: compressed[:2_000], ALTERED: wrong_checksum, WHOLE: compressed},
    )
    store.run()
    files_before = list_data_files(tmp_path / "salvage")
    recovered_count = decompress_partial(compressed[:2_000]).count(b"\n")
    assert 0 < recovered_count < NUM_EVENTS
    expected = in_order(
        (str(number), number, CUT) for number in range(1, recovered_count + 1)
    )
    assert collect_rows(store.read(), "event_id", "line_no", "file_name") == expected
    assert collect_rows(store.report(), "file_name", "events") == [
        (CUT, recovered_count),
        (ALTERED, 0),
    ]
    store.run()
    assert list_data_files(tmp_path / "salvage") == files_before

    land(zone, tmp_path / "second", {CUT: compressed[:-8]})
    assert store.read().count() == 0
    store.run()
    assert store.read().count() == NUM_EVENTS

    land(zone, tmp_path / "third", {CUT: compressed})
    assert store.read().count() == 0
    curated = curation.curate_to_parquet(spark, zone.root, str(tmp_path / "curated"))
    assert curated.read().count() == 2 * NUM_EVENTS


def test_interrupted_recovery_completes_exactly_once(
    spark, zone, tmp_path, monkeypatch, capsys
):
    def failing_move(*_):
        raise OSError("made-up failure")

    folder = str(tmp_path / "salvage")
    argv = ["salvage-raw", "--raw-root", zone.root, "--destination", folder]
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert capsys.readouterr().out == ""
    land(zone, tmp_path / "download", {CUT: make_archive()[:-1]})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "move_all", failing_move)
        RecoveredEventStore(zone, folder).run()
    cli.run(spark, cli.build_parser().parse_args(argv))
    assert capsys.readouterr().out == f"{CUT} gave {NUM_EVENTS} events\n"
