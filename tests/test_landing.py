"""Tests for streaming byte-level landing. Archives are synthetic; corruption is intentional."""

import gzip
import hashlib
import tracemalloc
from itertools import repeat
from os.path import dirname
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from eventlake.sources import integrity, raw_zone, stores, transfer
from eventlake.sources.object_store import Bucket
from eventlake.sources.raw_zone import RawZone
from eventlake.storage import files
from tests.builders import truncate_archive, write_archive
from tests.comparing import in_order, collect_rows

FIRST, SECOND, THIRD = (f"2024-01-01-{hour}.json.gz" for hour in range(3))
BOM = "\ufeff"


@pytest.fixture
def zone(spark, tmp_path) -> RawZone:
    return RawZone(spark, str(tmp_path / "raw zone [1] 100%"))


def landed(zone: RawZone, name: str) -> dict[str, bytes]:
    folder = Path(zone.folder_for(name).removeprefix("file:"))
    return {file.name: file.read_bytes() for file in folder.iterdir()}


def split_into_chunks(content: bytes, size: int) -> list[bytes]:
    return [content[offset : offset + size] for offset in range(0, len(content), size)]


@given(st.lists(st.text("a\n" + BOM), min_size=1, max_size=3), st.integers(1, 40))
def test_integrity_check_is_independent_of_chunk_size_and_gzip_members(texts, size):
    compressed = b"".join(gzip.compress(part.encode(), 0) for part in texts)
    text = "".join(texts)
    lines = text.splitlines()
    assert integrity.check_archive(split_into_chunks(compressed, size)) == (
        "ok",
        len(compressed),
        hashlib.sha256(compressed).hexdigest(),
        len(lines),
        len(text.encode()),
        any(line.startswith(BOM) for line in lines),
    )


def test_integrity_check_detects_truncation_bad_checksum_and_trailing_bytes():
    valid = gzip.compress(b"some text\n" * 9)
    bad_crc = valid[:-5] + bytes([valid[-5] ^ 1]) + valid[-4:]
    truncated = [valid[:end] for end in range(1, len(valid))]
    for corrupt in (
        *truncated,
        bad_crc,
        valid + b"<html>",
        valid + bytes(20),
        b"<html>" * 9,
    ):
        health = integrity.check_archive(split_into_chunks(corrupt, 7))
        assert health[:2] == ("damaged", len(corrupt)) and health.line_count is None
    assert integrity.check_archive([]).status == "empty"


def test_integrity_check_uses_bounded_memory_for_archive_over_2gb():
    member = gzip.compress(b"x" * (2**20 - 1) + b"\n", 0)
    tracemalloc.start()
    try:
        health = integrity.check_archive(repeat(member, 2_100))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (health.status, health.line_count, health.byte_count) == (
        "ok",
        2_100,
        2_100 * 2**20,
    )
    assert health.file_size > 2**31 and peak < 2**24


@pytest.mark.parametrize("has_folders", [True, False])
def test_copy_task_reads_archive_once_and_is_idempotent(
    spark, tmp_path, monkeypatch, has_folders
):
    source = (
        "file:"
        + write_archive(tmp_path / "in", FIRST, map(str, range(1_000)))
        + "/"
        + FIRST
    )
    opened, read = [], stores.StoreRegistry.read
    monkeypatch.setattr(stores, "CHUNK_BYTES", 100)
    monkeypatch.setattr(stores, "_has_folders", lambda _: has_folders)
    monkeypatch.setattr(
        stores, "_make_parent", lambda fs, path: fs.create_dir(dirname(path))
    )
    monkeypatch.setattr(
        stores.StoreRegistry,
        "read",
        lambda *args: opened.append(args[1]) or read(*args),
    )
    copy_args = stores.StoreRegistry.holding(spark, [source]), f"file:{tmp_path}/drafts"
    for attempt in (1, 2):
        ((result,),) = transfer._copy(
            *copy_args, lambda _: True, source, f"file:{tmp_path}/out"
        )
        assert result[:3] == (FIRST, None, "ok") and opened.count(source) == attempt
    assert (tmp_path / "out" / FIRST).read_bytes() == (
        tmp_path / "in" / FIRST
    ).read_bytes()


def test_landing_copies_bytes_records_health_and_preserves_bom(zone, tmp_path):
    input_dir = tmp_path / "in"
    source = write_archive(input_dir, SECOND, ["plain", "a" + BOM])
    (input_dir / FIRST).write_bytes(
        gzip.compress(f"{BOM}{BOM}é\r\n\n{BOM}b\rlast".encode())
    )
    assert zone.land(source) == []
    for name in (FIRST, SECOND):
        assert landed(zone, name) == {name: (input_dir / name).read_bytes()}
    expected = [(0, BOM * 2 + "é"), (0, ""), (0, BOM + "b"), (0, "last")]
    assert collect_rows(zone.scan("*"), "hour", "line") == in_order(
        [*expected, (1, "plain"), (1, "a" + BOM)]
    )
    assert zone.scan("*/*/*/hour=1").count() == 2
    recorded = collect_rows(
        zone.health.current(), "file_name", "status", "line_count", "has_mark"
    )
    assert recorded == [(FIRST, "ok", 3, True), (SECOND, "ok", 2, False)]
    assert not files.glob_paths(zone.spark, files.literal(zone.root) + "/_landing-*")


def test_relanding_overwrites_partition_when_file_count_changes(
    zone, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_zone, "LINES_PER_FILE", 2)
    bom_lines = [BOM + letter for letter in "abcde"]
    for lines, num_files in ((["old"], 1), (list("abcde"), 3), (bom_lines, 1)):
        zone.land(write_archive(tmp_path / "in", FIRST, lines))
        assert collect_rows(zone.scan(), "line") == [(line,) for line in lines]
        assert sum(name.endswith(".gz") for name in landed(zone, FIRST)) == num_files
        if num_files > 1:
            assert collect_rows(zone.verify(), "file_name", "status", "line_count") == [
                (FIRST, "ok", 5)
            ]
    assert landed(zone, FIRST).keys() == {FIRST}


def test_verify_detects_corruption_after_landing(zone, tmp_path):
    for name in (FIRST, SECOND):
        source = write_archive(tmp_path / "in", name, ["line"] * 50)
    zone.land(source)
    assert zone.health.unfit() == set()
    truncate_archive(Path(zone.folder_for(FIRST).removeprefix("file:"), FIRST))
    assert collect_rows(zone.verify(), "status", "line_count") == [
        ("damaged", None),
        ("ok", 50),
    ]
    assert zone.health.unfit() == {FIRST} and zone.health.history().count() == 4
    assert collect_rows(zone.scan().groupBy("hour").count()) == [(1, 50)]


def test_landing_rejects_duplicate_archive_names(zone, tmp_path):
    for folder in ("monday", "tuesday"):
        write_archive(tmp_path / "in" / folder, FIRST, [folder])
    for land in (zone.land, zone.land_verbatim):
        with pytest.raises(ValueError, match="same name"):
            land(str(tmp_path / "in"))
    assert zone.scan().isEmpty()


def test_landing_falls_back_to_line_copy_for_spark_only_filesystem(
    spark, zone, tmp_path
):
    mount = files.generate_unique_name()
    input_uri = "file:" + write_archive(tmp_path / "in", THIRD, ["a", "b"])
    files.set_hadoop_conf(spark, {f"fs.viewfs.mounttable.{mount}.link./in": input_uri})
    assert zone.land(f"viewfs://{mount}/in") == []
    assert collect_rows(zone.scan(), "hour", "line") == [(2, "a"), (2, "b")]


def test_s3_options_use_per_bucket_settings():
    bucket = Bucket("raw", "http://store.invalid:9000", "made-up-id", "made-up-secret")
    options = stores.s3_options(
        (bucket.hadoop_settings() | {"fs.s3a.endpoint": "x"}).get, "raw"
    )
    assert options.items() >= {
        ("endpoint_override", "http://store.invalid:9000"),
        ("access_key", "made-up-id"),
        ("secret_key", "made-up-secret"),
        ("scheme", "http"),
        ("force_virtual_addressing", False),
    }
