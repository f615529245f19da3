"""Test table versioning by file moves and the expiration of old versions."""

import shutil
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from eventlake import cli
from eventlake.storage import files
from eventlake.storage.tables import Table
from eventlake.storage.versions import VersionedTable
from tests.builders import list_data_files, make_df
from tests.comparing import in_order, collect_rows

SCHEMA = "part bigint, id int"
LOADS = ([(1, 1), (2, 2), (None, 3)], [(1, 4), (None, 5)], [(1, 6), (3, 7)])
VERSIONS = [
    [],
    in_order(LOADS[0]),
    in_order([(1, 4), (2, 2), (None, 5)]),
    in_order([(1, 6), (2, 2), (None, 5), (3, 7)]),
]


class SimulatedKill(BaseException):
    """Raised to simulate a killed process. Bypasses `except Exception` handlers."""


def loaded(warehouse, batches) -> VersionedTable:
    versioned = VersionedTable(warehouse.table("things").declare(SCHEMA, ["part"]))
    for rows in batches:
        versioned.load(make_df(warehouse.spark, SCHEMA, rows))
    return versioned


def local(folder: str) -> Path:
    return Path(folder.removeprefix("file:"))


def test_replaced_files_move_to_history_without_rewriting_rows(warehouse, monkeypatch):
    monkeypatch.setattr(
        Table, "_write", Mock(side_effect=AssertionError("encoded again"))
    )
    versioned = loaded(warehouse, LOADS[:1])
    v1_files = list_data_files(versioned.table.data_location)
    versioned.load(make_df(warehouse.spark, SCHEMA, LOADS[1]))
    history_files = {
        name.partition("/")[2]
        for name in list_data_files(f"{versioned.table.folder}/history")
    }
    assert history_files == {
        name for name in v1_files if not name.startswith("part=2/")
    }
    assert versioned.undo() == 3 and collect_rows(versioned.table.read()) == VERSIONS[1]
    assert (
        collect_rows(versioned.read(2)) == VERSIONS[2]
        and versioned.reclaimable_folders() == []
    )


def test_failed_load_creates_no_version_and_empty_load_changes_no_rows(
    spark, warehouse
):
    versioned = loaded(warehouse, LOADS[:1])
    failing_expr = when(col("id") == 5, raise_error("made-up failure")).otherwise(
        col("id")
    )
    with pytest.raises(PySparkException):
        versioned.load(make_df(spark, SCHEMA, LOADS[1]).withColumn("id", failing_expr))
    assert versioned.version == 1
    assert versioned.load(make_df(spark, SCHEMA, [])) == 2 and versioned.undo() == 3
    assert (
        collect_rows(versioned.read(3))
        == collect_rows(versioned.read(1))
        == VERSIONS[1]
    )


@pytest.mark.parametrize("fatal_move", range(1, 8))
def test_earlier_versions_stay_readable_after_crash_during_load(
    warehouse, monkeypatch, fatal_move
):
    versioned = loaded(warehouse, LOADS[:1])
    original_move = files.move
    move_counter = count(1)

    def failing_move(*args):
        if next(move_counter) == fatal_move:
            raise SimulatedKill
        original_move(*args)

    # Move order: journal entry, version record, two old files, two new files, journal entry again.
    with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
        patch.setattr(files, "move", failing_move)
        versioned.load(make_df(warehouse.spark, SCHEMA, LOADS[1]))
    assert [collect_rows(versioned.read(version)) for version in (0, 1)] == VERSIONS[:2]
    assert len(versioned.reclaimable_folders()) == (fatal_move == 1)
    versioned.table.recover()
    assert versioned.version == 1 + (fatal_move > 1)
    (orphaned_folder,) = versioned.reclaimable_folders()
    shutil.rmtree(local(orphaned_folder))
    for version in range(1, versioned.version + 1):
        assert collect_rows(versioned.read(version)) == VERSIONS[version]


def test_expire_rejects_old_versions_and_lists_only_unreferenced_folders(
    warehouse, capsys
):
    versioned = loaded(warehouse, LOADS)
    files_before = list_data_files(versioned.table.folder)
    table_args = [
        "--warehouse",
        warehouse.root,
        "--namespace",
        warehouse.namespace,
        "--table",
        "things",
    ]
    args = cli.build_parser().parse_args(
        ["expire-versions", "--keep", "2", *table_args]
    )
    cli.run(warehouse.spark, args)
    (expired_folder,) = capsys.readouterr().out.splitlines()
    assert list_data_files(versioned.table.folder) == files_before
    assert versioned.expire(keep=3) == versioned.expire(keep=2) == 2
    for operation in (
        versioned.read,
        versioned.restore,
        lambda from_version: versioned.changes(from_version, 3),
    ):
        with pytest.raises(LookupError, match="expired"):
            operation(1)
    with pytest.raises(ValueError):
        versioned.expire(keep=0)

    usage_df = versioned.usage()
    current_usage = [(part, "current", 1, 1) for part in (1, 2, 3, None)]
    history_usage = [
        (1, "kept", 1, 1),
        (1, "reclaimable", 1, 1),
        (None, "reclaimable", 1, 1),
    ]
    assert collect_rows(usage_df.drop("bytes")) == in_order(
        current_usage + history_usage
    )
    file_sizes = [
        (local(versioned.table.folder) / name).stat().st_size for name in files_before
    ]
    assert usage_df.agg(F.sum("bytes")).first()[0] == sum(file_sizes)

    shutil.rmtree(local(expired_folder))
    assert [collect_rows(versioned.read(version)) for version in (2, 3)] == VERSIONS[2:]
    assert versioned.reclaimable_folders() == []
    assert versioned.undo() == 4 and collect_rows(versioned.table.read()) == VERSIONS[2]
