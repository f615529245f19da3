"""Test partition swaps, which stage the new rows and publish them using only file moves."""

from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, raise_error, when

from eventlake import cli
from eventlake.storage import changes, files
from eventlake.storage.datasets import Dataset
from eventlake.storage.tables import ALLOW_NEW_COLUMNS, Table, Warehouse
from tests.builders import list_data_files, event, make_df, lines
from tests.comparing import in_order, collect_rows

SCHEMA = "part bigint, id int, value string"
OLD_ROWS = [(1, 1, "a"), (1, 2, "b"), (2, 3, "c"), (3, 4, "d")]

# Partition 1 is updated, 2 is unchanged, 3 is emptied and the null partition is new.
CHANGED_PARTITIONS = [("1",), ("3",), (None,)]
NEW_ROWS = in_order([(1, 1, "a"), (None, 2, "b"), (2, 3, "c")])


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def table(spark, warehouse) -> Table:
    table = warehouse.table("things").declare(
        SCHEMA, ["part"], {ALLOW_NEW_COLUMNS: "true"}
    )
    table.append(make_df(spark, SCHEMA, OLD_ROWS))
    return table


def swap(table: Table) -> None:
    df = (
        table.read(CHANGED_PARTITIONS)
        .filter("id < 3")
        .withColumn("part", expr("if(id = 1, part, NULL)"))
    )
    table.swap_partitions(CHANGED_PARTITIONS, df, step="move")


def retired_rows(table: Table) -> list[tuple]:
    (folder,) = table.retired_folders()
    return collect_rows(Dataset(table.spark, folder, SCHEMA, ["part"]).read())


def test_swap_publishes_staged_files_and_retains_replaced_files(table, monkeypatch):
    staged_files = set()
    original_publish = Table._publish

    def publish_spy(self: Table, journal_entry: str) -> None:
        (staging_folder,) = Path(self.folder.removeprefix("file:")).glob(
            "_journal/rows/*"
        )
        staged_files.update(list_data_files(staging_folder))
        original_publish(self, journal_entry)

    unchanged_files = {
        file
        for file in list_data_files(table.data_location)
        if file.startswith("part=2/")
    }
    monkeypatch.setattr(Table, "_publish", publish_spy)
    monkeypatch.setattr(
        Table, "_write", Mock(side_effect=AssertionError("encoded again"))
    )
    assert collect_rows(table.read()) == OLD_ROWS
    swap(table)
    assert collect_rows(table.read()) == NEW_ROWS
    assert (
        len(staged_files) == 2
        and list_data_files(table.data_location) == staged_files | unchanged_files
    )
    assert set(table.partitions()) == {("1",), ("2",), (None,)}
    assert retired_rows(table) == [*OLD_ROWS[:2], OLD_ROWS[3]]


@pytest.mark.parametrize("fatal_move", range(1, 7))
def test_swap_applies_exactly_once_after_crash(
    spark, warehouse, table, monkeypatch, fatal_move
):
    original_move, move_counter = files.move, count(1)

    def failing_move(*args):
        if next(move_counter) == fatal_move:
            raise SimulatedCrash
        original_move(*args)

    # Move order: the journal entry, two old files, two new files, then the journal entry again.
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", failing_move)
        swap(table)
    warehouse.detach()
    reopened = Warehouse(spark, warehouse.root, warehouse.namespace).table("things")
    reopened.recover()
    assert reopened.has_applied("move") == (fatal_move > 1)
    swap(reopened)
    assert collect_rows(reopened.read()) == NEW_ROWS and len(reopened.partitions()) == 3
    assert retired_rows(reopened) == [*OLD_ROWS[:2], OLD_ROWS[3]]


def test_swap_that_fails_or_would_lose_rows_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        failing_expr = when(col("id") == 2, raise_error("made-up failure")).otherwise(
            "x"
        )
        table.swap_partitions(
            table.partitions(), table.read().withColumn("value", failing_expr)
        )
    with pytest.raises(ValueError, match="also replace"):
        table.swap_partitions([("1",)], table.read())
    assert collect_rows(table.read()) == OLD_ROWS and table.retired_folders() == []


def test_upsert_by_swap_handles_special_partition_values_and_new_columns(
    spark, warehouse
):
    table = warehouse.table("odd").declare(
        SCHEMA, ["value"], {ALLOW_NEW_COLUMNS: "true"}
    )
    table.append(
        make_df(spark, SCHEMA, [(1, 1, "a/b=c% [*]"), (1, 2, None), (1, 3, "_x")])
    )
    batch = [(1, 1, "it's {}", 0.5), (2, 3, "_x", None), (1, 4, "a/b=c% [*]", 1.5)]
    for _ in range(2):
        batch_df = make_df(spark, f"{SCHEMA}, tip double", batch)
        changes.upsert(table, batch_df, ["id"], keep_replaced=True)
        assert collect_rows(table.read()) == in_order([*batch, (1, 2, None, None)])


@pytest.mark.parametrize(("flags", "retired"), [([], 1), (["--erase"], 0)])
def test_cli_lists_or_erases_replaced_files(
    warehouse, tmp_path, capsys, flags, retired
):
    def run_cli(*args: str) -> None:
        warehouse_args = [
            "--warehouse",
            warehouse.root,
            "--namespace",
            warehouse.namespace,
        ]
        cli.run(
            warehouse.spark, cli.build_parser().parse_args([*args, *warehouse_args])
        )

    lines(warehouse.spark, [event(event_id="a")]).write.parquet(str(tmp_path / "lines"))
    for batch_id in "12":
        run_cli(
            "upsert-events",
            "--lines",
            str(tmp_path / "lines"),
            "--batch",
            batch_id,
            *flags,
        )
    run_cli("list-retired")
    assert len(capsys.readouterr().out.splitlines()) == retired
    assert collect_rows(warehouse.table("events").read(), "event_id", "batch") == [
        ("a", 2)
    ]
