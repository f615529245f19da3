"""Test write semantics and failure recovery for datasets and tables."""

import shutil
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from eventlake.session import settings
from eventlake.storage import changes, files, partitions
from eventlake.storage.columns import SchemaConflictError
from eventlake.storage.datasets import Dataset
from eventlake.storage.tables import ALLOW_NEW_COLUMNS, Table, Warehouse
from eventlake.storage.versions import VersionedTable
from tests.builders import list_data_files, make_df
from tests.comparing import in_order, collect_rows

SCHEMA = "part bigint, id int, value string"
ROWS = [(1, 1, "a"), (1, 2, "b"), (2, 3, "c"), (None, 4, "d")]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture
def table(spark, warehouse) -> Table:
    table = warehouse.table("things").declare(
        SCHEMA, ["part"], {ALLOW_NEW_COLUMNS: "true"}
    )
    table.append(make_df(spark, SCHEMA, ROWS))
    return table


def with_failing_column(df):
    failing_expr = when(col("id") == 3, raise_error("made-up failure"))
    return df.withColumn("value", failing_expr.otherwise("x"))


def list_partition_files(table: Table, folder: str) -> set[str]:
    return {
        file
        for file in list_data_files(table.data_location)
        if file.startswith(folder + "/")
    }


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    warehouse.detach()
    return Warehouse(warehouse.spark, warehouse.root, warehouse.namespace)


def test_dataset_preserves_partition_key_types_and_special_values(spark, tmp_path):
    schema = "label string, number bigint, value int"
    rows = [("a/b=c% [*]", 2**40, 1), (None, None, 2), ("x", 1, 3)]
    dataset = Dataset(spark, str(tmp_path / "odd folder"), schema, ["label", "number"])
    assert dataset.read().count() == 0
    dataset.append(make_df(spark, schema, rows))
    assert collect_rows(dataset.read()) == in_order(rows)
    assert set(dataset.partitions()) == {
        ("a/b=c% [*]", str(2**40)),
        (None, None),
        ("x", "1"),
    }
    selected_partitions = [("a/b=c% [*]", str(2**40)), (None, None), ("absent", "1")]
    assert collect_rows(dataset.read(selected_partitions)) == in_order(rows[:2])


def test_append_ignores_temporary_files_from_killed_job(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path / "data"), SCHEMA, ["part"])
    dataset.append(make_df(spark, SCHEMA, ROWS))
    orphaned_folder = (
        tmp_path
        / "data"
        / "_temporary"
        / "0"
        / "task_202401010000_0001_m_000000"
        / "part=9"
    )
    shutil.copytree(tmp_path / "data" / "part=1", orphaned_folder)
    dataset.append(make_df(spark, SCHEMA, ROWS))
    assert collect_rows(dataset.read()) == in_order(ROWS * 2)


@pytest.mark.parametrize("fatal_move", [1, 3, 5])
def test_append_once_is_idempotent_after_crash(
    spark, tmp_path, monkeypatch, fatal_move
):
    dataset = Dataset(spark, str(tmp_path), SCHEMA, ["part"])
    original_move = files.move
    move_counter = count(1)

    def failing_move(*args):
        if next(move_counter) == fatal_move:
            raise SimulatedCrash
        original_move(*args)

    # Move order: the journal entry, three data files, then the journal entry again.
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", failing_move)
        dataset.append_once(make_df(spark, SCHEMA, ROWS), "first")
    for _ in range(2):
        dataset.append_once(make_df(spark, SCHEMA, ROWS), "first")
    assert collect_rows(dataset.read()) == in_order(ROWS)


def test_redeclaring_table_preserves_rows_and_definition(table):
    table.declare("other int")
    assert collect_rows(table.read()) == in_order(ROWS)
    assert table.partition_keys == ("part",)


def test_short_and_qualified_names_resolve_to_same_table(warehouse, table):
    for name in ("Things", f"{warehouse.namespace}.things", f"{warehouse.name}.things"):
        assert warehouse.table(name).name == table.name
    for name in ("elsewhere.things", "../things", "a b"):
        with pytest.raises(ValueError):
            warehouse.table(name)


def test_declare_rejects_name_registered_by_another_warehouse(
    spark, warehouse, table, tmp_path
):
    other = Warehouse(spark, str(tmp_path / "other"), warehouse.namespace)
    with pytest.raises(ValueError, match="already has a table"):
        other.table("things").declare(SCHEMA)
    assert table.read().count() == len(ROWS)


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_overwrite_and_drop_ignore_session_overwrite_mode(spark, table, mode):
    unchanged_files = list_partition_files(table, "part=2")
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": mode}):
        table.overwrite_partitions(
            make_df(spark, "value string, id int, part bigint", [("z", 9, 1)])
        )
        table.overwrite_partitions(make_df(spark, SCHEMA, []))
        table.drop_partitions([(None,)])
    assert collect_rows(table.read()) == [(1, 9, "z"), (2, 3, "c")]
    assert set(table.partitions()) == {("1",), ("2",)}
    assert list_data_files(
        table.data_location
    ) == unchanged_files | list_partition_files(table, "part=1")


def test_new_columns_are_null_in_existing_rows(spark, table):
    files_before = list_data_files(table.data_location)
    table.append(make_df(spark, "tip double, part bigint", [(1.5, 3)]))
    existing_rows = [(*row, None) for row in ROWS]
    assert collect_rows(table.read()) == in_order(
        [*existing_rows, (3, None, None, 1.5)]
    )
    assert files_before < list_data_files(table.data_location)


@pytest.mark.parametrize(
    "schema", ["part bigint, id string, tip double", "id int", "part int"]
)
def test_incompatible_schema_leaves_table_unchanged(spark, table, schema):
    state_before = table.definition, list_data_files(table.data_location)
    with pytest.raises(SchemaConflictError):
        table.overwrite_partitions(make_df(spark, schema, []))
    assert (table.definition, list_data_files(table.data_location)) == state_before


def test_new_columns_require_table_property(spark, table):
    table.set_properties({ALLOW_NEW_COLUMNS: "false"})
    with pytest.raises(SchemaConflictError, match="tip"):
        table.append(make_df(spark, "part bigint, tip double", []))


def test_table_persists_after_warehouse_is_reopened(spark, warehouse, table):
    table.append(make_df(spark, "part bigint, tip double", [(3, 1.5)]))
    table.set_properties({"owner.team": "it's ours"})
    state_before = (
        table.definition,
        collect_rows(table.read()),
        list_data_files(table.data_location),
    )
    warehouse.detach()
    assert not spark.catalog.databaseExists(warehouse.namespace)
    reopened = (
        Warehouse(spark, warehouse.root, warehouse.namespace)
        .table("things")
        .declare(SCHEMA)
    )
    assert (
        reopened.definition,
        collect_rows(reopened.read()),
        list_data_files(reopened.data_location),
    ) == state_before
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {reopened.name}").collect())
    assert properties["owner.team"] == "it's ours"
    catalog_columns = spark.catalog.listColumns(reopened.name)
    assert [column.name for column in catalog_columns if column.isPartition] == ["part"]


def test_replace_changes_rows_columns_and_partitions_together(warehouse, table):
    old_folder = table.data_location
    table.replace(table.read().filter("id > 1").drop("part"), ["value"])
    reopened = reopen_warehouse(warehouse).table("things")
    assert collect_rows(reopened.read()) == [(2, "b"), (3, "c"), (4, "d")]
    assert set(reopened.partitions()) == {("b",), ("c",), ("d",)}
    assert reopened.retired_folders() == [old_folder]


def test_failed_replace_leaves_table_unchanged(warehouse, table):
    with pytest.raises(PySparkException):
        table.replace(with_failing_column(table.read()), ["id"])
    assert collect_rows(table.read()) == in_order(ROWS)
    assert collect_rows(reopen_warehouse(warehouse).table("things").read()) == in_order(
        ROWS
    )


def test_failed_rewrite_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.rewrite(table.partitions(), with_failing_column(table.read()))
    table.recover()
    assert collect_rows(table.read()) == in_order(ROWS)


def test_recover_completes_rewrite_after_crash_during_folder_swap(
    warehouse, table, monkeypatch
):
    def delete_partition_and_crash(*_args, **_kwargs):
        shutil.rmtree(Path(table.data_location.removeprefix("file:")) / "part=1")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_write", delete_partition_and_crash)
        table.rewrite(table.partitions(), table.read().filter("id < 3"), step="trim")
    reopened = reopen_warehouse(warehouse).table("things")
    assert not reopened.has_applied("trim")
    with pytest.raises(RuntimeError, match="recover"):
        reopened.rewrite([("1",)], reopened.read())
    reopened.recover()
    reopened.rewrite([("1",)], reopened.read().filter("id = 1"), step="trim")
    assert reopened.has_applied("trim")
    assert collect_rows(reopened.read()) == ROWS[:2]


def test_rewrite_that_would_lose_rows_is_rejected(spark, table, tmp_path):
    with pytest.raises(ValueError, match="also replace"):
        table.rewrite([("1",)], table.read().filter("id > 1"))
    dataset = Dataset(spark, str(tmp_path / "data"), SCHEMA, ["part"])
    dataset.append(table.read())
    with pytest.raises(ValueError, match="empty"):
        dataset.rewrite(dataset.partitions(), dataset.read().filter("id = 1"))
    with pytest.raises(ValueError, match="no partitions"):
        Dataset(spark, dataset.folder, SCHEMA, []).overwrite_partitions(table.read())
    assert collect_rows(table.read()) == collect_rows(dataset.read()) == in_order(ROWS)


def test_detach_rejects_namespace_with_foreign_tables(spark, warehouse, table):
    spark.range(1).write.saveAsTable(f"{warehouse.name}.foreign_table")
    with pytest.raises(ValueError, match="foreign_table"):
        warehouse.detach()
    assert spark.table(f"{warehouse.name}.foreign_table").count() == 1
    assert table.read().count() == len(ROWS)


def test_upsert_moves_inserts_and_deletes_rows(spark, table):
    unchanged_files = list_partition_files(table, "part=2")
    batch = [
        (5, 4, "moved", None),
        (1, 7, "new", False),
        (None, 1, None, True),
        (6, 8, "x", True),
    ]
    for _ in range(2):
        changes.upsert(
            table, make_df(spark, f"{SCHEMA}, gone boolean", batch), ["id"], "gone"
        )
        assert collect_rows(table.read()) == [
            (1, 2, "b"),
            (1, 7, "new"),
            (2, 3, "c"),
            (5, 4, "moved"),
        ]
    assert set(table.partitions()) == {("1",), ("2",), ("5",)}
    assert list_partition_files(table, "part=2") == unchanged_files


def test_delete_keeps_rows_where_condition_is_null(table):
    unchanged_files = list_partition_files(table, "part=__HIVE_DEFAULT_PARTITION__")
    changes.delete_where(table, col("part") * col("id") > 1)
    assert collect_rows(table.read()) == [(1, 1, "a"), (None, 4, "d")]
    assert list_data_files(
        table.data_location
    ) == unchanged_files | list_partition_files(table, "part=1")


def test_every_version_stays_readable(spark, warehouse, table):
    versioned = VersionedTable(table)
    versioned.load(make_df(spark, SCHEMA, [(1, 5, "e"), (3, 6, "f")]))
    versioned.load(make_df(spark, SCHEMA, [(3, 7, "g"), (None, 8, "h")]))
    assert versioned.undo() == 3
    assert versioned.restore(0) == 4
    v1_rows = [(1, 5, "e"), (3, 6, "f"), *ROWS[2:]]
    v2_rows = [(1, 5, "e"), (3, 7, "g"), (2, 3, "c"), (None, 8, "h")]
    reopened = VersionedTable(reopen_warehouse(warehouse).table("things"))
    for version, expected in enumerate([ROWS, v1_rows, v2_rows, v1_rows, ROWS]):
        assert collect_rows(reopened.read(version)) == in_order(expected)
    assert ("3",) not in reopened.table.partitions()
    with pytest.raises(LookupError):
        reopened.read(5)


def test_version_diff_counts_duplicates_and_excludes_unchanged_rows(spark, warehouse):
    versioned = VersionedTable(warehouse.table("things").declare(SCHEMA, ["part"]))
    reloaded_row = (1, 1, "a")
    untouched_row = (2, 2, "b")
    null_key_row = (None, 3, None)
    versioned.load(
        make_df(
            spark,
            SCHEMA,
            [reloaded_row, (1, 4, "c"), untouched_row, *[null_key_row] * 3],
        )
    )
    versioned.load(make_df(spark, SCHEMA, [reloaded_row, (1, 4, "d"), null_key_row]))
    versioned.undo()
    expected = [
        (1, 4, "c", "deleted", 1),
        (1, 4, "d", "inserted", 1),
        (*null_key_row, "deleted", 2),
    ]
    assert collect_rows(versioned.changes(1, 2)) == in_order(expected)
    assert collect_rows(versioned.changes(3, 2)) == in_order(expected)
    assert (
        collect_rows(versioned.changes(1, 3))
        == collect_rows(versioned.changes(2, 2))
        == []
    )


def test_covering_prefixes_collapses_fully_selected_days():
    existing = [(day, hour) for day in ("1", "2", "3") for hour in ("0", "1")] + [
        (None, None)
    ]
    selected = [("1", "0"), ("1", "1"), ("2", "0"), (None, None)]
    assert set(partitions.covering_prefixes(selected, existing)) == {
        ("1",),
        ("2", "0"),
        (None,),
    }
