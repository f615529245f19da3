"""Tests for event schema inference and nested schema evolution."""

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from eventlake.jobs import nested_events
from eventlake.sources import archives
from eventlake.storage import columns
from eventlake.storage.tables import Warehouse
from tests.builders import list_data_files, make_df, write_archive
from tests.comparing import collect_rows

STORED_SCHEMA = (
    "a struct<x: int, y: array<struct<p: int>>>, m map<string, struct<q: int>>"
)


def test_large_gzip_file_is_inferred_and_parsed_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "MIN_LARGE_FILE", 0)
    monkeypatch.setattr(archives, "LINES_PER_RUN", 50)
    sc = spark.sparkContext
    cores = sc.defaultParallelism
    # Each batch of lines has a unique field. The archive also includes synthetic malformed lines.
    raw = [{"n": n, "in": {f"f{n // 50}": [n]}} for n in range(50 * cores)]
    write_archive(tmp_path, "small.gz", [{"n": 0.5, "extra": True}])
    source = write_archive(
        tmp_path, "large.gz", [*raw, "", "{cut", '[{"n": -1}, {"n": -2}]']
    )
    result = archives.read_json(spark, source)
    tracker = sc.statusTracker()
    inference_stage = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds[-1]
    expected = spark.read.json(source)
    assert result.schema == expected.schema and collect_rows(result) == collect_rows(
        expected
    )
    parse_tasks = (
        result.filter("in IS NOT NULL").select(spark_partition_id()).distinct().count()
    )
    assert (
        cores <= 2
        or min(tracker.getStageInfo(inference_stage).numTasks, parse_tasks)
        >= cores // 2
    )


def test_zero_byte_source_has_no_columns(spark, tmp_path):
    (tmp_path / "empty.gz").write_bytes(b"")
    result = archives.read_json(spark, str(tmp_path))
    assert (result.columns, result.count()) == ([], 0)


def test_schema_merge_adds_fields_inside_structs_arrays_and_maps(spark):
    batch = "M map<string, struct<r: int>>, b int, A struct<y: array<struct<o: int, P: void>>>"
    merged = columns.merge_schemas_or_raise(
        *map(StructType.fromDDL, (STORED_SCHEMA, batch)), []
    )
    evolved = STORED_SCHEMA.replace("p: int", "p: int, o: int").replace(
        "q: int", "q: int, r: int"
    )
    assert merged.schema == StructType.fromDDL(evolved + ", b int")
    assert merged.added == ["M[].r", "b", "A.y[].o"]


@pytest.mark.parametrize(
    ("batch", "problem"),
    [
        ("new int, a struct<y: array<struct<p: string>>>", r"a.y\[\].p is string"),
        ("a struct<x: struct<z: int>>", "a.x is struct"),
        ("m map<int, struct<q: int>>", "m is map<int"),
        ("a struct<z: array<void>>", "a.z has no type"),
    ],
)
def test_schema_conflict_at_any_depth_leaves_table_unchanged(
    spark, warehouse, batch, problem
):
    table = nested_events.append_nested(
        warehouse.table("t"), make_df(spark, STORED_SCHEMA, [(None, None)])
    )
    before = table.definition, list_data_files(table.data_location)
    with pytest.raises(columns.SchemaConflictError, match=problem):
        nested_events.append_nested(table, spark.createDataFrame([], batch))
    assert (table.definition, list_data_files(table.data_location)) == before


def test_existing_rows_read_null_for_new_fields_and_preserve_structs(spark, warehouse):
    old_rows = [(1, {"x": None, "y": [{"p": 1}, None]}), (2, None)]
    old_df = make_df(
        spark, "k int, a struct<x: int, y: array<struct<p: int>>>", old_rows
    )
    table = nested_events.append_nested(warehouse.table("t"), old_df, ["k"])
    before = list_data_files(table.data_location)
    new_rows = [({"z": 5, "y": [{"o": 6, "p": 7}]}, 3)]
    new_df = make_df(
        spark, "a struct<z: int, y: array<struct<o: int, p: int>>>, k int", new_rows
    )
    nested_events.append_nested(table, new_df)
    assert before < list_data_files(table.data_location)
    projected_df = spark.sql(f"SELECT k, a.z, a IS NOT NULL AS has_a FROM {table.name}")
    assert collect_rows(projected_df) == [
        (1, None, True),
        (2, None, False),
        (3, 5, True),
    ]
    warehouse.detach()
    assert collect_rows(
        Warehouse(spark, warehouse.root, warehouse.namespace).table("t").read()
    ) == [
        (1, {"x": None, "y": [{"p": 1, "o": None}, None], "z": None}),
        (2, None),
        (3, {"x": None, "y": [{"p": 7, "o": 6}], "z": 5}),
    ]


def test_load_infers_types_only_for_new_fields(warehouse, tmp_path):
    table = warehouse.table("t")
    first = [{"id": "1", "repo": {"id": "text"}, "size": 1, "later": None}, {"size": 2}]
    first += ['{"id": "cut off", "repo": {"id": 5, "na', '{"id": "glued"}{"id": "on"}']
    nested_events.load_nested(write_archive(tmp_path / "a", "a.gz", first), table)
    second = [
        {"id": "2", "repo": {"id": 7, "fork": True}, "size": "big", "later": {"n": 3}}
    ]
    nested_events.load_nested(write_archive(tmp_path / "b", "b.gz", second), table)
    result = collect_rows(table.read(), "id", "repo.id", "repo.fork", "size", "later.n")
    assert result == [("1", None, None, 1, None), ("2", 7, True, None, 3)]
    assert "_corrupt_record" not in table.schema.names
