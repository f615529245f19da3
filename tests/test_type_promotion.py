"""Test numeric type widening without rewriting existing data files."""

from decimal import Decimal

import pytest

from eventlake.storage import changes
from eventlake.storage.columns import SchemaConflictError
from eventlake.storage.tables import PROMOTE_TYPES, Table, Warehouse
from eventlake.storage.versions import VersionedTable
from tests.builders import list_data_files, make_df
from tests.comparing import in_order, collect_rows

NARROW_SCHEMA = (
    "part int, id int, fare decimal(5, 2), trip struct<miles: float, stops: array<tinyint>>,"
    " tolls map<string, smallint>"
)
WIDE_SCHEMA = (
    "part int, id bigint, fare decimal(30, 2), trip struct<miles: double, stops: array<bigint>>,"
    " tolls map<string, int>"
)
NARROW_ROW = (1, 7, Decimal("-1.25"), {"miles": 0.5, "stops": [-128, None]}, [("a", 3)])
WIDE_ROW = (2, 2**40, Decimal(10**25), {"miles": 0.1, "stops": [2**50]}, [("a", 2**20)])


@pytest.fixture
def table(spark, warehouse) -> Table:
    table = warehouse.table("rides").declare(
        NARROW_SCHEMA, ["part"], {PROMOTE_TYPES: "true"}
    )
    table.append(make_df(spark, NARROW_SCHEMA, [NARROW_ROW]))
    return table


def test_existing_files_are_read_with_promoted_types_including_nested_fields(
    spark, warehouse, table
):
    files_before = list_data_files(table.data_location)
    table.append(wide_df := make_df(spark, WIDE_SCHEMA, [WIDE_ROW]))
    revision = table.definition.revision
    table.append(make_df(spark, NARROW_SCHEMA, [NARROW_ROW]))
    assert (
        files_before < list_data_files(table.data_location)
        and table.definition.revision == revision
    )
    warehouse.detach()
    actual_df = (
        Warehouse(spark, warehouse.root, warehouse.namespace).table("rides").read()
    )
    assert actual_df.schema == wide_df.schema and collect_rows(actual_df) == [
        NARROW_ROW,
        NARROW_ROW,
        WIDE_ROW,
    ]
    assert collect_rows(
        actual_df.filter("id = 7 AND fare < 0 AND trip.miles = 0.5")
    ) == [NARROW_ROW, NARROW_ROW]
    assert collect_rows(actual_df.filter(f"id > {2**35}")) == [WIDE_ROW]


@pytest.mark.parametrize("keep_replaced", [False, True])
def test_upsert_can_promote_key_column(spark, table, keep_replaced):
    same_partition_row = (1, *WIDE_ROW[1:])
    changes.upsert(
        table,
        make_df(spark, WIDE_SCHEMA, [same_partition_row]),
        ["id"],
        keep_replaced=keep_replaced,
    )
    assert collect_rows(table.read()) == in_order([NARROW_ROW, same_partition_row])


def test_load_with_type_promotion_can_be_rolled_back(spark, table):
    versioned = VersionedTable(table)
    versioned.load(make_df(spark, NARROW_SCHEMA, [(1, 8, None, None, None)]))
    versioned.load(make_df(spark, WIDE_SCHEMA, [(1, *WIDE_ROW[1:])]))
    versioned.restore(0)
    assert collect_rows(table.read()) == [NARROW_ROW]


@pytest.mark.parametrize(
    ("batch", "problem"),
    [
        ("part bigint", "part must keep its type"),
        ("part int, id double", "id is double"),
        ("part int, id bigint, fare decimal(9, 3)", "fare is decimal"),
        ("part int, id bigint, tip double", "new columns"),
    ],
)
def test_unsupported_schema_changes_leave_definition_unchanged(
    spark, table, batch, problem
):
    definition_before = table.definition
    with pytest.raises(SchemaConflictError, match=problem):
        table.append(make_df(spark, batch, []))
    assert table.definition == definition_before


def test_type_promotion_requires_table_property(spark, table):
    table.set_properties({PROMOTE_TYPES: "false"})
    for schema in ("part int, id bigint", "part int, id smallint"):
        with pytest.raises(SchemaConflictError, match="stored as int"):
            table.append(make_df(spark, schema, []))
