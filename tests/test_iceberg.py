"""Tests for Iceberg table API calls. Spark is mocked because the runtime JAR is unavailable."""

from unittest.mock import MagicMock, call

import pytest

from eventlake.storage.iceberg import IcebergWarehouse
from eventlake.storage.tables import ALLOW_NEW_COLUMNS


@pytest.fixture
def session() -> MagicMock:
    return MagicMock()


def test_declare_creates_table_in_catalog_at_warehouse_path(session):
    table = IcebergWarehouse(session, "s3a://curated/warehouse").table("db.things")
    table.declare("part int, id int", ["part"], {ALLOW_NEW_COLUMNS: "true"})
    session.conf.set.assert_any_call(
        "spark.sql.catalog.lake.warehouse", "s3a://curated/warehouse"
    )
    session.sql.assert_called_with(
        "CREATE TABLE IF NOT EXISTS lake.db.things (part int, id int) USING iceberg"
        f" PARTITIONED BY (`part`) TBLPROPERTIES ('{ALLOW_NEW_COLUMNS}' = 'true')"
    )


def test_writes_use_atomic_table_api(session):
    table = IcebergWarehouse(session, "warehouse").table("things")
    mock_df = MagicMock()
    table.overwrite_partitions(mock_df)
    table.replace(mock_df, ["part"])
    writer = call.writeTo("lake.db.things")
    assert mock_df.mock_calls == [
        *writer.option("mergeSchema", "true").overwritePartitions().call_list(),
        *writer.using("iceberg").partitionedBy("part").createOrReplace().call_list(),
    ]
