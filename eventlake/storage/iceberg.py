"""Apache Iceberg table backend. Requires the Iceberg runtime JAR on the cluster.

Iceberg commits atomically and manages its own metadata, so each operation is a single call. These
classes implement the subset of ``Warehouse`` and ``Table`` used by the event load and trips jobs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake.storage.statements import (
    validate_identifier,
    unqualified_name,
    table_layout_clauses,
)
from eventlake.storage.tables import DEFAULT_NAMESPACE

DEFAULT_CATALOG = "lake"


class IcebergWarehouse:
    """A namespace in an Iceberg Hadoop catalog that stores all its state under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = DEFAULT_NAMESPACE,
        catalog: str = DEFAULT_CATALOG,
    ) -> None:
        self.spark = spark
        self.name = f"{validate_identifier(catalog)}.{validate_identifier(namespace)}"
        for key, value in catalog_settings(validate_identifier(catalog), root).items():
            spark.conf.set(key, value)
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name}")

    def table(self, name: str) -> IcebergTable:
        """Return the table with the given qualified or unqualified name."""
        return IcebergTable(
            self.spark, f"{self.name}.{unqualified_name(name, self.name)}"
        )


class IcebergTable:
    """An Iceberg table whose methods have the same semantics as those of ``Table``."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.name = name

    @property
    def schema(self) -> StructType:
        return self.read().schema

    def declare(
        self,
        schema: StructType | str,
        partition_keys: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> IcebergTable:
        schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
        layout_clauses = table_layout_clauses(partition_keys, properties or {})
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({schema_ddl}) USING iceberg {layout_clauses}"
        )
        return self

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        rows.writeTo(self.name).option("mergeSchema", "true").overwritePartitions()

    def replace(self, rows: DataFrame, partition_keys: Sequence[str] = ()) -> None:
        writer = rows.writeTo(self.name).using("iceberg")
        (
            writer.partitionedBy(*partition_keys) if partition_keys else writer
        ).createOrReplace()


def catalog_settings(catalog: str, root: str) -> dict[str, str]:
    """Return the Spark config for an Iceberg Hadoop catalog with its warehouse at ``root``."""
    prefix = f"spark.sql.catalog.{catalog}"
    return {
        prefix: "org.apache.iceberg.spark.SparkCatalog",
        f"{prefix}.type": "hadoop",
        f"{prefix}.warehouse": root,
    }
