"""Catalog tables that can be re-registered from their warehouse folder.

Each table stores its definition alongside its data, because Spark's default catalog does not
persist across sessions::

    <warehouse>/<namespace>/<table>/definitions/00000002.json   the latest revision is current
    <warehouse>/<namespace>/<table>/data-<id>/year=2024/...     referenced by the definition
    <warehouse>/<namespace>/<table>/retired-<id>/year=2024/...  files replaced by a partition swap
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import NumberFormatException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake import scratch
from eventlake.session import settings
from eventlake.storage import columns, files, partitions
from eventlake.storage.base import (
    WRITE_SETTINGS,
    DroppablePartitionStore,
    write_options,
)
from eventlake.storage.datasets import Dataset
from eventlake.storage.partitions import Partition
from eventlake.storage.statements import (
    format_properties,
    validate_identifier,
    quoted,
    unqualified_name,
    table_layout_clauses,
)

CATALOG = "spark_catalog"
DEFAULT_NAMESPACE = "db"

# Table property that allows writes to add columns. Iceberg uses the same property name.
ALLOW_NEW_COLUMNS = "write.spark.accept-any-schema"

# Table property that allows writes to widen numeric fields and upcast narrower input types.
PROMOTE_TYPES = "eventlake.promote-types"

_DEFINITION_PROPERTY = "eventlake.definition"


@dataclass(frozen=True)
class TableDefinition:
    """One revision of a table's metadata."""

    revision: int
    schema: StructType
    partition_keys: tuple[str, ...]
    properties: Mapping[str, str]
    data_folder: str


class Warehouse:
    """A namespace whose tables are stored under ``<root>/<namespace>``."""

    def __init__(
        self, spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE
    ) -> None:
        self.spark = spark
        self.root = files.qualify(spark, root)
        self.namespace = validate_identifier(namespace)
        self.name = f"{CATALOG}.{self.namespace}"
        self.folder = files.join(self.root, self.namespace)
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.name} LOCATION {quoted(self.folder)}"
        )

    def table(self, name: str) -> Table:
        """Return a table by name, such as ``trips``, ``db.trips`` or ``spark_catalog.db.trips``.

        A table created by an earlier session is re-registered in the catalog.
        """
        table = self._handle(unqualified_name(name, self.name))
        if table.exists():
            table.attach()
        return table

    def detach(self) -> None:
        """Unregister the namespace and its tables, as if the session had ended. Files are kept."""
        table_rows = (
            self.spark.sql(f"SHOW TABLES IN {self.name}")
            .filter("NOT isTemporary")
            .collect()
        )
        tables = [self._handle(row.tableName) for row in table_rows]
        for table in tables:
            table.check_owned()
        for table in tables:
            self.spark.sql(f"DROP TABLE {table.name}")
        # Dropping a namespace deletes its folder, so point it at a scratch location first.
        scratch_location = quoted(scratch.new_scratch_folder(self.spark, "detached"))
        self.spark.sql(f"ALTER NAMESPACE {self.name} SET LOCATION {scratch_location}")
        self.spark.sql(f"DROP NAMESPACE {self.name}")

    def _handle(self, table_name: str) -> Table:
        return Table(
            self.spark, f"{self.name}.{table_name}", files.join(self.folder, table_name)
        )


class Table(DroppablePartitionStore):
    """An external Parquet table. Use ``Warehouse.table`` to get an instance."""

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.spark = spark
        self.name = name
        self.folder = folder
        self._known: TableDefinition | None = None

    def in_session(self, spark: SparkSession) -> Table:
        """Return this table bound to another session of the application, such as a stream's."""
        return Table(spark, self.name, self.folder)

    def exists(self) -> bool:
        """Return whether the table has been declared in this session or an earlier one."""
        return bool(self._definition_files())

    @property
    def definition(self) -> TableDefinition:
        """The current definition. Saved revisions are immutable, so each is read only once."""
        cached = self._known
        if cached and not files.exists(
            self.spark, self._definition_file(cached.revision + 1)
        ):
            return cached
        definition_paths = self._definition_files()
        if not definition_paths:
            raise LookupError(f"{self.name} has not been declared in {self.folder}.")
        metadata = files.read_json(self.spark, definition_paths[-1])
        schema = StructType.fromJson(metadata["schema"])
        keys = tuple(metadata["partition_keys"])
        self._known = TableDefinition(
            **metadata | {"schema": schema, "partition_keys": keys}
        )
        return self._known

    @property
    def schema(self) -> StructType:
        """The table schema, with columns in their declared order."""
        return self.definition.schema

    @property
    def partition_keys(self) -> Sequence[str]:
        return self.definition.partition_keys

    @property
    def data_location(self) -> str:
        """The folder that holds the current partitions."""
        return files.join(self.folder, self.definition.data_folder)

    def declare(
        self,
        schema: StructType | str,
        partition_keys: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
    ) -> Table:
        """Create an empty table if it does not exist. An existing table is left unchanged."""
        if not self.exists():
            schema = (
                StructType.fromDDL(schema)
                if isinstance(schema, str)
                else schema.toNullable()
            )
            columns.merge_schemas_or_raise(StructType(), schema, partition_keys)
            self.check_owned()
            self._save(
                TableDefinition(
                    1,
                    schema,
                    tuple(partition_keys),
                    properties or {},
                    _new_data_folder_name(),
                )
            )
            self.attach()
        return self

    def check_owned(self) -> None:
        """Raise if a different table is registered in the catalog under this name."""
        definition_path = self._entry_source()
        if definition_path is not None and not definition_path.startswith(
            self.folder + "/"
        ):
            raise ValueError(
                f"The catalog already has a table {self.name} outside {self.folder}."
            )

    def attach(self) -> None:
        """Sync the catalog entry with the stored definition and partition folders."""
        definition = self.definition
        if self._entry_source() == self._definition_file(definition.revision):
            return
        self.check_owned()
        location = files.join(self.folder, definition.data_folder)
        files.make_folder(self.spark, location)
        # Use a placeholder revision so the entry is not current until its partitions are recovered.
        pending_properties = {_DEFINITION_PROPERTY: self._definition_file(0)}
        layout = table_layout_clauses(definition.partition_keys, pending_properties)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        self.spark.sql(
            f"CREATE TABLE {self.name} ({definition.schema.toDDL()})"
            f" USING parquet {layout} LOCATION {quoted(location)}"
        )
        if definition.partition_keys and files.glob_paths(
            self.spark, files.literal(location) + "/*"
        ):
            self.spark.catalog.recoverPartitions(self.name)
        self._mark_current(definition)

    def partitions(self) -> list[Partition]:
        keys = self._required_keys()
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return [partitions.parse_partition_path(keys, row[0]) for row in partition_rows]

    def read(
        self, selected_partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        definition = self.definition
        df = self.spark.table(self.name)
        if selected_partitions is not None:
            df = df.filter(
                partitions.partition_filter(
                    definition.partition_keys, selected_partitions
                )
            )
        return df.select(definition.schema.names)

    def refresh(self) -> None:
        """Invalidate cached file listings after another session has written to the table."""
        self.spark.catalog.refreshTable(self.name)

    def set_properties(self, properties: Mapping[str, str]) -> None:
        """Add or update table properties."""
        current = self.definition
        if not properties.items() <= current.properties.items():
            merged = {**current.properties, **properties}
            self._save(
                updated := replace(
                    current, revision=current.revision + 1, properties=merged
                )
            )
            self._mark_current(updated)

    def conform(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` to the table schema by name, first evolving the schema if allowed.

        Fields may be new, missing or reordered at any nesting level. With ``PROMOTE_TYPES``, their
        numeric widths may also differ. No data files are rewritten.
        """
        current = self.definition
        promote = current.properties.get(PROMOTE_TYPES) == "true"
        merged = columns.merge_schemas_or_raise(
            current.schema, rows.schema, current.partition_keys, promote
        )
        if merged.added and current.properties.get(ALLOW_NEW_COLUMNS) != "true":
            message = f"new columns {merged.added} need {ALLOW_NEW_COLUMNS}=true"
            raise columns.SchemaConflictError(message)
        if merged.added or merged.promoted:
            self._widen(current, merged.schema)
        return rows.to(merged.schema)

    def replace(self, rows: DataFrame, partition_keys: Sequence[str] = ()) -> None:
        """Create the table, or replace its data, schema and partitioning together.

        ``rows`` may be read from the table itself. Data is written to a new folder and committed by
        saving a definition that references it, so a failed write leaves the old table intact. The
        old folder is retained for running queries; see ``retired_folders``.
        """
        self.check_owned()
        self.recover()
        current = self.definition if self.exists() else None
        updated = TableDefinition(
            revision=current.revision + 1 if current else 1,
            schema=rows.schema.toNullable(),
            partition_keys=tuple(partition_keys),
            properties=current.properties if current else {},
            data_folder=_new_data_folder_name(),
        )
        with settings(rows.sparkSession, WRITE_SETTINGS):
            writer = partitions.spread(rows, partition_keys).write.partitionBy(
                *partition_keys
            )
            writer.parquet(files.join(self.folder, updated.data_folder))
        self._save(updated)
        self.attach()

    def swap_partitions(
        self,
        changed_partitions: Collection[Partition],
        rows: DataFrame,
        step: str | None = None,
    ) -> None:
        """Replace partitions like ``rewrite``, but write the data only once and keep the old files.

        Rows are staged in their final layout. Once the journal entry is written, files only need to
        be moved, so ``recover`` can resume from any point. Old files remain in one of the
        ``retired_folders``; use ``rewrite`` to physically delete rows or free space.
        """
        if self._is_due(changed_partitions, step):
            self._swap(changed_partitions, rows, step, record=None)

    def swap_on_record(
        self,
        changed_partitions: Collection[Partition] | None,
        rows: DataFrame,
        record: str,
    ) -> None:
        """Swap partitions and write a manifest to ``record``, a new path within the table folder.

        The manifest lists the changed ``partitions`` and ``copy``, a sibling folder that receives
        their old files. It is written before any file is moved, and only once the swap is committed.
        If ``changed_partitions`` is None, it is inferred from ``rows`` without an extra scan.
        """
        self.recover()
        self._swap(changed_partitions, rows, None, record)

    def rows_being_replaced(self, record: str) -> DataFrame | None:
        """Return the old rows that the swap for ``record`` has not moved yet, or None."""
        for journal_path in self._pending():
            journal_entry = files.read_json(self.spark, journal_path)
            if journal_entry.get("record") == record and (
                names := self._unmoved(journal_entry)
            ):
                paths = [
                    files.literal(files.join(self.data_location, name))
                    for name in names
                ]
                reader = self.spark.read.schema(self.schema).option(
                    "basePath", self.data_location
                )
                return reader.parquet(*paths).select(self.schema.names)
        return None

    def retired_folders(self) -> list[str]:
        """List the data folders that the table no longer uses, for an operator to delete."""
        folders = files.glob_paths(
            self.spark, files.literal(self.folder) + "/{data,retired}-*"
        )
        current_folder = self.definition.data_folder
        return [
            folder for folder in folders if files.base_name(folder) != current_folder
        ]

    def drop_partitions(self, partitions_to_drop: Collection[Partition]) -> None:
        """Remove the given partitions from storage and the catalog, leaving others untouched.

        Dropping a partition of an external table leaves its files, so it is first overwritten
        with an empty result. A whole day, month or year takes a single statement.
        """
        definition = self.definition
        existing = self.partitions()
        keys = definition.partition_keys
        for prefix in partitions.covering_prefixes(
            set(partitions_to_drop) & set(existing), existing
        ):
            static_specs = [
                f"`{key}` = {quoted(value)}" for key, value in zip(keys, prefix)
            ]
            clause = ", ".join(
                [*static_specs, *[f"`{key}`" for key in keys[len(prefix) :]]]
            )
            nulls = ", ".join(["NULL"] * (len(definition.schema) - len(prefix)))
            try:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} WITH ('partitionOverwriteMode' = 'static')"
                    f" PARTITION ({clause}) SELECT {nulls} WHERE false"
                )
            except NumberFormatException:
                # Spark has already emptied the partition. It only fails on a null numeric key when
                # it then lists that partition, which is about to be dropped anyway.
                if None not in prefix:
                    raise
            if len(prefix) == len(keys):
                self.spark.sql(
                    f"ALTER TABLE {self.name} DROP IF EXISTS PARTITION ({clause})"
                )

    def _write(self, rows: DataFrame, overwrite: bool) -> None:
        # Use SQL: DataFrameWriter.insertInto ignores options and would overwrite the whole table.
        rows.sparkSession.sql(
            f"INSERT {'OVERWRITE' if overwrite else 'INTO'} {self.name}"
            f" WITH ({format_properties(write_options())}) BY NAME SELECT * FROM {{rows}}",
            rows=rows,
        )

    def _swap(
        self,
        changed_partitions: Collection[Partition] | None,
        rows: DataFrame,
        step: str | None,
        record: str | None,
    ) -> None:
        attempt_id = files.generate_unique_name()
        keys = self._required_keys()

        def stage() -> dict:
            conformed_df = self.conform(rows)
            staging = Dataset(
                self.spark, self._journal("rows", attempt_id), self.schema, keys
            )
            staging.append(conformed_df)
            staged = staging.partitions()
            replaced = set(staged if changed_partitions is None else changed_partitions)
            return {
                "swapped": attempt_id,
                "record": record,
                "filled": staged,
                "emptied": self._left_empty(replaced, set(staged)),
                "replaced": self._files_in(self.data_location, replaced),
            }

        self._commit(attempt_id, step or attempt_id, stage)

    def _apply(self, journal_entry: dict) -> None:
        if "swapped" not in journal_entry:
            super()._apply(journal_entry)
            return
        staged, emptied = (
            list(map(tuple, journal_entry[name])) for name in ("filled", "emptied")
        )
        data_dir = self.data_location
        staging_dir = self._journal("rows", journal_entry["swapped"])
        retired_dir = files.join(self.folder, f"retired-{journal_entry['swapped']}")
        if journal_entry.get("record"):
            manifest_path = files.join(self.folder, journal_entry["record"])
            retired_dir = files.join(
                manifest_path.rpartition("/")[0], journal_entry["swapped"]
            )
            if not files.exists(self.spark, manifest_path):
                manifest = {
                    "copy": journal_entry["swapped"],
                    "partitions": staged + emptied,
                }
                files.write_json(self.spark, manifest_path, manifest)
        # Both listings exclude files already moved by an interrupted attempt.
        old_files = self._unmoved(journal_entry)
        new_files = self._files_in(staging_dir, staged)
        for names, source, target in (
            (old_files, data_dir, retired_dir),
            (new_files, staging_dir, data_dir),
        ):
            moves = {
                files.join(source, name): files.join(target, name) for name in names
            }
            files.move_all(self.spark, moves)
        self._add_partitions(staged)
        self.refresh()
        if emptied:
            self.drop_partitions(emptied)

    def _unmoved(self, journal_entry: dict) -> set[str]:
        changed = map(tuple, journal_entry["filled"] + journal_entry["emptied"])
        return set(journal_entry["replaced"]) & set(
            self._files_in(self.data_location, list(changed))
        )

    def _files_in(self, root: str, selected: Collection[Partition]) -> list[str]:
        keys = self.partition_keys
        folders = [
            partitions.format_partition_path(keys, partition) for partition in selected
        ]
        return files.list_data_files(self.spark, root, folders)

    def _add_partitions(self, partitions_to_add: Collection[Partition]) -> None:
        keys = self.partition_keys
        specs = [
            [f"`{key}` = {quoted(value)}" for key, value in zip(keys, partition)]
            for partition in partitions_to_add
        ]
        if clauses := " ".join(f"PARTITION ({', '.join(spec)})" for spec in specs):
            self.spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {clauses}")

    def _widen(self, current: TableDefinition, new_schema: StructType) -> None:
        self._save(
            updated := replace(
                current, revision=current.revision + 1, schema=new_schema
            )
        )
        num_existing = len(current.schema)
        if new_schema[:num_existing] == current.schema:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_schema[num_existing:].toDDL()})"
            )
            self._mark_current(updated)
        else:
            # The catalog cannot alter a column's type or nested fields, so recreate the entry.
            self.attach()

    def _entry_source(self) -> str | None:
        """Return the catalog entry's definition path: empty if unset, None if there is no entry."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        return properties.get(_DEFINITION_PROPERTY, "")

    def _mark_current(self, definition: TableDefinition) -> None:
        definition_property = {
            _DEFINITION_PROPERTY: self._definition_file(definition.revision)
        }
        properties = format_properties({**definition.properties, **definition_property})
        self.spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ({properties})")

    def _save(self, definition: TableDefinition) -> None:
        metadata = vars(definition) | {"schema": definition.schema.jsonValue()}
        files.write_json(
            self.spark, self._definition_file(definition.revision), metadata
        )
        self._known = definition

    def _definition_file(self, revision: int) -> str:
        return files.join(self.folder, "definitions", f"{revision:08d}.json")

    def _definition_files(self) -> list[str]:
        return files.glob_paths(
            self.spark, files.literal(self.folder) + "/definitions/*.json"
        )


def _new_data_folder_name() -> str:
    return f"data-{files.generate_unique_name()}"
