"""Store complete nested events in a table with schema evolution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from eventlake import events
from eventlake.sources import archives
from eventlake.storage.tables import ALLOW_NEW_COLUMNS, Table

NESTED_TABLE = "nested_events"


def append_nested(
    table: Table, nested_df: DataFrame, partition_keys: Sequence[str] = ()
) -> Table:
    """Append a batch with all its fields, creating the table from its schema if needed.

    Fields are matched by name at every nesting level. New fields are added without rewriting files
    and read as null in older rows; fields missing from the batch are null in its rows. A type
    mismatch in any field raises ``SchemaConflictError`` before anything is written.
    """
    table.declare(nested_df.schema, partition_keys, {ALLOW_NEW_COLUMNS: "true"}).append(
        nested_df
    )
    return table


def load_nested(source: str, table: Table) -> Table:
    """Load JSON events with a non-null id from ``source`` using ``append_nested``.

    Types are inferred only for fields in neither the table nor the curated record. A string in a
    numeric field thus reads as null instead of changing the field's type and failing the load.
    """
    known_schema = table.schema if table.exists() else events.build_raw_schema()
    nested_df = archives.read_objects(table.spark, source, known_schema)
    return append_nested(table, nested_df.filter(isnotnull("id")))
