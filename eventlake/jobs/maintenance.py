"""Event storage maintenance: compaction, retention, deletion, migration and repartitioning."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, input_file_name

from eventlake import events
from eventlake.functions import times
from eventlake.storage import changes, partitions
from eventlake.storage.base import PartitionedStore
from eventlake.storage.datasets import Dataset
from eventlake.storage.partitions import ROWS_PER_FILE, Partition
from eventlake.storage.tables import Table


class RowCountMismatchError(RuntimeError):
    """Raised when a target's row count differs from the expected count."""


def count_rows_and_files(store: PartitionedStore) -> DataFrame:
    """Count the ``rows`` and data ``files`` in each partition without reading any data columns."""
    keys = store.partition_keys
    per_file = (
        store.read().groupBy(*keys, input_file_name()).agg(F.count("*").alias("rows"))
    )
    return per_file.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), F.count("*").alias("files")
    )


def compact(
    store: PartitionedStore, rows_per_file: int = ROWS_PER_FILE
) -> list[Partition]:
    """Compact and return the partitions that have more files than their row count requires."""
    store.recover()
    target_files = ceil(col("rows") / rows_per_file)
    fragmented = store.partitions_of(
        count_rows_and_files(store).filter(col("files") > target_files)
    )
    store.rewrite(fragmented, store.read(fragmented), rows_per_file=rows_per_file)
    return fragmented


def expire(table: Table, cutoff: datetime) -> list[Partition]:
    """Drop the hourly partitions that start before ``cutoff``, and return them.

    No rows are read. Rows with a null timestamp never expire. A naive ``cutoff`` is treated as UTC.
    """
    if tuple(table.partition_keys) != events.HOUR_KEYS:
        raise ValueError(f"{table.name} is not partitioned by {events.HOUR_KEYS}.")
    table.recover()
    aware_cutoff = cutoff if cutoff.tzinfo else cutoff.replace(tzinfo=UTC)
    expired = [
        partition
        for partition in table.partitions()
        if None not in partition
        and datetime(*map(int, partition), tzinfo=UTC) < aware_cutoff
    ]
    table.drop_partitions(expired)
    return expired


def purge_bots(table: Table) -> None:
    """Delete bot events from the table's data files.

    Files retained from earlier table versions or partition layouts are not purged.
    """
    changes.delete_where(table, events.is_bot())


def migrate(dataset: Dataset, table: Table) -> None:
    """Load the curated dataset into the event table and validate each partition's row count.

    The partitions present in the dataset are overwritten, so the migration is idempotent.
    """
    records = events.cast_ids_to_string(dataset.read())
    table.overwrite_partitions(records)
    expected = partitions.count_rows_by_partition(records, events.HOUR_KEYS)
    actual = partitions.count_rows_by_partition(table.read(), events.HOUR_KEYS)
    mismatched = [
        partition
        for partition, count in expected.items()
        if actual.get(partition) != count
    ]
    if mismatched:
        raise RowCountMismatchError(
            f"{len(mismatched)} partitions of {table.name} differ, such as {mismatched[0]}."
        )


def repartition_by_type_and_date(table: Table) -> None:
    """Drop URL columns and repartition by event type and date to speed up single-type queries."""
    df = table.read()
    url_columns = [name for name in df.columns if name.endswith("_url")]
    pruned_df = df.drop(*url_columns).withColumn(
        "event_date", times.utc_date("created_at")
    )
    table.replace(pruned_df, ["event_type", "event_date"])
