"""Row-level upserts, deletes and inserts that write only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from eventlake.operators.joins import lookup
from eventlake.operators.ranking import deduplicate_by_key
from eventlake.scratch import cached
from eventlake.storage.base import PartitionedStore
from eventlake.storage.partitions import Partition
from eventlake.storage.tables import Table


def upsert(
    table: Table,
    changes_df: DataFrame,
    key_columns: Sequence[str],
    withdrawn: str | None = None,
    rows_can_move: bool = True,
    keep_replaced: bool = False,
) -> None:
    """Upsert ``changes_df``, replacing all existing rows for matching keys and inserting the rest.

    Keys must not be null. ``withdrawn`` names a boolean tombstone column: a row where it is true
    deletes its key and is not stored. The operation is idempotent.

    Finding the affected partitions requires a scan of the key columns. If keys never move between
    partitions, set ``rows_can_move=False`` to skip it. ``keep_replaced`` avoids encoding the rows
    twice at the cost of extra storage; see ``Table.swap_partitions``.
    """

    def prepare_for_write(df: DataFrame) -> DataFrame:
        if withdrawn:
            df = df.filter(~col(withdrawn).eqNullSafe(True)).drop(withdrawn)
        return table.conform(df)

    table.recover()
    if not table.partitions():
        table.overwrite_partitions(prepare_for_write(changes_df))
        return
    with cached(changes_df):
        incoming_df = prepare_for_write(changes_df)
        changed_keys_df = changes_df.select(*key_columns).distinct()
        if rows_can_move:
            affected_partitions = _find_affected_partitions(
                table, changed_keys_df, incoming_df
            )
        else:
            affected_partitions = table.partitions_of(changes_df)
        unchanged_df = lookup(
            table.read(affected_partitions), changed_keys_df, key_columns, "left_anti"
        )
        rewrite = table.swap_partitions if keep_replaced else table.rewrite
        rewrite(affected_partitions, unchanged_df.unionByName(incoming_df))


def delete_where(table: Table, condition: Column) -> None:
    """Delete rows where ``condition`` is true, keeping those where it is false or null."""
    table.recover()
    affected_partitions = table.partitions_of(table.read().filter(condition))
    table.rewrite(
        affected_partitions,
        table.read(affected_partitions).filter(~condition.eqNullSafe(True)),
    )


def append_new(
    store: PartitionedStore, df: DataFrame, key_columns: Sequence[str]
) -> list[Partition]:
    """Deduplicate ``df`` by key and append only new keys, so that reruns are idempotent.

    The key must determine the partition. Only the partitions present in ``df`` are scanned, so the
    cost does not grow with the store's history. Returns those partitions.
    """
    with cached(deduplicate_by_key(df, key_columns)) as deduplicated_df:
        batch_partitions = store.partitions_of(deduplicated_df)
        if batch_partitions:
            store.append(
                lookup(
                    deduplicated_df,
                    store.read(batch_partitions).select(*key_columns),
                    key_columns,
                    "left_anti",
                )
            )
    return batch_partitions


def _find_affected_partitions(
    table: Table, keys_df: DataFrame, incoming_df: DataFrame
) -> list[Partition]:
    """Return the partitions that contain a key in ``keys_df`` or will receive incoming rows.

    IDs and timestamps increase as data arrives, so filtering on the batch's key range lets Parquet
    statistics skip most of the table. Computing the range also tells the planner how small the
    batch is.
    """
    leading_key = keys_df.columns[0]
    partition_keys = table.partition_keys
    bounds_df = keys_df.agg(
        F.min(leading_key).alias("low"), F.max(leading_key).alias("high")
    )
    # Collect through Arrow because Row objects drop the time zone from timestamps.
    (key_range,) = bounds_df.toArrow().to_pylist()
    in_range_df = table.read().filter(
        col(leading_key).between(key_range["low"], key_range["high"])
    )
    matched_df = lookup(in_range_df, keys_df, keys_df.columns, "left_semi").select(
        *partition_keys
    )
    return table.partitions_of(matched_df.union(incoming_df.select(*partition_keys)))
