"""Reconcile a curated target with the raw files and rebuild mismatched hourly partitions.

A repeated append duplicates a partition's rows, and an out-of-hour event can overwrite them. The
raw files are the source of truth, so no load history is needed. Like a load, a repair skips
archives that fail to decompress.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull, lit, xxhash64
from pyspark.sql.types import IntegralType

from eventlake import events
from eventlake.jobs import curation
from eventlake.operators.joins import lookup
from eventlake.scratch import MATERIALIZE_SETTINGS, materialize, new_scratch_folder
from eventlake.session import settings
from eventlake.sources.intact import IntactArchives
from eventlake.storage import partitions
from eventlake.storage.base import WRITE_SETTINGS, PartitionedStore
from eventlake.storage.datasets import Dataset
from eventlake.storage.tables import Table

# An archive spans its own hour and only a few others, so a task can keep one writer open per hour
# and avoid a sort. If a task exceeds this limit, Spark falls back to sorting the remaining rows.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class StagedRecords:
    """Curated ``rows`` from the raw files under ``source``, parsed once for multiple repairs.

    The rows are staged by hour in the shared scratch folder, use about as much space as one target,
    and do not reflect later changes to the files. For a single repair, pass the source directly.
    """

    def __init__(self, spark: SparkSession, source: str) -> None:
        self.rows = IntactArchives(spark, source).feed(_stage_by_hour)
        self._checksums: dict[tuple[str, ...], DataFrame] = {}

    def checksums_for(self, store: PartitionedStore) -> DataFrame:
        """Return the expected checksum of each partition, cached by the store's partition keys."""
        keys = tuple(store.partition_keys)
        if keys not in self._checksums:
            self._checksums[keys] = _compute_partition_checksums(self.rows, keys)
        return self._checksums[keys]


def repair_dataset(source: str | StagedRecords, dataset: Dataset) -> DataFrame:
    """Repair the dataset to match a single load of all raw files under ``source``."""
    if isinstance(source, StagedRecords):
        return repair(dataset, source.rows, source.checksums_for(dataset))
    return _raw(source, dataset).feed(
        lambda lines: repair(dataset, events.curate_lines(lines))
    )


def repair_table(source: str | StagedRecords, table: Table) -> DataFrame:
    """Repair the table to match a single load of all raw files under ``source``."""
    if isinstance(source, StagedRecords):
        return repair(
            table, events.cast_ids_to_string(source.rows), source.checksums_for(table)
        )
    return _raw(source, table).feed(
        lambda lines: repair(table, curation.to_table_records(lines))
    )


def repair(
    store: PartitionedStore, expected_df: DataFrame, checksums: DataFrame | None = None
) -> DataFrame:
    """Reconcile ``store`` with ``expected_df``, leaving matching partitions untouched.

    Returns each mismatched partition's keys, its ``restored`` and ``removed`` row counts, and its
    final ``events`` count. The comparison is null-safe and counts duplicates. Partitions with no
    expected rows are truncated. If a run is interrupted, the next one repairs the rest.

    Mismatched partitions are detected by checksum, so only their rows are shuffled. If
    ``checksums`` is given, as with ``StagedRecords``, ``expected_df`` is assumed to be materialized
    already and is read in place.
    """
    store.check_writable()
    if extra_columns := set(store.read().columns) - set(expected_df.columns):
        raise ValueError(
            f"Rebuilding {store.folder} would lose its columns {sorted(extra_columns)}."
        )
    store.recover()
    keys = store.partition_keys
    expected_df = store.conform(expected_df)
    is_materialized = checksums is not None
    if not is_materialized:
        checksums = _compute_partition_checksums(expected_df, keys)
    signed_checksums = _union_with_sign(
        checksums, _compute_row_checksums(store.read(), keys)
    )
    mismatched = store.partitions_of(_find_checksum_mismatches(signed_checksums, keys))
    mismatch_filter = partitions.partition_filter(keys, mismatched)
    replacement_df = (
        expected_df.filter(mismatch_filter)
        if is_materialized
        else materialize(expected_df.filter(mismatch_filter))
    )
    diff_counts = materialize(
        _count_row_differences(
            _union_with_sign(replacement_df, store.read(mismatched)), keys
        )
    )
    to_overwrite = store.partitions_of(checksums.filter(mismatch_filter))
    if to_overwrite:
        store.overwrite_partitions(replacement_df)
    store.empty_partitions(set(mismatched) - set(to_overwrite))
    row_counts = store.read(mismatched).groupBy(*keys).agg(count("*").alias("events"))
    return lookup(diff_counts, row_counts, keys, "left").fillna(0, ["events"])


def _raw(source: str, store: PartitionedStore) -> IntactArchives:
    """Return the source archives. A missing source is an error if it would truncate stored data."""
    return IntactArchives(store.spark, source, missing_ok=not store.partitions())


def _stage_by_hour(lines: DataFrame) -> DataFrame:
    spark = lines.sparkSession
    staging = curation.get_event_dataset(spark, new_scratch_folder(spark, "records"))
    with settings(spark, WRITE_SETTINGS | MATERIALIZE_SETTINGS | _UNSORTED_WRITE_CONF):
        events.curate_lines(lines).write.partitionBy(*staging.partition_keys).parquet(
            staging.folder
        )
    return staging.read()


def _union_with_sign(expected_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    """Union expected (``sign`` 1) and actual (``sign`` -1) rows so that matches sum to zero."""
    return expected_df.withColumn("sign", lit(1)).unionByName(
        actual_df.withColumn("sign", lit(-1))
    )


def _compute_row_checksums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each row's keys and ``checksum``, which is the same for numeric and string ids."""
    columns = [
        (
            col(field.name).cast("string")
            if isinstance(field.dataType, IntegralType)
            else field.name
        )
        for field in sorted(df.schema, key=lambda field: field.name)
    ]
    # xxhash64 skips nulls, so add null flags to detect a value moving to an adjacent null column.
    checksum = xxhash64(*columns, *map(isnull, columns)).cast("decimal(19)")
    return df.select(*keys, checksum.alias("checksum"))


def _compute_partition_checksums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    by_partition = _compute_row_checksums(df, keys).groupBy(*keys)
    return materialize(by_partition.agg(F.sum("checksum").alias("checksum")))


def _find_checksum_mismatches(signed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    net_checksums = signed_df.groupBy(*keys).agg(
        F.sum(col("checksum") * col("sign")).alias("checksum")
    )
    return net_checksums.filter(col("checksum") != 0)


def _count_row_differences(signed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    count_delta = col("lacking")
    return (
        signed_df.groupBy(*signed_df.drop("sign").columns)
        .agg(F.sum("sign").alias("lacking"))
        .groupBy(*keys)
        .agg(
            F.sum(greatest(count_delta, lit(0))).alias("restored"),
            F.sum(greatest(-count_delta, lit(0))).alias("removed"),
        )
    )
