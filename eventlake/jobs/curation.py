"""Curate raw archives into two targets: a Parquet dataset and a catalog table."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake import events
from eventlake.jobs import landing
from eventlake.jobs.provenance import LineageTrackedTable
from eventlake.scratch import cached
from eventlake.sources.intact import IntactArchives
from eventlake.sources.object_store import Bucket
from eventlake.storage import files
from eventlake.storage.datasets import Dataset
from eventlake.storage.iceberg import IcebergWarehouse
from eventlake.storage.tables import (
    ALLOW_NEW_COLUMNS,
    DEFAULT_NAMESPACE,
    Table,
    Warehouse,
)
from eventlake.storage.versions import VersionedTable

EVENT_TABLE = "events"


def get_event_dataset(spark: SparkSession, folder: str) -> Dataset:
    """Return the curated event dataset in ``folder``, partitioned by event hour."""
    return Dataset(spark, folder, events.build_curated_schema(), events.HOUR_KEYS)


def get_event_dataset_with_stored_schema(spark: SparkSession, folder: str) -> Dataset:
    """Return the event dataset with any extra stored columns, so that rewrites preserve them."""
    dataset = get_event_dataset(spark, folder)
    if not dataset.partitions():
        return dataset
    stored_df = spark.read.option("mergeSchema", "true").parquet(
        files.literal(dataset.folder)
    )
    extra_fields = [
        field for field in stored_df.schema if field.name not in dataset.schema.names
    ]
    return Dataset(
        spark, folder, StructType([*dataset.schema, *extra_fields]), events.HOUR_KEYS
    )


def get_or_create_event_table(
    warehouse: Warehouse | IcebergWarehouse,
    name: str = EVENT_TABLE,
    keys: Sequence[str] = events.HOUR_KEYS,
) -> Table:
    """Return the curated event table, creating it with the partition ``keys`` if it is missing.

    The table is declared without ``ts``; the first load adds it through schema evolution.
    """
    fields = [
        field
        for field in events.build_curated_schema(text_ids=True)
        if field.name != "ts"
    ]
    return warehouse.table(name).declare(
        StructType(fields), keys, {ALLOW_NEW_COLUMNS: "true"}
    )


def to_table_records(
    lines: DataFrame, extra: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Parse raw lines into curated records for the event table, with ids cast to strings."""
    return events.cast_ids_to_string(events.curate_lines(lines, extra, keep))


def with_lineage_tracking(table: Table) -> LineageTrackedTable:
    """Wrap the event table to track the source archives of each hourly partition."""
    return LineageTrackedTable(table, _to_records_with_file_path)


def curate_to_parquet(
    spark: SparkSession,
    source: str | IntactArchives,
    destination: str,
    missing_ok: bool = False,
) -> Dataset:
    """Append the events from the files under ``source`` to the dataset in ``destination``.

    Events are not deduplicated, so loading a source twice stores it twice. Corrupt archives are
    skipped entirely and the rest are loaded. Pass ``IntactArchives`` to see which were skipped.
    """
    dataset = get_event_dataset(spark, destination)
    intact = _resolve_intact_archives(spark, source, missing_ok)
    intact.feed(lambda lines: dataset.append(events.curate_lines(lines)))
    return dataset


def curate_to_table(
    source: str | IntactArchives,
    warehouse: Warehouse | IcebergWarehouse,
    name: str = EVENT_TABLE,
    missing_ok: bool = False,
) -> Table:
    """Load the events from the files under ``source``, overwriting their hourly partitions.

    The load is idempotent, but a single late event overwrites its entire partition. Preview the
    loss with ``quality.deliveries.preview_overwrite_loss``, or use ``merging.upsert_events``.

    Corrupt and empty archives are skipped as in ``curate_to_parquet``. For a Parquet table, rows
    previously loaded from them are also removed; see ``LineageTrackedTable.load``.
    """
    intact = _resolve_intact_archives(warehouse.spark, source, missing_ok)
    table = get_or_create_event_table(warehouse, name)
    if isinstance(table, Table):
        with_lineage_tracking(table).load(intact)
    else:
        intact.feed(lambda lines: table.overwrite_partitions(to_table_records(lines)))
    return table


@contextmanager
def parsed_once(spark: SparkSession, source: str) -> Iterator[IntactArchives]:
    """Yield a source that is parsed once and shared by the table loads in the ``with`` block.

    Every load caches its records; here the cache lasts until the block exits, so the files must not
    change until then. If a load finds unrecorded corruption, each load reparses the other files.
    """
    intact = IntactArchives(spark, source)
    with cached(intact.feed(_to_records_with_file_path)):
        yield intact


def load_version(source: str | IntactArchives, table: Table) -> int:
    """Load and delete like ``curate_to_table`` in one revertible version, and return its number."""
    intact = _resolve_intact_archives(table.spark, source, missing_ok=False)
    versioned_table = VersionedTable(table)
    LineageTrackedTable(
        table, _to_records_with_file_path, versioned_table.begin()
    ).load(intact)
    return versioned_table.version


def curate_in_bucket(
    spark: SparkSession, bucket: Bucket, source: str, destination: str
) -> Dataset:
    """Run ``curate_to_parquet`` between two folders of an S3-compatible bucket."""
    bucket.connect(spark)
    return curate_to_parquet(spark, bucket.uri(source), bucket.uri(destination))


def run_lake_pipeline(
    spark: SparkSession,
    downloads_root: str,
    raw_root: str,
    curated_root: str,
    dataset_hours: Sequence[datetime],
    table_days: Sequence[date],
    namespace: str = DEFAULT_NAMESPACE,
) -> tuple[Dataset, Table]:
    """Land all downloads, append the given hours to the dataset and load the days into the table.

    Each hour and each day is a separate run that reads only its own folder; missing folders are
    skipped. The targets are stored in ``events`` and ``warehouse`` under ``curated_root``.
    """
    zone = landing.land(spark, downloads_root, raw_root)
    dataset = get_event_dataset(spark, files.join(curated_root, "events"))
    for hour in dataset_hours:
        curate_to_parquet(
            spark, zone.pattern(hour, hour.hour), dataset.folder, missing_ok=True
        )
    warehouse = Warehouse(spark, files.join(curated_root, "warehouse"), namespace)
    for day in table_days:
        curate_to_table(zone.pattern(day), warehouse, missing_ok=True)
    return dataset, get_or_create_event_table(warehouse)


def _to_records_with_file_path(lines: DataFrame) -> DataFrame:
    return to_table_records(lines, keep=["file_path"])


def _resolve_intact_archives(
    spark: SparkSession, source: str | IntactArchives, missing_ok: bool
) -> IntactArchives:
    return (
        IntactArchives(spark, source, missing_ok) if isinstance(source, str) else source
    )
