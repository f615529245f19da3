"""Scheduled incremental jobs that process only new or changed archives.

``sync`` updates a raw zone from a download directory, and ``follow`` updates an event table from a
raw zone. Both work in batches and record each completed batch in a ledger. Batches are idempotent,
so an interrupted run has to redo at most one.
"""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake.jobs import merging
from eventlake.scratch import materialize
from eventlake.sources import archives, raw_zone
from eventlake.sources.intact import IntactArchives
from eventlake.sources.integrity import DAMAGED, OK
from eventlake.sources.raw_zone import RawZone
from eventlake.sources.stores import StoreRegistry
from eventlake.storage import files
from eventlake.storage.ledger import Ledger
from eventlake.storage.tables import Table

LANDED = "landed"
UNCHANGED = "unchanged"
MISSING = "missing"

# Decompression uses at most one task per archive, so the batch size limits its parallelism.
ARCHIVES_PER_BATCH = 2_000

_SYNCED_FILES_SCHEMA = "location string, file_size bigint, modified timestamp"
_LOADED_ARCHIVES_SCHEMA = (
    "file_name string, status string, file_size bigint, sha256 string"
)


def sync(
    zone: RawZone, source: str, archives_per_step: int = ARCHIVES_PER_BATCH
) -> DataFrame:
    """Land archives under ``source`` like ``RawZone.land``, skipping those already synced.

    A file with the same path, size and modification time is treated as unchanged and is not opened.
    An old download therefore never overwrites a newer one, unless the raw zone copy is marked as
    damaged, in which case it is restored from the source. Returns each source ``file_name`` with
    its ``outcome``: ``landed``, ``unchanged`` or ``damaged``. Damaged files are retried every run.
    """
    spark = zone.spark
    ledger = Ledger(spark, files.join(zone.root, "_receipts"), _SYNCED_FILES_SCHEMA)
    source_files = raw_zone.list_archive_files(spark, source)
    # Snapshot metadata before copying so a file modified mid-copy is picked up by the next sync.
    metadata_df = archives.list_file_metadata(spark, source)
    listing_df = materialize(
        _create_file_name_lookup(spark, "location", source_files).join(
            metadata_df, "location", "left"
        )
    )
    pending = _collect_file_names(ledger.lacking(listing_df)) | (
        zone.health.damaged() & source_files.keys()
    )
    outcomes = dict.fromkeys(source_files, UNCHANGED)
    for batch in _steps(pending, archives_per_step):
        rejected = zone.land_files(
            {name: path for name, path in source_files.items() if name in batch}
        )
        outcomes |= dict.fromkeys(batch, LANDED) | dict.fromkeys(rejected, DAMAGED)
        if landed := batch.difference(rejected):
            ledger.note(listing_df.filter(col("file_name").isin(landed)))
    return _create_file_name_lookup(spark, "outcome", outcomes)


def follow(
    zone: RawZone,
    table: Table,
    archives_per_step: int = ARCHIVES_PER_BATCH,
    keep_replaced: bool = True,
) -> DataFrame:
    """Run ``merging.reload_archives`` on archives whose recorded content or health has changed.

    Only their directories are listed, and landing identical content again triggers no reload. If an
    archive becomes damaged or empty, its rows are deleted, then reloaded once it is valid again. If
    its directory is missing, its rows are retained, since raw files often expire before table rows.
    Returns the ``file_name`` and observed ``status`` of each pending archive. An archive remains
    pending while its observed status differs from the recorded one. Run ``RawZone.verify`` first if
    other tools write to the zone.
    """
    spark = zone.spark
    # Fail fast if the store does not record landings, since changes would never be detected.
    StoreRegistry.holding(spark, [zone.root])
    ledger = Ledger(
        spark, files.join(table.folder, "followed"), _LOADED_ARCHIVES_SCHEMA
    )
    pending_df = materialize(ledger.lacking(zone.health.contents()))
    statuses: dict[str, str] = {}
    for batch in _steps(_collect_file_names(pending_df), archives_per_step):
        existing_names = [
            name for name in batch if files.exists(spark, zone.folder_for(name))
        ]
        batch_statuses = dict.fromkeys(batch, MISSING)
        if existing_names:
            batch_statuses |= _reload_archive_rows(
                zone, table, existing_names, keep_replaced
            )
            ledger.note(
                pending_df.drop("status").join(
                    _create_file_name_lookup(spark, "status", batch_statuses),
                    "file_name",
                )
            )
        statuses |= batch_statuses
    return _create_file_name_lookup(spark, "status", statuses)


def _reload_archive_rows(
    zone: RawZone, table: Table, archive_names: Sequence[str], keep_replaced: bool
) -> dict[str, str]:
    """Replace all rows from the given archives, including empty ones, and return their statuses."""

    def replace_rows(lines_df: DataFrame) -> None:
        merging.reload_archives(
            table, raw_zone.with_archive_hour(lines_df), archive_names, keep_replaced
        )

    source = IntactArchives(
        zone.spark, [files.literal(zone.folder_for(name)) for name in archive_names]
    )
    source.feed(replace_rows)
    return dict.fromkeys(archive_names, OK) | dict(source.report())


def _steps(archive_names: set[str], batch_size: int) -> Iterator[set[str]]:
    """Split archives into batches, oldest first, so that each batch touches few partitions."""
    if batch_size < 1:
        raise ValueError("A step needs at least one archive.")
    sorted_names = sorted(archive_names, key=archives.start_in_name)
    return (
        set(sorted_names[i : i + batch_size])
        for i in range(0, len(sorted_names), batch_size)
    )


def _collect_file_names(df: DataFrame) -> set[str]:
    """Collect file names to the driver. The result is bounded at one name per calendar hour."""
    return {name for (name,) in df.select("file_name").collect()}


def _create_file_name_lookup(
    spark: SparkSession, column: str, mapping: Mapping[str, str]
) -> DataFrame:
    arrays = [
        pa.array(list(values), pa.string())
        for values in (mapping.keys(), mapping.values())
    ]
    return spark.createDataFrame(pa.table(arrays, ["file_name", column]))
