"""Recover provisional events from truncated archives until they are downloaded again.

Regular loads skip corrupt archives, so an interrupted download leaves a one-hour gap even if it was
nearly complete. This job stores the recoverable events in a separate dataset, which reports can
union with the curated events. These rows are never verified against the archive's checksum, which
is in the missing trailer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, floor, regexp_replace, when
from pyspark.sql.types import StructType

from eventlake import events
from eventlake.operators.joins import lookup
from eventlake.session import get_shuffle_partitions
from eventlake.sources import integrity, raw_zone
from eventlake.sources.raw_zone import RawZone
from eventlake.storage import files
from eventlake.storage.datasets import Dataset

LINES_PER_RUN = 1_024

_ARCHIVE_KEYS = ["file_name", "sha256"]
_LINEAGE_SCHEMA = "line_no bigint, file_name string, sha256 string"


class RecoveredEventStore:
    """Events from the complete lines of a raw zone's truncated archives, stored under ``folder``.

    The store is append-only and partitioned by archive name and SHA-256. Reads include only the
    archives that the zone's health record still marks as damaged, so events are hidden as soon as
    their archive lands again and are never double-counted with those from regular loads.
    """

    def __init__(self, zone: RawZone, folder: str) -> None:
        self.zone = zone
        schema = StructType(
            [*events.build_curated_schema(), *StructType.fromDDL(_LINEAGE_SCHEMA)]
        )
        self._records = Dataset(zone.spark, folder, schema, _ARCHIVE_KEYS)

    def run(self) -> None:
        """Atomically recover events from the corrupt archives that have none stored yet.

        An interrupted run is safe to retry. Hours split across multiple files are skipped.
        """
        spark = self.zone.spark
        self._records.recover()
        pending = set(map(tuple, self._damaged().collect())) - set(
            self._records.partitions()
        )
        candidates = [
            files.join(self.zone.folder_for(name), name)
            for name in sorted(dict(pending))
        ]
        if not (
            locations := [
                location for location in candidates if files.exists(spark, location)
            ]
        ):
            return
        name = raw_zone.source_archive_name(col("location"))
        lines = integrity.salvage_truncated_lines(spark, locations).withColumn(
            "file_name", name
        )
        # Skip files whose hash is not in the health record, or every run would append them again.
        lines = lines.filter(
            concat(*_ARCHIVE_KEYS).isin([name + (sha or "") for name, sha in pending])
        )
        # A single task decompresses each archive, so repartition to parse it in parallel.
        chunk_id = floor(col("line_no") / LINES_PER_RUN)
        repartitioned_df = lines.repartition(
            get_shuffle_partitions(spark), "file_name", chunk_id
        )
        without_bom = regexp_replace("line", "\\A\ufeff", "")
        line = when(col("line_no") == 1, without_bom).otherwise(col("line"))
        records = events.curate_lines(
            repartitioned_df.withColumn("line", line), keep=["line_no", *_ARCHIVE_KEYS]
        )
        self._records.append_once(records, files.generate_unique_name())

    def read(self) -> DataFrame:
        """Return curated records of currently corrupt archives, with file name and line number."""
        return self._records.read(list(map(tuple, self._damaged().collect()))).drop(
            "sha256"
        )

    def report(self) -> DataFrame:
        """Return the recovered ``events`` count and ``last`` event time per corrupt archive."""
        aggregations = count("*").alias("events"), F.max("created_at").alias("last")
        stats_df = self.read().groupBy("file_name").agg(*aggregations)
        corrupt_df = self._damaged().select("file_name")
        return lookup(corrupt_df, stats_df, ["file_name"], "left").fillna({"events": 0})

    def _damaged(self) -> DataFrame:
        health_df = self.zone.health.contents()
        return health_df.filter(col("status") == integrity.DAMAGED).select(
            *_ARCHIVE_KEYS
        )
