"""Table loads that track partition lineage so that an archive's rows can be removed later.

Each load records the source archives of each partition in a sidecar dataset, adding no columns to
the table. Loads overwrite whole partitions, so a partition's latest entries list all its sources.
"""

import logging
from collections.abc import Callable, Collection
from contextlib import nullcontext

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, lit, xxhash64

from eventlake.operators.joins import lookup
from eventlake.scratch import cached, materialize
from eventlake.sources import archives, raw_zone
from eventlake.sources.intact import IntactArchives
from eventlake.storage import files, partitions
from eventlake.storage.datasets import Dataset
from eventlake.storage.partitions import Partition
from eventlake.storage.tables import Table

_log = logging.getLogger(__name__)

_LINEAGE_SCHEMA = (
    "partition array<string>, home string, checksum decimal(29), load bigint"
)


class LineageTrackedTable:
    """A table wrapper that records the source archives of each partition.

    ``transform`` converts raw lines to table rows and must preserve ``file_path``.
    ``before_change`` is called with the partitions about to be overwritten or dropped.
    """

    def __init__(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        before_change: Callable[[Collection[Partition]], None] | None = None,
    ) -> None:
        self.table = table
        self._to_rows = transform
        self._before_change = before_change
        self._notes = Dataset(
            table.spark,
            files.join(table.folder, "provenance"),
            _LINEAGE_SCHEMA,
            ["load"],
        )

    def load(self, source: IntactArchives) -> None:
        """Overwrite partitions from the intact archives, then ``withdraw`` the invalid archives.

        To prevent data loss, an invalid archive's own hour is not overwritten by out-of-hour events
        from neighbouring archives if it was loaded from another source, such as an earlier
        download. Rerun an interrupted load to complete it.

        If the caller has already cached the rows, that cache is reused and not unpersisted.
        """

        def overwrite_hours(lines: DataFrame) -> None:
            df = self._to_rows(lines)
            is_cached = df.storageLevel != StorageLevel.NONE
            if protected := self._held_from_elsewhere(source.unfit):
                df = df.filter(
                    ~partitions.partition_filter(self.table.partition_keys, protected)
                )
            self._replace(df, is_cached)

        source.feed(overwrite_hours)
        self.withdraw(source.unfit)

    def withdraw(self, locations: Collection[str]) -> list[Partition]:
        """Remove rows loaded from the archives at ``locations`` and return the changed partitions.

        Each affected partition is rebuilt from its remaining source archives, or dropped. That
        would lose rows if one of those archives is missing, or revert changes made by another job
        since the load. Such partitions are skipped with a warning to repair them.
        """
        if not (stale := self._filled_from(locations)):
            return []
        sources_df = materialize(
            lookup(self.sources(), self._listed(stale), ["partition"], "semi")
        )
        remaining = {
            location for (location,) in sources_df.select("home").distinct().collect()
        } - set(locations)
        missing = {
            location
            for location in remaining
            if not files.exists(self.table.spark, location)
        }
        if skipped := (stale & self._filled_from(missing)) | self._changed_since(
            sources_df, stale
        ):
            _log.warning(
                "Repair %s: %s hold rows of unfit archives.", self.table.name, skipped
            )
            stale -= skipped
        sources_df = lookup(
            sources_df, self._listed(stale), ["partition"], "semi"
        ).drop("checksum")
        if self._before_change:
            self._before_change(stale)

        def rebuild_partitions(lines: DataFrame) -> None:
            df = self._to_rows(lines)
            tagged_df = df.select("*", self._partition(), _source_location())
            self._replace(
                lookup(tagged_df, sources_df, sources_df.columns, "semi").select(
                    df.columns
                )
            )

        last_load_id = self._last_load()
        IntactArchives(
            self.table.spark, list(map(files.literal, remaining - missing))
        ).feed(rebuild_partitions)
        rebuilt = self._partitions_in(
            self._notes.read().filter(col("load") > last_load_id)
        )
        self.table.drop_partitions(stale - rebuilt)
        self._note(self._listed(stale - rebuilt))
        return list(stale)

    def sources(self) -> DataFrame:
        """Return current lineage: ``partition``, archive location (``home``) and ``checksum``."""
        lineage_df = self._notes.read()
        latest_loads_df = lineage_df.groupBy("partition").agg(
            F.max("load").alias("load")
        )
        current_df = lookup(
            lineage_df, latest_loads_df, latest_loads_df.columns, "semi"
        )
        return current_df.filter(isnotnull("home")).drop("load")

    def _replace(self, df: DataFrame, is_cached: bool = False) -> None:
        with nullcontext() if is_cached else cached(df):
            if self._before_change:
                self._before_change(self.table.partitions_of(df))
            self.table.overwrite_partitions(df.drop("file_path"))
            checksums_df = df.groupBy("file_path", *self.table.partition_keys).agg(
                _checksum(df)
            )
            self._note(
                checksums_df.select(self._partition(), _source_location(), "checksum")
            )

    def _note(self, lineage_df: DataFrame) -> None:
        self._notes.append(
            lineage_df.withColumn("load", lit(self._last_load() + 1).cast("bigint"))
        )

    def _last_load(self) -> int:
        return max((int(load_id) for (load_id,) in self._notes.partitions()), default=0)

    def _filled_from(self, locations: Collection[str]) -> set[Partition]:
        if not locations:
            return set()
        recorded = self._partitions_in(
            self.sources().filter(col("home").isin(*locations))
        )
        return recorded & set(self.table.partitions())

    def _changed_since(
        self, sources_df: DataFrame, selected: Collection[Partition]
    ) -> set[Partition]:
        """Return the ``selected`` partitions whose checksums differ from those recorded at load."""
        template_df = self._to_rows(archives.read_lines(self.table.spark, []))
        actual_checksums = (
            self.table.read(selected)
            .groupBy(self._partition())
            .agg(_checksum(template_df))
        )
        recorded_checksums = sources_df.groupBy("partition").agg(F.sum("checksum"))
        return self._partitions_in(actual_checksums.subtract(recorded_checksums))

    def _held_from_elsewhere(self, locations: Collection[str]) -> set[Partition]:
        start_times = {
            archives.start_in_name(raw_zone.parse_source_archive_name(location))
            for location in locations
        }
        keys = self.table.partition_keys
        archive_partitions = {
            tuple(str(getattr(start, key, None)) for key in keys)
            for start in start_times - {None}
        }
        if not archive_partitions:
            return set()
        return (archive_partitions & set(self.table.partitions())) - self._filled_from(
            locations
        )

    def _partition(self) -> Column:
        return array(*partitions.partition_columns(self.table.partition_keys)).alias(
            "partition"
        )

    def _partitions_in(self, df: DataFrame) -> set[Partition]:
        return {
            tuple(values) for (values,) in df.select("partition").distinct().collect()
        }

    def _listed(self, selected: Collection[Partition]) -> DataFrame:
        values = pa.array(list(selected), pa.list_(pa.string()))
        return self.table.spark.createDataFrame(pa.table({"partition": values}))


def _checksum(df: DataFrame) -> Column:
    row_hash = xxhash64(*[name for name in df.columns if name != "file_path"])
    return F.sum(row_hash.cast("decimal(19)")).alias("checksum")


def _source_location() -> Column:
    return raw_zone.home(col("file_path")).alias("home")
