"""Base classes for datasets and tables: appends, partition overwrites and recoverable rewrites."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake.session import settings
from eventlake.storage import files, partitions
from eventlake.storage.partitions import ROWS_PER_FILE, Partition

WRITE_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each output directory adds overhead, so even small writes should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


class PartitionedStore(ABC):
    """Parquet storage with one directory per partition. Concurrent writers are not supported."""

    spark: SparkSession
    folder: str

    @property
    @abstractmethod
    def partition_keys(self) -> Sequence[str]:
        """The partition column names."""

    @abstractmethod
    def partitions(self) -> list[Partition]:
        """List existing partitions without scanning any data."""

    @abstractmethod
    def read(self, partition_filter: Collection[Partition] | None = None) -> DataFrame:
        """Read all rows, or scan only the partitions in ``partition_filter``."""

    @abstractmethod
    def conform(self, rows: DataFrame) -> DataFrame:
        """Align ``rows`` to the stored schema by column name, raising if they are incompatible."""

    @abstractmethod
    def empty_partitions(self, target_partitions: Collection[Partition]) -> None:
        """Remove all rows from the given partitions."""

    @abstractmethod
    def _write(self, rows: DataFrame, overwrite: bool) -> None:
        """Write rows that already match the stored schema, without repartitioning."""

    def check_writable(self) -> None:
        """Raise if batch jobs must not write to this store."""

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the distinct partitions that ``rows`` belong to."""
        return list(partitions.count_rows_by_partition(rows, self._required_keys()))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` without modifying existing files."""
        self._load(rows, self.partition_keys, overwrite=False)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

        This load is idempotent. Note that even a single misplaced row overwrites its entire
        partition.
        """
        self._load(rows, self._required_keys(), overwrite=True)

    def rewrite(
        self,
        target_partitions: Collection[Partition],
        rows: DataFrame,
        step: str | None = None,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        """Replace the contents of ``target_partitions`` with ``rows``.

        Use this when ``rows`` are derived from the stored data and could not be recomputed after a
        partial write. They are first staged next to the data, then a journal entry is written. A
        failure before the entry is written changes nothing; after that, ``recover`` completes the
        rewrite. Call ``recover`` before reading the rows to modify. If given, ``step`` is an
        idempotency key: each step is applied only once.
        """
        if not self._is_due(target_partitions, step):
            return
        attempt_id = files.generate_unique_name()

        def stage_rows() -> dict:
            entry = self._stage(attempt_id, set(target_partitions), self.conform(rows))
            return entry | {"rows_per_file": rows_per_file}

        self._commit(attempt_id, step or attempt_id, stage_rows)

    def recover(self) -> None:
        """Replay any pending journal entries to complete an interrupted write."""
        for entry_path in self._pending():
            self._publish(entry_path)

    def has_applied(self, step: str) -> bool:
        """Return whether the write identified by ``step`` has completed."""
        return files.exists(self.spark, self._journal("done", _step_file_name(step)))

    def abandoned_folders(self) -> list[str]:
        """List orphaned staging directories left by failed or since-recovered writes.

        Call this only when no job is writing, or its staging directory would be listed too. Returns
        an empty list while an interrupted write is awaiting recovery.
        """
        staging_glob = files.literal(self._journal("rows")) + "/*"
        return [] if self._pending() else files.glob_paths(self.spark, staging_glob)

    def _required_keys(self) -> Sequence[str]:
        keys = self.partition_keys
        if not keys:
            raise ValueError(f"{self.folder} has no partitions.")
        return keys

    def _is_due(
        self, target_partitions: Collection[Partition], step: str | None
    ) -> bool:
        """Return whether a rewrite is needed. Raise if the store is unwritable or needs recovery."""
        self.check_writable()
        if self._pending():
            raise RuntimeError(
                f"{self.folder} has an unfinished rewrite; call recover() first."
            )
        return bool(target_partitions) and not (step and self.has_applied(step))

    def _load(self, rows: DataFrame, keys: Sequence[str], overwrite: bool) -> None:
        self.check_writable()
        self.recover()
        with settings(rows.sparkSession, WRITE_SETTINGS):
            self._write(partitions.spread(self.conform(rows), keys), overwrite)

    def _commit(
        self, attempt_id: str, step: str, stage_rows: Callable[[], dict]
    ) -> None:
        """Commit a write. ``stage_rows`` must stage the data and return its journal entry."""
        try:
            entry = stage_rows()
        except Exception:
            files.remove_working_folder(self.spark, self._journal("rows", attempt_id))
            raise
        entry_path = self._journal("pending", _step_file_name(step))
        files.write_json(self.spark, entry_path, entry)
        self._publish(entry_path)
        files.remove_working_folder(self.spark, self._journal("rows", attempt_id))

    def _stage(
        self, attempt_id: str, target_partitions: set[Partition], rows: DataFrame
    ) -> dict:
        """Stage the new rows, validate their partitions and return the journal entry."""
        with settings(rows.sparkSession, WRITE_SETTINGS):
            rows.write.parquet(self._journal("rows", attempt_id))
        row_counts = partitions.count_rows_by_partition(
            self._staged(attempt_id, rows.schema), self._required_keys()
        )
        return {
            "attempt": attempt_id,
            "schema": rows.schema.jsonValue(),
            "filled": list(row_counts.items()),
            "emptied": self._left_empty(target_partitions, set(row_counts)),
        }

    def _left_empty(
        self, target_partitions: set[Partition], staged_partitions: set[Partition]
    ) -> list[Partition]:
        """Return the target partitions that have no staged rows.

        Raises if this store cannot drop them, or if any staged rows fall outside the targets.
        """
        if unexpected_partitions := staged_partitions - target_partitions:
            raise ValueError(
                f"The new rows would also replace {unexpected_partitions}."
            )
        partitions_to_drop = target_partitions - staged_partitions
        if partitions_to_drop and not isinstance(self, DroppablePartitionStore):
            raise ValueError(f"The new rows would leave {partitions_to_drop} empty.")
        return list(partitions_to_drop)

    def _publish(self, entry_path: str) -> None:
        self._apply(files.read_json(self.spark, entry_path))
        files.move(
            self.spark, entry_path, self._journal("done", files.base_name(entry_path))
        )

    def _apply(self, entry: dict) -> None:
        row_counts = {tuple(values): count for values, count in entry["filled"]}
        if row_counts:
            staged_df = self._staged(
                entry["attempt"], StructType.fromJson(entry["schema"])
            )
            repartitioned_df = partitions.repartition_for_write(
                staged_df, self.partition_keys, row_counts, entry["rows_per_file"]
            )
            with settings(self.spark, WRITE_SETTINGS):
                self._write(self.conform(repartitioned_df), overwrite=True)
        if entry["emptied"]:
            self.drop_partitions([tuple(values) for values in entry["emptied"]])

    def _staged(self, attempt_id: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            files.literal(self._journal("rows", attempt_id))
        )

    def _pending(self) -> list[str]:
        return files.glob_paths(
            self.spark, files.literal(self._journal("pending")) + "/*.json"
        )

    def _journal(self, *names: str) -> str:
        return files.join(self.folder, "_journal", *names)


class DroppablePartitionStore(PartitionedStore):
    """A store that supports dropping partitions, which allows a rewrite to leave some empty."""

    @abstractmethod
    def drop_partitions(self, target_partitions: Collection[Partition]) -> None:
        """Drop the given partitions and all their rows."""

    def empty_partitions(self, target_partitions: Collection[Partition]) -> None:
        self.drop_partitions(target_partitions)


def write_options() -> dict[str, str]:
    """Return per-write options, to avoid relying on session config that other code may change."""
    return {
        "partitionOverwriteMode": "dynamic",
        # Hadoop commits all task output in the directory for the current attempt ID, which defaults
        # to 0. Use a random ID to avoid committing leftover output from a killed job.
        "mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31),
    }


def _step_file_name(step: str) -> str:
    return quote(step, safe="") + ".json"
