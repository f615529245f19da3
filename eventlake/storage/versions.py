"""Table versioning with rollback and time travel."""

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from eventlake.storage import files
from eventlake.storage.datasets import Dataset
from eventlake.storage.partitions import Partition, partition_filter
from eventlake.storage.tables import Table

CURRENT = "current"
KEPT = "kept"
RECLAIMABLE = "reclaimable"

_HISTORY = "history"


class VersionedTable:
    """A table that backs up partitions before each load replaces them.

    The underlying table always holds the latest version, so regular queries are unaffected by
    versioning. History stores one copy of each replaced partition until it expires, and is complete
    only if all writes go through this class. Version 0 is the state of the table before the first
    versioned write.
    """

    def __init__(self, table: Table) -> None:
        self.table = table
        self._spark = table.spark
        self._history = files.join(table.folder, _HISTORY)

    @property
    def version(self) -> int:
        """The latest version number."""
        return len(
            files.glob_paths(self._spark, files.literal(self._history) + "/*.json")
        )

    @property
    def oldest(self) -> int:
        """The oldest unexpired version number."""
        markers = files.glob_paths(
            self._spark, files.literal(self._history) + "/oldest/*.json"
        )
        return files.read_json(self._spark, markers[-1]) if markers else 0

    def load(self, rows: DataFrame) -> int:
        """Overwrite the partitions present in ``rows`` and return the new version number.

        Rows are computed and written once, and replaced files are moved to the history without
        being read. A load that fails before its rows are staged does not create a version.
        """
        self.table.recover()
        return self._swap(None, rows)

    def begin(self) -> Callable[[Collection[Partition]], None]:
        """Start a version that spans multiple writes, so a single ``undo`` rolls them all back.

        Before each write, call the returned function with the partitions it will replace or drop.
        """
        self.table.recover()
        version = self.version + 1
        manifest = {"copy": files.generate_unique_name(), "partitions": []}
        files.write_json(self._spark, self._record(version), manifest)
        backup, backed_up = self._replaced_by(version)

        def back_up_partitions(partitions: Collection[Partition]) -> None:
            if self.version != version:
                raise RuntimeError(
                    f"{self.table.name} has gone on from version {version}."
                )
            if not (pending := set(partitions) - backed_up):
                return
            if pending & set(self.table.partitions()):
                backup.append(self.table.read(pending))
            step_path = files.join(
                self._steps(version), f"{files.generate_unique_name()}.json"
            )
            files.write_json(self._spark, step_path, list(pending))
            backed_up.update(pending)

        return back_up_partitions

    def restore(self, version: int) -> int:
        """Restore an earlier version as a new version, and return the new version number."""
        self.table.recover()
        backup_dfs, changed = self._displaced_since(version)
        return self._swap(changed, _union_by_name([self.table.read([]), *backup_dfs]))

    def undo(self) -> int:
        """Roll back the latest version by restoring the previous one."""
        return self.restore(self.version - 1)

    def read(self, version: int) -> DataFrame:
        """Read the table as of ``version``, using the current schema."""
        backup_dfs, changed = self._displaced_since(version)
        if not changed:
            return self.table.read()
        return _union_by_name(
            [self.table.read(set(self.table.partitions()) - changed), *backup_dfs]
        )

    def changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return the net row changes between two versions, for consumers that replicate the table.

        Each distinct row whose count differs appears once, with ``change`` (``inserted`` or
        ``deleted``) and ``copies`` (the difference). Only partitions replaced in between are read.
        """
        before_df = self.read(from_version).withColumn("_net", lit(-1))
        after_df = self.read(to_version).withColumn("_net", lit(1))
        versions = range(
            min(from_version, to_version) + 1, max(from_version, to_version) + 1
        )
        replaced = {
            partition
            for version in versions
            for partition in self._replaced_by(version)[1]
        }
        columns = self.table.schema.names
        net_change = col("_net")
        return (
            before_df.unionByName(after_df)
            .filter(partition_filter(self.table.partition_keys, replaced))
            .groupBy(*columns)
            .agg(F.sum(net_change).alias("_net"))
            .filter(net_change != 0)
            .select(
                *columns,
                when(net_change > 0, "inserted").otherwise("deleted").alias("change"),
                F.abs(net_change).alias("copies"),
            )
        )

    def expire(self, keep: int) -> int:
        """Expire all but the latest ``keep`` versions and return the oldest retained version.

        Expired versions cannot be read or restored, even if a later call passes a larger ``keep``.
        Expiration writes a single marker file, so it is atomic. Data files are not touched:
        ``reclaimable_folders`` lists what an operator can delete afterwards.
        """
        if keep < 1:
            raise ValueError(
                "The newest version is the table itself, so keep at least one."
            )
        self.table.recover()
        if (oldest := self.version - keep + 1) > self.oldest:
            marker_path = files.join(self._history, "oldest", f"{oldest:08d}.json")
            files.write_json(self._spark, marker_path, oldest)
        return self.oldest

    def reclaimable_folders(self) -> list[str]:
        """List the folders that no retained version references, based only on persisted state.

        They contain expired history, retired files and orphan files from failed writes. They can be
        deleted in any order, or partially. Call this only when no job is writing to the table.
        """
        expired = [backup.folder for backup in self._copies()[RECLAIMABLE]]
        return sorted(
            [*expired, *self.table.retired_folders(), *self.table.abandoned_folders()]
        )

    def usage(self) -> DataFrame:
        """Return ``rows``, ``files`` and ``bytes`` per partition for the table and its history.

        ``state`` is ``current``, ``kept`` (retained for an earlier version) or ``reclaimable``. No
        data columns are read.
        """
        keys = self.table.partition_keys
        current = Dataset(
            self._spark, self.table.data_location, self.table.schema, keys
        )
        metadata_columns = "_metadata.file_path", "_metadata.file_size"
        metadata_dfs = [
            dataset.read().select(*keys, lit(state).alias("state"), *metadata_columns)
            for state, datasets in {CURRENT: [current], **self._copies()}.items()
            for dataset in datasets
        ]
        per_file_df = (
            _union_by_name(metadata_dfs)
            .groupBy(*keys, "state", "file_path", "file_size")
            .count()
        )
        return per_file_df.groupBy(*keys, "state").agg(
            F.sum("count").alias("rows"),
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
        )

    def _copies(self) -> dict[str, list[Dataset]]:
        """Group the backup datasets by whether a retained version references them."""
        retained = range(self.oldest + 1, self.version + 1)
        referenced = {
            files.read_json(self._spark, self._record(version))["copy"]
            for version in retained
        }
        pattern = files.join(files.literal(self._history), "*", "*=*")
        existing = {
            path.split("/")[-2] for path in files.glob_paths(self._spark, pattern)
        }
        by_state = {KEPT: existing & referenced, RECLAIMABLE: existing - referenced}
        return {
            state: list(map(self._copy, sorted(names)))
            for state, names in by_state.items()
        }

    def _swap(
        self, changed_partitions: Collection[Partition] | None, rows: DataFrame
    ) -> int:
        version = self.version + 1
        self.table.swap_on_record(changed_partitions, rows, _record_path(version))
        return version

    def _displaced_since(self, version: int) -> tuple[list[DataFrame], set[Partition]]:
        """Return the rows as of ``version`` for partitions changed since, and those partitions."""
        latest = self.version
        if not 0 <= version <= latest:
            raise LookupError(f"{self.table.name} has no version {version}.")
        if version < self.oldest:
            raise LookupError(f"Version {version} of {self.table.name} has expired.")
        backup_dfs, changed = [], set()
        unmoved_df = self.table.rows_being_replaced(_record_path(latest))
        for later_version in range(version + 1, latest + 1):
            backup, replaced = self._replaced_by(later_version)
            backup_dfs.append(backup.read(replaced - changed))
            if later_version == latest and unmoved_df is not None:
                backup_dfs.append(
                    unmoved_df.filter(
                        partition_filter(backup.partition_keys, replaced - changed)
                    )
                )
            changed |= replaced
        return backup_dfs, changed

    def _replaced_by(self, version: int) -> tuple[Dataset, set[Partition]]:
        """Return the backup dataset for ``version`` and the partitions that version replaced."""
        manifest = files.read_json(self._spark, self._record(version))
        replaced = manifest["partitions"]
        for step_path in files.glob_paths(
            self._spark, files.literal(self._steps(version)) + "/*.json"
        ):
            replaced += files.read_json(self._spark, step_path)
        return self._copy(manifest["copy"]), set(map(tuple, replaced))

    def _copy(self, name: str) -> Dataset:
        folder = files.join(self._history, name)
        return Dataset(
            self._spark, folder, self.table.schema, self.table.partition_keys
        )

    def _record(self, version: int) -> str:
        return files.join(self.table.folder, _record_path(version))

    def _steps(self, version: int) -> str:
        return files.join(self._history, f"{version:08d}-steps")


def _record_path(version: int) -> str:
    return files.join(_HISTORY, f"{version:08d}.json")


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)
