"""A partitioned Parquet dataset accessed by path, without a catalog entry."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlake.storage import columns, files, partitions
from eventlake.storage.base import PartitionedStore, write_options
from eventlake.storage.partitions import Partition


class Dataset(PartitionedStore):
    """A Parquet dataset stored under ``folder``.

    Reads use the declared schema. This preserves partition column types, which Spark would
    otherwise infer from directory names, and lets a dataset with no files be read as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
    ) -> None:
        self.spark = spark
        self.folder = files.qualify(spark, folder)
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self._keys = tuple(keys)

    @property
    def partition_keys(self) -> Sequence[str]:
        return self._keys

    def partitions(self) -> list[Partition]:
        partition_globs = [f"{key}=*" for key in self._required_keys()]
        partition_paths = files.glob_paths(
            self.spark, files.join(files.literal(self.folder), *partition_globs)
        )
        return [
            partitions.parse_partition_path(self._keys, path)
            for path in partition_paths
        ]

    def read(self, partition_filter: Collection[Partition] | None = None) -> DataFrame:
        paths = (
            [self.folder]
            if partition_filter is None
            else [self._folder_of(partition) for partition in partition_filter]
        )
        existing_paths = [
            files.literal(path) for path in paths if files.exists(self.spark, path)
        ]
        reader = self.spark.read.schema(self.schema)
        if existing_paths:
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*existing_paths).select(self.schema.names)

    def is_streamed(self) -> bool:
        """Return whether a streaming file sink log exists. If so, readers see only logged files."""
        return files.exists(self.spark, files.join(self.folder, "_spark_metadata"))

    def check_writable(self) -> None:
        if self.is_streamed():
            raise ValueError(
                f"A stream writes to {self.folder}; readers would miss what a batch job changes."
                " Copy its rows to a table with migrate and maintain them there."
            )

    def conform(self, rows: DataFrame) -> DataFrame:
        if unknown_columns := columns.merge_schemas_or_raise(
            self.schema, rows.schema, self._keys
        ).added:
            raise columns.SchemaConflictError(f"unknown columns {unknown_columns}")
        return rows.to(self.schema)

    def append_once(self, rows: DataFrame, step: str) -> None:
        """Append ``rows`` exactly once, using ``step`` as the idempotency key.

        Files are staged in their final layout and moved into place after a journal entry is
        written. A failure before the entry is written appends nothing; after that, ``recover`` or
        the next write moves the remaining files.
        """
        self.check_writable()
        self.recover()
        if self.has_applied(step):
            return
        attempt_id = files.generate_unique_name()
        staging_dataset = Dataset(
            self.spark, self._journal("rows", attempt_id), self.schema, self._keys
        )

        def stage_rows() -> dict:
            staging_dataset.append(rows)
            return {"appended": attempt_id}

        self._commit(attempt_id, step, stage_rows)

    def empty_partitions(self, target_partitions: Collection[Partition]) -> None:
        """Truncate the given partitions by overwriting each with a single empty Parquet file."""
        self.check_writable()
        empty_df = self.read([]).drop(*self._keys)
        for partition in target_partitions:
            empty_df.write.parquet(self._folder_of(partition), mode="overwrite")

    def _write(self, rows: DataFrame, overwrite: bool) -> None:
        writer = rows.write.options(**write_options()).partitionBy(*self._keys)
        writer.parquet(self.folder, mode="overwrite" if overwrite else "append")

    def _apply(self, entry: dict) -> None:
        if "appended" not in entry:
            super()._apply(entry)
            return
        staging_dir = self._journal("rows", entry["appended"])
        partition_globs = [f"{key}=*" for key in self._keys]
        part_files = files.glob_paths(
            self.spark,
            files.join(files.literal(staging_dir), *partition_globs, "part-*"),
        )
        targets = {
            path: self.folder + path.removeprefix(staging_dir) for path in part_files
        }
        files.move_all(self.spark, targets)

    def _folder_of(self, partition: Partition) -> str:
        return files.join(
            self.folder, partitions.format_partition_path(self._keys, partition)
        )
