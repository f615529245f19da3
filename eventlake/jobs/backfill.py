"""Archive backfill that can resume after an interruption without losing or duplicating events."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode

from eventlake import events
from eventlake.sources import archives
from eventlake.sources.intact import IntactArchives
from eventlake.sources.raw_zone import source_archive_name, parse_source_archive_name
from eventlake.storage import files
from eventlake.storage.datasets import Dataset

FILES_PER_BATCH = 744


class Backfill:
    """Loads archives in batches into the curated dataset at ``destination``.

    Each batch writes its rows to its own staging directory, writes a manifest of the files it read,
    and then moves the staged data into the dataset. The manifest is the commit point: without it
    the staged data is ignored, and with it a restart completes the move. Each row includes its
    ``source_file``. Archives are identified by name, regardless of path; in the raw zone, the name
    comes from the hourly partition rather than the file names. Corrupt or empty archives remain
    pending, so a later run can load them once they have been downloaded again.
    """

    def __init__(self, spark: SparkSession, destination: str) -> None:
        self.spark = spark
        schema = events.build_curated_schema().add("source_file", "string")
        self.dataset = Dataset(spark, destination, schema, events.HOUR_KEYS)
        self._ledger = files.join(self.dataset.folder, "_backfill")

    def run(
        self,
        source: str,
        files_per_step: int = FILES_PER_BATCH,
        max_steps: int | None = None,
    ) -> int:
        """Load pending archives under ``source`` and return the number remaining."""
        self.dataset.check_writable()
        for manifest_path in self._records():
            self._move_in(manifest_path)
        loaded = self.finished_files()
        source_paths = files.list_input_files(archives.read_lines(self.spark, source))
        paths_by_archive = _group_by_archive(
            path
            for path in source_paths
            if parse_source_archive_name(path) not in loaded
        )
        pending = list(paths_by_archive)
        batches = [
            pending[i : i + files_per_step]
            for i in range(0, len(pending), files_per_step)
        ]
        for batch in batches[:max_steps]:
            self._move_in(self._stage({name: paths_by_archive[name] for name in batch}))
        return len(paths_by_archive.keys() - self.finished_files())

    def finished_files(self) -> set[str]:
        """Return the names of the archives that have been loaded."""
        manifests = [files.read_json(self.spark, path) for path in self._records()]
        return {name for manifest in manifests for name in manifest["files"]}

    def progress(self) -> DataFrame:
        """Return each loaded archive's row count and event time range in the dataset."""
        manifests_df = self.spark.read.json(
            [files.literal(path) for path in self._records()],
            schema="files array<string>",
            multiLine=True,
        )
        stats_df = (
            self.dataset.read()
            .groupBy(col("source_file").alias("file_name"))
            .agg(
                count("*").alias("events"),
                F.min("created_at").alias("first_event"),
                F.max("created_at").alias("last_event"),
            )
        )
        loaded_files_df = manifests_df.select(explode("files").alias("file_name"))
        return loaded_files_df.join(stats_df, "file_name", "left").fillna({"events": 0})

    def _stage(self, batch: Mapping[str, list[str]]) -> str:
        """Write a batch of archives to a staging directory and return its commit manifest path."""
        staging_dir = files.join(self._ledger, files.generate_unique_name())
        source_paths = [
            files.literal(path) for paths in batch.values() for path in paths
        ]
        source = IntactArchives(self.spark, source_paths)
        staging_dataset = Dataset(
            self.spark, staging_dir, self.dataset.schema, events.HOUR_KEYS
        )

        def write_to_staging(lines_df: DataFrame) -> None:
            with_source_df = lines_df.withColumn(
                "source_file", source_archive_name(col("file_path"))
            )
            staging_dataset.append(
                events.curate_lines(with_source_df, keep=["source_file"])
            )

        source.feed(write_to_staging)
        manifest_path = staging_dir + ".json"
        invalid_archives = dict(source.report())
        files.write_json(
            self.spark,
            manifest_path,
            {"files": sorted(batch.keys() - invalid_archives.keys())},
        )
        return manifest_path

    def _move_in(self, manifest_path: str) -> None:
        staging_dir = manifest_path.removesuffix(".json")
        partition_globs = [f"{key}=*" for key in events.HOUR_KEYS]
        pattern = files.join(files.literal(staging_dir), *partition_globs, "part-*")
        staged_paths = files.glob_paths(self.spark, pattern)
        target_paths = {
            path: self.dataset.folder + path.removeprefix(staging_dir)
            for path in staged_paths
        }
        files.move_all(self.spark, target_paths)

    def _records(self) -> list[str]:
        return files.glob_paths(self.spark, files.literal(self._ledger) + "/*.json")


def _group_by_archive(paths: Iterable[str]) -> dict[str, list[str]]:
    """Group paths by archive: either a single download or the part files of one hourly partition."""
    paths_by_archive: dict[str, list[str]] = {}
    for path in paths:
        paths_by_archive.setdefault(parse_source_archive_name(path), []).append(path)
    for name, archive_paths in paths_by_archive.items():
        if len({path.rpartition("/")[0] for path in archive_paths}) > 1:
            raise ValueError(f"Two files of the source have the same name, {name}.")
    return paths_by_archive
