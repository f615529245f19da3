"""The raw zone: unparsed archives, partitioned by delivery hour."""

import logging
import re
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    format_string,
    isnotnull,
    lit,
    make_date,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from eventlake.events import HOUR_KEYS
from eventlake.scratch import materialize
from eventlake.sources import archives, integrity
from eventlake.sources.health_record import HealthRecord
from eventlake.sources.integrity import DAMAGED, EMPTY, OK, ArchiveHealth
from eventlake.sources.stores import UnsupportedStoreError
from eventlake.sources.transfer import copy_archives
from eventlake.storage import files

_log = logging.getLogger(__name__)

# Month and day are zero-padded, the hour is not.
DAY_FOLDER = "year=%04d/month=%02d/day=%02d"
HOUR_FOLDER = DAY_FOLDER + "/hour=%d"
_HOUR_FOLDER = r"year=(\d+)/month=(\d+)/day=(\d+)/hour=(\d+)"
_IN_HOUR_FOLDER = _HOUR_FOLDER + "(?:/[^/]+)?$"

# Gzip is not splittable, so an hour with more than twice this many lines is landed as several
# files that can be read in parallel.
LINES_PER_FILE = 200_000


def hour_folder(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Build an hour partition's path relative to the zone's root."""
    return format_string(HOUR_FOLDER, year, month, day, hour)


def source_archive_name(path: Column) -> Column:
    """Derive a file's source archive name from its partition path, or else use its file name."""
    archive_path = regexp_replace(path, _IN_HOUR_FOLDER, "$1-$2-$3-$4.json.gz")
    return substring_index(archive_path, "/", -1)


def parse_source_archive_name(location: str) -> str:
    """Return a path's source archive name; the Python equivalent of ``source_archive_name``."""
    return files.base_name(re.sub(_IN_HOUR_FOLDER, r"\1-\2-\3-\4.json.gz", location))


def home(path: Column) -> Column:
    """Return an archive path that is stable across reloads: its hour partition or else the file."""
    decoded_path = url_decode(replace(path, lit("+"), lit("%2B")))
    normalized_path = regexp_replace(decoded_path, "^([^/]+):///", "$1:/")
    return regexp_replace(normalized_path, f"({_HOUR_FOLDER})/[^/]+$", "$1")


def home_of(location: str) -> str:
    """Return a listed file's stable archive path; the Python equivalent of ``home``."""
    return re.sub(f"({_HOUR_FOLDER})/[^/]+$", r"\1", location)


def root_of(location: str) -> str | None:
    """Return the root of the raw zone containing a file, or None if it is not in one."""
    match = re.search("/" + _IN_HOUR_FOLDER, location)
    return location[: match.start()] if match else None


def delivery_hour(path: Column) -> Column:
    """Return the start timestamp of the hour covered by a file's source archive."""
    return archives.archive_start(source_archive_name(path))


def with_archive_hour(lines: DataFrame) -> DataFrame:
    """Add an ``archive_hour`` column derived from each line's ``file_path``."""
    return lines.withColumn("archive_hour", delivery_hour(col("file_path")))


class RawZone:
    """The raw zone under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = files.qualify(spark, root)
        self.health = HealthRecord(spark, self.root)

    def pattern(self, day: date, hour: int | None = None) -> str:
        """Return the glob for a day partition, or for one of its hour partitions."""
        date_parts = (day.year, day.month, day.day)
        folder = (
            DAY_FOLDER % date_parts
            if hour is None
            else HOUR_FOLDER % (*date_parts, hour)
        )
        return files.join(files.literal(self.root), folder)

    def land(self, source: str, days: DataFrame | None = None) -> list[str]:
        """Copy the archives under ``source`` into the hour partitions given by their names.

        Executors stream each archive once, unchanged and regardless of size, and the result is
        logged in ``health``. ``days`` restricts the job to the dates in its ``archive_date``
        column. Files with other dates or invalid names are not opened, and duplicate names raise.
        Landing an hour again overwrites it, leaving no rows if the archive is empty. Damaged
        archives leave their partitions unchanged, and their names are returned.

        Spark then splits high-volume hours into files of ``LINES_PER_FILE`` lines, unless that
        would drop a BOM (U+FEFF). On stores that only Spark can access, all hours are copied this
        way without validation: a damaged archive fails the job, and an empty one is a no-op.
        """
        return self.land_files(list_archive_files(self.spark, source, days))

    def land_files(self, paths_by_name: Mapping[str, str]) -> list[str]:
        """Land selected archives from ``list_archive_files``; see ``land``."""
        max_lines = 2 * LINES_PER_FILE

        def can_publish(health: ArchiveHealth | Row) -> bool:
            skip_split = (health.line_count or 0) <= max_lines or health.has_mark
            return skip_split and health.status != DAMAGED

        try:
            with self._copied(paths_by_name, can_publish) as pending:
                self._land_lines(
                    [row.draft for row in pending if row.status != DAMAGED]
                )
        except UnsupportedStoreError as exc:
            _log.warning("%s Spark copies the lines instead, unchecked.", exc)
            self._land_lines(list(paths_by_name.values()))
            return []
        return sorted(row.file_name for row in pending if row.status == DAMAGED)

    def land_verbatim(self, source: str) -> None:
        """Land each archive byte for byte under its original name, regardless of its contents."""
        with self._copied(list_archive_files(self.spark, source), lambda _: True):
            pass

    def verify(self) -> DataFrame:
        """Decompress every gzip file in the zone, then record and return each archive's health."""
        partition_glob = files.join(
            files.literal(self.root), *[f"{key}=*" for key in HOUR_KEYS]
        )
        file_sizes = archives.list_file_sizes(
            self.spark, partition_glob, missing_ok=True
        )
        gzip_files = [file for file in file_sizes if file.endswith(".gz")]
        file_health_df = integrity.archive_health(self.spark, gzip_files)
        is_damaged = bool_or(col("status") == DAMAGED)
        is_non_empty = F.sum("file_size") > 0
        is_ok = is_non_empty & ~is_damaged
        health_df = materialize(
            file_health_df.groupBy(
                source_archive_name(col("location")).alias("file_name")
            ).agg(
                when(is_ok, OK)
                .when(is_damaged, DAMAGED)
                .otherwise(EMPTY)
                .alias("status"),
                F.sum("file_size").alias("file_size"),
                when(count("*") == 1, F.max("sha256")).alias("sha256"),
                *[
                    when(is_ok, F.sum(name)).alias(name)
                    for name in ("line_count", "byte_count")
                ],
                bool_or("has_mark").alias("has_mark"),
            )
        )
        self.health.add_verified(health_df)
        return health_df

    def folder_for(self, name: str) -> str:
        """Return the hour partition path for an archive name."""
        start = archives.start_in_name(name)
        return files.join(
            self.root, HOUR_FOLDER % (start.year, start.month, start.day, start.hour)
        )

    def scan(self, partition_glob: str = "", keep_marks: bool = True) -> DataFrame:
        """Read ``line`` and the four partition columns for a glob, e.g. ``year=2024/month=01/day=*``.

        Only matching partitions are listed and read; the result is empty if none match. Archives
        flagged in the health log and confirmed as damaged are skipped with a warning. If
        ``keep_marks`` is false, a BOM at the start of a file is stripped, as in the load jobs.
        """
        keys = [col(key).cast("int") for key in HOUR_KEYS]
        paths = files.glob_visible_paths(
            self.spark, files.join(files.literal(self.root), partition_glob)
        )
        text_df = self.spark.read.options(
            **{"basePath": self.root} if paths else {}
        ).text(paths)
        if not set(HOUR_KEYS) <= set(text_df.columns):
            text_df = self.spark.read.text([]).withColumns(
                dict.fromkeys(HOUR_KEYS, lit(None))
            )
        lines = text_df.select(col("value").alias("line"), *keys)
        name = archives.archive_name(make_date(*keys[:3]), keys[3])
        if damaged := self._confirmed_damage(text_df):
            _log.warning(
                "%s are damaged and are left out; fetch them again.", sorted(damaged)
            )
            lines = lines.filter(~name.isin(damaged))
        if not (bom_names := self.health.marked() if keep_marks else None):
            return lines
        bom_df = integrity.read_lines_with_bom(
            self.spark, _input_files_for_archives(bom_names, text_df)
        )
        bom_df = bom_df.select(
            "line", *hour_partition_keys(source_archive_name(col("location")))
        )
        return lines.filter(~name.isin(bom_names)).union(bom_df.select("line", *keys))

    def _confirmed_damage(self, text: DataFrame) -> set[str]:
        """Recheck the flagged archives that ``text`` reads and return the names of damaged ones."""
        if not (flagged := self.health.unfit()):
            return set()
        health_df = integrity.archive_health(
            self.spark, _input_files_for_archives(flagged, text)
        )
        damaged = (
            health_df.filter(col("status") == DAMAGED).select("location").collect()
        )
        return {parse_source_archive_name(location) for (location,) in damaged}

    @contextmanager
    def _copied(
        self,
        paths_by_name: Mapping[str, str],
        can_publish: Callable[[ArchiveHealth | Row], bool],
    ) -> Iterator[list[Row]]:
        """Publish archives that pass ``can_publish`` and yield the rest, staged until exit."""
        if not paths_by_name:
            yield []
            return
        staging_dir = files.join(self.root, f"_landing-{files.generate_unique_name()}")
        target_dirs = {
            location: self.folder_for(name) for name, location in paths_by_name.items()
        }
        try:
            results_df = copy_archives(
                self.spark, target_dirs, staging_dir, can_publish
            )
            unpublished = results_df.filter(isnotnull("draft")).collect()
            for row in filter(can_publish, unpublished):
                self._replace_parts(row.file_name, row.draft)
            pending = [row for row in unpublished if not can_publish(row)]
            yield pending
            rejected = [row.file_name for row in pending if row.status == DAMAGED]
            self.health.add(
                results_df.filter(~col("file_name").isin(rejected)).drop("draft")
            )
        finally:
            files.remove_working_folder(self.spark, staging_dir)

    def _replace_parts(self, name: str, staged_path: str) -> None:
        """Replace an hour partition's part files with a single staged archive."""
        folder = self.folder_for(name)
        empty_df = self.spark.range(0).withColumn("line", lit(""))
        writer = empty_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("id").text(folder)
        files.move(self.spark, staged_path, files.join(folder, name))

    def _land_lines(self, locations: Sequence[str]) -> None:
        """Overwrite these archives' hour partitions with files of up to ``LINES_PER_FILE`` lines."""
        if locations:
            (
                archives.read_balanced(self.spark, list(map(files.literal, locations)))
                .select("line", *hour_partition_keys(col("file_name")))
                .write.mode("overwrite")
                .options(
                    partitionOverwriteMode="dynamic", maxRecordsPerFile=LINES_PER_FILE
                )
                .partitionBy(*HOUR_KEYS)
                .text(self.root, compression="gzip")
            )


def hour_partition_keys(name: Column) -> list[Column]:
    """Derive the year, month, day and hour partition columns from an archive name."""
    parts = (
        name.substr(1, 4),
        name.substr(6, 2),
        name.substr(9, 2),
        archives.archive_hour(name),
    )
    return [part.alias(key) for part, key in zip(parts, HOUR_KEYS)]


def list_archive_files(
    spark: SparkSession, source: str, days: DataFrame | None = None
) -> dict[str, str]:
    """Map archive names to paths under ``source``, largest first, filtered to ``days`` if given."""
    all_files = [
        (files.base_name(file), file)
        for file in archives.list_file_sizes(spark, source)
    ]
    matches = [(name, file) for name, file in all_files if archives.start_in_name(name)]
    if days is not None:
        selected_days = set(_available_days(days, dict(matches)))
        matches = [(name, file) for name, file in matches if name[:10] in selected_days]
    if duplicates := [
        name for name, n in Counter(name for name, _ in matches).items() if n > 1
    ]:
        raise ValueError(
            f"Two files of the source have the same name, {min(duplicates)}."
        )
    return dict(matches)


def _input_files_for_archives(names: Collection[str], text: DataFrame) -> list[str]:
    return [
        file
        for file in files.list_input_files(text)
        if parse_source_archive_name(file) in names
    ]


def _available_days(days: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the dates in ``days``, as strings, that have an archive in ``names``."""
    days_df = days.select(col("archive_date").cast("string").alias("day"))
    available_df = days_df.filter(col("day").isin({name[:10] for name in names}))
    return [row.day for row in available_df.distinct().collect()]
