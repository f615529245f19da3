"""Read a source's valid archives, skipping and reporting damaged or empty ones."""

import logging
from collections.abc import Callable, Sequence
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake.sources import archives, integrity
from eventlake.sources.raw_zone import (
    RawZone,
    parse_source_archive_name,
    home_of,
    root_of,
)
from eventlake.storage import files

_log = logging.getLogger(__name__)

Result = TypeVar("Result")


class IntactArchives:
    """Reader for the files under ``source`` that skips damaged or empty archives.

    ``unfit`` maps each skipped archive's path (its raw zone hour partition, or else the file) to
    its status, and a warning is logged for each. Empty files are detected from the listing. Damaged
    files are looked up in the zone's health log and confirmed by decompressing them. Unrecorded
    corruption is detected during ``feed``.
    """

    def __init__(
        self, spark: SparkSession, source: str | Sequence[str], missing_ok: bool = False
    ) -> None:
        self.spark = spark
        self.unfit: dict[str, str] = {}
        self._all_lines = archives.read_lines(spark, source, missing_ok)
        self._sizes = archives.list_file_sizes(spark, source, missing_ok)
        gzip_files = [location for location in self._sizes if location.endswith(".gz")]
        self._packed = [location for location in gzip_files if self._sizes[location]]
        for archive_path in set(map(home_of, gzip_files)) - set(
            map(home_of, self._packed)
        ):
            self._set_aside(archive_path, integrity.EMPTY)
        roots = set(map(root_of, self._packed)) - {None}
        flagged = {
            (root, name)
            for root in roots
            for name in RawZone(spark, root).health.unfit()
        }
        self._inspect(
            [
                file
                for file in self._packed
                if (root_of(file), parse_source_archive_name(file)) in flagged
            ]
        )

    def feed(self, consumer: Callable[[DataFrame], Result]) -> Result:
        """Call ``consumer`` with the lines, in the format returned by ``archives.read_balanced``.

        On a file read error, all files are checked and the call is retried once without the damaged
        ones. Like Spark's writes, ``consumer`` must therefore leave no partial output on failure.
        """
        try:
            return consumer(self._lines())
        except (Py4JJavaError, PySparkException) as exc:
            if "FAILED_READ_FILE" not in str(exc) or not self._inspect(self._packed):
                raise
        return consumer(self._lines())

    def report(self) -> list[tuple[str, str]]:
        """Return the name and status of each skipped archive."""
        return sorted(
            (parse_source_archive_name(path), status)
            for path, status in self.unfit.items()
        )

    def _lines(self) -> DataFrame:
        if not self.unfit:
            return archives.repartition_large_files(self._all_lines)
        valid_files = [
            location for location in self._sizes if home_of(location) not in self.unfit
        ]
        return archives.read_balanced(self.spark, list(map(files.literal, valid_files)))

    def _inspect(self, locations: Sequence[str]) -> bool:
        """Check the given files, exclude the damaged ones and return whether any were found."""
        files_to_check = [
            location for location in locations if home_of(location) not in self.unfit
        ]
        if not files_to_check:
            return False
        health_df = integrity.archive_health(self.spark, files_to_check)
        damaged = (
            health_df.filter(col("status") == integrity.DAMAGED)
            .select("location")
            .collect()
        )
        for archive_path in {home_of(location) for (location,) in damaged}:
            self._set_aside(archive_path, integrity.DAMAGED)
        return bool(damaged)

    def _set_aside(self, archive_path: str, status: str) -> None:
        self.unfit[archive_path] = status
        _log.warning("%s is %s and is left out; fetch it again.", archive_path, status)
