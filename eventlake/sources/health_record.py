"""Health check log for the archives in a raw zone."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from eventlake.operators.ranking import get_latest_rows
from eventlake.sources.integrity import DAMAGED, HEALTH_COLUMNS, OK
from eventlake.storage import files
from eventlake.storage.datasets import Dataset

FOLDER = "_health"

_SCHEMA = f"file_name string, {HEALTH_COLUMNS}, checked_at timestamp, is_repeat boolean, is_odd boolean"


class HealthRecord:
    """Append-only log under the zone's root, with one entry per archive landing or verification.

    Readers only use it as a hint for which files to inspect, so a stale entry costs time but does
    not lose data. Entries for damaged, empty or BOM-containing archives have their own partition;
    if it does not exist, looking them up triggers no Spark job.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._entries = Dataset(spark, files.join(root, FOLDER), _SCHEMA, ["is_odd"])
        self.folder, self.schema = self._entries.folder, self._entries.schema

    def add(self, health_df: DataFrame) -> None:
        """Append each ``file_name`` and its ``integrity.ArchiveHealth`` with the current time."""
        is_anomalous = (col("status") != OK) | col("has_mark")
        checked_at = lit(datetime.now(UTC))
        self._entries.append(
            health_df.withColumns({"checked_at": checked_at, "is_odd": is_anomalous})
        )

    def add_verified(self, health_df: DataFrame) -> None:
        """Append verification results, setting ``is_repeat`` where the status is unchanged."""
        current_df = self.current().select(
            "file_name", "status", lit(True).alias("is_repeat")
        )
        self.add(health_df.join(current_df, ["file_name", "status"], "left"))

    @staticmethod
    def arrivals(entries_df: DataFrame) -> DataFrame:
        """Filter entries read from ``folder`` to those where an archive landed OK or became OK."""
        return entries_df.filter((col("status") == OK) & isnull("is_repeat"))

    def history(self) -> DataFrame:
        """Return all entries with their ``checked_at`` timestamps."""
        return self._entries.read().drop("is_repeat", "is_odd")

    def current(self) -> DataFrame:
        """Return the latest entry for each archive."""
        return get_latest_rows(self.history(), ["file_name"], "checked_at")

    def contents(self) -> DataFrame:
        """Return each archive's content fingerprint: ``status``, ``file_size`` and ``sha256``.

        These change only when the archive does. An hour split into part files keeps the values
        recorded at landing for as long as it remains intact.
        """
        relevant_df = self._entries.read().filter(
            isnull("is_repeat") | isnotnull("sha256")
        )
        latest_df = get_latest_rows(relevant_df, ["file_name"], "checked_at")
        return latest_df.select("file_name", "status", "file_size", "sha256")

    def damaged(self) -> set[str]:
        """Return the names of archives whose latest status is damaged."""
        return self._odd_names(col("status") == DAMAGED)

    def unfit(self) -> set[str]:
        """Return the names of archives whose latest status is damaged or empty."""
        return self._odd_names(col("status") != OK)

    def marked(self) -> set[str]:
        """Return the names of archives with a line that starts with a BOM (U+FEFF)."""
        return self._odd_names(col("has_mark"))

    def _odd_names(self, condition: Column) -> set[str]:
        if ("true",) not in self._entries.partitions():
            return set()
        return {
            name
            for (name,) in self.current()
            .filter(condition)
            .select("file_name")
            .collect()
        }
