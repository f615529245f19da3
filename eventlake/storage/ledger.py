"""Track processed items so that incremental jobs handle only new or changed ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventlake.operators.joins import lookup
from eventlake.operators.ranking import get_latest_rows
from eventlake.storage import files
from eventlake.storage.datasets import Dataset

STEPS_PER_SUMMARY = 24


class Ledger:
    """A log of each item's last processed state, keyed by the first of ``columns``.

    Each step appends a partition of entries. A full snapshot is written every ``STEPS_PER_SUMMARY``
    steps, so reads scan at most that many partitions regardless of the ledger's age. Concurrent
    writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str, columns: str) -> None:
        self._notes = Dataset(spark, folder, f"{columns}, step bigint", ["step"])
        self._columns = self._notes.schema.names[:-1]
        self._key = self._columns[:1]

    def current(self) -> DataFrame:
        """Return the latest entry for each item."""
        last_step = self._last_step()
        recent_partitions = [
            (str(step),)
            for step in range(last_step - last_step % STEPS_PER_SUMMARY, last_step + 1)
        ]
        return get_latest_rows(
            self._notes.read(recent_partitions), self._key, "step"
        ).drop("step")

    def lacking(self, items_df: DataFrame) -> DataFrame:
        """Return items that are new or differ from their recorded state, using null-safe equality."""
        return lookup(items_df, self.current(), self._columns, "left_anti")

    def note(self, items_df: DataFrame) -> None:
        """Atomically record items as processed. Call this only after processing has finished."""
        step = self._last_step() + 1
        entries_df = items_df.select(self._columns)
        if step % STEPS_PER_SUMMARY == 0:
            unchanged_df = lookup(
                self.current(), entries_df.select(self._key), self._key, "left_anti"
            )
            entries_df = entries_df.union(unchanged_df)
        step_entries_df = entries_df.withColumn("step", lit(step).cast("bigint"))
        self._notes.append_once(step_entries_df, files.generate_unique_name())

    def _last_step(self) -> int:
        self._notes.recover()
        return max((int(step) for (step,) in self._notes.partitions()), default=0)
