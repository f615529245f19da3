"""Running aggregates kept in Spark's state store and materialized to tables.

Each micro-batch emits the full updated value of every key it changed, so writing a replayed batch
is idempotent.
"""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import DataStreamWriter

from eventlake import events
from eventlake.analytics.repositories import CLOSED, filter_state_changes
from eventlake.functions import times
from eventlake.functions.totals import latest_non_null
from eventlake.operators.ranking import get_latest_rows
from eventlake.storage import changes, files
from eventlake.storage.datasets import Dataset
from eventlake.storage.tables import Table
from eventlake.streaming.base import StreamJob, for_each_batch

BATCHES_PER_COMPACTION = 24


class UpsertAggregate(StreamJob):
    """A streaming aggregate by ``key`` whose changes are upserted into a partitioned table.

    Suited to keys that start with a time column, where each batch affects only a few partitions.
    """

    columns: str
    key: tuple[str, ...]
    partition_key: str

    def __init__(self, table: Table) -> None:
        super().__init__(table.spark, table.folder)
        self.table = table.declare(self.columns, [self.partition_key])

    @abstractmethod
    def aggregate(self, nested_df: DataFrame) -> DataFrame:
        """Aggregate nested events into the target table's columns."""

    def writers(self, nested_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "table": for_each_batch(self.aggregate(nested_df), self.take).outputMode(
                "update"
            )
        }

    def take(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Upsert the rows updated by a micro-batch."""
        table = self.table.in_session(batch_df.sparkSession)
        changes.upsert(table, batch_df, self.key, rows_can_move=False)

    def result(self) -> DataFrame:
        self.table.refresh()
        return self.table.read().drop(self.partition_key)


class ChangelogAggregate(UpsertAggregate):
    """An aggregate stored as a changelog, for when upserts would rewrite the whole table.

    Each batch writes only its updated rows to its own partition, and reads use the latest row per
    key. A row whose ``withdrawn`` column is true is a tombstone. Compaction runs periodically.
    """

    partition_key = "batch"
    withdrawn: str | None = None

    def __init__(
        self, table: Table, batches_per_merge: int = BATCHES_PER_COMPACTION
    ) -> None:
        super().__init__(table)
        self.batches_per_merge = batches_per_merge

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's updated rows to the changelog, compacting earlier batches if due."""
        table = self.table.in_session(batch_df.sparkSession)
        table.recover()
        # Compact only earlier batches, since a replay of this batch overwrites its partition.
        earlier = [
            partition
            for partition in table.partitions()
            if int(partition[0]) < batch_id
        ]
        if len(earlier) > self.batches_per_merge:
            compacted_df = self._current(table.read(earlier))
            table.rewrite(
                earlier,
                compacted_df.withColumn("batch", lit(batch_id - 1).cast("bigint")),
            )
        table.overwrite_partitions(
            batch_df.withColumn("batch", lit(batch_id).cast("bigint"))
        )

    def result(self) -> DataFrame:
        self.table.refresh()
        current_df = self._current(self.table.read()).drop("batch")
        return current_df.drop(self.withdrawn) if self.withdrawn else current_df

    def _current(self, changelog_df: DataFrame) -> DataFrame:
        latest_df = get_latest_rows(changelog_df, self.key, "batch")
        return latest_df.filter(~col(self.withdrawn)) if self.withdrawn else latest_df


class HourlyCounts(UpsertAggregate):
    """Event counts by hour and curated event type, with late events counted separately.

    The stream must include the ``archive_hour`` in which each event arrived. Comparing it with the
    event hour rather than a watermark makes lateness independent of batch boundaries. Late events
    are also written to ``late_events`` as curated records.
    """

    fields = tuple(events.CURATED_FIELDS)
    columns = (
        "event_hour timestamp, event_type string, events bigint, late_events bigint,"
        " event_date date"
    )
    key = ("event_hour", "event_type")
    partition_key = "event_date"
    state_partitions = 2

    def __init__(self, table: Table, allowed_lateness_hours: int = 2) -> None:
        super().__init__(table)
        delay_seconds = times.seconds_between(
            times.hour_start("created_at"), "archive_hour"
        )
        self._is_late = (
            delay_seconds > allowed_lateness_hours * times.HOUR
        ).eqNullSafe(True)
        schema = events.build_curated_schema().add("archive_hour", "timestamp")
        self.late_events = Dataset(
            self.spark, files.join(self.folder, "late_events"), schema, []
        )

    def aggregate(self, nested_df: DataFrame) -> DataFrame:
        return (
            self._timed_records(nested_df)
            .groupBy(times.hour_start("created_at").alias("event_hour"), "event_type")
            .agg(
                count_if(~self._is_late).alias("events"),
                count_if(self._is_late).alias("late_events"),
            )
            .withColumn("event_date", times.utc_date("event_hour"))
        )

    def writers(self, nested_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        late_writer = (
            self._timed_records(nested_df)
            .filter(self._is_late)
            .writeStream.format("parquet")
        )
        return {
            **super().writers(nested_df),
            "late": late_writer.option("path", self.late_events.folder),
        }

    def _timed_records(self, nested_df: DataFrame) -> DataFrame:
        return events.drop_nulls(
            events.curate(nested_df, keep=["archive_hour"]), "created_at"
        )


class RepositoryTotals(ChangelogAggregate):
    """Per-repository counts by curated event type, with the last event time and latest name."""

    COUNTERS = {
        "pushes": events.PUSH,
        "forks": events.FORK,
        "made_public": events.PUBLIC,
        "stars": events.STAR,
        "pull_request_events": events.PULL_REQUEST,
    }

    fields = ("event_type", "created_at", "repository_id", "repository_name")
    columns = (
        "repository_id bigint, repository_name string, "
        + "".join(f"{counter} bigint, " for counter in COUNTERS)
        + "last_event timestamp, batch bigint"
    )
    key = ("repository_id",)

    def aggregate(self, nested_df: DataFrame) -> DataFrame:
        flat_df = events.filter_curated_types(
            events.flatten_events(nested_df, self.fields)
        )
        return (
            events.drop_nulls(flat_df, "repository_id", "created_at")
            .groupBy("repository_id")
            .agg(
                latest_non_null("repository_name", "created_at").alias(
                    "repository_name"
                ),
                *[
                    count_if(events.has_event_type(event_type)).alias(counter)
                    for counter, event_type in self.COUNTERS.items()
                ],
                F.max("created_at").alias("last_event"),
            )
        )


class OpenPullRequests(ChangelogAggregate):
    """Pull requests that are open as of their latest event.

    Closed pull requests are removed from the table but remain in the state store, so an
    out-of-order open event that arrives after the close event does not reopen them.
    """

    fields = ("event_type", "created_at", "repository_id", "number", "action")
    only_types = (events.PULL_REQUEST,)
    columns = "repository_id bigint, number bigint, open_since timestamp, is_closed boolean, batch bigint"
    key = ("repository_id", "number")
    withdrawn = "is_closed"

    def aggregate(self, nested_df: DataFrame) -> DataFrame:
        closed_at = when(col("action") == CLOSED, col("created_at"))
        return (
            filter_state_changes(events.flatten_events(nested_df, self.fields))
            .groupBy(*self.key)
            .agg(
                F.max("created_at").alias("open_since"),
                F.max(closed_at).eqNullSafe(F.max("created_at")).alias("is_closed"),
            )
        )
