"""Streaming jobs that need event-time history and persist it in Parquet."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode, lit, window
from pyspark.sql.streaming import DataStreamWriter

from eventlake import events
from eventlake.analytics.stars import stars
from eventlake.functions import times
from eventlake.functions.totals import total
from eventlake.operators import timelines
from eventlake.operators.joins import lookup
from eventlake.scratch import cached
from eventlake.storage import changes, files
from eventlake.storage.datasets import Dataset
from eventlake.storage.partitions import Partition
from eventlake.storage.tables import Table
from eventlake.streaming.aggregates import BATCHES_PER_COMPACTION, ChangelogAggregate
from eventlake.streaming.base import StreamJob, for_each_batch

_QUARTER_HOUR = 15 * times.MINUTE
_USER_REPOSITORY_KEY = ["user_id", "repository_id"]
_WINDOW_KEY = ["window_start", "repository_id"]


class StarSurges(StreamJob):
    """Detects one-hour windows, sliding by 15 minutes, in which many users starred a repository.

    Stars are stored by user, repository and 15-minute bucket. Each batch adds its stars, recounts
    only the affected windows and appends their alerts. Counts never decrease, so the maximum is
    the current value.
    """

    fields = ("event_type", "created_at", *_USER_REPOSITORY_KEY)
    only_types = (events.STAR,)

    def __init__(self, spark: SparkSession, folder: str, at_least: int = 5) -> None:
        super().__init__(spark, folder)
        self.at_least = at_least
        self._stars = Dataset(
            spark,
            files.join(folder, "stars"),
            "user_id bigint, repository_id bigint, quarter timestamp, epoch_hour bigint",
            ["epoch_hour"],
        )
        self._alerts = Dataset(
            spark,
            files.join(folder, "alerts"),
            "window_start timestamp, repository_id bigint, stars bigint, epoch_hour bigint",
            ["epoch_hour"],
        )

    def writers(self, nested_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        flat_df = events.flatten_events(nested_df, self.fields)
        stars_df = events.drop_nulls(stars(flat_df), "created_at").select(
            *_USER_REPOSITORY_KEY,
            times.time_bucket_start("created_at", _QUARTER_HOUR).alias("quarter"),
            times.time_bucket_index("created_at", times.HOUR).alias("epoch_hour"),
        )
        return {"alerts": for_each_batch(stars_df, self.take)}

    def take(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Store the batch's stars and recount the windows that contain them."""
        with cached(batch_df.distinct()) as stars_df:
            affected_partitions = changes.append_new(
                self._stars, stars_df, stars_df.columns
            )
            history_df = self._stars.read(
                _neighboring_partitions(affected_partitions, -1, 0, 1)
            )
            affected_windows_df = (
                _explode_windows(stars_df).select(*_WINDOW_KEY).distinct()
            )
            self._alerts.append(
                lookup(
                    _explode_windows(history_df),
                    affected_windows_df,
                    _WINDOW_KEY,
                    "left_semi",
                )
                .groupBy(*_WINDOW_KEY)
                .agg(count_distinct("user_id").alias("stars"))
                .filter(col("stars") >= self.at_least)
                .withColumn(
                    "epoch_hour", times.time_bucket_index("window_start", times.HOUR)
                )
            )

    def result(self) -> DataFrame:
        return (
            self._alerts.read().groupBy(*_WINDOW_KEY).agg(F.max("stars").alias("stars"))
        )


class StarToFork(StreamJob):
    """Matches stars to forks of the same repository by the same user within the following hour.

    Either event may arrive first and arbitrarily late, so all stars and forks are stored. Each
    batch joins its stars to the stored forks of the relevant days, and its forks to stored stars.
    """

    fields = ("event_type", "created_at", *_USER_REPOSITORY_KEY)
    only_types = (events.STAR, events.FORK)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        key_ddl = "user_id bigint, repository_id bigint"
        self._seen = Dataset(
            spark,
            files.join(folder, "seen"),
            f"{key_ddl}, event_type string, created_at timestamp, epoch_day bigint",
            ["epoch_day"],
        )
        self._matches = Dataset(
            spark,
            files.join(folder, "matches"),
            f"{key_ddl}, starred_at timestamp, forked_at timestamp, epoch_day bigint",
            ["epoch_day"],
        )

    def writers(self, nested_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        flat_df = events.flatten_events(nested_df, self.fields)
        stars_and_forks_df = flat_df.filter(
            events.has_event_type(events.STAR, events.FORK)
        )
        valid_df = events.drop_nulls(
            stars_and_forks_df, *_USER_REPOSITORY_KEY, "created_at"
        )
        dated_df = valid_df.withColumn(
            "epoch_day", times.time_bucket_index("created_at", times.DAY)
        )
        return {"matches": for_each_batch(dated_df, self.take)}

    def take(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Store the batch's stars and forks and append any new matches."""
        with cached(batch_df.distinct()) as new_df:
            partitions = changes.append_new(self._seen, new_df, new_df.columns)
            star_matches_df = _matches(
                new_df, self._seen.read(_neighboring_partitions(partitions, 0, 1))
            )
            fork_matches_df = _matches(
                self._seen.read(_neighboring_partitions(partitions, -1, 0)), new_df
            )
            matches_df = star_matches_df.union(fork_matches_df)
            changes.append_new(self._matches, matches_df, matches_df.columns)

    def result(self) -> DataFrame:
        return self._matches.read().drop("epoch_day")


class PushSessions(ChangelogAggregate):
    """Sessionizes pushes per repository, with a maximum inactivity gap of ``gap`` seconds.

    Each batch writes only the sessions of its own pushes, without reading stored rows. Sessions
    that span batches are merged on read, and permanently when the partitions are compacted.
    """

    fields = ("event_type", "created_at", "repository_id", "number_of_commits")
    only_types = (events.PUSH,)
    columns = (
        "repository_id bigint, first_push timestamp, last_push timestamp, pushes bigint,"
        " commits bigint, merged boolean, batch bigint"
    )

    def __init__(
        self,
        table: Table,
        gap: int = _QUARTER_HOUR,
        batches_per_merge: int = BATCHES_PER_COMPACTION,
    ) -> None:
        super().__init__(table, batches_per_merge)
        self.gap = gap

    def aggregate(self, nested_df: DataFrame) -> DataFrame:
        """Map each push to a single-event session. All state is held in the table."""
        pushes_df = events.flatten_events(nested_df, self.fields).filter(
            events.has_event_type(events.PUSH)
        )
        return events.drop_nulls(pushes_df, "repository_id", "created_at").select(
            "repository_id",
            col("created_at").alias("first_push"),
            col("created_at").alias("last_push"),
            lit(1).alias("pushes"),
            col("number_of_commits").alias("commits"),
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Sessionize a batch of pushes and store the sessions."""
        spans_df = _merge_spans(
            batch_df, times.time_bucket_index("last_push", self.gap)
        )
        super().take(self._joined(spans_df).withColumn("merged", lit(False)), batch_id)

    def result(self) -> DataFrame:
        return super().result().drop("merged")

    def _current(self, stored_df: DataFrame) -> DataFrame:
        # Skip partitions that were compacted but not yet dropped, to avoid double counting.
        last_compacted_batch = (
            stored_df.filter("merged").agg(F.max("batch")).first()[0] or 0
        )
        spans_df = stored_df.filter(col("batch") >= last_compacted_batch)
        return self._joined(spans_df).withColumn("merged", lit(True))

    def _joined(self, spans_df: DataFrame) -> DataFrame:
        sessionized_df = timelines.sessionize(
            spans_df, ["repository_id"], "first_push", "last_push", self.gap
        )
        return _merge_spans(sessionized_df, col("session"))


def _explode_windows(stars_df: DataFrame) -> DataFrame:
    """Emit one row per star for each of the four sliding windows that contain it."""
    windows_df = stars_df.select(
        *_USER_REPOSITORY_KEY, window("quarter", "60 minutes", "15 minutes")
    )
    return windows_df.select(
        *_USER_REPOSITORY_KEY, col("window.start").alias("window_start")
    )


def _matches(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join the stars in ``left_df`` to the forks in ``right_df`` that follow within an hour."""
    hour = times.time_bucket_index("created_at", times.HOUR)
    # Including the hour in the join key limits each star's candidate forks to two hourly buckets.
    stars_df = left_df.filter(events.has_event_type(events.STAR)).select(
        *_USER_REPOSITORY_KEY,
        explode(array(hour, hour + 1)).alias("hour"),
        col("created_at").alias("starred_at"),
        "epoch_day",
    )
    forks_df = right_df.filter(events.has_event_type(events.FORK)).select(
        *_USER_REPOSITORY_KEY, hour.alias("hour"), col("created_at").alias("forked_at")
    )
    within_hour = times.seconds_between("starred_at", "forked_at").between(
        0, times.HOUR
    )
    return (
        stars_df.join(forks_df, [*_USER_REPOSITORY_KEY, "hour"])
        .filter(within_hour)
        .drop("hour")
    )


def _merge_spans(spans_df: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate spans into one per repository and ``group_key``."""
    return (
        spans_df.groupBy("repository_id", group_key.alias("group"))
        .agg(
            F.min("first_push").alias("first_push"),
            F.max("last_push").alias("last_push"),
            F.sum("pushes").alias("pushes"),
            total("commits").alias("commits"),
        )
        .drop("group")
    )


def _neighboring_partitions(
    partitions: Iterable[Partition], *offsets: int
) -> set[Partition]:
    """Return the partitions at ``offsets`` from the given sequentially numbered ``partitions``."""
    return {
        (str(int(index) + offset),) for (index,) in partitions for offset in offsets
    }
