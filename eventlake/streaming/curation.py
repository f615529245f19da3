"""Streaming jobs that curate events as their files land."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from eventlake import events
from eventlake.jobs.curation import get_event_dataset
from eventlake.storage import changes
from eventlake.streaming.base import StreamJob, for_each_batch


class CurateEvents(StreamJob):
    """Appends every curated event to the dataset in ``folder``.

    Each micro-batch is appended exactly once under a unique key, and the output remains a regular
    dataset. The job can therefore take over from batch loads, and batch jobs can append, compact
    and repair between its runs.
    """

    fields = tuple(events.CURATED_FIELDS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.dataset = get_event_dataset(spark, folder)
        super().__init__(spark, self.dataset.folder)

    def writers(self, nested_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {"events": for_each_batch(events.curate(nested_df), self.take)}

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it was already applied. Batch IDs are scoped to the checkpoint."""
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        idempotency_key = f"stream-{query_id}-{batch_id}"
        self.dataset.recover()
        if self.dataset.has_applied(idempotency_key):
            # A stateful stream only commits its state when the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.dataset.append_once(batch_df, idempotency_key)

    def result(self) -> DataFrame:
        return self.dataset.read()


class DeduplicateEvents(CurateEvents):
    """Appends each curated event once, no matter how late its duplicates arrive.

    Events are keyed by ID, type and timestamp, and dropped if any of these is null. Duplicates
    always fall in the same hour, so the dataset itself serves as the deduplication state.
    """

    KEY = ("event_id", "event_type", "created_at")

    def writers(self, nested_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        valid_df = events.drop_nulls(events.curate(nested_df), *self.KEY)
        return {"events": for_each_batch(valid_df, self.take)}

    def take(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Append the batch's events that are not already in the dataset."""
        changes.append_new(self.dataset, batch_df, self.KEY)
