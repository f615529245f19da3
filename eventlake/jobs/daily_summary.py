"""A per-day, per-repository summary table that is updated incrementally with each batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from eventlake import events
from eventlake.functions import times
from eventlake.functions.totals import total
from eventlake.storage import files
from eventlake.storage.datasets import Dataset
from eventlake.storage.tables import Table

SUMMARY_SCHEMA = (
    "event_date date, repository_id bigint, events bigint, users bigint, commits bigint"
)
CONTRIBUTIONS_SCHEMA = (
    "repository_id bigint, user_id bigint, events bigint, commits bigint,"
    " event_date date, batch string"
)


class DailySummary:
    """Event, distinct user and commit counts per repository and date.

    Distinct counts are not additive, so per-user aggregates are stored alongside the table,
    partitioned by date and batch. A refresh overwrites the batch's partitions and re-aggregates the
    affected dates. Both steps are idempotent, so retries and redelivered batches are safe.
    """

    def __init__(self, table: Table) -> None:
        self.table = table.declare(SUMMARY_SCHEMA, ["event_date"])
        folder = files.join(table.folder, "contributions")
        self._contributions = Dataset(
            table.spark, folder, CONTRIBUTIONS_SCHEMA, ["event_date", "batch"]
        )

    def refresh(self, batch_id: str, flat_events: DataFrame) -> None:
        """Update the summary with a batch; late events count toward their own event dates."""
        self._contributions.overwrite_partitions(
            events.drop_nulls(
                events.filter_curated_types(flat_events), "repository_id", "created_at"
            )
            .groupBy(
                times.utc_date("created_at").alias("event_date"),
                "repository_id",
                "user_id",
            )
            .agg(
                count("*").alias("events"), total("number_of_commits").alias("commits")
            )
            .withColumn("batch", lit(batch_id))
        )
        partitions = self._contributions.partitions()
        affected_dates = {
            day for day, stored_batch_id in partitions if stored_batch_id == batch_id
        }
        self.table.overwrite_partitions(
            self._contributions.read(
                [
                    partition
                    for partition in partitions
                    if partition[0] in affected_dates
                ]
            )
            .groupBy("event_date", "repository_id")
            .agg(
                F.sum("events").alias("events"),
                count_distinct("user_id").alias("users"),
                F.sum("commits").alias("commits"),
            )
        )
