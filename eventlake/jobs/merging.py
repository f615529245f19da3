"""Deduplication and upserts for archives with late-arriving or duplicate events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from eventlake import events
from eventlake.operators.ranking import get_latest_rows
from eventlake.sources import archives, raw_zone
from eventlake.sources.intact import IntactArchives
from eventlake.storage import changes
from eventlake.storage.tables import Table


def first_copies(records: DataFrame) -> DataFrame:
    """Deduplicate by event id, keeping the smallest ``line_id`` and counting the ``copies``.

    Records with a null id cannot be identified as duplicates, so all are kept. Partial aggregation
    reduces duplicates within each task first, so a heavily duplicated event does not cause skew.
    """
    dedup_keys = ["event_id", when(col("event_id").isNull(), col("line_id"))]
    first_record = min_by(struct(*records.columns), "line_id").alias("first")
    grouped_df = records.groupBy(*dedup_keys).agg(
        first_record, count("*").alias("copies")
    )
    return grouped_df.select("first.*", "copies")


def upsert_events(
    table: Table, lines: DataFrame, batch: int, keep_replaced: bool = True
) -> None:
    """Upsert raw lines into the event table by event id, tagging each row with ``batch``.

    Unlike a partition overwrite, this preserves stored events that are not in the batch. Within the
    batch, the highest ``line_id`` per event is kept and null ids are dropped. Replaced files stay
    in the table's ``retired_folders`` unless ``keep_replaced`` is false, which writes rows twice.
    """
    records = events.cast_ids_to_string(events.curate_lines(lines, keep=["line_id"]))
    latest_df = get_latest_rows(
        events.drop_nulls(records, "event_id"), ["event_id"], "line_id"
    )
    updates_df = latest_df.drop("line_id").withColumn("batch", lit(batch))
    changes.upsert(table, updates_df, ["event_id"], keep_replaced=keep_replaced)


def reload_intact_archives(
    table: Table, source: IntactArchives, keep_replaced: bool = True
) -> None:
    """Run ``reload_archives`` on source files, some of which may be corrupt or empty.

    The table mirrors a raw zone, so the rows of an invalid archive in a raw zone are deleted. An
    invalid archive elsewhere is just a failed download, and the stored rows for that hour are kept.
    """
    invalid_archives = [
        raw_zone.parse_source_archive_name(location)
        for location in source.unfit
        if raw_zone.root_of(location)
    ]
    source.feed(
        lambda lines: reload_archives(
            table, raw_zone.with_archive_hour(lines), invalid_archives, keep_replaced
        )
    )


def reload_archives(
    table: Table,
    lines: DataFrame,
    invalid_archives: Sequence[str] = (),
    keep_replaced: bool = True,
) -> None:
    """Replace the rows previously loaded from the given archives with their current contents.

    Each row records its source ``archive_hour``, a required column of ``lines``. A late event is
    thus added to its partition without overwriting it, and events no longer in an archive are
    deleted. Lines with a null ``archive_hour`` are skipped. A table with rows from other loads is
    rejected, since there is no way to tell which of them an archive should replace.

    Rows from the archives named in ``invalid_archives`` are deleted in the same operation. See
    ``upsert_events`` for ``keep_replaced``.
    """
    table.recover()
    untracked_df = table.read()
    if "archive_hour" in untracked_df.columns:
        untracked_df = untracked_df.filter(isnull("archive_hour"))
    if not untracked_df.isEmpty():
        raise ValueError(
            f"{table.name} has rows without an archive_hour, which reloading would double."
            " Reload into a table of its own, or merge by event id with upsert_events."
        )
    archive_lines = lines.filter(isnotnull("archive_hour"))
    records = events.cast_ids_to_string(
        events.curate_lines(archive_lines, keep=["archive_hour"])
    )
    # Add tombstones so that an archive's old rows are deleted even if it has no curated events.
    invalid_names_df = table.spark.range(1).select(
        explode(lit(list(invalid_archives)).cast("array<string>"))
    )
    hours_df = archive_lines.select("archive_hour").union(
        invalid_names_df.select(archives.archive_start("col"))
    )
    tombstones_df = hours_df.dropna().distinct().withColumn("is_marker", lit(True))
    updates_df = records.unionByName(tombstones_df, allowMissingColumns=True)
    changes.upsert(
        table, updates_df, ["archive_hour"], "is_marker", keep_replaced=keep_replaced
    )
