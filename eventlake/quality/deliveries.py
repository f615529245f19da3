"""Completeness and timeliness checks for deliveries, and change detection for redeliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    timestamp_seconds,
    unix_date,
    when,
    xxhash64,
)

from eventlake import events
from eventlake.functions import times
from eventlake.functions.totals import total
from eventlake.jobs import landing
from eventlake.operators.joins import lookup
from eventlake.operators.json_lines import with_parsed_json
from eventlake.scratch import materialize
from eventlake.sources import archives
from eventlake.sources.raw_zone import RawZone
from eventlake.storage import partitions

# Fields compared to detect whether a redelivered event has changed.
COMPARED_FIELDS = ("event_type", "created_at", "repository_name", "number_of_commits")


def find_archive_gaps(requests_df: DataFrame, delivered_df: DataFrame) -> DataFrame:
    """Return ranges of consecutive requested hours for which no ``file_name`` was delivered."""
    day, hour = col("archive_date"), col("hour")
    expected_df = landing.expand_requests_to_hours(requests_df).select(
        archives.archive_name(day, hour).alias("file_name"),
        (unix_date(day).cast("bigint") * 24 + hour).alias("epoch_hour"),
    )
    missing_df = expected_df.join(
        delivered_df.select("file_name").distinct(), "file_name", "left_anti"
    )
    # An unpartitioned window is safe: there is one row per hour, regardless of archive size.
    gap_id = col("epoch_hour") - row_number().over(Window.orderBy("epoch_hour"))
    hour_start = timestamp_seconds(col("epoch_hour") * times.HOUR)
    return (
        missing_df.withColumn("run", gap_id)
        .groupBy("run")
        .agg(
            F.min(hour_start).alias("first_hour"),
            F.max(hour_start).alias("last_hour"),
            count("*").alias("hours"),
        )
        .drop("run")
    )


def detect_truncated_archives(lines_df: DataFrame, min_missing: int = 20) -> DataFrame:
    """Flag archives whose events stop early enough in the hour to suggest truncation.

    A truncated download still produces a file, so ``find_archive_gaps`` misses it. ``missing``
    extrapolates the event rate up to the last event over the rest of the hour. ``breaks_off`` is
    true if that estimate is at least ``min_missing`` or the archive has no events in its own hour.
    """
    parsed_df = with_parsed_json(
        lines_df, events.build_raw_schema(["created_at"]), "event"
    )
    # Pre-aggregate so the archive hour is derived only once per file and event hour.
    hours_df = parsed_df.select(
        "file_name", times.parse_utc(col("event.created_at")).alias("time")
    )
    hours_df = hours_df.groupBy(
        "file_name", times.hour_start("time").alias("hour")
    ).agg(count("*").alias("events"), F.max("time").alias("last_event"))
    in_archive_hour = col("hour") == col("archive_hour")
    covered_seconds = times.seconds_between("archive_hour", "last_event") + 1
    return (
        hours_df.withColumn("archive_hour", archives.archive_start("file_name"))
        .filter(isnotnull("archive_hour"))
        .groupBy("archive_hour")
        .agg(
            total(when(in_archive_hour, col("events"))).alias("events"),
            F.max(when(in_archive_hour, col("last_event"))).alias("last_event"),
        )
        .withColumn(
            "missing", col("events") * (times.HOUR - covered_seconds) / covered_seconds
        )
        .withColumn("breaks_off", isnull("missing") | (col("missing") >= min_missing))
    )


def audit_landing(downloaded_df: DataFrame, zone: RawZone) -> DataFrame:
    """Report each downloaded archive's raw zone status: ``current``, ``differs`` or ``absent``.

    Both sides are aggregated to a count and a sum of line hashes per hour, so line order does not
    matter and no raw lines are shuffled. Only the raw partitions for the downloaded hours are read.
    """
    aggregations = [
        count("*").alias("lines"),
        F.sum(xxhash64("line").cast("decimal(20)")).alias("checksum"),
    ]
    source_stats_df = materialize(
        downloaded_df.groupBy("file_name")
        .agg(*aggregations)
        .select(
            archives.archive_start("file_name").alias("archive_hour"),
            "lines",
            "checksum",
        )
        .filter(isnotnull("archive_hour"))
    )
    keys_df = events.with_time_parts(
        source_stats_df.withColumn("created_at", col("archive_hour"))
    )
    predicate = partitions.partition_filter(
        events.HOUR_KEYS, partitions.count_rows_by_partition(keys_df, events.HOUR_KEYS)
    )
    landed_stats_df = (
        zone.scan(keep_marks=False)
        .filter(predicate)
        .groupBy(events.partition_hour().alias("archive_hour"))
        .agg(*aggregations)
        .toDF("archive_hour", "landed_lines", "landed_checksum")
    )
    is_match = array("lines", "checksum") == array("landed_lines", "landed_checksum")
    status = (
        when(isnull("landed_lines"), "absent")
        .when(is_match, "current")
        .otherwise("differs")
    )
    return source_stats_df.join(landed_stats_df, "archive_hour", "left").select(
        "archive_hour",
        col("lines").alias("downloaded_lines"),
        coalesce("landed_lines", lit(0)).alias("landed_lines"),
        status.alias("status"),
    )


def count_late_arrivals(flat_events_df: DataFrame) -> DataFrame:
    """Count events by delivery date and hours late, with each group's share of the daily total.

    This shows how far back partitions must be reloaded. The delay is negative for early events and
    null for events without a valid timestamp.
    """
    delay = times.time_bucket_index(
        "archive_hour", times.HOUR
    ) - times.time_bucket_index("created_at", times.HOUR)
    counts_df = flat_events_df.groupBy(
        times.utc_date("archive_hour").alias("archive_date"), delay.alias("hours_late")
    ).agg(count("*").alias("events"))
    daily_total = F.sum("events").over(Window.partitionBy("archive_date"))
    return counts_df.withColumn("share", col("events") / daily_total)


def preview_overwrite_loss(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Preview how a partition overwrite with ``incoming_df`` would change each affected hour.

    Both inputs need ``event_id`` and ``created_at``. ``lost_events`` counts existing IDs absent
    from the entire batch, and ``new_events`` counts incoming IDs absent from all existing data.
    """

    def tag_source(df: DataFrame, is_incoming: bool) -> DataFrame:
        hour = times.hour_start("created_at").alias("event_hour")
        return df.select("event_id", hour, lit(is_incoming).alias("is_incoming"))

    is_incoming = col("is_incoming")
    counts_df = (
        tag_source(existing_df, False)
        .union(tag_source(incoming_df, True))
        .groupBy("event_id", "event_hour")
        .agg(count_if(~is_incoming).alias("old"), count_if(is_incoming).alias("new"))
    )
    # Duplicates are already aggregated, so each ID's window has at most one row per hour.
    id_window = Window.partitionBy("event_id")
    has_id = col("event_id").isNotNull()
    return (
        counts_df.withColumns(
            {
                "is_lost": has_id & (F.sum("new").over(id_window) == 0),
                "is_new": has_id & (F.sum("old").over(id_window) == 0),
            }
        )
        .groupBy("event_hour")
        .agg(
            F.sum("old").alias("existing_rows"),
            F.sum("new").alias("incoming_rows"),
            count_if("is_lost").alias("lost_events"),
            count_if("is_new").alias("new_events"),
        )
        .filter(col("incoming_rows") > 0)
    )


def diff_redelivery(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Return the events added, removed or changed in files common to both downloads.

    Each download is deduplicated by file and event ID, keeping the last line. Files present in
    only one download are filtered out before parsing.
    """
    # Materialize so the planner sees that the file list is small and avoids shuffling the lines.
    common_files_df = materialize(
        first_df.select("file_name")
        .distinct()
        .intersect(second_df.select("file_name").distinct())
    )

    def extract_versions(lines_df: DataFrame, is_second: bool) -> DataFrame:
        parsed_df = events.parse_lines(
            lookup(lines_df, common_files_df, ["file_name"], "left_semi"),
            ["event_id", *COMPARED_FIELDS],
            keep=["line_id", "file_name"],
        )
        content = struct([col(events.FIELDS[name].path) for name in COMPARED_FIELDS])
        return parsed_df.filter(col("id").isNotNull()).select(
            "file_name",
            col("id").alias("event_id"),
            struct("line_id", content.alias("content")).alias("version"),
            lit(is_second).alias("is_second"),
        )

    is_second = col("is_second")
    before = col("before")
    after = col("after")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(before["content"] != after["content"], "changed")
    )
    return (
        extract_versions(first_df, False)
        .union(extract_versions(second_df, True))
        .groupBy("file_name", "event_id")
        .agg(
            F.max(when(~is_second, col("version"))).alias("before"),
            F.max(when(is_second, col("version"))).alias("after"),
        )
        .select("file_name", "event_id", change_type.alias("change"))
        .filter(col("change").isNotNull())
    )
