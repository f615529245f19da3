"""Catalog table lifecycle: loads, schema evolution, upserts, rollback, retention and recovery."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from eventlake import events
from eventlake.functions import times
from eventlake.jobs import (
    catching_up,
    commits,
    curation,
    maintenance,
    merging,
    nested_events,
    repair,
    trips,
)
from eventlake.jobs.daily_summary import DailySummary
from eventlake.operators.joins import lookup
from eventlake.plans.workspace import Workspace
from eventlake.scratch import materialize
from eventlake.sources import archives, extracts, raw_zone
from eventlake.storage.tables import Table, Warehouse
from eventlake.storage.versions import VersionedTable

RETENTION_CUTOFF = datetime(2023, 12, 4, 6, tzinfo=UTC)
RESTART_DATE = date(2023, 12, 11)
KEPT_VERSIONS = 2

ORIGIN_FIELDS = ("origin_channel", "origin_retries")

_MAIN_COLUMNS = (
    "event_id",
    "event_type",
    "created_at",
    "repository_name",
    "number_of_commits",
)


def curate_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the idempotent load of the hourly files twice and return the event table's records."""
    workspace = Workspace(spark)
    source = workspace.downloaded(extracts.first_download(spark, data_dir))
    with curation.parsed_once(spark, source) as batch:
        curation.curate_to_table(batch, workspace.warehouse)
        return curation.curate_to_table(batch, workspace.warehouse).read()


def reload_table_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both downloads in order, with the second overwriting the hourly partitions it covers."""
    workspace = Workspace(spark)
    for download in (extracts.first_download, extracts.second_download):
        table = curation.curate_to_table(
            workspace.downloaded(download(spark, data_dir)), workspace.warehouse
        )
    return table.read().select(*_MAIN_COLUMNS)


def evolve_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a download that adds two columns and return hourly totals by origin channel."""
    table = _load_event_table(spark, data_dir)
    second_df = extracts.second_download(spark, data_dir)
    table.overwrite_partitions(
        curation.to_table_records(second_df, extra=ORIGIN_FIELDS)
    )
    return (
        table.read()
        .groupBy(events.partition_hour().alias("event_hour"), "origin_channel")
        .agg(count("*").alias("events"), F.sum("origin_retries").alias("retries"))
    )


def load_nested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both downloads into a nested table with schema inference and return selected fields."""
    workspace = Workspace(spark)
    table = workspace.warehouse.table(nested_events.NESTED_TABLE)
    for download in (extracts.first_download, extracts.second_download):
        nested_events.load_nested(
            workspace.downloaded(download(spark, data_dir)), table
        )
    output_fields = [
        "event_id",
        "event_type",
        "repository_id",
        "action",
        "origin_channel",
    ]
    return events.flatten_events(
        table.read().to(events.build_raw_schema(output_fields)), output_fields
    )


def replace_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition the event table by type and date and return counts for each new partition."""
    table = _load_event_table(spark, data_dir)
    maintenance.repartition_by_type_and_date(table)
    return (
        table.read()
        .groupBy("event_type", "event_date")
        .agg(
            count("*").alias("events"),
            count_distinct("repository_id").alias("repositories"),
        )
    )


def upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both downloads by event ID and return each event with the batch that last wrote it."""
    table = curation.get_or_create_event_table(Workspace(spark).warehouse)
    merging.upsert_events(table, extracts.first_download(spark, data_dir), batch=1)
    merging.upsert_events(table, extracts.second_download(spark, data_dir), batch=2)
    return table.read().select(*_MAIN_COLUMNS, "batch")


def repair_curated_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both downloads into a dataset and a table, then repair each from the latest raw files.

    Return the restored, removed and final row counts for each repaired hour.
    """
    workspace = Workspace(spark)
    dataset = curation.get_event_dataset(spark, workspace.location("events"))
    table = curation.get_or_create_event_table(workspace.warehouse)
    first_df = extracts.first_download(spark, data_dir)
    second_df = extracts.second_download(spark, data_dir)
    for lines_df in (first_df, second_df):
        dataset.append(events.curate_lines(lines_df))
        table.overwrite_partitions(curation.to_table_records(lines_df))
    first_only_df = lookup(
        first_df, second_df.select("file_name").distinct(), ["file_name"], "left_anti"
    )
    raw_folder = workspace.downloaded(first_only_df.unionByName(second_df))
    staged = repair.StagedRecords(spark, raw_folder)
    repairs_df = repair.repair_dataset(staged, dataset).withColumn(
        "target", lit("parquet")
    )
    repairs_df = repairs_df.union(
        repair.repair_table(staged, table).withColumn("target", lit("table"))
    )
    hour = events.partition_hour().alias("event_hour")
    return repairs_df.select("target", hour, "restored", "removed", "events")


def reload_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both downloads, overwriting rows by source archive, and return the events."""
    workspace = Workspace(spark)
    table = curation.get_or_create_event_table(workspace.warehouse)
    for download in (extracts.first_download, extracts.second_download):
        lines_df = archives.read_balanced(
            spark, workspace.downloaded(download(spark, data_dir))
        )
        merging.reload_archives(table, raw_zone.with_archive_hour(lines_df))
    return table.read().select(*_MAIN_COLUMNS, "archive_hour")


def follow_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each download in the raw zone, incrementally sync the table and return the events."""
    workspace = Workspace(spark)
    zone = raw_zone.RawZone(spark, workspace.location("raw"))
    table = curation.get_or_create_event_table(workspace.warehouse)
    for download in (extracts.first_download, extracts.second_download):
        zone.land(workspace.downloaded(download(spark, data_dir)))
        catching_up.follow(zone, table)
    # The table has no archive_hour column until its first archive is loaded.
    empty_df = spark.createDataFrame([], "archive_hour timestamp")
    records_df = table.read().unionByName(empty_df, allowMissingColumns=True)
    return records_df.select(*_MAIN_COLUMNS, "archive_hour")


def rollback_bad_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both downloads, roll back the second and return hourly counts for all three versions."""
    table = VersionedTable(
        curation.get_or_create_event_table(Workspace(spark).warehouse)
    )
    first_version = table.load(
        curation.to_table_records(extracts.first_download(spark, data_dir))
    )
    second_version = table.load(
        curation.to_table_records(extracts.second_download(spark, data_dir))
    )
    rollback_version = table.undo()

    def read_hours(version: int) -> DataFrame:
        hour = events.partition_hour().alias("event_hour")
        return table.read(version).select(lit(version).alias("version"), hour)

    versions_df = (
        read_hours(first_version)
        .union(read_hours(second_version))
        .union(read_hours(rollback_version))
    )
    return versions_df.groupBy("version", "event_hour").agg(count("*").alias("events"))


def table_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both downloads as versions and return the records the second inserted or deleted."""
    table = VersionedTable(
        curation.get_or_create_event_table(Workspace(spark).warehouse)
    )
    first_version = table.load(
        curation.to_table_records(extracts.first_download(spark, data_dir))
    )
    second_version = table.load(
        curation.to_table_records(extracts.second_download(spark, data_dir))
    )
    return table.changes(first_version, second_version)


def version_storage(
    spark: SparkSession, data_dir: str, keep: int = KEPT_VERSIONS
) -> DataFrame:
    """Load the first download once and the second twice, then expire all but ``keep`` versions.

    Return hourly counts of stored rows that are current, retained as history or reclaimable.
    """
    table = VersionedTable(
        curation.get_or_create_event_table(Workspace(spark).warehouse)
    )
    for download in (
        extracts.first_download,
        extracts.second_download,
        extracts.second_download,
    ):
        table.load(curation.to_table_records(download(spark, data_dir)))
    table.expire(keep)
    hour = events.partition_hour().alias("event_hour")
    return table.usage().select(hour, "state", col("rows").alias("events"))


def reattach_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the early history, detach the warehouse, re-register the table and load the rest."""
    workspace = Workspace(spark)
    history_df = extracts.read_nested_history(spark, data_dir)
    is_before_restart = col("archive_hour") < times.make_utc_timestamp(RESTART_DATE)
    _daily_event_table(workspace.warehouse).append(
        _to_table_records(history_df.filter(is_before_restart))
    )
    workspace.warehouse.detach()
    table = _daily_event_table(
        Warehouse(spark, workspace.warehouse.root, workspace.namespace)
    )
    table.append(_to_table_records(history_df.filter(~is_before_restart)))
    return (
        table.read()
        .groupBy(_event_date(), "event_type")
        .agg(count("*").alias("events"), F.max("ts").alias("last_ts"))
    )


def expire_old_partitions(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Drop hourly partitions older than ``cutoff`` and return daily row counts before and after."""
    table = curation.get_or_create_event_table(Workspace(spark).warehouse)
    table.append(_to_table_records(extracts.read_nested_history(spark, data_dir)))
    before_df = materialize(_count_rows_by_key(table, "events_before", _event_date()))
    maintenance.expire(table, cutoff)
    after_df = _count_rows_by_key(table, "events_after", _event_date())
    return lookup(before_df, after_df, ["event_date"], "left").fillna(
        {"events_after": 0}
    )


def purge_bot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete bot events from the history and return the deleted and remaining row counts."""
    table = _daily_event_table(Workspace(spark).warehouse)
    table.append(_to_table_records(extracts.read_nested_history(spark, data_dir)))
    before_df = materialize(
        _count_rows_by_key(table, "before", _event_date(), "event_type")
    )
    maintenance.purge_bots(table)
    after_df = _count_rows_by_key(table, "remaining", _event_date(), "event_type")
    counts_df = lookup(
        before_df, after_df, ["event_date", "event_type"], "left"
    ).fillna({"remaining": 0})
    deleted = (col("before") - col("remaining")).alias("deleted")
    return counts_df.select("event_date", "event_type", deleted, "remaining")


def migrate_parquet_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as Parquet, migrate it to a table and return its IDs and timestamps."""
    workspace = Workspace(spark)
    dataset = curation.get_event_dataset(spark, workspace.location("curated"))
    dataset.append(events.curate(extracts.read_nested_history(spark, data_dir)))
    table = curation.get_or_create_event_table(workspace.warehouse)
    maintenance.migrate(dataset, table)
    return table.read().select("event_id", "event_type", *events.ID_COLUMNS, "ts")


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily summary after each week of deliveries and return the final table."""
    summary = DailySummary(Workspace(spark).warehouse.table("daily_summary"))
    history_df = extracts.read_flat_history(spark, data_dir)
    weeks_df = history_df.select(
        times.week_start(times.utc_date("archive_hour"))
    ).distinct()
    for (week_start,) in sorted(weeks_df.collect()):
        archive_hour = col("archive_hour")
        start = times.make_utc_timestamp(week_start)
        end = times.make_utc_timestamp(week_start, 7 * 24)
        summary.refresh(
            f"week-{week_start}",
            history_df.filter((archive_hour >= start) & (archive_hour < end)),
        )
    return summary.table.read()


def extract_push_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the commits from all push events to a table and return its rows."""
    commits_df = commits.push_commits(extracts.first_download(spark, data_dir))
    return Workspace(spark).stored("push_commits", commits_df)


def seed_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the trips table twice and return its rows. The second run overwrites the first."""
    warehouse = Workspace(spark).warehouse
    trips_df = extracts.read_table(spark, data_dir, "trips")
    trips.seed_trips(warehouse, trips_df)
    return trips.seed_trips(
        warehouse, trips_df, f"{warehouse.name}.{trips.TRIPS_TABLE}"
    ).read()


def upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the trips table, apply all corrections and return its rows."""
    trips_df = extracts.read_table(spark, data_dir, "trips")
    table = trips.seed_trips(Workspace(spark).warehouse, trips_df)
    trips.apply_corrections(
        table, extracts.read_table(spark, data_dir, "trip_corrections")
    )
    return table.read()


def _load_event_table(spark: SparkSession, data_dir: str) -> Table:
    table = curation.get_or_create_event_table(Workspace(spark).warehouse)
    table.overwrite_partitions(
        curation.to_table_records(extracts.first_download(spark, data_dir))
    )
    return table


def _daily_event_table(warehouse: Warehouse) -> Table:
    return curation.get_or_create_event_table(warehouse, keys=events.DAY_KEYS)


def _to_table_records(nested_df: DataFrame) -> DataFrame:
    return events.cast_ids_to_string(events.curate(nested_df))


def _event_date() -> Column:
    return events.partition_date().alias("event_date")


def _count_rows_by_key(table: Table, name: str, *keys: Column | str) -> DataFrame:
    return table.read().groupBy(*keys).agg(count("*").alias(name))
