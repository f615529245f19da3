"""Plans that ingest downloaded archives into the raw zone and the curated Parquet dataset."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)

from eventlake import events
from eventlake.events import HOUR_KEYS
from eventlake.functions.totals import total
from eventlake.jobs import catching_up, curation, landing, maintenance, merging
from eventlake.jobs.backfill import Backfill
from eventlake.operators import nested
from eventlake.operators.joins import lookup
from eventlake.plans.workspace import Workspace
from eventlake.scratch import cached, materialize
from eventlake.sources import archives, extracts, raw_zone
from eventlake.storage.clustering import ClusteredDataset
from eventlake.storage.datasets import Dataset

# Partition globs for one hour, one day, and hours 10 to 19 of every day in a month.
RAW_SLICES = {
    "hour": "year=2024/month=01/day=01/hour=0",
    "day": "year=2024/month=01/day=02",
    "pattern": "year=2024/month=01/day=*/hour=1?",
}

DATASET_HOURS = (datetime(2024, 1, 1, 0), datetime(2024, 1, 1, 1))
TABLE_DAYS = (date(2024, 1, 2),)

SMALL_BATCHES = 3

LOOKUP_COLUMNS = ("repository_id", "user_id")


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every requested archive hour with its file name and raw partition path."""
    return landing.build_archive_manifest(
        extracts.read_table(spark, data_dir, "download_requests")
    )


def land_requested_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land archives for the requested dates and return the raw lines with their partition paths."""
    workspace = Workspace(spark)
    source = workspace.downloaded(extracts.first_download(spark, data_dir))
    requests_df = extracts.read_table(spark, data_dir, "download_requests")
    zone = landing.land(spark, source, workspace.location("raw"), requests_df)
    return zone.scan().select(_raw_folder(), "line")


def land_all_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both downloads in order, overwriting redelivered hours, and return partition sizes."""
    workspace = Workspace(spark)
    for read_download in (extracts.first_download, extracts.second_download):
        zone = landing.land(
            spark,
            workspace.downloaded(read_download(spark, data_dir)),
            workspace.location("raw"),
        )
    size_aggs = [
        count("*").alias("line_count"),
        F.sum(octet_length("line")).alias("byte_count"),
    ]
    hourly_sizes_df = zone.scan().groupBy(*HOUR_KEYS).agg(*size_aggs)
    return hourly_sizes_df.select(_raw_folder(), "line_count", "byte_count")


def raw_zone_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both downloads and return each archive's recorded health and landing count."""
    workspace = Workspace(spark)
    for read_download in (extracts.first_download, extracts.second_download):
        zone = landing.land(
            spark,
            workspace.downloaded(read_download(spark, data_dir)),
            workspace.location("raw"),
        )
    landing_counts_df = (
        zone.health.history().groupBy("file_name").agg(count("*").alias("landings"))
    )
    health_df = zone.health.current().join(landing_counts_df, "file_name")
    return health_df.select(
        "file_name", "status", "line_count", "byte_count", "has_mark", "landings"
    )


def sync_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the first download, the second, then the first again, and return each run's outcomes.

    Each archive's row includes the final line count of its hourly partition.
    """
    workspace = Workspace(spark)
    zone = raw_zone.RawZone(spark, workspace.location("raw"))
    first_source = workspace.downloaded(extracts.first_download(spark, data_dir))
    second_source = workspace.downloaded(extracts.second_download(spark, data_dir))
    run_dfs = [
        catching_up.sync(zone, source).withColumn("run", lit(run_number))
        for run_number, source in enumerate(
            [first_source, second_source, first_source], 1
        )
    ]
    outcomes_df = reduce(lambda a, b: a.union(b), run_dfs)
    health_df = zone.health.current()
    joined_df = outcomes_df.join(health_df, "file_name", "left")
    return joined_df.select("run", "file_name", "outcome", "line_count")


def scan_raw_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and pushes per hour for each partition glob in ``RAW_SLICES``."""
    workspace = Workspace(spark)
    source = workspace.downloaded(extracts.first_download(spark, data_dir))
    zone = landing.land(spark, source, workspace.location("raw"))
    slice_dfs = [
        zone.scan(partition_glob, keep_marks=False).withColumn("slice", lit(name))
        for name, partition_glob in RAW_SLICES.items()
    ]
    group_keys = ["slice", *HOUR_KEYS]
    return (
        events.parse_and_flatten_lines(
            reduce(lambda a, b: a.union(b), slice_dfs), ["event_type"], keep=group_keys
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("events"),
            count_if(events.has_event_type(events.PUSH)).alias("pushes"),
        )
    )


def curate_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the hourly files into an empty dataset and return its records."""
    workspace = Workspace(spark)
    source = workspace.downloaded(extracts.first_download(spark, data_dir))
    return curation.curate_to_parquet(
        spark, source, workspace.location("curated")
    ).read()


def append_second_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both downloads in order and return event and commit counts per partition."""
    workspace = Workspace(spark)
    for read_download in (extracts.first_download, extracts.second_download):
        source = workspace.downloaded(read_download(spark, data_dir))
        dataset = curation.curate_to_parquet(
            spark, source, workspace.location("curated")
        )
    return (
        dataset.read()
        .groupBy(*HOUR_KEYS)
        .agg(
            count("*").alias("events"),
            count_distinct("event_id").alias("distinct_events"),
            total("number_of_commits").alias("commits"),
        )
    )


def lake_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all archives, append two hours, load one day and return counts by target and partition."""
    workspace = Workspace(spark)
    dataset, table = curation.run_lake_pipeline(
        spark,
        workspace.downloaded(extracts.first_download(spark, data_dir)),
        workspace.location("raw"),
        workspace.location("curated"),
        DATASET_HOURS,
        TABLE_DAYS,
        workspace.namespace,
    )

    def tag_with_target(target: str, df: DataFrame) -> DataFrame:
        return df.select(lit(target).alias("target"), *HOUR_KEYS, "user_id")

    return (
        tag_with_target("parquet", events.cast_ids_to_string(dataset.read()))
        .union(tag_with_target("table", table.read()))
        .groupBy("target", *HOUR_KEYS)
        .agg(count("*").alias("events"), count_distinct("user_id").alias("users"))
    )


def resume_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill after one day's files, resume it and return the per-file progress."""
    workspace = Workspace(spark)
    source = workspace.downloaded(extracts.first_download(spark, data_dir))
    Backfill(spark, workspace.location("curated")).run(
        source, files_per_step=24, max_steps=1
    )
    resumed_backfill = Backfill(spark, workspace.location("curated"))
    resumed_backfill.run(source)
    progress_df = resumed_backfill.progress()
    return progress_df.withColumn(
        "file_name", archives.original_file_name(col("file_name"))
    )


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first occurrence of each event and return those rows with occurrence counts."""
    events_df = events.curate_lines(
        extracts.first_download(spark, data_dir), keep=["line_id"]
    )
    deduplicated_df = merging.first_copies(events_df)
    dataset = Dataset(
        spark, Workspace(spark).location("curated"), deduplicated_df.schema, HOUR_KEYS
    )
    dataset.append(deduplicated_df)
    return dataset.read().select(
        "line_id", "event_id", "created_at", "repository_name", "copies"
    )


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append events in small batches and return partition file counts before and after compaction."""
    dataset = curation.get_event_dataset(spark, Workspace(spark).location("curated"))
    events_df = events.curate_lines(
        extracts.first_download(spark, data_dir), keep=["line_id"]
    )
    hash_bucket = pmod(xxhash64("line_id"), lit(SMALL_BATCHES))
    with cached(events_df):
        for batch_index in range(SMALL_BATCHES):
            dataset.append(events_df.filter(hash_bucket == batch_index).drop("line_id"))
    before_df = materialize(maintenance.count_rows_and_files(dataset))
    maintenance.compact(dataset)
    after_df = (
        dataset.read()
        .withColumn("file", input_file_name())
        .groupBy(*HOUR_KEYS)
        .agg(
            count("*").alias("events"),
            total("number_of_commits").alias("commits"),
            count_distinct("file").alias("files_after"),
        )
    )
    return lookup(after_df, before_df, HOUR_KEYS).select(
        *HOUR_KEYS,
        "events",
        "commits",
        col("files").alias("files_before"),
        "files_after"
    )


def cluster_events_for_lookups(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = LOOKUP_COLUMNS
) -> DataFrame:
    """Cluster the curated history by ``columns`` for lookups and return each event's file number."""
    dataset = ClusteredDataset(spark, Workspace(spark).location("clustered"))
    dataset.write(events.curate(extracts.read_nested_history(spark, data_dir)), columns)
    file_no = regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    return dataset.read().select(
        "event_id", "repository_id", "user_id", file_no.alias("file_no")
    )


def flatten_nested_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested event history into one column per leaf field."""
    return nested.flatten(extracts.read_nested_history(spark, data_dir))


def _raw_folder() -> Column:
    return raw_zone.hour_folder(*map(col, HOUR_KEYS)).alias("folder")
