"""Individual ETL steps as standalone plans, for inspecting output or benchmarking in isolation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull

from eventlake import events
from eventlake.functions import python_rules, text, times
from eventlake.functions.totals import total
from eventlake.jobs import landing, texts, trips
from eventlake.operators.json_lines import with_parsed_json
from eventlake.plans.workspace import Workspace
from eventlake.sources import archives
from eventlake.sources.extracts import (
    first_download,
    read_flat_history,
    read_nested_history,
    read_table,
)
from eventlake.storage.datasets import Dataset
from eventlake.storage.tables import ALLOW_NEW_COLUMNS, Table

_PARTY_COLUMNS = [
    name
    for name in events.CURATED_FIELDS
    if name.startswith(("repository_", "user_", "org_"))
]
_PAYLOAD_COLUMNS = ["push_id", "number_of_commits", "language"]


def hour_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each date and hour, count the repositories whose archive date range covers it."""
    requests_df = landing.build_reload_requests(
        read_flat_history(spark, data_dir), "repository_id"
    )
    hours_df = landing.expand_requests_to_hours(requests_df)
    return hours_df.select(
        "archive_date", "hour", col("requests").alias("repositories")
    )


def land_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first download in the raw zone and return each line with its partition keys."""
    workspace = Workspace(spark)
    source = workspace.downloaded(first_download(spark, data_dir))
    return landing.land(spark, source, workspace.location("raw")).scan()


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly files with an inferred schema and return events with a non-null ID."""
    nested_df = archives.read_json(
        spark, Workspace(spark).downloaded(first_download(spark, data_dir))
    )
    columns = ["event_id", "event_type", "created_at", "repository_name", "user_name"]
    flat_df = events.flatten_events(
        nested_df.to(events.build_raw_schema(columns)), columns
    )
    return events.drop_nulls(flat_df, "event_id")


def json_scan_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events from the raw zone partitions for hours 12-23 using a glob pattern."""
    workspace = Workspace(spark)
    source = workspace.downloaded(first_download(spark, data_dir))
    raw_zone = landing.land(spark, source, workspace.location("raw"))
    lines_df = raw_zone.scan("year=*/month=*/day=*/hour={1[2-9],2?}", keep_marks=False)
    return events.parse_and_flatten_lines(
        lines_df, ["event_id", "event_type"], keep=events.HOUR_KEYS
    )


def json_scan_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line, including malformed JSON, returning null for unparseable values."""
    schema = events.build_raw_schema(["event_id", "repository_id", "user_id"])
    return with_parsed_json(first_download(spark, data_dir), schema, "event").select(
        "line_id",
        isnotnull("event").alias("is_object"),
        col("event.id").alias("event_id"),
        col("event.repo.id").alias("repository_id"),
        col("event.actor.id").alias("user_id"),
    )


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each event's ID and type, renamed to their curated column names."""
    return events.flatten_events(
        read_nested_history(spark, data_dir), ["event_id", "event_type"]
    )


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's repository, user and organization structs into columns."""
    return events.flatten_events(
        read_nested_history(spark, data_dir), ["event_id", *_PARTY_COLUMNS]
    )


def extract_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract push and pull request payload fields, which are null for other event types."""
    return events.flatten_events(
        read_nested_history(spark, data_dir), ["event_id", *_PAYLOAD_COLUMNS]
    )


def filter_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter events to the five curated types."""
    return events.filter_curated_types(read_flat_history(spark, data_dir)).select(
        "event_id", "event_type"
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw timestamp string and its parsed UTC value."""
    raw_timestamp = col("created_at")
    return read_nested_history(spark, data_dir).select(
        raw_timestamp.alias("written"),
        times.parse_utc(raw_timestamp).alias("created_at"),
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC year, month and day of each event."""
    return _with_time_parts(spark, data_dir, "year", "month", "day")


def time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC hour, minute and second of each event."""
    return _with_time_parts(spark, data_dir, "hour", "minute", "second")


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event's timestamp to Unix epoch seconds."""
    return _with_time_parts(spark, data_dir, "ts")


def cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each event's numeric IDs to strings."""
    string_ids_df = events.cast_ids_to_string(read_flat_history(spark, data_dir))
    return string_ids_df.select("event_id", *events.ID_COLUMNS)


def parquet_write_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips as Parquet partitioned by vendor and read them back."""
    return _create_trip_dataset(spark, data_dir).read()


def parquet_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the corrections to the trips dataset and return all rows."""
    dataset = _create_trip_dataset(spark, data_dir)
    dataset.append(_read_corrections(spark, data_dir).drop("tip_amount"))
    return dataset.read()


def rows_to_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the corrections to the trips table schema."""
    table = (
        Workspace(spark).warehouse.table(trips.TRIPS_TABLE).declare(trips.TRIP_SCHEMA)
    )
    return read_table(spark, data_dir, "trip_corrections").to(table.schema)


def table_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate a table, redeclare it without losing data, and return its rows."""
    return _create_trip_table(spark, data_dir).declare(trips.TRIP_SCHEMA).read()


def table_create_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a table partitioned by vendor and return the row count per partition."""
    trips_df = _create_trip_table(spark, data_dir, "vendor_id").read()
    return trips_df.groupBy("vendor_id").agg(count("*").alias("trips"))


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read two columns of the trips table by its catalog name."""
    table_name = _create_trip_table(spark, data_dir, "vendor_id").name
    return spark.table(table_name).select("vendor_id", "trip_id")


def table_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trips table by its unqualified name and read it back by its qualified name."""
    warehouse = Workspace(spark).warehouse
    warehouse.table(trips.TRIPS_TABLE).replace(read_table(spark, data_dir, "trips"))
    return warehouse.table(f"{warehouse.name}.{trips.TRIPS_TABLE}").read()


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the trips table with the corrections (new schema and partitioning) and return it."""
    table = _create_trip_table(spark, data_dir)
    table.replace(read_table(spark, data_dir, "trip_corrections"), ["vendor_id"])
    return table.read()


def table_overwrite_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the vendor partitions present in the corrections and return the table."""
    table = _create_trip_table(spark, data_dir, "vendor_id")
    table.overwrite_partitions(_read_corrections(spark, data_dir).drop("tip_amount"))
    return table.read()


def table_merge_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the corrections, adding ``tip_amount`` via schema evolution, and return the table."""
    table = _create_trip_table(spark, data_dir, "vendor_id")
    table.append(_read_corrections(spark, data_dir))
    return table.read()


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into numbered lines."""
    documents_df = read_table(spark, data_dir, "documents")
    return texts.split_lines(documents_df.select("doc_id", "text"), "text")


def vowel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vowels in each document."""
    documents_df = read_table(spark, data_dir, "documents")
    return documents_df.select("doc_id", text.vowel_count("text").alias("vowels"))


def map_python(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vowels in each document, including accented ones, with a Python UDF."""
    num_vowels = python_rules.apply_rule(
        "text", python_rules.vowels_without_accents, "bigint"
    )
    return read_table(spark, data_dir, "documents").select(
        "doc_id", num_vowels.alias("vowels")
    )


def global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum new commits across all events by combining per-task partial sums."""
    return read_flat_history(spark, data_dir).agg(
        total("number_of_commits").alias("commits")
    )


def _with_time_parts(spark: SparkSession, data_dir: str, *parts: str) -> DataFrame:
    return events.with_time_parts(read_flat_history(spark, data_dir)).select(
        "event_id", *parts
    )


def _read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_corrections").drop(
        "correction_id", "voided"
    )


def _create_trip_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    dataset = Dataset(
        spark, Workspace(spark).location("trips"), trips.TRIP_SCHEMA, ["vendor_id"]
    )
    dataset.append(read_table(spark, data_dir, "trips"))
    return dataset


def _create_trip_table(spark: SparkSession, data_dir: str, *keys: str) -> Table:
    table = Workspace(spark).warehouse.table(trips.TRIPS_TABLE)
    table.declare(trips.TRIP_SCHEMA, keys, {ALLOW_NEW_COLUMNS: "true"})
    table.append(read_table(spark, data_dir, "trips"))
    return table
