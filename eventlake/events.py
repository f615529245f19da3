"""Event data model: raw field mappings, schemas and the raw-to-curated transformation."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_date, unix_seconds
from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventlake.functions import times
from eventlake.operators.json_lines import with_column_computed_once, with_parsed_json
from eventlake.operators.nested import leaf_paths, build_nested_schema

PUSH = "PushEvent"
FORK = "ForkEvent"
PUBLIC = "PublicEvent"
STAR = "WatchEvent"
PULL_REQUEST = "PullRequestEvent"

# Event types included in the curated zone.
CURATED_TYPES = (PUSH, FORK, PUBLIC, STAR, PULL_REQUEST)

BOT_SUFFIX = "[bot]"


class Field(NamedTuple):
    """A flattened column's source path and data type in the raw event."""

    path: str
    raw_type: DataType = StringType()


# Curated columns mapped directly from the raw event, in schema order.
CURATED_FIELDS = {
    "event_id": Field("id"),
    "event_type": Field("type"),
    "created_at": Field("created_at"),
    "repository_id": Field("repo.id", LongType()),
    "repository_name": Field("repo.name"),
    "repository_url": Field("repo.url"),
    "user_id": Field("actor.id", LongType()),
    "user_name": Field("actor.login"),
    "user_url": Field("actor.url"),
    "user_avatar_url": Field("actor.avatar_url"),
    "org_id": Field("org.id", LongType()),
    "org_name": Field("org.login"),
    "org_url": Field("org.url"),
    "org_avatar_url": Field("org.avatar_url"),
    "push_id": Field("payload.push_id", LongType()),
    "number_of_commits": Field("payload.distinct_size", LongType()),
    "language": Field("payload.pull_request.base.repo.language"),
}

# All fields read by any job.
FIELDS = CURATED_FIELDS | {
    "action": Field("payload.action"),
    "number": Field("payload.number", LongType()),
    "merged": Field("payload.pull_request.merged", BooleanType()),
    "additions": Field("payload.pull_request.additions", LongType()),
    "deletions": Field("payload.pull_request.deletions", LongType()),
    "changed_files": Field("payload.pull_request.changed_files", LongType()),
    "fork_id": Field("payload.forkee.id", LongType()),
    "origin_channel": Field("origin.channel"),
    "origin_retries": Field("origin.retries", LongType()),
}

DAY_KEYS = ("year", "month", "day")
HOUR_KEYS = (*DAY_KEYS, "hour")

# Stored as integers in the Parquet dataset and as strings in the catalog table.
ID_COLUMNS = ("repository_id", "user_id", "org_id", "push_id")


def build_raw_schema(columns: Iterable[str] = CURATED_FIELDS) -> StructType:
    """Build a nested schema containing only the source fields for ``columns``.

    An explicit schema avoids the full scan needed for schema inference, and a field that is missing
    from an entire batch reads as null instead of failing the job.
    """
    return build_nested_schema(
        {FIELDS[name].path: FIELDS[name].raw_type for name in columns}
    )


def build_curated_schema(text_ids: bool = False) -> StructType:
    """Build the 24-column curated event schema."""
    column_types = {name: field.raw_type for name, field in CURATED_FIELDS.items()}
    column_types["created_at"] = TimestampType()
    column_types |= dict.fromkeys((*HOUR_KEYS, "minute", "second"), IntegerType()) | {
        "ts": LongType()
    }
    if text_ids:
        column_types |= dict.fromkeys(ID_COLUMNS, StringType())
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def parse_lines(
    lines_df: DataFrame,
    columns: Iterable[str] = CURATED_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse the ``line`` column into nested events, dropping lines that are not JSON objects.

    ``keep`` lists columns of ``lines_df`` to pass through, such as a line number or file name.
    """
    parsed_df = with_parsed_json(lines_df, build_raw_schema(columns), "event")
    return parsed_df.filter(col("event").isNotNull()).select("event.*", *keep)


def flatten_events(
    nested_df: DataFrame, columns: Iterable[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Flatten and rename event fields, parsing ``created_at`` as a timestamp (null if invalid).

    ``columns`` defaults to all known fields present in the input; column pruning then limits the
    read to those the query uses. Columns listed in ``keep`` pass through.
    """
    if columns is None:
        available_paths = {".".join(path) for path in leaf_paths(nested_df.schema)}
        columns = [
            name for name, field in FIELDS.items() if field.path in available_paths
        ]
    flat_df = nested_df.select(
        *[col(FIELDS[name].path).alias(name) for name in columns], *keep
    )
    if "created_at" not in flat_df.columns:
        return flat_df
    return flat_df.withColumn("created_at", times.parse_utc(col("created_at")))


def parse_and_flatten_lines(
    lines_df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse only ``columns`` from raw lines and apply ``flatten_events``."""
    return flatten_events(parse_lines(lines_df, columns, keep), columns, keep)


def curate(
    nested_df: DataFrame,
    event_types: Sequence[str] = CURATED_TYPES,
    extra: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Transform nested events of the given ``event_types`` into curated records.

    Events without a valid timestamp are retained, with nulls in all time columns. ``extra`` lists
    additional fields to extract and ``keep`` lists input columns to pass through; both are appended
    after the curated columns.
    """
    flat_df = flatten_events(nested_df, [*CURATED_FIELDS, *extra], keep).filter(
        has_event_type(*event_types)
    )
    return with_time_parts(flat_df).select(*build_curated_schema().names, *extra, *keep)


def curate_lines(
    lines_df: DataFrame, extra: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Parse raw lines and apply ``curate``."""
    return curate(
        parse_lines(lines_df, [*CURATED_FIELDS, *extra], keep), extra=extra, keep=keep
    )


def with_time_parts(events_df: DataFrame) -> DataFrame:
    """Add ``year`` through ``second`` and ``ts`` (epoch seconds) from ``created_at`` in UTC."""
    time_parts = times.date_parts("created_at") | times.clock_parts("created_at")
    return events_df.withColumns(time_parts | {"ts": unix_seconds("created_at")})


def cast_ids_to_string(events_df: DataFrame) -> DataFrame:
    """Cast the numeric id columns to strings to match the catalog table schema."""
    return events_df.withColumns(
        {name: col(name).cast("string") for name in ID_COLUMNS}
    )


def has_event_type(*event_types: str) -> Column:
    """Return a predicate for flattened events whose type exactly matches one of ``event_types``."""
    return col("event_type").isin(*event_types)


def may_have_event_type(*event_types: str) -> Column:
    """Return a pre-filter that avoids parsing raw lines that cannot match ``event_types``.

    A matching line must contain either the literal type name or a Unicode escape. Checking for both
    is worthwhile when a job needs only one or two types. False positives are possible, so
    ``has_event_type`` must still be applied after parsing.
    """
    return reduce(
        or_, [col("line").contains(substring) for substring in (*event_types, r"\u00")]
    )


def filter_curated_types(events_df: DataFrame) -> DataFrame:
    """Filter flattened events to the types included in the curated zone."""
    return events_df.filter(has_event_type(*CURATED_TYPES))


def is_bot() -> Column:
    """Return a predicate for flattened events from bot accounts; false if the login is null."""
    return coalesce(col("user_name").endswith(BOT_SUFFIX), lit(False))


def drop_nulls(events_df: DataFrame, *columns: str) -> DataFrame:
    """Drop events with a null in any of ``columns``."""
    if "created_at" in columns:
        events_df = with_column_computed_once(
            events_df, "created_at", col("created_at")
        )
    for name in columns:
        events_df = events_df.filter(col(name).isNotNull())
    return events_df


def partition_date() -> Column:
    """Derive the date from a curated row's partition keys; null for rows without a timestamp."""
    return make_date("year", "month", "day")


def partition_hour() -> Column:
    """Derive the start-of-hour timestamp from a curated row's partition keys."""
    return times.make_utc_timestamp(partition_date(), col("hour"))
