"""Validate, quarantine and reconcile raw lines, including those the plain load silently drops."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import LongType, StringType

from eventlake import events
from eventlake.functions import times
from eventlake.jobs.maintenance import RowCountMismatchError
from eventlake.operators.json_lines import parse_validated_json, with_parsed_json
from eventlake.operators.nested import build_nested_schema
from eventlake.scratch import cached
from eventlake.sources import archives
from eventlake.storage.base import PartitionedStore
from eventlake.storage.datasets import Dataset

QUARANTINE_SCHEMA = "line_id bigint, file_name string, line string, reason string"

_NUMBER_PATHS = [
    field.path
    for field in events.CURATED_FIELDS.values()
    if field.raw_type == LongType()
]


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add the parsed ``event`` and the first rejection ``reason``, which is null for valid lines.

    Reasons are checked in order: ``blank``, ``malformed``, ``no_id``, ``no_type``, ``bad_time`` and
    ``bad_number``.
    """
    event = col("event")
    has_invalid_number = reduce(
        or_, (_unparsed_number(path).isNotNull() for path in _NUMBER_PATHS)
    )
    reason = (
        when(event.isNull() & col("line").rlike(r"\A[ \t]*\z"), "blank")
        .when(event.isNull(), "malformed")
        .when(event["id"].isNull(), "no_id")
        .when(event["type"].isNull(), "no_type")
        .when(times.parse_utc(event["created_at"]).isNull(), "bad_time")
        .when(has_invalid_number, "bad_number")
    )
    return _with_raw_numbers(lines_df).select(
        *lines_df.columns, "event", reason.alias("reason")
    )


def find_mistyped_values(lines_df: DataFrame) -> DataFrame:
    """Return each numeric ``field`` value that is not a JSON integer and would load as null.

    ``written`` holds the value itself for strings, and otherwise its JSON with the original number
    formatting. All input columns except ``line`` are retained to identify the source.
    """
    field_structs = [
        struct(lit(path).alias("field"), _unparsed_number(path).alias("written"))
        for path in _NUMBER_PATHS
    ]
    suspect_df = _with_raw_numbers(lines_df).filter("suspect")
    values_df = suspect_df.select(
        *lines_df.drop("line").columns, inline(array(*field_structs))
    )
    return values_df.filter(isnotnull("written"))


def load_with_quarantine(
    lines_df: DataFrame, target: PartitionedStore, folder: str
) -> Dataset:
    """Append valid lines to ``target`` as curated records and quarantine the rest in ``folder``."""
    quarantine = Dataset(lines_df.sparkSession, folder, QUARANTINE_SCHEMA, ["reason"])
    is_valid = col("reason").isNull()
    # Cache so lines are parsed once for both outputs. Only rejected lines need their raw text.
    with cached(
        validate_lines(lines_df).withColumn("line", when(~is_valid, col("line")))
    ) as validated_df:
        quarantine.append(
            validated_df.filter(~is_valid).select(quarantine.schema.names)
        )
        target.append(events.curate(validated_df.filter(is_valid).select("event.*")))
    return quarantine


def count_line_outcomes(lines_df: DataFrame) -> DataFrame:
    """Count the unreadable, filtered-out and loaded lines in each file.

    Of the loaded lines, ``no_time`` counts those without a valid timestamp and ``other_hour``
    counts those that belong to another hour's file.
    """
    schema = events.build_raw_schema(["event_type", "created_at"])
    parsed_df = with_parsed_json(lines_df, schema, "event").select(
        "file_name",
        col("event").isNotNull().alias("readable"),
        col("event.type").isin(*events.CURATED_TYPES).eqNullSafe(True).alias("kept"),
        times.parse_utc(col("event.created_at")).alias("created_at"),
    )
    is_readable = col("readable")
    is_loaded = col("kept")
    expected_file_name = archives.archive_name(
        times.utc_date("created_at"), times.clock_parts("created_at")["hour"]
    )
    return parsed_df.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(~is_readable).alias("unreadable"),
        count_if(is_readable & ~is_loaded).alias("filtered_out"),
        count_if(is_loaded).alias("loaded"),
        count_if(is_loaded & col("created_at").isNull()).alias("no_time"),
        count_if(is_loaded & (expected_file_name != col("file_name"))).alias(
            "other_hour"
        ),
    )


def reconcile_load(outcomes_df: DataFrame, target: PartitionedStore) -> None:
    """Raise if the row count of ``target`` differs from the ``loaded`` total in ``outcomes_df``."""
    expected = outcomes_df.agg(F.sum("loaded")).first()[0] or 0
    actual = target.read().count()
    if actual != expected:
        raise RowCountMismatchError(
            f"{target.folder} has {actual} rows, but the files hold {expected}."
        )


def _with_raw_numbers(lines_df: DataFrame) -> DataFrame:
    """Parse events and add numeric fields as strings to tell parse failures from missing values."""
    raw_numbers = parse_validated_json(
        "line", build_nested_schema(dict.fromkeys(_NUMBER_PATHS, StringType()))
    )
    parsed_df = with_parsed_json(lines_df, events.build_raw_schema(), "event")
    return parsed_df.withColumn("_numbers", when(col("suspect"), raw_numbers))


def _unparsed_number(path: str) -> Column:
    return when(isnotnull("event") & isnull(f"event.{path}"), col(f"_numbers.{path}"))
