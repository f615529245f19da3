"""Extract commits from push events into a child table of the curated events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    get,
    posexplode,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from eventlake import events
from eventlake.functions import text
from eventlake.functions.totals import total
from eventlake.operators.json_lines import (
    parse_validated_json,
    with_column_computed_once,
    with_parsed_json,
)

_COMMIT_SCHEMA = "sha string, message string, distinct boolean"


def push_commits(lines_df: DataFrame) -> DataFrame:
    """Explode each push's commit array into rows, numbered from 1 within each ``line_id``."""
    # Parse each element separately so a malformed one cannot invalidate the whole array.
    payload_schema = StructType().add("commits", ArrayType(StringType()))
    schema = events.build_raw_schema(["event_id", "event_type", "repository_id"]).add(
        "payload", payload_schema
    )
    parsed_df = with_parsed_json(
        lines_df.filter(events.may_have_event_type(events.PUSH)), schema, "event"
    )
    pushes_df = parsed_df.filter(col("event.type") == events.PUSH)
    exploded_df = with_column_computed_once(
        pushes_df, "texts", _flag_string_commits()
    ).select(
        "line_id",
        col("event.id").alias("event_id"),
        col("event.repo.id").alias("repository_id"),
        "texts",
        posexplode("event.payload.commits").alias("position", "element"),
    )
    is_object = col("element").startswith("{") & ~get("texts", "position").eqNullSafe(
        True
    )
    commit = when(is_object, parse_validated_json("element", _COMMIT_SCHEMA))
    return with_column_computed_once(exploded_df, "commit", commit).select(
        "line_id",
        (col("position") + 1).alias("commit_no"),
        "event_id",
        "repository_id",
        "commit.sha",
        "commit.message",
        col("commit.distinct").alias("is_distinct"),
    )


def compute_message_stats(commits_df: DataFrame) -> DataFrame:
    """Count commits, message lines and vowels per repository, using each SHA's first occurrence.

    Metrics are computed before deduplication to avoid shuffling the message text.
    """
    message_metrics = struct(
        "line_id",
        "commit_no",
        array_size(text.lines_of("message")).alias("lines"),
        text.vowel_count("message").alias("vowels"),
    )
    return (
        events.drop_nulls(commits_df, "repository_id", "sha")
        .groupBy("repository_id", "sha")
        .agg(F.min(message_metrics).alias("first"))
        .groupBy("repository_id")
        .agg(
            count("*").alias("commits"),
            total("first.lines").alias("message_lines"),
            total("first.vowels").alias("vowels"),
        )
    )


def _flag_string_commits() -> Column:
    """Flag commit array elements that are JSON strings.

    Only evaluated for the rare lines where a string could be mistaken for an object.
    """
    elements = parse_validated_json("line", "payload struct<commits: array<variant>>")[
        "payload"
    ]["commits"]
    string_flags = transform(
        elements, lambda element: schema_of_variant(element) == "STRING"
    )
    return when(col("line").rlike(r"""[\[,]\s*"(\{|\\u007[bB])"""), string_flags)
