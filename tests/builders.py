"""Builders for small test inputs. All names, IDs and texts are synthetic."""

import gzip
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlake import events

START = datetime(2024, 1, 1)


def at(seconds: float = 0, hours: float = 0, days: float = 0) -> datetime:
    """Return a naive UTC datetime at the given offset from the start of 2024."""
    return START + timedelta(seconds=seconds, hours=hours, days=days)


def event(**fields: Any) -> dict:
    """Build a nested raw event from flat field names. Defaults to a push at the start of 2024."""
    raw_event: dict = {}
    for name, value in (
        {"event_type": events.PUSH, "created_at": START} | fields
    ).items():
        *parents, leaf = events.FIELDS[name].path.split(".")
        node = raw_event
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value.isoformat() + "Z" if isinstance(value, datetime) else value
    return raw_event


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, treating naive datetimes as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_nested_events(spark: SparkSession, raw_events: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of nested events matching the JSON reader's output."""
    return make_df(spark, events.build_raw_schema(events.FIELDS), raw_events)


def flat(spark: SparkSession, raw_events: Iterable[dict]) -> DataFrame:
    """Create a DataFrame of flattened events from raw events."""
    return events.flatten_events(make_nested_events(spark, raw_events))


def lines(spark: SparkSession, contents: Iterable[dict | str]) -> DataFrame:
    """Create a DataFrame of one file's numbered lines from events or literal strings."""
    rows = [
        (line_id, "a.gz", as_line(content))
        for line_id, content in enumerate(contents, 1)
    ]
    return make_df(spark, "line_id bigint, file_name string, line string", rows)


def write_archive(folder: Path, name: str, contents: Iterable[dict | str]) -> str:
    """Write events or literal strings to a gzip file and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    text = "".join(as_line(content) + "\n" for content in contents)
    (folder / name).write_bytes(gzip.compress(text.encode()))
    return str(folder)


def truncate_archive(path: Path) -> None:
    """Truncate an archive to simulate an interrupted download."""
    path.write_bytes(path.read_bytes()[:-12])


def as_line(content: dict | str) -> str:
    """Serialize an event as JSON, or return a string unchanged."""
    return content if isinstance(content, str) else json.dumps(content)


def list_data_files(folder: Path | str) -> set[str]:
    """Return the relative paths of the non-hidden Parquet files under ``folder``."""
    root = Path(str(folder).removeprefix("file:"))
    paths = (path.relative_to(root) for path in root.rglob("*.parquet"))
    hidden_prefixes = ("_", ".")
    return {
        str(path)
        for path in paths
        if not any(part.startswith(hidden_prefixes) for part in path.parts)
    }


def utc(time: datetime) -> datetime:
    """Attach the UTC time zone to a naive datetime."""
    return time.replace(tzinfo=UTC)
