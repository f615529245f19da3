"""Readers for the plans' input tables, each a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from eventlake import events
from eventlake.storage import files


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{table_name}.parquet"))


def read_nested_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical events in their nested JSON schema, with their source ``archive_hour``."""
    return read_table(spark, data_dir, "event_history")


def read_flat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read historical events of all types, flattened to the curated column names."""
    return events.flatten_events(
        read_nested_history(spark, data_dir), keep=["archive_hour"]
    )


def first_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive lines from the initial download."""
    return read_table(spark, data_dir, "archive_lines")


def second_download(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive lines from a later download, which has both refetched and new hours."""
    return read_table(spark, data_dir, "refetched_lines")
