"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, lit, struct, when


def total(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def latest_non_null(value_col: str, timestamp_col: str) -> Column:
    """Return the latest non-null value by ``timestamp_col``, breaking ties by the greatest value."""
    return F.max(when(isnotnull(value_col), struct(timestamp_col, value_col)))[
        value_col
    ]
